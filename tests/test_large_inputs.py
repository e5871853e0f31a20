"""Tests for large-input query plans, triggered on the edge-case data by a tiny task input size."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, isnotnull, lit, nullif, spark_partition_id

from sportello.ingest.upsert import latest_versions
from sportello.jobs import discover_jobs
from sportello.operators import tasks
from sportello.operators.joins import filter_by_matching_values
from sportello.operators.labels import apply_with_dictionary_encoding
from sportello.operators.owners import with_owner
from sportello.session import clone_session
from sportello.sources.raw import RawLayer
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
    write_bank,
)

NUM_TASKS = 3


@pytest.fixture
def session(cluster_spark, awkward, monkeypatch):
    """Return a session with fewer shuffle partitions than the edge-case transactions need."""
    size_bytes = Path(awkward, "movimenti.parquet").stat().st_size
    monkeypatch.setattr(tasks, "TASK_INPUT_BYTES", size_bytes // NUM_TASKS)
    return clone_session(cluster_spark, {"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def plans_of(session, awkward, monkeypatch) -> Callable[[str], list[str]]:
    """Return a function that runs a job and checks it against its SQL definition.

    The function returns the physical plan of each write, followed by the plan of the result.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    def run_job(name: str) -> list[str]:
        if name.startswith("stream_"):
            # Lower the threshold because each micro-batch holds only part of the table.
            monkeypatch.setattr(tasks, "TASK_INPUT_BYTES", tasks.TASK_INPUT_BYTES // 5)
        result_df = discover_jobs()[name](session, awkward)
        result_plan = get_executed_plan(result_df)
        assert_matches_definition(result_df, name, awkward)
        return [*plans, result_plan]

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return run_job


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_sized_by_input(plan: str, operator: str) -> bool:
    """Return whether `operator` occurs and is always fed by a REPARTITION_BY_NUM shuffle."""
    shuffles = [
        plan[start:].partition("Exchange ")[2].partition("\n")[0]
        for start in range(len(plan))
        if plan.startswith(operator, start)
    ]
    return bool(shuffles) and all(
        "REPARTITION_BY_NUM" in shuffle for shuffle in shuffles
    )


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_INPUT_BYTES", 8_000)
    for num_rows in (10_000, 100_000):
        repartitioned_df = tasks.repartition_if_large(spark.range(num_rows), "id")
        partition_sizes = [
            size
            for _, size in repartitioned_df.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == num_rows and max(partition_sizes) < 1_200


@pytest.mark.parametrize("values", [5, 5_000])
def test_large_batch_matches_stored_rows_by_key(session, values):
    stored_df = session.range(6_000).select(nullif("id", lit(5_999)).alias("key"))
    batch_df = session.range(10_000).select(
        nullif(col("id") % values, lit(0)).alias("key")
    )
    expected = [(None,), *((key,) for key in range(1, values))]
    assert_same_rows(
        collect_rows(filter_by_matching_values(stored_df, batch_df, "key")), expected
    )


def test_stream_dedup_repartitions_by_batch_size(plans_of):
    batch_plans = [
        plan for plan in plans_of("stream_transaction_dedup") if "stored#" in plan
    ]
    operator = "functions=[partial_max("
    assert len(batch_plans) > 1 and all(
        is_sized_by_input(plan, operator) for plan in batch_plans
    )


def test_dormant_reactivations_repartition_by_input_size(plans_of):
    (plan,) = plans_of("dormant_reactivations")
    assert is_sized_by_input(plan, "HashAggregate") and is_sized_by_input(
        plan, "Window "
    )


def test_owner_join_uses_sort_merge_only_for_large_owner_table(session):
    def get_join_plan(num_accounts: int) -> str:
        owners_df = session.range(num_accounts).selectExpr(
            "id AS conto_id", "id AS cliente_id"
        )
        return get_executed_plan(
            with_owner(session.range(1000).toDF("conto_id"), owners_df)
        )

    assert "Sort" not in get_join_plan(10) and "SortMergeJoin" in get_join_plan(
        1_000_000
    )


@pytest.mark.parametrize("size", [0, 2_000])
def test_dictionary_encoding_preserves_common_rare_long_and_null_labels(session, size):
    df = session.range(size).selectExpr(
        "id",
        "element_at(array('A', 'a', ' A', '', NULL), int(id % 5) + 1) AS common",
        "CASE id % 20 WHEN 0 THEN string(id) WHEN 1 THEN repeat('x', 500) ELSE 'B' END AS mixed",
        "string(NULL) AS missing",
    )

    def shuffle(encoded_df: DataFrame) -> DataFrame:
        assert encoded_df.columns == ["id", "_labels", "_rare"]
        assert encoded_df.filter(isnotnull("_rare")).count() <= size / 10
        return encoded_df.repartition("id")

    assert_same_rows(
        collect_rows(apply_with_dictionary_encoding(df, df.columns[1:], shuffle)),
        collect_rows(df),
    )


def test_builds_shuffle_encoded_labels_and_compaction_avoids_shuffle(plans_of):
    *enrichment_plans, compaction_plan, _ = plans_of("warehouse_storage_reclaim")
    assert "Exchange" not in compaction_plan
    assert len(enrichment_plans) == 5 and all(
        "_labels#" in plan for plan in enrichment_plans
    )


def test_delivery_load_keeps_monthly_segments_of_unchanged_customers(plans_of):
    plans = plans_of("warehouse_delivery_load")
    monthly_plan, *_ = [plan for plan in plans if "AS profilo_estratto#" in plan]
    assert is_sized_by_input(monthly_plan, "HashAggregate")
    assert (
        sum("pct_digitale" in plan and "profilo_estratto#" in plan for plan in plans)
        == 3
    )


def test_erasure_writes_copies_and_tables_with_zstd_compression(
    session, awkward, tmp_path
):
    counts_df = discover_jobs()["customer_erasure"](session, awkward, str(tmp_path))
    assert_matches_definition(counts_df, "customer_erasure", awkward)
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_flow_mart_avoids_shuffling_per_customer_aggregates(plans_of):
    _, mart_plan, _ = plans_of("monthly_segment_flows_rebuild")
    aggregates = [
        line.partition("functions=")
        for line in mart_plan.splitlines()
        if "keys=" in line
    ]
    per_customer = [
        functions for keys, _, functions in aggregates if "cliente_id" in keys
    ]
    assert per_customer and all(
        functions.startswith("[]") for functions in per_customer
    )


def test_recurring_payments_repartition_by_input_size(plans_of):
    (plan,) = plans_of("recurring_payments")
    assert is_sized_by_input(plan, "HashAggregate") and is_sized_by_input(
        plan, "Window "
    )


@pytest.mark.parametrize("name", ["account_monthly_balances", "overdraft_episodes"])
def test_balance_reconstruction_repartitions_by_input_size(plans_of, name):
    (plan,) = plans_of(name)
    assert is_sized_by_input(plan, "HashAggregate") and is_sized_by_input(
        plan, "Window "
    )


def test_micro_batch_writes_ledger_entries_once_without_left_join(plans_of):
    plans = plans_of("stream_daily_segment_flows")
    ledger_plans = [plan for plan in plans if "Join" in plan and "cliente_id#" in plan]
    assert len(ledger_plans) > 1 and not any(
        "LeftOuter" in plan for plan in ledger_plans
    )
    assert all(
        is_sized_by_input(plan, "HashAggregate(keys=[giorno#") for plan in ledger_plans
    )


def test_first_upsert_batch_shuffles_once_without_presorting(plans_of):
    first_plan, *_ = plans_of("transaction_upsert")
    assert (
        first_plan.count("Exchange ") == 1
        and "Sort " not in first_plan.partition("Exchange ")[2]
    )


def test_hot_key_versions_are_reduced_before_shuffle(session, tmp_path):
    rows = [
        dict(movimento_id=max(n, 1_900), registrato_il="2024-01-01", importo=n)
        for n in range(2_000)
    ]
    latest_df = latest_versions(
        RawLayer(session, write_bank(tmp_path, movimenti=rows)).transactions
    )
    assert "Partial" in get_executed_plan(latest_df).rpartition("Exchange ")[2]
    expected = [(1_900, 0), *((n, n) for n in range(1_901, 2_000))]
    assert_same_rows(
        collect_rows(latest_df.select("movimento_id", "importo")), expected
    )


def test_complaint_activity_impact_repartitions_by_input_size(plans_of):
    (plan,) = plans_of("complaint_activity_impact")
    assert is_sized_by_input(plan, "partial_sum(importo") and is_sized_by_input(
        plan, "Window "
    )


def test_historic_segment_forward_fill_repartitions_by_input_size(plans_of):
    (plan,) = plans_of("flows_by_historic_segment")
    assert is_sized_by_input(plan, "partial_sum(importo")
    assert is_sized_by_input(plan, "Window [last(logged")


def test_active_customer_count_repartitions_by_input_size(plans_of):
    monthly_plan, _ = plans_of("segment_flow_time_series")
    assert is_sized_by_input(monthly_plan, "partial_sum(")
