"""Test the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from sportello.jobs import discover_jobs
from sportello.marts.customers import run_customer_transaction_kpis
from sportello.marts.flows import run_enriched_transactions
from sportello.sources.raw import RawLayer
from tests.support import get_physical_plan, get_sample_data_path, write_bank

REPORTS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__.split(".")[1] in ("marts", "analytics", "sketches")
}


def get_shuffle_input_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle in the plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize("name", REPORTS)
def test_no_cross_join_python_udf_forced_broadcast_or_global_window(
    cluster_spark, awkward, name
):
    plan = get_physical_plan(REPORTS[name](cluster_spark, awkward))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|BroadcastExchange", plan)
    assert not re.search(
        r"windowspecdefinition\(([^,]* (ASC|DESC) |specifiedwindowframe)", plan
    )


def test_transactions_are_pruned_and_aggregated_before_any_shuffle(
    cluster_spark, awkward
):
    plan = get_physical_plan(run_customer_transaction_kpis(cluster_spark, awkward))
    assert "GreaterThanOrEqual(data_operazione,2023-08-30)" in plan
    assert "registrato_il" not in plan and "movimento_id" not in plan
    shuffles = get_shuffle_input_columns(plan)
    assert len(shuffles) == 3 and not any("importo#" in columns for columns in shuffles)


def test_date_partitioned_source_uses_partition_pruning(spark, tmp_path):
    rows = [
        dict(movimento_id=1, data_operazione=day)
        for day in ("2023-08-29", "2023-08-30")
    ]
    raw = RawLayer(spark, write_bank(tmp_path / "flat", movimenti=rows))
    raw.transactions.write.partitionBy("data_operazione").parquet(
        f"{tmp_path}/movimenti.parquet"
    )
    raw.accounts.write.parquet(f"{tmp_path}/conti.parquet")
    assert RawLayer(spark, str(tmp_path)).transactions.dtypes == raw.transactions.dtypes
    plan = get_physical_plan(run_customer_transaction_kpis(spark, str(tmp_path)))
    assert re.search(r"PartitionFilters: .*data_operazione#\d+ >= 2023-08-30", plan)


def test_enrichment_shuffles_transactions_once_and_salts_hot_account(cluster_spark):
    plan = get_physical_plan(
        run_enriched_transactions(cluster_spark, get_sample_data_path("sf0.01"))
    )
    (transaction_columns,) = [
        columns for columns in get_shuffle_input_columns(plan) if "importo#" in columns
    ]
    assert "_salt" in transaction_columns


def test_enrichment_avoids_shuffle_when_dimensions_are_small(spark, awkward):
    assert (
        get_shuffle_input_columns(
            get_physical_plan(run_enriched_transactions(spark, awkward))
        )
        == []
    )
