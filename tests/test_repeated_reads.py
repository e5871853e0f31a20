"""Test large-table scan counts in multi-step jobs and that shared reads preserve results."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from sportello.clock import EXTRACT_DATE
from sportello.operators import tasks
from sportello.operators.joins import (
    get_value_domain,
    lookup_join,
    salt_hot_keys,
    filter_by_matching_values,
)
from sportello.operators.labels import apply_with_dictionary_encoding
from sportello.operators.samples import Sample
from sportello.plans import delivery, erasure, publication
from sportello.plans.rebuild import (
    CUSTOMER_MART,
    FLOW_MART,
    PACKAGE_MART,
    Settings,
    is_in_sync_with_raw_copies,
    rebuild,
)
from sportello.session import clone_session
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import Warehouse
from tests.awkward_bank import generate_edge_case_tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
    write_bank,
)
from tests.test_upkeep import assert_matches_full_rebuild


@pytest.fixture
def session(cluster_spark, awkward, monkeypatch):
    """Return a session that treats the edge-case transactions as a large table."""
    size_bytes = Path(awkward, "movimenti.parquet").stat().st_size
    monkeypatch.setattr(tasks, "TASK_INPUT_BYTES", size_bytes // 4)
    return clone_session(cluster_spark, {"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def scans(session, monkeypatch) -> list[str]:
    """Record the table name for each raw or warehouse scan triggered by a write or collect."""
    scanned_tables = []
    df_class = type(session.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect

    def record_scans(df: DataFrame) -> None:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                paths = leaf.relation().location().rootPaths().mkString("", " ", " ")
                scanned_tables.extend(
                    re.findall(r"/(\w+)(?:\.parquet|/[0-9a-f]{32}) ", paths)[:1]
                )

    def write_spy(writer: DataFrameWriter, path: str) -> None:
        record_scans(writer._df)
        original_write(writer, path)

    def collect_spy(df: DataFrame) -> list:
        record_scans(df)
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(df_class, "collect", collect_spy)
    return scanned_tables


def test_deliveries_share_sample_and_read_open_aggregates_once(session, awkward, scans):
    mart_df = delivery.run_warehouse_delivery_load(session, awkward, deliveries=2)
    assert_matches_definition(mart_df, "warehouse_delivery_load", awkward)
    # One scan for the sample, three for the initial build, two per delivery (activity, history).
    assert scans.count("movimenti") == 1 + 3 + 2 * 2
    # Four scans per delivery: hot customers, open aggregates, mart totals and active customers.
    assert scans.count(delivery.CUSTOMER_MONTHS) == 2 * 4


def test_transaction_only_and_cdc_only_deliveries_match_full_rebuild(session, tmp_path):
    tables = generate_edge_case_tables()
    new_transaction = dict(movimento_id=1, conto_id=100, stato="COMPLETATO")
    # Synthetic input: a duplicated line with no date or amount, and a null line.
    raw_lines = ["1;100;;;;;;COMPLETATO", "1;100;;;;;;COMPLETATO", None]
    tables["movimenti_tracciato"] = [
        dict(riga_id=line_id, nome_file="a.txt", riga=line)
        for line_id, line in enumerate(raw_lines)
    ]
    tables["clienti_variazioni"] = 2 * [
        dict(
            variazione_id=customer_id,
            variato_il="2024-09-01",
            operazione=operation,
            cliente_id=customer_id,
        )
        for customer_id, operation in ((1, "U"), (2, "D"), (98, "I"), (99, "I"))
    ]
    raw = RawLayer(session, write_bank(tmp_path / "extract", **tables))
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    lines_df = raw.transaction_lines
    changes_df = raw.customer_changes
    delivery.ingest_delivery(
        raw, warehouse, lines_df, changes_df.limit(0), EXTRACT_DATE
    )
    delivery.ingest_delivery(
        raw, warehouse, lines_df.limit(0), changes_df, EXTRACT_DATE
    )

    tables["movimenti"] += [new_transaction, new_transaction]
    tables["clienti"] = [row for row in tables["clienti"] if row["cliente_id"] > 2]
    tables["clienti"] += [dict(cliente_id=customer_id) for customer_id in (1, 98, 99)]
    assert_matches_full_rebuild(warehouse, write_bank(tmp_path / "current", **tables))


def test_sample_detects_key_that_is_hot_only_in_appended_rows(session):
    base_df = session.range(5_000).toDF("key")
    appended_df = session.range(5_000).selectExpr("7L AS key")
    sample = Sample(base_df, 0.1)
    assert salt_hot_keys(base_df, base_df, ["key"], 4, sample)[2] == ["key"]
    _, replicated_df, _ = salt_hot_keys(
        base_df.union(appended_df), base_df, ["key"], 4, sample.including(appended_df)
    )
    assert collect_rows(replicated_df.filter("_salt > 0").select("key").distinct()) == [
        (7,)
    ]


@pytest.mark.parametrize("sampled", ["true", "false", "id % 3 = 1"])
def test_encoded_join_preserves_null_duplicate_and_unsampled_values(session, sampled):
    fact_df = session.range(300).selectExpr(
        "id", "nullif(id % 3, 0) AS key", "nullif(string(id % 3), '2') AS label"
    )
    sample = Sample(fact_df.filter(sampled), 0.5)
    dim_df = session.range(2).selectExpr("id AS key", "1")

    def join_dimension(df: DataFrame) -> DataFrame:
        return lookup_join(df, dim_df, ["key"], "left", sample=sample)

    expected_df = fact_df.join(dim_df, "key", "left")
    joined_df = apply_with_dictionary_encoding(
        fact_df, ["label"], join_dimension, sample
    ).select(expected_df.columns)
    assert_same_rows(collect_rows(joined_df), collect_rows(expected_df))


@pytest.mark.parametrize("values", [0, 5, 1_500])
def test_precomputed_value_domain_filters_without_extra_scan(
    session, scans, tmp_path, values
):
    keys_df = session.range(2_000).selectExpr("nullif(id, 0) AS key")
    affected_keys_df = Warehouse(session, str(tmp_path)).replace(
        "touched", keys_df.sort("key").limit(values)
    )
    domain = get_value_domain(affected_keys_df, "key")
    initial_scan_count = len(scans)
    filtered_df = filter_by_matching_values(
        keys_df.union(keys_df), affected_keys_df, "key", domain
    )
    assert len(scans) == initial_scan_count
    assert_same_rows(collect_rows(filtered_df), 2 * collect_rows(affected_keys_df))


def make_bank_with_deletions(*customer_ids: int) -> dict[str, list[dict]]:
    deletions = [
        dict(
            variazione_id=customer_id,
            variato_il="2024-09-01",
            operazione="D",
            cliente_id=customer_id,
        )
        for customer_id in customer_ids
    ]
    return generate_edge_case_tables() | {erasure.CHANGE_LOG: 2 * deletions}


def assert_matches_rebuild_from_raw_copies(warehouse: Warehouse, folder: Path) -> None:
    raw_copies = {
        name: warehouse.read(name).toArrow().to_pylist()
        for name in erasure.COPIED_TABLES
    }
    assert_matches_full_rebuild(warehouse, write_bank(folder, **raw_copies))


def test_erasure_does_not_rebuild_unaffected_customers(session, scans, tmp_path):
    source = write_bank(tmp_path / "source", **make_bank_with_deletions(1, 5, 98))
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    counts_df = erasure.run_customer_erasure(session, source, warehouse.root)
    # One scan for the copy, three for the initial build, one each for count, sample and erasure.
    assert scans.count("movimenti") == 1 + 3 + 3
    assert_matches_definition(counts_df, "customer_erasure", source)
    assert_matches_rebuild_from_raw_copies(warehouse, tmp_path / "remaining")
    marts = (CUSTOMER_MART, PACKAGE_MART, FLOW_MART)
    assert len({warehouse.read(mart).first().etl_loaded_at for mart in marts}) == 1

    assert is_in_sync_with_raw_copies(warehouse)
    mart = warehouse.read(CUSTOMER_MART)
    warehouse.merge(CUSTOMER_MART, mart.select("cliente_id").limit(1), mart.limit(0))
    assert not is_in_sync_with_raw_copies(warehouse)


@pytest.mark.parametrize(
    "case", ["grown copy", "partial build", "account of two owners"]
)
def test_erasure_runs_full_rebuild_when_deletes_are_insufficient(
    spark, warehouse, tmp_path, case
):
    tables = make_bank_with_deletions(1)
    if case == "account of two owners":
        tables["conti"].append(dict(conto_id=100, cliente_id=2))
    raw = RawLayer(spark, write_bank(tmp_path / "source", **tables))
    for table in erasure.COPIED_TABLES:
        warehouse.replace(table, raw.read(table))
    cutoff = datetime(2024, 1, 1) if case == "partial build" else None
    rebuild(
        RawLayer(spark, warehouse.root), warehouse, Settings(EXTRACT_DATE), until=cutoff
    )
    if case == "grown copy":
        warehouse.append("movimenti", raw.transactions)
    erasure.erase_deleted_customers(warehouse)
    assert_matches_rebuild_from_raw_copies(warehouse, tmp_path / "remaining")


@pytest.mark.parametrize(
    "late", [{}, {"registrato_il": "2024-08-15"}], ids=["some", "all"]
)
def test_published_versions_share_sample_regardless_of_late_rows(
    session, scans, tmp_path, late
):
    tables = generate_edge_case_tables()
    tables["movimenti"] = [row | late for row in 2 * tables["movimenti"]]
    source = write_bank(tmp_path, **tables)
    totals_df = publication.run_warehouse_catalog_publish(session, source)
    assert_matches_definition(totals_df, "warehouse_catalog_publish", source)
    # One scan for the sample and two per published version (activity, enrichment).
    assert scans.count("movimenti") == 1 + 2 * 2
