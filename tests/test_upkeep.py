"""Test warehouse state after delivery loads, erasure and cleansing, including interrupted runs."""

from operator import itemgetter

import pytest
from pyspark.sql.functions import col

from sportello.clock import EXTRACT_DATE
from sportello.definitions import load_sql_definitions
from sportello.ingest.cleansing import run_raw_layer_cleansing
from sportello.plans import delivery, erasure
from sportello.plans.rebuild import (
    CUSTOMER_MART,
    ENRICHED_TRANSACTIONS,
    FLOW_MART,
    PACKAGE_MART,
    run_package_performance_rebuild,
)
from sportello.plans.reclaim import read_all_data_files
from sportello.session import execute_in_parallel
from sportello.sources.raw import RawLayer
from sportello.sources.schemas import (
    CUSTOMERS_SCHEMA,
    EXTRACT_TABLES,
    TRANSACTION_FIELDS,
)
from sportello.sources.warehouse import StaleTableError
from tests.awkward_bank import generate_edge_case_tables
from tests.support import (
    assert_matches_definition,
    run_query,
    stopped_at_commit,
    write_bank,
)

DEFINITIONS = {
    "stg_cliente_conti": "customer_account_kpis",
    "stg_cliente_movimenti": "customer_transaction_kpis",
    "stg_cliente_reclami": "customer_complaint_kpis",
    "stg_cliente_categoria_spesa": "customer_top_spend_category",
    "stg_pacchetto_clienti": "package_customer_kpis",
    "stg_pacchetto_reclami": "package_complaint_kpis",
    ENRICHED_TRANSACTIONS: "enriched_transactions",
    CUSTOMER_MART: "customer_360_rebuild",
    PACKAGE_MART: "package_performance_rebuild",
    FLOW_MART: "monthly_segment_flows_rebuild",
}


def assert_matches_full_rebuild(warehouse, source: str) -> None:
    def assert_table_matches(table: str) -> None:
        assert_matches_definition(warehouse.read(table), DEFINITIONS[table], source)

    execute_in_parallel(warehouse.spark, assert_table_matches, DEFINITIONS)


def test_interrupted_and_replayed_deliveries_match_rebuild(
    spark, awkward, warehouse, tmp_path
):
    raw = RawLayer(spark, awkward)
    lines = raw.transaction_lines
    changes = raw.customer_changes
    latest_batch = lines.filter("nome_file = 'b.txt'"), changes.filter(
        "variazione_id > 150"
    )
    with stopped_at_commit(CUSTOMER_MART, after=1):
        delivery.ingest_delivery(raw, warehouse, *latest_batch, EXTRACT_DATE)
    delivery.ingest_delivery(raw, warehouse, lines, changes, EXTRACT_DATE)
    versions = list(map(warehouse.version, DEFINITIONS))
    delivery.run_warehouse_delivery_load(spark, awkward, warehouse.root)
    assert list(map(warehouse.version, DEFINITIONS)) == versions

    tables = generate_edge_case_tables()
    definitions = load_sql_definitions()
    merged_rows = run_query(awkward, definitions["customer_change_merge"])
    loaded_rows = run_query(awkward, definitions["transaction_file_load"])
    tables["clienti"] = [dict(zip(CUSTOMERS_SCHEMA, row)) for row in merged_rows]
    valid_rows = [fields for _, _, status, *fields in loaded_rows if status == "OK"]
    tables["movimenti"] += [
        dict(zip(TRANSACTION_FIELDS, fields)) for fields in valid_rows
    ]
    updated_source = write_bank(tmp_path / "current", **tables)
    assert_matches_full_rebuild(warehouse, updated_source)
    with pytest.raises(StaleTableError, match="not built from this extract"):
        delivery.run_warehouse_delivery_load(spark, updated_source, warehouse.root)


def test_interrupted_erasure_resumes_and_purges_customer_data(
    spark, awkward, warehouse, tmp_path
):
    with stopped_at_commit("conti", after=1, committed=True):
        erasure.run_customer_erasure(spark, awkward, warehouse.root)
    counts_df = erasure.run_customer_erasure(spark, awkward, warehouse.root)
    assert_matches_definition(counts_df, "customer_erasure", awkward)

    tables = generate_edge_case_tables()
    change_log = sorted(
        tables[erasure.CHANGE_LOG], key=itemgetter("variato_il", "variazione_id")
    )
    latest_ops = {row["cliente_id"]: row["operazione"] for row in change_log}
    erased_ids = [
        customer_id for customer_id, operation in latest_ops.items() if operation == "D"
    ]
    account_ids = [
        row["conto_id"] for row in tables["conti"] if row["cliente_id"] in erased_ids
    ]
    assert account_ids
    for table in ("clienti", "conti", "reclami"):
        tables[table] = [
            row for row in tables[table] if row.get("cliente_id") not in erased_ids
        ]
    assert_matches_full_rebuild(warehouse, write_bank(tmp_path / "remaining", **tables))

    def count_unpurged(table: str) -> int:
        key, ids = (
            ("conto_id", account_ids)
            if table == "movimenti"
            else ("cliente_id", erased_ids)
        )
        stored_df = read_all_data_files(warehouse, table)
        return (
            stored_df.filter(col(key).isin(ids)).count()
            if key in stored_df.columns
            else 0
        )

    assert not any(
        execute_in_parallel(
            spark, count_unpurged, [*erasure.COPIED_TABLES, *DEFINITIONS]
        )
    )
    rerun = erasure.erase_deleted_customers(warehouse).collect()
    assert all(
        row.num_prima == row.num_dopo and not row.num_clienti_cancellati
        for row in rerun
    )

    other_run_dir = tmp_path / "warehouse" / "clienti" / ("a" * 32)
    other_run_dir.mkdir()
    with pytest.raises(erasure.IncompleteErasureError, match=other_run_dir.name):
        erasure.erase_deleted_customers(warehouse)
    assert other_run_dir.exists()


def test_cleansing_is_idempotent_and_produces_valid_source(
    spark, awkward, warehouse, tmp_path
):
    run_raw_layer_cleansing(spark, awkward, warehouse.root)
    rerun = run_raw_layer_cleansing(spark, warehouse.root).collect()
    assert rerun and all(
        row.num_lette == row.num_scritte and not row.num_corrette for row in rerun
    )

    for table in EXTRACT_TABLES:
        RawLayer(spark, warehouse.root).check_schema(table)
    cleansed = {
        table: warehouse.read(table).toArrow().to_pylist() for table in EXTRACT_TABLES
    }
    mart_df = run_package_performance_rebuild(spark, warehouse.root)
    cleansed_source = write_bank(tmp_path / "cleansed", **cleansed)
    assert_matches_definition(mart_df, "package_performance_rebuild", cleansed_source)
