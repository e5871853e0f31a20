"""Tests for loads and merges: idempotency, out-of-order batches and failure recovery."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sportello.functions.predicates import recorded_before
from sportello.ingest import change_log, file_load, upsert
from sportello.sources.raw import RawLayer
from tests.support import (
    assert_matches_definition,
    collect_rows,
    stopped_at_commit,
    write_bank,
)

# Synthetic input lines, most of them intentionally malformed.
EXPECTED_STATUS_BY_LINE = {
    " 01 ;2;2024-02-29; prelievo ;;ATM;-0.5;OK": "OK",
    None: "EMPTY",
    "   ": "EMPTY",
    "\t": "FIELD_COUNT",
    '1;2;;;"a;b";;;': "FIELD_COUNT",
    "movimento_id;;;;;;;": "HEADER",
    "1;;;;;;;": "BAD_ID",
    "1\n;2;;;;;;": "BAD_ID",
    "1;2;2023-02-29;;;;1,5;": "BAD_DATE",
    "1;2;1899-12-31;;;;;": "BAD_DATE",
    "1;2;;;;;1,5;": "BAD_AMOUNT",
    "1;2;;;;;12345678901234567;": "BAD_AMOUNT",
}


def test_parse_lines_reports_first_validation_error(spark):
    parsed_rows = file_load.parse_lines(
        spark.createDataFrame(zip(EXPECTED_STATUS_BY_LINE), "riga string")
    ).collect()
    assert {row.riga: row.verdetto for row in parsed_rows} == EXPECTED_STATUS_BY_LINE
    expected_fields = (
        1,
        2,
        date(2024, 2, 29),
        "prelievo",
        None,
        "ATM",
        Decimal("-0.5"),
        "OK",
    )
    assert [row[2:] for row in parsed_rows] == [expected_fields] + [(None,) * 8] * (
        len(EXPECTED_STATUS_BY_LINE) - 1
    )


def test_file_is_loaded_exactly_once_after_failure(spark, awkward, warehouse):
    lines_df = RawLayer(spark, awkward).transaction_lines
    file_load.load_files(warehouse, lines_df.filter(col("nome_file") == "a.txt"))
    with stopped_at_commit(file_load.QUARANTINE_TABLE):
        file_load.load_files(warehouse, lines_df)
    file_load.load_files(warehouse, lines_df)
    file_load.load_files(
        warehouse, lines_df.withColumn("riga_id", col("riga_id") + 1000)
    )

    assert_matches_definition(
        file_load.build_load_report(warehouse), "transaction_file_load", awkward
    )
    quarantined_df = warehouse.read(file_load.QUARANTINE_TABLE).select(lines_df.columns)
    assert set(collect_rows(quarantined_df)) < set(collect_rows(lines_df))


def test_upsert_is_idempotent_and_order_independent(spark, awkward, warehouse):
    transactions_df = RawLayer(spark, awkward).transactions
    is_old = recorded_before(datetime(2024, 1, 1))
    upsert.merge_transactions(warehouse, transactions_df.filter(~is_old))
    with stopped_at_commit(upsert.CURRENT_TRANSACTIONS):
        upsert.merge_transactions(warehouse, transactions_df.filter(is_old))
    for _ in range(2):
        upsert.merge_transactions(warehouse, transactions_df.filter(is_old))
        current_df = warehouse.read(upsert.CURRENT_TRANSACTIONS)
        assert_matches_definition(current_df, "transaction_upsert", awkward)


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, warehouse, tmp_path):
    versions = [(1, "2024-01-05"), (2, "2024-02-05"), (2, "2024-03-05")]
    rows = [
        dict(movimento_id=transaction_id, registrato_il=day)
        for transaction_id, day in versions
    ]
    transactions_df = RawLayer(spark, write_bank(tmp_path, movimenti=rows)).transactions
    is_old = recorded_before(datetime(2024, 3, 1))
    upsert.merge_transactions(warehouse, transactions_df.filter(is_old))
    january_paths = warehouse.paths(upsert.CURRENT_TRANSACTIONS, [202401])
    upsert.merge_transactions(warehouse, transactions_df.filter(~is_old))
    assert warehouse.partitions(upsert.CURRENT_TRANSACTIONS) == [202401, 202403]
    assert warehouse.paths(upsert.CURRENT_TRANSACTIONS, [202401]) == january_paths


def test_change_log_merge_is_idempotent_after_failure(spark, awkward, warehouse):
    with stopped_at_commit(change_log.CURRENT_CUSTOMERS, after=1):
        change_log.run_customer_change_merge(spark, awkward, warehouse.root)
    for _ in range(2):
        customers_df = change_log.run_customer_change_merge(
            spark, awkward, warehouse.root
        )
        assert_matches_definition(customers_df, "customer_change_merge", awkward)


def test_history_ignores_no_op_updates_and_closes_version_on_delete(spark, tmp_path):
    days = [date(2024, 1, day) for day in (1, 2, 3, 3, 4, 5)]
    events = zip(days, "IUUUDU", ["A", "A", "X", "B", None, "B"])
    changes = [
        dict(
            variazione_id=change_id,
            cliente_id=1,
            variato_il=day,
            operazione=operation,
            segmento=segment,
        )
        for change_id, (day, operation, segment) in enumerate(events)
    ]
    source = write_bank(tmp_path, clienti_variazioni=changes)
    history_df = change_log.run_customer_profile_history(spark, source).orderBy(
        "versione"
    )
    periods_df = history_df.select(
        "versione", "segmento", F.day("valido_dal"), F.day("valido_al")
    )
    assert collect_rows(periods_df) == [
        (1, "A", 1, 3),
        (2, "B", 3, 4),
        (3, "B", 5, None),
    ]
