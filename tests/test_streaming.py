"""Test streams interrupted during or just after a micro-batch and resumed with new input."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit
from sportello.sources.layouts import PartitionLayout, sorted_layout
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import SORTED_PAGE_ROWS, StaleTableError
from sportello.streaming import (
    bursts,
    complaints,
    kpis,
    outages,
    tables,
    timeouts,
    transactions,
)
from sportello.streaming.feed import process_available_batches, read_feed
from tests.support import (
    append_raw_files,
    collect_rows,
    count_scanned_rows,
    write_bank,
)

# Maps each stream to the last table a micro-batch writes, after its state has been committed.
FINAL_OUTPUT_TABLES = {
    "stream_enriched_transactions": transactions.ENRICHED_TRANSACTIONS,
    "stream_transaction_dedup": transactions.DEDUPLICATED_TRANSACTIONS,
    "stream_daily_segment_flows": kpis.DAILY_FLOWS,
    "stream_customer_engagement": f"{kpis.ENGAGEMENT}_20240830",
    "stream_complaint_risk_alerts": complaints.RISK_ALERTS,
    "stream_complaints_after_rejections": complaints.COMPLAINT_CAUSES,
    "stream_channel_rejection_rates": outages.REJECTION_RATES,
    "stream_card_bursts": bursts.CARD_BURSTS,
    "stream_pending_timeouts": timeouts.PENDING_TIMEOUTS,
}
MIDNIGHT = datetime(2024, 3, 1)


def test_single_file_source_is_replayed_exactly_once_across_batches(
    spark, awkward, warehouse
):
    raw, batch_sizes = RawLayer(spark, awkward), []
    for _ in range(2):
        feed = read_feed(raw, "reclami", warehouse)
        process_available_batches(
            feed,
            warehouse,
            "sizes",
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
        )
    assert len(batch_sizes) == 3 and sum(batch_sizes) == raw.complaints.count()


def test_modified_single_file_source_is_rejected(spark, warehouse, tmp_path):
    raw = RawLayer(spark, write_bank(tmp_path, reclami=[{"reclamo_id": 1}]))
    read_feed(raw, "reclami", warehouse)
    write_bank(tmp_path, reclami=[{"reclamo_id": 1}, {"reclamo_id": 2}])
    with pytest.raises(StaleTableError, match="further files of a folder"):
        read_feed(raw, "reclami", warehouse)


@pytest.mark.parametrize("history", [20_000, 400_000])
def test_small_batch_state_scan_is_bounded_regardless_of_history_size(
    spark, warehouse, history
):
    table = tables.AppendOnlyTable(warehouse, "journal", sorted_layout("key"))
    permuted_key = (col("id") * 7919 % history).alias("key")
    table.append(spark.range(history, numPartitions=1).select(permuted_key), 0)
    matched_df = table.matching(spark.range(5, 20_000, 9_000).toDF("key"), "key")
    assert count_scanned_rows(matched_df) <= 3 * 2 * SORTED_PAGE_ROWS
    assert sorted(collect_rows(matched_df)) == [(5,), (9_005,), (18_005,)]


def test_append_only_table_without_reducer_compacts_small_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 4)
    table = tables.AppendOnlyTable(warehouse, "journal")
    for batch_id in (0, 1, 2, 3, 4, 4):
        last_write = table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert len(warehouse.paths("journal")) == 3
    assert (collect_rows(last_write.rows), table.read().count()) == ([(4,)], 5)


def test_late_payment_merges_two_sessions_across_midnight(spark, warehouse, tmp_path):
    def ingest_and_get_bursts(*offsets_seconds: int) -> list[tuple]:
        payment = dict(conto_id=1, tipo_operazione="PAGAMENTO_CARTA")
        rows = [
            dict(payment, registrato_il=MIDNIGHT + timedelta(seconds=offset))
            for offset in offsets_seconds
        ]
        source = append_raw_files(tmp_path, movimenti=rows)
        burst_rows = bursts.run_stream_card_bursts(
            spark, source, warehouse.root
        ).collect()
        return [
            ((row.fine - row.inizio).seconds, row.num_pagamenti) for row in burst_rows
        ]

    assert ingest_and_get_bursts(-700, -600, 600, 1201) == []
    assert ingest_and_get_bursts(0) == [(1300, 4)]


def test_late_settlement_retracts_timeout(spark, warehouse, tmp_path):
    def ingest_and_get_overdue_ids(*events: tuple[int, str, int]) -> list[int]:
        rows = [
            dict(
                movimento_id=transaction_id,
                stato=status,
                registrato_il=MIDNIGHT + timedelta(hours=hours),
            )
            for transaction_id, status, hours in events
        ]
        source = append_raw_files(tmp_path, movimenti=rows)
        overdue_df = timeouts.run_stream_pending_timeouts(spark, source, warehouse.root)
        return [row.movimento_id for row in overdue_df.collect()]

    assert ingest_and_get_overdue_ids(
        (1, "IN_ATTESA", -1), (2, "IN_ATTESA", 0), (3, None, 72)
    ) == [1]
    assert ingest_and_get_overdue_ids((1, "COMPLETATO", 71)) == []


def test_upsert_table_retains_latest_rows_across_compactions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    table = tables.UpsertTable(warehouse, "live", ["id"])
    for batch_id in (0, 1, 2, 2):
        table.upsert(
            spark.range(batch_id, 3).withColumn("seen", lit(batch_id)), batch_id
        )
    assert sorted(collect_rows(table.read())) == [(0, 0), (1, 1), (2, 2)]
    assert warehouse.read("live").count() == 4


def test_compaction_rewrites_only_active_partitions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 3)
    table = tables.AppendOnlyTable(
        warehouse, "journal", PartitionLayout(col("id")), tables.unchanged
    )
    table.append(spark.range(2), 0)
    inactive_partition_paths = warehouse.paths("journal", [0])
    for batch_id in (1, 2, 3):
        table.append(spark.range(1, 2), batch_id)
    assert warehouse.paths("journal", [0]) == inactive_partition_paths
    assert len(warehouse.paths("journal", [1])) == 2
    assert sorted(collect_rows(table.read())) == [(0,)] + [(1,)] * 4


def test_append_rejects_stale_batch_id_after_checkpoint_loss(spark, warehouse):
    table = tables.AppendOnlyTable(warehouse, "journal")
    table.append(spark.range(1), 5)
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        table.append(spark.range(1), 0)
