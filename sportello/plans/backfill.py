"""Backfill of month-end customer engagement snapshots, since the daily rebuild keeps no history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sportello.clock import EXTRACT_DATE, last_month_end, month_end
from sportello.marts.snapshots import engagement_snapshots
from sportello.sources.layouts import monthly_layout, month_partition
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import Warehouse

SNAPSHOTS_TABLE = "dm_engagement_fine_mese"


def backfill_engagement(
    raw: RawLayer,
    warehouse: Warehouse,
    months: Sequence[date],
    redo: bool = False,
    months_per_pass: int = 12,
) -> list[date]:
    """Write a month-end snapshot for each of `months` and return the dates written.

    Each snapshot is a partition. Existing partitions are skipped unless `redo` is set.
    Each batch of snapshots is computed in one pass over the transactions and committed together.
    """
    existing_partitions = set(warehouse.notes(SNAPSHOTS_TABLE).get("months", []))
    requested_dates = sorted({month_end(day) for day in months})
    pending_dates = [
        day
        for day in requested_dates
        if redo or month_partition(day) not in existing_partitions
    ]
    layout = monthly_layout("data_snapshot", rebalance=False)
    for start in range(0, len(pending_dates), months_per_pass):
        batch_dates = pending_dates[start : start + months_per_pass]
        snapshots = engagement_snapshots(
            raw.customers, raw.accounts, raw.transactions, batch_dates
        )
        batch_partitions = [month_partition(day) for day in batch_dates]
        existing_partitions.update(batch_partitions)
        warehouse.replace_partitions(
            SNAPSHOTS_TABLE,
            snapshots,
            layout,
            batch_partitions,
            {"months": sorted(existing_partitions)},
        )
    return pending_dates


def run_engagement_month_end_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Backfill missing engagement snapshots for the last twelve month ends."""
    warehouse = Warehouse(spark, target)
    months = [month_end(last_month_end(as_of), -months_ago) for months_ago in range(12)]
    backfill_engagement(RawLayer(spark, source), warehouse, months)
    return warehouse.read(SNAPSHOTS_TABLE)
