"""Timeout detection for pending transactions, using the recorded timestamp as event time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from sportello import codes
from sportello.operators.joins import (
    lookup_join,
    with_size_stats,
    filter_by_matching_values,
)
from sportello.sources.layouts import monthly_layout, sorted_layout
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import Warehouse
from sportello.streaming.feed import process_available_batches, read_feed
from sportello.streaming.tables import AppendOnlyTable, unchanged

PENDING_TIMEOUTS = "live_attese"


def stream_pending_timeouts(
    transactions: DataFrame,
    warehouse: Warehouse,
    timeout: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Return the transactions that stayed pending for longer than `timeout` in event time.

    A late-arriving row can move the start or end of a pending interval, which may retract a
    previously reported timeout.
    """
    layout = monthly_layout("at", rebalance=False, order=["movimento_id"])
    statuses = AppendOnlyTable(
        warehouse, f"{PENDING_TIMEOUTS}_stati", layout, unchanged
    )
    intervals = AppendOnlyTable(
        warehouse, PENDING_TIMEOUTS, sorted_layout("movimento_id"), _earliest_bounds
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        appended = statuses.append(batch, batch_id)
        starts = _pending_interval_starts(appended.rows)
        affected = starts
        if intervals.exists():
            affected = starts.unionByName(
                intervals.matching(appended.rows, "movimento_id")
            )
        # Previously stored rows can only close intervals opened by this batch, so skip those
        # older than the batch's earliest event.
        history = filter_by_matching_values(
            statuses.since(appended, "at"), starts, "movimento_id"
        )
        ends = _pending_interval_ends(affected, appended.rows.unionByName(history))
        intervals.append(_earliest_bounds(starts.unionByName(ends)), batch_id)

    is_pending = (col("stato") == codes.PENDING).alias("pending")
    events = transactions.select(
        "movimento_id", col("registrato_il").alias("at"), is_pending
    )
    process_available_batches(events, warehouse, PENDING_TIMEOUTS, process_batch)

    max_event_time = (
        statuses.read(statuses.partitions()[-1:]).select(F.max("at")).scalar()
    )
    deadline = col("in_attesa_dal") + lit(timeout)
    overdue = _earliest_bounds(intervals.read()).filter(
        coalesce("risolto_il", max_event_time) > deadline
    )
    return overdue.select(
        "movimento_id", "in_attesa_dal", deadline.alias("scadenza"), "risolto_il"
    )


def _pending_interval_starts(statuses: DataFrame) -> DataFrame:
    """Return an open-ended interval for each pending row."""
    null_end = lit(None).cast("timestamp_ntz").alias("risolto_il")
    pending = statuses.filter("pending")
    return pending.select("movimento_id", col("at").alias("in_attesa_dal"), null_end)


def _pending_interval_ends(waits: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return a closed interval for each non-pending row at or after its interval's start."""
    starts = with_size_stats(_earliest_bounds(waits).drop("risolto_il"))
    resolutions = statuses.filter(~col("pending")).withColumnRenamed("at", "risolto_il")
    is_valid_end = col("risolto_il") >= col("in_attesa_dal")
    return (
        lookup_join(resolutions, starts, ["movimento_id"])
        .filter(is_valid_end)
        .drop("pending")
    )


def _earliest_bounds(waits: DataFrame) -> DataFrame:
    """Keep the earliest start and end per transaction, as new rows can only move them earlier."""
    return waits.groupBy("movimento_id").agg(
        F.min("in_attesa_dal").alias("in_attesa_dal"),
        F.min("risolto_il").alias("risolto_il"),
    )


def run_stream_pending_timeouts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report the transactions that stayed pending for more than 72 hours."""
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    return stream_pending_timeouts(read_feed(raw, "movimenti", warehouse), warehouse)
