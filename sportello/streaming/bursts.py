"""Detect card payment bursts by sessionizing payments on their recorded timestamp."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    hour,
    isnotnull,
    lit,
    minute,
)

from sportello.functions import predicates as P
from sportello.functions.aggregates import sum_amount_or_zero
from sportello.functions.dates import timestamp_to_date
from sportello.operators.joins import semi_join
from sportello.sources.layouts import monthly_layout
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import Warehouse
from sportello.streaming.feed import process_available_batches, read_feed
from sportello.streaming.tables import AppendOnlyTable, UpsertTable, unchanged

CARD_BURSTS = "live_raffiche_carta"

# Minimum number of card payments in a burst, and the maximum gap between consecutive payments.
MIN_BURST_PAYMENTS = 3
BURST_GAP_MINUTES = 10


def stream_card_bursts(transactions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Detect card payment bursts per account. A late-arriving payment can merge two sessions.

    Payments in the same ten-minute slot always share a session, so the state has at most 144 rows
    per account and day. Each batch recomputes sessions for the affected account-days. Sessions near
    midnight are retained regardless of size and merged across days on read.
    """
    account_day_keys = ["conto_id", "giorno"]
    layout = monthly_layout("giorno", order=["giorno"])
    slots = AppendOnlyTable(warehouse, f"{CARD_BURSTS}_fasce", layout, unchanged)
    daily_sessions = UpsertTable(warehouse, CARD_BURSTS, account_day_keys)
    is_burst = col("num_pagamenti") >= MIN_BURST_PAYMENTS

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        appended = slots.append(_aggregate_payments_by_slot(batch_df), batch_id)
        same_day_slots = slots.matching(appended.rows, "giorno", appended.partitions)
        affected_slots = semi_join(same_day_slots, appended.rows, account_day_keys)
        sessions = _merge_sessions(affected_slots, account_day_keys)
        daily_sessions.upsert(
            sessions.filter(is_burst | _is_near_day_boundary()), batch_id
        )

    payments = transactions.filter(P.is_card_payment() & isnotnull("conto_id"))
    payment_events = payments.select("conto_id", "registrato_il", "stato", "importo")
    process_available_batches(payment_events, warehouse, CARD_BURSTS, process_batch)
    return _merge_sessions(daily_sessions.read(), ["conto_id"]).filter(is_burst)


def _burst_gap() -> Column:
    return lit(timedelta(minutes=BURST_GAP_MINUTES))


def _is_near_day_boundary() -> Column:
    padded_start = col("inizio") - _burst_gap()
    padded_end = col("fine") + _burst_gap()
    return padded_start.cast("date") != padded_end.cast("date")


def _aggregate_payments_by_slot(payments: DataFrame) -> DataFrame:
    minute_of_day = hour("registrato_il") * 60 + minute("registrato_il")
    slot = floor(minute_of_day / BURST_GAP_MINUTES).alias("slot")
    return (
        payments.groupBy(
            "conto_id", timestamp_to_date("registrato_il").alias("giorno"), slot
        )
        .agg(
            F.min("registrato_il").alias("inizio"),
            F.max("registrato_il").alias("fine"),
            count("*").alias("num_pagamenti"),
            count_if(P.is_rejected()).alias("num_rifiutati"),
            sum_amount_or_zero("importo").alias("tot_importo"),
        )
        .drop("slot")
    )


def _merge_sessions(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sessions in each group that overlap or are within the burst gap of each other."""
    window = Window.partitionBy(*keys).orderBy("inizio")
    max_previous_end = F.max("fine").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_pause", col("inizio") > max_previous_end + _burst_gap()
        )
        .withColumn("run", count_if("after_pause").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("inizio").alias("inizio"),
            F.max("fine").alias("fine"),
            F.sum("num_pagamenti").alias("num_pagamenti"),
            F.sum("num_rifiutati").alias("num_rifiutati"),
            sum_amount_or_zero("tot_importo").alias("tot_importo"),
        )
        .drop("run")
    )


def run_stream_card_bursts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Detect card payment bursts per account as transactions arrive."""
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    return stream_card_bursts(read_feed(raw, "movimenti", warehouse), warehouse)
