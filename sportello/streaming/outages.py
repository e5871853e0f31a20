"""Sliding-window transaction rejection rates per channel, used to detect outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window

from sportello.functions import predicates as P
from sportello.functions.aggregates import safe_divide
from sportello.session import clone_session
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import Warehouse
from sportello.streaming.feed import process_available_batches, read_feed
from sportello.streaming.tables import UpsertTable

REJECTION_RATES = "live_tasso_rifiuti"

# Window state across all channels grows by a few thousand rows a year regardless of transaction
# volume, so a few state store partitions are enough.
WINDOW_STATE_PARTITIONS = 4


def stream_channel_rejection_rates(
    transactions: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Maintain volume and rejection rate per channel over 24-hour windows with a 6-hour slide."""
    rates = UpsertTable(warehouse, REJECTION_RATES, ["inizio", "canale"])

    def process_batch(updated_windows: DataFrame, batch_id: int) -> None:
        if rates.holds(batch_id):
            # Spark commits state while evaluating a batch, so force evaluation even on a replay.
            updated_windows.write.format("noop").mode("append").save()
        rates.upsert(updated_windows, batch_id)

    windows = (
        transactions.groupBy(window("registrato_il", "24 hours", "6 hours"), "canale")
        .agg(
            count("*").alias("num_movimenti"),
            count_if(P.is_rejected()).alias("num_rifiutati"),
        )
        .select(
            col("window.start").alias("inizio"),
            col("window.end").alias("fine"),
            "canale",
            "num_movimenti",
            "num_rifiutati",
            safe_divide("num_rifiutati", "num_movimenti").alias("tasso_rifiuto"),
        )
    )
    process_available_batches(
        windows, warehouse, REJECTION_RATES, process_batch, output_mode="update"
    )
    return rates.read()


def run_stream_channel_rejection_rates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Monitor each channel's transaction rejection rate over sliding windows."""
    warehouse = Warehouse(spark, target)
    session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(WINDOW_STATE_PARTITIONS)}
    )
    feed = read_feed(RawLayer(session, source), "movimenti", warehouse)
    return stream_channel_rejection_rates(feed, warehouse)
