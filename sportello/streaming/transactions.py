"""Streaming transaction enrichment and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from sportello.functions.predicates import is_completed
from sportello.marts.flows import enriched_transactions
from sportello.operators.joins import filter_by_matching_values
from sportello.operators.tasks import group_by_high_cardinality
from sportello.sources.layouts import monthly_layout
from sportello.sources.raw import RawLayer
from sportello.sources.schemas import TRANSACTION_FIELDS
from sportello.sources.warehouse import Warehouse
from sportello.streaming.feed import process_available_batches, read_feed
from sportello.streaming.tables import AppendOnlyTable, unchanged

ENRICHED_TRANSACTIONS = "live_movimenti_arricchiti"
DEDUPLICATED_TRANSACTIONS = "live_movimenti_unici"


def stream_enriched_transactions(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Append completed transactions with their owner's segment, region and package."""
    sink = AppendOnlyTable(warehouse, ENRICHED_TRANSACTIONS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sink.append(enriched_transactions(batch, accounts, customers), batch_id)

    completed = transactions.filter(is_completed()).select(*TRANSACTION_FIELDS)
    process_available_batches(
        completed, warehouse, ENRICHED_TRANSACTIONS, process_batch
    )
    return sink.read()


def stream_transaction_dedup(
    transactions: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append each distinct transaction row once, no matter how late its duplicates arrive.

    The output table also serves as the deduplication state. Duplicates have the same date, so
    each batch is compared only with stored rows that match its dates and transaction IDs.
    """
    layout = monthly_layout(
        "data_operazione", order=["data_operazione", "movimento_id"]
    )
    sink = AppendOnlyTable(warehouse, DEDUPLICATED_TRANSACTIONS, layout, unchanged)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist().withColumn("stored", lit(False))
        if sink.exists():
            date_matches = sink.matching(
                batch, "data_operazione", layout.partitions_of(batch)
            )
            id_matches = filter_by_matching_values(date_matches, batch, "movimento_id")
            rows = rows.unionByName(id_matches.withColumn("stored", lit(True)))
        deduplicated = group_by_high_cardinality(rows, *batch.columns).agg(
            bool_or("stored").alias("stored")
        )
        sink.append(deduplicated.filter(~col("stored")).drop("stored"), batch_id)
        batch.unpersist()

    process_available_batches(
        transactions.select(*TRANSACTION_FIELDS),
        warehouse,
        DEDUPLICATED_TRANSACTIONS,
        process_batch,
    )
    return sink.read()


def run_stream_enriched_transactions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append incoming completed transactions, with segment, region and package, to a table."""
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    feed = read_feed(raw, "movimenti", warehouse)
    return stream_enriched_transactions(feed, raw.accounts, raw.customers, warehouse)


def run_stream_transaction_dedup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Drop exact duplicates from the transaction feed while keeping revised rows."""
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    return stream_transaction_dedup(read_feed(raw, "movimenti", warehouse), warehouse)
