"""Upsert the latest version of each transaction as settlements, reversals and corrections arrive."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, xxhash64

from sportello.operators.joins import find_hot_key_shares
from sportello.operators.ordered import top_n_per_group
from sportello.operators.tasks import (
    exceeds_default_partitions,
    repartition_if_large,
    estimate_num_tasks,
)
from sportello.sources.arrivals import Arrivals
from sportello.sources.layouts import monthly_layout
from sportello.sources.raw import RawLayer
from sportello.sources.scratch import materialize
from sportello.sources.warehouse import CommitMetadata, Warehouse

CURRENT_TRANSACTIONS = "movimenti_correnti"

# Break ties between versions with the same timestamp by these columns, in ascending order.
TIE_BREAKERS = (
    "stato",
    "importo",
    "conto_id",
    "data_operazione",
    "tipo_operazione",
    "categoria",
    "canale",
)


def latest_versions(transactions: DataFrame) -> DataFrame:
    """Return the latest record for each transaction id.

    The ordering is total, so the result does not depend on batch arrival order. Most ids have one
    row, so only hot keys large enough to fill a task are deduplicated before the shuffle.
    """
    key_cols = ["movimento_id"]
    order_by = [desc("registrato_il"), *map(asc_nulls_last, TIE_BREAKERS)]
    df = transactions
    if exceeds_default_partitions(df) and (
        hot_keys := find_hot_key_shares(
            df, key_cols, min_share=1 / estimate_num_tasks(df)
        )
    ):
        is_hot_key = xxhash64(*key_cols).isin(*hot_keys)
        df = df.filter(~is_hot_key).unionByName(
            top_n_per_group(df.filter(is_hot_key), key_cols, order_by)
        )
    return top_n_per_group(
        repartition_if_large(df, *key_cols, sized_by=[transactions], in_ranges=True),
        key_cols,
        order_by,
    )


def merge_transactions(
    warehouse: Warehouse,
    batch_df: DataFrame,
    commit_metadata: CommitMetadata | None = None,
) -> None:
    """Upsert a batch: insert new ids and replace superseded versions.

    The table is partitioned by recording month. Revisions arrive soon after their originals, so
    only a few partitions contain ids that match the batch, and only those are rewritten.
    """
    layout = monthly_layout("registrato_il")
    if not warehouse.exists(CURRENT_TRANSACTIONS):
        # Deduplication range-partitions a large batch by id, so skip the second shuffle on write.
        layout = replace(layout, rebalance=not exceeds_default_partitions(batch_df))
        warehouse.replace(
            CURRENT_TRANSACTIONS, latest_versions(batch_df), layout, commit_metadata
        )
        return
    incoming_df = materialize(latest_versions(batch_df))
    # When ids increase over time, this lower bound lets the scan skip older files by their statistics.
    in_range = col("movimento_id") >= incoming_df.select(F.min("movimento_id")).scalar()
    candidates_df = warehouse.read(CURRENT_TRANSACTIONS).filter(in_range)
    matched_df = candidates_df.join(incoming_df, "movimento_id", "left_semi")
    affected_partitions = layout.partitions_of(matched_df.unionByName(incoming_df))
    merged_df = latest_versions(
        warehouse.read(CURRENT_TRANSACTIONS, affected_partitions).unionByName(
            incoming_df
        )
    )
    warehouse.replace_partitions(
        CURRENT_TRANSACTIONS, merged_df, layout, affected_partitions, commit_metadata
    )


def merge_new_files(
    raw: RawLayer, warehouse: Warehouse, until: datetime | None = None
) -> None:
    """Upsert data that arrived since the last call, or reprocess all files if any file changed."""
    checkpoint = warehouse.notes(CURRENT_TRANSACTIONS).get("read")
    previous = Arrivals.load(raw, "movimenti", warehouse, checkpoint)
    current = Arrivals.now(raw, "movimenti", until)
    if current != previous:
        batch_df = (
            current.since(previous) if current.extends(previous) else current.rows()
        )
        merge_transactions(warehouse, batch_df, {"read": current.save(warehouse)})


def run_transaction_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    second_batch_from: datetime = datetime(2024, 8, 1),
) -> DataFrame:
    """Upsert incoming transactions into a table that holds the latest version of each.

    The initial load runs in two batches. Later runs process only new files.
    """
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    if not warehouse.exists(CURRENT_TRANSACTIONS):
        merge_new_files(raw, warehouse, second_batch_from)
    merge_new_files(raw, warehouse)
    return warehouse.read(CURRENT_TRANSACTIONS)
