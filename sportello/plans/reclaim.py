"""Reclaim storage by compacting small files and vacuuming superseded data."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from sportello.functions.aggregates import net_flow, coalesce_zero
from sportello.functions.dates import truncate_to_month
from sportello.functions.predicates import recorded_before
from sportello.marts.flows import enriched_transactions
from sportello.operators.frames import split_by_key, union_by_name
from sportello.plans.rebuild import ENRICHED_TRANSACTIONS
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def compact_and_vacuum(warehouse: Warehouse, table: str) -> list[str]:
    """Compact a table and remove the superseded and aborted writes this process made to it.

    Unreferenced directories from other processes are returned but not deleted, since only their
    writer knows whether they are finished. The table stays readable throughout, and an interrupted
    run is safe to retry.
    """
    warehouse.compact(table)
    if skipped_paths := warehouse.remove_unused(table):
        log.warning(
            "unused folders of other runs are left in place: %s",
            ", ".join(skipped_paths),
        )
    return skipped_paths


def read_all_data_files(warehouse: Warehouse, table: str) -> DataFrame:
    """Read every data file under a table's directory, including unreferenced files."""
    reader = warehouse.spark.read.schema(warehouse.read(table).schema)
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
    return reader.options(**options).parquet(f"{warehouse.root}/{table}")


def run_warehouse_storage_reclaim(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_build_until: datetime = datetime(2024, 7, 1),
    second_build_until: datetime = datetime(2024, 8, 1),
    deliveries: int = 3,
) -> DataFrame:
    """Compact and vacuum the enriched transactions; return monthly totals and on-disk row counts.

    If the table is missing, it is first built twice and later rows are appended in `deliveries`
    batches.
    """
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    if not warehouse.exists(ENRICHED_TRANSACTIONS) or "to_deliver" in warehouse.notes(
        ENRICHED_TRANSACTIONS
    ):
        transactions = raw.transactions
        dimensions = (raw.accounts, raw.customers)
        for cutoff in (first_build_until, second_build_until):
            enriched_df = enriched_transactions(
                transactions.filter(recorded_before(cutoff)), *dimensions
            )
            warehouse.replace(
                ENRICHED_TRANSACTIONS, enriched_df, notes={"to_deliver": deliveries}
            )
        new_transactions = transactions.filter(~recorded_before(second_build_until))
        for batch_number, batch_df in enumerate(
            split_by_key(new_transactions, "registrato_il", deliveries), 1
        ):
            metadata = (
                {"to_deliver": deliveries - batch_number}
                if batch_number < deliveries
                else {}
            )
            warehouse.append(
                ENRICHED_TRANSACTIONS,
                enriched_transactions(batch_df, *dimensions),
                notes=metadata,
            )
    compact_and_vacuum(warehouse, ENRICHED_TRANSACTIONS)

    month = truncate_to_month("data_operazione").alias("mese")
    current_by_month = warehouse.read(ENRICHED_TRANSACTIONS).groupBy(month)
    on_disk_by_month = read_all_data_files(warehouse, ENRICHED_TRANSACTIONS).groupBy(
        month
    )
    # Aggregate the distinct count separately to avoid shuffling the other measures per customer.
    measures = [
        current_by_month.agg(count("*").alias("rows"), net_flow().alias("net")),
        current_by_month.agg(count_distinct("cliente_id").alias("customers")),
        on_disk_by_month.agg(count("*").alias("stored")),
    ]
    return (
        union_by_name(measures)
        .groupBy("mese")
        .agg(
            coalesce_zero(F.max("rows")).alias("num_movimenti"),
            coalesce_zero(F.max("customers")).alias("num_clienti_attivi"),
            F.max("net").alias("flusso_netto"),
            coalesce_zero(F.max("stored")).alias("num_righe_su_disco"),
        )
    )
