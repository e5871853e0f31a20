"""Incremental refresh of flows by calendar month and segment."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sportello.functions.dates import truncate_to_month
from sportello.functions.predicates import is_completed
from sportello.marts.flow_ledger import aggregate_segment_totals, build_ledger_entries
from sportello.sources.arrivals import Arrivals
from sportello.sources.layouts import monthly_layout
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MONTHLY_FLOWS = "dm_flussi_mensili"
MONTHLY_LEDGER = "stg_flussi_mensili_cliente"


def refresh_monthly_flows(
    raw: RawLayer, warehouse: Warehouse, until: datetime | None = None
) -> None:
    """Merge transactions that arrived since the last call into their transaction month's totals.

    The first call does a full build; ``num_nuovi`` counts the rows added since. A modified or
    deleted transaction file, or a change to accounts or customers, also triggers a full build, as
    it can affect any month. Each load is committed to the ledger and then applied to the totals.
    If the job is interrupted between the two steps, the next call applies the pending load first.
    """
    _apply_latest_load(warehouse)
    metadata = warehouse.notes(MONTHLY_LEDGER)
    previous_snapshot = Arrivals.load(raw, "movimenti", warehouse, metadata.get("read"))
    current_snapshot = Arrivals.now(raw, "movimenti", until)
    accounts = Arrivals.now(raw, "conti")
    customers = Arrivals.now(raw, "clienti")
    dimension_snapshots = [accounts.save(warehouse), customers.save(warehouse)]
    is_full_build = metadata.get(
        "owners"
    ) != dimension_snapshots or not current_snapshot.extends(previous_snapshot)
    if current_snapshot == previous_snapshot and not is_full_build:
        return
    if is_full_build and metadata:
        log.warning("raw files have changed; rebuilding %s", MONTHLY_FLOWS)

    transactions = (
        current_snapshot.rows()
        if is_full_build
        else current_snapshot.since(previous_snapshot)
    ).filter(is_completed())
    transactions = transactions.withColumn("mese", truncate_to_month("data_operazione"))
    layout = monthly_layout("mese")
    ledger = (
        None
        if is_full_build
        else warehouse.read(MONTHLY_LEDGER, layout.partitions_of(transactions))
    )
    entries = build_ledger_entries(
        transactions, accounts.rows(), customers.rows(), "mese", ledger
    )
    metadata = {
        "read": current_snapshot.save(warehouse),
        "owners": dimension_snapshots,
        "is_build": is_full_build,
    }
    if is_full_build:
        warehouse.replace(MONTHLY_LEDGER, entries, layout, metadata)
    else:
        warehouse.append(MONTHLY_LEDGER, entries, layout, metadata, resumable=True)
    _apply_latest_load(warehouse)


def _apply_latest_load(warehouse: Warehouse) -> None:
    """Apply the latest ledger load to the monthly totals, unless it has already been applied."""
    metadata = warehouse.notes(MONTHLY_LEDGER)
    if warehouse.notes(MONTHLY_FLOWS) == metadata:
        return
    if metadata["is_build"]:
        entries = warehouse.read(MONTHLY_LEDGER).withColumn(
            "num_nuovi", lit(0).cast("long")
        )
        totals = aggregate_segment_totals([entries.drop("num_digitali")], "mese")
        warehouse.replace(MONTHLY_FLOWS, totals, monthly_layout("mese"), metadata)
        return
    entries, months = warehouse.last_write(MONTHLY_LEDGER)
    new_entries = entries.drop("num_digitali").withColumn(
        "num_nuovi", col("num_movimenti")
    )
    totals = aggregate_segment_totals(
        [warehouse.read(MONTHLY_FLOWS, months), new_entries], "mese"
    )
    warehouse.replace_partitions(
        MONTHLY_FLOWS, totals, monthly_layout("mese"), months, metadata
    )


def run_monthly_flows_incremental_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_build_until: datetime = datetime(2024, 7, 15),
) -> DataFrame:
    """Build the monthly flows if missing, then incrementally load newer transactions."""
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    if not warehouse.exists(MONTHLY_LEDGER):
        refresh_monthly_flows(raw, warehouse, first_build_until)
    refresh_monthly_flows(raw, warehouse)
    return warehouse.read(MONTHLY_FLOWS)
