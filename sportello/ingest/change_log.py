"""Customer change data capture (CDC): merge changes into the customer table and build history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, hour, struct, unix_date, when

from sportello.clock import EXTRACT_DATE, start_of_next_day
from sportello.functions.aggregates import coalesce_zero
from sportello.functions.dates import timestamp_to_date, timestamp_ntz_literal
from sportello.functions.predicates import is_deletion
from sportello.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    top_n_per_group,
)
from sportello.operators.owners import filter_by_customers
from sportello.sources.arrivals import Arrivals
from sportello.sources.customer_table import CustomerTable
from sportello.sources.raw import RawLayer
from sportello.sources.schemas import CHANGE_LOG, CUSTOMERS_SCHEMA
from sportello.sources.scratch import materialize
from sportello.sources.warehouse import CommitMetadata, Warehouse

CURRENT_CUSTOMERS = "clienti_correnti"
CUSTOMER_HISTORY = "clienti_storico"
TRACKED_COLUMNS = ("stato", "segmento", "pacchetto_id")


def filter_changes_after(changes: DataFrame, extract_date: date) -> DataFrame:
    """Return the changes effective after the end-of-day snapshot taken on `extract_date`."""
    return changes.filter(
        col("variato_il") >= timestamp_ntz_literal(start_of_next_day(extract_date))
    )


def get_latest_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest change per customer and `extra_keys`, by effective time, then change ID."""
    order_by = [desc("variato_il"), desc("variazione_id")]
    return top_n_per_group(changes, ["cliente_id", *extra_keys], order_by)


def get_current_profiles(changes: DataFrame) -> DataFrame:
    """Filter out deletes and project the remaining changes onto the customer schema."""
    return changes.filter(~is_deletion()).select(*CUSTOMERS_SCHEMA)


def merge_changes(
    customer_table: CustomerTable,
    changes: DataFrame,
    metadata: CommitMetadata | None = None,
) -> None:
    """Merge each customer's latest change into the customer table.

    Pass all of a customer's changes since the extract, not just the newly arrived ones. This keeps
    the merge idempotent and prevents a late-arriving change from overwriting a more recent one.
    """
    latest_changes = materialize(get_latest_changes(changes))
    customer_table.merge(
        latest_changes.select("cliente_id"),
        get_current_profiles(latest_changes),
        metadata,
    )


def build_state_transitions(changes: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` as ``before`` and ``after`` structs per customer and ``variato_il``.

    A struct is null if the customer is deleted or has not yet appeared in the log at that point.
    """
    states = get_latest_changes(changes, "variato_il").select(
        "cliente_id",
        "variato_il",
        when(~is_deletion(), struct(*columns)).alias("after"),
    )
    transitions = _with_running_aggregates(
        states, before=RunningAggregate(F.max, struct("variato_il", "after"))
    )
    return transitions.withColumn("before", col("before.after"))


def build_customer_profile_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's status, segment and package.

    ``valido_al`` is exclusive, and null for the current version. A deletion leaves a gap.
    """
    transitions = build_state_transitions(changes, *TRACKED_COLUMNS).filter(
        ~col("after").eqNullSafe(col("before"))
    )
    starts_version = col("after").isNotNull()
    periods = _with_running_aggregates(
        transitions.drop("before"),
        earlier_versions=RunningAggregate(F.sum, starts_version.cast("long")),
        valido_al=RunningAggregate(F.min, col("variato_il"), after=True),
    )
    return periods.filter(starts_version).select(
        "cliente_id",
        (coalesce_zero("earlier_versions") + 1).alias("versione"),
        "after.*",
        col("variato_il").alias("valido_dal"),
        "valido_al",
    )


def _with_running_aggregates(
    changes: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over each customer's changes, sorting within hourly buckets."""
    hour_bucket = unix_date(timestamp_to_date("variato_il")) * 24 + hour("variato_il")
    return with_running_aggregates(
        changes, ["cliente_id"], "variato_il", hour_bucket, **aggregates
    )


def run_customer_change_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Incrementally merge changes since the extract into the stored customer table.

    Only customers in new change log files are merged. A different extract triggers a full reload.
    """
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    customer_table = CustomerTable(warehouse, CURRENT_CUSTOMERS)
    customer_files = Arrivals.now(raw, "clienti")
    log_files = Arrivals.now(raw, CHANGE_LOG)
    extract_id = [str(as_of), customer_files.save(warehouse)]
    processed_files = Arrivals.load(
        raw, CHANGE_LOG, warehouse, customer_table.notes().get("log")
    )
    if customer_table.notes().get("extract") != extract_id or not log_files.extends(
        processed_files
    ):
        customer_table.replace(customer_files.rows(), {"extract": extract_id})
        processed_files = Arrivals(raw, CHANGE_LOG, {})
    if log_files != processed_files:
        changed_customer_ids = (
            filter_changes_after(log_files.since(processed_files), as_of)
            .select("cliente_id")
            .distinct()
        )
        changes = filter_by_customers(
            filter_changes_after(log_files.rows(), as_of), changed_customer_ids
        )
        merge_changes(customer_table, changes, {"log": log_files.save(warehouse)})
    return customer_table.read()


def run_customer_profile_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's status, segment and package."""
    history = build_customer_profile_history(RawLayer(spark, source).customer_changes)
    return Warehouse(spark, target).replace(CUSTOMER_HISTORY, history)
