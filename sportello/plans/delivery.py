"""Incrementally load deliveries of transaction files and customer changes into all three marts.

Each delivery is first persisted with a batch ID. Every downstream table records the last batch IDs
it processed as watermarks and loads only later batches. An interrupted run is therefore completed
by the next one, and replaying a delivery is a no-op.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from sportello.clock import EXTRACT_DATE
from sportello.ingest.change_log import (
    CURRENT_CUSTOMERS,
    filter_changes_after,
    merge_changes,
)
from sportello.ingest.file_load import LOADED_TABLE, load_files, with_batch_id
from sportello.marts import flows
from sportello.operators.frames import split_by_key, union_by_name
from sportello.operators.joins import lookup_join, with_size_stats
from sportello.operators.owners import (
    filter_by_customers,
    get_account_owners,
    sample_transactions,
)
from sportello.operators.samples import Sample
from sportello.plans.rebuild import (
    CUSTOMER_MART,
    ENRICHED_TRANSACTIONS,
    FLOW_MART,
    PACKAGE_MART,
    TABLE_SPECS,
    Settings,
    rebuild,
    recompute_affected_keys,
)
from sportello.session import execute_in_parallel
from sportello.sources.arrivals import Arrivals
from sportello.sources.customer_table import CustomerTable
from sportello.sources.raw import RawLayer
from sportello.sources.schemas import EXTRACT_TABLES, TRANSACTION_FIELDS
from sportello.sources.scratch import materialize
from sportello.sources.warehouse import CommitMetadata, StaleTableError, Warehouse

RECEIVED_CHANGES = "clienti_variazioni_ricevute"
CUSTOMER_MONTHS = "stg_movimenti_cliente_mese"
# Column of CUSTOMER_MONTHS with the customer's segment in the extract; null if it needs a lookup.
EXTRACT_PROFILE_COLUMN = "profilo_estratto"


def ingest_delivery(
    raw: RawLayer,
    warehouse: Warehouse,
    lines: DataFrame,
    changes: DataFrame,
    as_of: date,
    sample: Sample | None = None,
) -> None:
    """Ingest the file `lines` and customer `changes` not yet loaded, regardless of their dates.

    Afterwards, all ten tables match a full rebuild from the extract in `raw`, the accepted lines
    and the updated customer register. If any table is missing, the warehouse is built first. One
    `sample` of the extract's transactions can be reused across deliveries.
    """
    sample = sample or sample_transactions(raw.transactions)
    _initialize_from_extract(raw, warehouse, as_of, sample)
    load_files(warehouse, lines)
    changes = filter_changes_after(changes, as_of).dropDuplicates(["variazione_id"])
    if warehouse.exists(RECEIVED_CHANGES):
        changes = changes.join(
            warehouse.read(RECEIVED_CHANGES), "variazione_id", "left_anti"
        )
    warehouse.append(
        RECEIVED_CHANGES, with_batch_id(changes, warehouse, RECEIVED_CHANGES)
    )

    ingested = {
        table: warehouse.read(table) for table in (LOADED_TABLE, RECEIVED_CHANGES)
    }
    latest_batch_ids = {
        table: df.agg(F.max("consegna")).first()[0] or 0
        for table, df in ingested.items()
    }

    def read_batches_after(table: str, batch_id: int) -> DataFrame:
        return ingested[table].filter(col("consegna") > batch_id)

    @cache
    def get_changed_customer_ids(after_batch_id: int) -> DataFrame:
        return materialize(
            read_batches_after(RECEIVED_CHANGES, after_batch_id)
            .select("cliente_id")
            .distinct()
        )

    @cache
    def get_profiles() -> DataFrame:
        return materialize(
            warehouse.read(CURRENT_CUSTOMERS).select(
                "cliente_id", *flows.PROFILE_COLUMNS
            )
        )

    def update_table(table: str) -> None:
        metadata = warehouse.notes(table)
        watermarks = metadata.get("delivered", dict.fromkeys(latest_batch_ids, 0))
        if watermarks == latest_batch_ids:
            return warehouse.publish(table)
        new_lines = read_batches_after(LOADED_TABLE, watermarks[LOADED_TABLE])
        changed_ids = get_changed_customer_ids(watermarks[RECEIVED_CHANGES])
        metadata = {**metadata, "delivered": latest_batch_ids}
        TABLE_UPDATERS[table](
            _TableBacklog(
                raw, warehouse, new_lines, changed_ids, metadata, get_profiles, sample
            )
        )

    update_table(CURRENT_CUSTOMERS)
    execute_in_parallel(
        raw.spark,
        update_table,
        [CUSTOMER_MART, PACKAGE_MART, ENRICHED_TRANSACTIONS, CUSTOMER_MONTHS],
    )
    update_table(FLOW_MART)


def _initialize_from_extract(
    raw: RawLayer, warehouse: Warehouse, as_of: date, sample: Sample | None
) -> None:
    if not all(map(warehouse.exists, TABLE_SPECS)):
        rebuild(raw, warehouse, Settings(as_of), sample=sample)
    extract_snapshot = {
        name: Arrivals.now(raw, name).save(warehouse) for name in EXTRACT_TABLES
    }
    initial_metadata = {"read": extract_snapshot}
    if not warehouse.exists(CUSTOMER_MONTHS):
        warehouse.replace(CURRENT_CUSTOMERS, raw.customers, notes=initial_metadata)
        monthly_sums = flows.customer_month_sums(raw.transactions, raw.accounts, sample)
        profiles = raw.customers.select(
            "cliente_id", struct("segmento").alias(EXTRACT_PROFILE_COLUMN)
        )
        warehouse.replace(
            CUSTOMER_MONTHS,
            monthly_sums.join(profiles, "cliente_id", "left"),
            notes=initial_metadata,
        )
    input_snapshots = [
        warehouse.notes(table).get("read") for table in (*TABLE_SPECS, CUSTOMER_MONTHS)
    ]
    built_as_of = Settings.of(warehouse.notes(CUSTOMER_MART)).as_of
    if built_as_of != as_of or not all(
        snapshot and snapshot.items() <= extract_snapshot.items()
        for snapshot in input_snapshots
    ):
        # A later extract may already contain the delivered lines, which would be double-counted.
        raise StaleTableError(
            f"{warehouse.root} is not built from this extract as of {as_of}"
        )


@dataclass(frozen=True)
class _TableBacklog:
    """The accepted `lines` and `changed` customer IDs that a table has yet to process.

    `notes` is the metadata for its next commit. `profiles` is cached per delivery, so call it only
    after the customer register has been updated.
    """

    raw: RawLayer
    warehouse: Warehouse
    lines: DataFrame
    changed: DataFrame
    notes: CommitMetadata
    profiles: Callable[[], DataFrame]
    extract_sample: Sample | None

    def inputs(self) -> dict[str, DataFrame]:
        """Return the five raw input tables with all deliveries applied."""
        inputs = {
            name: self.raw.read(name) for name in ("conti", "reclami", "pacchetti")
        }
        transactions = union_by_name(
            [self.raw.transactions, self.warehouse.read(LOADED_TABLE)]
        )
        inputs["movimenti"] = transactions.select(*TRANSACTION_FIELDS)
        inputs["clienti"] = self.warehouse.read(CURRENT_CUSTOMERS)
        return inputs

    def sample(self) -> Sample | None:
        """Return a sample of all transactions in `inputs`, as a delivery can add a skewed account."""
        return self.extract_sample and self.extract_sample.including(
            self.warehouse.read(LOADED_TABLE)
        )

    def changes(self) -> DataFrame:
        """Return all changes received since the extract for the changed customers."""
        return filter_by_customers(self.warehouse.read(RECEIVED_CHANGES), self.changed)


def _update_customer_register(backlog: _TableBacklog) -> None:
    customer_table = CustomerTable(backlog.warehouse, CURRENT_CUSTOMERS)
    merge_changes(customer_table, backlog.changes(), backlog.notes)


def _update_customer_mart(backlog: _TableBacklog) -> None:
    active_customers = get_account_owners(backlog.lines, backlog.raw.accounts)
    affected_keys = materialize(active_customers.union(backlog.changed).distinct())
    inputs = backlog.inputs()
    sample = backlog.sample()
    recompute_affected_keys(
        inputs, backlog.warehouse, CUSTOMER_MART, affected_keys, backlog.notes, sample
    )


def _update_package_mart(backlog: _TableBacklog) -> None:
    """Recompute every package that a changed customer has held since the extract."""
    profiles = union_by_name(
        [filter_by_customers(backlog.raw.customers, backlog.changed), backlog.changes()]
    )
    affected_keys = materialize(profiles.select("pacchetto_id").distinct())
    recompute_affected_keys(
        backlog.inputs(), backlog.warehouse, PACKAGE_MART, affected_keys, backlog.notes
    )


def _update_enriched_transactions(backlog: _TableBacklog) -> None:
    """Re-enrich the full history of changed customers and append new rows for all others."""
    inputs = backlog.inputs()
    changed_ids = backlog.changed
    profiles = backlog.profiles()
    affected_accounts = with_size_stats(
        filter_by_customers(
            inputs["conti"].select("conto_id", "cliente_id"), changed_ids
        )
    )
    changed_profiles = with_size_stats(filter_by_customers(profiles, changed_ids))
    history = flows.enriched_transactions(
        inputs["movimenti"], affected_accounts, changed_profiles, backlog.sample()
    )
    unaffected_accounts = lookup_join(
        inputs["conti"], changed_ids, ["cliente_id"], "left_anti"
    )
    new_transactions = flows.enriched_transactions(
        backlog.lines, unaffected_accounts, profiles
    )
    backlog.warehouse.merge(
        ENRICHED_TRANSACTIONS,
        changed_ids,
        union_by_name([history, new_transactions]),
        backlog.notes,
    )


def _update_customer_months(backlog: _TableBacklog) -> None:
    monthly_sums = flows.customer_month_sums(backlog.lines, backlog.raw.accounts)
    backlog.warehouse.append(
        CUSTOMER_MONTHS, _ensure_profile_column(monthly_sums), notes=backlog.notes
    )


def _ensure_profile_column(df: DataFrame) -> DataFrame:
    null_profile = lit(None).cast("struct<segmento: string>")
    return (
        df
        if EXTRACT_PROFILE_COLUMN in df.columns
        else df.withColumn(EXTRACT_PROFILE_COLUMN, null_profile)
    )


def _update_flow_mart(backlog: _TableBacklog) -> None:
    """Rebuild the flow mart, looking up profiles only for delivered sums and changed customers."""
    monthly_sums = backlog.warehouse.read(CUSTOMER_MONTHS)
    profiles = backlog.profiles()
    changed_ids = with_size_stats(
        backlog.warehouse.read(RECEIVED_CHANGES).select("cliente_id").distinct()
    )
    change_flags = changed_ids.withColumn("is_changed", lit(True))
    flagged_sums = lookup_join(
        _ensure_profile_column(monthly_sums),
        change_flags,
        ["cliente_id"],
        "left",
        narrow=True,
    )
    has_current_profile = isnotnull(EXTRACT_PROFILE_COLUMN) & isnull("is_changed")
    columns = monthly_sums.drop(EXTRACT_PROFILE_COLUMN).columns
    resolved_sums = flagged_sums.filter(has_current_profile).select(
        *columns, f"{EXTRACT_PROFILE_COLUMN}.segmento"
    )
    # The mart reads these rows several times; materialize them to avoid rescanning all the sums.
    unresolved_sums = materialize(
        flagged_sums.filter(~has_current_profile).select(columns)
    )
    loaded_at = datetime.now(timezone.utc)
    grain = Settings.of(backlog.notes).grain
    mart_df = flows.monthly_flows_from_sums(
        unresolved_sums, profiles, loaded_at, grain, resolved_sums
    )
    backlog.warehouse.replace(FLOW_MART, mart_df, notes=backlog.notes)


TABLE_UPDATERS = {
    CURRENT_CUSTOMERS: _update_customer_register,
    CUSTOMER_MART: _update_customer_mart,
    PACKAGE_MART: _update_package_mart,
    ENRICHED_TRANSACTIONS: _update_enriched_transactions,
    CUSTOMER_MONTHS: _update_customer_months,
    FLOW_MART: _update_flow_mart,
}


def run_warehouse_delivery_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DATE,
    deliveries: int = 3,
) -> DataFrame:
    """Incrementally load new transaction files and customer changes into all three marts.

    The first run splits the backlog into `deliveries` batches; later runs use a single batch.
    """
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    num_batches = 1 if warehouse.exists(LOADED_TABLE) else deliveries
    sample = sample_transactions(raw.transactions)
    line_batches = split_by_key(raw.transaction_lines, "nome_file", num_batches)
    for lines, changes in zip(
        line_batches, split_by_key(raw.customer_changes, "variazione_id", num_batches)
    ):
        ingest_delivery(raw, warehouse, lines, changes, as_of, sample)
    columns = [
        "mese",
        "segmento",
        "num_movimenti",
        "num_clienti_attivi",
        "flusso_netto",
    ]
    return warehouse.read(FLOW_MART).select(columns)
