"""Full rebuild of seven staging tables and three marts from five raw tables."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sportello.clock import EXTRACT_DATE
from sportello.functions.predicates import recorded_before
from sportello.marts import customers, flows, packages
from sportello.marts.reports import table_row_counts
from sportello.operators.joins import (
    get_value_domain,
    with_size_stats,
    filter_by_matching_values,
)
from sportello.operators.owners import sample_transactions
from sportello.operators.samples import Sample
from sportello.session import execute_in_parallel
from sportello.sources.arrivals import Arrivals
from sportello.sources.customer_table import CustomerTable
from sportello.sources.raw import RawLayer
from sportello.sources.scratch import materialize
from sportello.sources.warehouse import CommitMetadata, StaleTableError, Warehouse


@dataclass(frozen=True)
class Settings:
    """Settings shared by all tables in a rebuild. See the builder functions for each option."""

    as_of: date
    completed_only: bool = False
    active_only: bool = False
    grain: flows.Grain = "month_number"

    def described(self) -> dict:
        return {**vars(self), "as_of": str(self.as_of)}

    @classmethod
    def of(cls, metadata: CommitMetadata) -> "Settings":
        """Parse the settings from a rebuilt table's commit metadata."""
        return cls(
            **{
                **metadata["settings"],
                "as_of": date.fromisoformat(metadata["settings"]["as_of"]),
            }
        )


class TableSpec(NamedTuple):
    """A builder function, its inputs and staging tables in call order, and its keyword arguments.

    An input is a raw table or one of the `SHARED_STEPS`.
    """

    builder: Callable[..., DataFrame]
    inputs: Sequence[str] = ()
    staging: Sequence[str] = ()
    keywords: Sequence[str] = ()


CUSTOMER_MART = customers.CUSTOMER_MART
PACKAGE_MART = "dm_pacchetto_performance"
FLOW_MART = "dm_movimenti_mensili_segmento"
ENRICHED_TRANSACTIONS = "stg_movimenti_arricchiti"

SHARED_STEPS = {
    "activity": TableSpec(
        customers.customer_activity,
        ["movimenti", "conti"],
        keywords=["as_of", "completed_only", "sample"],
    ),
}
TABLE_SPECS = {
    "stg_cliente_conti": TableSpec(
        customers.customer_account_kpis, ["conti"], keywords=["as_of"]
    ),
    "stg_cliente_movimenti": TableSpec(customers.transaction_kpis_of, ["activity"]),
    "stg_cliente_reclami": TableSpec(customers.customer_complaint_kpis, ["reclami"]),
    "stg_cliente_categoria_spesa": TableSpec(
        customers.top_spend_category_of, ["activity"]
    ),
    "stg_pacchetto_clienti": TableSpec(packages.package_customer_kpis, ["clienti"]),
    "stg_pacchetto_reclami": TableSpec(
        packages.package_complaint_kpis, ["clienti", "reclami"]
    ),
    ENRICHED_TRANSACTIONS: TableSpec(
        flows.enriched_transactions,
        ["movimenti", "conti", "clienti"],
        keywords=["sample"],
    ),
    CUSTOMER_MART: TableSpec(
        customers.customer_360,
        ["clienti", "pacchetti"],
        staging=[
            "stg_cliente_conti",
            "stg_cliente_movimenti",
            "stg_cliente_reclami",
            "stg_cliente_categoria_spesa",
        ],
        keywords=["as_of", "loaded_at"],
    ),
    PACKAGE_MART: TableSpec(
        packages.package_performance,
        ["pacchetti"],
        staging=["stg_pacchetto_clienti", "stg_pacchetto_reclami"],
        keywords=["as_of", "loaded_at", "active_only"],
    ),
    FLOW_MART: TableSpec(
        flows.monthly_segment_flows,
        staging=[ENRICHED_TRANSACTIONS],
        keywords=["loaded_at", "grain"],
    ),
}


class _TableBuilder:
    """Builds DataFrames from a common set of raw tables, materializing shared steps on first use."""

    def __init__(
        self,
        raw_tables: Mapping[str, DataFrame],
        settings: Settings,
        loaded_at: datetime,
        sample: Sample | None,
    ):
        self._raw = raw_tables
        self._keywords = {**vars(settings), "loaded_at": loaded_at, "sample": sample}
        self._steps, self._lock = {}, Lock()

    def rows(self, spec: TableSpec, *staging_dfs: DataFrame) -> DataFrame:
        kwargs = {keyword: self._keywords[keyword] for keyword in spec.keywords}
        return spec.builder(*map(self._input, spec.inputs), *staging_dfs, **kwargs)

    def _input(self, name: str) -> DataFrame:
        if name not in SHARED_STEPS:
            return self._raw[name]
        with self._lock:
            if name not in self._steps:
                self._steps[name] = materialize(self.rows(SHARED_STEPS[name]))
            return self._steps[name]


def _get_raw_dependencies(tables: Iterable[str]) -> list[str]:
    inputs = {name for table in tables for name in TABLE_SPECS[table].inputs}
    transitive_inputs = {
        name
        for step in inputs & SHARED_STEPS.keys()
        for name in SHARED_STEPS[step].inputs
    }
    return sorted(inputs - SHARED_STEPS.keys() | transitive_inputs)


def rebuild(
    raw: RawLayer,
    warehouse: Warehouse,
    settings: Settings,
    tables: Sequence[str] = tuple(TABLE_SPECS),
    run_id: str | None = None,
    until: datetime | None = None,
    sample: Sample | None = None,
) -> list[str]:
    """Create or replace `tables` and their upstream staging tables; return the tables written.

    Each table's commit records the run ID and the raw files read. Passing the `run_id` of an
    interrupted rebuild builds only its unfinished tables, using the original load timestamp and
    input files. If `until` is set, only transactions recorded before it are included.
    A job that reads the transactions in other steps can pass its `sample` for reuse.
    """
    run_metadata, completed_tables = _start_or_resume_run(
        warehouse, run_id or uuid4().hex, settings
    )
    required_tables = {name for table in tables for name in get_layer_tables(table)}
    pending_tables = [
        name for name in TABLE_SPECS if name in required_tables - completed_tables
    ]

    def read_source(source: str) -> DataFrame:
        snapshot = Arrivals.now(raw, source, until if source == "movimenti" else None)
        if source not in run_metadata["read"]:
            run_metadata["read"][source] = snapshot.save(warehouse)
        elif snapshot.extends(
            original_snapshot := Arrivals.load(
                raw, source, warehouse, run_metadata["read"][source]
            )
        ):
            snapshot = original_snapshot
        # The marts don't use the recording timestamp, so that column is optional in the extract.
        df = raw.conformed(source, ["registrato_il"], snapshot.files)
        return df.filter(recorded_before(snapshot.until)) if snapshot.until else df

    sources = _get_raw_dependencies(pending_tables)
    is_from_raw_copies = raw.source == warehouse.root and until is None
    run_metadata["versions"] = (
        get_post_build_versions(warehouse, pending_tables) if is_from_raw_copies else {}
    )
    inputs = dict(zip(sources, execute_in_parallel(raw.spark, read_source, sources)))
    build_tables(inputs, warehouse, pending_tables, run_metadata, sample)
    return pending_tables


def get_post_build_versions(
    warehouse: Warehouse, tables: Iterable[str]
) -> dict[str, int]:
    """Return the current versions of the raw table copies and the next versions of `tables`."""
    raw_versions = {
        source: warehouse.version(source)
        for source in _get_raw_dependencies(TABLE_SPECS)
    }
    return raw_versions | {table: warehouse.version(table) + 1 for table in tables}


def is_in_sync_with_raw_copies(warehouse: Warehouse) -> bool:
    """Return whether one run built all tables from the raw copies, with no writes to either since."""
    metadata_by_table = {table: warehouse.notes(table) for table in TABLE_SPECS}
    raw_copies = _get_raw_dependencies(TABLE_SPECS)
    current_versions = {
        name: warehouse.version(name) for name in (*TABLE_SPECS, *raw_copies)
    }
    return len(
        {metadata.get("run_id") for metadata in metadata_by_table.values()}
    ) == 1 and all(
        metadata.get("versions", {}).get(name) == current_versions[name]
        for table, metadata in metadata_by_table.items()
        for name in (table, *raw_copies)
    )


def get_layer_tables(table: str) -> list[str]:
    """Return the upstream staging tables of `table`, followed by the table itself."""
    return [*TABLE_SPECS[table].staging, table]


def create_run_metadata(
    settings: Settings, run_id: str | None = None
) -> CommitMetadata:
    """Create the commit metadata for a rebuild starting now."""
    return {
        "run_id": run_id or uuid4().hex,
        "loaded_at": datetime.now(timezone.utc).isoformat(),
        "settings": settings.described(),
    }


def build_tables(
    inputs: Mapping[str, DataFrame],
    warehouse: Warehouse,
    pending_tables: Sequence[str],
    run_metadata: CommitMetadata,
    sample: Sample | None = None,
) -> None:
    """Rebuild `pending_tables` from raw `inputs`, starting each mart once its staging is ready."""
    spark = warehouse.spark
    # If only one step reads the transactions, it is better off sampling just the rows it uses.
    if (
        ENRICHED_TRANSACTIONS in pending_tables
        and "movimenti"
        in _get_raw_dependencies(set(pending_tables) - {ENRICHED_TRANSACTIONS})
    ):
        sample = sample or sample_transactions(inputs["movimenti"])
    builder = _TableBuilder(
        inputs,
        Settings.of(run_metadata),
        datetime.fromisoformat(run_metadata["loaded_at"]),
        sample,
    )

    def build_table(name: str) -> None:
        df = builder.rows(
            TABLE_SPECS[name], *map(warehouse.read, TABLE_SPECS[name].staging)
        )
        warehouse.replace(name, df, notes=run_metadata)

    def build_mart(mart: str) -> None:
        execute_in_parallel(
            spark,
            build_table,
            [name for name in TABLE_SPECS[mart].staging if name in pending_tables],
        )
        if mart in pending_tables:
            build_table(mart)

    execute_in_parallel(spark, build_mart, [FLOW_MART, CUSTOMER_MART, PACKAGE_MART])


def recompute_affected_keys(
    inputs: Mapping[str, DataFrame],
    warehouse: Warehouse,
    mart: str,
    affected_keys: DataFrame,
    metadata: CommitMetadata,
    sample: Sample | None = None,
) -> None:
    """Recompute only the affected customers or packages in a mart's staging tables, then the mart.

    `inputs` are the unfiltered raw tables. Idempotent except for the load timestamp.
    """
    (key_column,), sources = affected_keys.columns, _get_raw_dependencies(
        get_layer_tables(mart)
    )
    key_domain = get_value_domain(affected_keys, key_column)

    def filter_input(name: str) -> DataFrame:
        df = inputs[name]
        return (
            with_size_stats(
                filter_by_matching_values(df, affected_keys, key_column, key_domain)
            )
            if key_column in df.columns
            else df
        )

    filtered_inputs = dict(
        zip(sources, execute_in_parallel(warehouse.spark, filter_input, sources))
    )
    settings = Settings.of(warehouse.notes(mart))
    builder = _TableBuilder(
        filtered_inputs, settings, datetime.now(timezone.utc), sample
    )

    def merge_staging(name: str) -> DataFrame:
        df = builder.rows(TABLE_SPECS[name])
        # The result is read twice; materialize it unless it comes from a materialized shared step.
        if not SHARED_STEPS.keys() >= set(TABLE_SPECS[name].inputs):
            df = materialize(df)
        CustomerTable(warehouse, name, key_column).merge(affected_keys, df)
        return df

    staging_dfs = execute_in_parallel(
        warehouse.spark, merge_staging, TABLE_SPECS[mart].staging
    )
    CustomerTable(warehouse, mart, key_column).merge(
        affected_keys, builder.rows(TABLE_SPECS[mart], *staging_dfs), metadata
    )


def _start_or_resume_run(
    warehouse: Warehouse, run_id: str, settings: Settings
) -> tuple[CommitMetadata, set[str]]:
    """Return the metadata for `run_id` and the tables that run has already completed."""
    metadata_by_table = {name: warehouse.notes(name) for name in TABLE_SPECS}
    completed_tables = {
        name
        for name, metadata in metadata_by_table.items()
        if metadata.get("run_id") == run_id
    }
    run_metadata = (
        metadata_by_table[min(completed_tables)]
        if completed_tables
        else create_run_metadata(settings, run_id)
    )
    if Settings.of(run_metadata) != settings:
        raise ValueError(
            f"run {run_id} was started with other settings: {run_metadata['settings']}"
        )
    source_snapshots = {
        source: snapshot
        for name in completed_tables
        for source, snapshot in metadata_by_table[name]["read"].items()
    }
    return {**run_metadata, "read": source_snapshots}, completed_tables


def ensure_layer_built(
    raw: RawLayer, warehouse: Warehouse, mart: str, as_of: date
) -> list[str]:
    """Return a mart's layer tables, building them if any is missing and raising if they are stale."""
    if not all(map(warehouse.exists, get_layer_tables(mart))):
        rebuild(raw, warehouse, Settings(as_of), [mart])
    layer_metadata = [warehouse.notes(table) for table in get_layer_tables(mart)]
    runs = {
        (metadata["run_id"], Settings.of(metadata).as_of) for metadata in layer_metadata
    }
    if [run_as_of for _, run_as_of in runs] != [as_of]:
        run_summary = ", ".join(
            f"run {run_id} as of {run_as_of}" for run_id, run_as_of in sorted(runs)
        )
        raise StaleTableError(
            f"{mart} needs a rebuild as of {as_of}; its tables are from {run_summary}"
        )
    return get_layer_tables(mart)


def _rebuild_and_read_mart(
    spark: SparkSession,
    source: str,
    target: str | None,
    as_of: date,
    database: str | None,
    mart: str,
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    rebuild(RawLayer(spark, source), warehouse, Settings(as_of), [mart])
    for table in get_layer_tables(mart) if database else ():
        warehouse.publish(table, database)
    return warehouse.read(mart)


def run_customer_360_rebuild(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DATE,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the customer staging tables and the customer 360 mart."""
    return _rebuild_and_read_mart(spark, source, target, as_of, database, CUSTOMER_MART)


def run_package_performance_rebuild(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DATE,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the package staging tables and the package scorecard."""
    return _rebuild_and_read_mart(spark, source, target, as_of, database, PACKAGE_MART)


def run_monthly_segment_flows_rebuild(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the enriched transactions and the monthly segment flows mart."""
    mart_df = _rebuild_and_read_mart(
        spark, source, target, EXTRACT_DATE, database, FLOW_MART
    )
    return mart_df.orderBy("mese", "segmento")


def run_customer_layer_row_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Count the rows of the customer 360 mart and its staging tables.

    Missing tables are built first. Raises `StaleTableError` if the tables were built for another
    as-of date or by different runs.
    """
    warehouse = Warehouse(spark, target)
    tables = ensure_layer_built(
        RawLayer(spark, source), warehouse, CUSTOMER_MART, as_of
    )
    return table_row_counts({name: warehouse.read(name) for name in tables})


def run_warehouse_rebuild(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DATE,
    run_id: str | None = None,
    database: str | None = None,
    completed_only: bool = False,
    active_only: bool = False,
    grain: flows.Grain = "month_number",
) -> DataFrame:
    """Rebuild all ten tables, or resume the run with `run_id`, and return their row counts.

    If a catalog database is given, the tables are published there as views.
    """
    warehouse = Warehouse(spark, target)
    settings = Settings(as_of, completed_only, active_only, grain)
    rebuild(RawLayer(spark, source), warehouse, settings, run_id=run_id)
    for table in TABLE_SPECS if database else ():
        warehouse.publish(table, database)
    return table_row_counts({name: warehouse.read(name) for name in TABLE_SPECS})


def run_warehouse_rebuild_with_restart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DATE,
    stop_after: int = 7,
) -> DataFrame:
    """Simulate failure recovery: run a partial rebuild, resume it and return all row counts."""
    warehouse = Warehouse(spark, target)
    run_id = uuid4().hex
    rebuild(
        RawLayer(spark, source),
        warehouse,
        Settings(as_of),
        list(TABLE_SPECS)[:stop_after],
        run_id,
    )
    return run_warehouse_rebuild(spark, source, warehouse.root, as_of, run_id)
