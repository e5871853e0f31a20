"""Erase customers deleted from the customer register from every warehouse layer."""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from sportello.clock import EXTRACT_DATE
from sportello.functions.aggregates import coalesce_zero
from sportello.functions.predicates import is_deletion
from sportello.ingest.change_log import get_latest_changes
from sportello.marts.reports import table_row_counts
from sportello.operators.frames import union_by_name
from sportello.operators.joins import SKEW_SAMPLE_FRACTION, fits_broadcast, lookup_join
from sportello.operators.labels import (
    TRANSACTION_LABEL_COLUMNS,
    apply_with_dictionary_encoding,
)
from sportello.operators.owners import filter_by_customers
from sportello.operators.samples import Sample
from sportello.operators.tasks import exceeds_default_partitions
from sportello.plans.rebuild import (
    CUSTOMER_MART,
    ENRICHED_TRANSACTIONS,
    TABLE_SPECS,
    Settings,
    get_layer_tables,
    is_in_sync_with_raw_copies,
    create_run_metadata,
    rebuild,
    get_post_build_versions,
)
from sportello.session import execute_in_parallel
from sportello.sources.raw import RawLayer
from sportello.sources.schemas import CHANGE_LOG, EXTRACT_TABLES
from sportello.sources.scratch import materialize
from sportello.sources.warehouse import Warehouse

COPIED_TABLES = (*EXTRACT_TABLES, CHANGE_LOG)
COUNTED_TABLES = (
    "clienti",
    "conti",
    "movimenti",
    "reclami",
    CHANGE_LOG,
    CUSTOMER_MART,
    ENRICHED_TRANSACTIONS,
)
ERASURE_COUNTS = "cancellazioni"
# Each row in these tables derives from one customer's raw data, so erasing others doesn't affect it.
PER_CUSTOMER_TABLES = (ENRICHED_TRANSACTIONS, *get_layer_tables(CUSTOMER_MART))
LABEL_COLUMNS_BY_TABLE = {
    "movimenti": TRANSACTION_LABEL_COLUMNS,
    ENRICHED_TRANSACTIONS: (*TRANSACTION_LABEL_COLUMNS, "segmento", "regione"),
}


class IncompleteErasureError(RuntimeError):
    """Raised when the tables are purged but directories in storage may still contain erased rows."""


def erase_deleted_customers(warehouse: Warehouse) -> DataFrame:
    """Erase customers whose latest change is a deletion and return row counts before and after.

    The warehouse holds copies of the raw tables and the ten tables built from them. Accounts are
    purged after their transactions and the change log is purged last, so an interrupted run can
    still identify the customers to erase. No list of erased customers is retained.

    Per-customer tables are filtered, and cross-customer aggregates are recomputed. If the tables
    are out of sync with the raw copies, e.g. after an interrupted run, all ten are rebuilt.

    Superseded directories written by this process are removed. Any others, and any tables of other
    jobs, are listed in an `IncompleteErasureError`: remove them and rerun the erasure.
    """
    deletions = get_latest_changes(warehouse.read(CHANGE_LOG)).filter(is_deletion())
    deleted_customers = materialize(deletions.select("cliente_id"))
    deleted_accounts = filter_by_customers(warehouse.read("conti"), deleted_customers)
    deleted_accounts = materialize(deleted_accounts.select("conto_id", "cliente_id"))

    def get_deleted_keys(table: str) -> tuple[DataFrame, list[str]]:
        return (
            (deleted_accounts, ["conto_id"])
            if table == "movimenti"
            else (deleted_customers, ["cliente_id"])
        )

    def count_before_erasure(table: str) -> DataFrame:
        deleted_keys, join_columns = get_deleted_keys(table)
        key_counts = warehouse.read(table).groupBy(join_columns).count()
        return key_counts.join(
            deleted_keys.select(*join_columns, col("cliente_id").alias("gone")),
            join_columns,
            "left",
        ).agg(
            lit(table).alias("tbl"),
            coalesce_zero(F.sum("count")).alias("num_prima"),
            count_distinct("gone").alias("num_clienti_cancellati"),
        )

    def get_remaining_rows(table: str) -> DataFrame:
        return _exclude_erased_rows(
            warehouse.read(table),
            *get_deleted_keys(table),
            LABEL_COLUMNS_BY_TABLE.get(table, ()),
        )

    def erase_from_table(table: str) -> None:
        warehouse.replace(table, get_remaining_rows(table))

    erasure_metadata = {"log_version": warehouse.version(CHANGE_LOG)}
    if warehouse.notes(ERASURE_COUNTS) != erasure_metadata:
        warehouse.replace(
            ERASURE_COUNTS,
            union_by_name(map(count_before_erasure, COUNTED_TABLES)),
            notes=erasure_metadata,
        )
    if not deleted_customers.isEmpty():
        was_in_sync = is_in_sync_with_raw_copies(warehouse)
        execute_in_parallel(
            warehouse.spark, erase_from_table, ["movimenti", "reclami", "clienti"]
        )
        erase_from_table("conti")
        settings = Settings.of(warehouse.notes(CUSTOMER_MART))
        # Erasing an account shared with another customer also removes its transactions for them.
        shared_accounts = lookup_join(
            warehouse.read("conti"), deleted_accounts, ["conto_id"], "left_semi"
        )
        can_reuse_rows = was_in_sync and shared_accounts.isEmpty()
        run_id = (
            _start_run_with_remaining_rows(warehouse, settings, get_remaining_rows)
            if can_reuse_rows
            else None
        )
        rebuild(
            RawLayer(warehouse.spark, warehouse.root),
            warehouse,
            settings,
            run_id=run_id,
        )
        erase_from_table(CHANGE_LOG)

    covered_tables = {*COPIED_TABLES, *TABLE_SPECS}
    residual_paths = [
        path
        for table in sorted(covered_tables)
        for path in warehouse.remove_unused(table)
    ]
    other_tables = (
        set(warehouse.files.names("[!_.]*")) - covered_tables - {ERASURE_COUNTS}
    )
    residual_paths += [
        f"{warehouse.root}/{table}"
        for table in sorted(other_tables)
        if warehouse.exists(table)
    ]
    if residual_paths:
        raise IncompleteErasureError(
            f"erased rows may remain in {', '.join(residual_paths)}"
        )
    counts_after = table_row_counts(
        {table: warehouse.read(table) for table in COUNTED_TABLES}
    )
    counts = warehouse.read(ERASURE_COUNTS).join(
        counts_after.toDF("tbl", "num_dopo"), "tbl"
    )
    return counts.select("tbl", "num_prima", "num_dopo", "num_clienti_cancellati")


def _exclude_erased_rows(
    df: DataFrame,
    deleted_keys: DataFrame,
    join_columns: list[str],
    label_columns: Sequence[str],
) -> DataFrame:
    """Anti-join `df` with `deleted_keys`, dictionary-encoding `label_columns` for large shuffles."""
    if fits_broadcast(deleted_keys) or not exceeds_default_partitions(df):
        label_columns = ()
    sample = (
        Sample(df.select(*join_columns, *label_columns), SKEW_SAMPLE_FRACTION)
        if label_columns
        else None
    )

    def exclude_deleted(encoded_df: DataFrame) -> DataFrame:
        return lookup_join(
            encoded_df,
            deleted_keys,
            join_columns,
            "left_anti",
            narrow=True,
            sample=sample,
        )

    return apply_with_dictionary_encoding(
        df, label_columns, exclude_deleted, sample
    ).select(df.columns)


def _start_run_with_remaining_rows(
    warehouse: Warehouse,
    settings: Settings,
    get_remaining_rows: Callable[[str], DataFrame],
) -> str:
    """Start a run by rewriting the per-customer tables without the erased rows; return its ID."""
    versions = get_post_build_versions(warehouse, PER_CUSTOMER_TABLES)
    run_metadata = {**create_run_metadata(settings), "read": {}, "versions": versions}

    def rewrite_table(table: str) -> None:
        df = get_remaining_rows(table)
        if table == CUSTOMER_MART:
            df = df.withColumn(
                "etl_loaded_at", lit(datetime.fromisoformat(run_metadata["loaded_at"]))
            )
        warehouse.replace(table, df, notes=run_metadata)

    execute_in_parallel(warehouse.spark, rewrite_table, PER_CUSTOMER_TABLES)
    return run_metadata["run_id"]


def run_customer_erasure(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Erase deleted customers from stored copies of the raw tables and from the warehouse.

    Any copies and tables missing from the target are created first. The source is never modified.
    """
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    missing_tables = [table for table in COPIED_TABLES if not warehouse.exists(table)]
    execute_in_parallel(
        spark, lambda table: warehouse.replace(table, raw.read(table)), missing_tables
    )
    if not all(map(warehouse.exists, TABLE_SPECS)):
        rebuild(RawLayer(spark, warehouse.root), warehouse, Settings(as_of))
    return erase_deleted_customers(warehouse)
