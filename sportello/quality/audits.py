"""Audits of raw data issues the marts ignore: code variants, revisions and stale customer data."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from sportello.clock import EXTRACT_DATE
from sportello.functions import predicates as P
from sportello.functions.aggregates import cast_money, coalesce_zero, sum_amount_or_zero
from sportello.functions.dates import timestamp_to_date, truncate_to_month
from sportello.functions.rules import first_match, normalize_code
from sportello.ingest.change_log import get_latest_changes
from sportello.ingest.upsert import latest_versions
from sportello.operators.frames import union_by_name
from sportello.sources.raw import RawLayer
from sportello.sources.schemas import CUSTOMERS_SCHEMA

CODED_COLUMNS = {
    "clienti": ["stato", "segmento"],
    "conti": ["stato"],
    "movimenti": ["tipo_operazione", "categoria", "canale", "stato"],
    "reclami": ["stato", "priorita", "esito"],
}


def code_variant_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find values that differ from their canonical code only in case or padding.

    The marts match codes exactly and miss these rows. ``num_righe_codice`` is 0 if the canonical
    form never occurs. `tables` must contain only the coded columns.
    """
    value_counts = union_by_name(
        df.unpivot([], df.columns, "colonna", "valore")
        .groupBy(lit(table).alias("tabella"), "colonna", "valore")
        .agg(count("*").alias("num_righe"))
        for table, df in tables.items()
    ).withColumn("codice", normalize_code("valore"))
    is_canonical = col("valore") == col("codice")
    code_window = Window.partitionBy("tabella", "colonna", "codice")
    canonical_count = F.max(when(is_canonical, col("num_righe"))).over(code_window)
    return value_counts.withColumn(
        "num_righe_codice", coalesce_zero(canonical_count)
    ).filter(~is_canonical)


def revision_impact(transactions: DataFrame) -> DataFrame:
    """Compare monthly completed row counts and net flow before and after deduplication.

    The marts count every raw row, not just the latest version. The excess comes from transactions
    that were later resent, corrected or reversed.
    """
    views = {"grezzi": transactions, "correnti": latest_versions(transactions)}
    agg_exprs = []
    for view in views:
        in_view = col("view") == view
        agg_exprs.append(count_if(in_view).alias(f"num_{view}"))
        agg_exprs.append(
            sum_amount_or_zero(when(in_view, col("importo"))).alias(f"tot_{view}")
        )
    return (
        union_by_name(df.withColumn("view", lit(view)) for view, df in views.items())
        .filter(P.is_completed())
        .groupBy(truncate_to_month("data_operazione").alias("mese"))
        .agg(*agg_exprs)
        .withColumn("num_in_eccesso", col("num_grezzi") - col("num_correnti"))
        .withColumn(
            "tot_in_eccesso", cast_money(col("tot_grezzi") - col("tot_correnti"))
        )
    )


def register_log_check(
    customers: DataFrame, changes: DataFrame, as_of: date
) -> DataFrame:
    """Check the customer table against each customer's latest change log entry up to `as_of`.

    Merges and history rely on the two being consistent. ``colonne`` lists the columns that differ.
    """
    latest_changes = get_latest_changes(
        changes.filter(timestamp_to_date("variato_il") <= as_of)
    )
    snapshot = customers.select(
        "cliente_id", struct(*CUSTOMERS_SCHEMA).alias("registered")
    )
    in_snapshot = isnotnull("registered")
    mismatch_conditions = {
        name: ~col(name).eqNullSafe(col(f"registered.{name}"))
        for name in CUSTOMERS_SCHEMA
    }
    mismatched_columns = concat_ws(
        ",", *(when(condition, name) for name, condition in mismatch_conditions.items())
    )
    failure_rules = {
        "NOT_DELETED": P.is_deletion() & in_snapshot,
        "NOT_REGISTERED": ~P.is_deletion() & ~in_snapshot,
        "DIFFERENT": in_snapshot & (mismatched_columns != ""),
    }
    return (
        latest_changes.join(snapshot, "cliente_id", "left")
        .withColumn("verdetto", first_match(failure_rules, "OK"))
        .withColumn("colonne", when(col("verdetto") == "DIFFERENT", mismatched_columns))
        .select("cliente_id", "variazione_id", "variato_il", "verdetto", "colonne")
    )


def run_code_variant_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report the non-canonical codes that exact matching misses, with affected row counts."""
    raw = RawLayer(spark, source)
    return code_variant_audit(
        {
            table: raw.read(table).select(columns)
            for table, columns in CODED_COLUMNS.items()
        }
    )


def run_revision_impact(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much duplicate, corrected and reversed transactions inflate monthly totals."""
    return revision_impact(RawLayer(spark, source).transactions)


def run_register_log_check(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Check whether the extracted customer table is consistent with its change log."""
    raw = RawLayer(spark, source)
    return register_log_check(raw.customers, raw.customer_changes, as_of)
