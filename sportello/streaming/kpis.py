"""Streaming KPIs: daily flows per segment and customer engagement."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from sportello.clock import EXTRACT_DATE
from sportello.functions import predicates as P
from sportello.functions.aggregates import sum_amount
from sportello.functions.dates import in_trailing_months
from sportello.functions.rules import digital_share, engagement_status
from sportello.marts.customers import top_spend_category
from sportello.marts.flow_ledger import aggregate_segment_totals, build_ledger_entries
from sportello.operators.joins import filter_by_matching_values
from sportello.operators.owners import aggregate_by_customer, filter_accounts_with_owner
from sportello.sources.layouts import monthly_layout, sorted_layout
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import Warehouse
from sportello.streaming.feed import process_available_batches, read_feed
from sportello.streaming.tables import AppendOnlyTable, UpsertTable, unchanged

DAILY_FLOWS = "live_flussi_giornalieri"
ENGAGEMENT = "live_cliente_engagement"


def stream_daily_segment_flows(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Maintain flows, exact active customer counts and digital share per day and segment."""
    layout = monthly_layout("giorno", order=["giorno", "cliente_id"])
    ledger = AppendOnlyTable(warehouse, f"{DAILY_FLOWS}_clienti", layout, unchanged)
    totals = UpsertTable(warehouse, DAILY_FLOWS, ["giorno", "segmento"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        existing = ledger.read(layout.partitions_of(batch)) if ledger.exists() else None
        entries = build_ledger_entries(batch, accounts, customers, "giorno", existing)
        appended = ledger.append(entries, batch_id).rows
        partial_totals = [appended]
        if totals.exists():
            partial_totals.append(
                filter_by_matching_values(totals.read(), appended, "giorno")
            )
        totals.upsert(aggregate_segment_totals(partial_totals, "giorno"), batch_id)

    completed = transactions.filter(P.is_completed() & P.has_transaction_date()).select(
        "conto_id", col("data_operazione").alias("giorno"), "canale", "importo"
    )
    process_available_batches(completed, warehouse, DAILY_FLOWS, process_batch)
    share = digital_share("num_digitali", "num_movimenti")
    return totals.read().withColumn("pct_digitale", share).drop("num_digitali")


def stream_customer_engagement(
    transactions: DataFrame, accounts: DataFrame, warehouse: Warehouse, as_of: date
) -> DataFrame:
    """Maintain each customer's activity, top spend category and engagement status.

    Activity is counted from one year before `as_of`. Rows never expire from the running
    aggregates, so each as-of date has its own stream and tables.
    """
    name = f"{ENGAGEMENT}_{as_of:%Y%m%d}"
    categories = AppendOnlyTable(
        warehouse,
        f"{name}_categorie",
        sorted_layout("cliente_id"),
        _aggregate_by_category,
    )
    engagement = UpsertTable(warehouse, name, ["cliente_id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        activity = aggregate_by_customer(
            batch,
            filter_accounts_with_owner(accounts),
            sums={
                "rows": count("*"),
                "net": sum_amount("importo"),
                "debits": sum_amount(when(P.is_spend(), col("importo"))),
            },
            maxima={"latest": F.max("data_operazione")},
            by=["categoria"],
        )
        appended = categories.append(activity, batch_id).rows
        affected = categories.matching(appended, "cliente_id")
        engagement.upsert(
            _compute_engagement(_aggregate_by_category(affected), as_of), batch_id
        )

    recent = transactions.filter(in_trailing_months("data_operazione", as_of))
    projected = recent.select(
        "conto_id", "data_operazione", "categoria", "importo", "stato"
    )
    process_available_batches(projected, warehouse, name, process_batch)
    return engagement.read()


def _aggregate_by_category(activity: DataFrame) -> DataFrame:
    return activity.groupBy("cliente_id", "categoria").agg(
        F.sum("rows").alias("rows"),
        sum_amount("net").alias("net"),
        sum_amount("debits").alias("debits"),
        F.max("latest").alias("latest"),
    )


def _compute_engagement(category_totals: DataFrame, as_of: date) -> DataFrame:
    return category_totals.groupBy("cliente_id").agg(
        F.sum("rows").alias("num_movimenti_12m"),
        sum_amount("net").alias("saldo_netto_12m"),
        F.max("latest").alias("data_ultimo_movimento"),
        top_spend_category("debits")["categoria"].alias("categoria_spesa_top"),
        engagement_status(F.max("latest"), F.sum("rows"), as_of).alias(
            "engagement_status"
        ),
    )


def run_stream_daily_segment_flows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally update daily flows, active customers and digital share per segment."""
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    feed = read_feed(raw, "movimenti", warehouse)
    return stream_daily_segment_flows(feed, raw.accounts, raw.customers, warehouse)


def run_stream_customer_engagement(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Incrementally update each customer's 12-month activity, top category and engagement."""
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    feed = read_feed(raw, "movimenti", warehouse)
    return stream_customer_engagement(feed, raw.accounts, warehouse, as_of)
