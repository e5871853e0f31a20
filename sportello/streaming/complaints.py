"""Streaming jobs for customer support: churn-risk alerts and likely causes of complaints."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    explode,
    isnotnull,
    lit,
    sequence,
    unix_date,
    when,
    year,
)

from sportello.functions import predicates as P
from sportello.functions import rules
from sportello.functions.aggregates import cast_money, coalesce_zero, sum_amount
from sportello.operators.frames import union_by_name
from sportello.operators.joins import lookup_join, filter_by_matching_values
from sportello.operators.owners import filter_accounts_with_owner, with_owner
from sportello.session import execute_in_parallel
from sportello.sources.layouts import monthly_layout, sorted_layout
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import Warehouse
from sportello.streaming.feed import process_available_batches, read_feed
from sportello.streaming.tables import AppendOnlyTable, UpsertTable

RISK_ALERTS = "live_allerte_rischio"
COMPLAINT_CAUSES = "live_reclami_dopo_rifiuti"


def stream_complaint_risk_alerts(
    complaints: DataFrame, customers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return customers at medium or high churn risk, with the date they reached that level.

    Complaint counts only increase, so an alert can be updated but is never retracted.
    """
    daily_counts = AppendOnlyTable(
        warehouse,
        f"{RISK_ALERTS}_giorni",
        sorted_layout("cliente_id"),
        _complaints_per_day,
    )
    alerts = UpsertTable(warehouse, RISK_ALERTS, ["cliente_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_counts = daily_counts.append(_complaints_per_day(batch_df), batch_id).rows
        affected_counts = daily_counts.matching(new_counts, "cliente_id")
        at_risk = _risk_alerts(affected_counts).join(
            customers.select("cliente_id", "aum"), "cliente_id"
        )
        alerts.upsert(at_risk, batch_id)

    complaint_counts = complaints.filter(isnotnull("cliente_id")).select(
        "cliente_id",
        "data_apertura",
        lit(1).alias("all"),
        when(P.is_high_priority(), 1).otherwise(0).alias("grave"),
    )
    process_available_batches(complaint_counts, warehouse, RISK_ALERTS, process_batch)
    return alerts.read()


def _complaints_per_day(counts: DataFrame) -> DataFrame:
    return counts.groupBy("cliente_id", "data_apertura").agg(
        F.sum("all").alias("all"), F.sum("grave").alias("grave")
    )


def _risk_alerts(daily_counts: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("cliente_id").orderBy(
        asc_nulls_last("data_apertura")
    )

    def get_threshold_date(running_count: str, threshold: int) -> Column:
        return F.min(when(col(running_count) >= threshold, col("data_apertura")))

    risk = rules.complaint_churn_risk(F.sum("grave"), F.sum("all"))
    high_risk_date = get_threshold_date("grave_so_far", rules.HIGH_RISK_COMPLAINTS)
    medium_risk_date = get_threshold_date("all_so_far", rules.MEDIUM_RISK_COMPLAINTS)
    return (
        daily_counts.withColumn("all_so_far", F.sum("all").over(cumulative_window))
        .withColumn("grave_so_far", F.sum("grave").over(cumulative_window))
        .groupBy("cliente_id")
        .agg(
            risk.alias("churn_risk_reclami"),
            F.sum("all").alias("num_reclami_totali"),
            F.sum("grave").alias("num_reclami_priorita_alta"),
            when(risk == "HIGH", high_risk_date)
            .otherwise(medium_risk_date)
            .alias("data_soglia"),
        )
        .filter(col("churn_risk_reclami").isin("HIGH", "MEDIUM"))
    )


def stream_complaints_after_rejections(
    transactions: DataFrame,
    complaints: DataFrame,
    accounts: DataFrame,
    warehouse: Warehouse,
    lookback_days: int = 7,
) -> DataFrame:
    """Return complaints that follow the customer's rejected transactions, with rejection totals.

    A stream-stream join would pair every complaint of a high-volume customer with every rejection.
    Instead, both streams feed one timeline per customer, with rejections aggregated by day.
    Each batch reads only the dates within `lookback_days` of its own events.
    """
    layout = monthly_layout("day", order=["day", "cliente_id"])
    timeline = AppendOnlyTable(
        warehouse, f"{COMPLAINT_CAUSES}_eventi", layout, _merge_events
    )
    causes = UpsertTable(
        warehouse, COMPLAINT_CAUSES, ["reclamo_id", "cliente_id", "data_reclamo"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_complaint = isnotnull("reclamo_id")
        customer_rejections = with_owner(
            batch_df.filter(~is_complaint).drop("cliente_id"),
            filter_accounts_with_owner(accounts),
        )
        events = _merge_events(
            batch_df.filter(is_complaint).unionByName(customer_rejections)
        )
        new_events = timeline.append(events, batch_id).rows
        date_range = sequence(
            date_sub("day", lookback_days), date_add("day", lookback_days)
        )
        days = (
            new_events.select("day").distinct().select(explode(date_range).alias("day"))
        )
        days = days.filter(year("day").between(date.min.year, date.max.year))
        events_in_range = timeline.matching(days, "day", layout.partitions_of(days))
        affected_events = filter_by_matching_values(
            events_in_range, new_events, "cliente_id"
        )
        causes.upsert(
            _changed_causes(affected_events, new_events, lookback_days), batch_id
        )

    rejections = transactions.filter(P.is_rejected() & P.has_transaction_date()).select(
        "conto_id",
        col("data_operazione").alias("day"),
        lit(1).alias("rejections"),
        col("importo").alias("amount"),
    )
    complaint_events = complaints.select(
        "reclamo_id", "cliente_id", col("data_apertura").alias("day")
    )
    process_available_batches(
        union_by_name([rejections, complaint_events.dropna()]),
        warehouse,
        COMPLAINT_CAUSES,
        process_batch,
    )
    return causes.read()


def _merge_events(events: DataFrame) -> DataFrame:
    """Deduplicate complaints and sum rejections (null ``reclamo_id``) per customer and day."""
    return events.groupBy("cliente_id", "day", "reclamo_id").agg(
        F.sum("rejections").alias("rejections"), sum_amount("amount").alias("amount")
    )


def _changed_causes(
    events: DataFrame, new_events: DataFrame, lookback_days: int
) -> DataFrame:
    """Recompute rejection totals for complaints with a new event in their lookback window."""
    keys = ["cliente_id", "day"]
    lookback_window = (
        Window.partitionBy("cliente_id")
        .orderBy("day_number")
        .rangeBetween(-lookback_days, 0)
    )
    rejection_date = when(isnotnull("rejections"), col("day"))
    totals = {
        "num_rifiutati": F.sum("rejections").over(lookback_window),
        "tot_rifiutato": cast_money(
            coalesce_zero(F.sum("amount").over(lookback_window))
        ),
        "data_ultimo_rifiuto": F.max(rejection_date).over(lookback_window),
    }
    changed_days = (
        union_by_name([events, new_events.select(*keys, lit(True).alias("new"))])
        .groupBy(*keys)
        .agg(
            F.sum("rejections").alias("rejections"),
            sum_amount("amount").alias("amount"),
            bool_or("new").alias("new"),
            count("reclamo_id").alias("complaints"),
        )
        .withColumn("day_number", unix_date("day"))
        .withColumns({**totals, "changed": bool_or("new").over(lookback_window)})
        .filter(col("changed") & (col("complaints") > 0) & (col("num_rifiutati") > 0))
        .select(*keys, *totals)
    )
    complaints = events.select("reclamo_id", *keys).dropna().distinct()
    return lookup_join(complaints, changed_days, keys).select(
        "reclamo_id", "cliente_id", col("day").alias("data_reclamo"), *totals
    )


def run_stream_complaint_risk_alerts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain a live table of customers at risk of churn based on their complaints."""
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    complaints = read_feed(raw, "reclami", warehouse)
    return stream_complaint_risk_alerts(complaints, raw.customers, warehouse)


def run_stream_complaints_after_rejections(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Link incoming complaints to the same customer's recently rejected transactions."""
    raw = RawLayer(spark, source)
    warehouse = Warehouse(spark, target)
    transactions, complaints = execute_in_parallel(
        spark, lambda table: read_feed(raw, table, warehouse), ["movimenti", "reclami"]
    )
    return stream_complaints_after_rejections(
        transactions, complaints, raw.accounts, warehouse
    )
