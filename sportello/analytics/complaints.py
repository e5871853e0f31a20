"""Complaint reports: backlog ageing, impact on customer activity and repeat rates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, unix_date

from sportello.clock import EXTRACT_DATE
from sportello.functions import predicates as P
from sportello.functions.aggregates import (
    alias_columns,
    safe_divide,
    sum_amount,
    sum_amount_or_zero,
)
from sportello.functions.dates import days_between
from sportello.operators.frames import union_by_name
from sportello.operators.joins import lookup_join
from sportello.operators.owners import with_customer
from sportello.operators.tasks import group_by_high_cardinality
from sportello.operators.timeline import DayRange, with_range_sums
from sportello.sources.raw import RawLayer


def complaint_backlog_ageing(
    complaints: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Count unresolved complaints by package, priority and age, with the affected customers' AUM.

    A complaint counts as resolved if any of its rows is closed.
    """
    closed_ids = complaints.filter(P.is_closed()).select("reclamo_id").distinct()
    pending = lookup_join(
        complaints.filter(P.is_unresolved()), closed_ids, ["reclamo_id"], "left_anti"
    )
    age_days = days_between(lit(as_of), "data_apertura")
    counts = {
        "num_pendenti": count("*"),
        "num_entro_30g": count_if(age_days <= 30),
        "num_entro_90g": count_if(age_days.between(31, 90)),
        "num_oltre_90g": count_if(age_days > 90),
    }
    return (
        pending.groupBy("cliente_id", "priorita")
        .agg(*alias_columns(counts), F.max(age_days).alias("oldest"))
        .join(customers, "cliente_id", "left")
        .groupBy("pacchetto_id", "priorita")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.max("oldest").alias("giorni_massimi"),
            sum_amount_or_zero("aum").alias("aum_in_attesa"),
        )
    )


def complaint_activity_impact(
    complaints: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    as_of: date,
    days: int = 90,
) -> DataFrame:
    """Aggregate each customer's completed transactions before and after each complaint date."""
    valid_complaints = complaints.dropna(subset=["cliente_id", "data_apertura"])
    daily_complaints = valid_complaints.groupBy(
        "cliente_id", col("data_apertura").alias("data_reclamo")
    ).agg(
        count("*").alias("num_reclami"),
        (count_if(P.is_accepted()) > 0).alias("accolto"),
    )
    completed_txns = transactions.filter(P.is_completed() & P.has_transaction_date())
    complainant_txns = with_customer(
        completed_txns, accounts, valid_complaints.select("cliente_id").distinct()
    )
    daily_activity = (
        group_by_high_cardinality(complainant_txns, "cliente_id", "data_operazione")
        .agg(count("*").alias("rows"), sum_amount("importo").alias("net"))
        .withColumnRenamed("data_operazione", "data_reclamo")
    )
    timeline = with_range_sums(
        union_by_name([daily_complaints, daily_activity]),
        "cliente_id",
        "data_reclamo",
        num_prima=DayRange("rows", -days, -1),
        num_dopo=DayRange("rows", 1, days),
        flusso_prima=DayRange("net", -days, -1),
        flusso_dopo=DayRange("net", 1, days),
    )
    return (
        timeline.filter(isnotnull("num_reclami"))
        .withColumn(
            "periodo_completo", col("data_reclamo") <= as_of - timedelta(days=days)
        )
        .drop("rows", "net")
    )


def repeat_complaint_rates(
    complaints: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Compute the repeat rate of closed complaints within `days` days, by outcome and priority.

    A customer has a different complaint in the follow-up window if and only if the window's minimum
    or maximum ID differs. Tracking two IDs per customer and day thus avoids a pairwise self-join.
    """
    join_keys = ["cliente_id", "data_apertura"]
    valid_complaints = complaints.dropna(subset=join_keys)
    followup_window = (
        Window.partitionBy("cliente_id").orderBy("day_number").rangeBetween(1, days)
    )
    followup_ids = (
        valid_complaints.groupBy(*join_keys)
        .agg(F.min("reclamo_id").alias("least"), F.max("reclamo_id").alias("greatest"))
        .withColumn("day_number", unix_date("data_apertura"))
        .select(
            *join_keys,
            F.min("least").over(followup_window).alias("least"),
            F.max("greatest").over(followup_window).alias("greatest"),
        )
        .filter(isnotnull("least"))
    )
    has_full_window = col("data_apertura") <= as_of - timedelta(days=days)
    has_repeat = (col("least") != col("reclamo_id")) | (
        col("greatest") != col("reclamo_id")
    )
    return (
        lookup_join(
            valid_complaints.filter(P.is_closed() & has_full_window),
            followup_ids,
            join_keys,
            "left",
        )
        .groupBy("esito", "priorita")
        .agg(count("*").alias("num_chiusi"), count_if(has_repeat).alias("num_ripetuti"))
        .withColumn("tasso_ripetizione", safe_divide("num_ripetuti", "num_chiusi"))
    )


def run_complaint_backlog_ageing(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report the age of unresolved complaints by package and priority."""
    raw = RawLayer(spark, source)
    return complaint_backlog_ageing(raw.complaints, raw.customers, as_of)


def run_complaint_activity_impact(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Summarize customer transactions in the 90 days before and after each complaint."""
    raw = RawLayer(spark, source)
    return complaint_activity_impact(
        raw.complaints, raw.accounts, raw.transactions, as_of
    )


def run_repeat_complaint_rates(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report the share of closed complaints followed by another within 30 days of being opened."""
    return repeat_complaint_rates(RawLayer(spark, source).complaints, as_of)
