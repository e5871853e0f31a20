"""Retention analytics: churn signals, customer reactivations and outreach lists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    unix_date,
    when,
)

from sportello.clock import EXTRACT_DATE, add_months, last_month_end, month_start
from sportello.functions import predicates as P
from sportello.functions import rules
from sportello.functions.aggregates import (
    safe_divide,
    sum_amount,
    sum_amount_or_zero,
    fill_nulls_with_zero,
)
from sportello.functions.dates import days_between, month_boundaries, truncate_to_month
from sportello.marts.customers import churn_risk_label, aggregate_complaints_by_customer
from sportello.operators.ordered import top_n_per_group
from sportello.operators.owners import (
    aggregate_by_customer,
    filter_accounts_with_owner,
    with_owner,
)
from sportello.operators.tasks import group_by_high_cardinality, repartition_if_large
from sportello.sources.raw import RawLayer


def retention_call_list(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    complaints: DataFrame,
    as_of: date,
    max_per_region: int = 20,
    min_aum: int = rules.VALUE_TIER_THRESHOLDS["MID_VALUE"],
) -> DataFrame:
    """Return each region's top at-risk customers by AUM, excluding those already churned.

    A customer is at risk if inactive or if their complaint-based churn risk is medium or high.
    """
    last_txn_date = col("data_ultimo_movimento")
    last_activity = aggregate_by_customer(
        transactions,
        accounts,
        sums={},
        maxima={"data_ultimo_movimento": F.max("data_operazione")},
    )
    has_complaint_risk = churn_risk_label().isin("HIGH", "MEDIUM")
    is_inactive = last_txn_date.isNull() | (
        last_txn_date < add_months(as_of, -rules.INACTIVITY_MONTHS)
    )
    reasons = {
        "ENTRAMBI": has_complaint_risk & is_inactive,
        "RECLAMI": has_complaint_risk,
        "INATTIVITA": is_inactive,
    }
    at_risk = (
        customers.filter((col("aum") >= min_aum) & ~P.is_closed())
        .join(last_activity, "cliente_id", "left")
        .join(aggregate_complaints_by_customer(complaints), "cliente_id", "left")
        .filter(has_complaint_risk | is_inactive)
    )
    order_by = [desc("aum"), "cliente_id"]
    return top_n_per_group(
        at_risk, ["regione"], order_by, max_per_region, "posizione"
    ).select(
        "regione",
        "posizione",
        "cliente_id",
        "aum",
        rules.first_match(reasons).alias("motivo"),
        *fill_nulls_with_zero("num_reclami_totali"),
        last_txn_date,
    )


def churn_risk_backtest(customers: DataFrame, complaints: DataFrame) -> DataFrame:
    """Compute actual churn per value tier and risk label, with lift over the tier's churn rate."""
    tier_window = Window.partitionBy("value_tier")
    churn_rate = safe_divide("num_churned", "num_clienti")
    tier_rate = safe_divide(
        F.sum("num_churned").over(tier_window), F.sum("num_clienti").over(tier_window)
    )
    return (
        customers.filter(isnotnull("stato"))
        .join(aggregate_complaints_by_customer(complaints), "cliente_id", "left")
        .groupBy(
            rules.value_tier(col("aum")).alias("value_tier"),
            churn_risk_label().alias("churn_risk_reclami"),
        )
        .agg(
            count("*").alias("num_clienti"),
            count_if(P.is_closed()).alias("num_churned"),
            sum_amount_or_zero(when(P.is_closed(), col("aum"))).alias("aum_perso"),
        )
        .select(
            "value_tier",
            "churn_risk_reclami",
            "num_clienti",
            "num_churned",
            churn_rate.alias("churn_rate"),
            safe_divide(churn_rate, tier_rate).alias("lift"),
            "aum_perso",
        )
    )


def salary_interruptions(
    transactions: DataFrame,
    accounts: DataFrame,
    as_of: date,
    min_paid_months: int = 3,
    min_missed_months: int = 2,
) -> DataFrame:
    """Find interrupted streaks of monthly salary credits, considering only complete months."""
    cutoff_date = last_month_end(as_of)
    salaries = transactions.filter(
        P.is_completed()
        & P.is_salary()
        & (col("importo") > 0)
        & (col("data_operazione") <= cutoff_date)
    ).withColumn("mese", truncate_to_month("data_operazione"))
    paid_months = aggregate_by_customer(
        salaries,
        filter_accounts_with_owner(accounts),
        {"paid": sum_amount("importo")},
        by=["mese"],
    )

    customer_window = Window.partitionBy("cliente_id").orderBy("mese")
    # Gaps and islands: month minus row number is constant within a streak of consecutive months.
    streak_id = F.add_months("mese", -row_number().over(customer_window))
    streaks = (
        paid_months.withColumns(
            {"run": streak_id, "next": lead("mese").over(customer_window)}
        )
        .groupBy("cliente_id", "run")
        .agg(
            F.min("mese").alias("primo_mese"),
            F.max("mese").alias("ultimo_mese"),
            count("*").alias("num_mesi"),
            sum_amount("paid").alias("tot_stipendi"),
            max_by("next", "mese").alias("mese_ripresa"),
        )
    )
    gap_end = coalesce("mese_ripresa", lit(month_start(cutoff_date, 1)))
    missed_months = month_boundaries(gap_end, "ultimo_mese") - 1
    return streaks.filter(
        (col("num_mesi") >= min_paid_months) & (missed_months >= min_missed_months)
    ).drop("run")


def dormant_reactivations(
    transactions: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Find reactivations after more than six months of inactivity.

    Each row includes the transaction count for the first 90 days from the reactivation date.
    """
    customer_txns = with_owner(
        transactions.filter(col("data_operazione") <= as_of),
        filter_accounts_with_owner(accounts),
    )
    active_days = (
        group_by_high_cardinality(customer_txns, "cliente_id", "data_operazione")
        .agg(count("*").alias("rows"))
        .withColumnRenamed("data_operazione", "data_ritorno")
        .withColumn("day_number", unix_date("data_ritorno"))
    )
    customer_window = Window.partitionBy("cliente_id").orderBy("day_number")
    previous_date = lag("data_ritorno").over(customer_window)
    partitioned_days = repartition_if_large(active_days, "cliente_id")
    return partitioned_days.select(
        "cliente_id",
        "data_ritorno",
        previous_date.alias("data_precedente"),
        days_between("data_ritorno", previous_date).alias("giorni_inattivi"),
        F.sum("rows")
        .over(customer_window.rangeBetween(0, 89))
        .alias("num_movimenti_90g"),
    ).filter(
        col("data_precedente") < F.add_months("data_ritorno", -rules.INACTIVITY_MONTHS)
    )


def run_retention_call_list(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """List each region's 20 most valuable customers at risk due to complaints or inactivity."""
    raw = RawLayer(spark, source)
    return retention_call_list(
        raw.customers, raw.accounts, raw.transactions, raw.complaints, as_of
    )


def run_churn_risk_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest the complaint-based churn risk labels against actual churn."""
    raw = RawLayer(spark, source)
    return churn_risk_backtest(raw.customers, raw.complaints)


def run_salary_interruptions(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Detect interruptions in regular salary credits, an early sign of a move to another bank."""
    raw = RawLayer(spark, source)
    return salary_interruptions(raw.transactions, raw.accounts, as_of)


def run_dormant_reactivations(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Find customers who reactivated after more than six months of inactivity."""
    raw = RawLayer(spark, source)
    return dormant_reactivations(raw.transactions, raw.accounts, as_of)
