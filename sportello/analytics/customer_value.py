"""Customer value reports: totals by label, RFM scores, AUM concentration and prospects."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    grouping_id,
    least,
    lit,
    when,
)

from sportello.clock import EXTRACT_DATE, add_months
from sportello.functions import predicates as P
from sportello.functions.aggregates import safe_divide, sum_amount, sum_amount_or_zero
from sportello.functions.dates import in_trailing_months
from sportello.marts.customers import label_customers
from sportello.operators.frames import explode_records
from sportello.operators.ordered import ceil_percent, exact_percentiles, value_ranks
from sportello.operators.owners import aggregate_by_customer
from sportello.sources.raw import RawLayer
from sportello.sources.scratch import materialize

CUBE_DIMENSIONS = ("segmento", "value_tier", "churn_risk_reclami", "engagement_status")
QUINTILES = {"q1": 20, "q2": 40, "q3": 60, "q4": 80}


def customer_label_cube(labelled_customers: DataFrame) -> DataFrame:
    """Build a cube of customer counts and AUM over the segment and label dimensions.

    ``livello`` is the grouping ID, with one bit per rolled-up dimension. It distinguishes subtotal
    rows from actual null values.
    """
    # Pre-aggregate the customers because the cube expands each input row into 16 rows.
    pre_aggregated = labelled_customers.groupBy(*CUBE_DIMENSIONS).agg(
        count("*").alias("customers"),
        count_if(P.is_closed()).alias("churned"),
        sum_amount("aum").alias("aum"),
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().alias("livello"),
        F.sum("customers").alias("num_clienti"),
        F.sum("churned").alias("num_churned"),
        sum_amount("aum").alias("aum_totale"),
    )
    return cube.select(
        "livello", *CUBE_DIMENSIONS, "num_clienti", "num_churned", "aum_totale"
    )


def customer_rfm_scores(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Score trailing-year recency, frequency and spend by quintile. Ties get the same score.

    A score is 1 plus the number of exact quintile thresholds below the value. Comparing against
    these 12 thresholds avoids ranking the entire customer base three times.
    """
    in_lookback = col("data_operazione").between(add_months(as_of, -12), as_of)
    spending = aggregate_by_customer(
        transactions.filter(P.is_spend() & in_lookback),
        accounts,
        sums={"num_spese": count("*"), "tot_speso": sum_amount(-col("importo"))},
        maxima={"data_ultima_spesa": F.max("data_operazione")},
    )
    customer_spend = materialize(spending.join(customers, "cliente_id", "left_semi"))
    measures = {
        "score_recency": datediff("data_ultima_spesa", lit(add_months(as_of, -12))),
        "score_frequency": col("num_spese"),
        "score_monetary": col("tot_speso"),
    }
    unpivoted = customer_spend.select(
        explode_records(
            dict(score=score, value=value) for score, value in measures.items()
        )
    )
    quintiles = exact_percentiles(unpivoted, ["score"], "value", QUINTILES).drop("size")
    thresholds = {row.score: row[1:] for row in quintiles.collect()}

    def assign_quintile(score: str) -> Column:
        flags = [
            (measures[score] > threshold).cast("int")
            for threshold in thresholds.get(score, [])
        ]
        return sum(flags, lit(1)).cast("long").alias(score)

    return customer_spend.select(
        "cliente_id",
        "data_ultima_spesa",
        "num_spese",
        "tot_speso",
        *map(assign_quintile, measures),
    )


def compute_aum_concentration(customers: DataFrame) -> DataFrame:
    """Compute the Gini coefficient and the AUM share of the top 1% and 10% in each segment."""
    aum, num_tied, num_below, segment_size = (
        col(name) for name in ("aum", "tied", "below", "size")
    )
    num_above = segment_size - num_below - num_tied
    total_aum = F.sum(aum * num_tied)

    def compute_top_share(percent: int) -> Column:
        num_in_top = least(
            num_tied, greatest(ceil_percent(segment_size, percent) - num_above, lit(0))
        )
        return safe_divide(F.sum(aum * num_in_top), total_aum)

    # Across all pairs, each AUM is added once per lower value and subtracted once per higher value.
    pairwise_diff_sum = F.sum(aum * num_tied * (num_below - num_above))
    return (
        value_ranks(customers.filter(aum > 0), ["segmento"], "aum")
        .groupBy("segmento")
        .agg(
            F.max(segment_size).alias("num_clienti"),
            sum_amount(aum * num_tied).alias("aum_totale"),
            compute_top_share(1).alias("quota_top_1"),
            compute_top_share(10).alias("quota_top_10"),
            (safe_divide(pairwise_diff_sum, total_aum) / F.max(segment_size)).alias(
                "gini"
            ),
        )
    )


def investment_prospects(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    complaints: DataFrame,
    as_of: date,
    min_balance: int = 10_000,
) -> DataFrame:
    """Find current salaried customers with idle cash and no recent investment or open complaint."""
    balances = accounts.groupBy("cliente_id").agg(
        sum_amount("saldo").alias("saldo_totale")
    )
    activity = aggregate_by_customer(
        transactions.filter(
            P.is_completed()
            & in_trailing_months("data_operazione", as_of)
            & (P.is_salary() | P.is_investment())
        ),
        accounts,
        sums={
            "num_stipendi": count_if(P.is_salary()),
            "tot_stipendi": sum_amount_or_zero(when(P.is_salary(), col("importo"))),
            "investments": count_if(P.is_investment()),
        },
    )
    pending_complainants = (
        complaints.filter(P.is_unresolved()).select("cliente_id").distinct()
    )
    return (
        customers.filter(~P.is_closed())
        .join(balances.filter(col("saldo_totale") >= min_balance), "cliente_id")
        .join(
            activity.filter((col("num_stipendi") > 0) & (col("investments") == 0)),
            "cliente_id",
        )
        .join(pending_complainants, "cliente_id", "left_anti")
        .select(
            "cliente_id", "segmento", "saldo_totale", "num_stipendi", "tot_stipendi"
        )
    )


def run_customer_label_cube(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Build the dashboard cube of customer counts and AUM by segment and labels."""
    raw = RawLayer(spark, source)
    return customer_label_cube(
        label_customers(
            raw.customers, raw.accounts, raw.transactions, raw.complaints, as_of
        )
    )


def run_customer_rfm_scores(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Score each customer's recency, frequency and spend from 1 to 5."""
    raw = RawLayer(spark, source)
    return customer_rfm_scores(raw.customers, raw.accounts, raw.transactions, as_of)


def run_aum_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Report the concentration of AUM among each segment's wealthiest customers."""
    return compute_aum_concentration(RawLayer(spark, source).customers)


def run_investment_prospects(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """List the customers to target with an investment offer."""
    raw = RawLayer(spark, source)
    return investment_prospects(
        raw.customers, raw.accounts, raw.transactions, raw.complaints, as_of
    )
