"""Approximate distinct customer counts over long periods and across channels."""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    when,
)

from sportello import codes
from sportello.clock import EXTRACT_DATE
from sportello.functions import predicates as P
from sportello.functions.aggregates import alias_columns
from sportello.functions.dates import in_trailing_months
from sportello.operators.frames import explode_records
from sportello.operators.owners import (
    aggregate_by_segment_and_month,
    filter_accounts_with_owner,
)
from sportello.sketches.volumes import MERGE_FAN_IN
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import Warehouse

MONTHLY_SKETCHES = "stg_clienti_attivi_sintesi"
PERIODS = {"MESE": "month", "TRIMESTRE": "quarter", "ANNO": "year"}

# Sketches of 2^14 entries have a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def monthly_customer_sketches(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count completed transactions and build a customer HyperLogLog sketch per segment and month."""
    return aggregate_by_segment_and_month(
        transactions.filter(P.is_completed() & P.has_transaction_date()),
        accounts,
        customers,
        sums={"num_movimenti": count("*")},
        distinct={"clienti": hll_sketch_agg("cliente_id", HLL_LG_CONFIG_K)},
    )


def approx_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate active customers per segment by month, quarter and year from monthly sketches."""
    periods = explode_records(
        dict(livello=granularity, periodo=trunc("mese", unit))
        for granularity, unit in PERIODS.items()
    )
    return (
        sketches.select("*", periods)
        .groupBy("livello", "periodo", "segmento")
        .agg(
            F.sum("num_movimenti").alias("num_movimenti"),
            hll_sketch_estimate(hll_union_agg("clienti")).alias("clienti_stimati"),
        )
    )


def approx_channel_overlap(
    transactions: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Estimate how many customers used either and both of each channel pair in the last 12 months.

    Theta sketches support intersection as well as union, so five sketches cover all ten pairs.
    """
    channels = sorted(codes.CHANNELS)
    usage_flags = {channel: bool_or(col("canale") == channel) for channel in channels}
    sketch_exprs = {
        channel: theta_sketch_agg(
            when(col(channel), col("cliente_id")), HLL_LG_CONFIG_K
        )
        for channel in channels
    }
    sketches = (
        transactions.filter(
            P.is_completed() & in_trailing_months("data_operazione", as_of)
        )
        .groupBy("conto_id")
        .agg(*alias_columns(usage_flags))
        .join(filter_accounts_with_owner(accounts), "conto_id")
        .groupBy(floor(spark_partition_id() / MERGE_FAN_IN))
        .agg(*alias_columns(sketch_exprs))
        .agg(
            *(
                theta_union_agg(channel, HLL_LG_CONFIG_K).alias(channel)
                for channel in channels
            )
        )
    )
    pairs = explode_records(
        dict(
            canale_a=a,
            canale_b=b,
            clienti_unione=theta_sketch_estimate(theta_union(a, b, HLL_LG_CONFIG_K)),
            clienti_comuni=theta_sketch_estimate(theta_intersection(a, b)),
        )
        for a, b in combinations(channels, 2)
    )
    return sketches.select(pairs).withColumn(
        "clienti_comuni", least("clienti_comuni", "clienti_unione")
    )


def run_approx_active_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate active customers per segment by month, quarter and year."""
    raw = RawLayer(spark, source)
    sketches = monthly_customer_sketches(raw.transactions, raw.accounts, raw.customers)
    return approx_active_customers(
        Warehouse(spark, target).replace(MONTHLY_SKETCHES, sketches)
    )


def run_approx_channel_overlap(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Estimate the customer overlap between each pair of channels."""
    raw = RawLayer(spark, source)
    return approx_channel_overlap(raw.transactions, raw.accounts, as_of)
