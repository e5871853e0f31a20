"""Approximate debit quantiles and heavy-hitter accounts in a single pass over the transactions."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
)

from sportello import codes
from sportello.functions import predicates as P
from sportello.functions.dates import truncate_to_month
from sportello.sources.raw import RawLayer

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a normalized rank error below 0.15% with 99% confidence.
KLL_SIZE = 2000

# A frequent-items sketch tracking k accounts has a count error of at most 2.7 N / k per account.
COUNTERS_PER_HEAVY_ACCOUNT = 12
# Sketches are merged in groups of this many input tasks first, so no task receives all of them.
MERGE_FAN_IN = 256


def approx_debit_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of debit amounts per month and channel.

    The sketch stores integer cents, so every estimate is the exact amount of an actual debit.
    """
    sketch = kll_sketch_agg_bigint((col("importo") * -100).cast("long"), KLL_SIZE)

    def estimate_quantile(rank: float) -> Column:
        cents = kll_sketch_get_quantile_bigint(sketch, lit(rank))
        return (cents * Decimal("0.01")).cast(transactions.schema["importo"].dataType)

    return (
        transactions.filter(P.is_spend() & P.has_transaction_date())
        .groupBy(truncate_to_month("data_operazione").alias("mese"), "canale")
        .agg(
            count("*").alias("num_spese"),
            *(estimate_quantile(rank).alias(name) for name, rank in QUANTILES.items()),
        )
    )


def approx_heavy_accounts(
    transactions: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find accounts with at least 1 / `share_denominator` of a channel's transactions.

    The estimation error is below 25% of that share. Filtering at 75% of it therefore keeps every
    heavy hitter and excludes all accounts with less than half the share.
    """
    max_items_tracked = lit(COUNTERS_PER_HEAVY_ACCOUNT * share_denominator)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_accounts = call_function(
        "approx_top_k_estimate", merged_sketch, lit(2 * share_denominator)
    )
    return (
        transactions.filter(isnotnull("conto_id") & col("canale").isin(*codes.CHANNELS))
        .groupBy("canale", floor(spark_partition_id() / MERGE_FAN_IN))
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", col("conto_id"), max_items_tracked
            ).alias("sketch"),
        )
        .groupBy("canale")
        .agg(F.sum("rows").alias("rows"), top_accounts.alias("commonest"))
        .select("canale", "rows", inline("commonest"))
        .filter(col("count") * share_denominator >= 0.75 * col("rows"))
        .select(
            "canale",
            col("item").alias("conto_id"),
            col("rows").alias("num_movimenti_canale"),
            col("count").alias("movimenti_stimati"),
        )
    )


def run_approx_debit_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and tail quantiles of debit amounts per month and channel."""
    return approx_debit_quantiles(RawLayer(spark, source).transactions)


def run_approx_heavy_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Find the heavy-hitter accounts in each channel by transaction count."""
    return approx_heavy_accounts(RawLayer(spark, source).transactions)
