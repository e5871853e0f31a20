"""K-means customer segmentation by service usage and by assets under management (AUM)."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log10,
    when,
)

from sportello import codes
from sportello.clock import EXTRACT_DATE
from sportello.functions import predicates as P
from sportello.functions import rules
from sportello.functions.aggregates import safe_divide
from sportello.functions.dates import in_trailing_months
from sportello.operators.owners import aggregate_by_customer, filter_accounts_with_owner
from sportello.session import execute_in_parallel
from sportello.sources.raw import RawLayer
from sportello.sources.scratch import materialize

# K-means has converged when no centroid moves by more than this distance.
SHARE_TOLERANCE = 0.001


def behaviour_segments(
    transactions: DataFrame,
    accounts: DataFrame,
    as_of: date,
    k: int = 5,
    num_runs: int = 4,
) -> DataFrame:
    """Cluster customers by each service's share of their transactions in the last 12 months.

    K-means can converge to a poor local optimum, so the best of `num_runs` runs is used.
    """
    service_filters = {
        "quota_stipendi": P.is_salary(),
        "quota_carta": P.is_card_payment(),
        "quota_prelievi": col("tipo_operazione") == codes.WITHDRAWAL,
        "quota_investimenti": P.is_investment(),
        "quota_digitale": P.is_digital(),
    }
    usage_counts = aggregate_by_customer(
        transactions.filter(
            P.is_completed() & in_trailing_months("data_operazione", as_of)
        ),
        filter_accounts_with_owner(accounts),
        sums={
            "rows": count("*"),
            **{
                name: count_if(condition) for name, condition in service_filters.items()
            },
        },
    )
    usage_shares = materialize(
        usage_counts.select(
            "cliente_id",
            *(safe_divide(name, "rows").alias(name) for name in service_filters)
        )
    )
    return _assign_kmeans_clusters(
        usage_shares, list(service_filters), k, num_runs
    ).withColumnRenamed("cluster", "gruppo")


def _assign_kmeans_clusters(
    df: DataFrame, feature_cols: Sequence[str], k: int, num_runs: int
) -> DataFrame:
    """Add a ``cluster`` column, fitting k-means on the distinct points weighted by their count."""
    if df.isEmpty():
        return df.withColumn("cluster", lit(0).cast("long"))
    features = array_to_vector(array(*feature_cols))
    weighted_points = materialize(df.groupBy(*feature_cols).count()).withColumn(
        "features", features
    )
    # MLlib's default solver fails when there are fewer distinct points than clusters.
    estimators = [
        KMeans(k=k, seed=seed, tol=SHARE_TOLERANCE, weightCol="count", solver="row")
        for seed in range(num_runs)
    ]
    models = execute_in_parallel(
        df.sparkSession, lambda kmeans: kmeans.fit(weighted_points), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    cluster = col("prediction").cast("long").alias("cluster")
    return best_model.transform(df.withColumn("features", features)).select(
        *df.columns, cluster
    )


def value_tier_calibration(customers: DataFrame, max_iterations: int = 10) -> DataFrame:
    """Calibrate the value tiers with k-means on log AUM, initialized from the fixed tiers.

    Distinct AUM values are materialized once. Each iteration reduces them to at most 4 centroids.
    """
    customers_with_aum = customers.filter(col("aum") > 0)
    log_aum = log10(col("aum").cast("double"))
    aum_counts = materialize(customers_with_aum.groupBy("aum").count())

    def compute_centroids(tier: Column) -> dict[str, float]:
        mean = F.sum(log_aum * col("count")) / F.sum("count")
        return dict(aum_counts.groupBy(tier).agg(mean).collect())

    tier = fixed_tier = rules.value_tier(col("aum"))
    centroids = compute_centroids(tier)
    for _ in range(max_iterations):
        if len(centroids) < 2:
            break
        tier = _nearest_centroid(log_aum, centroids)
        previous_centroids, centroids = centroids, compute_centroids(tier)
        if centroids == previous_centroids:
            break
    centroid_aum_exprs = [
        when(tier == name, 10.0**centroid) for name, centroid in centroids.items()
    ]
    return customers_with_aum.select(
        "cliente_id",
        fixed_tier.alias("value_tier"),
        tier.alias("tier_calibrato"),
        coalesce(*centroid_aum_exprs, lit(None).cast("double")).alias("aum_tipico"),
    )


def _nearest_centroid(value: Column, centroids: Mapping[str, float]) -> Column:
    """Return the name of the centroid nearest to `value`. Ties go to the lower centroid."""
    sorted_names = sorted(centroids, key=centroids.get)
    conditions = {
        lower: F.abs(value - centroids[lower]) <= F.abs(value - centroids[upper])
        for lower, upper in pairwise(sorted_names)
    }
    return rules.first_match(conditions, sorted_names[-1])


def run_behaviour_segments(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Build five customer segments from salary, card, cash, investment and digital usage."""
    raw = RawLayer(spark, source)
    return behaviour_segments(raw.transactions, raw.accounts, as_of)


def run_value_tier_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Fit the value tiers to the AUM distribution and return both fixed and calibrated tiers."""
    return value_tier_calibration(RawLayer(spark, source).customers)
