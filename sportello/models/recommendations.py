"""Package recommendations based on the subscriptions of similar customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, isnull, posexplode

from sportello.clock import EXTRACT_DATE
from sportello.functions.rules import normalize_code, value_tier
from sportello.models.backoff import BackoffLevel, with_predicted_labels
from sportello.models.features import assign_fold, plausible_age
from sportello.operators.joins import lookup_join
from sportello.sources.raw import RawLayer

AGE_BAND_YEARS = 15
PEER_LEVELS = (
    BackoffLevel(["segment", "tier", "age_band"], min_support=50),
    BackoffLevel(["segment", "tier"], min_support=25),
    BackoffLevel(["segment"], min_support=2),
)


def package_recommendations(
    customers: DataFrame, packages: DataFrame, as_of: date, n: int = 3
) -> DataFrame:
    """Return the top `n` launched packages per customer, ranked by popularity among peers.

    A customer's own subscription does not affect the ranking, so it can be used for evaluation.
    """
    is_launched = isnull("data_lancio") | (col("data_lancio") <= as_of)
    launched_packages = packages.filter(is_launched).select(
        "pacchetto_id", col("pacchetto_id").alias("held")
    )
    profiles = lookup_join(
        customers, launched_packages, ["pacchetto_id"], "left"
    ).select(
        "cliente_id",
        "held",
        assign_fold("cliente_id").alias("fold"),
        normalize_code("segmento").alias("segment"),
        value_tier(col("aum")).alias("tier"),
        floor(plausible_age(as_of) / AGE_BAND_YEARS).alias("age_band"),
    )
    predictions = with_predicted_labels(
        profiles, "held", PEER_LEVELS, n, launched_packages.select("held")
    )
    return predictions.select(
        "*", posexplode("likeliest").alias("index", "pacchetto_id")
    ).select(
        "cliente_id",
        (col("index") + 1).cast("long").alias("posizione"),
        "pacchetto_id",
        col("pacchetto_id").eqNullSafe(col("held")).alias("gia_sottoscritto"),
    )


def run_package_recommendations(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Recommend three packages per customer based on similar customers' subscriptions."""
    raw = RawLayer(spark, source)
    return package_recommendations(raw.customers, raw.packages, as_of)
