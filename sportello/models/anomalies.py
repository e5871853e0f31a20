"""Anomaly scores measuring how far each transaction deviates from its customer's baseline.

A baseline is a fixed number of sums, so fitting takes one aggregation regardless of transaction
volume. The sums include the scored transaction, which is subtracted when scoring (leave-one-out).
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    find_in_set,
    get,
    greatest,
    hour,
    lit,
    ln,
    nullif,
    rint,
    when,
)

from sportello import codes
from sportello.functions.aggregates import alias_columns, coalesce_zero, safe_divide
from sportello.functions.rules import first_match, normalize_code
from sportello.operators.joins import lookup_join
from sportello.operators.owners import aggregate_by_customer, with_customer
from sportello.sources.raw import RawLayer
from sportello.sources.scratch import materialize

# Weight, in transactions, of the segment-level prior that smooths each customer's baseline.
PRIOR_TRANSACTIONS = 10
HOURS_PER_BUCKET = 4

# Amounts are assumed log-normal. Even constant amounts get this standard deviation (about 25%).
MIN_SPREAD = 0.25
MOMENT_COLUMNS = ("amounts", "sizes", "squares")


class CategoricalFeature(NamedTuple):
    """A transaction feature encoded as a zero-based `index` into a fixed number of `classes`."""

    index: Column
    classes: int


def transaction_anomaly_scores(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Score each transaction of a known customer by its amount, type, channel and hour.

    Each ``scarto`` is the natural log of the likelihood ratio of the customer's most likely value
    to the observed one: 0 is typical and 4.6 is 100 times rarer. Amounts are compared within their
    type. ``punteggio`` sums the four scores, and ``motivo`` names the largest, if nonzero.
    """
    features = _categorical_features()
    class_columns = {
        f"class_{name}": feature.index for name, feature in features.items()
    }
    log_amount = ln(1 + F.abs(col("importo").cast("double")))
    featurized = transactions.withColumns({"size": log_amount, **class_columns})
    baselines = materialize(
        _build_customer_baselines(featurized, accounts, customers, features)
    )
    deviations = {
        "importo": _amount_deviation_score(),
        **{name: _rarity_score(name) for name in features},
    }
    scored = with_customer(
        featurized, accounts, baselines, *baselines.columns[1:]
    ).select(
        "movimento_id",
        "conto_id",
        "cliente_id",
        "data_operazione",
        "registrato_il",
        "tipo_operazione",
        "canale",
        "importo",
        *(
            _round_score(score).alias(f"scarto_{name}")
            for name, score in deviations.items()
        ),
    )
    component_scores = {name.upper(): col(f"scarto_{name}") for name in deviations}
    max_score = nullif(greatest(*component_scores.values()), lit(0))
    reason = first_match(
        {name: score == max_score for name, score in component_scores.items()}
    )
    return scored.withColumns(
        {"punteggio": sum(component_scores.values()), "motivo": reason}
    )


def _categorical_features() -> dict[str, CategoricalFeature]:
    def encode_category(column: str, values: Sequence[str]) -> CategoricalFeature:
        position = find_in_set(normalize_code(column), lit(",".join(values)))
        return CategoricalFeature(coalesce_zero(position), len(values) + 1)

    return {
        "tipo": encode_category("tipo_operazione", codes.TYPES),
        "canale": encode_category("canale", codes.CHANNELS + codes.MINOR_CHANNELS),
        "ora": CategoricalFeature(
            (hour("registrato_il") / HOURS_PER_BUCKET).cast("int"),
            24 // HOURS_PER_BUCKET,
        ),
    }


def _build_customer_baselines(
    featurized: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    features: Mapping[str, CategoricalFeature],
) -> DataFrame:
    """Build smoothed per-customer arrays of feature class counts and log-amount moments by type."""
    sums, denominators = {"rows": F.count("*")}, {}
    for name, feature in features.items():
        for index in range(feature.classes):
            sums[f"{name}_{index}"] = count_if(col(f"class_{name}") == index)
            denominators[f"{name}_{index}"] = "rows"
    for index in range(features["tipo"].classes):
        log_amount = when(col("class_tipo") == index, col("size"))
        for name, moment in zip(
            MOMENT_COLUMNS,
            (F.count(log_amount), F.sum(log_amount), F.sum(log_amount * log_amount)),
        ):
            sums[f"{name}_{index}"] = coalesce_zero(moment)
            denominators[f"{name}_{index}"] = f"amounts_{index}"

    segment = coalesce(normalize_code("segmento"), lit("")).alias("segment")
    segments = customers.select("cliente_id", segment)
    customer_stats = materialize(
        aggregate_by_customer(featurized, accounts, sums).join(segments, "cliente_id")
    )
    priors = {
        f"typical_{name}": safe_divide(F.sum(name), F.sum(denominator))
        for name, denominator in denominators.items()
    }

    def smooth_baseline(name: str) -> Column:
        columns = [column for column in denominators if column.startswith(f"{name}_")]
        smoothed = [
            col(column) + PRIOR_TRANSACTIONS * col(f"typical_{column}")
            for column in columns
        ]
        return array(smoothed).alias(f"habit_{name}")

    with_priors = lookup_join(
        customer_stats,
        customer_stats.groupBy("segment").agg(*alias_columns(priors)),
        ["segment"],
    )
    return with_priors.select(
        "cliente_id", *map(smooth_baseline, [*features, *MOMENT_COLUMNS])
    )


def _rarity_score(feature_name: str) -> Column:
    counts = col(f"habit_{feature_name}")
    return ln((array_max(counts) - 1) / (get(counts, col(f"class_{feature_name}")) - 1))


def _amount_deviation_score() -> Column:
    """Return half the squared leave-one-out z-score of the log amount, or zero for a null amount."""
    log_amount = col("size")
    count, total, sum_squares = (
        get(f"habit_{name}", col("class_tipo")) for name in MOMENT_COLUMNS
    )
    mean = (total - log_amount) / (count - 1)
    variance = (
        (sum_squares - log_amount * log_amount) / (count - 1)
        - mean * mean
        + MIN_SPREAD**2
    )
    return coalesce_zero((log_amount - mean) * (log_amount - mean) / (2 * variance))


def _round_score(score: Column) -> Column:
    """Round to three decimals so summation-order noise does not give a typical row a ``motivo``."""
    return rint(score * 1000) / 1000


def run_transaction_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score transactions by how far they deviate from their customer's baseline."""
    raw = RawLayer(spark, source)
    return transaction_anomaly_scores(raw.transactions, raw.accounts, raw.customers)
