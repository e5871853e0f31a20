"""Imputation of missing raw values: credit scores and transaction categories."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    floor,
    get,
    lit,
    log1p,
    rint,
    signum,
)

from sportello.clock import EXTRACT_DATE
from sportello.models.backoff import BackoffLevel, with_predicted_labels
from sportello.models.features import assign_fold, log_of_positive, plausible_age
from sportello.sources.raw import RawLayer

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-12

# Amounts in the same bucket differ by less than a third.
BUCKETS_PER_LOG_UNIT = 3.5
CATEGORY_LEVELS = (
    BackoffLevel(["tipo_operazione", "band", "canale", "whole_euros"], min_support=4),
    BackoffLevel(["tipo_operazione", "band"], min_support=2),
    BackoffLevel(["tipo_operazione"], min_support=1),
)


def credit_score_imputation(customers: DataFrame, as_of: date) -> DataFrame:
    """Return each credit score, its estimate from income, assets and age, and the two coalesced."""
    predictors = [
        log_of_positive("reddito_annuo"),
        log_of_positive("aum"),
        plausible_age(as_of),
    ]
    score = col("score_credito")
    estimate = fit_least_squares(customers, predictors, score)
    return customers.select(
        "cliente_id",
        score,
        estimate.alias("score_stimato"),
        coalesce(score.cast("double"), estimate).alias("score_finale"),
    )


def fit_least_squares(
    df: DataFrame, predictors: Sequence[Column], target: Column
) -> Column:
    """Fit ordinary least squares with an intercept on complete rows and return the prediction.

    The prediction is null if the solution is not unique. The fit needs only the means and
    covariances, which are computed in a single aggregation.
    """
    variables = [variable.cast("double") for variable in (*predictors, target)]
    complete_rows = df.filter(sum(variables).isNotNull())
    num_rows, means, covariances = complete_rows.agg(
        count("*"),
        array(*map(avg, variables)),
        array(*(array(*(covar_pop(x, y) for y in variables)) for x in variables[:-1])),
    ).first()
    null_prediction = lit(None).cast("double")
    if num_rows <= len(predictors):
        return null_prediction
    cov_xx = np.array(covariances)[:, :-1]
    cov_xy = np.array(covariances)[:, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    if np.any(stddevs <= COLLINEARITY_TOLERANCE * np.abs(means[:-1])):
        return null_prediction
    correlations = cov_xx / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations).min() < COLLINEARITY_TOLERANCE:
        return null_prediction
    slopes = np.linalg.solve(cov_xx, cov_xy).tolist()
    return means[-1] + sum(
        slope * (x - mean) for slope, x, mean in zip(slopes, variables, means)
    )


def transaction_category_fill(transactions: DataFrame) -> DataFrame:
    """Return each transaction's category, its prediction from similar rows, and the two coalesced.

    Rows with the same ID share a fold, preventing label leakage between versions of a transaction.
    """
    amount = col("importo").cast("double")
    featurized = transactions.select(
        "movimento_id",
        "categoria",
        "tipo_operazione",
        "canale",
        assign_fold("movimento_id").alias("fold"),
        floor(signum(amount) * log1p(F.abs(amount)) * BUCKETS_PER_LOG_UNIT).alias(
            "band"
        ),
        (amount == rint(amount)).alias("whole_euros"),
    )
    predicted = get("likeliest", 0)
    return with_predicted_labels(featurized, "categoria", CATEGORY_LEVELS).select(
        "movimento_id",
        "categoria",
        predicted.alias("categoria_prevista"),
        coalesce("categoria", predicted).alias("categoria_finale"),
    )


def run_credit_score_imputation(
    spark: SparkSession, source: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Estimate missing credit scores from income, assets and age."""
    return credit_score_imputation(RawLayer(spark, source).customers, as_of)


def run_transaction_category_fill(spark: SparkSession, source: str) -> DataFrame:
    """Fill in missing transaction categories from the labelled transactions."""
    return transaction_category_fill(RawLayer(spark, source).transactions)
