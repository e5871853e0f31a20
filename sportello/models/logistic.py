"""Logistic regression with MLlib, scoring held-out rows to prevent label leakage."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, isnotnull, lit

from sportello.models.features import NUM_FOLDS, assign_fold
from sportello.operators.frames import union_by_name
from sportello.session import execute_in_parallel
from sportello.sources.scratch import materialize

# Number of hash buckets for categorical predictors. Every value is hashed, however rare.
CODE_WEIGHTS = 4096
REG_PARAM = 0.01
TOLERANCE = 1e-4


class TrainTestSplit(NamedTuple):
    """Predicates that select the rows to train on and the rows to score."""

    training: Column
    scored: Column


def make_kfold_splits(key_col: str) -> list[TrainTestSplit]:
    """Build k-fold splits on `key_col`, so each fold is scored by a model trained on the others."""
    fold = assign_fold(key_col)
    return [
        TrainTestSplit(fold != held_out, fold == held_out)
        for held_out in range(NUM_FOLDS)
    ]


def predict_held_out_probabilities(
    examples: DataFrame,
    label_col: str,
    predictors: Sequence[str],
    splits: Sequence[TrainTestSplit],
) -> DataFrame:
    """Return each split's test rows with ``probabilita``, the probability that `label_col` is true.

    Rows with a null label are excluded from training; rows with null predictors are kept.
    """
    examples = materialize(examples)
    categorical_cols = [
        name
        for name, dtype in examples.dtypes
        if name in predictors and dtype == "string"
    ]
    numeric_cols = [name for name in predictors if name not in categorical_cols]
    imputed = {
        f"_{name}": column
        for name, column in zip(numeric_cols, _impute_with_mean(examples, numeric_cols))
    }
    featurized, input_cols = examples.withColumns(imputed), list(imputed)
    if categorical_cols:
        hasher = FeatureHasher(
            inputCols=categorical_cols, outputCol="_codes", numFeatures=CODE_WEIGHTS
        )
        featurized, input_cols = hasher.transform(featurized), [*input_cols, "_codes"]
    featurized = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        featurized
    )

    def score_split(split: TrainTestSplit) -> DataFrame:
        train_df = featurized.filter(split.training & isnotnull(label_col))
        predictions = _fit_and_predict(
            train_df, featurized.filter(split.scored), label_col
        )
        return predictions.select(*examples.columns, "probabilita")

    return union_by_name(
        execute_in_parallel(examples.sparkSession, score_split, splits)
    )


def _impute_with_mean(examples: DataFrame, numeric_cols: Sequence[str]) -> list[Column]:
    """Cast `numeric_cols` to double and replace nulls with the column mean."""
    columns = [col(name).cast("double") for name in numeric_cols]
    means = examples.select(count("*"), *map(avg, columns)).first()[1:]
    return [coalesce(column, lit(mean or 0.0)) for column, mean in zip(columns, means)]


def _fit_and_predict(
    train_df: DataFrame, test_df: DataFrame, label_col: str
) -> DataFrame:
    num_positives, num_rows = train_df.agg(count_if(label_col), count("*")).first()
    if num_positives in (0, num_rows):
        # With only one class there is nothing to fit, so use the Laplace-smoothed base rate.
        return test_df.withColumn(
            "probabilita", lit((num_positives + 1) / (num_rows + 2))
        )
    labelled = train_df.select("features", col(label_col).cast("double").alias("label"))
    model = LogisticRegression(regParam=REG_PARAM, tol=TOLERANCE).fit(labelled)
    return model.transform(test_df).withColumn(
        "probabilita", vector_to_array("probability")[1]
    )
