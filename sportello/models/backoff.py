"""Backoff classifier for open-ended label sets: predicts the most frequent labels of similar rows.

Training is a single aggregation, regardless of the number of rows and labels. Rows are similar if
they match on a list of features. When too few match, the model backs off to shorter lists.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from sportello.models.features import NUM_FOLDS
from sportello.operators.frames import explode_records, union_by_name
from sportello.operators.joins import lookup_join
from sportello.operators.ordered import top_n_per_group
from sportello.sources.scratch import materialize

PEER_GROUP_KEYS = ["fold", "level", "peers"]


class BackoffLevel(NamedTuple):
    """The feature columns that define a peer group, and the minimum row count a label needs in it."""

    traits: Sequence[str]
    min_support: int


def with_predicted_labels(
    df: DataFrame,
    label_col: str,
    levels: Sequence[BackoffLevel],
    n: int = 1,
    unseen_labels: DataFrame | None = None,
) -> DataFrame:
    """Add ``likeliest``, an array of up to `n` out-of-fold label predictions, most likely first.

    `levels` are ordered from most to least specific, and the first must list every feature.
    `unseen_labels` pad the array even if no row has them. It is null if no label is available.
    """
    feature_cols = levels[0].traits
    levels = [*levels, BackoffLevel([], 0)]
    counts = materialize(
        df.groupBy("fold", *feature_cols, label_col).agg(count("*").alias("support"))
    )
    top_labels = _top_labels_per_group(
        _out_of_fold_counts(counts, label_col, unseen_labels), label_col, levels, n
    )

    # A feature combination's top n labels are among the top n of its levels, so collect only those.
    join_key = _cell(["fold", *feature_cols]).alias("_cell")
    ranked_labels = sort_array(collect_list(struct("level", "position", label_col)))[
        label_col
    ]
    predictions = (
        counts.select("fold", *feature_cols)
        .distinct()
        .select("fold", join_key, _explode_peer_groups(levels))
        .join(top_labels, PEER_GROUP_KEYS)
        .groupBy("_cell")
        .agg(F.slice(array_distinct(ranked_labels), 1, n).alias("likeliest"))
    )
    return lookup_join(
        df.select("*", join_key), materialize(predictions), ["_cell"], "left"
    ).drop("_cell")


def _out_of_fold_counts(
    counts: DataFrame, label_col: str, unseen_labels: DataFrame | None
) -> DataFrame:
    """Replicate each non-null label count to every ``fold`` except its own."""
    folds = lit(list(range(NUM_FOLDS)))
    other_folds = array_remove(folds, col("fold"))
    label_counts = counts.filter(isnotnull(label_col)).withColumn(
        "fold", explode(other_folds)
    )
    if unseen_labels is None:
        return label_counts
    padding = unseen_labels.withColumns({"support": lit(0), "fold": explode(folds)})
    return union_by_name([label_counts, padding])


def _top_labels_per_group(
    label_counts: DataFrame, label_col: str, levels: Sequence[BackoffLevel], n: int
) -> DataFrame:
    """Return the top `n` labels by support in each peer group, with their rank as ``position``."""
    supported = (
        label_counts.select("fold", label_col, "support", _explode_peer_groups(levels))
        .groupBy(*PEER_GROUP_KEYS, "min_support", label_col)
        .agg(F.sum("support").alias("support"))
        .filter(col("support") >= col("min_support"))
    )
    return top_n_per_group(
        supported, PEER_GROUP_KEYS, [desc("support"), label_col], n, "position"
    )


def _explode_peer_groups(levels: Sequence[BackoffLevel]) -> Column:
    """Explode each row into one row per ``level``, with its peer group key in ``peers``."""
    return explode_records(
        dict(level=index, min_support=level.min_support, peers=_cell(level.traits))
        for index, level in enumerate(levels)
    )


def _cell(columns: Sequence[str]) -> Column:
    """Hash `columns` into a 64-bit key, treating null as a distinct value."""
    return xxhash64(lit(len(columns)), *columns, *map(isnull, columns))
