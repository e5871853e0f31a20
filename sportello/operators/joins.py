"""Many-to-one joins with size-checked broadcasts and hot key salting."""

import logging
from collections.abc import Sequence
from math import ceil
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from sportello.operators.samples import Sample
from sportello.operators.tasks import (
    exceeds_default_partitions,
    repartition_if_large,
    estimate_num_tasks,
)
from sportello.sources.scratch import materialize, get_shared_folder

log = logging.getLogger(__name__)

# Hot keys are detected in a sample and the most frequent are salted. Both settings affect only
# partition balance: all rows are joined, and adaptive query execution handles any remaining skew.
SKEW_SAMPLE_FRACTION = 0.02
MAX_SALTED_KEYS = 256
SALTS_PER_PARTITION = 4
# Inputs up to this size are counted in full, since a sample would be unreliable.
MAX_COUNTED_BYTES = 1 << 20
# Maximum values to collect for an IN filter. Larger sets use a join, with the same result.
MAX_LISTED_VALUES = 1000


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the estimated size of `frame` is within the session's broadcast threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(frame) <= threshold


def _estimate_size_bytes(frame: DataFrame) -> int:
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def with_size_stats(frame: DataFrame) -> DataFrame:
    """Return `frame` with accurate size statistics, for results much smaller than their inputs.

    The optimizer estimates such a result from its inputs, so it is materialized unless it already
    fits a broadcast. Scratch space is always checked, so a cluster without it fails on small data too.
    """
    get_shared_folder(frame.sparkSession)
    return frame if fits_broadcast(frame) else materialize(frame)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    narrow: bool = False,
    sample: Sample | None = None,
) -> DataFrame:
    """Join `facts` to a `dimension` with one row per key: inner, left, left_semi or left_anti.

    A small dimension is broadcast. Otherwise both sides are shuffled, each hot key (including
    null) is salted in proportion to its share of rows, and its dimension row is replicated for
    every salt. A `narrow` dimension uses a shuffled hash join if its partitions are small enough,
    which avoids sorting the facts. Pass a `sample` of the facts to detect hot keys without a
    second scan.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(keys), how)
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    facts, salted_dimension, join_keys = salt_hot_keys(
        facts, dimension, keys, num_partitions, sample
    )
    if narrow and estimate_num_tasks(dimension) <= num_partitions:
        salted_dimension = salted_dimension.hint("shuffle_hash")
    return facts.join(salted_dimension, join_keys, how).drop("_salt")


def salt_hot_keys(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    tasks: int,
    sample: Sample | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of a join that runs on `tasks` partitions.

    Return the facts, dimension and join keys, each with ``_salt`` added if any key is hot.
    """
    total_salts = SALTS_PER_PARTITION * tasks
    hot_key_shares = (
        {}
        if fits_broadcast(facts)
        else find_hot_key_shares(facts, keys, 1 / total_salts, sample)
    )
    if not hot_key_shares:
        return facts, dimension, list(keys)

    log.info("salting %d hot values of %s", len(hot_key_shares), ", ".join(keys))
    key_hash = xxhash64(*(col(key).cast(facts.schema[key].dataType) for key in keys))
    is_hot = key_hash.isin(*hot_key_shares)
    map_entries = (
        f"{key}L, {ceil(hot_key_shares[key] * total_salts)}" for key in hot_key_shares
    )
    num_salts = expr(f"map({', '.join(map_entries)})")[key_hash]
    # Unlike a random salt, this is deterministic across task retries. The first non-key column,
    # usually an ID, varies it within a partition; the partition ID varies it for duplicate rows.
    row_hash = xxhash64(spark_partition_id(), *facts.drop(*keys).columns[:1])
    salted_facts = facts.withColumn(
        "_salt", when(is_hot, pmod(row_hash, lit(num_salts))).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0).cast("long")
    salted_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), max_salt))
    )
    return salted_facts, salted_dimension, [*keys, "_salt"]


def semi_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose `keys` occur in `other_df`, tolerating skew on both sides."""
    return lookup_join(rows, other_df.select(*keys).distinct(), keys, "left_semi")


class ValueDomain(NamedTuple):
    """A column's distinct values (`listed`) if its cardinality is low, otherwise its min and max."""

    listed: list | None
    least: Any = None
    greatest: Any = None
    has_null: bool = False


def get_value_domain(rows: DataFrame, column: str) -> ValueDomain:
    values = rows.select(column)
    if (distinct_values := _collect_distinct_if_few(values)) is not None:
        return ValueDomain(distinct_values, has_null=None in distinct_values)
    bounds = values.agg(F.min(column), F.max(column), bool_or(isnull(column)))
    return ValueDomain(None, *bounds.first())


def filter_by_matching_values(
    df: DataFrame, other_df: DataFrame, column: str, domain: ValueDomain | None = None
) -> DataFrame:
    """Return the rows of `df` that have a null-safe match on `column` in `other_df`.

    An IN filter (few values) or range filter (many) enables data skipping on files sorted by the
    column. To filter several tables by the same `other_df`, compute its `domain` once and pass it.
    """
    values = other_df.select(column)
    key_col = col(column)
    distinct_values, min_value, max_value, has_null = domain or get_value_domain(
        other_df, column
    )
    if distinct_values is not None:
        is_match = key_col.isin(
            [value for value in distinct_values if value is not None]
        )
        return df.filter(is_match | key_col.isNull() & lit(has_null))
    non_null_values = values.filter(key_col.isNotNull())
    values = repartition_if_large(
        non_null_values, column, sized_by=[df, other_df]
    ).distinct()
    matched_rows = lookup_join(
        df.filter(key_col.between(min_value, max_value)), values, [column], "left_semi"
    )
    null_rows = df.filter(key_col.isNull() & lit(has_null))
    return null_rows.unionByName(matched_rows)


def _collect_distinct_if_few(values: DataFrame) -> list | None:
    """Collect a single column's distinct values, or return None if there are too many."""
    if exceeds_default_partitions(values):
        (approx_count,) = values.agg(approx_count_distinct(*values.columns)).first()
        if approx_count > 2 * MAX_LISTED_VALUES:
            return None
    distinct_values = [
        value for (value,) in values.distinct().limit(MAX_LISTED_VALUES + 1).collect()
    ]
    return distinct_values if len(distinct_values) <= MAX_LISTED_VALUES else None


def find_hot_key_shares(
    facts: DataFrame,
    keys: Sequence[str],
    min_share: float,
    sample: Sample | None = None,
) -> dict[int, float]:
    """Map key hash to share of rows for the most frequent keys whose share exceeds `min_share`."""
    if sample:
        counts = sample.summary(_count_top_keys, keys)
    elif _estimate_size_bytes(facts) > MAX_COUNTED_BYTES:
        counts = _count_top_keys(
            facts.select(*keys).sample(SKEW_SAMPLE_FRACTION, seed=0), keys
        )
    else:
        counts = _count_top_keys(facts, keys)
    counts_by_hash = dict(counts)
    total_count = counts_by_hash.pop(None, 0)
    threshold = max(1, total_count * min_share)
    return {
        key_hash: count / total_count
        for key_hash, count in counts_by_hash.items()
        if count > threshold
    }


def _count_top_keys(rows: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Return row counts for the most frequent key hashes, plus the total under a null hash."""
    counts = rows.select(xxhash64(*keys).alias("hash")).rollup("hash").count()
    return counts.orderBy(desc("count")).limit(MAX_SALTED_KEYS + 1).collect()
