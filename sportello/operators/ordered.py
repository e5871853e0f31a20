"""Top-N, running aggregates and percentiles over groups that may be too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    count,
    desc,
    floor,
    lit,
    log1p,
    row_number,
    when,
)

# Values in one log-scale block differ by at most 1.6%, and 2,400 blocks cover every amount.
BLOCKS_PER_LOG_UNIT = 64


class RunningAggregate(NamedTuple):
    """An aggregate of `value` over the preceding rows, or the following rows if `after` is set.

    `combine` must be able to merge its own partial results, like ``F.sum``, ``F.min`` or ``F.max``.
    """

    combine: Callable[[str], Column]
    value: Column
    after: bool = False


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first `n` rows per group, with a 1-based row number in `rank_col` if given.

    Spark also applies the limit before the shuffle, so a hot key shuffles `n` rows per input task.
    """
    row_number_col = rank_col or "_position"
    window = Window.partitionBy(*keys).orderBy(*order)
    top_rows = df.withColumn(row_number_col, row_number().over(window)).filter(
        col(row_number_col) <= n
    )
    return (
        top_rows.withColumn(row_number_col, col(row_number_col).cast("long"))
        if rank_col
        else top_rows.drop(row_number_col)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    **measures: RunningAggregate
) -> DataFrame:
    """Add running aggregates per group of `keys`; each is null when its window frame is empty.

    A plain window would sort a whole group in one task. Instead, groups are partitioned by `block`,
    which must be non-decreasing in `order`. Each block is sorted separately, with an extra first
    row holding the running aggregate of the other blocks. `order` must be unique within a group.
    """

    def build_running_exprs(
        partition_cols: Sequence[str], order_prefix: Sequence[Column], order_col: str
    ) -> dict[str, Column]:
        def build_window(measure: RunningAggregate):
            ordering = desc(order_col) if measure.after else asc(order_col)
            window = Window.partitionBy(*partition_cols).orderBy(
                *order_prefix, ordering
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        return {
            name: spec.combine(name).over(build_window(spec))
            for name, spec in measures.items()
        }

    values = {name: measure.value for name, measure in measures.items()}
    rows = df.withColumns({"_block": block, "_carried": lit(False), **values})
    block_aggregates = (
        rows.groupBy(*keys, "_block")
        .agg(*(measure.combine(name).alias(name) for name, measure in measures.items()))
        .withColumns({"_carried": lit(True), **build_running_exprs(keys, [], "_block")})
    )
    return (
        rows.unionByName(block_aggregates, allowMissingColumns=True)
        .withColumns(build_running_exprs([*keys, "_block"], [desc("_carried")], order))
        .filter(~col("_carried"))
        .drop("_block", "_carried")
    )


def log_scale_block(value_col: str) -> Column:
    """Bucket non-negative values into log-scale blocks, which suits long-tailed amounts."""
    return floor(log1p(col(value_col).cast("double")) * BLOCKS_PER_LOG_UNIT)


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact distribution of a non-negative column, one row per group and distinct value.

    ``tied`` counts rows with the value, ``below`` rows with a smaller one, and ``size`` the group.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("tied"))
    ranks = with_running_aggregates(
        counts,
        keys,
        value_col,
        log_scale_block(value_col),
        below=RunningAggregate(F.sum, col("tied")),
        above=RunningAggregate(F.sum, col("tied"), after=True),
    ).fillna(0, ["below", "above"])
    group_size = col("below") + col("tied") + col("above")
    return ranks.select(*keys, value_col, "tied", "below", group_size.alias("size"))


def ceil_percent(size: Column, percent: int) -> Column:
    """Compute ``ceil(size * percent / 100)`` using integer arithmetic."""
    return call_function("div", size * percent + 99, lit(100))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``size`` and the nearest-rank percentiles of a non-negative column."""

    def build_percentile_expr(percent: int) -> Column:
        return F.max(
            when(col("below") < ceil_percent(col("size"), percent), col(value_col))
        )

    return (
        value_ranks(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.max("size").alias("size"),
            *(
                build_percentile_expr(percent).alias(name)
                for name, percent in percentiles.items()
            ),
        )
    )
