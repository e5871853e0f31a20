"""Shuffle partitioning that scales with input size to keep per-task memory bounded.

By default, Spark aggregates a whole input split in one hash table and sizes downstream tasks by
compressed bytes. With high-cardinality keys, either can put millions of groups in one task.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, GroupedData

# Target Parquet input size per task, about half a million transactions.
TASK_INPUT_BYTES = 8 << 20
MAX_TASKS = 100_000


def estimate_num_tasks(*dfs: DataFrame) -> int:
    """Estimate the task count from the source table sizes of `dfs`, ignoring unknown sizes."""
    default_size = (
        dfs[0].sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = []
    for df in dfs:
        leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
        sizes += [
            leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
        ]
    total_bytes = sum(size for size in sizes if size < default_size)
    return min(max(ceil(total_bytes / TASK_INPUT_BYTES), 1), MAX_TASKS)


def exceeds_default_partitions(*dfs: DataFrame) -> bool:
    """Return whether the source tables of `dfs` need more tasks than Spark creates by default."""
    spark = dfs[0].sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return estimate_num_tasks(*dfs) > min(
        spark.sparkContext.defaultParallelism, num_partitions
    )


def repartition_if_large(
    df: DataFrame,
    *keys: str,
    sized_by: Sequence[DataFrame] = (),
    in_ranges: bool = False,
) -> DataFrame:
    """Repartition `df` by `keys` for downstream windows, aggregations and joins on those keys.

    All rows of a key go to one partition, so there must be no hot keys. A small input is returned
    unchanged. Input size is estimated from `sized_by` if given, otherwise from `df`.
    """
    inputs = sized_by or [df]
    repartition = df.repartitionByRange if in_ranges else df.repartition
    return (
        repartition(estimate_num_tasks(*inputs), *keys)
        if exceeds_default_partitions(*inputs)
        else df
    )


def group_by_high_cardinality(df: DataFrame, *keys: str) -> GroupedData:
    """Group by high-cardinality `keys`, shuffling large inputs first to skip map-side aggregation."""
    return repartition_if_large(df, *keys).groupBy(*keys)
