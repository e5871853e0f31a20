"""Partition layouts that let a refresh read and rewrite only the affected part of a table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, month, year


@dataclass(frozen=True)
class PartitionLayout:
    """Assigns each row to a `partition`, a non-null integer of bounded cardinality.

    With `rebalance`, rows are shuffled before writing, so a small partition becomes one file and a
    large one is split across tasks. It can be disabled if each task holds only a few partitions.
    Files are sorted by `order`, so a filter on the first sort column skips most Parquet pages.
    """

    partition: Column
    rebalance: bool = True
    order: Sequence[str] = ()

    def partitions_of(self, df: DataFrame) -> list[int]:
        return sorted(
            part for (part,) in df.select(self.partition).distinct().collect()
        )


def monthly_layout(
    column: str, rebalance: bool = True, order: Sequence[str] = ()
) -> PartitionLayout:
    """Partition by the month of a date or timestamp (e.g. 202408), with nulls in partition 0."""
    day = col(column).cast("date")
    return PartitionLayout(
        coalesce(year(day) * 100 + month(day), lit(0)), rebalance, order
    )


def month_partition(day: date) -> int:
    """Return the partition value that `monthly_layout` assigns to a date."""
    return day.year * 100 + day.month


def sorted_layout(*order: str) -> PartitionLayout:
    """Return a single-partition layout with each file sorted by `order`."""
    return PartitionLayout(lit(0), False, order)
