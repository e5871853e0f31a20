"""Warehouse tables with exactly-once micro-batch writes.

Rows are committed together with their batch ID. When Spark replays a batch after a failure,
tables that already committed it skip the write and the others apply it.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank

from sportello.operators.joins import filter_by_matching_values
from sportello.sources.layouts import PartitionLayout, sorted_layout
from sportello.sources.warehouse import Warehouse, Write

COMPACT_EVERY = 50


def unchanged(rows: DataFrame) -> DataFrame:
    """Return `rows` as is. Use as the `fold` when compaction may merge files but not rows."""
    return rows


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only sink for micro-batches.

    Periodic compaction keeps reads from slowing down as batches accumulate. It either merges
    small files or rewrites the most recently written partitions using `fold`, a function that
    combines rows while preserving their meaning, for example by adding up partial sums.
    """

    warehouse: Warehouse
    name: str
    layout: PartitionLayout | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def partitions(self) -> list[int]:
        return self.warehouse.partitions(self.name)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        return self.warehouse.read(self.name, partitions)

    def matching(
        self, rows: DataFrame, column: str, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Return the stored rows whose `column` value appears in `rows`.

        Assumes the table is sorted by `column`, so a small batch reads one page per value and
        file regardless of how much history is stored.
        """
        return filter_by_matching_values(self.read(partitions), rows, column)

    def since(self, write: Write, time_column: str) -> DataFrame:
        """Return the rows at or after the earliest `time_column` value in `write`.

        The table must be partitioned by `time_column`.
        """
        written = write.partitions
        recent = self.read(
            [part for part in self.partitions() if written and part >= min(written)]
        )
        return recent.filter(
            col(time_column) >= write.rows.select(F.min(time_column)).scalar()
        )

    def append(self, rows: DataFrame, batch_id: int) -> Write:
        """Append a batch idempotently and return the committed write."""
        last_batch_id = self.warehouse.notes(self.name).get("batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.name} is ahead of its stream, whose checkpoint was lost"
            )
        if batch_id > last_batch_id:
            if batch_id % COMPACT_EVERY == 0 and self.exists():
                self._compact()
            self.warehouse.append(
                self.name, rows, self.layout, {"batch": batch_id}, resumable=True
            )
        return self.warehouse.last_write(self.name)

    def _compact(self) -> None:
        if self.fold is None:
            return self.warehouse.compact(self.name)
        partitions = self.warehouse.last_write(self.name).partitions
        compacted = self.fold(self.read(partitions))
        metadata = self.warehouse.notes(self.name)
        self.warehouse.replace_partitions(
            self.name, compacted, self.layout, partitions, metadata
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which a batch's rows replace all earlier rows with the same `key`.

    An upsert writes only the changed rows, regardless of table size. Superseded rows are
    filtered out on read and permanently removed at the next compaction.
    """

    warehouse: Warehouse
    name: str
    key: Sequence[str]

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def holds(self, batch_id: int) -> bool:
        return self.warehouse.notes(self.name).get("batch") == batch_id

    def read(self) -> DataFrame:
        return self._newest(self.warehouse.read(self.name)).drop("_batch")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        changelog = AppendOnlyTable(
            self.warehouse, self.name, sorted_layout(*self.key), self._newest
        )
        changelog.append(
            rows.withColumn("_batch", lit(batch_id).cast("long")), batch_id
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_batch"))
        )
        return (
            rows.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")
        )
