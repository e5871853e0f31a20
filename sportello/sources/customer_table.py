"""Warehouse tables with one row per customer that support inserts, updates and deletes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from sportello.sources.warehouse import MERGE_PARTITION, CommitMetadata, Warehouse

MERGES_PER_COMPACTION = 30


@dataclass(frozen=True)
class CustomerTable:
    """A periodically compacted table whose merges write only the affected customers.

    Override `key` to use a different grain, such as one row per package.
    """

    warehouse: Warehouse
    name: str
    key: str = "cliente_id"

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def notes(self) -> CommitMetadata:
        return self.warehouse.notes(self.name)

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def replace(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        self.warehouse.replace(self.name, rows, notes=notes)

    def merge(
        self,
        affected_keys: DataFrame,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Delete the records in `affected_keys` and insert `rows`, the new state of those retained."""
        self.warehouse.merge(self.name, affected_keys.select(self.key), rows, notes)
        if (
            len(self.warehouse.paths(self.name, [MERGE_PARTITION]))
            >= MERGES_PER_COMPACTION
        ):
            self.warehouse.compact(self.name)
