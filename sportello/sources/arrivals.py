"""File-based checkpoints for incremental reads of raw tables.

No column can serve as a watermark, since late-arriving data can have any dates and timestamps.
Raw tables grow by whole files, so jobs track the files they have processed and treat others as new.
"""

import json
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame

from sportello.functions.predicates import recorded_before
from sportello.sources.raw import RawLayer
from sportello.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Arrivals:
    """Snapshot of a raw table's files, optionally limited to transactions recorded before `until`."""

    raw: RawLayer
    table: str
    files: dict[str, str]
    until: datetime | None = None

    @classmethod
    def now(
        cls, raw: RawLayer, table: str, until: datetime | None = None
    ) -> "Arrivals":
        return cls(raw, table, raw.versions(table), until)

    @classmethod
    def load(
        cls, raw: RawLayer, table: str, warehouse: Warehouse, snapshot_id: str | None
    ) -> "Arrivals":
        """Load a saved snapshot, or return an empty one if `snapshot_id` is None."""
        if snapshot_id is None:
            return cls(raw, table, {})
        files, until = json.loads(
            warehouse.files.read_text(f"_arrivals/{snapshot_id}.json")
        )
        return cls(raw, table, files, until and datetime.fromisoformat(until))

    def save(self, warehouse: Warehouse) -> str:
        """Save the snapshot and return a short, deterministic ID for use in commit metadata."""
        manifest = json.dumps(
            [self.files, self.until and self.until.isoformat()], sort_keys=True
        )
        snapshot_id = sha256(manifest.encode()).hexdigest()[:32]
        if not warehouse.files.holds(path := f"_arrivals/{snapshot_id}.json"):
            with suppress(FileExistsError):
                warehouse.files.create_text(path, manifest)
        return snapshot_id

    def rows(self) -> DataFrame:
        df = self.raw.read(self.table, self.files)
        return df.filter(recorded_before(self.until)) if self.until else df

    def extends(self, previous: "Arrivals") -> bool:
        """Return whether this snapshot is a superset of `previous`, with no file changed or removed."""
        covers_cutoff = (self.until or datetime.max) >= (previous.until or datetime.max)
        return (
            not previous.files
            or covers_cutoff
            and previous.files.items() <= self.files.items()
        )

    def since(self, previous: "Arrivals") -> DataFrame:
        """Return the rows added since `previous`, skipping fully processed files."""
        new_files = {
            file: self.files[file] for file in self.files.keys() - previous.files
        }
        new_rows = replace(self, files=new_files).rows()
        if previous.until and previous.until != self.until:
            deferred_rows = (
                replace(self, files=previous.files)
                .rows()
                .filter(~recorded_before(previous.until))
            )
            return deferred_rows.unionByName(new_rows) if new_files else deferred_rows
        return new_rows
