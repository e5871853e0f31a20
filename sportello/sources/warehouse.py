"""A warehouse of Parquet tables with atomic commits.

Overwriting Parquet in place loses the table if the job fails midway, and prevents the job from
reading the data it replaces. Each write therefore goes to a new directory, and a small commit file
then lists the directories that make up the table::

    ROOT/TABLE/<write id>/[part=N/]*.parquet
    ROOT/TABLE/_commits/0000000007.json

A commit also stores writer metadata (`notes`), such as source offsets, so that data and progress
stay consistent. Each table supports only one writer at a time.
"""

import json
import logging
from bisect import bisect
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from math import ceil
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from sportello.sources.catalog import create_or_replace_view, quoted, build_union_sql
from sportello.sources.files import Folder
from sportello.sources.layouts import PartitionLayout
from sportello.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

CommitMetadata = Mapping[str, Any]

# Partition value reserved for the delta directories written by `Warehouse.merge`.
MERGE_PARTITION = -1
# Every rebuild and erasure rewrites whole tables, so use a codec with a high compression ratio.
COMPRESSION = "zstd"
# Row limit per Parquet page in sorted files, since a filtered scan reads whole pages.
SORTED_PAGE_ROWS = 1000
# Target file size for compaction, and the fraction of it below which files count as small.
FILE_BYTES = 128 << 20
SMALL_FILE_SHARE = 0.25

# A merge writes a tombstone per affected key, which hides that key's rows from all earlier writes.
MERGED_ROWS_SQL = """
SELECT {columns} FROM (
    SELECT {columns}, 0 AS _merge FROM {base}
    UNION ALL
    SELECT {columns}, _merge FROM {merges} WHERE NOT _is_mark
) LEFT JOIN (
    SELECT {key} AS _key, max(_merge) AS _marked FROM {merges} WHERE _is_mark GROUP BY {key}
) ON {key} <=> _key
WHERE _merge >= coalesce(_marked, 0)
"""

# Directories that this process created and is no longer writing. Only these may be deleted.
_current_process_writes: set[str] = set()


class StaleTableError(RuntimeError):
    """Raised when a stored table was not built for the requested date or input."""


@dataclass(frozen=True)
class Commit:
    """A table snapshot: retained and newly written directories, each mapped to its partition.

    `key` is the merge key, and `databases` lists where the table is published as a view. If
    `resumable`, a job may reread the `written` rows, so they are excluded from small-file compaction.
    """

    number: int = 0
    schema: dict | None = None
    kept: dict[str, int] = field(default_factory=dict)
    written: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    key: str | None = None
    databases: list[str] = field(default_factory=list)
    resumable: bool = False

    def folders(self, partitions: Collection[int] | None = None) -> dict[str, int]:
        all_folders = self.kept | self.written
        if partitions is None:
            return all_folders
        return {name: part for name, part in all_folders.items() if part in partitions}


class Write(NamedTuple):
    """The rows added by a commit and the partitions they were written to."""

    rows: DataFrame
    partitions: list[int]


class Warehouse:
    """Manages the tables under `root`, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.files = Folder(spark, root or new_scratch_path(spark, "warehouse"))
        self.root = self.files.location
        self._seen: dict[str, int] = {}

    def version(self, table: str) -> int:
        """Return the latest commit number (0 if none), using exponential search to avoid a listing."""

        def is_missing(number: int) -> bool:
            return not self.files.holds(_commit_file_path(table, number))

        latest, step = self._seen.get(table, 0), 1
        while not is_missing(latest + step):
            latest, step = latest + step, 2 * step
        latest += bisect(range(latest + 1, latest + step), False, key=is_missing)
        self._seen[table] = latest
        return latest

    def exists(self, table: str) -> bool:
        return self.version(table) > 0

    def notes(self, table: str) -> CommitMetadata:
        """Return the latest commit's metadata, which is empty if the table does not exist."""
        return self._current(table).notes

    def partitions(self, table: str) -> list[int]:
        """Return the partitions that contain files, in ascending order."""
        return sorted(set(self._current(table).folders().values()))

    def paths(self, table: str, partitions: Collection[int] | None = None) -> list[str]:
        """Return the table's Parquet directories, optionally limited to `partitions`."""
        return self._paths(table, self._current(table).folders(partitions))

    def unused_paths(self, table: str) -> list[str]:
        """List directories of superseded, abandoned or in-progress writes, for a retention policy."""
        write_ids = self.files.names(f"{table}/{'[0-9a-f]' * 32}")
        active_ids = {name.partition("/")[0] for name in self._current(table).folders()}
        return self._paths(
            table, [write_id for write_id in write_ids if write_id not in active_ids]
        )

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot of the table or its `partitions`, unaffected by later writes."""
        commit = self._current(table)
        delta_folders = commit.folders([MERGE_PARTITION])
        base_df = self._scan(
            table, commit, commit.folders(partitions).keys() - delta_folders
        )
        if not delta_folders:
            return base_df
        delta_df = self.spark.read.schema(_schema_with_merge_columns(commit)).parquet(
            *self._paths(table, delta_folders)
        )
        return self.spark.sql(
            _build_merged_rows_sql(commit, "{base}", "{merges}"),
            base=base_df,
            merges=delta_df,
        )

    def last_write(self, table: str) -> Write:
        commit = self._current(table)
        return Write(
            self._scan(table, commit, commit.written), sorted(commit.written.values())
        )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        layout: PartitionLayout | None = None,
        notes: CommitMetadata | None = None,
        **parquet_options: Any,
    ) -> DataFrame:
        """Create or fully overwrite the table, and return the stored data."""
        base = self._current(table)
        with self._writing(table, rows, layout, **parquet_options) as written:
            commit = self._commit(
                table, _build_next_commit(base, rows, {}, written, notes)
            )
        return self._scan(table, commit, written)

    def append(
        self,
        table: str,
        rows: DataFrame,
        layout: PartitionLayout | None = None,
        notes: CommitMetadata | None = None,
        resumable: bool = False,
    ) -> None:
        """Append rows, creating the table if needed. If `resumable`, compaction keeps `last_write`."""
        base = self._current(table)
        if base.folders([MERGE_PARTITION]):
            return self.merge(table, rows.select(base.key).limit(0), rows, notes)
        with self._writing(table, rows, layout) as written:
            commit = _build_next_commit(base, rows, base.folders(), written, notes)
            self._commit(table, replace(commit, resumable=resumable))

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        layout: PartitionLayout | None,
        partitions: Collection[int],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the given `partitions` with `rows`, leaving other partitions untouched."""
        base = self._current(table)
        with self._writing(table, rows, layout) as written:
            if unexpected_partitions := set(written.values()) - set(partitions):
                raise ValueError(
                    f"{table}: rows for partitions {sorted(unexpected_partitions)}, which are kept"
                )
            retained = {
                name: part
                for name, part in base.folders().items()
                if part not in partitions
            }
            self._commit(
                table, _build_next_commit(base, rows, retained, written, notes)
            )

    def merge(
        self,
        table: str,
        keys_df: DataFrame,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Delete the rows whose key is in the single-column `keys_df`, then insert `rows`.

        This is merge-on-read: only the new rows and a tombstone per key are written, regardless of
        table size. Readers apply the tombstones until `compact` rewrites the table. `notes` is
        merged into the existing commit metadata.
        """
        base, (key,) = self._current(table), keys_df.columns
        if base.folders([MERGE_PARTITION]) and key != base.key:
            raise ValueError(
                f"{table} has merges by {base.key}; compact it to merge by {key}"
            )
        schema_df = self._scan(table, base, [])
        inserts_df = rows.select(
            [col(column.name).cast(column.dataType) for column in schema_df.schema]
        )
        tombstones_df = keys_df.withColumn("_is_mark", lit(True))
        delta_df = inserts_df.withColumn("_is_mark", lit(False)).unionByName(
            tombstones_df, True
        )
        with self._writing(
            table, delta_df.withColumn("_merge", lit(base.number + 1))
        ) as written:
            written, notes = dict.fromkeys(written, MERGE_PARTITION), {
                **base.notes,
                **(notes or {}),
            }
            commit = _build_next_commit(base, schema_df, base.folders(), written, notes)
            self._commit(table, replace(commit, key=key))

    def compact(self, table: str, file_bytes: int = FILE_BYTES) -> None:
        """Apply pending merges, or else compact small files per partition. The data is unchanged."""
        base = self._current(table)
        if base.folders([MERGE_PARTITION]):
            self.replace(table, self.read(table).hint("rebalance"), notes=base.notes)
            return
        excluded = base.written if base.resumable else {}
        for part in set(base.folders().values()):
            candidates, total_files, total_bytes = set(), 0, 0
            for name in base.folders([part]).keys() - excluded:
                num_files = len(self.files.names(f"{table}/{name}/part-*"))
                num_bytes = self.files.size(f"{table}/{name}")
                if num_bytes < num_files * file_bytes * SMALL_FILE_SHARE:
                    candidates, total_files, total_bytes = (
                        candidates | {name},
                        total_files + num_files,
                        total_bytes + num_bytes,
                    )
            if total_files > (target_files := ceil(total_bytes / file_bytes)):
                rows = self._scan(table, base, candidates).coalesce(target_files)
                retained = {
                    name: folder_part
                    for name, folder_part in base.folders().items()
                    if name not in candidates
                }
                with self._writing(table, rows) as compacted:
                    retained |= dict.fromkeys(compacted, part)
                    base = self._commit(
                        table, replace(base, kept=retained, written=excluded)
                    )

    def remove_unused(self, table: str) -> list[str]:
        """Delete the `unused_paths` written by this process and return the remaining ones.

        This may invalidate DataFrames that were read before the table's latest commit.
        """
        finished_writes = set(_current_process_writes)
        unused = self.unused_paths(table)
        self._update_views(table, self._current(table))
        for path in finished_writes.intersection(unused):
            self.files.remove(path.removeprefix(f"{self.root}/"))
            _current_process_writes.discard(path)
        return [path for path in unused if path not in finished_writes]

    def publish(self, table: str, database: str | None = None) -> None:
        """Publish the table as the view ``database.table``, refreshed on every later commit.

        Without a database, repair views left stale by a job that stopped right after committing.
        """
        base = self._current(table)
        if database is None or database in base.databases:
            self._update_views(table, base)
        else:
            self._scan(table, base, [])
            self._commit(table, replace(base, databases=[*base.databases, database]))

    def _current(self, table: str) -> Commit:
        if number := self.version(table):
            return Commit(
                **json.loads(self.files.read_text(_commit_file_path(table, number)))
            )
        return Commit()

    def _paths(self, table: str, folders: Collection[str]) -> list[str]:
        return [f"{self.root}/{table}/{name}" for name in folders]

    def _scan(self, table: str, commit: Commit, folders: Collection[str]) -> DataFrame:
        if commit.schema is None:
            raise FileNotFoundError(f"no finished table {table} in {self.root}")
        schema = StructType.fromJson(commit.schema)
        return self.spark.read.schema(schema).parquet(
            *self._paths(table, sorted(folders))
        )

    @contextmanager
    def _writing(
        self,
        table: str,
        rows: DataFrame,
        layout: PartitionLayout | None = None,
        **options: Any,
    ) -> Iterator[dict[str, int]]:
        """Stage rows in new directories, which the caller must commit before leaving the block."""
        write_id = uuid4().hex
        path = f"{self.root}/{table}/{write_id}"
        options.setdefault("compression", COMPRESSION)
        try:
            if layout is None:
                rows.write.options(**options).parquet(path)
                yield {write_id: 0}
                return
            partitioned_df = rows.withColumn("part", layout.partition)
            if layout.rebalance:
                partitioned_df = partitioned_df.hint("rebalance", "part")
            if layout.order:
                partitioned_df = partitioned_df.sortWithinPartitions(
                    "part", *layout.order
                )
                options["parquet.page.row.count.limit"] = SORTED_PAGE_ROWS
            partitioned_df.write.options(**options).partitionBy("part").parquet(path)
            names = self.files.names(f"{table}/{write_id}/part=*")
            yield {
                f"{write_id}/{name}": int(name.removeprefix("part=")) for name in names
            }
        finally:
            _current_process_writes.add(path)

    def _commit(self, table: str, pending: Commit) -> Commit:
        """Persist `pending` as the next version after its base commit and refresh the views."""
        commit = replace(pending, number=pending.number + 1)
        self.files.create_text(
            _commit_file_path(table, commit.number), json.dumps(asdict(commit))
        )
        log.info(
            "committed version %d of %s/%s %s",
            commit.number,
            self.root,
            table,
            commit.notes,
        )
        self._update_views(table, commit)
        return commit

    def _update_views(self, table: str, commit: Commit) -> None:
        delta_folders = commit.folders([MERGE_PARTITION])
        for database in commit.databases:
            base_paths = self._paths(table, commit.folders().keys() - delta_folders)
            query = build_union_sql(StructType.fromJson(commit.schema), base_paths)
            if delta_folders:
                delta_query = build_union_sql(
                    _schema_with_merge_columns(commit),
                    self._paths(table, delta_folders),
                )
                query = _build_merged_rows_sql(commit, f"({query})", f"({delta_query})")
            create_or_replace_view(self.spark, database, table, query)


def _commit_file_path(table: str, number: int) -> str:
    return f"{table}/_commits/{number:010d}.json"


def _build_next_commit(
    base: Commit,
    rows: DataFrame,
    retained: dict,
    written: dict,
    notes: CommitMetadata | None,
) -> Commit:
    changes = dict(
        kept=retained, written=written, notes=dict(notes or {}), resumable=False
    )
    return replace(base, schema=rows.schema.jsonValue(), **changes)


def _schema_with_merge_columns(commit: Commit) -> StructType:
    return (
        StructType.fromJson(commit.schema)
        .add("_is_mark", "boolean")
        .add("_merge", "integer")
    )


def _build_merged_rows_sql(commit: Commit, base_sql: str, delta_sql: str) -> str:
    columns = ", ".join(map(quoted, StructType.fromJson(commit.schema).names))
    return MERGED_ROWS_SQL.format(
        columns=columns, key=quoted(commit.key), base=base_sql, merges=delta_sql
    )
