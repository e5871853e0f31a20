"""Read raw tables as streams and run streaming queries over all available data."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame

from sportello.sources.files import Folder
from sportello.sources.raw import RawLayer
from sportello.sources.schemas import get_schema_ddl
from sportello.sources.warehouse import StaleTableError, Warehouse

# Target number of micro-batches for processing a backlog, subject to the per-batch file limit.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 2000
FILE_SPLITS_PER_BATCH = 4


def read_feed(
    raw: RawLayer, table: str, warehouse: Warehouse, num_batches: int = BACKLOG_BATCHES
) -> DataFrame:
    """Read a raw table as a Parquet file stream with its declared schema.

    A directory is streamed in place, including files that arrive later. A single-file table is
    split into smaller files and replayed. It cannot grow, and is rejected if it changes afterwards.
    """
    path = raw.path(table)
    if path is None:
        raise ValueError(
            "streams read folders of files, not tables of a catalog or warehouse"
        )
    if raw.is_single_file(table):
        path = _split_into_files(
            raw, table, warehouse, num_batches * FILE_SPLITS_PER_BATCH
        )
        df = raw.spark.read.schema(get_schema_ddl(table)).parquet(path)
    else:
        df = raw.read(table)
    num_files = len(df.inputFiles())
    files_per_batch = min(max(ceil(num_files / num_batches), 1), MAX_FILES_PER_BATCH)
    reader = raw.spark.readStream.schema(get_schema_ddl(table))
    # The default maxFileAge ignores files more than a week older than the newest one seen.
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def _split_into_files(
    raw: RawLayer, table: str, warehouse: Warehouse, num_files: int
) -> str:
    """Split a table into about `num_files` files and return their directory, reused on restart."""
    feed_table = f"feed_{table}"
    source_versions = raw.versions(table)
    if not warehouse.exists(feed_table):
        df = raw.read(table)
        warehouse.replace(
            feed_table,
            df,
            notes=source_versions,
            maxRecordsPerFile=ceil(df.count() / num_files),
        )
    if warehouse.notes(feed_table) != source_versions:
        raise StaleTableError(
            f"{raw.path(table)} is not the file that the streams in {warehouse.root} have read;"
            " deliver new rows as further files of a folder, or use a new target"
        )
    (path,) = warehouse.paths(feed_table)
    # Spark streams the oldest files first, so set modification times to preserve row order.
    Folder(warehouse.spark, path).stamp_in_name_order("part-*")
    return path


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each pending micro-batch of the stream `name`, then stop.

    The checkpoint is stored in the warehouse because the tables there depend on its batch IDs.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option(
        "checkpointLocation", f"{warehouse.root}/_checkpoints/{name}"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
