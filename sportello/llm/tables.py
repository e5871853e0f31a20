"""Helpers to read corpus tables, materialize steps and join selections back to their source rows."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    xxhash64,
)

from sportello.sources.scratch import materialize

# The two columns produced by `row_key`.
ROW_KEY_COLUMNS = ["id_key", "content_key"]

# A materialized step is never recomputed, so its shuffle files can be deleted once it is written.
STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
SMALL_TABLE_BYTES_PER_CORE = 4 << 20
COPY_BATCH_SIZE = 4096


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def store(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as a table in shared storage, where it survives executor loss."""
    with _override_spark_conf(frame.sparkSession, STEP_SPARK_CONF):
        return materialize(frame)


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition a table across all cores if it is too small to yield enough input splits."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        frame.repartition(num_cores)
        if size_bytes < num_cores * SMALL_TABLE_BYTES_PER_CORE
        else frame
    )


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return text that Python can decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary").alias("data")


def row_key(*content_cols: str) -> list[Column]:
    """Build a non-null join key that distinguishes rows even if their id is null or duplicated."""
    hash_inputs = [
        expr for name in ("doc_id", *content_cols) for expr in (isnull(name), col(name))
    ]
    return [
        coalesce(doc_id(), lit(0)).alias(ROW_KEY_COLUMNS[0]),
        xxhash64(*hash_inputs).alias(ROW_KEY_COLUMNS[1]),
    ]


def pack_keyed_rows(documents: DataFrame, *content_cols: str) -> DataFrame:
    """Select the `row_key` and pack all columns into a ``row`` struct to avoid name collisions."""
    return documents.select(*row_key(*content_cols), struct("*").alias("row"))


def unpack_selected_rows(keyed_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Unpack the `pack_keyed_rows` row for each key in `selected_df`, repeated ``copies`` times.

    The ``rows`` column of `selected_df` is the number of input rows that share the key.
    """
    selected_df = selected_df.filter(col("copies") > 0)
    max_rows, max_copies = greatest(selected_df, "rows", "copies")
    # Each task emits one row per key, so a heavily duplicated row does not skew the join.
    deduplicated_df = (
        keyed_df.dropDuplicates(ROW_KEY_COLUMNS) if max_rows > 1 else keyed_df
    )
    joined_df = deduplicated_df.join(
        selected_df.select(*ROW_KEY_COLUMNS, "copies"), ROW_KEY_COLUMNS
    )
    return replicate_rows(joined_df, "copies", max_copies).select("row.*")


def greatest(frame: DataFrame, *count_cols: str) -> tuple[int, ...]:
    """Return the maximum of each column in `count_cols`, or 0 if there are no rows."""
    return tuple(
        max_value or 0 for max_value in frame.agg(*map(F.max, count_cols)).first()
    )


def replicate_rows(keyed_df: DataFrame, copies_col: str, max_copies: int) -> DataFrame:
    """Repeat each keyed row `copies_col` times (1 to `max_copies`), indexing copies in ``turn``.

    If `max_copies` exceeds `COPY_BATCH_SIZE`, batches of copies are repartitioned across tasks
    before they are exploded.
    """
    batch_starts = sequence(lit(0), col(copies_col) - 1, lit(COPY_BATCH_SIZE))
    batches_df = keyed_df.withColumn("turn", explode(batch_starts))
    if max_copies > COPY_BATCH_SIZE:
        num_partitions = int(
            keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        batches_df = batches_df.repartition(num_partitions, *ROW_KEY_COLUMNS, "turn")
    last_index = least(col("turn") + COPY_BATCH_SIZE, col(copies_col)) - 1
    return batches_df.withColumn("turn", explode(sequence("turn", last_index)))
