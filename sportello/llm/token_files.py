"""Compact binary files of token ids, Huffman-coded by corpus-wide token frequency.

Documents are sorted by id within and across ``part-NNNNNN.tokens`` files. Each is split into blocks
of a fixed number of token ids, and a checkpoint stores each block's bit offset, so any block can be
decoded independently. The file layout is as follows, with little-endian numbers::

    Huffman codes, most significant bit first; each document is byte-aligned
    uint8 per vocabulary id: canonical code length
    per document: int64 doc_id, uint8 null flag for doc_id, uint32 token count
    int64 per block: checkpoint
    int64 each: code bytes, vocabulary size, documents, blocks, ids per block; then "HUFFIDS1"

The ``_index`` Parquet table lists the files and their sizes. It is written last, once all files are
complete.
"""

import struct
from functools import partial
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    floor,
    length,
    monotonically_increasing_id,
    xxhash64,
)

from sportello.llm.arrays import lengths_to_offsets, concat_ranges, chunk_row_ranges
from sportello.llm.batches import (
    Batches,
    to_binary_column,
    rebatch_by_bytes,
    to_list_column,
    numbers,
    flatten_binary_column,
    flatten_list_column,
)
from sportello.llm.huffman import HuffmanCode, code_lengths
from sportello.llm.pretokens import resolve_tokenizer_path
from sportello.llm.shards import (
    create_file,
    resolve_empty_output_dir,
    open_file,
    current_partition_id,
)
from sportello.llm.tables import doc_id, read_table, store
from sportello.llm.token_ids import ID_TYPE, encode_documents
from sportello.operators.ordered import RunningAggregate, with_running_aggregates
from sportello.sources.files import Folder
from sportello.sources.scratch import new_scratch_path

MAGIC = b"HUFFIDS1"
TRAILER_FORMAT = "<5q8s"
TRAILER_BYTES = struct.calcsize(TRAILER_FORMAT)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
CHECKPOINT_DTYPE = np.dtype("<i8")

ENCODE_BATCH_SIZE = 1 << 16
DECODE_BATCH_SIZE = 1 << 21
FILES_PER_SUBTOTAL = 1024


def write_token_files(
    tokenized_df: DataFrame,
    folder: str,
    max_code_bits: int = 18,
    block_ids: int = 256,
    file_bytes: int = 32 << 20,
) -> None:
    """Write the ``doc_id`` and ``ids`` columns from `encode_documents` to a new `folder`.

    Documents are compressed before sorting, so only compressed data is shuffled. Every row is
    written, including duplicates. A null ``doc_id`` sorts last, and null ``ids`` are treated as
    empty. Rows sharing a ``doc_id`` are ordered by a hash of their codes and may span many files.
    """
    spark = tokenized_df.sparkSession
    folder = resolve_empty_output_dir(spark, folder)
    # A materialized tiebreaker lets duplicates split across files, at the same row on every retry.
    tiebreaker = monotonically_increasing_id().alias("serial")
    tokenized_df = store(tokenized_df.select(doc_id(), tiebreaker, "ids"))
    counts = _count_token_ids(tokenized_df)
    lengths = code_lengths(counts, max_code_bits)
    num_files = max(
        ceil(counts @ lengths / 8 / file_bytes), spark.sparkContext.defaultParallelism
    )
    codec_options = {"lengths": lengths, "block_ids": block_ids}
    compressed_df = tokenized_df.mapInArrow(
        partial(_huffman_encode_batches, **codec_options),
        "doc_id long, serial long, n_tokens long, checkpoints array<long>, codes binary",
    )
    sort_keys = asc_nulls_last("doc_id"), "content", "serial"
    compressed_df = compressed_df.withColumn("content", xxhash64("n_tokens", "codes"))
    sorted_df = compressed_df.repartitionByRange(
        num_files, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    index_df = sorted_df.mapInArrow(
        partial(_write_file, folder=folder, **codec_options),
        "number long, file string, n_documents long, n_tokens long",
    )
    index_df.write.parquet(f"{folder}/_index")


def _unpack_token_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary_column(batch["ids"])
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _count_token_ids(tokenized_df: DataFrame) -> np.ndarray:
    """Count occurrences of each token id, pre-aggregating per task to keep the shuffle small."""

    def count_partition_ids(batches: Batches) -> Batches:
        totals = np.zeros(0, np.int64)
        for batch in rebatch_by_bytes(batches, "ids", DECODE_BATCH_SIZE):
            new_totals = np.bincount(_unpack_token_ids(batch)[0], minlength=len(totals))
            new_totals[: len(totals)] += totals
            totals = new_totals
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_partition_ids, "id long, count long"
    )
    ids, totals = map(
        np.asarray, partial_counts_df.groupBy("id").sum("count").toArrow().columns
    )
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _block_layout(offsets: np.ndarray, block_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting token offset of each block and the number of blocks per document."""
    block_counts = -(-np.diff(offsets) // block_ids)
    return concat_ranges(offsets[:-1], block_counts, block_ids), block_counts


def _huffman_encode_batches(
    batches: Batches, lengths: np.ndarray, block_ids: int
) -> Batches:
    codec = HuffmanCode(lengths)
    for batch in rebatch_by_bytes(batches, "ids", ENCODE_BATCH_SIZE * ID_TYPE.itemsize):
        ids, offsets = _unpack_token_ids(batch)
        data, byte_offsets, bit_offsets = codec.encode(ids, offsets)
        block_starts, block_counts = _block_layout(offsets, block_ids)
        checkpoints = bit_offsets[block_starts] - np.repeat(
            8 * byte_offsets[:-1], block_counts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "serial": batch["serial"],
                "n_tokens": np.diff(offsets),
                "checkpoints": to_list_column(
                    checkpoints, lengths_to_offsets(block_counts)
                ),
                "codes": to_binary_column(data, byte_offsets),
            }
        )


def _write_file(
    batches: Batches, folder: str, lengths: np.ndarray, block_ids: int
) -> Batches:
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"part-{current_partition_id():06d}.tokens"
    bytes_written = 0
    documents = []
    checkpoints = []
    with create_file(folder, file_name) as file:
        for batch in chain([first_batch], batches):
            data, offsets = flatten_binary_column(batch["codes"])
            bit_offsets, block_offsets = flatten_list_column(batch["checkpoints"])
            checkpoints.append(
                bit_offsets
                + np.repeat(8 * (bytes_written + offsets[:-1]), np.diff(block_offsets))
            )
            columns = (
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_null(),
                batch["n_tokens"],
            )
            documents.append(
                np.rec.fromarrays(
                    [numbers(column) for column in columns], DOCUMENT_DTYPE
                )
            )
            bytes_written += file.write(data)
        documents, checkpoints = np.concatenate(documents), np.concatenate(checkpoints)
        sections = lengths, documents, checkpoints.astype(CHECKPOINT_DTYPE)
        file.write(b"".join(section.tobytes() for section in sections))
        file.write(
            struct.pack(
                TRAILER_FORMAT, bytes_written, *map(len, sections), block_ids, MAGIC
            )
        )
    file_stats = {
        "n_documents": len(documents),
        "n_tokens": int(documents["n_tokens"].sum()),
    }
    yield pa.RecordBatch.from_pylist(
        [{"number": current_partition_id(), "file": file_name, **file_stats}]
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its token offset in the corpus) and ``ids``."""
    folder = Folder(spark, folder).location
    index_df = spark.read.parquet(f"{folder}/_index/*.parquet")
    bucket = floor(col("number") / FILES_PER_SUBTOTAL)
    files_df = with_running_aggregates(
        index_df, [], "number", bucket, start=RunningAggregate(F.sum, col("n_tokens"))
    )

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as file:
                yield from decode_file(file, entry["start"] or 0)

    partitioned_df = files_df.repartitionById(
        max(index_df.count(), 1), col("number").cast("int")
    )
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def decode_file(file: pa.NativeFile, start_offset: int = 0) -> Batches:
    """Decode the documents in one file, whose first token is at `start_offset` in the corpus."""
    trailer = file.read_at(TRAILER_BYTES, max(file.size() - TRAILER_BYTES, 0))
    if len(trailer) < TRAILER_BYTES or not trailer.endswith(MAGIC):
        raise ValueError("not a complete token file")
    code_bytes, *section_sizes, block_ids, _ = struct.unpack(TRAILER_FORMAT, trailer)
    file.seek(code_bytes)
    lengths, documents, checkpoints = (
        np.frombuffer(file.read(size * dtype.itemsize), dtype)
        for size, dtype in zip(
            section_sizes, (np.dtype(np.uint8), DOCUMENT_DTYPE, CHECKPOINT_DTYPE)
        )
    )
    codec = HuffmanCode(lengths)
    offsets = lengths_to_offsets(documents["n_tokens"])
    block_starts, block_counts = _block_layout(offsets, block_ids)
    block_sizes = np.diff(block_starts, append=offsets[-1])
    block_offsets = lengths_to_offsets(block_counts)
    checkpoints = np.append(checkpoints, 8 * code_bytes)
    for start_row, end_row in chunk_row_ranges(offsets, DECODE_BATCH_SIZE):
        start_block = block_offsets[start_row]
        end_block = block_offsets[end_row]
        data = file.read_at(
            (checkpoints[end_block] - checkpoints[start_block]) // 8,
            checkpoints[start_block] // 8,
        )
        bit_offsets = checkpoints[start_block:end_block] - checkpoints[start_block]
        ids = codec.decode(
            np.frombuffer(data, np.uint8),
            bit_offsets,
            block_sizes[start_block:end_block],
        )
        batch_documents = documents[start_row:end_row]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    batch_documents["doc_id"].copy(),
                    mask=batch_documents["is_null"].copy(),
                ),
                "start": start_offset + offsets[start_row:end_row],
                "ids": to_binary_column(
                    ids, offsets[start_row : end_row + 1] - offsets[start_row]
                ),
            }
        )


def write_and_summarize_token_files(
    documents: DataFrame, target: str | None = None, tokenizers: str | None = None
) -> DataFrame:
    """Write the documents' byte-level BPE ids, then read them back and summarize each document."""
    spark = documents.sparkSession
    folder = target or new_scratch_path(spark, "tokens")
    tokenizer_file = resolve_tokenizer_path("byte_bpe_50k.json", tokenizers)
    write_token_files(encode_documents(documents, tokenizer_file), folder)
    n_tokens = (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens")
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, folder).select("doc_id", "start", n_tokens, checksum)


def run_token_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all token ids to `target` (default: a scratch folder) and summarize the data read back."""
    return write_and_summarize_token_files(
        read_table(spark, source, "documents"), target, tokenizers
    )
