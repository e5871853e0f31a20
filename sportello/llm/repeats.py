"""Exact substring deduplication using blockwise suffix arrays.

A substring is repeated if its suffix shares a prefix of `min_bytes` with a neighbour in the suffix
array. A corpus-wide array references more text than one task can hold, and one row per suffix would
be dozens of times the corpus size. Suffixes are therefore bucketed by an *anchor* (a minimizer):
the substring of their first `min_bytes` that starts at the smallest hash. Matching suffixes have
the same anchor. Consecutive suffixes usually do too, so they are shuffled as one text segment.

1. Count the anchors. A suffix with a unique anchor is alone in its bucket and needs no sorting.
2. Shuffle the remaining segments by bucket and sort them in blocks with `SuffixSorter`.
3. Salt buckets too large for one block and sort each part separately. Each part forwards one suffix
   per distinct prefix to another pass, which uses the full `min_bytes` as the anchor, so matches
   across parts are not missed.

Hashes only determine where a suffix is sorted. Duplicates are detected by comparing bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    inline,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from sportello.llm.arrays import (
    find_true_runs,
    sliding_number_view,
    lengths_to_offsets,
    owners,
    concat_ranges,
    row_sums,
    run_offsets,
    run_start_mask,
    splitmix64,
    chunk_row_ranges,
)
from sportello.llm.batches import (
    Batches,
    to_binary_column,
    rebatch_by_bytes,
    byte_offsets,
    group_offsets,
    to_list_column,
    numbers,
    flatten_binary_column,
    rebatch_by_group,
)
from sportello.llm.suffix_sort import MIN_DEPTH, WORD_BYTES, SuffixSorter, is_tied
from sportello.llm.tables import (
    ROW_KEY_COLUMNS,
    doc_id,
    read_table,
    row_key,
    repartition_if_small,
    store,
    text_bytes,
)
from sportello.operators.frames import union_by_name
from sportello.operators.joins import lookup_join

# Long texts are split into overlapping chunks with this many suffixes each.
SUFFIXES_PER_CHUNK = 1 << 16
CHUNK_KEY = [*ROW_KEY_COLUMNS, "offset"]
SCAN_BATCH_BYTES = 1 << 17
REMOVAL_BATCH_BYTES = 4 << 20
POSITION_BITS = 24
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def find_repeated_spans(
    documents: DataFrame, min_bytes: int = 200, block_bytes: int = 1 << 20
) -> DataFrame:
    """Return byte ranges (``start``, ``end``), keyed by `row_key`, covering all repeated substrings.

    The ranges may overlap. Each task sorts the suffixes of about `block_bytes` of text at a time.
    """
    if min_bytes < MIN_DEPTH or block_bytes < 8 * min_bytes:
        raise ValueError(
            f"needs min_bytes >= {MIN_DEPTH} and block_bytes >= 8 * min_bytes"
        )
    texts = repartition_if_small(documents.select(*row_key("text"), text_bytes()))
    last_suffix = length("data") - min_bytes
    offsets = explode(sequence(lit(0), last_suffix, lit(SUFFIXES_PER_CHUNK)))
    chunk = substring(
        "data", col("offset") + 1, lit(SUFFIXES_PER_CHUNK + min_bytes - 1)
    )
    chunks = texts.filter(last_suffix >= 0).withColumn("offset", offsets)
    chunks = chunks.select(*CHUNK_KEY, chunk.alias("data"))

    span_dfs = []
    anchor_bytes = max(min_bytes // 3 // WORD_BYTES, 1) * WORD_BYTES
    while not span_dfs or not chunks.isEmpty():
        bucketed_df = _bucket_suffixes(chunks, min_bytes, anchor_bytes, block_bytes)
        pass_results = store(
            bucketed_df.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(_sort_blocks, min_bytes=min_bytes, block_bytes=block_bytes),
                "id_key long, content_key long, start int, end int, data binary",
            )
        )
        span_dfs.append(pass_results.filter(isnull("data")).drop("data"))
        pending_df = pass_results.filter(col("data").isNotNull())
        chunks = pending_df.select(
            *ROW_KEY_COLUMNS, col("start").alias("offset"), "data"
        )
        anchor_bytes = min_bytes
    return union_by_name(span_dfs)


def _bucket_suffixes(
    chunks: DataFrame, min_bytes: int, anchor_bytes: int, block_bytes: int
) -> DataFrame:
    """Return the text segments whose anchor occurs more than once, each assigned to a bucket."""
    runs = store(
        chunks.mapInArrow(
            partial(_anchor_runs, min_bytes=min_bytes, anchor_bytes=anchor_bytes),
            "id_key long, content_key long, offset int, first int, size int, seen int, anchor long",
        )
    )
    repeated_anchors = store(
        runs.groupBy("anchor")
        .agg(
            F.sum("seen").alias("seen"),
            ceil(F.sum("size") / block_bytes).alias("parts"),
        )
        .filter(col("seen") > 1)
        .drop("seen")
    )
    salt = pmod(xxhash64(*CHUNK_KEY, "first"), "parts")
    bucket = xxhash64("anchor", salt)
    is_salted = col("parts") > 1
    run = struct("first", "size", bucket.alias("bucket"), is_salted.alias("is_part"))
    runs_by_chunk = lookup_join(
        runs.drop("seen"), repeated_anchors, ["anchor"]
    ).groupBy(CHUNK_KEY)
    candidate_runs = store(runs_by_chunk.agg(collect_set(run).alias("runs")))
    start = (col("offset") + col("first")).alias("start")
    segment = substring("data", col("first") + 1, col("size")).alias("data")
    exploded_df = chunks.join(candidate_runs, CHUNK_KEY).select(
        *CHUNK_KEY, "data", inline("runs")
    )
    return exploded_df.select(*ROW_KEY_COLUMNS, "bucket", "is_part", start, segment)


def _anchor_runs(batches: Batches, min_bytes: int, anchor_bytes: int) -> Batches:
    """Yield one row per run of suffixes with the same anchor; ``seen`` counts its occurrences."""
    for batch in rebatch_by_bytes(batches, "data", SCAN_BATCH_BYTES):
        data, offsets = flatten_binary_column(batch["data"])
        words = sliding_number_view(data, "<u8")
        suffix_ends = offsets[1:] - min_bytes + 1
        hash_keys = (words * GOLDEN_RATIO) >> POSITION_BITS << POSITION_BITS
        hash_keys |= np.arange(len(data), dtype=np.uint64)
        minimizers = _sliding_minimum(hash_keys, min_bytes - anchor_bytes + 1)

        is_boundary = run_start_mask(minimizers)
        is_boundary[offsets[:-1]] = is_boundary[suffix_ends] = True
        bounds = np.flatnonzero(is_boundary)
        row_indices = np.searchsorted(offsets, bounds, "right") - 1
        valid_runs = np.flatnonzero(bounds < suffix_ends[row_indices])
        starts, ends, row_indices = (
            bounds[valid_runs],
            bounds[valid_runs + 1],
            row_indices[valid_runs],
        )

        anchor_positions = minimizers[starts].view(np.int64) & (
            (1 << POSITION_BITS) - 1
        )
        anchors = np.zeros(len(anchor_positions), np.uint64)
        for offset in range(0, anchor_bytes, WORD_BYTES):
            anchors = splitmix64(
                anchors
                ^ words[anchor_positions + min(offset, anchor_bytes - WORD_BYTES)]
            )

        # In periodic text the same anchor recurs every few bytes, so merge those adjacent runs.
        merged_offsets = run_offsets(row_indices, anchors)
        first_runs, last_runs = merged_offsets[:-1], merged_offsets[1:] - 1
        columns = {
            "first": (starts[first_runs] - offsets[row_indices[first_runs]]).astype(
                np.int32
            ),
            "size": (ends[last_runs] - starts[first_runs] + min_bytes - 1).astype(
                np.int32
            ),
            "seen": np.diff(merged_offsets).astype(np.int32),
            "anchor": anchors[first_runs].view(np.int64),
        }
        yield pa.record_batch(
            {name: batch[name].take(row_indices[first_runs]) for name in CHUNK_KEY}
            | columns
        )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _sort_blocks(batches: Batches, min_bytes: int, block_bytes: int) -> Batches:
    for batch in rebatch_by_group(batches, ["bucket"]):
        bucket_offsets = group_offsets(batch, ["bucket"])
        for start, end in chunk_row_ranges(
            byte_offsets(batch["data"])[bucket_offsets], block_bytes
        ):
            yield from _sort_block(
                batch[bucket_offsets[start] : bucket_offsets[end]], min_bytes
            )


def _sort_block(block: pa.RecordBatch, min_bytes: int) -> Batches:
    """Yield a block's repeated spans, then the spans for the next pass with their ``data``."""
    # Deduplicate segments so each is sorted once and its result applies to every copy.
    encoded = block["data"].dictionary_encode()
    text, offsets = flatten_binary_column(encoded.dictionary)
    segment_ids = numbers(encoded.indices)
    _, first_rows, segment_counts = np.unique(
        segment_ids, return_index=True, return_counts=True
    )
    has_duplicate = np.repeat(segment_counts > 1, np.diff(offsets))

    is_repeated = np.zeros(len(text), bool)
    is_first = np.zeros(len(text), bool)
    suffixes = concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    for sorted_suffixes, is_group_start in SuffixSorter(text, min_bytes).buckets(
        suffixes
    ):
        is_repeated[sorted_suffixes] = (
            is_tied(is_group_start) | has_duplicate[sorted_suffixes]
        )
        is_first[
            np.minimum.reduceat(sorted_suffixes, np.flatnonzero(is_group_start))
        ] = True

    def build_span_batch(
        mask: np.ndarray, row_indices: np.ndarray, with_data: bool
    ) -> pa.RecordBatch:
        starts, ends = find_true_runs(mask)
        bounds = np.searchsorted(starts, offsets)
        run_counts = np.diff(bounds)[segment_ids[row_indices]]
        run_indices, row_indices = concat_ranges(
            bounds[segment_ids[row_indices]], run_counts
        ), np.repeat(row_indices, run_counts)
        starts, sizes = (
            starts[run_indices],
            (ends - starts)[run_indices] + min_bytes - 1,
        )
        data = pa.nulls(len(row_indices), pa.binary())
        if with_data:
            data = to_binary_column(
                text[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
            )
        starts += (
            numbers(block["start"])[row_indices] - offsets[segment_ids[row_indices]]
        )
        span_columns = {
            "start": starts.astype(np.int32),
            "end": (starts + sizes).astype(np.int32),
        }
        key_columns = {name: block[name].take(row_indices) for name in ROW_KEY_COLUMNS}
        return pa.record_batch({**key_columns, **span_columns, "data": data})

    yield build_span_batch(is_repeated, np.arange(len(block)), with_data=False)
    yield build_span_batch(
        is_first, first_rows[numbers(block["is_part"])[first_rows]], with_data=True
    )


def remove_repeats(documents: DataFrame, **options) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    Every occurrence of a repeated substring of at least `min_bytes` is removed, including repeats
    within a single text. ``kept`` holds the remaining bytes. ``spans`` holds the maximal removed
    ranges as UTF-8 byte offsets (``start``, exclusive ``end``), which may split a character.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Each row is a
    separate document regardless of its id, so duplicate rows count as repeats of each other. See
    `find_repeated_spans` for the options.
    """
    sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    spans = (
        find_repeated_spans(documents, **options)
        .groupBy(ROW_KEY_COLUMNS)
        .agg(sorted_spans)
    )
    texts = repartition_if_small(
        documents.select(*row_key("text"), doc_id(), text_bytes())
    )
    joined_df = texts.join(spans, ROW_KEY_COLUMNS, "left").select(
        "doc_id", "data", "spans"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
    return joined_df.mapInArrow(_remove_spans, schema)


def _remove_spans(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "data", REMOVAL_BATCH_BYTES):
        data, offsets = flatten_binary_column(batch["data"])
        row_indices = owners(numbers(batch["spans"].value_lengths().fill_null(0)))
        flat_spans = batch["spans"].flatten()
        starts, ends = (
            numbers(flat_spans.field(name)) + offsets[row_indices]
            for name in ("start", "end")
        )
        ends = np.maximum.accumulate(ends)
        is_new_span = run_start_mask(row_indices) | (starts > np.roll(ends, 1))
        row_indices, starts, ends = (
            row_indices[is_new_span],
            starts[is_new_span],
            ends[np.roll(is_new_span, -1)],
        )

        endpoints = np.column_stack([starts, ends]).ravel()
        keep_mask = np.repeat(
            np.arange(len(endpoints) + 1) % 2 == 0, np.diff([0, *endpoints, len(data)])
        )
        span_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        kept_sizes = np.diff(offsets) - row_sums(ends - starts, span_offsets)
        spans = [starts - offsets[row_indices], ends - offsets[row_indices]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_column(
                    pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
                ),
                "kept": to_binary_column(
                    data[keep_mask], lengths_to_offsets(kept_sizes)
                ),
            }
        )


def run_repeat_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and report per-document statistics."""
    return remove_repeats(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
