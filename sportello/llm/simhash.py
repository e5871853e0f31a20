"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH).

Fingerprints are bucketed under several bit masks, built so that any set of `radius` bits is
excluded by at least one mask (Pagh, "Locality-sensitive hashing without false negatives", 2016).
Every pair within the Hamming radius therefore shares a bucket, and the search is exact.
"""

from collections.abc import Iterable
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    create_map,
    explode,
    lit,
    lower,
    lpad,
    size,
)

from sportello.llm.arrays import chunk_row_ranges
from sportello.llm.batches import Batches, flatten_list_column
from sportello.llm.groups import find_local_roots, with_component_ids
from sportello.llm.tables import (
    ROW_KEY_COLUMNS,
    doc_id,
    pack_keyed_rows,
    read_table,
    row_key,
    repartition_if_small,
    store,
    unpack_selected_rows,
    text_bytes,
)
from sportello.operators.frames import union_by_name
from sportello.operators.joins import lookup_join

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16
FINGERPRINT_BATCH_SIZE = 1 << 13


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash as a long: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks (longs) such that any `radius` bits outside `base_mask` are excluded by some mask.

    Each bit is labelled with a non-zero binary vector of length `radius` + 1. A vector's mask
    contains the bits whose label has an odd dot product with it. `radius` labels cannot span the
    whole space, so some vector has an even dot product with all of them.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1]
    labels = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}

    def build_mask(vector: int) -> int:
        bits = [bit for bit in free_bits if (labels[bit] & vector).bit_count() % 2]
        return base_mask + sum(
            -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
        )

    return [build_mask(vector) for vector in vectors]


def link_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that transitively connect ``node`` values within `radius` bits.

    A bucket with more than `max_bucket` distinct fingerprints is split with new masks over the bits
    in which its members can still differ. Each pass halves those bits, so few passes are needed.
    """
    if radius < 0 or max_bucket < 2**radius:
        raise ValueError("needs radius >= 0 and max_bucket >= 2 ** radius")
    pending_df = store(fingerprints.select("node").distinct()).withColumn(
        "mask", _long_literal(0)
    )
    masks = [0]
    bucket_dfs = []
    bucket_keys = ["mask", "bits"]
    while masks:
        bucketed_df = pending_df.select(
            "node", explode(_refine_masks(masks, radius)).alias("mask")
        )
        if bucket_dfs:
            bucketed_df = store(bucketed_df.distinct())
        bucketed_df = bucketed_df.withColumn(
            "bits", col("node").bitwiseAND(col("mask"))
        )
        sizes_df = bucketed_df.groupBy(bucket_keys).count()
        oversized_df = store(
            sizes_df.filter(col("count") > max_bucket).select(bucket_keys)
        )
        grouped = lookup_join(
            bucketed_df, oversized_df, bucket_keys, "left_anti"
        ).groupBy(bucket_keys)
        bucket_dfs.append(
            grouped.agg(collect_list("node").alias("nodes")).select("nodes")
        )
        masks = [mask for (mask,) in oversized_df.select("mask").distinct().collect()]
        pending_df = lookup_join(bucketed_df, oversized_df, bucket_keys, "left_semi")
    candidates_df = union_by_name(bucket_dfs).filter(size("nodes") > 1)
    return candidates_df.mapInArrow(
        partial(_link_buckets, radius=radius), "a long, b long"
    )


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")


def _refine_masks(masks: Iterable[int], radius: int) -> Column:
    pairs = [
        (
            _long_literal(mask),
            array(*map(_long_literal, build_covering_masks(radius, mask))),
        )
        for mask in masks
    ]
    return create_map(*(expr for pair in pairs for expr in pair))[col("mask")]


def _link_buckets(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        fingerprints, offsets = flatten_list_column(batch["nodes"])
        for start, end in chunk_row_ranges(offsets, FINGERPRINT_BATCH_SIZE):
            chunk_offsets = offsets[start : end + 1]
            left, right = _find_pairs_within_radius(
                fingerprints.view(np.uint64), chunk_offsets, radius
            )
            nodes, node_indices = np.unique(
                fingerprints[np.concatenate([left, right])], return_inverse=True
            )
            roots = nodes[find_local_roots(len(nodes), *np.split(node_indices, 2))]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )


def _find_pairs_within_radius(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return a 2 x N index array of the same-bucket pairs within Hamming distance `radius`."""
    left = np.arange(offsets[0], offsets[-1])
    ends = np.repeat(offsets[1:], np.diff(offsets))
    pairs = []
    for gap in range(1, np.diff(offsets).max()):
        in_bucket = left + gap < ends
        left, ends = left[in_bucket], ends[in_bucket]
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + gap]) <= radius
        ]
        pairs.append([matches, matches + gap])
    return np.concatenate(pairs, axis=1)


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2, max_bucket: int = 256
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (its cluster's min id).

    Documents are linked if their fingerprints differ in at most `radius` bits. Words are split on
    ASCII whitespace, with A to Z lowercased, and every occurrence of a shingle is counted.

    A text shorter than `shingle_words` words forms a single shingle. Null texts and texts without
    words have fingerprint zero and are linked like any other. Duplicate rows are preserved. Null
    ids are ignored for the minimum id, which is null only if all ids in the cluster are null.
    """

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            nodes = [fingerprint(text.as_py(), shingle_words) for text in batch["data"]]
            yield batch.drop_columns("data").append_column(
                "node", pa.array(nodes, pa.int64())
            )

    texts_df = repartition_if_small(
        documents.select(*row_key("text"), doc_id(), text_bytes())
    )
    fingerprints_df = store(
        texts_df.mapInArrow(
            compute_fingerprints, texts_df.drop("data").schema.add("node", "long")
        )
    )
    clustered_df = with_component_ids(
        fingerprints_df,
        link_fingerprints(fingerprints_df, radius, max_bucket),
        "doc_id",
    )
    hex_fingerprint = lower(lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0")).alias(
        "fingerprint"
    )
    return clustered_df.select(
        *ROW_KEY_COLUMNS, "doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the row with the minimum id in each `cluster_by_simhash` cluster, unchanged.

    Exact duplicates of that row are dropped. Distinct texts that share the minimum id, or belong
    to a cluster with only null ids, are each kept.
    """
    clustered_df = cluster_by_simhash(documents, **options)
    representatives = clustered_df.filter(
        col("doc_id").eqNullSafe(col("component_id"))
    ).groupBy(ROW_KEY_COLUMNS)
    selected_df = store(
        representatives.agg(count("*").alias("rows"), lit(1).alias("copies"))
    )
    return unpack_selected_rows(pack_keyed_rows(documents, "text"), selected_df)


def run_simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents whose SimHash over three-word shingles differs in at most two bits."""
    return cluster_by_simhash(read_table(spark, source, "documents")).drop(
        *ROW_KEY_COLUMNS
    )
