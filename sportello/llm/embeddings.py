"""Detect near-duplicate embeddings by collision counting (Huang et al., query-aware LSH, 2015).

Unit vectors are projected onto many random lines and sorted along each. Two vectors collide on a
line if one lies in the window centred on the other. Similar pairs collide on most lines, so exact
cosine similarity is verified only for pairs that reach a count calibrated to the target recall.

A window covers a fixed fraction of all vectors, so counting over a whole table would be quadratic.
Collisions are counted within cells (LSH buckets defined by the signs of additional projections),
using as many independent layouts (hash tables) as the recall requires. Tasks emit a link count and
one root per vector, never the individual pairs.
"""

from functools import partial
from itertools import pairwise
from math import acos, ceil, comb, cos, erf, log, log2, pi, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from sportello.llm.batches import (
    Batches,
    group_offsets,
    to_list_column,
    numbers,
    rebatch_by_group,
)
from sportello.llm.groups import find_local_roots, with_component_ids
from sportello.llm.tables import read_table, store
from sportello.operators.frames import union_by_name
from sportello.operators.joins import lookup_join

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
WINDOW_STDDEVS = 2.0
# Fraction of the false negative budget for collision counting. Cell assignment gets the rest.
COLLISION_MISS_FRACTION = 0.1
LAYOUT_BATCH_SIZE = 3
QUERY_BATCH_SIZE = 128
DENSE_CLUSTER_SAMPLE_SIZE = 2048
NO_DENSE_CLUSTER = -1

VECTOR_KEY = ["hash", "check"]
CELL_KEY = ["dimensions", "layout", "cell"]
TILE_KEY = [*CELL_KEY, "low", "high"]


class SearchParams(NamedTuple):
    """LSH parameters. Candidates share a cell and collide on at least `collisions` of `lines`."""

    threshold: float
    lines: int
    half_window: float
    collisions: int
    cell_bits: int
    layouts: int
    seed: int

    def directions(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the projection vectors, as columns, for collision counting and cell assignment."""
        shape = (self.lines + self.cell_bits * self.layouts, dimensions)
        projection_matrix = (
            np.random.default_rng([self.seed, dimensions]).standard_normal(shape).T
        )
        return projection_matrix[:, : self.lines], projection_matrix[:, self.lines :]


def calibrate_search(
    num_vectors: int,
    threshold: float,
    recall: float,
    lines: int,
    cell_size: int,
    seed: int = 0,
) -> SearchParams:
    """Return the strictest parameters that find a pair at `threshold` with probability `recall`."""
    if not (
        0 < threshold < 1
        and 0 < recall < 1
        and 0 < lines < 256
        and 0 < cell_size <= 8192
    ):
        raise ValueError(
            "needs threshold and recall in (0, 1), lines < 256 and cell_size <= 8192"
        )
    collision_prob = erf(WINDOW_STDDEVS / sqrt(2))
    binomial_pmf = [
        comb(lines, k) * collision_prob**k * (1 - collision_prob) ** (lines - k)
        for k in range(lines)
    ]
    min_collisions = int(
        np.searchsorted(np.cumsum(binomial_pmf), (1 - recall) * COLLISION_MISS_FRACTION)
    )
    cell_bits = min(ceil(log2(max(num_vectors / cell_size, 1))), 31)
    same_cell_prob = (1 - acos(threshold) / pi) ** cell_bits
    cell_miss_budget = (1 - recall) * (1 - COLLISION_MISS_FRACTION)
    num_layouts = (
        ceil(log(cell_miss_budget) / log(1 - same_cell_prob)) if cell_bits else 1
    )
    half_window = WINDOW_STDDEVS * sqrt(2 - 2 * threshold)
    return SearchParams(
        threshold, lines, half_window, min_collisions, cell_bits, num_layouts, seed
    )


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    lines: int = 40,
    cell_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows, returning ``n_links``, ``component_id``, ``kept``.

    Rows are linked if their double-precision cosine similarity is at least `threshold`. A pair at
    the threshold is found with probability `recall`, and more similar pairs almost always.
    ``n_links`` counts a row's direct neighbours, ``component_id`` is the minimum id in its
    connected component, and ``kept`` flags the row with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Vectors with different dimensions are never linked to each other. Duplicate rows are linked.
    Null ids are ignored for ``component_id``, which is null only if all ids in the group are null.
    """
    vector = col("embedding")
    is_valid = forall(vector, _is_finite) & exists(vector, lambda x: x != 0)
    keyed_df = embeddings.select(
        col("vec_id").cast("long"),
        when(is_valid, xxhash64(vector)).alias("hash"),
        xxhash64(F.size(vector), vector).alias("check"),
        vector,
    )
    distinct_df = store(
        keyed_df.filter(col("hash").isNotNull())
        .groupBy(VECTOR_KEY)
        .agg(count("*").alias("copies"), first(vector).alias("embedding"))
        .withColumns(
            {"node": monotonically_increasing_id(), "dimensions": F.size(vector)}
        )
    )
    num_vectors = distinct_df.count()
    search = calibrate_search(num_vectors, threshold, recall, lines, cell_size, seed)
    centres = _find_dense_cluster_centres(
        distinct_df, threshold, min_share=2 * cell_size / max(num_vectors, 1)
    )
    assigned_df = store(
        _assign_cells_and_clusters(distinct_df.drop(*VECTOR_KEY), search, centres)
    )
    links_df = _link_layouts(_assign_tiles(assigned_df, 2 * cell_size), search)
    if centres:
        links_df = links_df.unionByName(store(_link_dense_clusters(assigned_df)))

    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    nodes_df = store(
        distinct_df.join(link_counts_df, "node", "left").select(
            *VECTOR_KEY, "node", n_links
        )
    )
    members_df = store(
        lookup_join(keyed_df.drop("embedding"), nodes_df, VECTOR_KEY, "left").drop(
            *VECTOR_KEY
        )
    )
    clustered_df = with_component_ids(
        members_df, links_df.select("node", "root").toDF("a", "b"), "vec_id"
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id")).alias("kept")
    return clustered_df.select(
        "vec_id", "n_links", "component_id", is_representative
    ).fillna(0, ["n_links"])


def _is_finite(number: Column) -> Column:
    return coalesce(F.abs(number) < float("inf"), lit(False))


def _to_matrix(list_column: pa.Array) -> np.ndarray:
    return numbers(list_column.flatten()).reshape(len(list_column), -1)


def _vectors_and_norms(list_column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms.

    Scaling by a power of two is exact and keeps the squared values within floating-point range.
    """
    vectors = _to_matrix(list_column).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1, keepdims=True)


def _dense_cluster_threshold(threshold: float) -> float:
    """Return the similarity to a centre at which all member pairs meet `threshold`, with a margin."""
    return cos(0.499 * acos(threshold))


def _find_dense_cluster_centres(
    distinct_df: DataFrame, threshold: float, min_share: float
) -> list[np.ndarray]:
    """Find the centres of dense clusters too large for one tile, using a bounded sample.

    Members of a dense cluster (the ``crowd`` column) are all linked, so they are compared only with
    non-members. A cluster that the sample misses needs more tiles but does not affect recall.
    """
    if min_share >= 1:
        return []
    sample = (
        distinct_df.orderBy("hash").limit(DENSE_CLUSTER_SAMPLE_SIZE).select(VECTOR_KEY)
    )
    sample = distinct_df.join(broadcast(sample), VECTOR_KEY).toArrow().sort_by("hash")
    centres = []
    row_dimensions = numbers(sample["dimensions"])
    for dimensions in np.unique(row_dimensions):
        embeddings = (
            sample["embedding"].filter(row_dimensions == dimensions).combine_chunks()
        )
        unit_vectors = np.divide(*_vectors_and_norms(embeddings))
        adjacency = unit_vectors @ unit_vectors.T >= _dense_cluster_threshold(threshold)
        while (member_mask := adjacency[adjacency.sum(axis=1).argmax()]).sum() > max(
            2, min_share * len(sample)
        ):
            mean = unit_vectors[member_mask].mean(axis=0)
            centres.append(mean / np.linalg.norm(mean))
            adjacency = adjacency & ~member_mask
    return centres


def _assign_cells_and_clusters(
    vectors_df: DataFrame, search: SearchParams, centres: list[np.ndarray]
) -> DataFrame:
    """Add each vector's cell in every layout and its first matching dense cluster."""

    def assign_batches(batches: Batches) -> Batches:
        for batch in batches:
            row_dimensions = numbers(batch["dimensions"])
            for dimensions in np.unique(row_dimensions):
                rows = batch.filter(row_dimensions == dimensions)
                unit_vectors = np.divide(*_vectors_and_norms(rows["embedding"]))
                signs = unit_vectors @ search.directions(dimensions)[1] > 0
                signs = signs.reshape(len(rows) * search.layouts, search.cell_bits)
                cells = signs @ (1 << np.arange(search.cell_bits, dtype=np.int32))
                cluster_ids = np.full(len(rows), NO_DENSE_CLUSTER, np.int32)
                for cluster_id, centre in reversed(list(enumerate(centres))):
                    if len(centre) == dimensions:
                        cluster_ids[
                            unit_vectors @ centre
                            >= _dense_cluster_threshold(search.threshold)
                        ] = cluster_id
                cells = to_list_column(cells, search.layouts * np.arange(len(rows) + 1))
                yield rows.append_column("cells", cells).append_column(
                    "crowd", pa.array(cluster_ids)
                )

    return vectors_df.mapInArrow(
        assign_batches, f"{vectors_df.schema.toDDL()}, cells array<int>, crowd int"
    )


def _link_dense_clusters(assigned_df: DataFrame) -> DataFrame:
    members_df = assigned_df.filter(col("crowd") != NO_DENSE_CLUSTER).select(
        "node", "crowd", "copies"
    )
    clusters_df = members_df.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all")
    )
    link_count = (col("all") - col("copies")).alias("links")
    return members_df.join(broadcast(clusters_df), "crowd").select(
        "node", "root", link_count
    )


def _assign_tiles(assigned_df: DataFrame, max_rows: int) -> DataFrame:
    """Return one row per vector and tile.

    A tile is a whole cell, or a pair of chunks if the cell has more than `max_rows` rows.
    """
    exploded_df = assigned_df.select("*", posexplode("cells").alias("layout", "cell"))
    cell_window = Window.partitionBy(*CELL_KEY)
    num_chunks = F.ceil(col("count") / max_rows)
    oversized_cells_df = store(
        exploded_df.groupBy(*CELL_KEY, "crowd")
        .count()
        .withColumns(
            {
                "own_chunks": num_chunks,
                "first_chunk": F.sum(num_chunks).over(cell_window.orderBy("crowd"))
                - num_chunks,
                "all_chunks": F.sum(num_chunks).over(cell_window),
                "count": F.sum("count").over(cell_window),
            }
        )
        .filter(col("count") > max_rows)
        .drop("count")
    )
    first_chunk = col("first_chunk")
    num_cluster_chunks = col("own_chunks")
    paired_chunks = F.filter(
        sequence(lit(0), col("all_chunks") - 1),
        lambda other_chunk: (col("crowd") == NO_DENSE_CLUSTER)
        | (other_chunk < first_chunk)
        | (other_chunk >= first_chunk + num_cluster_chunks),
    )
    chunk = coalesce(first_chunk + pmod(xxhash64("node"), num_cluster_chunks), lit(0))
    return (
        lookup_join(exploded_df, oversized_cells_df, [*CELL_KEY, "crowd"], "left")
        .withColumns({"chunk": chunk, "earlier": F.slice("cells", 1, col("layout"))})
        .withColumn("partner", explode(coalesce(paired_chunks, array(lit(0)))))
        .withColumns(
            {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
        )
        .select(*TILE_KEY, "chunk", "node", "copies", "crowd", "earlier", "embedding")
    )


def _link_layouts(tiles_df: DataFrame, search: SearchParams) -> DataFrame:
    """Search layouts in small batches to limit the number of vector copies on disk."""
    link_tiles = partial(_link_tiles, search=search)
    results = []
    for start in range(0, search.layouts, LAYOUT_BATCH_SIZE):
        batch_df = tiles_df.filter(
            col("layout").between(start, start + LAYOUT_BATCH_SIZE - 1)
        )
        sorted_df = batch_df.repartition(*TILE_KEY).sortWithinPartitions(
            *TILE_KEY, "chunk"
        )
        results.append(
            store(sorted_df.mapInArrow(link_tiles, "node long, root long, links long"))
        )
    return union_by_name(results)


def _link_tiles(batches: Batches, search: SearchParams) -> Batches:
    for batch in rebatch_by_group(batches, TILE_KEY):
        for start, end in pairwise(group_offsets(batch, TILE_KEY)):
            yield _link_tile(batch[start:end], search)


def _link_tile(tile: pa.RecordBatch, search: SearchParams) -> pa.RecordBatch:
    vectors, norms = _vectors_and_norms(tile["embedding"])
    nodes, copies, cluster_ids = (
        numbers(tile[name]) for name in ("node", "copies", "crowd")
    )
    earlier_layout_cells = _to_matrix(tile["earlier"]).T
    projections = (vectors / norms @ search.directions(vectors.shape[1])[0]).T
    windows = compute_projection_windows(projections, search.half_window)
    # Rows are sorted by chunk. The lower chunk holds the queries and the higher one the targets.
    chunks = numbers(tile["chunk"])
    num_queries = np.searchsorted(chunks, tile["low"][0].as_py(), "right")
    target_start = np.searchsorted(chunks, tile["high"][0].as_py())

    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for start in range(0, num_queries, QUERY_BATCH_SIZE):
        query_slice = slice(start, min(start + QUERY_BATCH_SIZE, num_queries))
        target_slice = slice(max(start, target_start), len(tile))
        a, b = np.nonzero(
            count_collisions(*windows, query_slice, target_slice) >= search.collisions
        )
        a = a + query_slice.start
        b = b + target_slice.start
        # Count each pair once: in its dense cluster, or else in the first layout with a shared cell.
        should_verify = (a < b) & (
            (cluster_ids[a] != cluster_ids[b]) | (cluster_ids[a] == NO_DENSE_CLUSTER)
        )
        a, b = a[should_verify], b[should_verify]
        for cells in earlier_layout_cells:
            should_verify = cells[a] != cells[b]
            a, b = a[should_verify], b[should_verify]
        unique_targets, inverse_indices = np.unique(b, return_inverse=True)
        dot_products = (vectors[query_slice] @ vectors[unique_targets].T)[
            a - start, inverse_indices
        ]
        is_similar = dot_products / (norms[a, 0] * norms[b, 0]) >= search.threshold
        a, b = a[is_similar], b[is_similar]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        roots = find_local_roots(len(tile), roots[a], roots[b])[roots]
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def compute_projection_windows(
    projections: np.ndarray, half_window: float
) -> np.ndarray:
    """Return each vector's rank, window start rank and window size on every projection line."""
    ranks, starts, sizes = windows = np.empty((3, *projections.shape), np.uint16)
    for line, values in enumerate(projections):
        order = np.argsort(values)
        sorted_values = values[order]
        start = np.searchsorted(sorted_values, sorted_values - half_window)
        end = np.searchsorted(sorted_values, sorted_values + half_window, "right")
        ranks[line, order] = np.arange(len(order))
        starts[line, order], sizes[line, order] = start, end - start
    return windows


def count_collisions(
    ranks: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    queries: slice,
    targets: slice,
) -> np.ndarray:
    """Count the projection lines on which each target falls within each query's window."""
    counts = np.zeros(
        (queries.stop - queries.start, targets.stop - targets.start), np.uint8
    )
    for rank, start, size in zip(ranks, starts, sizes):
        # Unsigned subtraction wraps ranks before the window to large values, which excludes them.
        counts += (rank[targets] - start[queries, None] < size[queries, None]).view(
            np.uint8
        )
    return counts


def run_embedding_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.9 and flag one to keep per cluster."""
    return cluster_embeddings(read_table(spark, source, "embeddings"))
