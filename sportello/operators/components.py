"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from sportello.operators.frames import explode_records
from sportello.operators.joins import lookup_join
from sportello.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its ``component``, a representative node.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours.
    Reseeding the hash shrinks any graph by a constant expected fraction per iteration, so even a
    long chain takes O(log n) iterations, each over fewer edges. Every iteration is materialized.
    """
    remaining_edges = materialize(_to_undirected_edges(edges))
    mappings = []
    for seed in count():
        min_hash_node = F.min(struct(xxhash64("b", lit(seed)), "b"))
        mapping = materialize(
            remaining_edges.select("a", explode(array("a", "b")).alias("b"))
            .groupBy(col("a").alias("node"))
            .agg(min_hash_node["b"].alias("component"))
        )
        mappings.append(mapping)
        remaining_edges = materialize(
            _to_undirected_edges(
                _remap_merged_nodes(
                    _remap_merged_nodes(remaining_edges, "a", mapping), "b", mapping
                )
            )
        )
        if remaining_edges.isEmpty():
            break
    # Compose the mappings in reverse, smallest first, so the largest is joined only once.
    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        components = _remap_merged_nodes(previous_mapping, "component", components)
    return components


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, dropping self-loops and duplicates."""
    a, b = col("a"), col("b")
    return (
        edges.filter(a != b)
        .select(explode_records([dict(a=a, b=b), dict(a=b, b=a)]))
        .distinct()
    )


def _remap_merged_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative in `mapping`, if it has one."""
    joined = lookup_join(
        df, mapping.select("node", "component").toDF(column, "_into"), [column], "left"
    )
    return joined.withColumn(column, coalesce("_into", column)).select(*df.columns)
