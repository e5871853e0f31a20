"""Group linked near-duplicates into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from sportello.llm.tables import store
from sportello.operators.components import connected_components
from sportello.operators.joins import lookup_join


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges between `src` and `dst`.

    One edge from each node to its root preserves the components, so a task need not emit all pairs.
    """
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def with_component_ids(df: DataFrame, edges_df: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum id among rows with the same or a connected ``node``.

    `edges_df` connects nodes ``a`` and ``b``. A row with a null node forms its own component.
    """
    rows_by_node = df.filter(col("node").isNotNull()).groupBy("node")
    nodes_df = store(
        rows_by_node.agg(F.min(id_column).alias("first"), count("*").alias("rows"))
        .join(connected_components(edges_df), "node", "left")
        .filter(col("component").isNotNull() | (col("rows") > 1))
        .select("node", "first", coalesce("component", "node").alias("component"))
    )
    min_ids_df = store(
        nodes_df.groupBy("component").agg(F.min("first").alias("component_id"))
    )
    node_components_df = store(
        lookup_join(nodes_df, min_ids_df, ["component"]).select("node", "component_id")
    )
    joined_df = lookup_join(df, node_components_df, ["node"], "left")
    return joined_df.withColumn("component_id", coalesce("component_id", id_column))
