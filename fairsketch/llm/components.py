"""Connected components by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.llm.tables import SaveFunction, skew_safe_left_join

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, save: SaveFunction, max_task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for every endpoint of the materialized edges ``a, b``.

    Each component is identified by its smallest node. Every round contracts each node into its
    minimum-hash neighbour, which shrinks the graph by a constant factor regardless of its diameter.
    Rounds repeat until the remaining edges fit in a single task.
    """
    n_edges = edges.count()
    if n_edges <= max_task_links:
        return save(
            edges.coalesce(1).mapInArrow(
                _compute_partition_components, "node long, component long"
            )
        )

    def select_edges(src_col: str, dst_col: str) -> DataFrame:
        return edges.select(F.col(src_col).alias("node"), F.col(dst_col).alias("other"))

    adjacency = (
        select_edges("a", "b")
        .union(select_edges("b", "a"))
        .union(select_edges("a", "a"))
        .union(select_edges("b", "b"))
    )
    min_hash_neighbour = F.min_by("other", F.xxhash64("other", F.lit(n_edges)))
    node_groups = save(
        adjacency.groupBy("node").agg(
            min_hash_neighbour.alias("group"), F.count("*").alias("degree")
        )
    )

    contracted = edges
    for endpoint in ("a", "b"):
        joined = skew_safe_left_join(
            contracted.withColumnRenamed(endpoint, "node"),
            node_groups,
            ["node"],
            "degree",
        )
        contracted = joined.withColumnRenamed("group", endpoint).select("a", "b")
    canonical_edges = contracted.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    contracted_components = connected_components(
        save(canonical_edges.filter("a < b").distinct()), save, max_task_links
    )

    group_stats = node_groups.groupBy("group").agg(
        F.min("node").alias("least"), F.count("*").alias("n")
    )
    roots = group_stats.join(
        contracted_components.toDF("group", "root"), "group", "left"
    )
    roots = save(roots.withColumn("root", F.coalesce("root", "group")))
    component_ids = roots.groupBy("root").agg(
        F.min("least").alias("component"), F.count("*").alias("size")
    )
    group_components = save(
        skew_safe_left_join(roots, save(component_ids), ["root"], "size").select(
            "group", "component", "n"
        )
    )
    return save(
        skew_safe_left_join(node_groups, group_components, ["group"], "n").select(
            "node", "component"
        )
    )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, using hooking and pointer jumping.

    Runs in memory within one task. Nodes must be numbered from 0.
    """
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _compute_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if edge_arrays:
        nodes, (src, dst) = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        components = nodes[local_connected_components(len(nodes), src, dst)]
        yield pa.record_batch({"node": nodes, "component": components})
