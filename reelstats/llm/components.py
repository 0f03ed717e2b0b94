"""Connected components by iterative star contraction.

A graph is represented as ``(node, root)`` star edges: nodes with the same root are known to be
connected, and each root has a self-loop. Stars that share a node are in the same component, so
their roots form a smaller graph. Each task contracts its partition of that graph into stars again,
and this repeats until no stars overlap.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from reelstats.llm.batches import map_batches
from reelstats.llm.corpus import size_aware_join
from reelstats.scratch import scratch_table, staging_area

STAR_EDGE_SCHEMA = "node long, root long"


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Convert edges to stars rooted at their minimum node, one row per node of any degree."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})


def connected_components(graph: DataFrame) -> DataFrame:
    """Return a materialized table mapping each ``node`` to its ``component`` (minimum node id).

    A node has at most one row per batch it appears in, so high-degree nodes do not cause skew.
    """
    with staging_area(graph.sparkSession) as stage:
        levels = []
        while True:
            min_root = F.min("root").over(Window.partitionBy("node"))
            level = stage(
                graph.repartition("node").distinct().withColumn("lowest", min_root)
            )
            levels.append(level.filter("root = lowest").select("node", "root"))
            root_edges = level.filter("root > lowest").select("root", "lowest")
            if root_edges.isEmpty():
                break
            graph = map_batches(root_edges, _batch_to_star_edges, STAR_EDGE_SCHEMA)

        labels = levels.pop()
        for level in reversed(levels):
            joined = size_aware_join(
                level, stage(labels).toDF("root", "above"), "root", "left"
            )
            labels = joined.select("node", coalesce("above", "root").alias("root"))
        return scratch_table(labels.toDF("node", "component"))


def _batch_to_star_edges(links: pa.RecordBatch) -> list[pa.RecordBatch]:
    return [build_star_edges(links[0].to_numpy(), links[1].to_numpy())]
