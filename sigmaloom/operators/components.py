"""Connected components of a graph given as a table of edges."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from sigmaloom.operators.skew import lookup
from sigmaloom.session import checkpoint

# Limits the number of edges that a task contracts in memory at once.
_EDGES_PER_CHUNK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the minimum connected node id. `source` and `target` must be bigint.

    Each iteration range-partitions the edges and contracts each partition independently. Only nodes shared
    across partitions produce edges for the next iteration. When connected nodes have nearby ids, as with events
    numbered chronologically, few nodes are shared and two or three iterations are enough.
    """
    levels = []
    while True:
        canonical_edges = edges.select(
            greatest("source", "target").alias("source"),
            least("source", "target").alias("target"),
        )
        # A node has at most one root per chunk of edges, which bounds the size of each window partition.
        level = checkpoint(
            canonical_edges.distinct()
            .repartitionByRange("source", "target")
            .mapInArrow(_contract_edges, "node bigint, root bigint")
            .withColumn("component", F.min("root").over(Window.partitionBy("node")))
        )
        levels.append(level.select("node", "component").distinct())
        edges = level.where("root != component").selectExpr(
            "root AS source", "component AS target"
        )
        if edges.isEmpty():
            break

    resolved = levels.pop()
    for level in reversed(levels):
        merged = lookup(
            level,
            checkpoint(resolved.toDF("component", "merged_into")),
            ["component"],
            "left",
        )
        resolved = merged.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return resolved


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum node id reachable within its edge chunk. A partition may contain several chunks."""
    buffer: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if buffer and (batch is None or sum(map(len, buffer)) >= _EDGES_PER_CHUNK):
            edges, buffer = pa.Table.from_batches(buffer), []
            nodes, endpoints = np.unique(
                np.stack([edges["source"], edges["target"]]), return_inverse=True
            )
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes[_find_component_roots(len(nodes), *endpoints)],
                }
            )
        if batch is not None:
            buffer.append(batch)


def _find_component_roots(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Run vectorised union-find: link each root to its smallest adjacent root and compress paths until convergence."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[sources] != roots[targets]).any():
        sources = roots[sources[roots_differ]]
        targets = roots[targets[roots_differ]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
