"""Distributed connected components, represented as stars: each node points to the minimum node in its component."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import Batches
from patronage.operators.joins import join_skew_aware
from patronage.sources.scratch import materialize_as_table

EDGE_SCHEMA = "node long, parent long"

# Maximum number of edges a task buffers before merging them.
EDGES_PER_TASK = 1_000_000

Edges = tuple[np.ndarray, np.ndarray]


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> Edges:
    """Rewrite the edges (src, dst) as one edge from each non-root node to the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def reduce_to_stars(edges: Iterable[Edges]) -> Iterator[pa.RecordBatch]:
    """Reduce a task's edge stream to about one edge per node in bounded memory, preserving connectivity."""
    nodes = parents = np.empty(0, np.int64)
    for src, dst in edges:
        nodes = np.concatenate([nodes, src])
        parents = np.concatenate([parents, dst])
        if len(nodes) > EDGES_PER_TASK:
            nodes, parents = _to_star_edges(nodes, parents)
            if len(nodes) > EDGES_PER_TASK // 2:
                yield pa.record_batch([nodes, parents], ["node", "parent"])
                nodes = parents = np.empty(0, np.int64)
    yield pa.record_batch(list(_to_star_edges(nodes, parents)), ["node", "parent"])


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    def merge_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return reduce_to_stars(
            (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
        )

    # Partition by node to avoid skew: a merged node has about one edge per task, whereas parents can be hot keys.
    edges_by_node = edges.repartition("node").sortWithinPartitions("node")
    return materialize_as_table(
        edges_by_node.mapInArrow(merge_partition, EDGE_SCHEMA).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    min_parents = materialize_as_table(
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    )
    joined = join_skew_aware(edges, min_parents, ["parent"], "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS parents), struct(parent AS id, 0 AS parents)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("parents").alias("parents"), F.count("*").alias("edges")
    )
    return degrees.filter("parents > 0 AND edges > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given edges from a ``node`` to a smaller ``parent``.

    The minimum node itself has no output row. Two steps alternate until only stars remain, which takes a logarithmic
    number of iterations (Kiveris et al., "Connected Components in MapReduce and Beyond"). The large-star step is a
    join, and the small-star step is part of the per-partition merge.
    """
    edges = _merge_within_partitions(edges)
    while not _is_star_forest(edges):
        edges = _merge_within_partitions(_large_star(edges))
    return edges
