"""Distributed connected components, computed without collecting edges to the driver.

In each iteration, every task first reduces its partition of the edges to star graphs. Each node is
then contracted into its smallest neighbour, and the remaining edges form the next, smaller graph.
Nodes are ordered by hash, so even a long chain shrinks by a constant factor per iteration.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import salted_join
from tallyard.workers import distribute_library
from tallyard.workspace import materialize

EDGE_SCHEMA = "a bigint, b bigint"
LINKS_PER_TASK = 500_000


def with_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` column with the connected component ID of each ``node_col`` value.

    ``edges`` holds undirected edges with 64-bit endpoints ``a`` and ``b``.
    """
    distribute_library(df.sparkSession)
    # XXH64 is bijective on 64-bit integers, so hashed node IDs cannot collide.
    edges = materialize(
        edges.select(*(F.xxhash64(col).alias(col) for col in "ab")), "links"
    )
    parent_maps = []
    while edge_count := edges.count():
        coalesced = edges.coalesce(math.ceil(edge_count / LINKS_PER_TASK))
        stars = materialize(coalesced.mapInArrow(_reduce_batches, EDGE_SCHEMA), "stars")
        parent_maps.append(materialize(_find_min_neighbours(stars), "merges"))
        contracted = _replace_with_parents(
            _replace_with_parents(stars, "a", parent_maps[-1]), "b", parent_maps[-1]
        )
        edges = materialize(
            contracted.filter(F.col("a") != F.col("b")).distinct(), "links"
        )
    labelled = df.withColumn("component", F.xxhash64(node_col))
    if not parent_maps:
        return labelled
    roots = parent_maps.pop()
    while parent_maps:
        roots = materialize(
            _replace_with_parents(parent_maps.pop(), "parent", roots), "roots"
        )
    return _replace_with_parents(labelled, "component", roots)


def reduce_edges(chunks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce the edge count while preserving connectivity. Each chunk is a (2, n) edge array."""
    buffer = [np.empty((2, 0), np.int64)]
    edge_count = 0
    for chunk in chunks:
        buffer.append(chunk)
        edge_count += chunk.shape[1]
        if edge_count > 2 * LINKS_PER_TASK:
            stars = _build_star_edges(np.hstack(buffer))
            if stars.shape[1] > LINKS_PER_TASK:
                yield pa.record_batch(list(stars), ["a", "b"])
                stars = stars[:, :0]
            buffer, edge_count = [stars], stars.shape[1]
    yield pa.record_batch(list(_build_star_edges(np.hstack(buffer))), ["a", "b"])


def _reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return reduce_edges(np.stack([batch["a"], batch["b"]]) for batch in batches)


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    return np.stack([nodes[leaves], nodes[parent[leaves]]])


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    nodes = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("low")
    )
    return nodes.groupBy("node").agg(F.min("low").alias("parent"))


def _replace_with_parents(
    df: DataFrame, node_col: str, parents: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its parent, if it has one."""
    mapping = parents.select(
        F.col("node").alias(node_col), F.col("parent").alias("new_name")
    )
    joined = salted_join(df, mapping, [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("new_name", node_col)).select(
        *df.columns
    )
