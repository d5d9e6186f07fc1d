"""Connected components by iterative, partition-local graph contraction."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.lookups import join_lookup
from panelkit.storage.scratch import materialize_table

EDGES_PER_CHUNK = 1_000_000


def label_components(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in ``0..node_count-1`` with the smallest node in its connected component."""
    parent = np.arange(node_count)
    while True:
        low = np.minimum(parent[left], parent[right])
        high = np.maximum(parent[left], parent[right])
        if np.array_equal(low, high):
            return parent
        np.minimum.at(parent, high, low)
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent


def connected_components(
    edges: DataFrame,
    edges_per_chunk: int = EDGES_PER_CHUNK,
    store: Callable[[DataFrame], DataFrame] = materialize_table,
) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by an edge (``a``, ``b``).

    A component is identified by one of its nodes. Each iteration assigns every node a hashed priority,
    finds the local components in each chunk of edges, and maps each node to the top-priority node of
    any local component containing it. Edges are then remapped and self-loops dropped. Each iteration
    removes a roughly constant fraction of the nodes, so even a long chain takes O(log n) iterations.

    Edges are joined to the node mapping with `join_lookup` to avoid skew from high-degree nodes.
    ``store`` materializes the result of each step as a table.
    """
    a, b = F.col("a"), F.col("b")
    edges = store(_normalize_edges(edges.select(a.cast("bigint"), b.cast("bigint"))))
    mappings = []
    while not mappings or not edges.isEmpty():
        salt = F.lit(len(mappings))
        with_priorities = edges.select(a, b, F.xxhash64(salt, a), F.xxhash64(salt, b))
        candidates = with_priorities.mapInArrow(
            partial(_find_local_representatives, edges_per_chunk),
            "node bigint, best bigint, priority bigint",
        )
        mapping = store(
            candidates.groupBy("node").agg(F.min_by("best", "priority").alias("best"))
        )
        mappings.append(mapping)
        edges = store(
            _normalize_edges(
                _remap_nodes(_remap_nodes(edges, "a", mapping), "b", mapping)
            )
        )

    # Compose in reverse so the small, later mappings are resolved before joining the large first one.
    resolved = mappings.pop()
    while mappings:
        resolved = store(_remap_nodes(mappings.pop(), "best", resolved))
    return resolved.select("node", F.col("best").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative in ``mapping``, if it has one."""
    joined = join_lookup(
        df, mapping.toDF(column, "_moved"), [column], "left", stored=True
    )
    return joined.withColumn(column, F.coalesce("_moved", column)).select(*df.columns)


def _find_local_representatives(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _rechunk_batches(batches, limit):
        a, b, priority_a, priority_b = (column.to_numpy() for column in chunk.columns)
        nodes, first_indices, endpoint_indices = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        priorities = np.r_[priority_a, priority_b][first_indices]
        order = np.argsort(priorities)
        ranks = np.argsort(order)[endpoint_indices]
        representative_indices = order[
            label_components(len(nodes), ranks[: len(a)], ranks[len(a) :])
        ]
        candidates = [
            nodes[order],
            nodes[representative_indices],
            priorities[representative_indices],
        ]
        yield pa.record_batch(candidates, names=["node", "best", "priority"])


def _rechunk_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``limit`` rows. The last table may be shorter."""
    buffer = None
    for batch in batches:
        table = pa.table(batch)
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= limit:
            yield buffer[:limit]
            buffer = buffer[limit:]
    if buffer:
        yield buffer
