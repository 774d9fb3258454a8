"""Cluster near duplicates into connected components without shuffling every edge."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.operators.components import connected_components

_MAX_EDGES_IN_MEMORY = 500_000


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate((left, right)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column bigint edge list to ``root``, the smallest node in its component.

    Root nodes are omitted. Each task first reduces its own edges to a spanning forest, so a dense component
    shuffles only about one row per node.
    """

    def reduce_to_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_pending = [], 0
        for batch in batches:
            pending.append(np.stack([column.to_numpy() for column in batch.columns]))
            n_pending += len(batch)
            if n_pending >= _MAX_EDGES_IN_MEMORY:
                yield pa.record_batch(
                    list(compute_spanning_edges(*np.hstack(pending))), ["node", "root"]
                )
                pending, n_pending = [], 0
        if pending:
            yield pa.record_batch(
                list(compute_spanning_edges(*np.hstack(pending))), ["node", "root"]
            )

    return connected_components(
        edges.mapInArrow(reduce_to_forest, "node bigint, root bigint")
    )
