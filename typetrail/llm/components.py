"""Find connected components in a graph of documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from typetrail.llm.workspace import Store
from typetrail.operators.confusion import connected_components

EDGES_PER_TASK = 2**20


def find_connected_components(
    edges: DataFrame, store: Store, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node in materialized ``(high, low)`` edges to its component's smallest node, omitting that node itself.

    Each task first contracts its own edges into star graphs, so the distributed passes only merge across tasks.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            n_edges += len(batch)
            if n_edges >= links_per_task:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer, n_edges = [], 0
        if buffer:
            yield _contract_to_stars(pa.concat_batches(buffer))

    n_partitions = edges.count() // links_per_task + 1
    star_edges = (
        edges.select("high", "low")
        .coalesce(n_partitions)
        .mapInArrow(contract_partition, "high bigint, low bigint")
    )
    return connected_components(store(star_edges.distinct()))


def find_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each node from 0 to ``n_nodes - 1``, return the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([edges["high"], edges["low"]]), return_inverse=True
    )
    roots = nodes[find_local_components(len(nodes), *endpoints)]
    return pa.record_batch(
        {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
    )
