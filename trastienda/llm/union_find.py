"""Distributed union-find over 64-bit node IDs.

Each task runs union-find on its local edges and emits only a spanning forest, so dense clusters of
near-duplicates are never shuffled as pairs. The per-task forests are then merged.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, size

from trastienda.llm.arrays import slice_by_size
from trastienda.operators.components import EDGES_PER_CHUNK, connected_components
from trastienda.scratch import Stage


def find_components(
    adjacency: DataFrame, stage: Stage, chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` that has an edge with its `component`, a representative node ID.

    `adjacency` has a `node` column and a `partners` array of its neighbours. Each task buffers
    about `chunk` edges at a time. If the combined forests reach that size, they are merged with
    distributed connected components instead of in a single task.
    """

    def build_forests(df: DataFrame) -> DataFrame:
        return stage(
            df.mapInArrow(
                partial(_build_spanning_forests, chunk), "node long, component long"
            )
        )

    forest_edges = build_forests(
        adjacency.select("node", "partners").filter(size("partners") > 0)
    )
    if forest_edges.count() >= chunk:
        return stage(connected_components(forest_edges, chunk))
    return build_forests(
        forest_edges.select("node", array("component").alias("partners")).coalesce(1)
    )


def _build_spanning_forests(
    chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_edges = [], 0
    for batch in batches:
        for row_slice in slice_by_size(batch["partners"], chunk):
            nodes, neighbours = batch[row_slice].columns
            src_nodes = np.repeat(
                nodes.to_numpy(), neighbours.value_lengths().to_numpy()
            )
            edge_buffer.append(np.stack([src_nodes, neighbours.flatten().to_numpy()]))
            num_edges += len(src_nodes)
            if num_edges >= chunk:
                yield _find_roots(np.hstack(edge_buffer))
                edge_buffer, num_edges = [], 0
    if num_edges:
        yield _find_roots(np.hstack(edge_buffer))


def _find_roots(edges: np.ndarray) -> pa.RecordBatch:
    """Find each node's root by repeated union (larger root under smaller) and path compression."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "component": nodes[parent]})
