"""Connected components of a graph, computed by iterative contraction.

Each iteration partitions the edges by endpoint, and every task runs union-find on its own edges.
A node assigned to different roots by different tasks links those roots, and these links form the
next, smaller graph. Roots are chosen by a hash that is reseeded on each iteration, so an iteration
is expected to remove at least a quarter of the nodes, even in a long chain (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). In practice it removes far more.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from trastienda.operators.joins import lookup_join
from trastienda.scratch import checkpoint

# Approximate limit on the edges a task holds in memory, regardless of node degree.
EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame, chunk: int = EDGES_PER_CHUNK) -> DataFrame:
    """Return each `node` that has an edge, with a representative node as its `component` ID.

    `edges` must have two columns of the same numeric or string type. Edges are undirected, and
    those with a null endpoint are ignored.
    """
    edges = edges.toDF("a", "b").dropna().distinct()
    contractions = []
    for seed in count():
        local_roots = checkpoint(_find_local_roots(edges, seed, chunk))
        min_root = min_by("root", struct(_node_priority("root", seed), "root"))
        contraction = local_roots.groupBy("node").agg(min_root.alias("component"))
        contractions.append(contraction)
        root_links = lookup_join(local_roots, contraction, ["node"]).filter(
            col("root") != col("component")
        )
        edges = checkpoint(
            root_links.selectExpr("root AS a", "component AS b").distinct()
        )
        if edges.isEmpty():
            break

    components = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = components.toDF("component", "final")
        components = lookup_join(contraction, final_labels, ["component"]).select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _node_priority(node_col: str, seed: int) -> Column:
    return xxhash64(node_col, lit(seed))


def _find_local_roots(edges: DataFrame, seed: int, chunk: int) -> DataFrame:
    """Return a (`node`, `root`) row for every node in each chunk of edges."""
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .hint("rebalance", "a")
        .sortWithinPartitions("a")
        .select(
            "a",
            "b",
            _node_priority("a", seed).alias("of_a"),
            _node_priority("b", seed).alias("of_b"),
        )
        .mapInArrow(
            _make_union_find_mapper(chunk), f"node {node_type}, root {node_type}"
        )
    )


def _make_union_find_mapper(
    chunk: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function as a closure, so executors do not need this package."""

    def union_find(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        def concat_columns(first_col: str, second_col: str) -> pa.Array:
            return pa.concat_arrays(
                [batch[name] for name in (first_col, second_col) for batch in batches]
            )

        endpoints = concat_columns("a", "b").dictionary_encode()
        priority = np.empty(len(endpoints.dictionary), np.int64)
        priority[endpoints.indices.to_numpy()] = concat_columns(
            "of_a", "of_b"
        ).to_numpy()
        priority_order = np.argsort(priority)
        a, b = np.argsort(priority_order)[endpoints.indices.to_numpy()].reshape(2, -1)

        root = np.arange(len(priority))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        nodes = endpoints.dictionary.take(priority_order)
        return pa.record_batch({"node": nodes, "root": nodes.take(root)})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += batch.num_rows
            if edge_count >= chunk:
                yield union_find(buffer)
                buffer, edge_count = [], 0
        if edge_count:
            yield union_find(buffer)

    return process_partition
