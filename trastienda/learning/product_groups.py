"""Spectral clustering of products on the bipartite customer-product purchase graph.

Each product has a low-dimensional embedding. Each power iteration propagates the embeddings to
customers and back, which pulls together products that share buyers, and then whitens them.
Spherical k-means clusters the result (Dhillon, "Co-clustering documents and words using bipartite
spectral graph partitioning", 2001). Every iteration uses all purchases, without generating pairs.

All sums use fixed-point integers, so the clusters are independent of row order.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, expr

from trastienda.operators.joins import lookup_join
from trastienda.scratch import checkpoint, staging

NUM_CLUSTERS = 16
EMBEDDING_DIM = 10
NUM_ITERATIONS = 10

_FIXED_POINT_SCALE = 2**20
_EMBEDDING_COLUMNS = [f"axis_{i}" for i in range(EMBEDDING_DIM)]


def cluster_products(
    interactions: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each product's buyer count (`buyers`) and cluster (`group`).

    `interactions` must have one row per `id_cliente` and `id_producto`.
    """
    with staging(interactions.sparkSession) as stage:
        buyer_counts = stage(
            interactions.groupBy("id_producto").agg(count("*").alias("buyers"))
        )
        product_counts = interactions.groupBy("id_cliente").agg(
            count("*").alias("products")
        )
        edges = stage(
            lookup_join(
                lookup_join(interactions, buyer_counts, ["id_producto"]),
                product_counts,
                ["id_cliente"],
            ).selectExpr(
                "id_cliente",
                "id_producto",
                "buyers",
                "1 / sqrt(products * (buyers + 5)) AS weight",
            )
        )
        init_exprs = [
            f"xxhash64(id_producto, '{dim}') / {2.0**63} AS {dim}"
            for dim in _EMBEDDING_COLUMNS
        ]
        embeddings = buyer_counts.selectExpr("*", *init_exprs)
        weighted_sums = [
            _fixed_point_sum(f"weight * {dim}").alias(dim) for dim in _EMBEDDING_COLUMNS
        ]
        for _ in range(NUM_ITERATIONS):
            edge_embeddings = lookup_join(
                edges, embeddings.drop("buyers"), ["id_producto"]
            )
            customer_embeddings = edge_embeddings.groupBy("id_cliente").agg(
                *weighted_sums
            )
            by_product = lookup_join(
                edges, customer_embeddings, ["id_cliente"]
            ).groupBy("id_producto", "buyers")
            embeddings = _whiten(stage(by_product.agg(*weighted_sums)))
        l2_norm = f"sqrt({' + '.join(f'{dim} * {dim}' for dim in _EMBEDDING_COLUMNS)} + 1e-12)"
        normalized = embeddings.withColumns(
            {dim: expr(f"{dim} / {l2_norm}") for dim in _EMBEDDING_COLUMNS}
        )
        return checkpoint(
            _run_weighted_kmeans(stage(normalized), num_clusters).drop(
                *_EMBEDDING_COLUMNS
            )
        )


def _whiten(embeddings: DataFrame) -> DataFrame:
    """Decorrelate the dimensions and scale them to unit RMS, zeroing any degenerate ones."""
    moments = (
        _fixed_point_sum(f"{a} * {b}") / count("*")
        for a, b in product(_EMBEDDING_COLUMNS, _EMBEDDING_COLUMNS)
    )
    gram = np.nan_to_num(np.array(embeddings.agg(*moments).first(), float))
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram.reshape(EMBEDDING_DIM, EMBEDDING_DIM)
    )
    whitening_matrix = (
        eigenvectors * (eigenvalues > 1e-5) / np.sqrt(np.maximum(eigenvalues, 1e-5))
    )
    return embeddings.withColumns(
        {
            dim: expr(_dot_product_sql(weights))
            for dim, weights in zip(_EMBEDDING_COLUMNS, whitening_matrix.T)
        }
    )


def _run_weighted_kmeans(embeddings: DataFrame, num_clusters: int) -> DataFrame:
    """Run spherical k-means weighted by buyer count, initialized from the best sellers."""
    best_sellers = embeddings.orderBy(desc("buyers"), "id_producto").limit(num_clusters)
    centroids = best_sellers.select(_EMBEDDING_COLUMNS).collect() or [
        [0.0] * EMBEDDING_DIM
    ]
    for _ in range(NUM_ITERATIONS):
        unit_centroids = np.array(centroids) / (
            np.linalg.norm(centroids, axis=1, keepdims=True) + 1e-12
        )
        clustered = embeddings.withColumn(
            "group", expr(f"array({', '.join(map(_dot_product_sql, unit_centroids))})")
        )
        clustered = clustered.withColumn(
            "group", expr("array_position(group, array_max(group))")
        )
        cluster_sums = clustered.groupBy("group").agg(
            *(_fixed_point_sum(f"buyers * {dim}") for dim in _EMBEDDING_COLUMNS)
        )
        centroids = [row[1:] for row in sorted(cluster_sums.collect())] or centroids
    return clustered


def _dot_product_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{dim} * {weight:.12e}" for dim, weight in zip(_EMBEDDING_COLUMNS, weights)
    )


def _fixed_point_sum(sql_expr: str) -> Column:
    return expr(
        f"sum(bigint(({sql_expr}) * {_FIXED_POINT_SCALE})) / {_FIXED_POINT_SCALE}"
    )
