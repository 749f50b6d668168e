"""Product recommendations based on each customer's affinity for product clusters.

The probability that a customer buys a product is their affinity for its cluster times the product's
share of that cluster. Affinity is the cluster's share of the customer's purchases, smoothed towards
its global share. Clusters are learned from all purchases by `cluster_products`.

The same formula applies to every product, but only a few candidates need scoring. Scores follow
popularity within a cluster, and also across all clusters that the customer has never bought from.
So it is enough to take the top N products of each of the customer's clusters and the global top N,
where N is the number already purchased in that scope plus the number requested. The cost therefore
scales with the number of purchases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit, zeroifnull

from trastienda.learning.product_groups import NUM_CLUSTERS, cluster_products
from trastienda.operators.dedup import replicate_rows, top_n_per_key, subtract_distinct
from trastienda.operators.joins import lookup_join
from trastienda.operators.ordering import add_row_numbers
from trastienda.scratch import checkpoint

HOLDOUT_DAYS = 28

# Weight of the global popularity prior, as an equivalent number of purchased products.
POPULARITY_PRIOR_WEIGHT = 10

_PURCHASE_KEY = ["id_cliente", "id_producto"]


def recommend(
    purchases: DataFrame, count: int = 5, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each customer's top `count` unpurchased products, ranked by `puesto`."""
    interactions = checkpoint(purchases.select(_PURCHASE_KEY).distinct())
    return rank_unpurchased_products(
        interactions, cluster_products(interactions, num_clusters), count
    )


def rank_unpurchased_products(
    interactions: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Like `recommend`, with precomputed `buyers` and `group`. Ties go to the smaller SKU."""
    popularity_order = [desc("buyers"), "id_producto"]
    ranked = add_row_numbers(
        add_row_numbers(products, "place", popularity_order),
        "shelf",
        ["group", *popularity_order],
    )
    cluster_stats = ranked.groupBy("group").agg(
        F.sum("buyers").alias("group_buyers"), (F.min("shelf") - 1).alias("before")
    )
    affinities = lookup_join(interactions, ranked, ["id_producto"]).groupBy(
        "id_cliente", "group"
    )
    affinities = checkpoint(
        lookup_join(
            affinities.agg(F.count("*").alias("owned")), cluster_stats, ["group"]
        )
    )
    product_counts = affinities.groupBy("id_cliente").agg(
        F.sum("owned").alias("history")
    )

    cluster_candidates = replicate_rows(affinities, col("owned") + count, "nth")
    cluster_candidates = cluster_candidates.selectExpr(
        "id_cliente", "before + nth AS shelf"
    ).join(ranked, "shelf")
    global_candidates = replicate_rows(
        product_counts, col("history") + count, "place"
    ).join(ranked, "place")
    candidates = subtract_distinct(
        cluster_candidates.select(_PURCHASE_KEY).union(
            global_candidates.select(_PURCHASE_KEY)
        ),
        interactions,
    )

    affinity_term = zeroifnull(col("owned") / col("group_buyers"))
    prior_term = POPULARITY_PRIOR_WEIGHT / products.agg(F.sum("buyers")).scalar()
    probability = (
        col("buyers")
        * (affinity_term + prior_term)
        / (col("history") + POPULARITY_PRIOR_WEIGHT)
    )
    scored = lookup_join(
        candidates.join(ranked, "id_producto"), affinities, ["id_cliente", "group"]
    )
    scored = lookup_join(scored, product_counts, ["id_cliente"]).withColumn(
        "puntaje", probability
    )
    top_products = top_n_per_key(
        scored, ["id_cliente"], [desc("puntaje"), "id_producto"], count, "puesto"
    )
    return top_products.select("id_cliente", "puesto", "id_producto", "puntaje")


def recommend_and_evaluate(sales: DataFrame, count: int = 5) -> DataFrame:
    """Recommend with the last 28 days held out; `acierto` flags products bought in that period."""
    age_days = datediff(sales.agg(F.max("fecha_venta")).scalar(), "fecha_venta")
    purchases = sales.filter(col("id_cliente").isNotNull() & (col("cantidad") > 0))
    recommendations = recommend(purchases.filter(age_days >= HOLDOUT_DAYS), count)
    holdout = purchases.filter(age_days < HOLDOUT_DAYS).select(
        *_PURCHASE_KEY, lit(True).alias("acierto")
    )
    evaluated = recommendations.join(holdout.distinct(), _PURCHASE_KEY, "left").fillna(
        {"acierto": False}
    )
    return evaluated.select(*recommendations.columns, "acierto")
