"""Anomaly detection for sales whose price or quantity was probably mistyped.

Data entry errors tend to be multiplicative, so both values are compared on a log scale. Baselines
are estimated from percentiles, which are robust to the outliers themselves.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    exp,
    greatest,
    lit,
    log,
    percentile,
    rint,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from trastienda.operators.joins import broadcast_if_small
from trastienda.operators.ordering import add_row_numbers
from trastienda.reports.products import catalog
from trastienda.scratch import checkpoint

# Weight of the chain-wide prior in a peer group's baseline, as an equivalent number of sales.
PRIOR_WEIGHT = 300
# Values within this factor of the median count as normal, even in a low-variance group.
MIN_SPREAD_FACTOR = 2.0
# Below this fraction of the reference price, larger quantities are expected.
DEEP_DISCOUNT_THRESHOLD = 0.75

# The columns that define the peer group for each measure.
_PEER_GROUP_KEYS = {
    "markup": ["tipo"],
    "size": ["categoria", "segmento_cliente", "deep_discount"],
}
_OUTPUT_COLUMNS = [
    "id_venta",
    "fecha_venta",
    "id_tienda",
    "id_producto",
    "cantidad",
    "precio_unitario",
]


def detect_suspicious_sales(
    sales: DataFrame, products: DataFrame, stores: DataFrame, threshold: float = 1.5
) -> DataFrame:
    """Return the sales with an anomaly score above `threshold`, ranked highest first (`puesto`)."""
    flagged = score_sales(sales, products, stores).filter(col("puntaje") > threshold)
    return add_row_numbers(checkpoint(flagged), "puesto", [desc("puntaje"), "id_venta"])


def score_sales(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Return every sale with its expected price, expected quantity and anomaly score.

    Price is compared with the product's list price, adjusted for the store type's typical markup.
    Quantity is compared with sales of the same segment and category at a similar discount.
    `puntaje` is the greater of the two scores, where 1 is a deviation reached by about 1% of sales,
    and `motivo` names the column responsible. Zero and negative values are left to the range checks.
    """
    enriched = (
        sales.join(
            checkpoint(_get_reference_prices(sales, products)), "id_producto", "left"
        )
        .join(stores.select("id_tienda", "tipo"), "id_tienda", "left")
        .withColumn("markup", log("precio_unitario") - log("usual_price"))
        .withColumn("size", log("cantidad"))
        .withColumn("deep_discount", col("markup") < math.log(DEEP_DISCOUNT_THRESHOLD))
        .withColumns(
            {
                f"{measure}_peers": xxhash64(*_PEER_GROUP_KEYS[measure])
                for measure in _PEER_GROUP_KEYS
            }
        )
    )
    # Build a histogram with 0.01-wide bins in a single pass; all percentiles are derived from it.
    bins = [
        (rint(col(measure) * 100) / 100).alias(measure) for measure in _PEER_GROUP_KEYS
    ]
    histogram = checkpoint(
        enriched.groupBy("markup_peers", "size_peers", *bins).count()
    )
    for measure in _PEER_GROUP_KEYS:
        enriched = _with_peer_baseline(enriched, histogram, measure)
    price_score = _robust_z_score("markup")
    quantity_score = _robust_z_score("size")
    return enriched.select(
        *_OUTPUT_COLUMNS,
        F.round(exp("size_median")).alias("cantidad_esperada"),
        F.round(col("usual_price") * exp("markup_median"), 2).alias("precio_esperado"),
        when(price_score >= quantity_score, "precio_unitario")
        .otherwise("cantidad")
        .alias("motivo"),
        greatest(price_score, quantity_score).alias("puntaje"),
    )


def _get_reference_prices(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sold product's category and list price, falling back to its modal sale price."""
    modal_prices = (
        sales.filter(col("precio_unitario") > 0)
        .groupBy("id_producto", "precio_unitario")
        .count()
        .groupBy("id_producto")
        .agg(F.min(struct(-col("count"), "precio_unitario")).alias("commonest"))
    )
    list_price = when(col("precio_sugerido") > 0, col("precio_sugerido"))
    reference_price = coalesce(list_price, "commonest.precio_unitario").alias(
        "usual_price"
    )
    joined = modal_prices.join(catalog(products), "id_producto", "left")
    return joined.select("id_producto", "categoria", reference_price)


def _with_peer_baseline(
    sales: DataFrame, histogram: DataFrame, measure: str
) -> DataFrame:
    """Add the peer group's `{measure}_median` and `{measure}_spread` to each sale.

    Both are shrunk towards the chain-wide values: a group of n sales has the weight
    n / (n + `PRIOR_WEIGHT`).
    """
    peer_key = f"{measure}_peers"
    percentiles = percentile(measure, [0.01, 0.5, 0.99], col("count"))
    p01, median, p99 = (percentiles[i] for i in range(3))
    spread = greatest(median - p01, p99 - median, lit(math.log(MIN_SPREAD_FACTOR)))
    stats = {f"{measure}_median": median, f"{measure}_spread": spread}
    valid_bins = histogram.dropna(subset=[measure])
    num_groups, *global_stats = valid_bins.agg(
        count_distinct(peer_key), *map(zeroifnull, stats.values())
    ).first()
    prior = dict(zip(stats, global_stats))
    group_weight = F.sum("count") / (F.sum("count") + PRIOR_WEIGHT)
    smoothed_stats = [
        (group_weight * stats[name] + (1 - group_weight) * prior[name]).alias(name)
        for name in stats
    ]
    baselines = broadcast_if_small(
        valid_bins.groupBy(peer_key).agg(*smoothed_stats), num_groups
    )
    return sales.join(baselines, peer_key, "left").fillna(prior)


def _robust_z_score(measure: str) -> Column:
    deviation = F.abs(col(measure) - col(f"{measure}_median"))
    return zeroifnull(deviation / col(f"{measure}_spread"))
