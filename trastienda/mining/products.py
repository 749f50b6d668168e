"""Market basket analysis and near-duplicate detection for products."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    struct,
    substr,
    transform,
    trim,
)

from trastienda.operators.itemsets import find_frequent_itemsets
from trastienda.operators.similarity import find_similar_pairs
from trastienda.scratch import checkpoint


def frequent_product_sets(
    sales: DataFrame,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 100_000),
    max_size: int = 4,
) -> DataFrame:
    """Return frequent SKU itemsets in identified customers' baskets, with support and lift.

    A basket is the set of sales with the same customer, store and timestamp. An itemset must appear
    in at least `min_baskets` baskets and in at least a `min_support` fraction of all baskets.
    """
    basket_key = struct("id_cliente", "id_tienda", "created_at").alias("basket")
    purchases = sales.filter(col("id_cliente").isNotNull() & (col("cantidad") > 0))
    basket_items = checkpoint(
        purchases.select(basket_key, col("id_producto").alias("item")).distinct()
    )
    num_baskets = basket_items.select("basket").distinct().count()
    itemsets = find_frequent_itemsets(
        basket_items, max(min_baskets, math.ceil(num_baskets * min_support)), max_size
    )
    support = col("baskets") / num_baskets
    expected_support = aggregate(
        "item_baskets", lit(1.0), lambda acc, count: acc * count / num_baskets
    )
    return itemsets.select(
        array_join("items", "|").alias("productos"),
        size("items").alias("tamano"),
        col("baskets").alias("cestas"),
        support.alias("soporte"),
        (support / expected_support).alias("lift"),
    )


def near_duplicate_products(
    products: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return SKU pairs whose names have a character trigram similarity of at least `threshold`.

    Matching ignores case and extra spaces but is accent-sensitive.
    """
    normalized_name = trim(regexp_replace(lower("nombre"), " +", " "))
    starts = sequence(lit(1), length("name") - 2)
    trigrams = transform(starts, lambda start: substr("name", start, lit(3)))
    product_names = products.select(
        col("sku_unificado").alias("id"), normalized_name.alias("name")
    )
    tokenized = product_names.filter(length("name") >= 3).withColumn("tokens", trigrams)
    return find_similar_pairs(tokenized, threshold).toDF("sku_a", "sku_b", "similitud")
