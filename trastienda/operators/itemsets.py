"""Exact frequent itemset mining, up to a maximum itemset size.

Itemsets are extended one item at a time, and infrequent ones are pruned. MLlib's FP-growth has no
size limit, so a single large basket bought three times would yield too many itemsets to enumerate.

A basket with thousands of items would produce millions of pairs. However, an itemset with support
`n` must occur in a basket outside the `n - 1` largest, so those are never exploded. Instead, each
item carries a bitmask of the largest baskets that contain it, which is used to count their support.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from trastienda.operators.joins import lookup_join, repartition_for_fanout
from trastienda.scratch import checkpoint

LARGE_BASKET_SIZE = 50
_MASK_BITS = 63


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    large_basket_size: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return the itemsets of 2 to `max_size` items that occur in at least `min_baskets` baskets.

    `basket_items` must have distinct (`basket`, `item`) rows and is read several times. The result
    has the sorted `items`, their support in `baskets`, and each item's support in `item_baskets`.
    """
    flagged = basket_items.join(
        _select_largest_baskets(basket_items, min_baskets - 1, large_basket_size),
        "basket",
        "left",
    )
    frequent_items = (
        flagged.groupBy("item")
        .agg(count("*").alias("baskets"), zeroifnull(bit_or("bit")).alias("mask"))
        .filter(col("baskets") >= min_baskets)
    )
    baskets = checkpoint(
        lookup_join(
            flagged.filter(col("bit").isNull()), frequent_items, ["item"], "inner"
        )
        .groupBy("basket")
        .agg(sort_array(collect_list(struct("item", "baskets", "mask"))).alias("rest"))
        .filter(size("rest") > 1)
        .select(F.slice("rest", 1, 0).alias("members"), "rest")
    )

    candidates = repartition_for_fanout(_extend_itemsets(baskets), "members", "rest")
    levels = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(candidates)
        support = candidates.groupBy("members").agg(
            (count("*") + _support_in_largest_baskets()).alias("baskets")
        )
        levels.append(checkpoint(support.filter(col("baskets") >= min_baskets)))
        candidates = candidates.filter(size("rest") > 0).join(
            levels[-1], "members", "semi"
        )
    return reduce(DataFrame.union, levels).select(
        col("members.item").alias("items"),
        "baskets",
        col("members.baskets").alias("item_baskets"),
    )


def _select_largest_baskets(
    basket_items: DataFrame, max_baskets: int, large_basket_size: int
) -> DataFrame:
    """Select up to `_MASK_BITS` baskets to count by bitmask, and assign each a unique `bit`."""
    largest_first = [desc("count"), "basket"]
    sizes = (
        basket_items.groupBy("basket").count().filter(col("count") > large_basket_size)
    )
    largest = sizes.orderBy(largest_first).limit(min(max_baskets, _MASK_BITS))
    ranked = largest.withColumn(
        "place", row_number().over(Window.orderBy(largest_first))
    )
    return broadcast(ranked.selectExpr("basket", "shiftleft(1L, place - 1) AS bit"))


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend each itemset with each subsequent item in its basket."""
    return candidates.select("*", posexplode("rest").alias("place", "next")).select(
        array_append("members", col("next")).alias("members"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
    )


def _support_in_largest_baskets() -> Column:
    """Count how many of the largest baskets contain all `members`."""
    all_bits = lit(-1).cast("bigint")
    return bit_count(
        aggregate("members.mask", all_bits, lambda acc, mask: acc.bitwiseAND(mask))
    )
