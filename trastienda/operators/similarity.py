"""Exact similarity join: all pairs of token sets whose Jaccard similarity meets a threshold.

Identical sets are deduplicated, and each set's tokens are sorted by ascending frequency. Similar
sets differ in so few tokens that their prefixes must share two (Wang, Li and Feng, "Can we beat
the prefix filtering?", 2012), so only sets with such a token pair in common become candidates.
A size filter and a 64-bit token bitmap then prune most candidates within the join.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from trastienda.operators.joins import lookup_join, repartition_for_fanout
from trastienda.scratch import checkpoint

# Approximate block size for salting joins on rows with the same tokens or sets with one signature.
ROWS_PER_BLOCK = 256


def find_similar_pairs(
    df: DataFrame, threshold: Fraction, block_size: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return the ID pairs (`a` < `b`) whose token sets have a `similarity` of at least `threshold`.

    `df` must have a unique `id` and a non-empty string array `tokens`. `threshold` must exceed 1/2.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError(
            "Only above a similarity of 1/2 must different sets share two tokens"
        )
    canonical = df.select("id", sort_array(array_distinct("tokens")).alias("tokens"))
    members = checkpoint(
        canonical.withColumn("set", unhex(sha2(to_json("tokens"), 256)))
    )
    sets = checkpoint(members.groupBy("set", "tokens").agg(count("*").alias("members")))

    def sets_with_suffix(suffix: str) -> DataFrame:
        return sets.toDF(*(f"{column}_{suffix}" for column in sets.columns))

    intersection_size = size(array_intersect("tokens_a", "tokens_b"))
    union_size = size("tokens_a") + size("tokens_b") - intersection_size
    similar_pairs = (
        _generate_candidate_pairs(sets, threshold, block_size)
        .join(sets_with_suffix("a"), "set_a")
        .join(sets_with_suffix("b"), "set_b")
        .filter(_meets_ratio(intersection_size, threshold, union_size))
        .select(
            "set_a",
            "set_b",
            "members_b",
            (intersection_size / union_size).alias("similarity"),
        )
    )
    identical_pairs = sets.filter(col("members") > 1).select(
        "set", "set", "members", lit(1.0)
    )
    return _expand_to_id_pairs(
        similar_pairs.union(identical_pairs), members, sets, block_size
    )


def _generate_candidate_pairs(
    sets: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return unique candidate pairs (`set_a`, `set_b`) of different sets, with no false negatives."""
    tokens = sets.select("set", explode("tokens").alias("token"))
    sorted_sets = checkpoint(
        lookup_join(tokens, tokens.groupBy("token").count(), ["token"])
        .groupBy("set")
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias(
                "rarest_first"
            ),
            count("*").alias("size"),
            expr("bit_or(shiftleft(1L, pmod(hash(token), 64)))").alias("bits"),
        )
    )
    # A similar pair overlaps in at least `threshold` of its larger set and this share of its mean size.
    dice_threshold = 2 * threshold / (1 + threshold)
    larger = _generate_signatures(sorted_sets, threshold, "a")
    smaller = _generate_signatures(sorted_sets, dice_threshold, "b")
    size_a, size_b = col("size_a"), col("size_b")
    min_symmetric_diff = bit_count(col("bits_a").bitwiseXOR(col("bits_b")))
    return (
        _join_in_blocks(larger, smaller, block_size)
        .filter(
            _meets_ratio(
                size_a + size_b - min_symmetric_diff, dice_threshold, size_a + size_b
            )
        )
        .filter(_meets_ratio(size_b, threshold, size_a))
        .filter(
            (size_b < size_a) | ((size_b == size_a) & (col("set_b") < col("set_a")))
        )
        .select("set_a", "set_b")
        .distinct()
    )


def _join_in_blocks(
    larger: DataFrame, smaller: DataFrame, block_size: int
) -> DataFrame:
    """Join on `signature`, salting frequent signatures into blocks to spread them across tasks."""
    block_counts = smaller.groupBy("signature").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    hashed_block = pmod(xxhash64("set_b"), col("blocks"))
    join_key = ["signature", "block"]
    left, right = (
        repartition_for_fanout(
            lookup_join(df, block_counts, ["signature"], "inner").withColumn(
                "block", salt
            ),
            *join_key,
        )
        for df, salt in ((larger, all_blocks), (smaller, hashed_block))
    )
    return left.drop("blocks").join(right, join_key)


def _generate_signatures(
    sorted_sets: DataFrame, min_overlap_ratio: Fraction, suffix: str
) -> DataFrame:
    """Return a signature for each prefix token pair that could be the first two shared tokens."""
    max_diff_ratio = 1 - min_overlap_ratio
    prefix_length = expr(
        f"size * {max_diff_ratio.numerator} div {max_diff_ratio.denominator} + 2"
    )
    set_columns = [
        col(name).alias(f"{name}_{suffix}") for name in ("set", "size", "bits")
    ]
    return (
        sorted_sets.withColumn(
            "front", F.slice("rarest_first", 1, prefix_length.cast("int"))
        )
        .select("*", posexplode("front").alias("place", "first"))
        .withColumn(
            "second", explode(F.slice("front", col("place") + 2, size("front")))
        )
        .select(*set_columns, xxhash64("first", "second").alias("signature"))
    )


def _expand_to_id_pairs(
    set_pairs: DataFrame, members: DataFrame, sets: DataFrame, block_size: int
) -> DataFrame:
    """Expand pairs of token sets into pairs of their member IDs."""

    def block_count(size_col: str) -> Column:
        return ceil(col(size_col) / block_size)

    left = set_pairs.join(
        members.selectExpr("set AS set_a", "id AS id_a"), "set_a"
    ).withColumn("block", explode(sequence(lit(0), block_count("members_b") - 1)))
    right = members.join(sets.select("set", "members"), "set").select(
        col("set").alias("set_b"),
        col("id").alias("id_b"),
        pmod(xxhash64("id"), block_count("members")).alias("block"),
    )
    return (
        repartition_for_fanout(left, "set_b", "block")
        .join(repartition_for_fanout(right, "set_b", "block"), ["set_b", "block"])
        .filter((col("set_a") != col("set_b")) | (col("id_a") < col("id_b")))
        .select(
            least("id_a", "id_b").alias("a"),
            greatest("id_a", "id_b").alias("b"),
            "similarity",
        )
    )


def _meets_ratio(value: Column, ratio: Fraction, base: Column) -> Column:
    """Check `value >= ratio * base` using integer arithmetic."""
    return (
        value.cast("bigint") * ratio.denominator
        >= base.cast("bigint") * ratio.numerator
    )
