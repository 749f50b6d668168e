"""Mix sources to target weights by Sainte-Lague apportionment of fixed-size blocks of words.

Blocks are allocated to sources, and then to each source's shards, by the highest quotients
votes / (2 * seats + 1). Each shard concatenates its documents in a seeded order, treats them as a
circular buffer, and reads its quota of blocks from a seeded starting block, wrapping around as
needed. Documents are therefore sampled whole, except at the start and end of that range.

Nothing is collected to the driver. A source's shard count is proportional to its document count, so
large sources do not skew window partitions, and the only unpartitioned windows hold a few values
per source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    rtrim,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from trastienda.llm.frames import (
    WHITESPACE,
    WORD_PATTERN,
    bind_once,
    columns_except,
    text_or_empty,
)
from trastienda.scratch import checkpoint

BLOCK_WORDS = 16
DOCS_PER_SHARD = 2_000

_PLAN_COLUMNS = ("size", "source_size", "target", "taken", "first_word")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign a `weight` to each `source` round-robin, in code point order with nulls last."""
    index = (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % len(
        weight_cycle
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(weight_cycle))[index])
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
    docs_per_shard: int = DOCS_PER_SHARD,
) -> DataFrame:
    """Compute how many words to sample from each document for a mix of `budget` times the corpus.

    `weights` has one `weight` per `source`; sources without a weight are not sampled. Null is
    treated as a regular source. No document is sampled more than `max_epochs` times, and any
    shortfall from a capped source is redistributed among the others by weight.

    Adds `size` (word count), `source_size`, the source's `target`, `taken` (words sampled,
    including repeats) and `first_word`. The mix reads `taken` words starting at `first_word`,
    wrapping around at the end of the document. Texts with no words have size 0 and are not sampled.
    Duplicate rows count as separate documents, and ids may be null. The result is deterministic for
    a given `seed`, regardless of partitioning.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_hash = xxhash64(lit(seed), "doc_id", text_or_empty())
    input_columns = columns_except(docs, _PLAN_COLUMNS)
    temp_names = [f"column_{i}" for i in range(len(input_columns))]
    rows = docs.select(*input_columns, "source", size, doc_hash).toDF(
        *temp_names, "source", "size", "lot"
    )

    shard_counts = docs.groupBy("source").agg(
        ceil(count("*") / docs_per_shard).alias("shards")
    )
    rows = _null_safe_left_join(rows, checkpoint(shard_counts), "source").withColumn(
        "shard", pmod("lot", "shards")
    )
    shards = checkpoint(
        rows.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    )
    sizes = shards.groupBy("source").agg(F.sum("shard_size").alias("source_size"))
    sources = checkpoint(
        _compute_source_targets(
            _null_safe_left_join(sizes, weights, "source"), budget, max_epochs
        )
    )

    total_blocks = F.round(_over_all_rows(F.sum("target")) / block_words).cast("long")
    by_source = apportion_sainte_lague(
        sources.withColumn("house", total_blocks), [], "source", "target"
    )
    source_quotas = by_source.select(
        "source", "source_size", "target", col("seats").alias("house")
    )
    quotas = apportion_sainte_lague(
        _null_safe_left_join(shards, source_quotas, "source"),
        ["source"],
        "shard",
        "shard_size",
    )

    ring_size = greatest("shard_size", lit(1))
    first_block = pmod(
        xxhash64(lit(seed), "source", "shard"), ceil(ring_size / block_words)
    )
    num_words = least(col("seats") * block_words, col("shard_size") * max_epochs)
    shard_key = struct("source", "shard").alias("cell")
    sample_ranges = quotas.select(
        shard_key,
        "source_size",
        "target",
        ring_size.alias("ring"),
        (first_block * block_words).alias("start"),
        (first_block * block_words + num_words).alias("stop"),
    )
    allocated = _allocate_document_words(
        rows.select("*", shard_key).join(checkpoint(sample_ranges), "cell", "left")
    )
    return allocated.select(*temp_names, *_PLAN_COLUMNS).toDF(
        *docs.select(input_columns).columns, *_PLAN_COLUMNS
    )


def materialize_mix(plan: DataFrame) -> DataFrame:
    """Expand the output of `plan_mix` into one row per full copy or excerpt of each `text`.

    Excerpts preserve the whitespace between words. The plan columns are dropped.
    """
    size, start = col("size"), col("first_word")
    stop = start + col("taken") % size

    def build_excerpts(words: Column) -> Column:
        ranges = F.filter(
            array(array(lit(0), stop - size), array(start, least(stop, size))),
            lambda span: span[0] < span[1],
        )
        parts = transform(
            ranges, lambda span: F.slice(words, span[0] + 1, span[1] - span[0])
        )
        return transform(
            parts, lambda part: rtrim(concat_ws("", part), lit(WHITESPACE))
        )

    spaced_words = regexp_extract_all("text", lit(rf"{WORD_PATTERN}\s*"), 0)
    copies = array_repeat("text", expr("CAST(taken DIV size AS int)"))
    texts = when(stop == start, copies).otherwise(
        concat(copies, bind_once(spaced_words, build_excerpts))
    )
    mixed = plan.filter("taken > 0").withColumn("text", explode(texts))
    return mixed.drop(*_PLAN_COLUMNS)


def apportion_sainte_lague(
    parties: DataFrame, group_cols: list[str], party_col: str, votes_col: str
) -> DataFrame:
    """Add `seats`, each party's share of its group's `house` total. Ties go to the first party.

    Rounding shifts each of n parties by at most half a seat, so a party's allocation lies between
    its rounded shares of house - n / 2 and house + n / 2 seats. Only the seats between those
    bounds are exploded and ranked by quotient.
    """
    window = Window.partitionBy(*group_cols)
    share = coalesce(try_divide(votes_col, F.sum(votes_col).over(window)), lit(0.0))
    slack = count("*").over(window) / 2 + 1
    min_seats, max_seats = (
        floor(share * (col("house") + delta) + 0.5) for delta in (-slack, slack)
    )
    bounded = parties.withColumns(
        {"sure": greatest(min_seats, lit(0)), "most": max_seats}
    )
    candidates = bounded.withColumn(
        "open", col("house") - F.sum("sure").over(window)
    ).withColumn(
        "seat", explode_outer(expr("IF(most > sure, sequence(sure, most - 1), NULL)"))
    )
    quotient = col(votes_col) / (2 * col("seat") + 1)
    rank = row_number().over(window.orderBy(quotient.desc(), asc_nulls_last(party_col)))
    allocated = candidates.withColumn(
        "won", col("seat").isNotNull() & (rank <= col("open"))
    )
    return allocated.groupBy(*parties.columns).agg(
        (F.max("sure") + count_if("won")).alias("seats")
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` by water-filling: min(weight * common level, cap).

    Sources saturate in order of cap / weight. Each source yields a candidate level by assuming that
    exactly the preceding sources are saturated. The level rises as long as that assumption holds,
    so the maximum is the solution.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * max_epochs
    window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    preceding_cap = (
        F.sum(cap).over(window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    preceding_weight = (
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0)) - weight
    )
    level = try_divide(
        _over_all_rows(F.sum("source_size")) * budget - preceding_cap,
        _over_all_rows(F.sum(weight)) - preceding_weight,
    )
    max_level = coalesce(_over_all_rows(F.max("level")), lit(0.0))
    return sources.withColumn("level", when(weight > 0, level)).select(
        "source", "source_size", least(weight * max_level, cap).alias("target")
    )


def _allocate_document_words(df: DataFrame) -> DataFrame:
    """Count each document's words that fall in its shard's sample range, including wraparound."""
    window = Window.partitionBy("cell").orderBy("lot", "size")
    cumulative_size = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = df.withColumn("offset", cumulative_size - col("size"))

    def count_words_before(position_col: str) -> Column:
        partial_epoch = f"greatest(0, least(size, {position_col} % ring - offset))"
        return expr(f"{position_col} DIV ring * size + {partial_epoch}")

    first_word = count_words_before("start") % greatest("size", lit(1))
    return with_offsets.withColumns(
        {
            "taken": count_words_before("stop") - count_words_before("start"),
            "first_word": first_word,
        }
    )


def _over_all_rows(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy())


def _null_safe_left_join(left: DataFrame, right: DataFrame, *key: str) -> DataFrame:
    """Left join on the `key` columns using null-safe equality."""
    aliases = {name: f"_mix_{name}" for name in key}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )
