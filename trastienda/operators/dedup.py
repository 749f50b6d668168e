"""Deduplication by key, set difference and row replication."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    zeroifnull,
)

from trastienda.functions import ColumnOrName
from trastienda.operators.joins import can_broadcast_by_count, repartition_for_fanout
from trastienda.scratch import Stage

# Maximum number of copies of a row that a task generates at once.
COPIES_PER_CHUNK = 100_000


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a 1-based row number in `rank_col`.

    Spark applies a row number filter both before and after the shuffle, so a hot key shuffles
    at most `n` rows per input partition.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key by `order`, whereas `dropDuplicates` keeps an arbitrary one."""
    return top_n_per_key(rows, key, order, 1, "_rank").drop("_rank")


def find_duplicate_keys_if_small(
    rows: DataFrame, key: Sequence[str], stage: Stage
) -> DataFrame | None:
    """Return the keys that occur more than once, or None if there are too many to broadcast.

    Only the key columns are shuffled. They must not contain nulls.
    """
    duplicate_keys = stage(
        rows.groupBy(*key).count().filter(col("count") > 1).select(*key)
    )
    return (
        duplicate_keys
        if can_broadcast_by_count(duplicate_keys, duplicate_keys.count())
        else None
    )


def settle_repeats(
    rows: DataFrame,
    repeated: DataFrame | None,
    settle: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Resolve duplicates with `settle`, which must leave rows with a unique key unchanged.

    If `repeated` holds the keys from `find_duplicate_keys_if_small`, unique rows bypass `settle`
    and its shuffle. `rows` is then read twice, so it should be staged.
    """
    if repeated is None:
        return settle(rows)
    duplicate_keys = broadcast(repeated)
    resolved = settle(rows.join(duplicate_keys, duplicate_keys.columns, "semi"))
    return resolved.union(
        rows.join(duplicate_keys, duplicate_keys.columns, "anti").select(
            resolved.columns
        )
    )


def subtract_distinct(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in `other`, using null-safe equality.

    Unlike `subtract`, this needs a single shuffle and collapses duplicates before it.
    """
    combined = rows.withColumn("_seen", lit(False)).unionByName(
        other.withColumn("_seen", lit(True))
    )
    distinct = combined.groupBy(rows.columns).agg(F.max("_seen").alias("_seen"))
    return distinct.filter(~col("_seen")).drop("_seen")


def except_all(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the multiset difference of `rows` and `other`. The columns must not contain nulls.

    Equivalent to `rows.exceptAll(other)`, but the copies of a heavily duplicated row are generated
    across many tasks.
    """
    columns = rows.columns
    row_counts = rows.groupBy(columns).agg(count("*").alias("_wanted"))
    other_counts = other.groupBy(columns).agg(count("*").alias("_found"))
    missing_count = col("_wanted") - zeroifnull("_found")
    return replicate_rows(
        row_counts.join(other_counts, columns, "left"), missing_count, "_copy"
    ).select(columns)


def replicate_rows(
    rows: DataFrame, num_copies: Column, index_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `num_copies` times, with a 1-based `index_col`. Large counts span tasks."""
    chunk_starts = sequence(lit(1), num_copies, lit(chunk))
    chunks = rows.filter(num_copies > 0).withColumn("_start", explode(chunk_starts))
    indices = sequence("_start", least(col("_start") + (chunk - 1), num_copies))
    return (
        repartition_for_fanout(chunks, *chunks.columns)
        .withColumn(index_col, explode(indices))
        .drop("_start")
    )
