"""Skew-resistant joins, and helpers for broadcasting and repartitioning."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    octet_length,
    zeroifnull,
)

from trastienda.functions.times import interval_literal, floor_timestamp

# Maximum broadcast size, as a number of 8-byte values.
MAX_BROADCAST_VALUES = 2_000_000

_FIXED_WIDTH_TYPES = {"int", "bigint", "double", "date", "timestamp_ntz"}
_MINUTES_PER_DAY = 24 * 60


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a table with one row per `key`, such as an aggregate. Null keys never match.

    Adaptive query execution (AQE) splits a skewed key only if the join has its own shuffles. A
    plain join shares them with an upstream or downstream aggregate or window on the same key,
    leaving the skewed key in one task. Null-safe equality forces a different partitioning.
    """
    aliases = {name: f"_lookup_{name}" for name in key}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    aliased_lookup = lookup_df.dropna(subset=list(key)).withColumnsRenamed(aliases)
    return df.join(aliased_lookup, join_condition, how).drop(*aliases.values())


def join_within_minutes(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    minutes: int,
) -> DataFrame:
    """Join rows on `key` where their `time_cols` (left, right) are at most `minutes` apart.

    The join key includes a time bucket, so rows of a hot key are only compared with nearby rows.
    """
    if minutes <= 0 or _MINUTES_PER_DAY % (2 * minutes):
        raise ValueError("Twice the tolerance must divide a day")
    left_time, right_time = map(col, time_cols)
    tolerance = interval_literal(timedelta(minutes=minutes))
    bounds = (right_time - tolerance, right_time + tolerance)
    time_buckets = array(*(floor_timestamp(bound, 2 * minutes) for bound in bounds))
    return (
        left.withColumn("_slot", floor_timestamp(left_time, 2 * minutes))
        .join(right.withColumn("_slot", explode(time_buckets)), [key, "_slot"])
        .filter(left_time.between(*bounds))
        .drop("_slot")
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if `max_rows` rows are sure to fit; otherwise let Spark decide."""
    return broadcast(df) if can_broadcast_by_count(df, max_rows) else df


def can_broadcast_by_count(df: DataFrame, row_count: int) -> bool:
    column_types = [dtype for _, dtype in df.dtypes]
    return (
        _FIXED_WIDTH_TYPES.issuperset(column_types)
        and row_count * len(column_types) <= MAX_BROADCAST_VALUES
    )


def can_broadcast_text(df: DataFrame) -> bool:
    """Check whether string rows fit in a broadcast by byte size, as row count is not enough."""
    row_bytes = sum(8 + zeroifnull(octet_length(name)) for name in df.columns)
    return df.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= 8 * MAX_BROADCAST_VALUES


def repartition_for_fanout(df: DataFrame, *key: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    AQE sizes tasks by their input, so it would otherwise coalesce these rows into a few tasks.
    """
    return df.repartition(get_shuffle_partitions(df), *key)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
