"""Filter a feed by watermark, and split validated rows into valid and rejected sets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from trastienda.functions.times import timestamp_literal


def is_pending(timestamp: Column, watermark: Column) -> Column:
    """Check whether a row still needs loading: it is after the watermark, or none is set.

    Rows with a null timestamp are also pending, so they are rejected rather than silently skipped.
    """
    return (timestamp > watermark) | timestamp.isNull() | watermark.isNull()


def extract_after_watermark(
    feed: DataFrame, timestamp: Column, watermark: datetime | None
) -> DataFrame:
    """Return the feed rows that are pending as of `watermark`."""
    return feed.filter(is_pending(timestamp, timestamp_literal(watermark)))


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows whose `error` is null, without that column."""
    return validated.filter(col("error").isNull()).drop("error")


def rejected(validated: DataFrame, raw_columns: Sequence[str]) -> DataFrame:
    """Return the rows that failed validation, with their raw columns and `error`."""
    return validated.filter(col("error").isNotNull()).select(*raw_columns, "error")
