"""As-of (point-in-time) joins and forward fill.

To handle skew, no window partition holds all of a key's input rows. Rows are first aggregated to
one per key and time, which limits a date series to one row per calendar day. Timestamp series are
also bucketed by hour, and only each hour's last non-null value is carried forward to later hours.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, max_by, when
from pyspark.sql.types import DateType

from trastienda.functions.times import floor_timestamp
from trastienda.operators.joins import lookup_join
from trastienda.scratch import Stage, checkpoint


def as_of_join(
    df: DataFrame, history: DataFrame, key: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add `value_col` from the key's latest `history` row at or before each row's `time_col`.

    Both sides must use the same key and time column names. Ties on time resolve to the smallest
    value. Rows with a null key or time, or with no prior history, get null.
    """
    join_keys = [*key, time_col]
    timeline = (
        history.select(*join_keys, value_col)
        .unionByName(
            df.select(*join_keys, lit(True).alias("_asked")), allowMissingColumns=True
        )
        .dropna(subset=join_keys)
        .groupBy(join_keys)
        .agg(F.min(value_col).alias("_own"), F.max("_asked").alias("_asked"))
    )
    as_of_values = forward_fill(timeline, key, time_col, "_own", value_col).filter(
        "_asked"
    )
    return lookup_join(df, as_of_values.select(*join_keys, value_col), join_keys)


def forward_fill(
    series: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    output_col: str,
    strict: bool = False,
    keep: Stage = checkpoint,
) -> DataFrame:
    """Forward-fill `value_col` per key into `output_col`, excluding the current row if `strict`.

    `series` must be unique by key and time, and neither may be null. A timestamp series is read
    twice, so it is materialized with `keep`.
    """
    if isinstance(series.schema[time_col].dataType, DateType):
        return series.withColumn(
            output_col, _last_non_null(value_col, key, time_col, strict)
        )

    bucket_keys = [*key, "_hour"]
    bucketed = keep(series.withColumn("_hour", floor_timestamp(time_col, 60)))
    opening_values = (
        bucketed.groupBy(bucket_keys)
        .agg(
            max_by(value_col, when(col(value_col).isNotNull(), col(time_col))).alias(
                "_closing"
            )
        )
        .select(
            *bucket_keys,
            _last_non_null("_closing", key, "_hour", strict=True).alias("_opening")
        )
        .filter(col("_opening").isNotNull())
    )
    return (
        bucketed.join(opening_values, bucket_keys, "left")
        .withColumn(
            output_col,
            coalesce(
                _last_non_null(value_col, bucket_keys, time_col, strict), "_opening"
            ),
        )
        .drop("_hour", "_opening")
    )


def _last_non_null(
    value_col: str, key: Sequence[str], time_col: str, strict: bool
) -> Column:
    frame_end = -1 if strict else Window.currentRow
    window_spec = (
        Window.partitionBy(*key)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return last(value_col, ignorenulls=True).over(window_spec)
