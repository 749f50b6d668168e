"""Partitioning of table rows on write, and partition pruning on read."""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from trastienda.functions import sql_string_literal
from trastienda.functions.times import day_of, month_of
from trastienda.tables.declaration import (
    HashPartitioning,
    PeriodPartitioning,
    ValuePartitioning,
    SinglePartitioning,
    Table,
)

# Maps each period to its partition column name and a function that truncates to the period start.
PERIODS = {"month": ("periodo_mes", month_of), "day": ("periodo_dia", day_of)}

_MIN_ROWS_PER_FILE = 100_000
_HASH_COLUMN = "cubeta"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class PartitionColumn(NamedTuple):
    """A partition column and the expression that derives it from the `sources` columns."""

    name: str
    type: str
    value: Column
    sources: tuple[str, ...]

    def values_in(self, df: DataFrame) -> list:
        """Collect the distinct partition values, which the calendar or table layout keeps few."""
        return [value for [value] in df.select(self.value).distinct().collect()]

    def among(self, values: Collection[object]) -> Column:
        return among(self.name, self.type, values)

    def folder(self, value: object) -> str:
        return f"{self.name}={_NULL_PARTITION_VALUE if value is None else value}"


def get_partition_columns(
    table: Table, period: str, num_buckets: int
) -> list[PartitionColumn]:
    """Return a table's partition columns, outermost first.

    Daily partitioning uses the date column itself where there is one, so that a filter on it
    prunes partitions in any query or view.
    """

    def to_partition_column(spec: object) -> PartitionColumn:
        match spec:
            case PeriodPartitioning(column) if (
                period != "day" or table.field(column).type != "date"
            ):
                name, truncate = PERIODS[period]
                return PartitionColumn(name, "date", truncate(column), (column,))
            case PeriodPartitioning(column) | ValuePartitioning(column):
                return PartitionColumn(
                    column, table.field(column).type, col(column), (column,)
                )
            case HashPartitioning(column, block_size):
                cast_sql = f"CAST({column} AS {table.field(column).type})"
                key_sql = (
                    f"xxhash64({cast_sql})"
                    if block_size == 1
                    else f"{cast_sql} DIV {block_size}"
                )
                bucket = expr(f"CAST(pmod({key_sql}, {num_buckets}) AS int)")
                return PartitionColumn(_HASH_COLUMN, "int", bucket, (column,))
            case SinglePartitioning():
                return PartitionColumn(_HASH_COLUMN, "int", lit(0), ())

    return [
        to_partition_column(spec)
        for spec in (table.partitioning, table.subpartitioning)
        if spec
    ]


def period_start(day: date, period: str) -> date:
    return day if period == "day" else day.replace(day=1)


def repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance rows so that each output file spans few days. Spark splits skewed days."""
    match table.partitioning:
        case PeriodPartitioning(column):
            return (
                df.withColumn("_day", day_of(column))
                .hint("rebalance", "_day")
                .drop("_day")
            )
        case HashPartitioning():
            return df.hint("rebalance", _HASH_COLUMN)
    return df.hint("rebalance")


def can_write_without_shuffle(df: DataFrame, partition_cols: Collection[str]) -> bool:
    """Return whether writing without a shuffle would produce few small files."""
    task = spark_partition_id().alias("task")
    partition = struct(*partition_cols).alias("folder")
    files_df = df.select(task, *partition_cols).groupBy("task", *partition_cols).count()
    base_files = count_distinct("task") + count_distinct("folder")
    max_files = base_files + F.sum("count") / _MIN_ROWS_PER_FILE
    return bool(
        files_df.select("task", partition, "count")
        .agg(count("*") <= max_files)
        .first()[0]
    )


def collect_distinct_dates(df: DataFrame, time_col: str) -> list[date]:
    """Collect a column's distinct non-null dates, sorted. The calendar bounds the result size."""
    return sorted(
        day for [day] in df.select(day_of(time_col)).distinct().collect() if day
    )


def among(column: str, data_type: str, values: Collection[object]) -> Column:
    """Build an IN predicate on a column cast to `data_type`. None in `values` matches nulls."""
    in_list = ", ".join(
        f"CAST({sql_string_literal(str(v))} AS {data_type})"
        for v in values
        if v is not None
    )
    predicates = [f"CAST({column} AS {data_type}) IN ({in_list})"] if in_list else []
    predicates += [f"{column} IS NULL"] if None in values else []
    return expr(" OR ".join(predicates) or "false")
