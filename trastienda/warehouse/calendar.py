"""The calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, greatest, least, lit, sequence

from trastienda.functions.times import calendar_names, calendar_parts, date_literal
from trastienda.operators.merge import apply_defaults
from trastienda.tables.star import CALENDAR
from trastienda.warehouse.store import Warehouse

# The year covered by the calendar of a new warehouse.
FIRST_YEAR = 2025


def build_date_spine(df: DataFrame, column: str) -> DataFrame:
    """Return one row per day (`fecha`) from the minimum to the maximum of a date column."""
    date_range_df = df.agg(sequence(F.min(column), F.max(column)).alias("days"))
    return date_range_df.select(explode("days").alias("fecha"))


def build_calendar(
    spark: SparkSession, first_year: int = FIRST_YEAR, last_year: int = FIRST_YEAR
) -> DataFrame:
    """Return one row per day of the given years, with its calendar attributes."""
    start_date = date(first_year, 1, 1)
    offsets_df = spark.range(
        (date(last_year, 12, 31) - start_date).days + 1, numPartitions=1
    )
    dates_df = offsets_df.select(
        date_add(date_literal(start_date), col("id").cast("int")).alias("fecha")
    )
    calendar_df = dates_df.withColumns(
        calendar_parts("fecha") | calendar_names("fecha")
    )
    return apply_defaults(calendar_df, CALENDAR)


def add_years(
    warehouse: Warehouse, first_year: int = FIRST_YEAR, last_year: int = FIRST_YEAR
) -> None:
    """Insert the missing dates of the given years, preserving existing rows and their holidays."""
    warehouse.insert_new(
        CALENDAR, build_calendar(warehouse.spark, first_year, last_year)
    )


def cover_sales(warehouse: Warehouse, sales: DataFrame) -> None:
    """Extend the calendar by whole, contiguous years to cover every sale date."""
    year = F.year("fecha_venta")
    first_year, last_year = sales.agg(
        least(F.min(year), lit(FIRST_YEAR)), greatest(F.max(year), lit(FIRST_YEAR))
    ).first()
    add_years(warehouse, first_year, last_year)
