"""Warehouse setup and maintenance queries. The input data directory is never modified."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trastienda.functions import times
from trastienda.operators import merge
from trastienda.session import run_concurrently
from trastienda.sources.parquet import read_table
from trastienda.sources.systems import CRM, SOURCES
from trastienda.tables.feeds import CRM_FEED
from trastienda.tables.star import (
    CALENDAR,
    CUSTOMERS,
    ERRORS,
    INVENTORY,
    PRODUCTS,
    SALES,
    STORES,
    WATERMARKS,
)
from trastienda.warehouse import calendar, layout
from trastienda.warehouse.setup import (
    SEEDED_TABLES,
    count_catalog_rows,
    set_up_warehouse,
    create_working_copy,
)
from trastienda.warehouse.watermarks import skip_to_end


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a new warehouse twice and return the row count of every table and view."""
    warehouse = create_working_copy(spark, data_dir, named=True)
    seeds = {table: read_table(spark, data_dir, table) for table in SEEDED_TABLES}
    set_up_warehouse(spark, warehouse.name, warehouse.location, seeds)
    return count_catalog_rows(
        set_up_warehouse(spark, warehouse.name, warehouse.location, seeds)
    )


def seed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new warehouse and return the key and name of every store, product and customer."""
    warehouse = create_working_copy(spark, data_dir)
    tables = (STORES, PRODUCTS, CUSTOMERS)
    run_concurrently(
        spark,
        *(
            partial(warehouse.insert_new, t, read_table(spark, data_dir, t))
            for t in tables
        )
    )
    dimension_dfs = [
        warehouse.read(table).select(
            lit(table.name).alias("tabla"),
            col(table.key[0]).cast("string").alias("clave"),
            "nombre",
        )
        for table in tables
    ]
    return reduce(DataFrame.unionByName, dimension_dfs)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first CRM version of each missing customer and return the customer dimension."""
    warehouse = create_working_copy(spark, data_dir, CUSTOMERS)
    versions_df = read_table(spark, data_dir, CRM_FEED).dropna(subset=["id_cliente"])
    warehouse.insert_new(CUSTOMERS, versions_df, order=["seq"])
    return warehouse.read(CUSTOMERS).drop("ultima_actualizacion")


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every CRM version to the customer schema, with the initial watermark as load time."""
    return merge.apply_defaults(
        read_table(spark, data_dir, CRM_FEED), CUSTOMERS, CRM.first_mark
    )


def watermark_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's watermark and row count after one extraction from its feed."""
    warehouse = create_working_copy(spark, data_dir, WATERMARKS)
    feeds = {source: read_table(spark, data_dir, source.feed) for source in SOURCES}
    run_concurrently(
        spark, *(partial(skip_to_end, warehouse, *feed) for feed in feeds.items())
    )
    return warehouse.read(WATERMARKS).drop("ultima_actualizacion")


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clustered copies of the three large tables and return their monthly control totals."""
    warehouse = create_working_copy(spark, data_dir)
    measures = {SALES: col("total_venta"), INVENTORY: col("stock"), ERRORS: lit(0)}
    layout.write_clustered(
        warehouse, {t: read_table(spark, data_dir, t) for t in measures}
    )
    totals = [
        layout.compute_monthly_control_totals(warehouse, *item)
        for item in measures.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial calendar dimension, then extend it to every year with sales."""
    warehouse = create_working_copy(spark, data_dir)
    calendar.add_years(warehouse)
    calendar.cover_sales(warehouse, read_table(spark, data_dir, SALES))
    return warehouse.read(CALENDAR)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date from the first sale to the last."""
    return calendar.build_date_spine(read_table(spark, data_dir, SALES), "fecha_venta")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's year, month, day, quarter, week, weekday and weekend flag."""
    sales_df = read_table(spark, data_dir, SALES).select("id_venta", "fecha_venta")
    return sales_df.withColumns(times.calendar_parts("fecha_venta"))


def calendar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's weekday and month names."""
    sales_df = read_table(spark, data_dir, SALES).select("id_venta", "fecha_venta")
    return sales_df.withColumns(times.calendar_names("fecha_venta"))
