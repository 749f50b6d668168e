"""Warehouse setup. Every step is idempotent, so a failed run can be completed by rerunning it."""

import uuid
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from trastienda.files import get_size_bytes
from trastienda.functions import sql_string_literal
from trastienda.scratch import new_scratch_path
from trastienda.session import run_concurrently
from trastienda.sources.parquet import read_table
from trastienda.tables.declaration import Table
from trastienda.tables.star import (
    CROSSWALK,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    STAR_SCHEMA,
    STORES,
    WATERMARKS,
)
from trastienda.warehouse.calendar import add_years
from trastienda.warehouse.store import (
    DEFAULT_HASH_BUCKETS,
    DEFAULT_PARTITION_PERIOD,
    Warehouse,
)
from trastienda.warehouse.views import VIEWS
from trastienda.warehouse.watermarks import seed_marks

# Tables that must be seeded before any sales can be loaded.
SEEDED_TABLES = (STORES, PRODUCTS, CUSTOMERS, CROSSWALK)

_DAILY_PARTITION_MIN_BYTES = 1 << 30


def set_up_warehouse(
    spark: SparkSession,
    name: str | None,
    location: str,
    seeds: Mapping[Table, DataFrame],
    period: str = DEFAULT_PARTITION_PERIOD,
    num_buckets: int = DEFAULT_HASH_BUCKETS,
) -> Warehouse:
    """Create the star schema with its calendar and initial watermarks.

    `seeds` maps tables to their seed rows; existing rows take precedence. If `name` is given, the
    tables and views are registered in a database of that name.
    """
    warehouse = Warehouse(spark, location, name, period, hash_folders=num_buckets)
    run_concurrently(
        spark,
        partial(add_years, warehouse),
        partial(seed_marks, warehouse),
        *(
            partial(warehouse.insert_new, table, seed_df)
            for table, seed_df in seeds.items()
        ),
    )
    if name:
        register_catalog_objects(warehouse)
    return warehouse


def register_catalog_objects(warehouse: Warehouse) -> None:
    """Register a named warehouse's missing tables in the catalog and create or replace its views."""
    if warehouse.name is None:
        raise ValueError("Only a warehouse with a name can be registered")
    spark = warehouse.spark
    location = sql_string_literal(warehouse.location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{warehouse.name}` LOCATION {location}")
    run_concurrently(
        spark, *(partial(_register_table, warehouse, table) for table in STAR_SCHEMA)
    )
    for view in VIEWS:
        spark.sql(view.create_statement(warehouse.name))


def count_catalog_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each registered table and view, read through the catalog."""
    object_types = {table.name: "table" for table in STAR_SCHEMA} | {
        view.name: "view" for view in VIEWS
    }
    count_dfs = [
        warehouse.spark.table(f"`{warehouse.name}`.{name}").agg(
            lit(name).alias("objeto"),
            lit(object_type).alias("tipo"),
            count("*").alias("filas"),
        )
        for name, object_type in object_types.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def create_working_copy(
    spark: SparkSession, data_dir: str, *tables: Table, named: bool = False
) -> Warehouse:
    """Create a warehouse in the shared scratch directory with copies of `tables` from `data_dir`.

    Jobs can run against it without modifying the original. If `WATERMARKS` is requested but missing
    from `data_dir`, the copy starts from each source's initial watermark. A `named` copy gets a
    unique database name under which it can be registered. If `data_dir` is a warehouse, the copy
    inherits its layout; otherwise it is partitioned by month when there are too few sales to fill
    one file per day.
    """
    has_few_sales = (
        get_size_bytes(spark, f"{data_dir}/{SALES.name}.parquet")
        < _DAILY_PARTITION_MIN_BYTES
    )
    original = Warehouse(
        spark, data_dir, period="month" if has_few_sales else DEFAULT_PARTITION_PERIOD
    )
    name = f"copia_{uuid.uuid4().hex}" if named else None
    location = new_scratch_path(spark, "warehouse")
    copy = Warehouse(
        spark, location, name, original.period, hash_folders=original.hash_folders
    )

    def copy_table(table: Table) -> None:
        if table is WATERMARKS and not original.has(table):
            seed_marks(copy)
        else:
            copy.copy_in(table, read_table(spark, data_dir, table))

    run_concurrently(spark, *(partial(copy_table, table) for table in tables))
    return copy


def _register_table(warehouse: Warehouse, table: Table) -> None:
    if not warehouse.has(table):
        warehouse.append(table, warehouse.read(table))
    columns = {
        field.name: field.type
        + (f" COMMENT {sql_string_literal(field.comment)}" if field.comment else "")
        for field in table.fields
    }
    partitioned_by = ""
    for partition in warehouse.partitions(table):
        columns.setdefault(partition.name, partition.type)
        partitioned_by = f"PARTITIONED BY ({partition.name})"
    warehouse.spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{warehouse.name}`.{table.name}"
        f" ({', '.join(f'{name} {definition}' for name, definition in columns.items())})"
        f" USING parquet {partitioned_by}"
        f" COMMENT {sql_string_literal(table.comment)} LOCATION {sql_string_literal(warehouse.path(table))}"
    )
    warehouse.refresh_catalog(table)
