"""Run data quality checks and audits on the feeds and tables in a data directory."""

from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.money import line_total
from trastienda.functions.times import day_of
from trastienda.quality import constraints, integrity
from trastienda.quality.constraints import find_orphan_keys, row_id
from trastienda.sources.parquet import read_table, read_tables
from trastienda.tables.declaration import Table
from trastienda.tables.feeds import (
    CRM_FEED,
    INVENTORY_FEED,
    POS_FEED,
    STOCK_ENTRY,
    WEB_FEED,
)
from trastienda.tables.star import (
    CALENDAR,
    CROSSWALK,
    CUSTOMERS,
    ERRORS,
    INVENTORY,
    INVENTORY_CODE_SYSTEM,
    PRODUCTS,
    SALES,
    STAR_SCHEMA,
    STORES,
    POS_CODE_SYSTEM,
)
from trastienda.warehouse.calendar import build_calendar
from trastienda.warehouse.store import Warehouse

# Violations in the stock entries of an inventory response are reported under the feed's name.
_STOCK_ENTRIES_TABLE = replace(STOCK_ENTRY, name=INVENTORY_FEED.name)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels, sources, store types and segments outside their allowed values."""
    tables = (SALES, STORES, CUSTOMERS, CRM_FEED)
    return _union_all(
        constraints.check_domains(read_table(spark, data_dir, t), t) for t in tables
    )


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strings and POS line totals that do not fit their warehouse columns."""
    inputs = {
        t: read_table(spark, data_dir, t)
        for t in (CRM_FEED, CUSTOMERS, STORES, PRODUCTS)
    }
    pos_with_total = replace(
        POS_FEED, fields=(*POS_FEED.fields, SALES.field("total_venta"))
    )
    inputs[pos_with_total] = read_table(spark, data_dir, POS_FEED).withColumn(
        "total_venta", line_total()
    )
    return _union_all(
        constraints.check_type_bounds(
            rows, table, [row_id(table).cast("string").alias("id_fila")]
        )
        for table, rows in inputs.items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned values of the warehouse's six foreign keys."""
    return _union_all(
        find_orphan_keys(
            _read_stored_table(spark, data_dir, table),
            fk,
            _read_stored_table(spark, data_dir, fk.parent),
        )
        for table in STAR_SCHEMA
        for fk in table.foreign_keys
    )


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each declared value, key and foreign key constraint."""
    tables = (
        STORES,
        PRODUCTS,
        CUSTOMERS,
        CALENDAR,
        CROSSWALK,
        SALES,
        INVENTORY,
        ERRORS,
    )
    return integrity.build_integrity_report(
        {table: _read_stored_table(spark, data_dir, table) for table in tables}
    )


def _read_stored_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from `data_dir`. A missing calendar falls back to the default calendar."""
    if table is CALENDAR and not Warehouse(spark, data_dir).has(CALENDAR):
        return build_calendar(spark)
    return read_table(spark, data_dir, table)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
