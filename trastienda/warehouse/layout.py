"""Clustering and compaction of the large tables for efficient lookups.

Parquet has no indexes, so reads rely on data skipping. Partition pruning skips other periods,
sorting skips row groups by date, store and product, and Bloom filters do the same by customer or
hash. A sale's creation time falls on its sale date, so lookups by creation time can prune by date.
"""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from trastienda.functions.money import money_sum
from trastienda.functions.times import month_of
from trastienda.session import run_concurrently
from trastienda.tables.declaration import Table
from trastienda.tables.star import ERRORS, INVENTORY, SALES
from trastienda.warehouse.store import Warehouse

LARGE_TABLES = (SALES, INVENTORY, ERRORS)


def write_clustered(warehouse: Warehouse, tables: Mapping[Table, DataFrame]) -> None:
    """Overwrite each table with the given rows, clustered by its declared sort order."""
    write = partial(warehouse.replace, clustered=True)
    run_concurrently(
        warehouse.spark, *(partial(write, table, df) for table, df in tables.items())
    )


def recluster(warehouse: Warehouse, tables: Iterable[Table] = LARGE_TABLES) -> None:
    """Compact the small files left by batch and streaming writes into sorted files."""
    write_clustered(
        warehouse, {t: warehouse.read(t) for t in tables if warehouse.has(t)}
    )


def compute_monthly_control_totals(
    warehouse: Warehouse, table: Table, amount: Column
) -> DataFrame:
    """Return the row count, id range and sum of `amount` per month, for reconciling a rewrite."""
    month = month_of(table.partitioning.column).alias("mes")
    return (
        warehouse.read(table)
        .groupBy(lit(table.name).alias("tabla"), month)
        .agg(
            count("*").alias("filas"),
            F.min(table.key[0]).alias("id_min"),
            F.max(table.key[0]).alias("id_max"),
            money_sum(amount).alias("suma"),
        )
    )
