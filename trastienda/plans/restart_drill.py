"""Inject failures between the writes of the sales load to verify that it recovers on restart."""

from collections.abc import Collection
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from trastienda.functions.money import money_sum
from trastienda.plans.sales_load import load_sales
from trastienda.sources.systems import POS
from trastienda.tables.declaration import Table
from trastienda.tables.star import CALENDAR, CUSTOMERS, ERRORS, SALES, WATERMARKS
from trastienda.warehouse.store import Warehouse

WRITABLE_THROUGH_ERRORS = (ERRORS,)
WRITABLE_THROUGH_SALES = (ERRORS, CUSTOMERS, CALENDAR, SALES)


class WriteNotAllowedError(RuntimeError):
    """Raised when a job writes to a table that is not writable in its warehouse."""


class RestrictedWarehouse(Warehouse):
    """A warehouse that shares another's tables but only allows writes to a subset of them."""

    def __init__(self, warehouse: Warehouse, writable: Collection[Table]):
        super().__init__(
            warehouse.spark,
            warehouse.location,
            warehouse.name,
            warehouse.period,
            warehouse.clock,
        )
        self.writable = writable

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        if table not in self.writable:
            raise WriteNotAllowedError(table.name)
        super()._write(table, df, mode)


def simulate_restarts(warehouse: Warehouse, feed_df: DataFrame) -> None:
    """Fail the load after the error write, then after the sales write, then run it in full."""
    for writable in (WRITABLE_THROUGH_ERRORS, WRITABLE_THROUGH_SALES):
        with suppress(WriteNotAllowedError):
            load_sales(RestrictedWarehouse(warehouse, writable), feed_df)
    load_sales(warehouse, feed_df)


def summarize_sales_load(warehouse: Warehouse) -> DataFrame:
    """Return one row of control totals for detecting lost or duplicated data in the sales load."""
    error_count_df = warehouse.read(ERRORS).agg(count("*"))
    watermark_df = (
        warehouse.read(WATERMARKS)
        .filter(col("fuente") == POS.name)
        .select("ultimo_timestamp")
    )
    totals_df = warehouse.read(SALES).agg(
        count("*").alias("filas_ventas"),
        zeroifnull(F.sum("cantidad")).alias("unidades"),
        money_sum("total_venta").alias("total_ventas"),
    )
    return totals_df.withColumns(
        {
            "filas_errores": error_count_df.scalar(),
            "ultimo_timestamp": watermark_df.scalar(),
        }
    )
