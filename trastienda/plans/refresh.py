"""Scheduled job that loads all four sources into the warehouse."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from trastienda.functions.money import money_sum
from trastienda.plans.customers import refresh_customers
from trastienda.plans.inventory_load import load_inventory
from trastienda.plans.sales_load import load_sales
from trastienda.plans.web_load import WEB_EVENTS, load_web_events
from trastienda.session import run_concurrently
from trastienda.sources.systems import CRM, POS, STOCK, WEB, Source
from trastienda.tables.star import CUSTOMERS, INVENTORY, SALES
from trastienda.warehouse.store import Warehouse


def refresh_all(warehouse: Warehouse, feeds: Mapping[Source, DataFrame]) -> DataFrame:
    """Load every source from its own watermark, and return the `control_totals`.

    Sales load after customers because they look up customer segments; the other loads run
    concurrently. After a failure, a rerun finds no new data in the completed sources and finishes
    the rest.
    """

    def load_customers_then_sales() -> None:
        refresh_customers(warehouse, feeds[CRM])
        load_sales(warehouse, feeds[POS])

    run_concurrently(
        warehouse.spark,
        load_customers_then_sales,
        lambda: load_inventory(warehouse, feeds[STOCK]),
        lambda: load_web_events(warehouse, feeds[WEB]),
    )
    return control_totals(warehouse)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts and sums for the four loaded tables, by segment, location or event type."""
    measures = [
        (SALES, "segmento_cliente", col("total_venta")),
        (CUSTOMERS, "segmento", lit(0)),
        (INVENTORY, "ubicacion", col("stock")),
        (WEB_EVENTS, "event_type", col("total_amount")),
    ]
    totals = [
        warehouse.read(table)
        .groupBy(lit(table.name).alias("tabla"), col(group_column).alias("grupo"))
        .agg(count("*").alias("filas"), money_sum(amount).alias("suma"))
        for table, group_column, amount in measures
    ]
    return reduce(DataFrame.unionByName, totals)
