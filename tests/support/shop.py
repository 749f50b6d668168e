"""Sample retail data: three stores, four products, three customers and one afternoon of sales."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tests.support.frames import make_df
from trastienda.session import run_concurrently
from trastienda.tables.declaration import Table
from trastienda.tables.feeds import POS_FEED
from trastienda.tables.star import CROSSWALK, CUSTOMERS, PRODUCTS, STORES
from trastienda.warehouse.store import Warehouse
from trastienda.warehouse.watermarks import seed_marks

# Unified SKU, name, category, POS code and inventory code.
CATALOG = [
    ("PROD_001", "Camiseta", "Ropa", "POS_SKU_789", "INV_1"),
    ("PROD_002", "Zapatillas", "Calzado", "POS_SKU_456", "INV_2"),
    ("PROD_003", "Calcetines", "Accesorios", "POS_SKU_123", "INV_3"),
    ("PROD_004", "Gorra", "Accesorios", "POS_SKU_999", "INV_4"),
]


def make_dimensions(spark: SparkSession) -> dict[Table, DataFrame]:
    pos_codes = [("pos", code, sku) for sku, _, _, code, _ in CATALOG]
    inventory_codes = [("inventario", code, sku) for sku, _, _, _, code in CATALOG]
    table_data = {
        STORES: (
            "id_tienda bigint, nombre string",
            (3, "Centro"),
            (5, "Plaza"),
            (8, "Outlet"),
        ),
        PRODUCTS: ("sku_unificado string, nombre string, categoria string", *CATALOG),
        CUSTOMERS: (
            "id_cliente bigint, segmento string",
            *{2341: "premium", 1523: "regular", 4567: "vip"}.items(),
        ),
        CROSSWALK: (
            "sistema string, id_sistema string, sku_unificado string",
            *pos_codes,
            *inventory_codes,
        ),
    }
    return {
        table: make_df(spark, *schema_and_rows)
        for table, schema_and_rows in table_data.items()
    }


def seed_warehouse(warehouse: Warehouse) -> None:
    writes = [
        partial(warehouse.append, *table_and_df)
        for table_and_df in make_dimensions(warehouse.spark).items()
    ]
    run_concurrently(warehouse.spark, partial(seed_marks, warehouse), *writes)


def make_sale(
    sale_id: int | None,
    timestamp: str | None = "2025-01-15 11:30:00",
    store: int | None = 5,
    customer: int | None = 2341,
    code: str | None = "POS_SKU_789",
    quantity: int | None = 2,
    price: str | None = "25.50",
    delivery: int = 1,
) -> tuple:
    return (
        delivery,
        sale_id,
        timestamp,
        store,
        customer,
        code,
        quantity,
        price and Decimal(price),
    )


def make_pos_feed(spark: SparkSession, *sales: tuple) -> DataFrame:
    """Build a POS feed DataFrame, assigning sequence numbers in argument order."""
    return make_df(spark, POS_FEED, *((seq, *row) for seq, row in enumerate(sales, 1)))


MORNING_SALES = [
    make_sale(1001),
    make_sale(1002, "2025-01-15 12:15:00", 3, None, "POS_SKU_456", 1, "89.99"),
    make_sale(1003, "2025-01-15 13:45:00", 5, 1523, "POS_SKU_123", 3, "15.00"),
]
INVALID_BATCH = [
    *MORNING_SALES,
    make_sale(1001),
    make_sale(1004, "2025-01-15 14:20:00", 8, 4567, "POS_SKU_999", -1, "45.00"),
]
VALID_BATCH = [
    *MORNING_SALES,
    make_sale(1004, "2025-01-15 14:20:00", 8, 4567, "POS_SKU_999", 1, "45.00"),
    make_sale(1005, "2025-01-15 15:10:00", 3, 2341, "POS_SKU_789", 1, "25.50"),
    make_sale(1006, "2025-01-15 16:00:00", 5, None, "POS_SKU_456", 2, "89.99"),
    make_sale(1007, "2025-01-15 17:30:00", 8, 1523, "POS_SKU_123", 5, "15.00"),
]
