"""Publish the sales change feed and incrementally refresh the materialized daily summary."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from trastienda.plans.sales_load import (
    LoadReport,
    add_missing_parents,
    load_after_watermark,
)
from trastienda.plans.sales_transform import UPDATABLE_COLUMNS
from trastienda.scratch import checkpoint, staging
from trastienda.sources.systems import POS
from trastienda.tables.declaration import (
    MONEY,
    MONEY_TOTAL,
    PeriodPartitioning,
    ValuePartitioning,
    Field,
    Table,
)
from trastienda.tables.star import SALES
from trastienda.warehouse.partitions import collect_distinct_dates
from trastienda.warehouse.store import Warehouse
from trastienda.warehouse.views import DAILY_SUMMARY
from trastienda.warehouse.watermarks import read_watermark

CHANGE_FEED = Table(
    "cambios_ventas",
    "For each published batch, its sales before and after the upsert",
    (
        Field("id_carga", "bigint", comment="The batch"),
        Field("id_venta", "bigint"),
        Field("operacion", "string", comment="insert, update or unchanged"),
        Field("fecha_venta", "date"),
        Field("id_tienda", "bigint"),
        Field("precio_unitario", MONEY),
        Field("cantidad_antes", "int"),
        Field("cantidad", "int"),
        Field("total_antes", MONEY),
        Field("total_venta", MONEY),
        Field("segmento_antes", "string"),
        Field("segmento_cliente", "string"),
    ),
    key=("id_carga", "id_venta"),
    partitioning=ValuePartitioning("id_carga"),
)

DAILY_SUMMARY_TABLE = Table(
    "resumen_diario",
    "The daily summary view, stored",
    (
        Field("fecha_venta", "date"),
        Field("id_tienda", "bigint"),
        Field("num_transacciones", "bigint"),
        Field("unidades_vendidas", "bigint"),
        Field("total_ventas", MONEY_TOTAL),
        Field("ticket_promedio", "double"),
        Field("clientes_unicos", "bigint"),
    ),
    key=("fecha_venta", "id_tienda"),
    partitioning=PeriodPartitioning("fecha_venta"),
    sort_by=("fecha_venta", "id_tienda"),
)


def load_and_publish(
    warehouse: Warehouse,
    feed_df: DataFrame,
    batch_id: int,
    watermark: datetime | None = None,
) -> LoadReport:
    """Load sales like `load_sales`, publish the changes and refresh the daily summary if it exists.

    `batch_id` identifies the run, e.g. a scheduler's run number. A retry must use the same ID.
    """

    def upsert(target: Warehouse, sales_df: DataFrame) -> None:
        changes_df = upsert_and_publish(target, sales_df, batch_id)
        if target.has(DAILY_SUMMARY_TABLE):
            refresh_daily_summary(target, changes_df)

    return load_after_watermark(
        warehouse, feed_df, watermark or read_watermark(warehouse, POS), upsert
    )


def upsert_and_publish(
    warehouse: Warehouse, sales_df: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert staged fact rows and return the batch's change feed rows.

    The change feed is written before the fact table, and only once per batch and sale. A retry
    with the same `batch_id` therefore preserves the original before values, even if the upsert
    was already applied.
    """
    change_columns = {
        "id_carga": lit(batch_id),
        "cantidad_antes": col("antes.cantidad"),
        "total_antes": col("antes.total_venta"),
        "segmento_antes": col("antes.segmento_cliente"),
    }
    with warehouse.compare(SALES, sales_df, UPDATABLE_COLUMNS) as changes_df:
        unpublished_df = changes_df.join(
            read_published_changes(warehouse, batch_id), "id_venta", "anti"
        )
        warehouse.append(CHANGE_FEED, unpublished_df.withColumns(change_columns))
        add_missing_parents(warehouse, sales_df)
        warehouse.apply(SALES, changes_df)
    return read_published_changes(warehouse, batch_id)


def read_published_changes(warehouse: Warehouse, batch_id: int) -> DataFrame:
    return warehouse.read(CHANGE_FEED).filter(col("id_carga") == batch_id)


def rebuild_daily_summary(warehouse: Warehouse) -> None:
    """Rebuild the materialized daily summary from the full fact table."""
    warehouse.replace(DAILY_SUMMARY_TABLE, DAILY_SUMMARY.over(warehouse.read(SALES)))


def refresh_daily_summary(warehouse: Warehouse, changes_df: DataFrame) -> DataFrame:
    """Refresh the daily summary for the dates and stores affected by the changed fact rows.

    Distinct customer counts are not additive, so the affected groups are recomputed from their
    sales. Returns the refreshed rows.
    """
    group_keys = DAILY_SUMMARY_TABLE.match_key
    with staging(warehouse.spark) as stage:
        affected_keys_df = stage(changes_df.select(group_keys).distinct())
        sales_df = warehouse.read_days(
            SALES, collect_distinct_dates(affected_keys_df, "fecha_venta")
        )
        refreshed_df = checkpoint(
            DAILY_SUMMARY.over(sales_df.join(affected_keys_df, group_keys, "semi"))
        )
    warehouse.upsert(DAILY_SUMMARY_TABLE, refreshed_df)
    return refreshed_df
