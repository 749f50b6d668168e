"""Sales reports by store, customer segment, geography and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    grouping,
    lag,
    sequence,
    when,
)

from trastienda.functions import ColumnOrName
from trastienda.functions.money import money_sum, safe_divide
from trastienda.functions.times import month_of
from trastienda.operators.ordering import sort_report
from trastienda.tables.declaration import MONEY_TOTAL


def sales_by_store(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return sales count, revenue and average sale value by store name, highest revenue first.

    Stores that share a name are aggregated together.
    """
    store_totals_df = (
        _aggregate_count_and_total(sales, "id_tienda")
        .join(stores, "id_tienda")
        .groupBy("nombre")
        .agg(F.sum("num_ventas").alias("num_ventas"), money_sum("total").alias("total"))
        .withColumn("ticket_promedio", safe_divide("total", "num_ventas"))
    )
    return sort_report(store_totals_df, "total", ["nombre"])


def sales_by_segment(sales: DataFrame) -> DataFrame:
    """Return sales count, revenue and average sale value by segment, highest revenue first.

    Uses the customer segment recorded on the sale.
    """
    segment_totals_df = (
        _aggregate_count_and_total(sales, "segmento_cliente")
        .withColumn("ticket_promedio", safe_divide("total", "num_ventas"))
        .withColumnRenamed("num_ventas", "num_transacciones")
    )
    return sort_report(segment_totals_df, "total", ["segmento_cliente"])


def best_days(sales: DataFrame) -> DataFrame:
    """Return daily sales count and revenue across all stores, highest revenue first."""
    return sort_report(
        _aggregate_count_and_total(sales, "fecha_venta"), "total", ["fecha_venta"]
    )


def named_sales(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich sales with store and product names, dropping sales that lack either match."""
    store_names_df = stores.selectExpr("id_tienda", "nombre AS nombre_tienda")
    product_names_df = products.selectExpr(
        "sku_unificado AS id_producto", "nombre AS nombre_producto"
    )
    enriched_df = sales.join(store_names_df, "id_tienda").join(
        product_names_df, "id_producto"
    )
    return enriched_df.select(
        "id_venta", "nombre_tienda", "nombre_producto", "cantidad", "total_venta"
    )


def geography_rollup(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up monthly sales, revenue and distinct customers by store, city, region and chain.

    `nivel` distinguishes subtotal rows from stores with a null city or region.
    """
    month = month_of("fecha_venta").alias("mes")
    customer_totals_df = _aggregate_count_and_total(
        sales, month, "id_tienda", "id_cliente"
    )
    rollup_cols = ["mes", "region", "ciudad", "id_tienda"]
    level = (
        when(grouping("id_tienda") == 0, "tienda")
        .when(grouping("ciudad") == 0, "ciudad")
        .when(grouping("region") == 0, "region")
        .otherwise("total")
    )
    return (
        customer_totals_df.join(stores, "id_tienda", "left")
        .groupingSets(
            [rollup_cols[:depth] for depth in range(1, len(rollup_cols) + 1)],
            *rollup_cols
        )
        .agg(
            level.alias("nivel"),
            F.sum("num_ventas").alias("num_ventas"),
            money_sum("total").alias("total"),
            count_distinct("id_cliente").alias("clientes_unicos"),
        )
        .select(
            "mes", "nivel", *rollup_cols[1:], "num_ventas", "total", "clientes_unicos"
        )
    )


def store_daily_trend(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return daily revenue by store, with rolling 7-day and month-to-date sums.

    Covers the full date range of `sales`, filling days without sales with zero.
    """
    daily_df = _aggregate_count_and_total(
        sales, "id_tienda", col("fecha_venta").alias("fecha")
    )
    date_spine = sales.agg(
        sequence(F.min("fecha_venta"), F.max("fecha_venta"))
    ).scalar()
    filled_df = (
        stores.select("id_tienda", date_spine.alias("days"))
        .select("id_tienda", explode("days").alias("fecha"))
        .join(daily_df, ["id_tienda", "fecha"], "left")
        .fillna(0, ["num_ventas", "total"])
    )
    store_window = Window.partitionBy("id_tienda").orderBy("fecha")
    month_to_date_window = Window.partitionBy("id_tienda", month_of("fecha")).orderBy(
        "fecha"
    )
    return filled_df.select(
        "id_tienda",
        "fecha",
        "num_ventas",
        col("total").alias("total_ventas"),
        F.sum("total")
        .over(store_window.rowsBetween(-6, 0))
        .cast(MONEY_TOTAL)
        .alias("total_7d"),
        F.sum("total").over(month_to_date_window).cast(MONEY_TOTAL).alias("total_mes"),
        lag("total", 7).over(store_window).alias("total_semana_anterior"),
    )


def _aggregate_count_and_total(
    sales: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    return sales.groupBy(*group_cols).agg(
        count("*").alias("num_ventas"), F.sum("total_venta").alias("total")
    )
