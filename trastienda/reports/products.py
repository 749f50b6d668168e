"""Product reports: revenue by product, category and brand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, desc, lag, lit, when

from trastienda.functions import ColumnOrName
from trastienda.functions.money import WIDE_DECIMAL_TYPE, money_sum, safe_divide
from trastienda.functions.times import month_of
from trastienda.operators.dedup import top_n_per_key
from trastienda.operators.ordering import sort_report, add_running_totals

# ABC thresholds, as exclusive upper bounds on the cumulative revenue share of higher-ranked SKUs.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def catalog(products: DataFrame) -> DataFrame:
    """Rename the product dimension's key to match the fact table's join key."""
    return products.withColumnRenamed("sku_unificado", "id_producto")


def product_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate units and revenue by product name and category, combining SKUs that share both."""
    return (
        _aggregate_units_and_revenue(sales, "id_producto")
        .join(catalog(products), "id_producto")
        .groupBy("nombre", "categoria")
        .agg(
            F.sum("unidades_vendidas").alias("unidades_vendidas"),
            money_sum("ingresos").alias("ingresos"),
        )
    )


def top_products(sales: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` rows of `product_revenue` with the highest revenue."""
    revenue_df = product_revenue(sales, products)
    return sort_report(revenue_df, "ingresos", ["nombre", "categoria"]).limit(top_n)


def top_products_per_store(
    sales: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` SKUs with the highest revenue in each store."""
    sku_df = _aggregate_units_and_revenue(sales, "id_tienda", "id_producto")
    top_df = top_n_per_key(
        sku_df, ["id_tienda"], [desc("ingresos"), "id_producto"], top_n, "puesto"
    )
    return top_df.join(catalog(products), "id_producto", "left").select(
        "id_tienda", "puesto", "id_producto", "nombre", "unidades_vendidas", "ingresos"
    )


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank SKUs with positive revenue and classify them as A, B or C by cumulative share."""
    revenue_df = _aggregate_units_and_revenue(sales, "id_producto").filter(
        col("ingresos") > 0
    )
    ranked_df = add_running_totals(
        revenue_df.select("id_producto", "ingresos"),
        [desc("ingresos"), "id_producto"],
        {"puesto": lit(1), "acumulado": "ingresos"},
    )
    total_revenue = col("acumulado_total")
    preceding_revenue_x100 = (col("acumulado") - col("ingresos")) * 100
    abc_class = (
        when(preceding_revenue_x100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue_x100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "id_producto",
        "ingresos",
        "puesto",
        safe_divide("acumulado", total_revenue).alias("cuota_acumulada"),
        abc_class.alias("clase"),
    )


def category_monthly_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly revenue, revenue share and month-over-month growth by category and channel."""
    month = month_of("fecha_venta").alias("mes")
    monthly_df = (
        _aggregate_units_and_revenue(sales, month, "id_producto", "canal_venta")
        .join(catalog(products), "id_producto", "left")
        .groupBy("mes", "categoria", "canal_venta")
        .agg(money_sum("ingresos").alias("ingresos"))
    )
    category_window = Window.partitionBy("categoria", "canal_venta").orderBy("mes")
    is_consecutive_month = lag("mes").over(category_window) == add_months("mes", -1)
    prev_revenue = when(is_consecutive_month, lag("ingresos").over(category_window))
    return monthly_df.select(
        "*",
        safe_divide(
            "ingresos", F.sum("ingresos").over(Window.partitionBy("mes"))
        ).alias("cuota"),
        prev_revenue.alias("ingresos_mes_anterior"),
        safe_divide(col("ingresos") - prev_revenue, prev_revenue).alias("crecimiento"),
    )


def discount_by_brand(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute the effective discount off list price by brand and store type.

    Each sale is compared with its own list price, so the join must precede the aggregation.
    """
    list_price = col("precio_sugerido")
    return (
        sales.join(catalog(products).filter(list_price > 0), "id_producto")
        .join(stores, "id_tienda")
        .groupBy("marca", "tipo")
        .agg(
            count("*").alias("num_ventas"),
            count_if(col("precio_unitario") < list_price).alias("ventas_con_descuento"),
            money_sum(col("cantidad") * list_price, WIDE_DECIMAL_TYPE).alias(
                "valor_lista"
            ),
            money_sum("total_venta").alias("ingresos"),
        )
        .withColumn(
            "descuento",
            safe_divide(col("valor_lista") - col("ingresos"), "valor_lista"),
        )
    )


def _aggregate_units_and_revenue(
    sales: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    return sales.groupBy(*group_cols).agg(
        F.sum("cantidad").alias("unidades_vendidas"),
        F.sum("total_venta").alias("ingresos"),
    )
