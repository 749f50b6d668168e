"""Inventory reports: low stock, replenishment, stockouts, shrinkage and valuation.

A product has one snapshot per location and day, so window partitions are bounded by the calendar.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    regexp_extract_all,
    sequence,
    when,
    zeroifnull,
)

from trastienda.functions.money import WIDE_DECIMAL_TYPE, safe_divide
from trastienda.functions.retail import LOW_STOCK_FACTOR, is_low_stock
from trastienda.operators.dedup import first_per_key
from trastienda.operators.ordering import sort_report

_SERIES_KEY = ("sku_unificado", "ubicacion")
_STORE_LOCATION_PATTERN = r"^TIENDA_([0-9]{1,18})\z"
_SALES_LOOKBACK_DAYS = 28


def low_stock(
    snapshots: DataFrame,
    products: DataFrame,
    factor: Decimal = LOW_STOCK_FACTOR,
    day: date | None = None,
) -> DataFrame:
    """Return the snapshots with stock below `factor` times their minimum, lowest margin first.

    If `day` is given, only that day's snapshots are included.
    """
    if day:
        snapshots = snapshots.filter(col("fecha_snapshot") == day)
    margin = col("stock").cast("bigint") - col("stock_minimo")
    low_stock_rows = (
        snapshots.filter(is_low_stock(factor))
        .join(products, "sku_unificado")
        .select("nombre", "ubicacion", "stock", "stock_minimo", margin.alias("margen"))
    )
    # The margin has low cardinality, so tiebreaker columns are needed to avoid skew in the sort.
    return sort_report(
        low_stock_rows, "margen", ["nombre", "ubicacion"], descending=False
    )


def days_of_cover(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute how many days each product's latest stock lasts at its trailing 28-day sales rate."""
    stock = (
        first_per_key(snapshots, _SERIES_KEY, [desc("fecha_snapshot")])
        .groupBy("sku_unificado")
        .agg(
            count("*").alias("ubicaciones"),
            count_if(is_low_stock()).alias("ubicaciones_bajas"),
            F.sum("stock").alias("stock_total"),
        )
    )
    units_sold = (
        _filter_recent_sales(snapshots, sales)
        .groupBy("sku_unificado")
        .agg(F.sum("cantidad").alias("unidades_28d"))
    )
    units = col("unidades_28d")
    cover_days = when(
        units > 0, safe_divide(col("stock_total") * _SALES_LOOKBACK_DAYS, units)
    )
    joined = stock.join(units_sold, "sku_unificado", "left").fillna(0, ["unidades_28d"])
    return joined.withColumn("dias_cobertura", cover_days)


def replenishment_orders(
    snapshots: DataFrame, sales: DataFrame, days: int = 14
) -> DataFrame:
    """Compute order quantities per store and product to cover `days` of demand plus safety stock.

    Demand is based on the store's trailing 28-day sales rate, and stock on its latest snapshot.
    """
    units_sold = (
        _filter_recent_sales(snapshots, sales)
        .groupBy("sku_unificado", "id_tienda")
        .agg(F.sum("cantidad").alias("unidades_28d"))
    )
    demand = ceil(greatest("unidades_28d", lit(0)) * days / _SALES_LOOKBACK_DAYS)
    safety_stock = ceil(zeroifnull("stock_minimo") * lit(LOW_STOCK_FACTOR)).cast(
        "bigint"
    )
    return (
        first_per_key(
            _filter_store_snapshots(snapshots), _SERIES_KEY, [desc("fecha_snapshot")]
        )
        .join(units_sold, ["sku_unificado", "id_tienda"], "left")
        .fillna(0, ["unidades_28d"])
        .select(*_SERIES_KEY, "fecha_snapshot", "stock", "stock_minimo", "unidades_28d")
        .withColumn("pedido", demand + safety_stock - col("stock"))
        .filter(col("pedido") > 0)
    )


def stockout_episodes(snapshots: DataFrame) -> DataFrame:
    """Return each run of consecutive out-of-stock snapshots, with its restock date."""
    day = col("fecha_snapshot")
    in_stock = col("stock") > 0
    with_episode_ids = snapshots.withColumns(
        {
            "episode": count_if(in_stock).over(_snapshot_window()),
            "next_day": lead(day).over(_snapshot_window()),
        }
    )
    return (
        with_episode_ids.filter(~in_stock)
        .groupBy(*_SERIES_KEY, "episode")
        .agg(
            F.min(day).alias("inicio"),
            F.max(day).alias("fin"),
            count("*").alias("num_snapshots"),
            max_by("next_day", day).alias("fecha_reposicion"),
        )
        .withColumn("dias", datediff("fin", "inicio") + 1)
        .drop("episode")
    )


def stock_movements(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the stock change between consecutive store snapshots that sales do not explain.

    A negative `diferencia` is shrinkage and a positive one is a restock. Units sold between two
    snapshots are derived from a running total, which avoids a range join on dates.
    """
    date_range = [
        snapshots.agg(agg_fn("fecha_snapshot")).scalar() for agg_fn in (F.min, F.max)
    ]
    daily_sales = (
        sales.filter(col("fecha_venta").between(*date_range))
        .withColumnsRenamed(
            {"id_producto": "sku_unificado", "fecha_venta": "fecha_snapshot"}
        )
        .groupBy("id_tienda", "sku_unificado", "fecha_snapshot")
        .agg(F.sum("cantidad").alias("sold"))
    )
    store_window = Window.partitionBy("id_tienda", "sku_unificado").orderBy(
        "fecha_snapshot"
    )
    series_window = Window.partitionBy("id_tienda", *_SERIES_KEY).orderBy(
        "fecha_snapshot"
    )
    movements = (
        _filter_store_snapshots(snapshots)
        .unionByName(daily_sales, allowMissingColumns=True)
        .withColumn("sold_so_far", zeroifnull(F.sum("sold").over(store_window)))
        .filter(col("ubicacion").isNotNull())
        .select(
            *_SERIES_KEY,
            "fecha_snapshot",
            lag("fecha_snapshot").over(series_window).alias("fecha_anterior"),
            lag("stock").over(series_window).alias("stock_anterior"),
            "stock",
            (col("sold_so_far") - lag("sold_so_far").over(series_window)).alias(
                "unidades_vendidas"
            ),
        )
    )
    discrepancy = col("unidades_vendidas") + col("stock") - col("stock_anterior")
    return movements.dropna(subset=["fecha_anterior"]).withColumn(
        "diferencia", discrepancy
    )


def inventory_valuation(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily units and value at list price per location, forward-filling missing snapshots.

    Each snapshot contributes its delta from the previous one. Deltas are summed per location and
    day and then accumulated, which avoids generating product rows for days without a snapshot.
    """
    previous_stock = lag("stock").over(_snapshot_window())
    price = col("precio_sugerido")
    is_first = col("is_first")
    change = col("change")
    daily_deltas = (
        snapshots.select(
            "*",
            previous_stock.isNull().alias("is_first"),
            (col("stock").cast("bigint") - zeroifnull(previous_stock)).alias("change"),
        )
        .join(products, "sku_unificado", "left")
        .groupBy("ubicacion", "fecha_snapshot")
        .agg(
            count("*").alias("counted"),
            count_if(is_first).alias("num_skus"),
            count_if(is_first & price.isNull()).alias("skus_sin_precio"),
            F.sum(change).alias("unidades"),
            F.sum(change * price).alias("valor"),
        )
    )
    location_window = Window.partitionBy("ubicacion").orderBy("fecha_snapshot")
    cumulative_columns = ("num_skus", "skus_sin_precio", "unidades", "valor")
    last_day = snapshots.agg(F.max("fecha_snapshot")).scalar()
    daily_totals = (
        daily_deltas.withColumns(
            {
                name: zeroifnull(F.sum(name).over(location_window))
                for name in cumulative_columns
            }
        )
        .withColumn("until", lead("fecha_snapshot").over(location_window) - 1)
        .withColumn("until", coalesce("until", last_day))
        .withColumn("fecha", explode(sequence("fecha_snapshot", "until")))
    )
    counted_today = when(
        col("fecha") == col("fecha_snapshot"), col("counted")
    ).otherwise(0)
    return daily_totals.select(
        "ubicacion",
        "fecha",
        "num_skus",
        (col("num_skus") - counted_today).alias("skus_arrastrados"),
        "skus_sin_precio",
        "unidades",
        col("valor").cast(WIDE_DECIMAL_TYPE),
    )


def _filter_store_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots taken in stores rather than depots, adding `id_tienda`."""
    store_id = get(
        regexp_extract_all("ubicacion", lit(_STORE_LOCATION_PATTERN)), 0
    ).cast("bigint")
    return snapshots.withColumn("id_tienda", store_id).dropna(subset=["id_tienda"])


def _filter_recent_sales(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Return sales in the 28 days up to the latest snapshot, with the SKU as `sku_unificado`."""
    last_day = F.max("fecha_snapshot")
    date_range = [
        snapshots.agg(day).scalar()
        for day in (last_day - (_SALES_LOOKBACK_DAYS - 1), last_day)
    ]
    recent = sales.filter(col("fecha_venta").between(*date_range))
    return recent.withColumnRenamed("id_producto", "sku_unificado")


def _snapshot_window() -> WindowSpec:
    return Window.partitionBy(*_SERIES_KEY).orderBy("fecha_snapshot")
