"""Store demand forecasting and price elasticity estimation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    dayofweek,
    explode,
    greatest,
    lit,
    log,
    percentile,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    when,
    zeroifnull,
)

from trastienda.functions.money import safe_divide
from trastienda.reports.products import catalog
from trastienda.scratch import checkpoint
from trastienda.warehouse.calendar import build_date_spine

HORIZON_DAYS = 14
# The full history is used, with exponential decay. These are the half-lives for the chain's weekly
# seasonality and for each store's share.
WEEKDAY_HALF_LIFE_DAYS = 365
SHARE_HALF_LIFE_DAYS = 60

_EPSILON = 1e-9


def forecast_store_demand(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast each store's units for the last `horizon` complete days from earlier sales.

    The forecast is the chain-wide median for the weekday times the store's share, both weighted
    towards recent days. The median keeps holiday peaks from inflating later weeks, and pooling
    stores reduces variance for the small ones.
    Each row also has the actual units and, as a baseline, the store's unweighted daily average.
    """
    daily_units = checkpoint(
        sales.groupBy("id_tienda", col("fecha_venta").alias("fecha")).agg(
            F.sum("cantidad").alias("units")
        )
    )
    first_day, last_day = (
        daily_units.agg(agg_fn("fecha")).scalar() for agg_fn in (F.min, F.max)
    )
    forecast_start = date_sub(last_day, horizon)
    history = daily_units.withColumn("age", datediff(forecast_start, "fecha")).filter(
        col("age") > 0
    )
    weighted_units = F.sum(
        _decay_weight(col("age"), SHARE_HALF_LIFE_DAYS).cast("decimal") * col("units")
    )
    day_weight = _decay_weight(
        datediff(forecast_start, "fecha"), WEEKDAY_HALF_LIFE_DAYS
    )

    weekday_medians = (
        build_date_spine(daily_units, "fecha")
        .filter(col("fecha") < forecast_start)
        .withColumn("weight", day_weight)
        .join(
            history.groupBy("fecha").agg(F.sum("units").alias("units")), "fecha", "left"
        )
        .groupBy(dayofweek("fecha").alias("weekday"))
        .agg(percentile(zeroifnull("units"), 0.5, col("weight")).alias("chain_units"))
    )
    store_stats = (
        history.groupBy("id_tienda")
        .agg(F.sum("units").alias("units"), zeroifnull(weighted_units).alias("recent"))
        .select(
            "id_tienda",
            safe_divide("units", datediff(forecast_start, first_day)).alias(
                "unidades_base"
            ),
            safe_divide("recent", history.agg(weighted_units).scalar()).alias("share"),
            sequence(forecast_start, date_sub(last_day, 1)).alias("days"),
        )
    )
    forecast = coalesce(col("chain_units") * col("share"), "unidades_base")
    return (
        store_stats.withColumn("fecha", explode("days"))
        .join(weekday_medians, dayofweek("fecha") == col("weekday"), "left")
        .join(daily_units, ["id_tienda", "fecha"], "left")
        .select(
            "id_tienda",
            "fecha",
            zeroifnull("units").alias("unidades_reales"),
            "unidades_base",
            greatest(forecast, lit(0.0)).alias("unidades_previstas"),
        )
    )


def price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log quantity on log(price / list price) per subcategory.

    All estimates are null if the relative price is constant; `r2` is also null if quantity is.
    """
    quantity, price, list_price = map(
        col, ("cantidad", "precio_unitario", "precio_sugerido")
    )
    # Integer cents are exact as doubles, so equal ratios produce identical results.
    relative_price = safe_divide(price * 100, list_price * 100)
    x, y = log(relative_price), log(quantity)
    price_varies = F.min(relative_price) < F.max(relative_price)
    quantity_varies = F.min(quantity) < F.max(quantity)
    return (
        sales.filter((quantity > 0) & (price > 0))
        .join(catalog(products).filter(list_price > 0), "id_producto")
        .groupBy("categoria", "subcategoria")
        .agg(
            count("*").alias("num_ventas"),
            when(price_varies, _snap_to_zero(regr_slope(y, x))).alias("elasticidad"),
            when(price_varies, _snap_to_zero(regr_intercept(y, x))).alias("intercepto"),
            when(price_varies & quantity_varies, _snap_to_zero(regr_r2(y, x))).alias(
                "r2"
            ),
        )
    )


def _decay_weight(age: Column, half_life: int) -> Column:
    """Return the decay weight in integer millionths (at least 1), so sums are order-independent."""
    return greatest(ceil(1e6 * F.pow(0.5, age / half_life)), lit(1))


def _snap_to_zero(estimate: Column) -> Column:
    """Replace estimates within floating-point error of zero with exactly zero."""
    return when(F.abs(estimate) <= _EPSILON, 0.0).otherwise(estimate)
