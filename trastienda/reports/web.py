"""Web shop reports: purchases, conversion funnel, abandoned carts and referrer attribution.

Events can be heavily skewed toward one session, such as a crawler's. Sessions are therefore
summarized with aggregations, which combine map-side before the shuffle, never window functions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from trastienda.functions.money import WIDE_DECIMAL_TYPE, money_sum
from trastienda.functions.retail import is_http_url, referrer_host
from trastienda.functions.times import day_of, interval_literal
from trastienda.operators.as_of import as_of_join
from trastienda.operators.dedup import first_per_key
from trastienda.operators.joins import lookup_join
from trastienda.plans.crosswalk import map_sku
from trastienda.tables.feeds import ADD_TO_CART, PAGE_VIEW, PURCHASE

ATTRIBUTION_WINDOW = timedelta(hours=168)


def correlate_purchases(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Left join purchase events to sales on order ID and flag whether the amounts match."""
    purchases_df = events.filter(_is_event_type(PURCHASE))
    return purchases_df.join(sales, col("order_id") == col("id_venta"), "left").select(
        "ts",
        "session_id",
        "user_id",
        "order_id",
        "total_amount",
        col("id_venta").isNotNull().alias("encontrada"),
        "id_tienda",
        "total_venta",
        (col("total_amount") == col("total_venta")).alias("importe_coincide"),
    )


def purchased_items(events: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Explode purchase events into one row per item, adding the unified SKU where one exists."""
    exploded_df = events.filter(_is_event_type(PURCHASE)).select(
        "order_id", posexplode("items")
    )
    items_df = exploded_df.select(
        "order_id", (col("pos") + 1).alias("posicion"), "col.*"
    )
    return map_sku(items_df, crosswalk, code="product_id")


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count sessions at each ordered funnel step (page view, cart, purchase) by day and device."""
    valid_events_df = events.dropna(subset=["session_id", "ts"])
    sessions_df = valid_events_df.groupBy("session_id").agg(
        day_of(F.min("ts")).alias("fecha"),
        F.min("device").alias("device"),
        F.min(_event_time(PAGE_VIEW)).alias("first_view"),
        F.max(_event_time(ADD_TO_CART)).alias("last_cart"),
        F.max(_event_time(PURCHASE)).alias("last_purchase"),
    )
    # A session completes the funnel if it has a cart event between its first view and last purchase.
    bounds_df = sessions_df.select("session_id", "first_view", "last_purchase").dropna()
    completed_df = (
        lookup_join(
            valid_events_df.filter(_is_event_type(ADD_TO_CART)),
            bounds_df,
            ["session_id"],
            "inner",
        )
        .filter(col("ts").between(col("first_view"), col("last_purchase")))
        .select("session_id", lit(True).alias("completed"))
        .distinct()
    )
    return (
        sessions_df.join(completed_df, "session_id", "left")
        .groupBy("fecha", "device")
        .agg(
            count("*").alias("sesiones"),
            count("first_view").alias("con_vista"),
            count_if(col("last_cart") >= col("first_view")).alias("con_carro"),
            count("completed").alias("con_compra"),
            count("last_purchase").alias("compradoras"),
        )
    )


def abandoned_carts(
    events: DataFrame, crosswalk: DataFrame, products: DataFrame
) -> DataFrame:
    """Return cart items with no subsequent purchase in their session, valued at list price."""
    valid_events_df = events.dropna(subset=["session_id", "ts"])
    sessions_df = valid_events_df.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.max(_event_time(PURCHASE)).alias("last_purchase"),
    )
    cart_items_df = (
        valid_events_df.filter(
            _is_event_type(ADD_TO_CART) & col("product_id").isNotNull()
        )
        .distinct()
        .groupBy("session_id", "product_id")
        .agg(
            F.max("ts").alias("ultima_adicion"),
            zeroifnull(F.sum("quantity")).alias("unidades"),
        )
    )
    is_purchased = coalesce(col("last_purchase") >= col("ultima_adicion"), lit(False))
    abandoned_df = lookup_join(cart_items_df, sessions_df, ["session_id"]).filter(
        ~is_purchased
    )
    mapped_df = map_sku(abandoned_df, crosswalk, code="product_id")
    return mapped_df.join(products, "sku_unificado", "left").select(
        "session_id",
        "product_id",
        "user_id",
        "ultima_adicion",
        "unidades",
        "sku_unificado",
        (col("unidades") * col("precio_sugerido"))
        .cast(WIDE_DECIMAL_TYPE)
        .alias("valor"),
    )


def referrer_attribution(
    events: DataFrame, lookback: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute orders and revenue to the last external referrer within `lookback` (last touch).

    An as-of join finds the latest touch for each order's session and user. This avoids a
    many-to-many join, so a skewed session costs O(events + orders), not O(events * orders).
    """
    dedup_order = [
        asc_nulls_last(name) for name in ("ts", "session_id", "user_id", "total_amount")
    ]
    purchases_df = events.filter(_is_event_type(PURCHASE)).dropna(
        subset=["order_id", "ts"]
    )
    orders_df = first_per_key(purchases_df, ["order_id"], dedup_order).select(
        "order_id", "ts", "total_amount", _explode_visitor_keys()
    )
    touches_df = (
        events.filter(_is_event_type(PAGE_VIEW) & is_http_url("referrer"))
        .withColumn("touch", struct("ts", referrer_host("referrer").alias("host")))
        .select("ts", "touch", _explode_visitor_keys())
    )
    age = col("ts") - col("touch.ts")
    last_touch = F.min(
        when(age <= interval_literal(lookback), struct(age.alias("age"), "touch.host"))
    )
    attributed_df = (
        as_of_join(orders_df, touches_df, ["visitor"], "ts", "touch")
        .groupBy("order_id", "total_amount")
        .agg(coalesce(last_touch["host"], lit("direct")).alias("origen"))
    )
    return attributed_df.groupBy("origen").agg(
        count("*").alias("pedidos"), money_sum("total_amount").alias("ingresos")
    )


def _is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def _event_time(event_type: str) -> Column:
    return when(_is_event_type(event_type), col("ts"))


def _explode_visitor_keys() -> Column:
    """Explode an event into one row per session or user key, or one null key if it has neither."""
    session_key = concat(lit("session "), "session_id")
    user_key = concat(lit("user "), col("user_id").cast("string"))
    return explode_outer(array_compact(array(session_key, user_key))).alias("visitor")
