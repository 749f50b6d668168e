"""Entry points that run the views and reports against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from trastienda.reports import customers, inventory, products, sales, web
from trastienda.sources.parquet import read_table, read_tables
from trastienda.tables.feeds import WEB_FEED
from trastienda.tables.star import (
    CROSSWALK,
    CUSTOMERS,
    INVENTORY,
    PRODUCTS,
    SALES,
    STORES,
)
from trastienda.warehouse.views import DAILY_SUMMARY, SALES_DETAIL, View


def sales_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return `v_ventas_detalle`: sales with date, store, customer and product."""
    return _register_view(spark, folder, SALES_DETAIL)


def daily_store_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units, revenue and customers per day and store. Also `v_ventas_resumen_diario`."""
    return _register_view(spark, folder, DAILY_SUMMARY)


def sales_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales count, revenue and average sale value by store name."""
    return sales.sales_by_store(*read_tables(spark, folder, SALES, STORES))


def sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales count, revenue and average sale value by customer segment."""
    return sales.sales_by_segment(read_table(spark, folder, SALES))


def best_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales totals across all stores, sorted by revenue descending."""
    return sales.best_days(read_table(spark, folder, SALES))


def named_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales enriched with store and product names, dropping unmatched sales."""
    return sales.named_sales(*read_tables(spark, folder, SALES, STORES, PRODUCTS))


def sales_geography_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales by store, with city, region and chain-wide subtotals."""
    return sales.geography_rollup(*read_tables(spark, folder, SALES, STORES))


def store_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily revenue by store, with rolling 7-day and month-to-date sums."""
    return sales.store_daily_trend(*read_tables(spark, folder, SALES, STORES))


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return units and revenue by product name and category."""
    return products.product_revenue(*read_tables(spark, folder, SALES, PRODUCTS))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return products.top_products(*read_tables(spark, folder, SALES, PRODUCTS))


def top_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten SKUs by revenue in each store."""
    return products.top_products_per_store(*read_tables(spark, folder, SALES, PRODUCTS))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank SKUs by revenue and classify them as A, B or C."""
    return products.abc_classes(read_table(spark, folder, SALES))


def category_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue, share and growth by category and channel."""
    return products.category_monthly_growth(
        *read_tables(spark, folder, SALES, PRODUCTS)
    )


def discount_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective discount off list price by brand and store type."""
    return products.discount_by_brand(
        *read_tables(spark, folder, SALES, PRODUCTS, STORES)
    )


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores and CRM segment."""
    return customers.customer_rfm(*read_tables(spark, folder, SALES, CUSTOMERS))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly customer retention by first-purchase cohort."""
    return customers.cohort_retention(read_table(spark, folder, SALES))


def customer_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Build one profile per customer from the customer dimension, sales and web logs."""
    return customers.customer_overview(
        *read_tables(spark, folder, CUSTOMERS, SALES, WEB_FEED)
    )


def low_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return inventory snapshots below 1.5 times their minimum stock, most critical first."""
    return inventory.low_stock(*read_tables(spark, folder, INVENTORY, PRODUCTS))


def inventory_days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many days each product's stock will last."""
    return inventory.days_of_cover(*read_tables(spark, folder, INVENTORY, SALES))


def replenishment_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order quantity per store and product needed to avoid low stock for two weeks."""
    return inventory.replenishment_orders(*read_tables(spark, folder, INVENTORY, SALES))


def stockout_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the out-of-stock periods for each product and location."""
    return inventory.stockout_episodes(read_table(spark, folder, INVENTORY))


def stock_movement_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile store stock changes with recorded sales to detect shrinkage and deliveries."""
    return inventory.stock_movements(*read_tables(spark, folder, INVENTORY, SALES))


def inventory_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily stock units and their value at list price by location."""
    return inventory.inventory_valuation(
        *read_tables(spark, folder, INVENTORY, PRODUCTS)
    )


def correlate_web_pos(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile web purchase events with the corresponding sales records."""
    return web.correlate_purchases(*read_tables(spark, folder, WEB_FEED, SALES))


def explode_purchase_items(spark: SparkSession, folder: str) -> DataFrame:
    """Explode web purchases into one row per item, with its unified SKU."""
    return web.purchased_items(*read_tables(spark, folder, WEB_FEED, CROSSWALK))


def web_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions at each funnel step (page view, cart, purchase) by day and device."""
    return web.conversion_funnel(read_table(spark, folder, WEB_FEED))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Return abandoned cart items and their value at list price."""
    return web.abandoned_carts(
        *read_tables(spark, folder, WEB_FEED, CROSSWALK, PRODUCTS)
    )


def referrer_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute web orders and revenue to the last external referrer in the preceding 7 days."""
    return web.referrer_attribution(read_table(spark, folder, WEB_FEED))


def _register_view(spark: SparkSession, folder: str, view: View) -> DataFrame:
    df = view.over(*read_tables(spark, folder, *view.tables))
    df.createOrReplaceTempView(view.name)
    return df
