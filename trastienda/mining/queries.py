"""Entry points that run the data mining jobs against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from trastienda.mining import identities, products, summaries
from trastienda.sources.parquet import read_table, read_tables
from trastienda.tables.feeds import CRM_FEED, INVENTORY_FEED, POS_FEED
from trastienda.tables.star import CROSSWALK, CUSTOMERS, PRODUCTS, SALES
from trastienda.warehouse.setup import create_working_copy


def sku_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group linked product codes across all systems to expose conflicting SKUs."""
    return identities.sku_identity_groups(
        *read_tables(spark, folder, CROSSWALK, INVENTORY_FEED)
    )


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each account to a master ID based on shared emails."""
    return identities.customer_identity_groups(
        *read_tables(spark, folder, CUSTOMERS, CRM_FEED)
    )


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return sets of two to four products that are frequently bought together."""
    return products.frequent_product_sets(read_table(spark, folder, SALES))


def near_duplicate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return SKU pairs with near-duplicate names as merge candidates."""
    return products.near_duplicate_products(read_table(spark, folder, PRODUCTS))


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per store and month, with totals, from stored daily sketches."""
    warehouse = create_working_copy(spark, folder)
    summaries.store_customer_sketches(warehouse, read_table(spark, folder, SALES))
    return summaries.summarize_unique_customers(
        warehouse.read(summaries.CUSTOMER_SKETCHES)
    )


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale amounts per store and segment."""
    return summaries.ticket_quantiles(read_table(spark, folder, SALES))


def approx_heavy_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heavy-hitter product codes in the POS feed and whether each is mapped."""
    return summaries.find_heavy_hitter_codes(
        *read_tables(spark, folder, POS_FEED, CROSSWALK)
    )
