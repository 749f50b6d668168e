"""Query entry points that fit and apply each model on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from trastienda.learning import anomalies, customers, demand, recommendations, sessions
from trastienda.sources.parquet import read_table, read_tables
from trastienda.tables.feeds import WEB_FEED
from trastienda.tables.star import CUSTOMERS, PRODUCTS, SALES, STORES


def predict_customer_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the CRM segment of every buyer, including unclassified ones, from their behaviour."""
    return customers.predict_segments(
        *read_tables(spark, folder, SALES, CUSTOMERS, PRODUCTS)
    )


def cluster_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Group buyers into five clusters by recency, frequency and spend."""
    return customers.cluster_customers(read_table(spark, folder, SALES))


def forecast_store_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's forecast and actual units over a two-week holdout period."""
    return demand.forecast_store_demand(read_table(spark, folder, SALES))


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price elasticity of demand per subcategory."""
    return demand.price_elasticity(*read_tables(spark, folder, SALES, PRODUCTS))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five new products per customer and flag those bought in the holdout period."""
    return recommendations.recommend_and_evaluate(read_table(spark, folder, SALES))


def predict_session_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each web session's purchase probability as of the start of the session."""
    return sessions.predict_purchases(read_table(spark, folder, WEB_FEED))


def suspicious_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales whose price or quantity was probably mistyped, ranked by anomaly score."""
    return anomalies.detect_suspicious_sales(
        *read_tables(spark, folder, SALES, PRODUCTS, STORES)
    )
