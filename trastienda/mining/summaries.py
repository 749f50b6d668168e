"""Aggregations based on bounded-size summaries that are built per task and then merged."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from trastienda.functions.times import month_of
from trastienda.plans.crosswalk import map_sku
from trastienda.scratch import staging
from trastienda.tables.declaration import MONEY, PeriodPartitioning, Field, Table
from trastienda.warehouse.store import Warehouse

# 2^14 registers give a standard error of 0.8% with at most 8 KB per sketch.
SKETCH_PRECISION = 14
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

CUSTOMER_SKETCHES = Table(
    "bocetos_clientes",
    "A HyperLogLog sketch of the customers of each store and day",
    (
        Field("fecha_venta", "date"),
        Field("id_tienda", "bigint"),
        Field("num_ventas", "bigint"),
        Field("clientes", "binary"),
    ),
    key=("fecha_venta", "id_tienda"),
    partitioning=PeriodPartitioning("fecha_venta"),
    sort_by=("fecha_venta", "id_tienda"),
)


def store_customer_sketches(warehouse: Warehouse, sales: DataFrame) -> None:
    """Upsert a customer sketch per store and day. `sales` must contain only complete days."""
    sketches = sales.groupBy("fecha_venta", "id_tienda").agg(
        count("*").alias("num_ventas"),
        hll_sketch_agg("id_cliente", SKETCH_PRECISION).alias("clientes"),
    )
    with staging(warehouse.spark) as stage:
        warehouse.upsert(CUSTOMER_SKETCHES, stage(sketches))


def estimate_distinct_customers() -> Column:
    """Return an aggregate expression that merges sketches and estimates distinct customers."""
    return hll_sketch_estimate(hll_union_agg("clientes")).alias("clientes_estimados")


def summarize_unique_customers(sketches: DataFrame) -> DataFrame:
    """Return sales counts and estimated customers by store and month, by each, and overall."""
    store_month_cube = sketches.withColumn("mes", month_of("fecha_venta")).cube(
        "id_tienda", "mes"
    )
    return store_month_cube.agg(
        F.sum("num_ventas").alias("num_ventas"), estimate_distinct_customers()
    )


def ticket_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per store and segment.

    Percentiles are computed on integer cents so that each exactly matches an amount in the data.
    """
    cents = (col("total_venta") * 100).cast("bigint")
    aggregated = sales.groupBy("id_tienda", "segmento_cliente").agg(
        count("*").alias("num_ventas"),
        percentile_approx(cents, list(PERCENTILES.values()), QUANTILE_ACCURACY).alias(
            "cents"
        ),
    )
    percentile_cols = {
        name: (col("cents")[i].cast("decimal(10,0)") / 100).cast(MONEY)
        for i, name in enumerate(PERCENTILES)
    }
    return aggregated.withColumns(percentile_cols).drop("cents")


def find_heavy_hitter_codes(
    pos_records: DataFrame,
    crosswalk: DataFrame,
    threshold: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Return POS codes whose share of non-null codes exceeds `threshold`, with a mapped flag.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    counts = pos_records.dropna(subset=["id_producto"]).groupBy("id_producto").count()
    heavy_hitters = counts.select(
        "id_producto",
        col("count").alias("filas_estimadas"),
        pos_records.agg(count("id_producto")).scalar().alias("filas_totales"),
    ).filter(
        col("filas_estimadas") * threshold.denominator
        > col("filas_totales") * threshold.numerator
    )
    mapped = map_sku(heavy_hitters, crosswalk)
    return mapped.withColumn("mapeado", col("sku_unificado").isNotNull()).drop(
        "sku_unificado"
    )
