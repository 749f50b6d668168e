"""Recover sales skipped by the regular load: late arrivals and quarantined records that now pass.

Both jobs are insert-only, because a stored sale is more up to date than a recovered record.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from trastienda.functions.money import safe_divide
from trastienda.operators.dedup import first_per_key
from trastienda.operators.ordering import add_running_totals
from trastienda.operators.routing import filter_valid, is_pending
from trastienda.plans.sales_load import (
    add_missing_parents,
    check_sales_against_warehouse,
)
from trastienda.plans.sales_transform import (
    conform_sales,
    first_arrivals,
    first_arrivals_after,
)
from trastienda.scratch import checkpoint, staging
from trastienda.sources.json_files import with_json_fields
from trastienda.sources.systems import POS
from trastienda.tables.feeds import POS_RECORD
from trastienda.tables.star import CUSTOMERS, ERRORS, SALES
from trastienda.warehouse.store import Warehouse
from trastienda.warehouse.watermarks import read_watermark

DEFAULT_LOOKBACK = timedelta(hours=72)


def recover_late_sales(
    warehouse: Warehouse, feed: DataFrame, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Insert missing sales from the `lookback` window before the watermark, without advancing it.

    Returns the inserted fact rows, each with its source batch (`lote`).
    """
    watermark = read_watermark(warehouse, POS)
    if watermark is None:
        raise ValueError("No sales have been loaded yet, so none can be late")
    checked = check_sales_against_warehouse(
        warehouse, feed.filter(col("created_at") <= watermark.isoformat(" "))
    )
    candidates = first_arrivals_after(checked, watermark - lookback)
    return _insert_missing_sales(warehouse, candidates, keep="lote")


def profile_late_arrivals(
    checked: DataFrame, watermarks: DataFrame, sales: DataFrame
) -> DataFrame:
    """Aggregate the sales that only arrive late by the days of lookback needed to recover them.

    `checked` is the output of `check_sales`, and `watermarks` that of `compute_delivery_watermarks`
    for the same feed. Sales that are already stored are excluded. `cuota_acumulada` is the
    cumulative share of missed sales that each lookback recovers.
    """
    days_late = expr("(watermark - momento) div INTERVAL 1 DAY + 1")
    lookback_days = when(is_pending(col("momento"), col("watermark")), 0).otherwise(
        days_late
    )
    records = (
        filter_valid(checked).join(watermarks, "lote").withColumn("dias", lookback_days)
    )
    missed_sales = (
        first_per_key(records, ["id_venta"], ["dias", "seq"])
        .filter(col("dias") > 0)
        .join(sales.select("id_venta", lit(True).alias("stored")), "id_venta", "left")
        .filter(col("stored").isNull())
        .groupBy("dias")
        .agg(count("*").alias("ventas"), F.sum("total_venta").alias("importe"))
    )
    cumulative = add_running_totals(missed_sales, ["dias"], {"so_far": "ventas"})
    return cumulative.select(
        *missed_sales.columns,
        safe_divide("so_far", "so_far_total").alias("cuota_acumulada")
    )


def reprocess_quarantine(warehouse: Warehouse) -> DataFrame:
    """Revalidate unprocessed POS errors, load those that now pass and flag them as processed.

    Returns each retried error with its `resultado`: `cargada`, `existente` or `invalida`. Sales
    are written before the flags, so a retry after a failure finds them stored and only sets flags.
    """
    is_unprocessed = (col("fuente") == POS.name) & ~coalesce("procesado", lit(False))
    records = with_json_fields(
        warehouse.read(ERRORS).filter(is_unprocessed), "registro_json", POS_RECORD
    )
    checked = checkpoint(check_sales_against_warehouse(warehouse, records))
    inserted = _insert_missing_sales(
        warehouse, first_arrivals(checked, ["id_error"]), keep="id_error"
    )
    warehouse.update(ERRORS, filter_valid(checked).withColumn("procesado", lit(True)))

    is_valid = col("error").isNull()
    loaded = inserted.select("id_error", lit("cargada").alias("resultado"))
    fallback_outcome = when(is_valid, "existente").otherwise("invalida")
    return checked.join(loaded, "id_error", "left").select(
        "id_error",
        "id_venta",
        coalesce("resultado", fallback_outcome).alias("resultado"),
        when(is_valid, col("sku_unificado")).alias("sku_unificado"),
        when(is_valid, col("total_venta")).alias("total_venta"),
        is_valid.alias("procesado"),
    )


def _insert_missing_sales(
    warehouse: Warehouse, valid: DataFrame, keep: str
) -> DataFrame:
    """Insert and return fact rows for the valid records whose sale is not yet stored."""
    with staging(warehouse.spark) as stage:
        sales = stage(conform_sales(valid, warehouse.read(CUSTOMERS), [keep]))
        stored = warehouse.stored_versions(SALES, sales)
        missing = checkpoint(sales.join(stored, "id_venta", "anti"))
    add_missing_parents(warehouse, missing)
    warehouse.append(SALES, missing)
    return missing
