"""Transform raw POS records into fact rows. This module performs no writes."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from trastienda.functions.money import line_total
from trastienda.functions.records import (
    ValidationRule,
    first_failure_reason,
    unmapped_product_reason,
)
from trastienda.functions.retail import content_hash, sale_segment
from trastienda.functions.times import day_of, timestamp_literal
from trastienda.operators.dedup import first_per_key, settle_repeats
from trastienda.operators.joins import lookup_join
from trastienda.operators.routing import filter_valid, is_pending
from trastienda.plans.crosswalk import map_sku
from trastienda.sources.systems import POS
from trastienda.tables.declaration import MONEY

# A sale that is resent in a later batch updates only these columns.
UPDATABLE_COLUMNS = ("cantidad", "total_venta", "segmento_cliente")


def validate_sales(raw: DataFrame) -> DataFrame:
    """Add an `error` column from the row-level rules that need no lookup; null if they all pass."""
    null_product_rule = (col("id_producto").isNull(), "id_producto es nulo")
    return raw.withColumn(
        "error", first_failure_reason(null_product_rule, *_amount_rules())
    )


def check_sales(raw: DataFrame, crosswalk: DataFrame, stores: DataFrame) -> DataFrame:
    """Add an `error` column with each record's rejection reason; null if the record is valid.

    Also adds the derived columns `momento`, `sku_unificado` and `total_venta`.
    """
    known_stores = stores.select("id_tienda", lit(True).alias("tienda_conocida"))
    error = first_failure_reason(
        (col("momento").isNull(), "created_at invalido"),
        (col("sku_unificado").isNull(), unmapped_product_reason()),
        *_amount_rules(),
        (col("id_venta").isNull(), "id_venta es nulo"),
        (col("tienda_conocida").isNull(), "tienda desconocida"),
        (col("total_venta").isNull(), "total_venta fuera de rango"),
    )
    return (
        map_sku(raw, crosswalk)
        .join(known_stores, "id_tienda", "left")
        .withColumn("momento", POS.time())
        .withColumn("total_venta", line_total().try_cast(MONEY))
        .withColumn("error", error)
        .drop("tienda_conocida")
    )


def first_arrivals(checked: DataFrame, arrival: Sequence[str] = ("seq",)) -> DataFrame:
    """Return the first valid record of each sale. Rejected records do not affect deduplication."""
    return first_per_key(filter_valid(checked), ["id_venta"], arrival)


def first_arrivals_after(checked: DataFrame, watermark: datetime | None) -> DataFrame:
    """Apply `first_arrivals` to the records after `watermark`, or to all records if it is None.

    Valid timestamps sort lexicographically, and filtering on the raw string lets predicate
    pushdown skip old files.
    """
    recent = (
        checked.filter(col("created_at") > watermark.isoformat(" "))
        if watermark
        else checked
    )
    return first_arrivals(recent)


def add_segment(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `segmento_cliente` from the customer dimension.

    Anonymous sales use their sale ID as the join key to avoid skew on null customer IDs.
    """
    segments = customers.selectExpr("id_cliente AS cliente", "segmento")
    join_condition = expr(
        "coalesce(id_cliente, id_venta) = cliente AND id_cliente IS NOT NULL"
    )
    joined = sales.join(segments, join_condition, "left")
    return joined.withColumn("segmento_cliente", sale_segment("segmento")).drop(
        *segments.columns
    )


def conform_sales(
    valid: DataFrame, customers: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform records that passed `check_sales` to the fact schema, plus the `keep` columns."""
    facts = add_segment(valid, customers).select(
        "id_venta",
        day_of("momento").alias("fecha_venta"),
        "id_tienda",
        "id_cliente",
        col("sku_unificado").alias("id_producto"),
        "cantidad",
        "precio_unitario",
        "total_venta",
        lit("tienda").alias("canal_venta"),
        "segmento_cliente",
        col("momento").alias("created_at"),
        lit("pos").alias("fuente"),
        *keep,
    )
    return facts.withColumn("dedup_hash", content_hash())


def conform_staged_sales(
    valid: DataFrame, customers: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply `conform_sales` to input that is cheap to scan twice. Anonymous sales skip the join."""
    has_customer = col("id_cliente").isNotNull()
    anonymous = conform_sales(valid.filter(~has_customer), customers.limit(0), keep)
    return conform_sales(valid.filter(has_customer), customers, keep).union(anonymous)


def conform_per_delivery(
    checked: DataFrame, customers: DataFrame, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Return one fact row per sale and delivery (`lote`), as if each delivery were loaded alone.

    If given, `duplicate_keys` must list every sale with multiple valid records. All other sales
    then skip the deduplication shuffle.
    """
    deduplicate = partial(first_per_key, key=["id_venta", "lote"], order=["seq"])
    deduplicated = settle_repeats(filter_valid(checked), duplicate_keys, deduplicate)
    return conform_staged_sales(deduplicated, customers, keep=["lote"])


def collapse_deliveries(delivery_facts: DataFrame) -> DataFrame:
    """Merge deliveries into one row per sale, equivalent to upserting them in order.

    Updatable columns come from the latest delivery and all other columns from the earliest.
    """
    immutable_columns = [
        name
        for name in delivery_facts.columns
        if name not in ("id_venta", *UPDATABLE_COLUMNS)
    ]
    merged = delivery_facts.groupBy("id_venta").agg(
        min_by(struct(*immutable_columns), "lote").alias("earliest"),
        max_by(struct(*UPDATABLE_COLUMNS), "lote").alias("latest"),
    )
    return merged.select("id_venta", "earliest.*", "latest.*")


def summarize(checked: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return one row of extracted, loaded, error and duplicate counts, plus the next watermark."""
    is_valid = col("error").isNull()
    loaded_count = count_distinct(when(is_valid, col("id_venta")))
    return checked.agg(
        count("*").alias("extraidos"),
        loaded_count.alias("cargados"),
        count("error").alias("errores"),
        (count_if(is_valid) - loaded_count).alias("duplicados"),
        greatest(F.max("momento"), timestamp_literal(watermark)).alias(
            "nuevo_watermark"
        ),
    )


def classify_row_outcomes(checked: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return each record's outcome in a load from `watermark` and the `seq` loaded for its sale."""
    exclusion_reason = first_failure_reason(
        (~is_pending(col("momento"), timestamp_literal(watermark)), "omitida"),
        (col("error").isNotNull(), "rechazada"),
    )
    records = checked.select("seq", "id_venta", exclusion_reason.alias("resultado"))
    candidates = records.filter(col("resultado").isNull())
    first_seq_by_sale = candidates.groupBy("id_venta").agg(
        F.min("seq").alias("seq_cargada")
    )
    dedup_outcome = when(col("seq") == col("seq_cargada"), "cargada").otherwise(
        "duplicada"
    )
    return lookup_join(records, first_seq_by_sale, ["id_venta"]).withColumn(
        "resultado", coalesce("resultado", dedup_outcome)
    )


def _amount_rules() -> list[ValidationRule]:
    quantity = col("cantidad")
    price = col("precio_unitario")
    return [
        (quantity.isNull(), "cantidad es nula"),
        (quantity < 0, "cantidad negativa"),
        (price < 0, "precio_unitario negativo"),
        (price.isNull(), "precio_unitario es nulo"),
    ]
