"""Load a batch of products and their source system code mappings."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, monotonically_increasing_id, struct

from trastienda.functions.records import first_failure_reason
from trastienda.functions.times import timestamp_literal
from trastienda.operators.dedup import first_per_key
from trastienda.operators.joins import lookup_join
from trastienda.operators.merge import INSERT, UPDATE
from trastienda.operators.routing import filter_valid, rejected
from trastienda.quality.constraints import exceeds_max_length
from trastienda.scratch import checkpoint
from trastienda.tables.declaration import GeneratedDefault, Table
from trastienda.tables.star import CROSSWALK, PRODUCTS
from trastienda.warehouse.quarantine import quarantine
from trastienda.warehouse.store import Warehouse

MISSING_VALUE_ERROR = "valor obligatorio nulo"
TOO_LONG_ERROR = "texto demasiado largo"
UNKNOWN_PRODUCT_ERROR = "producto desconocido"


def load_catalog(
    warehouse: Warehouse, products: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Upsert the products and then the mappings, and quarantine rows that violate a constraint.

    A batch must include its table's key and may omit any other column: existing rows keep their
    value and new rows get the default. A code with `activo` false is thus enough to deactivate it.
    The first valid row per key is used. An interrupted run can be completed by rerunning it.

    Returns each input row's `resultado` (`insertado`, `actualizado`, `sin_cambio`, `duplicado`
    or `rechazado`) and error, and the `sku_unificado` and `activo` now stored under its key.
    """
    warehouse.require_whole()
    return _load_table(warehouse, PRODUCTS, products).union(
        _load_table(warehouse, CROSSWALK, mappings)
    )


def _load_table(warehouse: Warehouse, table: Table, batch: DataFrame) -> DataFrame:
    key = table.match_key
    input_cols = [name for name in table.columns if name in batch.columns]
    indexed = checkpoint(
        batch.select(*input_cols, monotonically_increasing_id().alias("place"))
    )
    validated = checkpoint(_check_constraints(warehouse, table, indexed))
    deduplicated = checkpoint(first_per_key(filter_valid(validated), key, ["place"]))
    generated_cols = [
        field.name
        for field in table.fields
        if isinstance(field.default, GeneratedDefault)
    ]
    with warehouse.compare(
        table, deduplicated, [c for c in input_cols if c not in generated_cols]
    ) as changes:
        operations = checkpoint(
            deduplicated.join(changes, key).select("place", "operacion")
        )
        quarantine(warehouse, table, rejected(validated, input_cols))
        timestamped = changes.withColumn(
            "ultima_actualizacion", timestamp_literal(warehouse.clock())
        )
        warehouse.apply(table, timestamped)

    operation = col("operacion")
    status = first_failure_reason(
        (col("error").isNotNull(), "rechazado"),
        (operation.isNull(), "duplicado"),
        (operation == INSERT, "insertado"),
        (operation == UPDATE, "actualizado"),
    )
    row_id = col(table.columns[0]) if table.columns[0] in input_cols else lit(None)
    stored = warehouse.read(table).select(
        *key, struct("sku_unificado", "activo").alias("stored")
    )
    return checkpoint(
        lookup_join(validated.join(operations, "place", "left"), stored, key).select(
            lit(table.name).alias("tabla"),
            row_id.cast("string").alias("id_fila"),
            status.otherwise("sin_cambio").alias("resultado"),
            col("error").alias("error_descripcion"),
            "stored.*",
        )
    )


def _check_constraints(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Add an `error` column with each row's first constraint violation, or null if it is valid."""
    key = table.match_key
    input_fields = [field for field in table.fields if field.name in df.columns]
    required_fields = [
        field for field in table.fields if field.required or field.name in key
    ]
    enriched = lookup_join(
        df, warehouse.read(table).select(*key, lit(True).alias("stored")), key
    )
    null_checks = [
        isnull(field.name if field in input_fields else "stored")
        for field in required_fields
    ]
    rules = [
        (reduce(or_, null_checks), MISSING_VALUE_ERROR),
        (
            reduce(
                or_,
                (
                    exceeds_max_length(field)
                    for field in input_fields
                    if field.max_length
                ),
            ),
            TOO_LONG_ERROR,
        ),
    ]
    if table is CROSSWALK and "sku_unificado" in df.columns:
        products = warehouse.read(PRODUCTS).select(
            "sku_unificado", lit(True).alias("listed")
        )
        enriched = lookup_join(enriched, products, ["sku_unificado"])
        rules.append((isnull("listed"), UNKNOWN_PRODUCT_ERROR))
    return enriched.select(*df.columns, first_failure_reason(*rules).alias("error"))
