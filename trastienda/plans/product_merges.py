"""Merge duplicate products that were entered under multiple SKUs."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from trastienda.functions.money import money_sum
from trastienda.functions.times import timestamp_literal
from trastienda.operators.joins import lookup_join
from trastienda.scratch import checkpoint
from trastienda.session import run_concurrently
from trastienda.tables.declaration import MONEY_TOTAL, Table
from trastienda.tables.star import CROSSWALK, INVENTORY, PRODUCTS, SALES
from trastienda.warehouse.store import Warehouse

_SKU = "sku_unificado"
_SKU_COLUMNS = {CROSSWALK: _SKU, SALES: "id_producto", INVENTORY: _SKU}


def resolve_master_skus(products_df: DataFrame) -> DataFrame:
    """Map each SKU to its `sku_maestro`.

    The master is the lowest SKU with the same description, preferring active products.
    """
    description = struct("nombre", "categoria", "subcategoria", "marca")
    keyed_df = products_df.withColumn("description", description)
    sort_key = struct(~col("activo").eqNullSafe(True), _SKU)
    masters_df = keyed_df.groupBy("description").agg(
        min_by(_SKU, sort_key).alias("sku_maestro")
    )
    return lookup_join(keyed_df, masters_df, ["description"]).select(
        _SKU, "sku_maestro"
    )


def merge_products(
    warehouse: Warehouse, approved_df: DataFrame | None = None
) -> DataFrame:
    """Deactivate each merged SKU and reassign its mappings, sales and stock to its `sku_maestro`.

    If `approved_df` is None, all merges from `resolve_master_skus` are applied. Each partition is
    rewritten atomically and then contains no merged SKUs, so rerunning after a failure does not
    double-count stock. Returns the applied merges.
    """
    warehouse.require_whole()
    products_df = warehouse.read(PRODUCTS)
    merges = (
        resolve_master_skus(products_df)
        if approved_df is None
        else approved_df.select(_SKU, "sku_maestro")
    )
    merges = checkpoint(
        merges.filter(~col(_SKU).eqNullSafe(col("sku_maestro"))).distinct()
    )
    if approved_df is not None:
        _validate_merges(merges, products_df)
    run_concurrently(
        warehouse.spark,
        *(partial(_reassign_to_master_sku, warehouse, merges, t) for t in _SKU_COLUMNS),
    )
    to_deactivate_df = products_df.join(merges, _SKU, "semi").filter(
        ~col("activo").eqNullSafe(False)
    )
    updates = {
        "activo": lit(False),
        "ultima_actualizacion": timestamp_literal(warehouse.clock()),
    }
    warehouse.update(PRODUCTS, checkpoint(to_deactivate_df.withColumns(updates)))
    return merges


def product_totals(warehouse: Warehouse, merges: DataFrame) -> DataFrame:
    """Return each product's master SKU and the mapping, sales and stock totals for its own SKU."""
    row_count = count("*")
    measures = {
        CROSSWALK: [row_count.alias("mapeos")],
        SALES: [row_count.alias("ventas"), money_sum("total_venta").alias("ingresos")],
        INVENTORY: [row_count.alias("snapshots"), F.sum("stock").alias("suma_stock")],
    }
    master_sku = coalesce("sku_maestro", _SKU).alias("sku_maestro")
    totals_df = (
        warehouse.read(PRODUCTS)
        .join(merges, _SKU, "left")
        .select(_SKU, master_sku, "activo")
    )
    for table, aggregations in measures.items():
        per_sku = warehouse.read(table).groupBy(col(_SKU_COLUMNS[table]).alias(_SKU))
        totals_df = totals_df.join(per_sku.agg(*aggregations), _SKU, "left")
    return totals_df.fillna(0).withColumn("ingresos", col("ingresos").cast(MONEY_TOTAL))


def _reassign_to_master_sku(
    warehouse: Warehouse, merges: DataFrame, table: Table
) -> None:
    sku_column = _SKU_COLUMNS[table]
    mapping_df = merges.toDF(sku_column, "sku_maestro")

    def remap_skus(df: DataFrame) -> DataFrame:
        df = lookup_join(df, mapping_df, [sku_column]).withColumn(
            sku_column, coalesce("sku_maestro", sku_column)
        )
        if table is not INVENTORY:
            return df
        min_id = F.min("id_inventario").alias("id_inventario")
        return df.groupBy(table.match_key).agg(
            min_id, *map(_clamped_sum, ("stock", "stock_minimo"))
        )

    warehouse.rewrite(
        table,
        lookup_join(warehouse.read(table), mapping_df, [sku_column], "semi"),
        remap_skus,
    )


def _clamped_sum(column: str) -> Column:
    """Sum a column and clamp the result to the 32-bit integer range that the column can store."""
    clamped = least(greatest(F.sum(column), lit(-(2**31))), lit(2**31 - 1))
    return when(count(column) > 0, clamped).alias(column)


def _validate_merges(merges: DataFrame, products_df: DataFrame) -> None:
    survivors_df = products_df.join(merges, _SKU, "anti").select(
        col(_SKU).alias("sku_maestro")
    )
    duplicates_df = merges.groupBy(_SKU).count().filter(col("count") > 1)
    if (
        invalid_row := merges.join(survivors_df, "sku_maestro", "anti").first()
        or duplicates_df.first()
    ):
        raise ValueError(
            f"{invalid_row[_SKU]} needs exactly one master that is stored and stays"
        )
