"""Map source system product codes to unified SKUs, and register new codes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from trastienda.sources.inventory import confirmed_entries
from trastienda.tables.star import CROSSWALK, INVENTORY_CODE_SYSTEM, POS_CODE_SYSTEM
from trastienda.warehouse.store import Warehouse


def active_mappings(
    crosswalk: DataFrame, system: str, code: str = "id_producto"
) -> DataFrame:
    """Return a system's active mappings, as the column named by `code` and `sku_unificado`."""
    active = crosswalk.filter((col("sistema") == system) & col("activo"))
    return active.select(col("id_sistema").alias(code), "sku_unificado")


def map_sku(
    df: DataFrame,
    crosswalk: DataFrame,
    system: str = POS_CODE_SYSTEM,
    code: str = "id_producto",
) -> DataFrame:
    """Add the `sku_unificado` for each row's code, or null if unmapped. Codes must match exactly.

    The crosswalk grows with the catalog, so Spark decides whether to broadcast or split skewed keys.
    """
    mapped = df.join(active_mappings(crosswalk, system, code), code, "left")
    return mapped.selectExpr(*df.columns, "sku_unificado")


def register_pos_codes(warehouse: Warehouse, responses: DataFrame) -> None:
    """Map the POS code in each inventory entry to the SKU of that entry's product.

    Codes already in the crosswalk, even inactive ones, are left unchanged. For a new code, the
    first entry determines the SKU, and new mappings are numbered in arrival order.
    """
    entries = confirmed_entries(responses).filter(col("sku_sistema").isNotNull())
    inventory_mappings = active_mappings(
        warehouse.read(CROSSWALK), INVENTORY_CODE_SYSTEM
    )
    arrival_order = ["id_respuesta", "posicion"]
    candidate_mappings = entries.join(inventory_mappings, "id_producto").select(
        lit(POS_CODE_SYSTEM).alias("sistema"),
        col("sku_sistema").alias("id_sistema"),
        "sku_unificado",
        *arrival_order,
    )
    warehouse.insert_new(CROSSWALK, candidate_mappings, arrival_order)
