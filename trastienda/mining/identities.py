"""Entity resolution for product codes and customer accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_json,
    lit,
    lower,
    to_json,
    trim,
    when,
)

from trastienda.operators.components import connected_components
from trastienda.operators.joins import lookup_join
from trastienda.sources.inventory import confirmed_entries
from trastienda.tables.star import INVENTORY_CODE_SYSTEM, POS_CODE_SYSTEM

UNIFIED_CODE_SYSTEM = "unificado"


def sku_identity_groups(crosswalk: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each linked code with its group's canonical SKU, code count and unified SKU count.

    Active mappings link a code to its SKU, and inventory entries link their inventory and POS
    codes. A group with more than one SKU indicates conflicting sources.
    """
    crosswalk_edges = crosswalk.filter("activo").select(
        _encode_node_id(col("sistema"), "id_sistema"),
        _encode_node_id(lit(UNIFIED_CODE_SYSTEM), "sku_unificado"),
    )
    code_pairs = (
        confirmed_entries(responses)
        .select("id_producto", "sku_sistema")
        .dropna()
        .distinct()
    )
    inventory_edges = code_pairs.select(
        _encode_node_id(lit(INVENTORY_CODE_SYSTEM), "id_producto"),
        _encode_node_id(lit(POS_CODE_SYSTEM), "sku_sistema"),
    )
    codes = (
        connected_components(crosswalk_edges.union(inventory_edges))
        .withColumn("code", from_json("node", "array<string>"))
        .selectExpr("code[0] AS sistema", "code[1] AS codigo", "component")
    )
    unified_sku = when(col("sistema") == UNIFIED_CODE_SYSTEM, col("codigo"))
    groups = codes.groupBy("component").agg(
        F.min(unified_sku).alias("sku_canonico"),
        count("*").alias("num_codigos"),
        count(unified_sku).alias("num_skus"),
    )
    return lookup_join(codes, groups, ["component"]).drop("component")


def customer_identity_groups(customers: DataFrame, versions: DataFrame) -> DataFrame:
    """Group accounts by shared email and return each with its group's minimum ID and size.

    Each account is linked only to the minimum account ID for each of its emails, so a widely shared
    email produces one edge per account instead of one per pair.
    """
    email = lower(trim("email"))
    columns = ["id_cliente", when(email.contains("@"), email).alias("address")]
    account_emails = (
        customers.select(columns)
        .union(versions.select(columns))
        .dropna(subset=["id_cliente"])
    )
    valid_emails = account_emails.dropna(subset=["address"])
    shared_emails = (
        valid_emails.groupBy("address")
        .agg(F.min("id_cliente").alias("lowest"), F.max("id_cliente").alias("highest"))
        .filter(col("lowest") < col("highest"))
    )
    edges = lookup_join(valid_emails, shared_emails, ["address"], "inner").select(
        "id_cliente", "lowest"
    )
    components = connected_components(edges).withColumnRenamed("node", "id_cliente")
    groups = components.groupBy("component").agg(
        F.min("id_cliente").alias("id_maestro"), count("*").alias("num_cuentas")
    )
    accounts = account_emails.select("id_cliente").distinct()
    return accounts.join(
        lookup_join(components, groups, ["component"]), "id_cliente", "left"
    ).select(
        "id_cliente",
        coalesce("id_maestro", "id_cliente").alias("id_maestro"),
        coalesce("num_cuentas", lit(1)).alias("num_cuentas"),
    )


def _encode_node_id(system: Column, code_col: str) -> Column:
    """Encode a system and code as a JSON node ID that can be parsed back into both."""
    return to_json(array(system, code_col))
