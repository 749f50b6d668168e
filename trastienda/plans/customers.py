"""Jobs that sync the customer dimension and its dependent tables with the CRM."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lag, lead, lit

from trastienda.functions.records import ValidationRule, first_failure_reason
from trastienda.operators.dedup import first_per_key
from trastienda.operators.joins import lookup_join
from trastienda.operators.routing import filter_valid, rejected
from trastienda.quality.constraints import is_outside_domain, exceeds_max_length
from trastienda.scratch import checkpoint, staging
from trastienda.session import run_concurrently
from trastienda.sources.systems import CRM
from trastienda.tables.declaration import HashPartitioning, Field, Table
from trastienda.tables.star import ASSIGNED_SEGMENTS, CUSTOMERS, SALES, UNCLASSIFIED
from trastienda.warehouse.quarantine import quarantine
from trastienda.warehouse.store import Warehouse
from trastienda.warehouse.watermarks import next_increment

SEGMENT_HISTORY = Table(
    "historial_segmentos",
    "The periods during which each customer was in a segment",
    (
        Field("id_cliente", "bigint"),
        Field("valido_desde", "date"),
        Field("valido_hasta", "date", comment="Exclusive; null while the period lasts"),
        Field("segmento", "string"),
        Field("segmento_anterior", "string"),
        Field("vigente", "boolean"),
    ),
    key=("id_cliente", "valido_desde"),
    partitioning=HashPartitioning("id_cliente"),
    sort_by=("id_cliente", "valido_desde"),
)


def identity_rules() -> list[ValidationRule]:
    """Return the rules that reject CRM versions with no customer ID or update date."""
    return [
        (col("id_cliente").isNull(), "id_cliente es nulo"),
        (col("fecha_actualizacion").isNull(), "fecha_actualizacion es nula"),
    ]


def check_customers(versions: DataFrame) -> DataFrame:
    """Add an `error` column with each CRM version's first validation failure, or null if valid."""
    error = first_failure_reason(
        *identity_rules(),
        (exceeds_max_length(CUSTOMERS.field("nombre")), "nombre demasiado largo"),
        (exceeds_max_length(CUSTOMERS.field("email")), "email demasiado largo"),
        (is_outside_domain(CUSTOMERS.field("segmento")), "segmento invalido"),
    )
    return versions.withColumn("error", error)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each customer's latest version by update date; the last to arrive wins ties."""
    return first_per_key(
        versions, ["id_cliente"], [desc("fecha_actualizacion"), desc("seq")]
    )


def refresh_customers(
    warehouse: Warehouse, feed: DataFrame, mark: datetime | None = None
) -> int:
    """Upsert CRM versions after the watermark into the dimension. Returns the number read."""
    spark = warehouse.spark
    with next_increment(warehouse, CRM, feed, mark) as increment, staging(
        spark
    ) as stage:
        if increment.count:
            validated = check_customers(increment.rows)
            latest = get_latest_versions(filter_valid(validated))
            updates = latest.select("id_cliente", "nombre", "email", "segmento")
            run_concurrently(
                spark,
                lambda: quarantine(warehouse, CRM, rejected(validated, feed.columns)),
                lambda: warehouse.upsert(
                    CUSTOMERS, stage(updates), stamp="ultima_actualizacion"
                ),
            )
    return increment.count


def stub_customers(warehouse: Warehouse, sales: DataFrame) -> None:
    """Insert an unclassified placeholder for each customer in `sales` not yet in the dimension."""
    customer_ids = sales.select("id_cliente").dropna().distinct()
    warehouse.insert_new(
        CUSTOMERS, customer_ids.withColumn("segmento", lit(UNCLASSIFIED))
    )


def restate_unclassified_sales(warehouse: Warehouse, versions: DataFrame) -> DataFrame:
    """Backfill null or unclassified sales segments with the customer's latest assigned CRM segment.

    Returns the updated fact rows, with the previous value in `segmento_anterior`.
    """
    assigned_versions = versions.filter(
        col("fecha_actualizacion").isNotNull()
        & col("segmento").isin(*ASSIGNED_SEGMENTS)
    )
    latest_segments = get_latest_versions(assigned_versions).selectExpr(
        "id_cliente", "segmento AS segmento_cliente"
    )
    stored_segment = col("segmento_cliente")
    unclassified = (
        warehouse.read(SALES)
        .filter(stored_segment.isNull() | (stored_segment == UNCLASSIFIED))
        .withColumnRenamed("segmento_cliente", "segmento_anterior")
    )
    restated = checkpoint(
        lookup_join(unclassified, latest_segments, ["id_cliente"], "inner")
    )
    warehouse.update(SALES, restated)
    return restated


def build_segment_history(versions: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 segment history, with no gaps or overlaps.

    Versions are first deduplicated to one per day, which bounds the size of each customer's window.
    """
    date_col = "fecha_actualizacion"
    valid_versions = versions.dropna(subset=["id_cliente", "segmento", date_col])
    customer_window = Window.partitionBy("id_cliente").orderBy(date_col)
    changes = (
        first_per_key(valid_versions, ["id_cliente", date_col], [desc("seq")])
        .withColumn("segmento_anterior", lag("segmento").over(customer_window))
        .filter(~col("segmento").eqNullSafe(col("segmento_anterior")))
    )
    valid_to = lead(date_col).over(customer_window)
    return changes.select(
        "id_cliente",
        col(date_col).alias("valido_desde"),
        valid_to.alias("valido_hasta"),
        "segmento",
        "segmento_anterior",
        valid_to.isNull().alias("vigente"),
    )


def rebuild_segment_history(warehouse: Warehouse, versions: DataFrame) -> None:
    """Overwrite the segment history table with one rebuilt from all CRM versions."""
    warehouse.replace(SEGMENT_HISTORY, build_segment_history(versions))
