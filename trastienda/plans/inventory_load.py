"""Load inventory responses as daily stock snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from trastienda.functions.records import first_failure_reason, unmapped_product_reason
from trastienda.functions.times import day_of
from trastienda.operators.dedup import first_per_key
from trastienda.operators.routing import filter_valid, rejected
from trastienda.plans.crosswalk import map_sku
from trastienda.quality.constraints import is_out_of_range, exceeds_max_length
from trastienda.scratch import staging
from trastienda.session import run_concurrently
from trastienda.sources.inventory import confirmed_entries
from trastienda.sources.systems import STOCK
from trastienda.tables.star import CROSSWALK, INVENTORY, INVENTORY_CODE_SYSTEM
from trastienda.warehouse.quarantine import quarantine
from trastienda.warehouse.store import Warehouse
from trastienda.warehouse.watermarks import next_increment


def check_entries(entries_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
    """Add `sku_unificado` and an `error` column with the rejection reason (null if valid)."""
    error = first_failure_reason(
        (col("ts").isNull(), "ts es nulo"),
        (col("sku_unificado").isNull(), unmapped_product_reason()),
        (col("ubicacion").isNull(), "ubicacion es nula"),
        (exceeds_max_length(INVENTORY.field("ubicacion")), "ubicacion demasiado larga"),
        (col("stock").isNull(), "stock es nulo"),
        (is_out_of_range(INVENTORY.field("stock")), "stock negativo"),
    )
    return map_sku(entries_df, crosswalk_df, INVENTORY_CODE_SYSTEM).withColumn(
        "error", error
    )


def get_end_of_day_snapshots(valid_df: DataFrame) -> DataFrame:
    """Return the latest entry per day, product and location."""
    dated_df = valid_df.withColumn("fecha_snapshot", day_of("ts"))
    latest_first = [desc("ts"), desc("id_respuesta"), desc("posicion")]
    latest_df = first_per_key(dated_df, INVENTORY.match_key, latest_first)
    return latest_df.select(*INVENTORY.match_key, "stock", "stock_minimo")


def load_inventory(
    warehouse: Warehouse, feed: DataFrame, mark: datetime | None = None
) -> int:
    """Upsert responses after the watermark into the snapshots and return the number read."""
    spark = warehouse.spark
    with next_increment(warehouse, STOCK, feed, mark) as increment, staging(
        spark
    ) as stage:
        if increment.count:
            entries_df = confirmed_entries(increment.rows)
            checked_df = check_entries(entries_df, warehouse.read(CROSSWALK))
            run_concurrently(
                spark,
                lambda: quarantine(
                    warehouse, STOCK, rejected(checked_df, entries_df.columns)
                ),
                lambda: warehouse.upsert(
                    INVENTORY, stage(get_end_of_day_snapshots(filter_valid(checked_df)))
                ),
            )
    return increment.count
