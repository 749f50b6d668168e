"""Load a backlog of deliveries in a single pass.

The result is equivalent to running one incremental load per delivery, in order. Each load's
starting watermark can be derived from the feed alone, so all deliveries are validated together and
the fact table is rewritten once rather than once per delivery.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit

from trastienda.functions.retail import content_hash
from trastienda.functions.times import timestamp_literal
from trastienda.operators.dedup import find_duplicate_keys_if_small, settle_repeats
from trastienda.operators.merge import INSERT
from trastienda.operators.routing import filter_valid, is_pending, rejected
from trastienda.plans.sales_load import (
    add_missing_parents,
    apply_sales_changes,
    stage_checked_sales,
    stage_sales,
)
from trastienda.plans.sales_transform import (
    UPDATABLE_COLUMNS,
    collapse_deliveries,
    conform_per_delivery,
)
from trastienda.scratch import Stage, staging
from trastienda.session import run_concurrently
from trastienda.sources.systems import POS
from trastienda.tables.declaration import TIME, Field, Table
from trastienda.tables.star import CUSTOMERS, SALES
from trastienda.warehouse.quarantine import quarantine
from trastienda.warehouse.store import CODEC, Warehouse
from trastienda.warehouse.watermarks import save_watermark, read_watermark

RUN_LOG = Table(
    "etl_cargas",
    "What the load of each delivery did",
    (
        Field("lote", "int"),
        Field(
            "omitidos", "bigint", comment="Late rows, skipped because of the watermark"
        ),
        Field("extraidos", "bigint"),
        Field("errores", "bigint"),
        Field("insertados", "bigint"),
        Field("actualizados", "bigint"),
        Field("duplicados", "bigint"),
        Field("nuevo_watermark", TIME),
    ),
    key=("lote",),
)


def load_deliveries(warehouse: Warehouse, feed_df: DataFrame) -> None:
    """Load and log every delivery (`lote`) in the feed, then advance the watermark.

    The run log is written before the sales; otherwise a retry would count rows inserted by the
    failed attempt as existing sales.
    """
    with staging(warehouse.spark, CODEC) as stage:
        deliveries_df = stage(
            compute_delivery_watermarks(feed_df, read_watermark(warehouse, POS))
        )
        with_watermark_df = feed_df.join(
            deliveries_df.select("lote", "watermark"), "lote"
        )
        extracted_df = with_watermark_df.filter(
            is_pending(POS.time(), col("watermark"))
        ).select(feed_df.columns)
        checked_df, per_delivery_df, sales_df = prepare_deliveries(
            warehouse, extracted_df, stage
        )
        with warehouse.compare(
            SALES, sales_df, UPDATABLE_COLUMNS, brief=True
        ) as changes_df:
            inserted_df = sales_df.join(
                changes_df.filter(col("operacion") != INSERT), "id_venta", "anti"
            )
            run_log_df = stage(
                _build_run_log(deliveries_df, checked_df, per_delivery_df, inserted_df)
            )
            warehouse.insert_new(RUN_LOG, run_log_df)
            apply_sales_changes(warehouse, changes_df)
        if last_advance := run_log_df.orderBy(desc("nuevo_watermark"), "lote").first():
            save_watermark(
                warehouse, POS, last_advance.nuevo_watermark, last_advance.extraidos
            )


def prepare_deliveries(
    warehouse: Warehouse, raw_df: DataFrame, stage: Stage
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the errors, customers and calendar dates that must precede the sales upsert.

    Returns three staged DataFrames: the checked records, the `conform_per_delivery` output, and
    the `collapse_deliveries` output to upsert. Sales that did not need collapsing get their hash
    later, in `apply_sales_changes`.
    """
    warehouse.require_whole()
    checked_df = stage_checked_sales(warehouse, raw_df, stage)
    duplicate_keys = find_duplicate_keys_if_small(
        filter_valid(checked_df), ["id_venta"], stage
    )
    facts_df = conform_per_delivery(
        checked_df, warehouse.read(CUSTOMERS), duplicate_keys
    )
    per_delivery_df, _ = run_concurrently(
        warehouse.spark,
        partial(stage_sales, facts_df, stage),
        partial(quarantine, warehouse, POS, rejected(checked_df, raw_df.columns)),
    )

    def collapse_duplicates(df: DataFrame) -> DataFrame:
        return stage(collapse_deliveries(df.withColumn("dedup_hash", content_hash())))

    unhashed_df = per_delivery_df.withColumn("dedup_hash", lit(None).cast("string"))
    sales_df, _ = run_concurrently(
        warehouse.spark,
        partial(settle_repeats, unhashed_df, duplicate_keys, collapse_duplicates),
        partial(add_missing_parents, warehouse, per_delivery_df),
    )
    return checked_df, per_delivery_df, sales_df


def compute_delivery_watermarks(
    feed_df: DataFrame, initial_watermark: datetime | None
) -> DataFrame:
    """Return each delivery's row count and the watermark before and after loading it."""
    deliveries_df = feed_df.groupBy("lote").agg(
        count("*").alias("filas"), F.max(POS.time()).alias("latest")
    )
    # An unpartitioned window is safe here because there is only one row per delivery.
    preceding_window = Window.orderBy("lote").rowsBetween(Window.unboundedPreceding, -1)
    start_watermark = greatest(
        timestamp_literal(initial_watermark), F.max("latest").over(preceding_window)
    )
    return deliveries_df.select(
        "lote",
        "filas",
        start_watermark.alias("watermark"),
        greatest(start_watermark, "latest").alias("nuevo_watermark"),
    )


def _build_run_log(
    deliveries_df: DataFrame,
    checked_df: DataFrame,
    per_delivery_df: DataFrame,
    inserted_df: DataFrame,
) -> DataFrame:
    row_count = count("*")
    count_dfs = [
        checked_df.groupBy("lote").agg(
            row_count.alias("extraidos"), count("error").alias("errores")
        ),
        per_delivery_df.groupBy("lote").agg(row_count.alias("cargados")),
        inserted_df.groupBy("lote").agg(row_count.alias("insertados")),
    ]
    for count_df in count_dfs:
        deliveries_df = deliveries_df.join(count_df, "lote", "left")
    derived_columns = {
        "omitidos": col("filas") - col("extraidos"),
        "actualizados": col("cargados") - col("insertados"),
        "duplicados": col("extraidos") - col("errores") - col("cargados"),
    }
    return deliveries_df.fillna(0).withColumns(derived_columns).select(RUN_LOG.columns)
