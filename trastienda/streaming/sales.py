"""Streaming jobs for the POS feed: continuous load, hourly totals and rejection rates."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from trastienda.functions.money import safe_divide
from trastienda.functions.records import to_json_record
from trastienda.functions.times import day_of, floor_timestamp
from trastienda.plans.sales_catch_up import prepare_deliveries
from trastienda.plans.sales_load import (
    apply_sales_changes,
    check_sales_against_warehouse,
)
from trastienda.plans.sales_transform import UPDATABLE_COLUMNS, first_arrivals
from trastienda.scratch import staging
from trastienda.session import run_concurrently
from trastienda.streaming.runner import (
    Intake,
    read_arrivals,
    start,
    start_on_deliveries,
)
from trastienda.streaming.totals import LAST_BATCH, increment_totals
from trastienda.tables.declaration import (
    MONEY_TOTAL,
    TIME,
    HashPartitioning,
    PeriodPartitioning,
    Field,
    Table,
)
from trastienda.tables.feeds import POS_FEED
from trastienda.tables.star import SALES
from trastienda.warehouse.store import CODEC, Warehouse

# Flag a store-day that has at least this many rows and a rejection rate above the threshold.
ALERT_MIN_ROWS = 5
ALERT_RATE_THRESHOLD = 0.25

COUNTED_SALES = Table(
    "ventas_contadas",
    "The sales that the hourly totals include, and the micro-batch that brought each",
    (Field("id_venta", "bigint"), LAST_BATCH),
    key=("id_venta",),
    partitioning=HashPartitioning("id_venta", run=1 << 24),
    sort_by=("id_venta",),
)

HOURLY_SALES = Table(
    "ventas_por_hora",
    "Sales, units and revenue per store and hour",
    (
        Field("id_tienda", "bigint"),
        Field("hora", TIME),
        Field("num_ventas", "bigint"),
        Field("unidades", "bigint"),
        Field("total", MONEY_TOTAL),
        LAST_BATCH,
    ),
    key=("id_tienda", "hora"),
    partitioning=PeriodPartitioning("hora"),
    sort_by=("hora", "id_tienda"),
)

REJECTION_RATES = Table(
    "tasas_rechazo",
    "The share of invalid till records per store and day",
    (
        Field(
            "clave",
            "string",
            comment="Day and store as one text, since either may be null",
        ),
        Field("id_tienda", "bigint"),
        Field("fecha", "date"),
        Field("filas", "bigint"),
        Field("errores", "bigint"),
        Field("tasa", "double"),
        Field("alerta", "boolean"),
        LAST_BATCH,
    ),
    key=("clave",),
    partitioning=PeriodPartitioning("fecha"),
    sort_by=("clave",),
)


def follow_sales(
    warehouse: Warehouse,
    landing: str,
    progress: str,
    every: str | None = None,
    intake: Intake = Intake(),
) -> StreamingQuery:
    """Stream deliveries into the fact table, tracking progress by checkpoint instead of watermark.

    Deliveries must land atomically and in ascending `lote` order, e.g. by moving in a directory.
    The result is the same as loading them sequentially, however many share a micro-batch.
    """
    process_batch = partial(_load_deliveries, warehouse)
    return start_on_deliveries(
        warehouse.spark, landing, process_batch, progress, every, intake
    )


def follow_hourly_sales(
    warehouse: Warehouse,
    landing: str,
    progress: str,
    every: str | None = None,
    intake: Intake = Intake(),
) -> StreamingQuery:
    """Start the stream that updates `HOURLY_SALES` from the first valid record of each sale."""
    process_batch = partial(_update_hourly_sales, warehouse)
    return start_on_deliveries(
        warehouse.spark, landing, process_batch, progress, every, intake
    )


def follow_rejections(
    warehouse: Warehouse,
    landing: str,
    progress: str,
    every: str | None = None,
    intake: Intake = Intake(),
) -> StreamingQuery:
    """Start the stream that updates `REJECTION_RATES`. Late records count toward their event date."""
    stream_df = read_arrivals(warehouse.spark, landing, POS_FEED, intake)
    return start(
        stream_df, partial(_update_rejection_rates, warehouse), progress, every
    )


def _load_deliveries(warehouse: Warehouse, raw: DataFrame, _: str) -> None:
    with staging(warehouse.spark, CODEC) as stage:
        *_, sales_df = prepare_deliveries(warehouse, raw, stage)
        with warehouse.compare(
            SALES, sales_df, UPDATABLE_COLUMNS, brief=True
        ) as changes:
            apply_sales_changes(warehouse, changes)


def _update_hourly_sales(warehouse: Warehouse, raw: DataFrame, batch: str) -> None:
    """Add sales not seen in an earlier micro-batch to the hourly totals.

    Counted sales are tagged with the micro-batch name, so a retry treats the same sales as new.
    """
    hour = floor_timestamp("momento", 60).alias("hora")
    with staging(warehouse.spark) as stage:
        valid_df = first_arrivals(check_sales_against_warehouse(warehouse, raw))
        sales_df = stage(
            valid_df.select("id_venta", "id_tienda", hour, "cantidad", "total_venta")
        )
        seen_df = stage(warehouse.stored_versions(COUNTED_SALES, sales_df))
        unseen_df = sales_df.join(seen_df, "id_venta", "anti").withColumn(
            LAST_BATCH.name, lit(batch)
        )
        increments_df = (
            sales_df.join(
                seen_df.filter(col(LAST_BATCH.name) != batch), "id_venta", "anti"
            )
            .groupBy(HOURLY_SALES.match_key)
            .agg(
                count("*").alias("num_ventas"),
                F.sum("cantidad").alias("unidades"),
                F.sum("total_venta").alias("total"),
            )
        )
        measure_columns = ["num_ventas", "unidades", "total"]
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(COUNTED_SALES, unseen_df),
            lambda: increment_totals(
                warehouse, HOURLY_SALES, increments_df, measure_columns, batch
            ),
        )


def _update_rejection_rates(warehouse: Warehouse, raw: DataFrame, batch: str) -> None:
    increments_df = (
        check_sales_against_warehouse(warehouse, raw)
        .groupBy(day_of("momento").alias("fecha"), "id_tienda")
        .agg(count("*").alias("filas"), count("error").alias("errores"))
        .withColumn("clave", to_json_record(["fecha", "id_tienda"]))
    )
    rate = safe_divide("errores", "filas")
    derived_columns = {
        "tasa": rate,
        "alerta": (col("filas") >= ALERT_MIN_ROWS) & (rate > ALERT_RATE_THRESHOLD),
    }
    increment_totals(
        warehouse,
        REJECTION_RATES,
        increments_df,
        ["filas", "errores"],
        batch,
        derived_columns,
    )
