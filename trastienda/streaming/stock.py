"""Streaming alerts, emitted once each time a product's stock becomes low at a location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when
from pyspark.sql.streaming import StreamingQuery

from trastienda.functions.retail import is_low_stock
from trastienda.functions.times import date_literal, day_of
from trastienda.operators.as_of import forward_fill
from trastienda.operators.dedup import first_per_key
from trastienda.operators.joins import lookup_join
from trastienda.scratch import Stage, checkpoint, staging
from trastienda.session import run_concurrently
from trastienda.sources.inventory import confirmed_entries
from trastienda.streaming.revisions import (
    IS_ACTIVE,
    read_active_rows,
    upsert_and_retract,
)
from trastienda.streaming.runner import Intake, read_arrivals, start
from trastienda.tables.declaration import (
    TIME,
    HashPartitioning,
    PeriodPartitioning,
    Field,
    Table,
)
from trastienda.tables.feeds import INVENTORY_FEED
from trastienda.warehouse.partitions import collect_distinct_dates
from trastienda.warehouse.store import Warehouse

_SERIES_KEY = ["id_producto", "ubicacion"]
_READING_FIELDS = (
    Field("id_producto", "string"),
    Field("ubicacion", "string"),
    Field("ts", TIME),
    Field("stock", "int"),
    Field("stock_minimo", "int"),
)
_READING_COLUMNS = [field.name for field in _READING_FIELDS]

READING_LOG = Table(
    "lecturas_stock",
    "The usable entries of all responses. A repeated micro-batch repeats its rows",
    (
        Field("fecha", "date"),
        *_READING_FIELDS,
        Field("id_respuesta", "bigint"),
        Field("posicion", "int"),
    ),
    partitioning=PeriodPartitioning("fecha"),
    subpartitioning=HashPartitioning("id_producto"),
    sort_by=("fecha", *_SERIES_KEY),
)

STOCK_ALERTS = Table(
    "alertas_stock",
    "The readings at which stock became low",
    (
        *_READING_FIELDS,
        Field("resuelta_en", TIME, comment="The next reading that was not low"),
        Field(
            "fecha_fin", "date", comment="Its day, which lets a read skip old alerts"
        ),
        IS_ACTIVE,
    ),
    key=(*_SERIES_KEY, "ts"),
    partitioning=PeriodPartitioning("ts"),
    sort_by=("fecha_fin", "ts"),
)


def follow_stock(
    warehouse: Warehouse,
    landing: str,
    progress: str,
    every: str | None = None,
    intake: Intake = Intake(),
) -> StreamingQuery:
    """Start the stream that updates `STOCK_ALERTS`. Late data can shift, split or retract an alert."""
    entries_df = (
        confirmed_entries(
            read_arrivals(warehouse.spark, landing, INVENTORY_FEED, intake)
        )
        .dropna(subset=[*_SERIES_KEY, "ts", "stock"])
        .withColumn("fecha", day_of("ts"))
        .select(READING_LOG.columns)
    )
    return start(
        entries_df,
        lambda batch_df, _: _update_stock_alerts(warehouse, batch_df),
        progress,
        every,
    )


def find_low_stock_periods(
    readings_df: DataFrame, stage: Stage = checkpoint
) -> DataFrame:
    """Return the first reading and the resolution time of each run of low-stock readings.

    `readings_df` must have one row per product, location and timestamp. Readings are grouped by
    the timestamp of the previous sufficient-stock reading (gaps and islands), so each group also
    includes the reading that ends the run.
    """
    is_low = is_low_stock()
    flagged_df = readings_df.withColumn("sufficient_at", when(~is_low, col("ts")))
    return (
        forward_fill(
            flagged_df,
            _SERIES_KEY,
            "ts",
            "sufficient_at",
            "run",
            strict=True,
            keep=stage,
        )
        .groupBy(*_SERIES_KEY, "run")
        .agg(
            F.min(when(is_low, struct("ts", "stock", "stock_minimo"))).alias(
                "first_low"
            ),
            F.min("sufficient_at").alias("resuelta_en"),
        )
        .filter(col("first_low").isNotNull())
        .select(*_SERIES_KEY, "first_low.*", "resuelta_en")
    )


def _update_stock_alerts(warehouse: Warehouse, entries_df: DataFrame) -> None:
    """Recompute the alerts of each affected series, starting from its earliest new reading.

    Older readings can be skipped: they only determine whether an alert was open at that time, so
    any such alert is used to seed the recomputation instead.
    """
    with staging(warehouse.spark) as stage:
        dates, min_ts_df, _ = run_concurrently(
            warehouse.spark,
            lambda: collect_distinct_dates(entries_df, "fecha"),
            lambda: stage(
                entries_df.groupBy(_SERIES_KEY).agg(F.min("ts").alias("desde"))
            ),
            lambda: warehouse.append(READING_LOG, entries_df),
        )
        if not dates:
            return
        min_ts = col("desde")
        resolved_at = col("resuelta_en")
        pruned_log_df = warehouse.read_onward(READING_LOG, min_ts_df, "desde")
        affected_df = lookup_join(pruned_log_df, min_ts_df, _SERIES_KEY, "inner")
        latest_first = [desc("id_respuesta"), desc("posicion")]
        recent_df = first_per_key(
            affected_df.filter(col("ts") >= min_ts), [*_SERIES_KEY, "ts"], latest_first
        )
        is_open_or_recent = col("fecha_fin").isNull() | (
            col("fecha_fin") >= date_literal(dates[0])
        )
        alerts_df = read_active_rows(warehouse, STOCK_ALERTS).filter(is_open_or_recent)
        alerts_df = lookup_join(alerts_df, min_ts_df, _SERIES_KEY, "inner")
        stale_df = alerts_df.filter(resolved_at.isNull() | (resolved_at >= min_ts))
        already_low_df = stale_df.filter(col("ts") < min_ts).select(_READING_COLUMNS)
        readings_df = recent_df.select(_READING_COLUMNS).union(already_low_df)
        periods_df = find_low_stock_periods(readings_df, stage).withColumn(
            "fecha_fin", day_of("resuelta_en")
        )
        upsert_and_retract(warehouse, STOCK_ALERTS, stale_df, periods_df)
