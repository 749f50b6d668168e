"""Sessionize the web event stream into visits, split on inactivity gaps of over 30 minutes.

A session's events in the same half-hour slot always belong to one visit, so events are
pre-aggregated per slot and only the slots are sessionized. This limits skew: a session with a
third of all events still has at most 48 slots a day. A late event re-aggregates only one slot.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    md5,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from trastienda.functions.times import day_of, interval_literal, floor_timestamp
from trastienda.operators.dedup import first_per_key
from trastienda.operators.joins import lookup_join
from trastienda.scratch import Stage, staging
from trastienda.session import run_concurrently
from trastienda.streaming.revisions import IS_ACTIVE, upsert_and_retract
from trastienda.streaming.runner import Intake, read_arrivals, start
from trastienda.tables.declaration import (
    TIME,
    HashPartitioning,
    PeriodPartitioning,
    Field,
    Table,
)
from trastienda.tables.feeds import ADD_TO_CART, PAGE_VIEW, PURCHASE, WEB_FEED
from trastienda.warehouse.partitions import collect_distinct_dates
from trastienda.warehouse.store import Warehouse

INACTIVITY_GAP_MINUTES = 30

_LOGGED_COLUMNS = ("session_id", "ts", "event_type", "user_id")
_DETAIL_COLUMNS = [name for name in WEB_FEED.columns if name not in _LOGGED_COLUMNS]
_SLOT_KEY = ["session_id", "tramo"]
_EVENT_TYPE_BY_COUNT_COLUMN = {
    "vistas": PAGE_VIEW,
    "adiciones": ADD_TO_CART,
    "compras": PURCHASE,
}
_COUNT_COLUMNS = ("eventos", *_EVENT_TYPE_BY_COUNT_COLUMN)
_SUMMARY_FIELDS = (
    Field("session_id", "string"),
    Field("inicio", TIME),
    Field("fin", TIME),
    *(Field(name, "bigint") for name in _COUNT_COLUMNS),
    Field("user_id", "bigint"),
)

EVENT_LOG = Table(
    "eventos_vistos",
    "What visits need to know of each event. A repeated micro-batch repeats its rows",
    (
        Field("fecha", "date"),
        *(WEB_FEED.field(name) for name in _LOGGED_COLUMNS),
        Field(
            "huella",
            "binary",
            comment="MD5 of the other columns, by which copies are known",
        ),
    ),
    partitioning=PeriodPartitioning("fecha"),
    sort_by=("fecha", "session_id"),
)

SLOT_LOG = Table(
    "tramos_sesion",
    "Summaries per session and half hour. The one with the most events is current",
    (Field("fecha", "date"), Field("tramo", TIME), *_SUMMARY_FIELDS),
    partitioning=PeriodPartitioning("fecha"),
    subpartitioning=HashPartitioning("session_id"),
    sort_by=("fecha", "session_id"),
)

VISITS = Table(
    "visitas",
    "The visits of each session, including those that may still go on",
    (
        *_SUMMARY_FIELDS,
        Field("fecha_fin", "date", comment="Lets a read skip old visits"),
        IS_ACTIVE,
    ),
    key=("session_id", "inicio"),
    partitioning=PeriodPartitioning("inicio"),
    sort_by=("fin",),
)


def follow_visits(
    warehouse: Warehouse,
    landing: str,
    progress: str,
    every: str | None = None,
    intake: Intake = Intake(),
) -> StreamingQuery:
    """Start the stream that updates `VISITS` by event time. Late events may merge two visits."""
    stream_df = read_arrivals(warehouse.spark, landing, WEB_FEED, intake)
    events_df = stream_df.dropna(subset=["session_id", "ts"])
    return start(
        events_df,
        lambda batch_df, _: _process_events(warehouse, batch_df),
        progress,
        every,
    )


def summarize_slots(events_df: DataFrame) -> DataFrame:
    """Deduplicate events and aggregate them per session and slot (`tramo`)."""
    event_type = col("event_type")
    counts = [
        count_if(event_type == value).alias(name)
        for name, value in _EVENT_TYPE_BY_COUNT_COLUMN.items()
    ]
    by_slot = events_df.distinct().groupBy("fecha", *_SLOT_KEY)
    return by_slot.agg(
        *_summary_aggregates("ts", "ts"), count("*").alias("eventos"), *counts
    )


def sessionize_slots(slots_df: DataFrame) -> DataFrame:
    """Merge each session's slots into visits, splitting where the inactivity gap is exceeded."""
    window = Window.partitionBy("session_id").orderBy("tramo")
    gap = col("inicio") - lag("fin").over(window)
    return (
        slots_df.withColumn("starts_anew", gap > _max_inactivity_gap())
        .withColumn("visit", count_if("starts_anew").over(window))
        .groupBy("session_id", "visit")
        .agg(
            *_summary_aggregates("inicio", "fin"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .withColumn("fecha_fin", day_of("fin"))
        .drop("visit")
    )


def _process_events(warehouse: Warehouse, events_df: DataFrame) -> None:
    """Append events to the log, re-aggregate the affected slots and update their visits."""
    slot = floor_timestamp("ts", INACTIVITY_GAP_MINUTES).alias("tramo")
    derived_columns = {
        "fecha": day_of("ts"),
        "huella": unhex(md5(to_json(struct(*_DETAIL_COLUMNS)))),
    }
    with staging(warehouse.spark) as stage:
        affected_slots_df, _ = run_concurrently(
            warehouse.spark,
            lambda: stage(events_df.select("session_id", slot).distinct()),
            lambda: warehouse.append(EVENT_LOG, events_df.withColumns(derived_columns)),
        )
        if dates := collect_distinct_dates(affected_slots_df, "tramo"):
            event_log_df = warehouse.read_days(EVENT_LOG, dates).select("*", slot)
            slots_df = stage(
                summarize_slots(
                    lookup_join(event_log_df, affected_slots_df, _SLOT_KEY, "semi")
                )
            )
            _update_visits(warehouse, slots_df, dates[0], stage)


def _update_visits(
    warehouse: Warehouse, slots_df: DataFrame, min_date: date, stage: Stage
) -> None:
    """Append slots to the log and recompute each session from its earliest affected visit."""
    min_ts_df = slots_df.groupBy("session_id").agg(F.min("inicio").alias("desde"))
    recent_df = warehouse.read(VISITS).filter(
        col("fecha_fin") >= min_date - timedelta(days=1)
    )
    is_affected = col("desde") - col("fin") <= _max_inactivity_gap()
    stale_df, _ = run_concurrently(
        warehouse.spark,
        lambda: stage(recent_df.join(min_ts_df, "session_id").filter(is_affected)),
        lambda: warehouse.append(SLOT_LOG, slots_df),
    )
    start_times_df = slots_df.select("session_id", "inicio").union(
        stale_df.select("session_id", "inicio")
    )
    first_slot = floor_timestamp(F.min("inicio"), INACTIVITY_GAP_MINUTES).alias(
        "first_slot"
    )
    slot_versions_df = (
        warehouse.read_onward(SLOT_LOG, start_times_df, "inicio")
        .join(start_times_df.groupBy("session_id").agg(first_slot), "session_id")
        .filter(col("tramo") >= col("first_slot"))
    )
    latest_slots_df = first_per_key(slot_versions_df, _SLOT_KEY, [desc("eventos")])
    upsert_and_retract(warehouse, VISITS, stale_df, sessionize_slots(latest_slots_df))


def _summary_aggregates(start_column: str, end_column: str) -> list[Column]:
    return [
        F.min(start_column).alias("inicio"),
        F.max(end_column).alias("fin"),
        F.min("user_id").alias("user_id"),
    ]


def _max_inactivity_gap() -> Column:
    return interval_literal(timedelta(minutes=INACTIVITY_GAP_MINUTES))
