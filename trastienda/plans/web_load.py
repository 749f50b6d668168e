"""Load web events. Purchase events mirror POS sales, so no event is written to the fact table."""

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trastienda.functions.records import first_failure_reason
from trastienda.functions.times import day_of
from trastienda.operators.dedup import subtract_distinct
from trastienda.operators.routing import filter_valid, rejected
from trastienda.session import run_concurrently
from trastienda.sources.systems import DELIVERY_COLUMN, WEB
from trastienda.tables.declaration import PeriodPartitioning, Field, Table
from trastienda.tables.feeds import ADD_TO_CART, PAGE_VIEW, PURCHASE, WEB_FEED
from trastienda.warehouse.quarantine import quarantine
from trastienda.warehouse.store import Warehouse
from trastienda.warehouse.watermarks import next_increment

WEB_EVENTS = Table(
    "web_eventos",
    "The valid events of the web shop, each once",
    (Field("fecha", "date", required=True), *WEB_FEED.fields),
    partitioning=PeriodPartitioning("fecha"),
    sort_by=("fecha", "session_id", "ts"),
)


def check_events(events: DataFrame) -> DataFrame:
    """Add an `error` column with each event's rejection reason; null if the event is valid."""
    event_type = col("event_type")
    error = first_failure_reason(
        (col("ts").isNull(), "ts es nulo"),
        (col("session_id").isNull(), "session_id es nulo"),
        (
            event_type.isNull() | ~event_type.isin(PAGE_VIEW, ADD_TO_CART, PURCHASE),
            "event_type invalido",
        ),
    )
    return events.withColumn("error", error)


def load_web_events(
    warehouse: Warehouse, feed: DataFrame, mark: datetime | None = None
) -> int:
    """Append the distinct valid events after the watermark and return the number of events read.

    Events have no key, so rejected events are quarantined with their delivery ID (`entrega`). An
    identical event in another delivery is a separate error, while reprocessing the same delivery
    adds no new errors.
    """
    feed = feed.select(_delivery_id(feed).alias(DELIVERY_COLUMN), *WEB_FEED.columns)
    with next_increment(warehouse, WEB, feed, mark) as increment:
        if increment.count:
            checked = check_events(increment.rows)
            events = (
                filter_valid(checked)
                .withColumn("fecha", day_of("ts"))
                .select(WEB_EVENTS.columns)
            )
            # Stored events only overlap after an interrupted run or with an earlier watermark.
            stored = warehouse.read(
                WEB_EVENTS, since=increment.mark and increment.mark.date()
            )
            run_concurrently(
                warehouse.spark,
                lambda: quarantine(warehouse, WEB, rejected(checked, feed.columns)),
                lambda: warehouse.append(WEB_EVENTS, subtract_distinct(events, stored)),
            )
    return increment.count


def _delivery_id(feed: DataFrame) -> Column:
    """Return the delivery column, falling back to the file path, then the earliest timestamp."""
    if DELIVERY_COLUMN in feed.columns:
        return col(DELIVERY_COLUMN)
    try:
        return feed.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return lit(feed.agg(F.min("ts").cast("string")).first()[0]).cast("string")
