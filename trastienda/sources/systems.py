"""The source systems that feed the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col

from trastienda.functions.times import parse_pos_timestamp
from trastienda.tables.declaration import TIME, Table
from trastienda.tables.feeds import CRM_FEED, INVENTORY_FEED, POS_FEED, WEB_FEED

# Optional column that identifies each row's delivery in feeds without sequence numbers.
DELIVERY_COLUMN = "entrega"


@dataclass(frozen=True)
class Source:
    """A source system.

    Attributes:
        name: Identifier used in the watermarks, the error table and the landing directories.
        time: Returns the event-time expression, which is null for rows without a valid timestamp.
        first_mark: Initial watermark for a new warehouse.
    """

    name: str
    feed: Table
    time: Callable[[], Column]
    first_mark: datetime


POS = Source(
    "pos_ventas",
    POS_FEED,
    lambda: parse_pos_timestamp("created_at"),
    datetime(2025, 1, 15, 10),
)
WEB = Source("web_logs", WEB_FEED, lambda: col("ts"), datetime(2025, 1, 15))
STOCK = Source("inventario", INVENTORY_FEED, lambda: col("ts"), datetime(2025, 1, 14))
CRM = Source(
    "crm", CRM_FEED, lambda: col("fecha_actualizacion").cast(TIME), datetime(2025, 1, 8)
)

SOURCES = (POS, WEB, STOCK, CRM)
