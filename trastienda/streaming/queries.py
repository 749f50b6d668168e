"""Backfill the streaming jobs from the feeds in a data directory, without modifying it.

Each feed is replayed in splits, with a job restart between them, and the final table is returned.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trastienda.scratch import scratch_folder
from trastienda.sources.parquet import read_table
from trastienda.streaming import customers, sales, stock, visits
from trastienda.streaming.revisions import read_active_rows
from trastienda.tables.declaration import Table
from trastienda.tables.feeds import CRM_FEED, INVENTORY_FEED, POS_FEED, WEB_FEED
from trastienda.tables.star import CROSSWALK, CUSTOMERS, ERRORS, SALES, STORES
from trastienda.warehouse.setup import create_working_copy
from trastienda.warehouse.store import Warehouse

SOURCE_SPLIT_COUNT = 2
