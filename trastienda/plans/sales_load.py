"""Load point-of-sale (POS) records into the sales fact table."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, greatest, when

from trastienda.functions.retail import content_hash
from trastienda.functions.times import timestamp_literal
from trastienda.operators.dedup import find_duplicate_keys_if_small, settle_repeats
from trastienda.operators.joins import can_broadcast_text
from trastienda.operators.routing import extract_after_watermark, rejected
from trastienda.plans.crosswalk import active_mappings
from trastienda.plans.customers import stub_customers
from trastienda.plans.sales_transform import (
    UPDATABLE_COLUMNS,
    check_sales,
    conform_staged_sales,
    first_arrivals,
)
from trastienda.scratch import Stage, checkpoint, staging
from trastienda.session import run_concurrently
from trastienda.sources.csv_files import read_pos_csv
from trastienda.sources.ingest import to_feed_rows, quarantine_unreadable
from trastienda.sources.systems import POS
from trastienda.tables.star import CROSSWALK, CUSTOMERS, SALES, STORES, POS_CODE_SYSTEM
from trastienda.warehouse.calendar import cover_sales
from trastienda.warehouse.quarantine import quarantine
from trastienda.warehouse.store import CODEC, Warehouse
from trastienda.warehouse.watermarks import save_watermark, read_watermark


@dataclass(frozen=True)
class LoadReport:
    """Record counts and watermark of a load. Each record is loaded, rejected or a duplicate."""

    extracted: int
    loaded: int
    rejected: int
    duplicates: int
    watermark: datetime | None


def load_sales(
    warehouse: Warehouse, feed: DataFrame, mark: datetime | None = None
) -> LoadReport:
    """Load the POS records after `mark` (default: the saved watermark) and advance the watermark.

    Invalid records are quarantined in the error table. The first valid record of each sale is
    upserted. An interrupted run can be completed by rerunning it.
    """
    return load_after_watermark(warehouse, feed, mark or read_watermark(warehouse, POS))


def load_sales_folder(warehouse: Warehouse, landing_dir: str) -> LoadReport:
    """Load the CSV files in a landing directory with `load_sales_lines`."""
    return load_sales_lines(warehouse, read_pos_csv(warehouse.spark, landing_dir))


def load_sales_lines(warehouse: Warehouse, lines: DataFrame) -> LoadReport:
    """Load parsed POS lines with `load_all_sales` and concurrently quarantine the corrupt ones.

    Lines are not filtered by watermark, so a rerun completes whichever step was interrupted.
    """
    checkpointed_lines = checkpoint(lines)
    report, _ = run_concurrently(
        warehouse.spark,
        partial(load_all_sales, warehouse, to_feed_rows(checkpointed_lines, POS)),
        partial(quarantine_unreadable, warehouse, POS, checkpointed_lines),
    )
    return report


def load_all_sales(warehouse: Warehouse, feed: DataFrame) -> LoadReport:
    """Run a full load of the feed, regardless of event time, and save the watermark."""
    return load_after_watermark(warehouse, feed, None)


def check_sales_against_warehouse(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Run `check_sales` against the warehouse's current crosswalk and stores.

    The broadcast is explicit because Spark would estimate the size of the POS mappings from the
    whole crosswalk and shuffle the feed prematurely.
    """
    crosswalk = warehouse.read(CROSSWALK)
    if can_broadcast_text(active_mappings(crosswalk, POS_CODE_SYSTEM)):
        crosswalk = broadcast(crosswalk)
    return check_sales(raw, crosswalk, warehouse.read(STORES))


def stage_checked_sales(
    warehouse: Warehouse, raw: DataFrame, stage: Stage
) -> DataFrame:
    """Stage the output of `check_sales_against_warehouse`.

    Only rejected records retain their raw timestamp and product code.
    """
    is_rejected = col("error").isNotNull()
    raw_columns = {
        name: when(is_rejected, col(name)) for name in ("created_at", "id_producto")
    }
    return stage(check_sales_against_warehouse(warehouse, raw).withColumns(raw_columns))


def stage_sales(facts: DataFrame, stage: Stage) -> DataFrame:
    """Stage newly conformed fact rows. The hash is half their size, so it is recomputed on read."""
    return stage(facts.drop("dedup_hash")).withColumn("dedup_hash", content_hash())


def add_missing_parents(warehouse: Warehouse, sales: DataFrame) -> None:
    """Insert the missing customer and calendar rows that `sales` references.

    Call this before writing the sales to avoid orphaned foreign keys.
    """
    run_concurrently(
        warehouse.spark,
        partial(stub_customers, warehouse, sales),
        partial(cover_sales, warehouse, sales),
    )


def apply_sales_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Apply a change set to the fact table, computing missing insert hashes after the shuffle."""
    warehouse.apply(
        SALES, changes, {"dedup_hash": coalesce("dedup_hash", content_hash())}
    )


def upsert_sales(warehouse: Warehouse, sales: DataFrame) -> None:
    """Upsert the output of `stage_sales` into the fact table."""
    sales = sales.drop("dedup_hash")
    with ExitStack() as stack:
        changes, _ = run_concurrently(
            warehouse.spark,
            partial(
                stack.enter_context,
                warehouse.compare(SALES, sales, UPDATABLE_COLUMNS, brief=True),
            ),
            partial(add_missing_parents, warehouse, sales),
        )
        apply_sales_changes(warehouse, changes)


def load_after_watermark(
    warehouse: Warehouse,
    feed: DataFrame,
    mark: datetime | None,
    upsert: Callable[[Warehouse, DataFrame], object] = upsert_sales,
) -> LoadReport:
    """Quarantine invalid records after `mark`, `upsert` the fact rows and save the new watermark.

    The feed is read and validated once. Counts, errors and sales all derive from that staged copy.
    """
    spark = warehouse.spark
    warehouse.require_whole()
    with staging(spark, CODEC) as stage:
        checked = stage_checked_sales(
            warehouse, extract_after_watermark(feed, POS.time(), mark), stage
        )
        if checked.isEmpty():
            return LoadReport(0, 0, 0, 0, mark)

        def load_valid_records() -> int:
            valid = checked.filter(col("error").isNull())
            duplicate_keys = find_duplicate_keys_if_small(valid, ["id_venta"], stage)
            deduplicated = settle_repeats(valid, duplicate_keys, first_arrivals)
            facts = conform_staged_sales(deduplicated, warehouse.read(CUSTOMERS))
            sales = stage_sales(facts, stage)
            return run_concurrently(
                spark, sales.count, partial(upsert, warehouse, sales)
            )[0]

        loaded, errors, (extracted, next_watermark) = run_concurrently(
            spark,
            load_valid_records,
            partial(quarantine, warehouse, POS, rejected(checked, feed.columns)),
            checked.agg(
                count("*"), greatest(F.max("momento"), timestamp_literal(mark))
            ).first,
        )
    if next_watermark != mark:
        save_watermark(warehouse, POS, next_watermark, extracted)
    return LoadReport(
        extracted, loaded, errors, extracted - loaded - errors, next_watermark
    )
