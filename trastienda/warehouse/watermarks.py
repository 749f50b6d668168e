"""Watermarks for incremental loads: the latest timestamp loaded from each source."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, struct

from trastienda.functions.times import timestamp_literal
from trastienda.operators.routing import extract_after_watermark
from trastienda.sources.systems import SOURCES, Source
from trastienda.tables.star import WATERMARKS
from trastienda.warehouse.store import Warehouse


@dataclass(frozen=True)
class Increment:
    """The feed rows after watermark `mark`, their count, and the watermark once they are loaded."""

    mark: datetime | None
    rows: DataFrame
    count: int
    next_mark: datetime | None


def seed_marks(warehouse: Warehouse) -> None:
    """Insert the initial watermark for each source that has none."""
    watermarks_df = _build_watermark_rows(
        warehouse, {source: source.first_mark for source in SOURCES}
    )
    warehouse.insert_new(WATERMARKS, watermarks_df)


def read_watermark(warehouse: Warehouse, source: Source) -> datetime | None:
    with warehouse.lock(WATERMARKS):
        row = warehouse.read(WATERMARKS).filter(col("fuente") == source.name).first()
    return row.ultimo_timestamp if row else None


def save_watermark(
    warehouse: Warehouse, source: Source, mark: datetime | None, row_count: int
) -> None:
    """Save a watermark and its extracted row count, only if it is later than the current one."""
    with warehouse.lock(WATERMARKS):
        current_mark = read_watermark(warehouse, source)
        if mark and (current_mark is None or mark > current_mark):
            watermark_df = _build_watermark_rows(warehouse, {source: mark})
            warehouse.replace_partitions(
                WATERMARKS,
                watermark_df.withColumn("registros_procesados", lit(row_count)),
            )


def progress(
    extracted_df: DataFrame, source: Source, mark: datetime | None
) -> DataFrame:
    """Return a single row with the extracted row count and the next watermark.

    Rows that the load later rejects also advance the watermark, as the error table retains them.
    """
    next_mark = greatest(F.max(source.time()), timestamp_literal(mark))
    return extracted_df.agg(
        F.count("*").alias("extraidos"), next_mark.alias("nuevo_watermark")
    )


def get_increment(feed: DataFrame, source: Source, mark: datetime | None) -> Increment:
    extracted_df = extract_after_watermark(feed, source.time(), mark)
    return Increment(mark, extracted_df, *progress(extracted_df, source, mark).first())


@contextmanager
def next_increment(
    warehouse: Warehouse, source: Source, feed: DataFrame, mark: datetime | None = None
) -> Iterator[Increment]:
    """Yield the increment after `mark` (default: the saved watermark) for the block to load.

    The watermark is saved only if the block succeeds. All writes in a load are idempotent, so a
    load interrupted at any point can be completed by rerunning it.
    """
    warehouse.require_whole()
    increment = get_increment(feed, source, mark or read_watermark(warehouse, source))
    yield increment
    if increment.next_mark != increment.mark:
        save_watermark(warehouse, source, increment.next_mark, increment.count)


def skip_to_end(warehouse: Warehouse, source: Source, feed: DataFrame) -> int:
    """Advance the watermark past a feed loaded by other means and return the skipped row count."""
    with next_increment(warehouse, source, feed) as increment:
        return increment.count


def _build_watermark_rows(
    warehouse: Warehouse, watermarks: dict[Source, datetime]
) -> DataFrame:
    structs = [
        struct(
            lit(source.name).alias("fuente"),
            timestamp_literal(mark).alias("ultimo_timestamp"),
        )
        for source, mark in watermarks.items()
    ]
    return warehouse.spark.tvf.inline(array(structs))
