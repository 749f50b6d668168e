"""Ingestion of landed files into feeds for loading. Corrupt records go to the error table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from trastienda.operators.routing import filter_valid, rejected
from trastienda.scratch import checkpoint
from trastienda.sources import csv_files, json_files
from trastienda.sources.landing import ARRIVAL_ORDER, filter_files_by_source
from trastienda.sources.systems import CRM, DELIVERY_COLUMN, POS, STOCK, WEB, Source
from trastienda.warehouse.quarantine import quarantine
from trastienda.warehouse.store import Warehouse

_FOLDER_READERS = {
    POS: csv_files.read_pos_csv,
    CRM: csv_files.read_crm_csv,
    WEB: json_files.read_web_json,
    STOCK: json_files.read_inventory_json,
}
_FILE_PARSERS = {
    POS: csv_files.parse_pos_files,
    CRM: csv_files.parse_crm_files,
    WEB: json_files.parse_web_files,
    STOCK: json_files.parse_inventory_files,
}


def ingest_folder(warehouse: Warehouse, source: Source, landing_dir: str) -> DataFrame:
    """Parse a source's landing folder and quarantine the rows that have an `error`."""
    return _quarantine_corrupt_rows(
        warehouse, source, _FOLDER_READERS[source](warehouse.spark, landing_dir)
    )


def ingest_table(
    warehouse: Warehouse, source: Source, landed_files: DataFrame
) -> DataFrame:
    """Like `ingest_folder`, but read the source's files from a table of landed files."""
    return _quarantine_corrupt_rows(
        warehouse,
        source,
        _FILE_PARSERS[source](filter_files_by_source(landed_files, source)),
    )


def to_feed_rows(scanned: DataFrame, source: Source) -> DataFrame:
    """Project the valid parsed rows onto the source's feed schema.

    A struct of file ID and line number replaces the feed's arrival sequence number. It sorts the
    same way and provides lineage for records rejected downstream. Feeds without a sequence number
    get the file ID as their delivery ID.
    """
    valid_df = filter_valid(scanned)
    for key_col in source.feed.key:
        valid_df = valid_df.withColumn(key_col, struct(_arrival_order_columns(scanned)))
    delivery_cols = (
        [] if source.feed.key else [col("id_archivo").alias(DELIVERY_COLUMN)]
    )
    return valid_df.select(
        *(c for c in source.feed.columns if c in valid_df.columns), *delivery_cols
    )


def quarantine_unreadable(
    warehouse: Warehouse, source: Source, scanned: DataFrame
) -> None:
    """Quarantine the parsed rows that have an `error`. Fails if a table swap is incomplete."""
    warehouse.require_whole()
    quarantine(
        warehouse,
        source,
        rejected(scanned, [*_arrival_order_columns(scanned), "texto"]),
    )


def _quarantine_corrupt_rows(
    warehouse: Warehouse, source: Source, parsed_df: DataFrame
) -> DataFrame:
    checkpointed_df = checkpoint(parsed_df)
    quarantine_unreadable(warehouse, source, checkpointed_df)
    return checkpointed_df


def _arrival_order_columns(scanned: DataFrame) -> list[str]:
    return [name for name in ARRIVAL_ORDER if name in scanned.columns]
