"""Queries over a data folder's landed files. Corrupt records are quarantined in a working copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from trastienda.sources.audit import audit_files
from trastienda.sources.ingest import ingest_table
from trastienda.sources.parquet import read_table
from trastienda.sources.systems import CRM, POS, STOCK, WEB, Source
from trastienda.tables.feeds import LANDED_FILES, STOCK_ENTRY
from trastienda.warehouse.setup import create_working_copy


def scan_pos_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed POS files into typed records, keeping corrupt lines in `linea_corrupta`."""
    return _scan_csv(spark, folder, POS)


def scan_crm_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed CRM files into typed records, keeping corrupt lines in `linea_corrupta`."""
    return _scan_csv(spark, folder, CRM)


def scan_web_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed web logs into events, with a flagged row for each corrupt line or file."""
    derived_cols = {
        "num_items": array_size("items"),
        "corrupto": col("error").isNotNull(),
    }
    return (
        _scan(spark, folder, WEB)
        .withColumns(derived_cols)
        .drop("linea", "items", "error", "texto")
    )


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which landed files are empty, duplicated or filed under the wrong source."""
    return audit_files(read_table(spark, folder, LANDED_FILES))


def _scan(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    return ingest_table(
        create_working_copy(spark, folder),
        source,
        read_table(spark, folder, LANDED_FILES),
    )


def _scan_csv(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    parsed_df = _scan(spark, folder, source)
    return parsed_df.drop("linea", "error").withColumnRenamed("texto", "linea_corrupta")
