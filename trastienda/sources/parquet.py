"""Parquet readers that apply each table's declared schema instead of inferring it."""

from pyspark.sql import DataFrame, SparkSession

from trastienda.swaps import require_whole
from trastienda.tables.declaration import Table


def read_path(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read `table` from a Parquet path. Fails if an interrupted rewrite left it incomplete."""
    require_whole(spark, path)
    return spark.read.schema(table.schema).parquet(path).selectExpr(*table.columns)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `table` from `NAME.parquet` in a data folder, such as a warehouse."""
    return read_path(spark, f"{folder}/{table.name}.parquet", table)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, folder, table) for table in tables]
