"""Helpers for building small DataFrames and collecting results as Python values."""

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trastienda.tables.declaration import Table
from trastienda.warehouse.store import Warehouse


def make_arrow_table(
    table_or_ddl: Table | str, rows: Sequence[tuple | dict]
) -> pa.Table:
    """Build an Arrow table using a table's schema or a DDL string. Omitted columns are null."""
    schema = to_arrow_schema(
        StructType.fromDDL(
            table_or_ddl if isinstance(table_or_ddl, str) else table_or_ddl.schema
        )
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, *rows: tuple | dict
) -> DataFrame:
    ddl = table_or_ddl if isinstance(table_or_ddl, str) else table_or_ddl.schema
    return spark.createDataFrame(make_arrow_table(table_or_ddl, rows), ddl)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars for a single column, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    sorted_rows = sorted(
        selected_df.collect(), key=lambda row: [(v is not None, v) for v in row]
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in sorted_rows]


def get_table_dir(warehouse: Warehouse, table: Table | None = None) -> Path:
    return Path(
        (warehouse.path(table) if table else warehouse.location).removeprefix("file:")
    )


def list_data_files(warehouse: Warehouse, table: Table | None = None) -> set[str]:
    """List the Parquet files of one table, or of all tables. Writes never reuse a file name."""
    root = get_table_dir(warehouse, table)
    assert root.is_dir()
    return {str(path.relative_to(root)) for path in root.rglob("part-*.parquet")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After `collect`, this is the final plan that was executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def new_session_with_conf(
    spark: SparkSession, overrides: dict[str, object]
) -> SparkSession:
    """Create a separate session with the given config overrides."""
    session = spark.newSession()
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session
