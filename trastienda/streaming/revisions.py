"""Retraction of results invalidated by late data.

Retracted rows are soft-deleted (`vigente` = false) so downstream consumers can detect the change.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from trastienda.operators.dedup import first_per_key
from trastienda.scratch import staging
from trastienda.tables.declaration import Field, Table
from trastienda.warehouse.store import Warehouse

IS_ACTIVE = Field(
    "vigente", "boolean", comment="False once late data has overturned the row"
)


def upsert_and_retract(
    warehouse: Warehouse, table: Table, stale_df: DataFrame, updates_df: DataFrame
) -> None:
    """Upsert `updates_df` and retract the rows of `stale_df` that have no matching key in it."""
    versions_df = updates_df.withColumn(IS_ACTIVE.name, lit(True)).unionByName(
        stale_df.select(updates_df.columns).withColumn(IS_ACTIVE.name, lit(False))
    )
    latest_df = first_per_key(versions_df, table.match_key, [desc(IS_ACTIVE.name)])
    with staging(warehouse.spark) as stage:
        warehouse.upsert(table, stage(latest_df))


def read_active_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a table, excluding retracted rows."""
    return warehouse.read(table).filter(IS_ACTIVE.name).drop(IS_ACTIVE.name)
