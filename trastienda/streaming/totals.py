"""Running totals that each micro-batch increments exactly once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trastienda.scratch import staging
from trastienda.tables.declaration import Field, Table
from trastienda.warehouse.store import Warehouse

LAST_BATCH = Field(
    "microlote", "string", comment="The last micro-batch that wrote the row"
)


def increment_totals(
    warehouse: Warehouse,
    table: Table,
    increments_df: DataFrame,
    measure_columns: Sequence[str],
    batch_name: str,
    derived_columns: dict[str, Column] | None = None,
) -> None:
    """Idempotently add a micro-batch's `measure_columns` to the stored totals.

    `increments_df` must have one row per key. Stored rows already tagged with `batch_name` are
    skipped, so a retry applies only the increments that the interrupted attempt did not.
    `derived_columns` are computed from the updated totals.
    """
    batch_column = LAST_BATCH.name
    with staging(warehouse.spark) as stage:
        totals_df = stage(increments_df)
        if warehouse.has(table):
            totals_df = stage(
                warehouse.stored_versions(table, totals_df)
                .unionByName(totals_df, allowMissingColumns=True)
                .groupBy(
                    [
                        name
                        for name in increments_df.columns
                        if name not in measure_columns
                    ]
                )
                .agg(
                    *(F.sum(name).alias(name) for name in measure_columns),
                    F.max(batch_column).alias(batch_column)
                )
                .filter(~col(batch_column).eqNullSafe(batch_name))
            )
        warehouse.upsert(
            table,
            totals_df.withColumns(
                {batch_column: lit(batch_name), **(derived_columns or {})}
            ),
        )
