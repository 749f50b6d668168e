"""Streaming change data capture (CDC) for CRM customers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import StreamingQuery

from trastienda.functions.records import first_failure_reason
from trastienda.operators.routing import filter_valid, rejected
from trastienda.plans.customers import identity_rules
from trastienda.scratch import staging
from trastienda.session import run_concurrently
from trastienda.sources.systems import CRM
from trastienda.streaming.runner import Intake, read_arrivals, start
from trastienda.tables.declaration import HashPartitioning, Field, Table
from trastienda.tables.feeds import CRM_FEED, CRM_RECORD
from trastienda.warehouse.quarantine import quarantine
from trastienda.warehouse.store import Warehouse

CURRENT_CUSTOMERS = Table(
    "clientes_actuales",
    "Each customer's latest CRM version, as it was sent",
    (
        *CRM_RECORD.fields,
        Field("num_filas", "bigint", comment="Versions received so far"),
    ),
    key=("id_cliente",),
    partitioning=HashPartitioning("id_cliente"),
    sort_by=("id_cliente",),
)


def follow_customers(
    warehouse: Warehouse,
    landing: str,
    progress: str,
    every: str | None = None,
    intake: Intake = Intake(),
) -> StreamingQuery:
    """Start the stream that upserts each customer's latest version into `CURRENT_CUSTOMERS`.

    A late-arriving older version never overwrites a newer one. Each row with a missing id or date
    is grouped separately, so it is quarantined by the same query and under the same checkpoint.
    """
    error = first_failure_reason(*identity_rules())
    version = struct("fecha_actualizacion", "seq", "nombre", "email", "segmento")
    latest_df = (
        read_arrivals(warehouse.spark, landing, CRM_FEED, intake)
        .groupBy("id_cliente", when(error.isNotNull(), col("seq")).alias("set_aside"))
        .agg(F.max(version).alias("version"), count("*").alias("num_filas"))
        .select("id_cliente", "version.*", "num_filas")
        .withColumn("error", error)
    )
    return start(
        latest_df,
        lambda batch_df, _: _upsert_customers(warehouse, batch_df),
        progress,
        every,
    )


def _upsert_customers(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Upsert the valid rows of a micro-batch and quarantine the rest.

    The batch is staged so that state is updated only once and adaptive query execution applies.
    """
    with staging(warehouse.spark) as stage:
        changes_df = stage(batch_df)
        run_concurrently(
            warehouse.spark,
            partial(quarantine, warehouse, CRM, rejected(changes_df, CRM_FEED.columns)),
            partial(warehouse.upsert, CURRENT_CUSTOMERS, filter_valid(changes_df)),
        )
