"""Erase customer data from the warehouse and its feeds. Sales are retained but anonymized."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    schema_of_variant,
    to_json,
    transform_values,
    when,
    xxhash64,
)

from trastienda.files import exists
from trastienda.functions.money import money_sum
from trastienda.plans.customers import SEGMENT_HISTORY
from trastienda.plans.web_load import WEB_EVENTS
from trastienda.session import run_concurrently
from trastienda.sources.json_files import parse_strict_json
from trastienda.sources.parquet import read_path, read_table
from trastienda.tables.declaration import Field, SinglePartitioning, Table
from trastienda.tables.feeds import CRM_FEED, POS_FEED, WEB_FEED
from trastienda.tables.star import ANONYMOUS, CUSTOMERS, ERRORS, SALES
from trastienda.warehouse.store import Warehouse

PENDING_ERASURES = Table(
    "borrados_pendientes",
    "The customers whose erasure has begun and not ended",
    (Field("id_cliente", "bigint"),),
    key=("id_cliente",),
    partitioning=SinglePartitioning(),
)

# Fields of a rejected record that hold the customer ID, and all fields that hold personal data.
_CUSTOMER_FIELDS = ("id_cliente", "user_id")
_PERSONAL_FIELDS = (*_CUSTOMER_FIELDS, "nombre", "email")


@dataclass(frozen=True)
class ErasurePolicy:
    """Defines how to erase a customer's rows from a table.

    `customer` builds the customer ID expression and `blanks` builds the replacement values that
    anonymize a row. If `blanks` is None, matching rows are deleted.
    """

    customer: Callable[[], Column]
    blanks: Callable[[], dict[str, Column]] | None = None

    def marked(self, df: DataFrame, customers: DataFrame) -> DataFrame:
        """Add an `erased` flag. Null customer IDs are salted with a row hash to avoid join skew."""
        keyed_df = df.withColumn("customer", self.customer())
        salted_key = coalesce("customer", xxhash64(*df.columns[:3]))
        join_condition = (salted_key == col("erased")) & col("customer").isNotNull()
        joined_df = keyed_df.join(customers.toDF("erased"), join_condition, "left")
        return joined_df.withColumn("erased", col("erased").isNotNull())

    def erase(self, customers: DataFrame, df: DataFrame) -> DataFrame:
        flagged_df = self.marked(df, customers)
        is_erased = col("erased")
        if self.blanks is None:
            return flagged_df.filter(~is_erased).select(df.columns)
        for name, replacement in self.blanks().items():
            flagged_df = flagged_df.withColumn(
                name, when(is_erased, replacement).otherwise(col(name))
            )
        return flagged_df.select(df.columns)


def _delete_policy() -> ErasurePolicy:
    return ErasurePolicy(lambda: col("id_cliente"))


def _anonymize_policy(id_column: str, **extra_replacements: str) -> ErasurePolicy:
    replacements = {id_column: None, **extra_replacements}
    return ErasurePolicy(
        lambda: col(id_column),
        lambda: {c: lit(value) for c, value in replacements.items()},
    )


def _parse_error_record() -> Column:
    return parse_strict_json(col("registro_json"), "map<string, variant>")


def _extract_customer_id() -> Column:
    def bigint_or_null(value: Column) -> Column:
        return when(schema_of_variant(value) == "BIGINT", value.cast("bigint"))

    return coalesce(
        *(bigint_or_null(_parse_error_record()[name]) for name in _CUSTOMER_FIELDS)
    )


def _redact_error_record() -> dict[str, Column]:
    redacted = transform_values(
        _parse_error_record(), lambda name, v: when(~name.isin(*_PERSONAL_FIELDS), v)
    )
    return {"registro_json": to_json(redacted)}


FEED_POLICIES = {
    CRM_FEED: _delete_policy(),
    POS_FEED: _anonymize_policy("id_cliente"),
    WEB_FEED: _anonymize_policy("user_id"),
}
STAR_SCHEMA_POLICIES = {
    CUSTOMERS: _delete_policy(),
    SALES: _anonymize_policy("id_cliente", segmento_cliente=ANONYMOUS),
    ERRORS: ErasurePolicy(_extract_customer_id, _redact_error_record),
}
WAREHOUSE_POLICIES = STAR_SCHEMA_POLICIES | {
    WEB_EVENTS: _anonymize_policy("user_id"),
    SEGMENT_HISTORY: _delete_policy(),
}


def erase_customers(warehouse: Warehouse, feeds: str, customers: DataFrame) -> None:
    """Erase each `id_cliente` from the warehouse and from the feeds in the data folder `feeds`.

    Pending IDs are persisted until the erasure completes, so the next run resumes an interrupted
    one regardless of its own input. No deliveries may land between the two runs. Tables maintained
    by streaming jobs are not modified; rebuild them from the erased feeds.
    """
    warehouse.require_whole()
    warehouse.insert_new(PENDING_ERASURES, customers.select("id_cliente").dropna())
    pending_df = warehouse.read(PENDING_ERASURES)

    def erase_from_table(table: Table, trace: ErasurePolicy) -> None:
        affected_df = trace.marked(warehouse.read(table), pending_df).filter("erased")
        warehouse.rewrite(table, affected_df, partial(trace.erase, pending_df))

    run_concurrently(
        warehouse.spark,
        *(
            partial(erase_from_table, *table_policy)
            for table_policy in WAREHOUSE_POLICIES.items()
        ),
        *(
            partial(_erase_from_feed, feeds, pending_df, *feed_policy)
            for feed_policy in FEED_POLICIES.items()
        ),
    )
    warehouse.replace(PENDING_ERASURES, pending_df.limit(0))


def customer_totals(warehouse: Warehouse, feeds: str) -> DataFrame:
    """Return row counts and sales revenue per table, customer and segment, to verify an erasure."""
    spark, totals = warehouse.spark, []
    for table, policy in (STAR_SCHEMA_POLICIES | FEED_POLICIES).items():
        is_warehouse_table = table in STAR_SCHEMA_POLICIES
        df = (
            warehouse.read(table)
            if is_warehouse_table
            else read_table(spark, feeds, table)
        )
        segment_columns = [
            name for name in table.columns if name.startswith("segmento")
        ]
        grouped = df.groupBy(
            lit(table.name).alias("tabla"),
            policy.customer().alias("id_cliente"),
            coalesce(*segment_columns, lit(None).cast("string")).alias("segmento"),
        )
        amount = col("total_venta") if table is SALES else lit(0)
        totals.append(
            grouped.agg(count("*").alias("filas"), money_sum(amount).alias("suma"))
        )
    return reduce(DataFrame.union, totals)


def _erase_from_feed(
    feeds: str, customers: DataFrame, feed: Table, trace: ErasurePolicy
) -> None:
    """Erase customers from a feed.

    Feeds have no partitions to swap, so the result is fully staged before the feed is overwritten.
    """
    spark = customers.sparkSession
    path = f"{feeds}/{feed.name}.parquet"
    staging_path = f"{feeds}/_erasing/{feed.name}"

    def commit_staged_copy() -> None:
        read_path(spark, f"{staging_path}/rows", feed).write.parquet(path, "overwrite")
        spark.range(0).write.parquet(staging_path, "overwrite")

    if exists(spark, f"{staging_path}/rows/_SUCCESS"):
        commit_staged_copy()
    if exists(spark, path):
        feed_df = read_path(spark, path, feed)
        if not trace.marked(feed_df, customers).filter("erased").isEmpty():
            trace.erase(customers, feed_df).write.parquet(
                f"{staging_path}/rows", "overwrite"
            )
            commit_staged_copy()
