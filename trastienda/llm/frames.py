"""Helpers for adding result columns to document DataFrames with arbitrary schemas."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trastienda.llm.arrays import slice_by_size
from trastienda.scratch import Stage, staging

# Words are delimited by ASCII whitespace.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies a document, even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "digest")

# Spark's default limit suits short rows. With full documents it uses hundreds of MB per worker.
ARROW_BATCH_BYTES = 1 << 22

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless a limit is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


@contextmanager
def steps(spark: SparkSession) -> Iterator[Stage]:
    """Wrap `staging` for multi-step jobs, letting Spark delete each written step's shuffle files."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with staging(spark) as stage:
            yield stage
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def document_key_columns() -> list[Column]:
    """Return the column expressions that make up `DOCUMENT_KEY`."""
    return [col("doc_id"), xxhash64(text_or_empty()).alias("digest")]


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per element inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of `df` that are not in `names`, ignoring case."""
    excluded = {name.lower() for name in names}
    escaped_names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return [col(f"`{name}`") for name in escaped_names]


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once regardless of downstream use."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), inline(array(struct_col)))


def join_on_document_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` onto `docs` by `DOCUMENT_KEY`, using null-safe equality.

    `results` must have at most one row per key. Unmatched documents get nulls.
    """
    result_names = [name for name in results.columns if name not in DOCUMENT_KEY]
    struct_name = unique_column_name(docs, "found")
    struct_col = col(struct_name)
    join_condition = [
        key.eqNullSafe(struct_col[name])
        for key, name in zip(document_key_columns(), DOCUMENT_KEY)
    ]
    joined = docs.join(
        results.select(struct("*").alias(struct_name)), join_condition, "left"
    )
    return joined.select(
        *columns_except(docs, result_names),
        *(struct_col[name].alias(name) for name in result_names),
    )


def make_batched_udf(
    kernel: Callable[[pa.Array], pa.StructArray | list[tuple]],
    schema_ddl: str,
    batch_size: int = 1 << 21,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `kernel` on batches of about `batch_size` bytes or list items.

    The kernel must return one record matching `schema_ddl` for each input value.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_size(batch, batch_size):
                records = kernel(batch[batch_slice])
                yield (
                    records
                    if isinstance(records, pa.Array)
                    else pa.array(records, arrow_type)
                )
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply, schema)
