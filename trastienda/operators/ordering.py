"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned and checkpointed, so a retried task sees the same partition boundaries.
Only per-partition totals are collected. Each partition is then offset by the sum of earlier ones.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
)
from pyspark.sql.types import ArrayType, DataType

from trastienda.functions import ColumnOrName
from trastienda.scratch import checkpoint

# Number of low bits that `monotonically_increasing_id` uses for the position within a partition.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order: Sequence[ColumnOrName] = (),
    after: Column | int = 0,
) -> DataFrame:
    """Add consecutive row numbers starting at `after + 1`, by `order` or in the existing order."""
    positioned = _add_partition_positions(df, order)
    offset, _ = _partition_offsets_and_totals(positioned, {output_col: lit(1)})[
        output_col
    ]
    numbered = positioned.withColumn(output_col, offset + col("_position") + 1 + after)
    return numbered.drop("_range", "_position")


def add_running_totals(
    df: DataFrame, order: Sequence[ColumnOrName], measures: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each entry in `measures`.

    Each also gets a `NAME_total` column with the grand total. The values must not be null.
    """
    positioned = _add_partition_positions(df, order)
    running_window = Window.partitionBy("_range").orderBy("_position")
    new_columns = {}
    for name, (offset, grand_total) in _partition_offsets_and_totals(
        positioned, measures
    ).items():
        new_columns[name] = offset + F.sum(measures[name]).over(running_window)
        new_columns[f"{name}_total"] = grand_total
    return positioned.withColumns(new_columns).drop("_range", "_position")


def sort_report(
    report: DataFrame,
    measure: str,
    tiebreakers: Sequence[str] = (),
    descending: bool = True,
) -> DataFrame:
    """Sort a report by `measure`, then by `tiebreakers` ascending. Nulls rank as the highest."""
    measure_order = desc_nulls_first(measure) if descending else asc_nulls_last(measure)
    return report.orderBy(
        measure_order, *(asc_nulls_last(name) for name in tiebreakers)
    )


def _add_partition_positions(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add and checkpoint each row's partition ID (`_range`) and `_position` in it, both 0-based."""
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position = monotonically_increasing_id() % 2**_POSITION_BITS
    return checkpoint(
        df.withColumns({"_range": spark_partition_id(), "_position": position})
    )


def _partition_offsets_and_totals(
    positioned: DataFrame, measures: Mapping[str, ColumnOrName]
) -> dict[str, tuple[Column, Column]]:
    """Return each measure's sum over the partitions preceding a row, and its grand total."""
    partition_sums = positioned.groupBy("_range").agg(
        *(F.sum(measures[name]).alias(name) for name in measures)
    )
    by_partition = {row["_range"]: row for row in partition_sums.collect()}
    partition_ids = range(max(by_partition, default=0) + 1)
    offsets_and_totals = {}
    for name in measures:
        subtotals = [
            by_partition[pid][name] if pid in by_partition else 0
            for pid in partition_ids
        ]
        offsets = _array_literal(
            list(accumulate(subtotals, initial=0)), partition_sums.schema[name].dataType
        )
        offsets_and_totals[name] = offsets[col("_range")], offsets[len(subtotals)]
    return offsets_and_totals


def _array_literal(numbers: Sequence[int | Decimal], element_type: DataType) -> Column:
    """Build a constant array from a single string literal, avoiding one expression per element."""
    return split(lit(",".join(map(str, numbers))), ",").cast(ArrayType(element_type))
