"""Monetary expressions. Amounts stay exact decimals; only ratios use floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, zeroifnull

from trastienda.functions import ColumnOrName, as_column
from trastienda.tables.declaration import MONEY_TOTAL

# For sums of quantity times price, which are not bounded by any column's precision.
WIDE_DECIMAL_TYPE = "decimal(38,2)"


def line_total() -> Column:
    """Return `cantidad * precio_unitario`, in a decimal type wide enough not to overflow."""
    return col("cantidad") * col("precio_unitario")


def money_sum(amount: ColumnOrName, result_type: str = MONEY_TOTAL) -> Column:
    """Sum the amounts, treating nulls as 0."""
    return zeroifnull(F.sum(amount)).cast(result_type)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is null or 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
