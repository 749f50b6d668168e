"""Validate a DataFrame against a table's declared constraints.

Checks return violations instead of raising. Each value check scans its input once, regardless of
the number of rules, and identifies rows by `locator`, which defaults to the table's first column.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    when,
)

from trastienda.functions import ColumnOrName
from trastienda.tables.declaration import MONEY, Field, ForeignKey, Table

_RANGE_VALUE_TYPE = "decimal(12,2)"
_SIZE_TYPE = "decimal(21,2)"


def exceeds_max_length(field: Field) -> Column:
    """Return whether a string exceeds the field's maximum length, in code points."""
    return length(field.name) > field.max_length


def overflows_type(field: Field) -> Column:
    """Return whether a number overflows the field's data type."""
    value = col(field.name)
    return value.isNotNull() & value.try_cast(field.type).isNull()


def is_out_of_range(field: Field) -> Column:
    value = col(field.name)
    below_min = lit(False) if field.minimum is None else value < field.minimum
    above_max = lit(False) if field.maximum is None else value > field.maximum
    return below_min | above_max


def is_outside_domain(field: Field) -> Column:
    return ~col(field.name).isin(*field.allowed)


def row_id(table: Table) -> Column:
    """Return the table's first column, aliased as `id_fila`."""
    return col(table.columns[0]).alias("id_fila")


def check_not_null(
    rows: DataFrame, table: Table, locator: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return one row per null in a key or required column."""
    fields = [
        field for field in table.fields if field.required or field.name in table.key
    ]
    return _find_violations(
        rows, table, locator, {f: col(f.name).isNull() for f in fields}
    )


def check_ranges(
    rows: DataFrame, table: Table, locator: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return one row per out-of-range number, with the value in `valor`."""
    fields = [f for f in table.fields if f.minimum is not None or f.maximum is not None]
    conditions = {field: is_out_of_range(field) for field in fields}
    return _find_violations(
        rows, table, locator, conditions, ("valor", _RANGE_VALUE_TYPE, _field_value)
    )


def check_domains(
    rows: DataFrame, table: Table, locator: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return one row per string outside its column's allowed values, with the value in `valor`."""
    conditions = {
        field: is_outside_domain(field) for field in table.fields if field.allowed
    }
    return _find_violations(
        rows, table, locator, conditions, ("valor", "string", _field_value)
    )


def check_type_bounds(
    rows: DataFrame, table: Table, locator: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return one row per oversized string or amount, with its length or value in `medida`."""
    conditions = {
        field: exceeds_max_length(field) for field in table.fields if field.max_length
    }
    conditions |= {
        field: overflows_type(field) for field in table.fields if field.type == MONEY
    }
    return _find_violations(
        rows, table, locator, conditions, ("medida", _SIZE_TYPE, _field_size)
    )


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row counts (`filas`), ignoring keys that contain a null."""
    counts = rows.dropna(subset=list(key)).groupBy(*key).agg(count("*").alias("filas"))
    return counts.filter(col("filas") > 1)


def find_orphan_keys(
    children: DataFrame, foreign_key: ForeignKey, parents: DataFrame
) -> DataFrame:
    """Return the non-null foreign key values that have no parent row, with their row counts."""
    fk_column = foreign_key.column
    # Use a left join: Spark may push an anti join below the aggregation and join every child row.
    parent_keys = parents.select(
        col(foreign_key.parent.key[0]).alias(fk_column), lit(1).alias("parent")
    )
    counts = (
        children.dropna(subset=[fk_column])
        .groupBy(fk_column)
        .agg(count("*").alias("filas"))
    )
    unmatched = counts.join(parent_keys, fk_column, "left").filter(
        col("parent").isNull()
    )
    return unmatched.select(
        lit(foreign_key.name).alias("restriccion"),
        col(fk_column).cast("string").alias("valor"),
        "filas",
    )


def _field_value(field: Field) -> Column:
    return col(field.name)


def _field_size(field: Field) -> Column:
    return length(field.name) if field.max_length else col(field.name)


def _find_violations(
    rows: DataFrame,
    table: Table,
    locator: Sequence[ColumnOrName],
    conditions: dict[Field, Column],
    detail_column: tuple[str, str, Callable[[Field], Column]] | None = None,
) -> DataFrame:
    """Return one row for each violation condition that an input row meets.

    `detail_column` is the name, data type and value function of an optional extra output column.
    """
    name, data_type, value_fn = detail_column or ("evidence", "string", _field_value)
    array_type = f"array<struct<columna string, {name} {data_type}>>"
    violation_structs = [
        when(
            condition,
            struct(
                lit(f.name).alias("columna"), value_fn(f).cast(data_type).alias(name)
            ),
        )
        for f, condition in conditions.items()
    ]
    violations = rows.filter(reduce(or_, conditions.values(), lit(False))).select(
        lit(table.name).alias("tabla"),
        *(locator or [row_id(table)]),
        inline(array_compact(array(violation_structs).cast(array_type))),
    )
    return violations if detail_column else violations.drop(name)
