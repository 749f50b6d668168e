"""Helpers for comparing query results against reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from trastienda.catalog import load_reference_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                file_pattern = f"{path}/**/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: pa.Table, query_name: str, data_dir: str) -> None:
    assert_same_table(result, run_sql(load_reference_sql(query_name), data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(map(_values_match, row, expected_row)), (
            row,
            expected_row,
        )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
