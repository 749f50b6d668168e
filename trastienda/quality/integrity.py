"""Check all of a warehouse's declared constraints in a single report."""

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from trastienda.quality import constraints
from trastienda.tables.declaration import Table

_VALUE_CHECKS = {
    "nulo": constraints.check_not_null,
    "rango": constraints.check_ranges,
    "dominio": constraints.check_domains,
    "tamano": constraints.check_type_bounds,
}


def build_integrity_report(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the violating rows (`filas`) per table, rule type (`regla`) and column.

    `tables` must include every table referenced by a foreign key. The report is empty if there are
    no violations.
    """
    rule_results = [
        violations.select(lit(table.name).alias("tabla"), lit(rule).alias("regla"), "*")
        for table in tables
        for rule, violations in _iter_violations(tables, table)
    ]
    grouped = reduce(DataFrame.unionByName, rule_results).groupBy(
        "tabla", "regla", "columna"
    )
    return grouped.agg(F.sum("filas").alias("filas"))


def _iter_violations(
    tables: Mapping[Table, DataFrame], table: Table
) -> Iterator[tuple[str, DataFrame]]:
    """Yield (rule type, violations) pairs, where violations has columns `columna` and `filas`."""
    rows = tables[table]
    for rule, check in _VALUE_CHECKS.items():
        yield rule, check(rows, table).select("columna", lit(1).alias("filas"))
    for key in filter(None, (table.key, table.natural_key)):
        duplicates = constraints.find_duplicate_keys(rows, key)
        yield "unicidad", duplicates.select(
            lit(",".join(key)).alias("columna"), "filas"
        )
    for foreign_key in table.foreign_keys:
        orphans = constraints.find_orphan_keys(
            rows, foreign_key, tables[foreign_key.parent]
        )
        yield "clave_foranea", orphans.select(
            lit(foreign_key.column).alias("columna"), "filas"
        )
