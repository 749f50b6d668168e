"""Update individual attributes of existing stores, products, mappings and calendar days."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    map_contains_key,
    map_from_entries,
    struct,
    when,
)

from trastienda.functions.records import ValidationRule, first_failure_reason
from trastienda.functions.times import timestamp_literal
from trastienda.operators.joins import lookup_join
from trastienda.operators.routing import rejected
from trastienda.plans.catalog_load import (
    MISSING_VALUE_ERROR,
    TOO_LONG_ERROR,
    UNKNOWN_PRODUCT_ERROR,
)
from trastienda.quality.constraints import (
    is_outside_domain,
    is_out_of_range,
    exceeds_max_length,
)
from trastienda.scratch import checkpoint
from trastienda.tables.declaration import Field, GeneratedDefault, Table
from trastienda.tables.star import CALENDAR, CROSSWALK, PRODUCTS, STORES
from trastienda.warehouse.quarantine import quarantine
from trastienda.warehouse.store import Warehouse

UPDATABLE_TABLES = (STORES, PRODUCTS, CROSSWALK, CALENDAR)

CHANGE_REQUESTS = Table(
    "solicitudes_cambio",
    "Requests to set one column of one dimension row",
    (
        Field("tabla", "string"),
        Field("id_fila", "string", comment="The row's first column, as text"),
        Field("columna", "string"),
        Field("valor", "string", comment="The new value as text, or null to clear it"),
    ),
    key=("tabla", "id_fila", "columna"),
)

_CELL_KEY = CHANGE_REQUESTS.match_key


def update_dimensions(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Apply `CHANGE_REQUESTS`, and quarantine those that match no row or violate a constraint.

    Keys and load times are immutable. Identical requests are deduplicated, and conflicting ones
    are all rejected. Returns each request's `antes` and `despues` values as strings, and its
    `resultado`: `actualizado`, `sin_cambio` or `rechazado`. Applying requests is idempotent.
    """
    warehouse.require_whole()
    requests = requests.select(CHANGE_REQUESTS.columns).distinct()
    request_counts = requests.groupBy(_CELL_KEY).agg(count("*").alias("offers"))
    requests = checkpoint(lookup_join(requests, request_counts, _CELL_KEY))
    unknown_table_requests = requests.filter(
        _is_unknown_name("tabla", UPDATABLE_TABLES)
    )
    validated_dfs = [
        _validate_requests(warehouse, t, requests.filter(col("tabla") == t.name))
        for t in UPDATABLE_TABLES
    ]
    validated_dfs.append(
        unknown_table_requests.selectExpr(
            *_CELL_KEY, "valor", "NULL", "NULL", "'tabla desconocida'"
        )
    )
    status = first_failure_reason(
        (col("error").isNotNull(), "rechazado"),
        (expr("antes <=> despues"), "sin_cambio"),
    ).otherwise("actualizado")
    results = checkpoint(
        reduce(DataFrame.union, validated_dfs).withColumn("resultado", status)
    )

    quarantine(warehouse, CHANGE_REQUESTS, rejected(results, CHANGE_REQUESTS.columns))
    changes = results.filter(col("resultado") == "actualizado")
    for table in UPDATABLE_TABLES:
        _apply_changes(warehouse, table, changes.filter(col("tabla") == table.name))
    return results.select(*_CELL_KEY, "antes", "despues", "resultado")


def _validate_requests(
    warehouse: Warehouse, table: Table, requests: DataFrame
) -> DataFrame:
    """Return each request with its before and after values and its `error`, if any."""
    fields = _get_updatable_fields(table)
    stored = warehouse.read(table).select(_row_id(table), struct("*").alias("stored"))
    products = warehouse.read(PRODUCTS).selectExpr(
        "sku_unificado AS valor", "true AS listed"
    )
    parsed = lookup_join(
        lookup_join(requests, stored, ["id_fila"]), products, ["valor"]
    ).withColumns(
        {
            field.name: when(_targets_field(field), col("valor").try_cast(field.type))
            for field in fields
        }
    )
    old_value, requested_value = (
        coalesce(
            *(
                when(_targets_field(f), col(prefix + f.name).cast("string"))
                for f in fields
            )
        )
        for prefix in ("stored.", "")
    )
    error = first_failure_reason(
        (col("stored").isNull(), "fila desconocida"),
        (_is_unknown_name("columna", fields), "columna no modificable"),
        (col("offers") > 1, "solicitudes contradictorias"),
        (col("valor").isNotNull() & requested_value.isNull(), "valor ilegible"),
        *(
            (_targets_field(field) & violated, reason)
            for field in fields
            for violated, reason in _build_field_rules(field)
        ),
    )
    new_value = when(col("error").isNull(), requested_value).otherwise(old_value)
    return parsed.withColumn("error", error).select(
        *_CELL_KEY,
        "valor",
        old_value.alias("antes"),
        new_value.alias("despues"),
        "error",
    )


def _build_field_rules(field: Field) -> list[ValidationRule]:
    rules = [(is_out_of_range(field), "valor fuera de rango")]
    if field.required:
        rules.append((isnull(field.name), MISSING_VALUE_ERROR))
    if field.max_length:
        rules.append((exceeds_max_length(field), TOO_LONG_ERROR))
    if field.allowed:
        rules.append((is_outside_domain(field), "valor no permitido"))
    if field.name == "sku_unificado":
        rules.append((isnull("listed"), UNKNOWN_PRODUCT_ERROR))
    return rules


def _apply_changes(warehouse: Warehouse, table: Table, changes: DataFrame) -> None:
    new_values = map_from_entries(collect_list(struct("columna", "despues"))).alias(
        "values"
    )
    stored = warehouse.read(table).select("*", _row_id(table))
    updated_columns = {
        field.name: when(
            map_contains_key("values", field.name),
            col("values")[field.name].cast(field.type),
        ).otherwise(col(field.name))
        for field in _get_updatable_fields(table)
    }
    updated_columns["ultima_actualizacion"] = timestamp_literal(warehouse.clock())
    matched = stored.join(changes.groupBy("id_fila").agg(new_values), "id_fila")
    warehouse.update(table, checkpoint(matched.withColumns(updated_columns)))


def _get_updatable_fields(table: Table) -> list[Field]:
    key_cols = (*table.key, *table.natural_key)
    return [
        f
        for f in table.fields
        if f.name not in key_cols and not isinstance(f.default, GeneratedDefault)
    ]


def _targets_field(field: Field) -> Column:
    return col("columna") == field.name


def _is_unknown_name(column: str, allowed: Iterable[Table | Field]) -> Column:
    return isnull(column) | ~col(column).isin([item.name for item in allowed])


def _row_id(table: Table) -> Column:
    return col(table.columns[0]).cast("string").alias("id_fila")
