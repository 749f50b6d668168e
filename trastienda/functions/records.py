"""Record-level expressions: rejection reasons and JSON serialization for the error table."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, struct, to_json, when

# A (failure condition, rejection reason) pair.
ValidationRule = tuple[Column, Column | str]

# Rejection reason for an unmapped product code; a null code is rendered as "None".
UNMAPPED_PRODUCT = "Producto %s no encontrado en mapeo"

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def first_failure_reason(*rules: ValidationRule) -> Column:
    """Return the reason of the first rule whose failure condition is true, or null if none is."""
    reason = when(*rules[0])
    for rule in rules[1:]:
        reason = reason.when(*rule)
    return reason


def unmapped_product_reason() -> Column:
    """Return the rejection reason for a record whose `id_producto` has no mapping."""
    product_code = coalesce("id_producto", lit("None"))
    return format_string(UNMAPPED_PRODUCT, product_code)


def to_json_record(columns: Iterable[str]) -> Column:
    """Serialize the columns as a JSON object, preserving nulls and microsecond precision."""
    return to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS)
