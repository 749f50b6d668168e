"""Strict parsing of POS and CRM CSV files into typed rows.

A line is valid only if every field matches the declared schema. Spark's CSV reader is too
permissive for this: it accepts `1e3` as a price, skips whitespace-only lines and repairs malformed
quotes. Invalid lines get null fields and an `error`, and keep their raw text in `texto`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from trastienda.functions.times import parse_iso_date
from trastienda.sources.landing import (
    ARRIVAL_ORDER,
    split_lines,
    read_lines,
    explode_files,
)
from trastienda.tables.declaration import MONEY, Field, Table
from trastienda.tables.feeds import CRM_RECORD, POS_RECORD

CORRUPT_LINE_ERROR = "linea corrupta"

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_NUMERIC_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    MONEY: _AMOUNT_PATTERN,
}

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def read_pos_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read POS files of any size from a landing folder, parsing them like `parse_pos_files`."""
    return _parse_lines(read_lines(spark, folder), POS_RECORD, _split_plain_fields())


def read_crm_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read CRM files of any size from a landing folder, parsing them like `parse_crm_files`."""
    return _parse_lines(read_lines(spark, folder), CRM_RECORD, _split_quoted_fields())


def parse_pos_files(files: DataFrame) -> DataFrame:
    """Parse unquoted CSV into POS records. Prices round to the nearest cent, ties away from zero."""
    return _parse_lines(
        explode_files(files, split_lines("contenido")),
        POS_RECORD,
        _split_plain_fields(),
    )


def parse_crm_files(files: DataFrame) -> DataFrame:
    """Parse CSV into customer versions. Fields containing commas or quotes must be quoted."""
    return _parse_lines(
        explode_files(files, split_lines("contenido")),
        CRM_RECORD,
        _split_quoted_fields(),
    )


def _split_plain_fields() -> Column:
    return split("texto", ",")


def _split_quoted_fields() -> Column:
    """Split a line into fields and unquote them, or return null if the quoting is malformed."""
    terminated_line = concat("texto", lit(","))
    fields = regexp_extract_all(terminated_line, lit(f"({_CSV_FIELD_PATTERN}),"))
    has_valid_quoting = terminated_line.rlike(rf"^(?:{_CSV_FIELD_PATTERN},)++\z")
    return when(has_valid_quoting, transform(fields, _unquote))


def _parse_lines(lines: DataFrame, table: Table, raw_fields: Column) -> DataFrame:
    """Parse each non-empty line after the header, casting `raw_fields` to the schema of `table`."""
    data_df = lines.filter((col("linea") > 1) & (col("texto") != "")).withColumn(
        "fields", raw_fields
    )
    is_valid = size("fields") == len(table.fields)
    typed_cols = {}
    for index, field in enumerate(table.fields):
        text = nullif(get("fields", index), lit(""))
        typed_cols[field.name] = _cast_field(text, field)
        is_valid &= text.isNull() | col(field.name).isNotNull()
    typed_df = data_df.withColumns(typed_cols).withColumn(
        "sound", coalesce(is_valid, lit(False))
    )
    return typed_df.select(
        *ARRIVAL_ORDER,
        *(when(col("sound"), col(name)).alias(name) for name in table.columns),
        when(~col("sound"), CORRUPT_LINE_ERROR).alias("error"),
        when(~col("sound"), col("texto")).alias("texto"),
    )


def _cast_field(text: Column, field: Field) -> Column:
    """Cast `text` to the field's type, returning null if it is malformed or out of range."""
    if field.type == "string":
        return text
    if field.type == "date":
        return parse_iso_date(text)
    return when(text.rlike(_NUMERIC_PATTERNS[field.type]), text.try_cast(field.type))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
