"""Parsing of web shop and inventory service JSON files into typed rows.

Values are read as strings and cast individually, so a type mismatch in one value does not
invalidate the whole record or file.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    min_by,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from trastienda.functions.records import first_failure_reason
from trastienda.functions.times import parse_iso_timestamp
from trastienda.operators.joins import lookup_join
from trastienda.sources.landing import (
    split_lines,
    read_files,
    read_lines,
    explode_files,
    strip_byte_order_mark,
)
from trastienda.tables.declaration import TIME, Field, Table
from trastienda.tables.feeds import INVENTORY_FEED, PURCHASE_ITEM, STOCK_ENTRY, WEB_FEED

MALFORMED_JSON_ERROR = "JSON ilegible"
MISFILED_ERROR = "archivo mal archivado"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_FIELD_NAMES = {"ts": "timestamp"}
_ARRAY_ELEMENT_TABLES = {"items": PURCHASE_ITEM, "data": STOCK_ENTRY}
_ARRAY_START_PATTERN = r"^\s*\["


def read_web_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read web logs from a landing folder, parsing them like `parse_web_files`.

    All files are read line by line in input splits, regardless of file name. Only files that start
    with a JSON array are reassembled, because an array must be validated as a whole.
    """
    first_line = when(col("linea") == 1, strip_byte_order_mark("texto"))
    lines_df = read_lines(spark, folder).withColumn(
        "texto", coalesce(first_line, "texto")
    )
    file_formats_df = (
        lines_df.filter(col("texto").rlike(r"\S"))
        .groupBy("id_archivo")
        .agg(
            min_by(col("texto").rlike(_ARRAY_START_PATTERN), "linea").alias("is_array")
        )
    )
    lines_df = lookup_join(lines_df, file_formats_df, ["id_archivo"], "inner")
    sorted_lines = sort_array(collect_list(struct("linea", "texto")))["texto"]
    array_lines_by_file = lines_df.filter("is_array").groupBy("id_archivo")
    array_files_df = array_lines_by_file.agg(
        concat_ws("\n", sorted_lines).alias("contenido")
    )
    json_lines_df = lines_df.filter("NOT is_array").drop("is_array")
    return _parse_web_events(json_lines_df).unionByName(parse_web_files(array_files_df))


def read_inventory_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder and parse its files with `parse_inventory_files`."""
    return parse_inventory_files(read_files(spark, folder))


def parse_web_files(files: DataFrame) -> DataFrame:
    """Parse web events from files containing either a single JSON array or JSON Lines.

    A malformed array, or a line that is not a JSON object, yields one row with an `error` and the
    raw text in `texto`. For arrays, `linea` is the event's 1-based index.
    """
    content = col("contenido")
    corrupt_text = rtrim(concat_ws("\n", split_lines(content)), lit("\r\n"))
    elements = coalesce(
        parse_strict_json(content, "array<string>"), array(corrupt_text)
    )
    records = when(content.rlike(_ARRAY_START_PATTERN), elements).otherwise(
        split_lines(content)
    )
    bom_stripped_df = files.withColumn("contenido", strip_byte_order_mark(content))
    return _parse_web_events(
        explode_files(bom_stripped_df, records).fillna({"texto": "null"})
    )


def parse_inventory_files(files: DataFrame) -> DataFrame:
    """Parse each non-empty file into one inventory response (`ts`, `status`, `data`).

    Files that are not a JSON object or have no status get an `error` and keep their raw `texto`.
    """
    fields = [INVENTORY_FEED.field(name) for name in ("ts", "status", "data")]
    raw_df = files.select(
        "id_archivo", strip_byte_order_mark("contenido").alias("texto")
    )
    is_missing_status = col("record.status").isNull()
    error = first_failure_reason(
        (
            is_missing_status & parse_strict_json(col("texto"), "string").isNull(),
            MALFORMED_JSON_ERROR,
        ),
        (is_missing_status, MISFILED_ERROR),
    )
    return _parse_records(raw_df.filter(col("texto") != ""), fields, error)


def with_json_fields(df: DataFrame, json_col: str, table: Table) -> DataFrame:
    """Parse the JSON object in `json_col` and append the fields of `table` as typed columns.

    A field is null if it is missing or if the value is not a JSON object.
    """
    parsed_df = df.withColumn(
        "record", parse_strict_json(col(json_col), _build_string_schema(table.fields))
    )
    typed_cols = [_cast_field(col("record"), field) for field in table.fields]
    return parsed_df.select(*df.columns, *typed_cols)


def _parse_web_events(raw_df: DataFrame) -> DataFrame:
    error = when(col("record").isNull(), MALFORMED_JSON_ERROR)
    return _parse_records(
        raw_df.filter(col("texto").rlike(r"\S")), WEB_FEED.fields, error
    )


def _parse_records(
    raw_df: DataFrame, fields: Iterable[Field], error: Column
) -> DataFrame:
    """Parse `texto` into a `record` struct, then derive the typed fields and `error` from it."""
    parsed_df = raw_df.withColumn(
        "record", parse_strict_json(col("texto"), _build_string_schema(fields))
    )
    return parsed_df.withColumn("error", error).select(
        *(name for name in raw_df.columns if name != "texto"),
        *(_cast_field(col("record"), field) for field in fields),
        "error",
        when(col("error").isNotNull(), col("texto")).alias("texto"),
    )


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse `text` as exactly one JSON value matching `schema`, or return null.

    `from_json` ignores trailing content. To detect it, the text is wrapped in an envelope and
    accepted only if the parser reaches the sentinel field at the end.
    """
    wrapped = concat(lit('{"values":['), text, lit('],"complete":true}'))
    parsed = from_json(
        wrapped, f"values array<{schema}>, complete boolean", _STRICT_JSON_OPTIONS
    )
    # Transform a single-element array so that the three references share one `from_json` call.
    validated = transform(
        array(parsed),
        lambda p: when(p["complete"] & (size(p["values"]) == 1), get(p["values"], 0)),
    )
    return validated[0]


def _build_string_schema(fields: Iterable[Field]) -> str:
    """Build a DDL struct schema for `fields`, with every scalar field typed as a string."""

    def get_ddl_type(field: Field) -> str:
        element_table: Table | None = _ARRAY_ELEMENT_TABLES.get(field.name)
        return (
            f"array<{_build_string_schema(element_table.fields)}>"
            if element_table
            else "string"
        )

    field_ddls = (
        f"{_JSON_FIELD_NAMES.get(field.name, field.name)} {get_ddl_type(field)}"
        for field in fields
    )
    return f"struct<{', '.join(field_ddls)}>"


def _cast_field(record: Column, field: Field) -> Column:
    raw_value = record[_JSON_FIELD_NAMES.get(field.name, field.name)]
    if element_table := _ARRAY_ELEMENT_TABLES.get(field.name):
        value = transform(
            raw_value,
            lambda item: when(
                item.isNotNull(),
                struct(
                    *(_cast_field(item, subfield) for subfield in element_table.fields)
                ),
            ),
        )
    elif field.type == TIME:
        value = parse_iso_timestamp(raw_value)
    else:
        value = raw_value.try_cast(field.type)
    return value.alias(field.name)
