"""Compute the changes that a batch would make to a table, without writing to it."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct

from trastienda.operators.joins import broadcast_if_small
from trastienda.scratch import Stage
from trastienda.tables.declaration import Field, GeneratedDefault, Table

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"


def apply_defaults(
    df: DataFrame, table: Table, load_time: datetime | None = None
) -> DataFrame:
    """Select and cast columns to match the table's schema exactly.

    Missing columns are filled with their declared default, or null. Explicit nulls are preserved.
    """
    input_columns = set(df.columns)

    def value_sql(field: Field) -> str:
        if field.name in input_columns:
            return field.name
        if field.default is GeneratedDefault.LOAD_TIME and load_time:
            return f"'{load_time.isoformat()}'"
        return str(field.default) if isinstance(field.default, bool | int) else "NULL"

    return df.selectExpr(
        *(f"CAST({value_sql(f)} AS {f.type}) AS {f.name}" for f in table.fields)
    )


def compute_upsert_changes(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    update_cols: Sequence[str],
    stage: Stage,
) -> DataFrame:
    """Return each source row as it would be after an upsert that updates only `update_cols`.

    Both sides must have the same columns and one row per key. `operacion` marks a row as an insert,
    an update or unchanged, and `antes` holds the target row (null for inserts). Matched rows are
    staged, so `target` is read once and can then be overwritten.
    """
    matched = stage(_compare_matched_rows(source, target, key, update_cols))
    return matched.unionByName(
        _find_inserts(source, matched, key), allowMissingColumns=True
    )


def classify_matched_rows(
    source: DataFrame, target: DataFrame, key: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """Return the key and `operacion` of each matched row, comparing only `update_cols`."""
    compare_cols = [*key, *update_cols]
    matched = _compare_matched_rows(
        source.select(compare_cols), target.select(compare_cols), key, update_cols
    )
    return matched.select(*key, "operacion")


def compute_compact_changes(
    source: DataFrame,
    target: DataFrame,
    classified: DataFrame,
    update_cols: Sequence[str],
    stage: Stage,
) -> DataFrame:
    """Like `compute_upsert_changes`, but unchanged rows carry only their key and `operacion`.

    `classified` is the staged output of `classify_matched_rows`. Full rows are joined and staged
    only for updates. `target` may also contain keys that are not in `source`.
    """
    key = classified.drop("operacion").columns
    is_update = col("operacion") == UPDATE
    matched_count, update_count = classified.agg(
        count("*"), count_if(is_update)
    ).first()
    update_keys = broadcast_if_small(
        classified.filter(is_update).select(key), update_count
    )
    updates = _compare_matched_rows(
        *(df.join(update_keys, key, "semi") for df in (source, target)),
        key,
        update_cols,
    )
    parts = [
        stage(updates) if update_count else updates.limit(0),
        classified.filter(~is_update),
    ]
    if not matched_count or matched_count < source.count():
        parts.append(
            _find_inserts(
                source, broadcast_if_small(classified.select(key), matched_count), key
            )
        )
    return reduce(
        lambda acc, part: acc.unionByName(part, allowMissingColumns=True), parts
    )


def _compare_matched_rows(
    source: DataFrame, target: DataFrame, key: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    joined = source.join(target.select(*key, struct("*").alias("antes")), list(key))
    is_unchanged = (
        " AND ".join(f"{name} <=> antes.{name}" for name in update_cols) or "true"
    )
    merged_cols = [
        name if name in (*key, *update_cols) else f"antes.{name}"
        for name in source.columns
    ]
    operation = f"if({is_unchanged}, '{UNCHANGED}', '{UPDATE}') AS operacion"
    return joined.selectExpr(*merged_cols, operation, "antes")


def _find_inserts(
    source: DataFrame, matched: DataFrame, key: Sequence[str]
) -> DataFrame:
    return source.join(matched, list(key), "anti").withColumn("operacion", lit(INSERT))
