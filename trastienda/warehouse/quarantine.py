"""Quarantine rejected records in the error table, along with their rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from trastienda.functions.records import to_json_record
from trastienda.operators.dedup import except_all
from trastienda.operators.joins import lookup_join
from trastienda.scratch import staging
from trastienda.sources.systems import Source
from trastienda.tables.declaration import Table
from trastienda.tables.star import ERRORS
from trastienda.warehouse.store import Warehouse

UNKNOWN_REASON = "desconocido"


def to_error_records(rejected: DataFrame) -> DataFrame:
    """Serialize each row to `registro_json`, with its `error`, if any, as `error_descripcion`."""
    raw_columns = [name for name in rejected.columns if name != "error"]
    reason = col("error") if "error" in rejected.columns else lit(None)
    return rejected.select(
        to_json_record(raw_columns).alias("registro_json"),
        coalesce(reason, lit(UNKNOWN_REASON)).alias("error_descripcion"),
    )


def quarantine(
    warehouse: Warehouse, source: Source | Table, rejected: DataFrame
) -> int:
    """Write one error per rejected row, tagged with `source`, and return the rejected row count.

    Occurrences already in the table are not written again, so two identical rejected rows produce
    two errors, while a replayed batch adds none. Each row should start with a column that locates
    it in its source, such as a sequence number or file name. That distinguishes it from an
    identical row in another batch, and lets the duplicate check skip other batches' errors.
    """
    with staging(warehouse.spark) as stage:
        errors_df = stage(to_error_records(rejected))
        json_col = col("registro_json")
        count, min_json, max_json = errors_df.agg(
            F.count("*"), F.min(json_col), F.max(json_col)
        ).first()
        if count:
            with warehouse.lock(ERRORS):
                existing_df = read_errors_in_range(
                    warehouse, source, min_json, max_json
                )
                new_df = (
                    except_all(errors_df, existing_df)
                    if _may_have_duplicates(errors_df, existing_df)
                    else errors_df
                )
                warehouse.append(ERRORS, new_df.withColumn("fuente", lit(source.name)))
    return count


def read_errors_in_range(
    warehouse: Warehouse, source: Source | Table, min_json: str, max_json: str
) -> DataFrame:
    """Read a source's errors in a `registro_json` range. Parquet statistics prune the rest."""
    errors_df = warehouse.read(ERRORS).filter(col("fuente") == source.name)
    return errors_df.filter(col("registro_json").between(min_json, max_json))


def _may_have_duplicates(errors_df: DataFrame, existing_df: DataFrame) -> bool:
    """Return whether any error's hash matches an existing one, without shuffling the JSON."""
    row_hash = xxhash64(*errors_df.columns).alias("digest")
    hashes_df = errors_df.select(row_hash).distinct()
    return not lookup_join(
        existing_df.select(row_hash), hashes_df, ["digest"], "semi"
    ).isEmpty()
