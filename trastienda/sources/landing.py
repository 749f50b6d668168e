"""Readers for landed text files, stored in a folder or in a table with one file per row.

The parsers take either *files* (`id_archivo`, `contenido`) or *lines* (`id_archivo`, `linea`,
`texto`). `id_archivo` identifies a file and sorts in arrival order: it is a number for a table and
a struct of modification time and path for a folder. `linea` is the 1-based line number.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    split,
    struct,
    substr,
    unix_millis,
    when,
)

from trastienda.functions import ColumnOrName, as_column
from trastienda.scratch import checkpoint
from trastienda.sources.systems import Source

ARRIVAL_ORDER = ("id_archivo", "linea")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def filter_files_by_source(landed_files: DataFrame, source: Source) -> DataFrame:
    """Filter a table of landed files to those from `source`."""
    return landed_files.filter(col("fuente") == source.name).select(
        "id_archivo", "contenido"
    )


def split_lines(content: ColumnOrName) -> Column:
    """Split text into an array of lines on LF or CRLF."""
    return split(content, r"\r?\n")


def explode_files(files: DataFrame, line_array: Column) -> DataFrame:
    """Explode each file into one numbered row per element of `line_array`.

    The rows are rebalanced across partitions so that a large file is not parsed by a single task.
    """
    exploded_df = files.select(
        "id_archivo", posexplode(line_array).alias("linea", "texto")
    )
    return exploded_df.withColumn("linea", col("linea") + 1).hint(
        "rebalance", *ARRIVAL_ORDER
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under `folder` as a single row."""
    files_df = spark.read.text(folder, recursiveFileLookup=True, wholetext=True)
    return files_df.select(_file_id(), col("value").alias("contenido"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under `folder` as numbered lines, processing large files in input splits.

    The folder is scanned once. Each split's line offset comes from the cumulative line count of
    the file's splits.
    """
    raw_df = spark.read.text(folder, recursiveFileLookup=True, lineSep="\n")
    lines_df = checkpoint(
        raw_df.select(
            _file_id(),
            col("_metadata.file_block_start").alias("piece"),
            monotonically_increasing_id().alias("position"),
            regexp_replace("value", r"\r\z", "").alias("texto"),
        )
    )
    splits_df = lines_df.groupBy("id_archivo", "piece").agg(
        count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_number = F.sum("lines").over(
        Window.partitionBy("id_archivo").orderBy("piece")
    )
    offsets_df = splits_df.withColumn("shift", last_line_number - col("last_position"))
    line_number = (col("position") + col("shift")).alias("linea")
    return lines_df.join(offsets_df, ["id_archivo", "piece"]).select(
        "id_archivo", line_number, "texto"
    )


def _file_id() -> Column:
    return struct(
        unix_millis("_metadata.file_modification_time").alias("recibido_ms"),
        col("_metadata.file_path").alias("ruta"),
    ).alias("id_archivo")
