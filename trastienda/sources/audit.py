"""Pre-load audit of landed files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, nullif, octet_length, sha2, unhex, when

from trastienda.operators.joins import lookup_join
from trastienda.scratch import checkpoint
from trastienda.sources.landing import strip_byte_order_mark
from trastienda.sources.systems import CRM, POS, SOURCES, STOCK, WEB


def audit_files(landed_files: DataFrame) -> DataFrame:
    """Report each file's size, detected format, source mismatch and the file it duplicates, if any.

    Duplicates are detected by SHA-256 hash, so file contents are read once and never shuffled.
    """
    text = strip_byte_order_mark("contenido")
    detected_format = (
        when(text == "", "vacio")
        .when(text.startswith("id_venta,"), POS.name)
        .when(text.startswith("id_cliente,"), CRM.name)
        .when(text.contains('"event_type"'), WEB.name)
        .when(text.contains('"status"'), STOCK.name)
        .otherwise("desconocido")
    )
    metadata_df = checkpoint(
        landed_files.select(
            "id_archivo",
            "fuente",
            octet_length("contenido").cast("bigint").alias("num_bytes"),
            detected_format.alias("formato"),
            unhex(sha2("contenido", 256)).alias("digest"),
        )
    )
    duplicates_df = (
        metadata_df.groupBy("digest")
        .agg(F.min("id_archivo").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    is_known_format = col("formato").isin([source.name for source in SOURCES])
    return lookup_join(metadata_df, duplicates_df, ["digest"]).select(
        "id_archivo",
        "fuente",
        "num_bytes",
        "formato",
        (is_known_format & (col("formato") != col("fuente"))).alias("mal_archivado"),
        nullif("original", "id_archivo").alias("copia_de"),
    )
