"""Queries that run each corpus operator with production settings on the tables in a data folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from trastienda.llm import (
    extraction,
    lines,
    mixing,
    pii,
    quality,
    repeats,
    simhash,
    tokenizing,
)
from trastienda.llm import toxicity as toxic_text
from trastienda.llm.frames import limit_arrow_batches, text_or_empty
from trastienda.llm.pii_labelers import BASE_PATTERNS

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read a corpus table from `folder`, limiting the session's Arrow batch size for large rows."""
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def load_tokenizer(folder: str | None = None) -> tokenizing.Tokenizer:
    """Load the corpus tokenizer from `folder`, falling back to the TOKENIZER_DIR env variable."""
    return tokenizing.Tokenizer(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base PII span counts and hash, and all its spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", formatted)

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read(spark, folder)
    base_spans = F.filter("spans", lambda span: span["base"])
    return pii.detect_pii(docs, pii.fit_span_model(docs)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_PATTERNS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    groups = simhash.find_near_duplicate_groups(read(spark, folder))
    return groups.select("doc_id", fingerprint, "component_id")


def sentencepiece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return tokenizing.encode_and_verify(read(spark, folder), load_tokenizer()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long repeated substrings and return removal counts and a hash of the remaining bytes."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return repeats.remove_repeated_substrings(read(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop near-duplicates of earlier lines and return each document's text and removed lines."""
    return lines.deduplicate_lines(read(spark, folder)).select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and the path of the element that contains it."""
    return extraction.extract_main_text(read(spark, folder, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), "path"
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding a quarter of the ids out of training for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read(spark, folder)
    model = toxic_text.fit_toxicity(
        docs, read(spark, folder, "labels").filter(~held_out)
    )
    return toxic_text.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document when mixing by `SOURCE_WEIGHTS`."""
    docs = read(spark, folder)
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "first_word")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, content share and whether it passes the filter."""
    docs = read(spark, folder)
    labeller = quality.fit_line_labeller(docs, read(spark, folder, "labels"))
    return quality.score_quality(docs, labeller).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "content_share"),
    )
