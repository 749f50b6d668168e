"""Pipeline that turns raw documents into a tokenized training mix using `trastienda.llm` operators.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last return the `documents` schema, with `n_chars` matching the current text length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from trastienda.llm import lines, mixing, quality, simhash, tokenizing
from trastienda.llm.frames import WORD_PATTERN
from trastienda.llm.queries import SOURCE_WEIGHTS, load_tokenizer, read
from trastienda.scratch import new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates are kept."""
    labeller = quality.fit_line_labeller(
        read(spark, sf_dir), read(spark, sf_dir, "labels")
    )
    return (
        quality.score_quality(docs, labeller).filter("kept").select(*DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines and drop any document that loses all its words as a result.

    Null and empty texts pass through unchanged, and duplicate rows are preserved.
    """
    deduped_df = lines.deduplicate_lines(docs)
    return _to_document_schema(
        deduped_df.filter(
            (size("removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per copy or excerpt sampled into the mix, with its original document id.

    Null counts as its own source, texts without words are never sampled, and duplicate rows count
    separately.
    """
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return _to_document_schema(mixing.materialize_mix(plan))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids. Null and empty texts produce no tokens."""
    return tokenizing.encode(docs, load_tokenizer()).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written to a new directory under `spark.checkpoint.dir` and read back, so
    losing an executor requires recomputing at most the current stage.
    """
    checkpoint_dir = new_scratch_path(spark, "corpus")
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


def _to_document_schema(df: DataFrame) -> DataFrame:
    return df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
