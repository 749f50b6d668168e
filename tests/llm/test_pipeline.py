"""End-to-end tests for the pipeline stages on typical, edge-case and empty corpora."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.support.frames import make_df, values
from trastienda.llm import queries
from trastienda.llm.tokenizing import decode


def write_documents(spark, path, docs) -> str:
    docs.write.parquet(str(path / "documents.parquet"))
    make_df(spark, "doc_id long, quality int, toxic int").write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    rng = Random(1)
    footer = corpus.random_sentence(rng)
    original = corpus.random_text(rng, 6)
    rows = [
        (n, f"{corpus.random_text(rng)}\n{footer}", "en", "ab"[n % 2])
        for n in range(20)
    ]
    rows += [
        (20, original, None, None),
        (21, original),
        (22, original.replace("\n", " ")),
    ]
    rows += [
        (23, None),
        (24, ""),
        (25, " | ".join(corpus.random_words(rng, 40))),
        rows[3],
    ]
    rows += [(None, corpus.random_text(rng, 400), "en", "a")]
    sf_dir = write_documents(spark, tmp_path, corpus.documents(spark, *rows))

    docs, outputs = queries.read(spark, sf_dir), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, corpus.with_conflicting_columns(docs), sf_dir).write.parquet(
            str(tmp_path / name)
        )
        outputs.append(docs := spark.read.parquet(str(tmp_path / name)))

    filtered_df, line_deduped_df, near_deduped_df, mixed_df, tokens_df = outputs
    assert {df.schema for df in outputs[:-1]} == {queries.read(spark, sf_dir).schema}
    assert values(filtered_df, "doc_id") == [None, *sorted([3, *range(23)])]
    assert values(line_deduped_df, "doc_id") == [None, *sorted([3, *range(21), 22])]
    assert [
        n for n, text in values(line_deduped_df, "doc_id", "text") if footer in text
    ] == [0]
    assert values(near_deduped_df, "doc_id") == [None, *range(21)]
    word_counts = [
        len(" ".join(values(df, "text")).split()) for df in (near_deduped_df, mixed_df)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.01)
    assert all(
        len(text) == n_chars for text, n_chars in values(mixed_df, "text", "n_chars")
    )
    decoded_df = decode(tokens_df, queries.load_tokenizer())
    assert values(decoded_df, "doc_id", "text") == values(mixed_df, "doc_id", "text")


def test_full_run_keeps_most_high_quality_and_no_low_quality_documents(spark, data):
    sf_dir = str(data / "sf0.01")
    tokens_df = corpus_pipeline.run(spark, sf_dir)
    labels = queries.read(spark, sf_dir, "labels")
    retained_by_quality = Counter(
        values(labels.join(tokens_df, "doc_id", "semi"), "quality")
    )
    assert (
        retained_by_quality[0] == 0
        and retained_by_quality[1] > 0.6 * labels.filter("quality = 1").count()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    sf_dir = write_documents(spark, tmp_path, corpus.documents(spark))
    assert corpus_pipeline.run(spark, sf_dir).collect() == []
