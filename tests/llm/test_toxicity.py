"""Tests for toxicity detection on held-out documents. The insults are synthetic test data."""

from random import Random

import pytest

from tests.llm import corpus
from tests.support.frames import make_df, values
from trastienda.llm import queries
from trastienda.llm.toxicity import fit_toxicity, score_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["dolt", "nitwit", "blockhead"]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    insults = [rng.choice(INSULTS) if n % 5 == 0 else "" for n in range(300)]
    texts = [
        f"{corpus.random_sentence(rng)} {insult} {corpus.random_sentence(rng)}"
        for insult in insults
    ]
    labels = [(n, int(bool(insult))) for n, insult in enumerate(insults)]
    texts += [
        corpus.mutate_text(rng, f"{texts[0]} harmless {texts[1]}") for _ in range(60)
    ]
    labels += [(n, 1) for n in range(len(labels), len(texts))]
    labels = make_df(
        spark, LABEL_SCHEMA, *labels, (None, 1), (1, None), (0, 0), (999, 1)
    )
    return fit_toxicity(
        corpus.with_conflicting_columns(corpus.make_documents(spark, [*texts, None])),
        labels,
    )


def test_detects_single_insult_at_any_position_and_scores_clean_texts_low(spark, model):
    rng = Random(2)
    long_text = corpus.random_sentence(rng, 100_000)
    toxic = [
        "Dolt!",
        f"{long_text} «NITWIT»",
        f"blockhead, {corpus.random_sentence(rng)}",
    ]
    clean = [
        None,
        "",
        "...",
        "Harmless",
        long_text,
        "x" * 999,
        *(corpus.random_text(rng) for _ in range(50)),
    ]

    scores = values(
        score_toxicity(corpus.make_documents(spark, toxic + clean), model),
        "doc_id",
        "score",
    )

    assert all(0.5 < score < 1 for _, score in scores[: len(toxic)])
    assert all(0 < score < 0.1 for _, score in scores[len(toxic) :])


def test_score_depends_only_on_text(spark, model):
    rows = [
        (None, "a dolt", "en", "x"),
        (1, "a dolt", "de", None),
        (1, "a dolt", "de", None),
    ]
    scored_df = score_toxicity(
        corpus.with_conflicting_columns(corpus.documents(spark, *rows)), model
    )
    assert values(scored_df.groupBy("score").count(), "count") == [3]
    corpus.assert_extra_columns_preserved(scored_df, "score")


def fit_model(spark, toxic: list[str], clean: list[str]):
    labels = enumerate([1] * len(toxic) + [0] * len(clean))
    return fit_toxicity(
        corpus.make_documents(spark, toxic + clean),
        make_df(spark, LABEL_SCHEMA, *labels),
    )


def test_distinct_toxic_texts_sharing_a_long_passage_are_not_deduplicated(spark):
    rng = Random(3)
    passage = corpus.random_sentence(rng, 150)
    toxic = [
        f"{corpus.random_sentence(rng)} {insult} {passage}" for insult in INSULTS * 10
    ]
    clean = [f"{corpus.random_sentence(rng)} {passage}" for _ in range(120)]

    scored_df = score_toxicity(
        corpus.make_documents(spark, toxic + clean), fit_model(spark, toxic, clean)
    )

    assert values(scored_df.filter("score > 0.5"), "doc_id") == list(range(len(toxic)))


def test_near_duplicate_clean_texts_count_once_in_training(spark):
    rng = Random(4)
    toxic = [f"{corpus.random_sentence(rng)} dolt" for _ in range(20)]
    base_text = corpus.random_sentence(rng, 200)
    clean = [f"{corpus.mutate_text(rng, base_text)} dolt" for _ in range(60)]
    clean += [corpus.random_sentence(rng) for _ in range(100)]

    scored_df = score_toxicity(
        corpus.make_documents(spark, ["dolt"]), fit_model(spark, toxic, clean)
    )

    assert scored_df.first()["score"] > 0.5


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_insufficient_labels_yield_constant_score(spark, labels):
    docs_df = corpus.documents(spark, (1, "a dolt"), (2, "other words"), (3, None))
    model = fit_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, *labels))
    [score] = set(values(score_toxicity(docs_df, model), "score"))
    assert 0 < score < queries.TOXICITY_THRESHOLD
    assert score_toxicity(corpus.documents(spark), model).collect() == []


def test_meets_recall_and_precision_targets_on_held_out_documents(spark, data):
    data_dir = str(data / "sf0.1")
    scored_df = queries.toxicity(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = values(scored_df.filter("held_out"), "toxic", "predicted")
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.8 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))
