"""Tests for quality metrics and Viterbi decoding against brute force, and for held-out accuracy.

The low-quality texts are deliberately corrupted for testing.
"""

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.llm import corpus
from tests.support.frames import make_df, values
from trastienda.llm.crf import Chain
from trastienda.llm.quality import (
    DEFAULT_LINE_LABELLER,
    fit_line_labeller,
    score_quality,
)
from trastienda.llm.queries import read

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [words[n : n + 8] for n in range(len(words) - 7)]
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for k in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng = Random(1)
    fragments = ["a "] * 3 + [
        "A ",
        "b\n",
        "\n",
        " \n",
        "\r",
        "é😀",
        "\xa0",
        "\x1c",
        "#<",
        "c d e f ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(300)]
    texts += [None, "", "a " * 8, "a " * 9]
    scored_df = score_quality(corpus.make_documents(spark, texts))
    expected = [(n, *reference_metrics(text or "")) for n, text in enumerate(texts)]
    assert values(scored_df, "doc_id", *METRIC_COLUMNS) == expected


@pytest.mark.parametrize("length", [1, 2, 7])
def test_viterbi_and_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    label_sequences = np.array(list(product([0, 1], repeat=length)))
    for _ in range(20):
        crf = Chain(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(length, 3))
        scores = label_sequences @ features @ crf.weights
        scores += crf.transitions[label_sequences[:, :-1], label_sequences[:, 1:]].sum(
            axis=1
        )
        assert crf.decode(features) == label_sequences[scores.argmax()].tolist()
        marginals, _ = crf.marginals(features[None])
        assert marginals[0] == pytest.approx(
            np.exp(scores) @ label_sequences / np.exp(scores).sum()
        )


def test_labels_ambiguous_lines_by_context_and_filters_by_content_share(spark):
    rng = Random(2)
    menus = [" | ".join(corpus.random_words(rng, 8)) for _ in range(4)]
    article = [
        corpus.random_sentence(rng),
        "Next steps",
        corpus.random_sentence(rng),
        "",
        menus[0],
    ]
    listing = [*menus[:2], "Next steps", *menus[2:], corpus.random_sentence(rng)]
    long_text = (
        corpus.random_text(rng, 3_000)
        + "\n"
        + " ".join(f"#{n}#" for n in range(100_000))
    )

    scored_df = score_quality(
        corpus.make_documents(
            spark, ["\n".join(article), "\n".join(listing), long_text]
        )
    )

    assert values(scored_df, "doc_id", "boilerplate_lines", "base_failed", "kept") == [
        (0, [4], False, True),
        (1, [0, 1, 2, 3, 4], False, False),
        (2, [3_000], False, False),
    ]


def test_trained_crf_classifies_held_out_documents(spark, data):
    docs, labels = (
        read(spark, str(data / "sf0.1"), name) for name in ("documents", "labels")
    )
    labeller = fit_line_labeller(docs, labels.filter("doc_id % 2 = 0"))
    scored_df = score_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), labeller
    )
    outcomes = values(scored_df.filter("NOT base_failed"), "quality", "kept")
    assert not np.allclose(labeller.weights, DEFAULT_LINE_LABELLER.weights)
    assert outcomes.count((1, False)) <= 0.005 * outcomes.count((1, True))
    assert outcomes.count((0, True)) <= 0.02 * outcomes.count((0, False))


def test_handles_nulls_and_duplicates_in_documents_and_labels(spark):
    text = corpus.random_text(Random(3))
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, (1, text), (1, text), (None, None), (2, ""))
    )
    labels = make_df(
        spark, "doc_id long, quality int", (1, 1), (1, 1), (None, 0), (2, None)
    )

    assert fit_line_labeller(docs, labels) is DEFAULT_LINE_LABELLER
    scored_df = score_quality(docs)

    assert (
        values(scored_df, "content_share", "kept")
        == [(0.0, False)] * 2 + [(1.0, True)] * 2
    )
    corpus.assert_extra_columns_preserved(scored_df, "kept")


def test_empty_input_returns_no_rows(spark):
    docs = corpus.documents(spark)
    labeller = fit_line_labeller(docs, make_df(spark, "doc_id long, quality int"))
    assert score_quality(docs, labeller).collect() == []
