"""Tests that the fingerprint collision rate estimates generalised Jaccard similarity."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, lit, sort_array

from tests.llm import corpus
from tests.support.frames import make_df, get_physical_plan, values
from trastienda.llm.fingerprints import (
    NUM_SAMPLES,
    fingerprint_similarity,
    compute_weighted_fingerprints,
)


def similarity(*texts: str) -> float:
    term_counts = [Counter(text.lower().split()) for text in texts]
    left, right = (
        Counter({w: 1 + math.log(n) for w, n in counts.items()})
        for counts in term_counts
    )
    return (left & right).total() / (left | right).total()


def estimate_similarities(spark, pairs: list[tuple[str, str]]) -> np.ndarray:
    rows = [
        (n, side, text)
        for n, pair in enumerate(pairs)
        for side, text in enumerate(pair)
    ]
    docs = make_df(spark, "pair int, side int, text string", *rows)
    by_pair = compute_weighted_fingerprints(docs, ["pair", "side"]).groupBy("pair")
    return np.array(
        values(
            by_pair.agg(
                fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint"))
            )
        )
    )[:, 1]


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    rng, pairs = Random(1), []
    for i in range(600):
        words = corpus.random_words(rng, 12)
        if i % 2:
            other_words = words[: i % 12] + corpus.random_words(rng, 4)
        else:
            other_words = [
                word for word in words for _ in range(rng.choice([1, 2, 30]))
            ]
        pairs.append((" ".join(words), " ".join(other_words)))

    errors = estimate_similarities(spark, pairs) - [similarity(*pair) for pair in pairs]

    for group_errors in (errors[::2], errors[1::2]):
        assert abs(
            group_errors.mean()
        ) < 0.015 and group_errors.std() < 0.55 / math.sqrt(NUM_SAMPLES)


def test_long_texts_are_not_truncated(spark):
    start, end, other = (
        " ".join(f"{prefix}{n}" for n in range(50_000)) for prefix in "abc"
    )
    same, different = estimate_similarities(
        spark, [(f"{start} {end}", f"{end} {start}"), (end, other)]
    )
    assert (same, different) == (1, 0)


def test_equal_bags_of_words_share_fingerprint_and_duplicate_rows_collapse(spark):
    rows = [
        (1, "a b b"),
        (1, "a b b"),
        (1, "a b"),
        (None, "B\ta\nb"),
        (2, None),
        (3, ""),
        (4, " "),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, *rows))

    fingerprints_df = compute_weighted_fingerprints(docs, ["doc_id", "term", "digest"])

    ids = sort_array(collect_list(coalesce("doc_id", lit(0))))
    assert values(
        fingerprints_df.groupBy("fingerprint").agg(ids).drop("fingerprint")
    ) == [
        [0, 1],
        [1],
        [2, 3, 4],
    ]
    assert set(values(fingerprints_df, "term", "digest")) == {("mine", "mine")}


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark):
    plan = get_physical_plan(
        compute_weighted_fingerprints(corpus.documents(spark, (1, "a")))
    )
    assert not re.search("Python|Pandas|Arrow", plan) and plan.count("Exchange") == 1
    assert compute_weighted_fingerprints(corpus.documents(spark)).collect() == []
