"""Tests that only near-duplicates of a retained text are dropped. All texts are synthetic."""

from itertools import combinations
from random import Random

from tests.llm import corpus
from tests.support.frames import make_df, values
from trastienda.llm.frames import steps
from trastienda.llm.near_copies import drop_near_duplicate_examples


def run_near_dedup(spark, rows: list[tuple]) -> set[tuple]:
    examples = make_df(spark, "text string, label int", *rows).repartition(3)
    with steps(spark) as stage:
        return set(
            values(
                drop_near_duplicate_examples(examples, "label", stage), "text", "label"
            )
        )


def shingles(text: str) -> set[tuple]:
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def test_near_duplicate_requires_same_label_and_80_percent_shingle_overlap(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    expected = [
        (make_text("a", 80), 1),
        (make_text("a", 101), 1),
        (make_text("a", 81), 0),
        ("", 0),
        ("two words", 0),
    ]
    duplicates = [
        (make_text("a", 100), 1),
        (make_text("a", 82), 0),
        (" ", 0),
        (" two\nwords", 0),
    ]

    actual = run_near_dedup(spark, expected + duplicates)

    assert sorted((" ".join(text.split()), label) for text, label in actual) == sorted(
        expected
    )


def test_retained_texts_are_dissimilar_and_every_dropped_text_matches_one(spark):
    rng = Random(1)
    passage = corpus.random_sentence(rng, 100)
    distinct_texts = [f"{corpus.random_sentence(rng)} {passage}" for _ in range(40)]
    texts = [
        f"{corpus.random_sentence(rng, rng.randint(8, 20))} {passage}"
        for _ in range(60)
    ]
    for num_words in (40, 90, 300):
        original = mutated = corpus.random_sentence(rng, num_words)
        for _ in range(40):
            mutated = corpus.mutate_text(rng, mutated)
            texts += [mutated, corpus.mutate_text(rng, original, rng.randint(1, 4))]
    rows = [(text, rng.randint(0, 1)) for text in dict.fromkeys(distinct_texts + texts)]
    shingle_sets = {row: shingles(row[0]) for row in rows}

    def is_near_duplicate(a: tuple, b: tuple) -> bool:
        return a[1] == b[1] and 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        )

    retained_rows = run_near_dedup(spark, rows)

    assert set(distinct_texts) <= {text for text, _ in retained_rows}
    assert not any(is_near_duplicate(a, b) for a, b in combinations(retained_rows, 2))
    assert all(
        any(is_near_duplicate(row, other) for other in retained_rows) for row in rows
    )
