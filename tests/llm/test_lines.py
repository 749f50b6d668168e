"""Tests for line deduplication against a brute-force, all-pairs reference implementation."""

from random import Random

import numpy as np
import pytest

from tests.llm import corpus
from tests.support.frames import values
from trastienda.llm.lines import deduplicate_lines
from trastienda.llm.minhash import MinHashBanding


def shingles(line: str) -> set[str]:
    return {line[start : start + 5] for start in range(max(len(line) - 4, 1))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def reference_line_dedup(texts: list[str]) -> list[str]:
    lines = sorted(
        {line for text in texts for line in text.split("\n") if line.strip()}
    )
    shingle_sets = {line: shingles(line) for line in lines}
    components = corpus.reference_connected_components(
        lines, lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )
    seen, results = set(), []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            if line not in components or components[line] not in seen:
                kept_lines.append(line)
            seen.add(components.get(line))
        results.append("\n".join(kept_lines))
    return results


@pytest.mark.parametrize("strays", [512, 1])
def test_clustered_chained_and_templated_lines_match_brute_force(
    spark, monkeypatch, strays
):
    monkeypatch.setattr("trastienda.llm.lines.STRAYS_PER_BUCKET", strays)
    rng = Random(1)
    base_line = corpus.random_sentence(rng, 40)
    mutation_chain = [corpus.random_sentence(rng)]
    for _ in range(25):
        mutation_chain.append(corpus.mutate_text(rng, mutation_chain[-1]))
    lines = [
        corpus.mutate_text(rng, base_line, rng.randint(0, 5)) for _ in range(300)
    ] + mutation_chain
    lines += [corpus.random_sentence(rng) for _ in range(60)] + [
        "",
        " \t",
        "ok",
        "OK",
        "ñ",
        "梦梦",
    ] * 3
    lines += [
        f"😀 Posted at {rng.randrange(10**5)} by a guest of this forum"
        for _ in range(150)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]

    deduped_df = deduplicate_lines(corpus.make_documents(spark, texts))

    assert values(deduped_df, "doc_id", "text") == list(
        enumerate(reference_line_dedup(texts))
    )


@pytest.mark.parametrize("length", [8, 30, 200])
def test_banding_has_high_recall_at_threshold_and_skips_unrelated_lines(length):
    rng, banding = Random(length), MinHashBanding()
    lines = [corpus.random_sentence(rng, length) for _ in range(150_000 // length)]
    near_duplicates = [
        corpus.mutate_text(rng, line, 1 + length // 16) for line in lines
    ]
    similarities = np.array(
        [jaccard(*map(shingles, pair)) for pair in zip(lines, near_duplicates)]
    )
    is_candidate = (banding.keys(lines) == banding.keys(near_duplicates)).any(axis=1)
    is_borderline = (similarities >= 0.8) & (similarities < 0.85)

    assert is_borderline.sum() > 200
    assert is_candidate[is_borderline].mean() >= 0.99 and banding.recall(0.8) >= 0.99
    assert not (banding.keys(lines[1:]) == banding.keys(lines[:-1])).any()


@pytest.mark.parametrize("alphabet", ["ab", "a梦😀"])
def test_similarities_are_exact_for_ascii_and_unicode(alphabet):
    rng = Random(3)
    lines = ["".join(rng.choices(alphabet, k=length)) for length in range(1, 90)]
    left_indices, right_indices = np.random.default_rng(3).integers(
        len(lines), size=(2, 500)
    )
    expected = [
        jaccard(shingles(lines[a]), shingles(lines[b]))
        for a, b in zip(left_indices, right_indices)
    ]
    assert (
        MinHashBanding().similarities(lines, left_indices, right_indices).tolist()
        == expected
    )


def test_handles_nulls_and_duplicate_ids_and_rows(spark):
    rows = [
        (None, "menu\nmine"),
        (5, "menu\n\nmenu\nfive"),
        (5, "menu\n\nmenu\nfive"),
        (6, "menu"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, *rows, (7, None), (8, ""))
    )

    deduped_df = deduplicate_lines(docs)

    assert values(deduped_df, "doc_id", "text", "removed_lines") == [
        (None, "mine", [0]),
        *[(5, "menu\n\nfive", [2])] * 2,
        (6, "", [0]),
        (7, None, []),
        (8, "", []),
    ]
    corpus.assert_extra_columns_preserved(deduped_df, "removed_lines")


def test_long_lines_and_texts_are_not_truncated(spark):
    line = corpus.random_sentence(Random(2), 60_000)
    texts = [line, f"{line[9:]} more\nlast", "again\n" * 50_000 + "last"]
    deduped_df = deduplicate_lines(corpus.make_documents(spark, texts))
    assert values(deduped_df, "doc_id", "text") == [
        (0, line),
        (1, "last"),
        (2, "again"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(corpus.documents(spark)).collect() == []
