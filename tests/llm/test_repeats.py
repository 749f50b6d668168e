"""Tests for BWT merging against sorted suffixes, and substring deduplication against brute force."""

from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support.frames import values
from trastienda.llm import bwt
from trastienda.llm.repeats import remove_repeated_substrings

STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=25).map(bytes)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4)


def reference_substring_dedup(texts: list[str | None], length: int) -> list[tuple]:
    encoded_texts = [(text or "").encode() for text in texts]
    starts = [range(len(data) - length + 1) for data in encoded_texts]
    window_counts = Counter(
        data[n : n + length]
        for data, offsets in zip(encoded_texts, starts)
        for n in offsets
    )
    results = []
    for doc_id, data in enumerate(encoded_texts):
        is_duplicate = np.zeros(len(data), bool)
        for n in starts[doc_id]:
            is_duplicate[n : n + length] |= window_counts[data[n : n + length]] > 1
        spans = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        kept_bytes = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        results.append((doc_id, list(map(tuple, spans.tolist())), kept_bytes))
    return results


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(SHARDS, st.integers(1, 30))
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    transforms, suffixes = [], []
    for shard in shards:
        shard_suffixes = [
            string[n:] for string in shard for n in range(len(string) + 1)
        ]
        symbols, starts = bwt.transform(shard)
        transforms.append(symbols)
        suffixes += [shard_suffixes[start][:depth] for start in starts]

    interleave, lcp = bwt.merge(transforms, depth)

    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes)
    assert lcp.tolist() == [len(commonprefix(pair)) for pair in zip(merged, merged[1:])]
    if depth > 25:
        expected_bwt, _ = bwt.transform(
            [string for shard in shards for string in shard]
        )
        assert np.concatenate(transforms)[interleave].tolist() == expected_bwt.tolist()


@pytest.mark.parametrize("segments_per_anchor", [1024, 1])
def test_removal_matches_brute_force_regardless_of_anchor_skew(
    spark, segments_per_anchor
):
    rng = Random(1)
    passage = corpus.random_text(rng)
    duplicate_text = corpus.random_text(rng, 8)
    min_repeat = "".join(rng.choices("abcdefgh", k=400))
    texts = [
        corpus.random_text(rng, n % 3) + passage[n:] + corpus.random_text(rng, n % 2)
        for n in range(9)
    ]
    texts += [
        duplicate_text,
        duplicate_text,
        corpus.mutate_text(rng, duplicate_text, 3),
        corpus.random_text(rng, 3) * 2,
    ]
    texts += [
        f"1{min_repeat}2",
        f"3{min_repeat}4",
        f"5{min_repeat[1:]}6",
        min_repeat[:200],
        min_repeat[200:],
    ]
    texts += [
        f"á{min_repeat[::-1]}é",
        f"ġ{min_repeat[::-1]}è",
        "x" * 400,
        "y" * 401,
        "ab\0" * 900,
        None,
        "",
    ]

    result = remove_repeated_substrings(
        corpus.make_documents(spark, texts), 400, segments_per_anchor
    )

    assert values(result, "doc_id", "removed", "kept") == reference_substring_dedup(
        texts, 400
    )


@pytest.mark.parametrize("length", [1, 14])
def test_short_repeats_in_dense_text_match_brute_force(spark, length):
    rng = Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(25)] + [
        "unique"
    ]
    result = remove_repeated_substrings(corpus.make_documents(spark, texts), length)
    assert values(result, "doc_id", "removed", "kept") == reference_substring_dedup(
        texts, length
    )


def test_finds_repeats_across_chunk_boundaries_in_long_text(spark):
    long_text = "".join(Random(2).choices("abcdefgh ", k=200_000))
    texts = [
        long_text + long_text[65_300:65_800],
        long_text[130_900:131_400],
        long_text[-400:],
    ]
    result = remove_repeated_substrings(corpus.make_documents(spark, texts))
    assert values(result, "doc_id", "removed", "kept") == reference_substring_dedup(
        texts, 400
    )


def test_duplicate_rows_count_as_repeats_but_duplicate_ids_do_not(spark):
    first, second, third = (corpus.random_text(Random(seed)) for seed in range(3))
    rows = [(1, first), (1, first), (1, second), (None, third), (None, None)]

    result = remove_repeated_substrings(
        corpus.with_conflicting_columns(corpus.documents(spark, *rows))
    )

    expected = [
        (None, b""),
        (None, third.encode()),
        (1, b""),
        (1, b""),
        (1, second.encode()),
    ]
    assert values(result, "doc_id", "kept") == expected
    corpus.assert_extra_columns_preserved(result, "removed", "kept")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(corpus.documents(spark)).collect() == []
