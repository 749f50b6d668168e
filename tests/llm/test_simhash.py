"""Tests for SimHash grouping against a brute-force, all-pairs reference implementation."""

import re
from random import Random

import pytest
from pyspark.sql.functions import collect_list, explode, sort_array
from xxhash import xxh64_intdigest

from tests.llm import corpus
from tests.support.frames import make_df, values
from tests.support.plans import get_node_input_columns, recorded_steps
from trastienda.llm import simhash
from trastienda.llm.union_find import find_components
from trastienda.scratch import staging


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = Random(1)
    base_texts = [corpus.random_sentence(rng, 300) for _ in range(6)]
    texts = [
        corpus.mutate_text(rng, base, i % 5) for base in base_texts for i in range(12)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "ONE",
        "É two",
        "é two",
        "a\xa0b c\x1cd",
        "a a a a a",
    ]
    texts += [corpus.random_sentence(rng, 70_000)]
    fingerprints = [reference_simhash(text) for text in texts]
    components = corpus.reference_connected_components(
        range(len(texts)),
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 3,
    )

    groups_df = simhash.find_near_duplicate_groups(corpus.make_documents(spark, texts))

    actual = values(groups_df, "doc_id", "fingerprint", "component_id", "first")
    assert [
        (n, fingerprint % 2**64, component_id, is_first)
        for n, fingerprint, component_id, is_first in actual
    ] == [
        (n, fingerprints[n], components[n], components[n] == n)
        for n in range(len(texts))
    ]
    assert len(set(components.values())) < len(set(fingerprints))


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(3, 512), (3, 2), (4, 40), (0, 512)]
)
def test_index_finds_all_hamming_neighbors_regardless_of_bucket_skew(
    spark, max_distance, bucket_size
):
    rng, fingerprints = Random(2), set()
    for bit_positions in (range(64), range(5), range(28, 36), range(58, 64)):
        base = rng.getrandbits(64)
        for _ in range(40):
            fingerprints.add(
                (
                    base
                    ^ sum(1 << b for b in rng.sample(bit_positions, rng.randint(0, 4)))
                )
                - 2**63
            )

    with staging(spark) as stage:
        fingerprints_df = make_df(spark, "fingerprint long", *zip(fingerprints))
        edges_df = simhash.find_hamming_neighbors(
            fingerprints_df, max_distance, bucket_size, stage
        )
        actual = {
            frozenset(pair)
            for pair in edges_df.select("node", explode("partners")).collect()
        }

    expected = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if 0 < hamming_distance(a, b) <= max_distance
    ]
    assert actual == set(map(frozenset, expected))


@pytest.mark.parametrize("chunk", [25, 10_000])
def test_union_find_merges_chains_and_stars_across_tasks(spark, chunk):
    chain = Random(3).sample(range(-100, 100), 200)
    edges = [(a, [b]) for a, b in zip(chain, chain[1:])] + [
        (500, [*range(501, 560)]),
        (900, []),
    ]
    with staging(spark) as stage:
        edges_df = make_df(
            spark, "node long, partners array<long>", *edges
        ).repartition(5)
        by_component = find_components(edges_df, stage, chunk).groupBy("component")
        actual = values(
            by_component.agg(sort_array(collect_list("node"))).drop("component")
        )
    assert actual == [sorted(chain), [*range(500, 560)]]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (7, "a b c"),
        (7, "a b c"),
        (7, "d e f"),
        (None, "g"),
        (None, "g"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, *rows, (9, None), (8, ""))
    )

    deduped_df = simhash.drop_near_duplicates(docs)

    assert values(deduped_df, "doc_id", "text") == [
        (None, "g"),
        (7, "a b c"),
        (7, "d e f"),
        (8, ""),
    ]
    assert deduped_df.columns == docs.columns
    corpus.assert_extra_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(corpus.documents(spark)).collect() == []


def test_probes_and_index_are_not_broadcast(spark):
    with recorded_steps() as plans:
        simhash.drop_near_duplicates(corpus.make_documents(spark, ["a b c", "d e f"]))
    broadcasts = get_node_input_columns("BroadcastExchange", plans)
    assert not any(columns & {"key", "filed"} for columns in broadcasts)
    assert {"fingerprint", "free", "key"} in get_node_input_columns("Exchange", plans)


def test_grouping_broadcasts_only_oversized_bucket_keys(spark):
    with recorded_steps() as plans:
        simhash.find_near_duplicate_groups(
            corpus.make_documents(spark, ["a b c", "d e f"])
        )
    broadcast_columns = set().union(*get_node_input_columns("BroadcastExchange", plans))
    assert broadcast_columns == {"_lookup_free", "_lookup_key"}
