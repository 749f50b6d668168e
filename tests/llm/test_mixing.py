"""Tests that apportionment and source targets match iterative references, and the mix meets its targets."""

from collections import Counter
from random import Random

import pytest

from tests.llm import corpus
from tests.support.frames import make_df, values
from trastienda.llm import mixing


def reference_sainte_lague(votes: list[int], total_seats: int) -> list[int]:
    seats = [0] * len(votes)
    for _ in range(total_seats * any(votes)):
        seats[max(range(len(votes)), key=lambda n: votes[n] / (2 * seats[n] + 1))] += 1
    return seats


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    sources = (
        ["hot"] * 200 + ["B", "a", "a", "é", "😀", "ﬁ", None, None] * 25 + ["tiny"]
    )
    texts = [
        " ".join(f"{n}.{w}" for w in range(rng.randint(0, 90)))
        for n in range(len(sources))
    ]
    generated_rows = [
        (n, text, "en", source) for n, (text, source) in enumerate(zip(texts, sources))
    ]
    return [
        *generated_rows,
        (900, None, None, "blank"),
        (901, " word\n" * 30_000, None, "giant"),
    ]


def test_sainte_lague_apportionment_matches_reference(spark):
    rng, parties, expected = Random(2), [], []
    for election in range(60):
        votes = rng.choices(
            [0, 1, 3, 3, 9, 500, *rng.sample(range(99), 3)], k=election % 17
        )
        total_seats = rng.choice([0, 1, 5, 40, 700])
        parties += [
            (election, party, party_votes, total_seats)
            for party, party_votes in enumerate(votes)
        ]
        expected += [
            (election, *allocation)
            for allocation in enumerate(reference_sainte_lague(votes, total_seats))
        ]
    votes_df = make_df(
        spark, "election int, party int, votes long, house long", *parties
    )
    seats_df = mixing.apportion_sainte_lague(votes_df, ["election"], "party", "votes")
    assert values(seats_df, "election", "party", "seats") == expected


@pytest.mark.parametrize("budget", [0.2, 1.5, 3.0])
def test_each_source_is_within_tolerance_of_target(spark, rows, budget):
    docs = corpus.documents(spark, *rows)
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    sorted_sources = [*sorted(filter(None, sizes)), None]
    targets = reference_targets(sizes, dict(zip(sorted_sources, [5, 2, 1] * 9)), budget)

    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, [5, 2, 1]), budget, docs_per_shard=70
    )

    sampled_words = Counter()
    plan_rows = plan.collect()
    for row in plan_rows:
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size and row.source_size == sizes[row.source]
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= 3 * mixing.BLOCK_WORDS
        for source in sizes
    )
    assert sum(row.taken % max(row.size, 1) > 0 for row in plan_rows) <= 2 * (
        len(sizes) + 2
    )

    word_counts = Counter()
    for doc_id, text in values(mixing.materialize_mix(plan), "doc_id", "text"):
        word_counts.update((doc_id, word) for word in text.split())
    assert Counter(n for n, _ in word_counts.elements()) == Counter(
        {r.doc_id: r.taken for r in plan_rows}
    )
    assert max(count for (_, word), count in word_counts.items() if word != "word") <= 2


def test_sampling_depends_on_seed_but_not_partitioning(spark, rows):
    def collect_sample(num_partitions: int, seed: int) -> list:
        docs = corpus.documents(spark, *rows).repartition(num_partitions)
        weights = make_df(spark, "source string, weight int", ("hot", 1))
        plan = mixing.plan_mix(docs, weights, 0.1, seed=seed, docs_per_shard=70)
        return values(
            plan.filter("taken > 0"), "source", "doc_id", "taken", "first_word"
        )

    baseline = collect_sample(1, seed=0)
    assert baseline == collect_sample(7, seed=0) != collect_sample(7, seed=1)
    assert {source for source, *_ in baseline} == {"hot"}


def test_duplicate_rows_count_as_separate_documents(spark):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, *[(None, "w " * 16)] * 4)
    )
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, [1]))
    assert values(plan, "taken") == [16, 16, 32, 32]
    corpus.assert_extra_columns_preserved(plan, "size", "taken", "target")


def test_empty_input_returns_no_rows(spark):
    docs = corpus.documents(spark)
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, [1]))
    assert mixing.materialize_mix(plan).collect() == []
