"""Test the generic operators against brute-force results, on inputs with ties and hot keys."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, collect_list, sort_array, spark_partition_id

from tests.support.frames import make_df, new_session_with_conf, values
from trastienda.operators.as_of import as_of_join
from trastienda.operators.components import connected_components
from trastienda.operators.dedup import replicate_rows, except_all
from trastienda.operators.itemsets import find_frequent_itemsets
from trastienda.operators.joins import join_within_minutes
from trastienda.operators.ordering import (
    add_row_numbers,
    sort_report,
    add_running_totals,
)
from trastienda.operators.similarity import find_similar_pairs


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session with AQE coalescing disabled, so even small data spans many partitions."""
    return new_session_with_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )


def test_row_numbers_and_running_totals_span_partitions(scattered):
    rng = Random(1)
    rows = [
        (Decimal(rng.choice([1, rng.randint(-99, 99)])) / 4, key) for key in range(500)
    ]
    df = make_df(scattered, "amount decimal(10,2), key int", *rows)
    rows.sort()
    totals = list(accumulate(amount for amount, _ in rows))

    numbered_df = add_row_numbers(df, "n", ["amount", "key"], after=10)
    assert values(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(rows, 11)
    ]
    assert values(add_row_numbers(df.repartition(600), "n"), "n") == list(range(1, 501))
    totals_df = add_running_totals(df, ["amount", "key"], {"sum": "amount"})
    assert values(totals_df) == [
        (*row, total, totals[-1]) for row, total in zip(rows, totals)
    ]


def test_sort_report_treats_null_as_greatest(spark):
    report = make_df(
        spark, "measure int, name string", (1, None), (1, "a"), (None, "b")
    )
    assert sort_report(report, "measure", ["name"]).collect() == [
        (None, "b"),
        (1, "a"),
        (1, None),
    ]
    assert sort_report(report, "measure", descending=False).collect()[-1] == (None, "b")


def test_replicate_rows_spreads_copies_across_partitions(spark):
    df = make_df(spark, "times int", (0,), (1,), (10,), (1001,))
    copies_df = replicate_rows(df, col("times"), "copy", chunk=10)
    assert values(copies_df) == [
        (n, copy) for n in (1, 10, 1001) for copy in range(1, n + 1)
    ]
    assert max(values(copies_df.groupBy(spark_partition_id()).count(), "count")) < 300


def test_except_all_returns_multiset_difference(scattered):
    left, right = (
        make_df(scattered, "x string", *zip(text)) for text in ("aaabbcd", "abbcce")
    )
    assert values(except_all(left, right)) == ["a", "a", "d"]


@pytest.mark.parametrize(
    "kind, start, step",
    [
        ("date", date(2025, 1, 1), timedelta(days=1)),
        ("timestamp_ntz", datetime(2025, 3, 8, 20), timedelta(minutes=20)),
    ],
)
def test_as_of_join_finds_latest_value(scattered, kind, start, step):
    rng = Random(2)

    def sample_key_and_time():
        return rng.choice([1, 1, 2, 3, None]), start + step * rng.randrange(60)

    history = [(*sample_key_and_time(), rng.randrange(1000)) for _ in range(60)]
    rows = [(row_id, *sample_key_and_time()) for row_id in range(300)]

    def get_latest_value(key, time):
        candidates = [
            (t, -v) for k, t, v in history if k == key and key is not None and t <= time
        ]
        return -max(candidates)[1] if candidates else None

    joined_df = as_of_join(
        make_df(scattered, f"number int, key int, time {kind}", *rows),
        make_df(scattered, f"key int, time {kind}, value int", *history),
        ["key"],
        "time",
        "value",
    )
    assert values(joined_df) == [(*row, get_latest_value(*row[1:])) for row in rows]


def test_join_within_minutes_has_inclusive_bounds_and_no_duplicates(scattered):
    times = [
        datetime(2025, 1, 1, 23) + timedelta(seconds=450 * step) for step in range(20)
    ]
    times += [time + timedelta(microseconds=1) for time in times]
    left, right = (
        make_df(
            scattered, f"key int, {name} timestamp_ntz", *((1, time) for time in times)
        )
        for name in "ab"
    )
    expected = [
        (a, b) for a in times for b in times if abs(a - b) <= timedelta(minutes=15)
    ]
    assert values(
        join_within_minutes(left, right, "key", ("a", "b"), 15), "a", "b"
    ) == sorted(expected)


@pytest.mark.parametrize("kind, name", [("bigint", int), ("string", str)])
def test_connected_components_of_long_chain_large_star_and_triangles(spark, kind, name):
    nodes = [name(i) for i in range(-1000, 2000)]
    Random(3).shuffle(nodes)
    chain = nodes[:1000]
    star = nodes[1000:2100]
    rest = nodes[2100:]
    self_loop = name(5000)
    triangles = [rest[start : start + 3] for start in range(0, len(rest), 3)]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *(pair for triangle in triangles for pair in combinations(triangle, 2)),
        (self_loop, self_loop),
        (name(5001), None),
    ]
    conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
        "spark.sql.execution.arrow.maxBytesPerBatch": 2000,
    }
    edges_df = make_df(
        new_session_with_conf(spark, conf), f"x {kind}, y {kind}", *edges
    )

    components = connected_components(edges_df, chunk=200).groupBy("component")

    groups = components.agg(sort_array(collect_list("node")).alias("nodes"))
    assert values(groups, "nodes") == sorted(
        map(sorted, [chain, star, *triangles, [self_loop]])
    )


@pytest.mark.parametrize("large", [4, 50])
def test_frequent_itemsets_are_exact_regardless_of_large_basket_threshold(
    scattered, large
):
    rng = Random(4)
    baskets = [sorted(rng.sample(range(14), rng.randint(1, 6))) for _ in range(80)]
    baskets += [list(range(14)), list(range(3, 14))]
    counts = Counter(
        s for basket in baskets for n in range(1, 5) for s in combinations(basket, n)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    itemsets = find_frequent_itemsets(
        make_df(scattered, "basket int, item int", *rows), 4, 4, large
    )

    assert values(itemsets) == sorted(
        (list(items), count, [counts[item,] for item in items])
        for items, count in counts.items()
        if count >= 4 and len(items) > 1
    )


def test_frequent_itemsets_avoid_enumerating_subsets_of_huge_baskets(spark):
    huge_df = spark.range(40_000).selectExpr(
        "-1 - id % 2 AS basket", "id div 2 AS item"
    )
    small_df = spark.range(20_000).selectExpr("id div 2 AS basket", "id AS item")
    itemsets = find_frequent_itemsets(
        huge_df.union(small_df), min_baskets=3, max_size=4
    )
    assert values(itemsets, "items") == [
        [item, item + 1] for item in range(0, 20_000, 2)
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(51, 100), Fraction(4, 5), Fraction(1)], ids=str
)
def test_similar_pairs_match_brute_force_jaccard(scattered, threshold):
    rng = Random(5)
    bases = [
        rng.sample(range(150), size) for size in (1, 2, 3, 4, 5, 9, 10, 20, 45, 100)
    ]
    token_sets = [
        set(
            base[rng.randrange(len(base) // 4 + 1) :]
            + rng.sample(range(150), rng.randrange(3))
        )
        for base in bases * 12
    ]
    token_sets += [set(bases[6])] * 60
    rows = [
        (set_id, [str(token) for token in tokens])
        for set_id, tokens in enumerate(token_sets)
    ]

    pairs = find_similar_pairs(
        make_df(scattered, "id int, tokens array<string>", *rows), threshold, 7
    )

    assert values(pairs) == [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(token_sets), 2)
        if Fraction(len(x & y), len(x | y)) >= threshold
    ]
