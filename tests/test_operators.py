"""Tests that compare the generic operators with brute-force reference results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from retail_marts.baskets.itemsets import mine_itemsets
from retail_marts.operators.graph import connected_components, pagerank
from retail_marts.operators.joins import as_of_join, lookup_join
from retail_marts.operators.overlap import (
    OverlapThreshold,
    find_overlaps,
    with_item_sizes,
)
from retail_marts.operators.ranking import (
    repeat_rows,
    compute_running_totals,
    with_band_scores,
)
from tests.support import assert_rows_equal, make_df, orders, rows


@pytest.fixture
def many_ranges(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


def test_running_totals_accumulate_across_range_partitions(spark, many_ranges):
    weights = [(i * 7) % 11 - 3 for i in range(500)]
    df = make_df(spark, "place int, weight int", enumerate(weights))
    result_df, totals = compute_running_totals(df, ["place"], {"before": col("weight")})

    assert totals == {"before": sum(weights)}
    assert_rows_equal(
        result_df, zip(range(500), weights, accumulate(weights, initial=0))
    )


def test_band_scores_are_equal_for_ties(spark, many_ranges):
    values = [max(i, 60) % 97 for i in range(200)]
    df = make_df(spark, "number int", [(value,) for value in values])
    scored_df = with_band_scores(
        df, {"up": col("number"), "down": -col("number")}, bands=5
    )

    def score(num_ranked_below: int) -> int:
        return 1 + 5 * num_ranked_below // len(values)

    assert_rows_equal(
        scored_df,
        [
            (v, score(sum(w < v for w in values)), score(sum(w > v for w in values)))
            for v in values
        ],
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = make_df(spark, "times long", [(0,), (2,), (50_000,)])
    copies_df = repeat_rows(df, col("times"), "copy").withColumn(
        "task", spark_partition_id()
    )

    assert_rows_equal(
        copies_df.drop("task"), [(n, i + 1) for n in (2, 50_000) for i in range(n)]
    )
    assert copies_df.select("task").distinct().count() == 8


def test_lookup_join_raises_on_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="key is int"):
        lookup_join(
            make_df(spark, "key int", [(1,)]),
            make_df(spark, "key long", [(1,)]),
            ["key"],
        )


def test_as_of_join_propagates_null_values_and_never_matches_null_keys(spark):
    changes = [
        ("a", None, "first"),
        ("a", 3, None),
        ("a", 5, "later"),
        (None, 1, "stray"),
    ]
    expected = {
        ("a", 2): "first",
        ("a", 4): None,
        ("a", 5): "later",
        ("b", 9): None,
        (None, 9): None,
    }
    joined_df = as_of_join(
        make_df(spark, "key, time int", [*expected, *expected]),
        make_df(spark, "key, time int, value", changes),
        ["key"],
        "time",
    )
    assert_rows_equal(
        joined_df, [(*left_row, value) for left_row, value in expected.items()] * 2
    )


@pytest.mark.parametrize(
    "threshold",
    [
        OverlapThreshold(),
        OverlapThreshold(shared=6),
        OverlapThreshold(shared=2, jaccard=Fraction(3, 10)),
    ],
)
def test_overlaps_are_exact_for_any_group_size(spark, threshold):
    rng = random.Random(3)
    group_sizes = [40, 40, 30, 17, 17, 9, *[2, 3, 4, 5, 6] * 12]
    groups = [rng.sample(range(40), size) for size in group_sizes]
    counts = Counter(item for group in groups for item in group)
    groups_by_pair = defaultdict(list)
    for group_id, group in enumerate(groups):
        for pair in combinations(sorted(group), 2):
            groups_by_pair[pair].append(group_id)
    expected = {
        (a, b): group_ids
        for (a, b), group_ids in groups_by_pair.items()
        if len(group_ids) >= threshold.shared
        and Fraction(len(group_ids), counts[a] + counts[b] - len(group_ids))
        >= threshold.jaccard
    }

    members = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group
    ]
    members_df = with_item_sizes(make_df(spark, "group int, item int", members), 1)
    overlaps = find_overlaps(members_df, threshold, tile_size=4)

    assert expected
    assert_rows_equal(
        overlaps.pairs,
        [(a, b, counts[a], counts[b], len(expected[a, b])) for a, b in expected],
    )
    assert_rows_equal(
        overlaps.meetings(overlaps.pairs).select("group", "item_a", "item_b"),
        [
            (group_id, *pair)
            for pair, group_ids in expected.items()
            for group_id in group_ids
        ],
    )


def test_large_groups_are_counted_without_pairwise_expansion(spark):
    """Expanding the four groups of 50,000 items would produce five billion pairs."""
    large_groups_df = spark.range(200_000).selectExpr(
        "id % 4 AS group", "id div 4 AS item"
    )
    members_df = large_groups_df.union(
        make_df(spark, "group long, item long", [(9, 7), (9, 8)])
    )

    assert rows(
        find_overlaps(with_item_sizes(members_df, 1), OverlapThreshold(5)).pairs
    ) == [(7, 8, 5, 5, 5)]


def test_large_baskets_count_toward_itemset_support(spark):
    rng = random.Random(5)
    codes = [str(i) for i in range(90)]
    small_baskets = [rng.sample(codes[:8], 5) for _ in range(12)] + [
        codes[n : n + 2] for n in range(89)
    ]
    baskets = [*small_baskets, codes]
    candidates = {
        s
        for basket in small_baskets
        for n in range(1, 5)
        for s in combinations(sorted(basket), n)
    }
    support = {s: sum(set(s) <= set(basket) for basket in baskets) for s in candidates}
    order_rows = [
        (str(n), code, "1", None, None)
        for n, basket in enumerate(baskets)
        for code in basket
    ]

    assert_rows_equal(
        mine_itemsets(orders(spark, *order_rows), min_baskets=3),
        [
            (list(itemset), len(itemset), count)
            for itemset, count in support.items()
            if count >= 3
        ],
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(1).sample(range(300), 300)
    star_edges = [(999, leaf) for leaf in range(900, 950)]
    edges = [*zip(chain, chain[1:]), *star_edges, (500, 501), (501, 500)]

    assert_rows_equal(
        connected_components(make_df(spark, "a int, b int", edges)),
        [(node, 0) for node in chain]
        + [(node, 900) for node in [999, *range(900, 950)]]
        + [(500, 500), (501, 500)],
    )


@pytest.mark.parametrize("hub_degree", [2, 1000])
def test_pagerank_matches_power_iteration(spark, hub_degree):
    edges = [(0, 1, 5), (0, 2, 1), (1, 2, 2), (2, 3, 7), (4, 5, 1)]
    weights = np.zeros((6, 6))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.15 / 6 + 0.85 * (weights / weights.sum(axis=0)) @ scores

    assert_rows_equal(
        pagerank(
            make_df(spark, "a int, b int, weight int", edges), 7, hub_degree=hub_degree
        ),
        zip(range(6), (weights > 0).sum(axis=0).tolist(), scores.tolist()),
    )
