"""Test the skew-safe operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    reference_connected_components,
    sort_rows,
    tuples,
    reference_pagerank,
)
from tillhouse.operators.calendar import fill_calendar
from tillhouse.operators.graphs import (
    detect_communities,
    connected_components,
    page_rank,
)
from tillhouse.operators.joins import lookup_join, salted_join, semi_join
from tillhouse.operators.ordered import (
    interpolated_at,
    with_running_values,
    compute_value_ranks,
    with_adjacent_value,
)
from tillhouse.operators.overlaps import Groups, generate_apriori_candidates


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = spark.createDataFrame(
        [(1, "a"), (None, "b"), (2, "c")], "key int, value string"
    )
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, name string"
    )
    assert tuples(lookup_join(df, lookup_df, "key"), "value", "name") == [
        ("a", "one"),
        ("b", None),
        ("c", None),
    ]
    assert tuples(lookup_join(df, lookup_df, "key", "inner", nulls_match=True)) == [
        (None, "b", "none"),
        (1, "a", "one"),
    ]
    assert tuples(semi_join(df, lookup_df.select("key"))) == [(1, "a")]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, how):
    rng = random.Random(1)
    left, right = (
        spark.createDataFrame(
            [(rng.choice(keys), rng.randrange(9)) for _ in range(60)],
            f"key int, {name} int",
        )
        for name, keys in (("x", [None, 1, 1, 1, 2, 3]), ("y", [None, 1, 1, 2, 4]))
    )
    assert tuples(salted_join(left, right, "key", how)) == tuples(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize("slices", ["at div 7", "at", "0 * at", None])
def test_running_values_are_independent_of_bucketing(spark, slices):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, "hot", "hot", "cold"]),
            ts,
            rng.choice([None, None, 1, -4, 9]),
        )
        for ts in range(200)
    ]
    expected, sums, last_values = [], {}, {}
    for key, ts, value in rows:
        previous = last_values.get(key)
        if value is not None:
            sums[key], last_values[key] = sums.get(key, 0) + value, value
        expected.append((key, ts, value, sums.get(key), previous))

    df = spark.createDataFrame(rows, "key string, at int, value int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        result_df = with_running_values(
            df,
            ["key"],
            ["at"],
            slices and F.expr(slices),
            {"total": "value"},
            {"before": "value"},
        )
        assert tuples(result_df) == sort_rows(expected)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("step", [1, -1])
def test_adjacent_value_within_and_across_hourly_buckets(spark, step):
    rng = random.Random(6)
    rows, expected = [], []
    for key, count in ((None, 3), ("busy", 150), ("quiet", 12), ("alone", 1)):
        timestamps = [
            datetime(2024, 3, 10) + timedelta(minutes=minute)
            for minute in sorted(rng.sample(range(600), count))
        ]
        values = {i: rng.choice([None, i]) for i in range(count)}
        rows += [(key, ts, values[i]) for i, ts in enumerate(timestamps)]
        expected += [
            (key, ts, values[i], values.get(i + step))
            for i, ts in enumerate(timestamps)
        ]
    df = spark.createDataFrame(rows, "key string, at timestamp_ntz, value int")
    assert tuples(
        with_adjacent_value(df, ["key"], "at", "beside", "value", step)
    ) == sort_rows(expected)


def test_value_ranks_give_exact_ranks_and_percentiles(spark):
    rng = random.Random(3)
    values = [
        rng.choice([0, 7, rng.randrange(-(10**6), 10**6), 10**9 + rng.randrange(9)])
        for _ in range(500)
    ]
    ranks = compute_value_ranks(
        spark.createDataFrame(
            [(None, value) for value in values], "key int, value long"
        ),
        ["key"],
        "value",
    )
    expected = [
        (value, ties, sum(other < value for other in values), 500)
        for value, ties in Counter(values).items()
    ]
    assert tuples(ranks.drop("key")) == sorted(expected)
    quantiles = [0, 0.1, 0.5, 0.731, 1]
    actual = ranks.agg(
        *[interpolated_at("value", 1 + q * (F.col("total") - 1)) for q in quantiles]
    ).first()
    assert list(actual) == pytest.approx(np.quantile(values, quantiles))


def test_fill_calendar_fills_gaps_per_key_through_end_date(spark):
    rows = [
        ("a", date(2024, 11, 1), 5),
        ("a", date(2025, 1, 1), None),
        ("a", date(2025, 9, 1), 1),
        ("b", date(2025, 3, 1), 1),
    ]
    df = spark.createDataFrame(rows, "key string, month date, amount int")
    filled_df = fill_calendar(df, "month", ["key"], F.lit(date(2025, 2, 1)), "month")
    assert [(key, month.month, amount) for key, month, amount in tuples(filled_df)] == [
        ("a", 11, 5),
        ("a", 12, 0),
        ("a", 1, 0),
        ("a", 2, 0),
    ]


@pytest.mark.parametrize("narrow_limit", [1, 5, 64])
def test_cooccurrence_counts_are_exact_for_any_group_size_threshold(
    spark, narrow_limit
):
    rng = random.Random(4)
    groups = [rng.sample(range(12), rng.randrange(1, 6)) for _ in range(40)] + [
        [0, 1, 2, 3]
    ] * 2
    groups += [rng.sample(range(8, 30), 13) for _ in range(5)]
    counts = Counter(
        itemset
        for group in groups
        for size in (2, 3, 4)
        for itemset in combinations(sorted(group), size)
    )
    frequent_itemsets = defaultdict(list)
    for itemset, support in sorted(counts.items()):
        if support >= 3:
            frequent_itemsets[len(itemset)].append((list(itemset), support))

    totals = Counter(member for group in groups for member in group)
    memberships = [
        (group_id, member, totals[member])
        for group_id, group in enumerate(groups)
        for member in group
    ]
    memberships = spark.createDataFrame(
        memberships, "group long, member long, total long"
    )
    miner = Groups(memberships.selectExpr("*", "3 AS least"), narrow_limit)
    pairs = miner.pairs()
    assert [([a, b], support) for a, b, support in tuples(pairs)] == frequent_itemsets[
        2
    ]
    assert list(map(tuples, miner.larger_sets(pairs, 3, 4))) == [
        frequent_itemsets[3],
        frequent_itemsets[4],
    ]

    variable_support_pairs = Groups(
        memberships.selectExpr("*", "1 + member % 4 AS least"), narrow_limit
    ).pairs()
    expected = [
        (*pair, n)
        for pair, n in counts.items()
        if len(pair) == 2 and n > max(pair[0] % 4, pair[1] % 4)
    ]
    assert tuples(variable_support_pairs) == sorted(expected)


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(5)
    edges = (
        [(node, node + 1) for node in range(400)]
        + [(1000, node) for node in range(900, 1100)]
        + [(7, 7), (3, 2)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2300, 2600)) for _ in range(250)
    ]
    result_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert dict(
        tuples(result_df, "node", "component")
    ) == reference_connected_components(edges)


@pytest.mark.parametrize(
    "moves",
    [
        {(node, node + 1): 1 for node in range(19)},
        {(0, 1): 1, (1, 0): 1, (2, 0): 5, (2, 3): 1, (3, 4): 1, (4, 5): 1, (5, 3): 1},
        {},
    ],
    ids=["chain into a dead end", "two closed loops", "no moves"],
)
def test_page_rank_matches_reference_within_tolerance(spark, moves):
    out_weights = Counter()
    for (source, _), count in moves.items():
        out_weights[source] += count
    edges = [
        (source, target, count / out_weights[source])
        for (source, target), count in moves.items()
    ]
    nodes = spark.range(20).selectExpr("id AS node", "1 + id AS guess")
    result_df = page_rank(
        nodes, spark.createDataFrame(edges, "source long, target long, chance double")
    )
    assert dict(tuples(result_df)) == pytest.approx(
        reference_pagerank(range(20), moves), rel=1e-3
    )


def test_apriori_prunes_candidates_with_infrequent_subsets(spark):
    triples = [*combinations((1, 2, 3, 4), 3), (1, 2, 5), (1, 3, 5)]
    frequent_itemsets = spark.createDataFrame(
        [(list(triple),) for triple in triples], "members array<long>"
    )
    assert tuples(generate_apriori_candidates(frequent_itemsets, 4)) == [
        ([1, 2, 3, 4],)
    ]


def test_community_detection_iterates_until_convergence(spark):
    """Edge weights decrease along the chain, so the first node's label propagates one hop per iteration."""
    chain = [(node, node + 1, 2 ** (8 - node)) for node in range(7)] + [
        (100, 101, 10**6)
    ]
    symmetric_edges = chain + [(b, a, weight) for a, b, weight in chain]
    edges = spark.createDataFrame(
        symmetric_edges, "source long, target long, weight long"
    )
    assert tuples(detect_communities(edges)) == [
        *((node, 0) for node in range(8)),
        (100, 100),
        (101, 100),
    ]
