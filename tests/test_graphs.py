"""Check co-occurrence, connected components and PageRank against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from quotemill.operators import baskets as baskets_module
from quotemill.operators.baskets import Baskets
from quotemill.operators.components import connected_components
from quotemill.plans import trending, trending_sql
from quotemill.runtime import create_small_dataframe
from tests.compare import run_reference_query


@pytest.fixture(scope="module")
def contents():
    """Return many small baskets, one with an isolated item, and two large overlapping baskets."""
    rng = random.Random(0)
    small_baskets = [
        {0, *rng.sample(range(280, 330), rng.randrange(6))} for _ in range(120)
    ]
    return [*small_baskets, {-1}, set(range(300)), set(range(290, 580))]


def make_baskets(spark, contents):
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(contents)
        for item in [*items, *items, None]
    ]
    return Baskets(
        create_small_dataframe(spark, rows, "list bigint, coin bigint"), "list", "coin"
    )


def count_cooccurrences(contents):
    return Counter(
        pair for items in contents for pair in combinations(sorted(items), 2)
    )


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_frequent_pairs_match_brute_force(spark, contents, min_shared, tiny_tasks):
    support = Counter(item for items in contents for item in items)
    expected = [
        (a, b, n, support[a], support[b])
        for (a, b), n in count_cooccurrences(contents).items()
        if n >= min_shared
    ]
    assert sorted(
        make_baskets(spark, contents).frequent_pairs(min_shared).collect()
    ) == sorted(expected)


def test_partner_counts_match_brute_force(spark, contents, tiny_tasks):
    expected = Counter(item for pair in count_cooccurrences(contents) for item in pair)
    assert (
        dict(make_baskets(spark, contents).partner_counts().collect())
        == {-1: 0} | expected
    )


def test_counts_basket_too_large_for_pair_enumeration(spark):
    num_items = 200_000
    large_df = spark.range(num_items).selectExpr("0L AS list", "id AS coin")
    small_df = create_small_dataframe(
        spark, [(1, 5), (1, 6), (1, -1)], "list bigint, coin bigint"
    )
    baskets = Baskets(large_df.union(small_df), "list", "coin")
    assert baskets.frequent_pairs(2).collect() == [(5, 6, 2, 2, 2)]
    degree_histogram = dict(
        baskets.partner_counts().groupBy("partners").count().collect()
    )
    assert degree_histogram == {2: 1, num_items: 2, num_items - 1: num_items - 2}


@pytest.mark.parametrize("max_held", [3, 512])
def test_large_basket_cohorts_match_brute_force(spark, monkeypatch, max_held):
    monkeypatch.setattr(baskets_module, "BLOCK_ITEMS", 8)
    monkeypatch.setattr(baskets_module, "MAX_HELD", max_held)
    rng = random.Random(1)
    contents = [set(rng.sample(range(60), 35)) for _ in range(5)] + [
        set(range(60, 72))
    ] * 3
    contents += [set(rng.sample(range(50, 80), 3)) for _ in range(25)] * 2
    support = Counter(i for items in contents for i in items)
    pair_counts = count_cooccurrences(contents)
    expected_edges = [
        (a, b)
        for (a, b), n in pair_counts.items()
        if n >= 3 and 4 * n >= support[a] + support[b]
    ]

    def label_components(edges):
        labels = {item: item for item in support}
        for a, b in edges:
            low, high = sorted([labels[a], labels[b]])
            labels = {
                item: low if label == high else label for item, label in labels.items()
            }
        return labels

    def compute_degrees(edges):
        return dict.fromkeys(support, 0) | Counter(
            item for edge in edges for item in edge
        )

    baskets = make_baskets(spark, contents)
    assert dict(baskets.partner_counts().collect()) == compute_degrees(pair_counts)
    edges_df, degrees_df = baskets.links(
        3, lambda intersection, union: 3 * intersection >= union
    )
    assert dict(degrees_df.collect()) == compute_degrees(expected_edges)
    assert label_components(edges_df.collect()) == label_components(expected_edges)


def test_results_are_exact_for_overlapping_lists_too_large_for_pair_enumeration(spark):
    # 30,000 coins are in all three large lists and 20,000 are in two.
    # Consecutive coins are also paired into two-item lists.
    large_lists_df = spark.range(150_000).selectExpr(
        "id div 3 + id % 3 * 10000", "-1 - id % 3"
    )
    trending_df = (
        spark.range(70_000)
        .withColumn("load_id", expr("id div 2"))
        .union(large_lists_df)
    )
    groups_df = (
        trending.co_trending_groups(trending_df).groupBy("group_size", "links").count()
    )
    assert sorted(groups_df.collect()) == [
        (1, 0, 20_000),
        (2, 1, 20_000),
        (30_000, 29_999, 30_000),
    ]
    scores = trending.trending_influence(trending_df).groupBy("partners")
    degrees, coin_counts, score_sums = zip(
        *sorted(scores.agg(count("*"), F.sum("influence")).collect())
    )
    assert (degrees, coin_counts) == (
        (49_999, 59_999, 69_999),
        (20_000, 20_000, 30_000),
    )
    assert sum(score_sums) == pytest.approx(1)


def test_connected_components_of_chain_star_and_ring(spark, tiny_tasks):
    chain = range(300)
    star = range(1000, 1200)
    ring = range(2000, 2005)
    edges = [
        *zip(chain, chain[1:]),
        *((n, star[0]) for n in star[1:]),
        *zip(ring, [*ring[1:], ring[0]]),
    ]
    members = {}
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a int, b int")
    )
    for node, component in components_df.collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(chain),
        list(star),
        list(ring),
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_long_chain_converges_to_single_component(spark):
    components_df = connected_components(
        spark.range(100_000).selectExpr("id", "id + 1")
    )
    assert [
        size for _, size in components_df.groupBy("component").count().collect()
    ] == [100_001]


@pytest.mark.parametrize("tables", ["usual_tables", "awkward_tables"])
def test_influence_solves_the_pagerank_equations(spark, tables, request, tiny_tasks):
    tables_dir = request.getfixturevalue(tables)
    pairs = run_reference_query(
        trending_sql.COOCCURRENCE_COUNTS, tables_dir
    ).to_pylist()
    coins = sorted({pair[column] for pair in pairs for column in ("id_a", "id_b")})
    weights = np.zeros((len(coins), len(coins)))
    for pair in pairs:
        weights[coins.index(pair["id_a"]), coins.index(pair["id_b"])] = pair[
            "lists_together"
        ]
    weights += weights.T
    coefficients = np.eye(len(coins)) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(coins), 0.15 / len(coins))
    )

    actual = trending.run_trending_influence(spark, tables_dir).collect()
    ids, degrees, influence = zip(*sorted(actual))
    assert list(ids) == coins
    assert list(degrees) == np.count_nonzero(weights, axis=0).tolist()
    assert influence == pytest.approx(expected_scores, rel=1e-9, abs=0)


def test_influence_is_empty_for_empty_input(spark, empty_tables):
    assert trending.run_trending_influence(spark, empty_tables).isEmpty()
