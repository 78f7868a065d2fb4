"""Check the error bounds of sketches and vector searches against exact results."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, exp, floor, lit, rand

from quotemill.operators.vectors import correlation_matrix, find_similar_pairs
from quotemill.plans import similarity, similarity_sql, sketches
from quotemill.runtime import create_small_dataframe
from quotemill.schemas import CHANGE_24H
from quotemill.sources.tables import read_table
from tests.compare import run_reference_query

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "tables", ["larger_tables", "awkward_tables", "empty_tables"]
)


def read_market_polls(tables_dir):
    return run_reference_query(
        "SELECT *, extracted_at::DATE AS day FROM market_polls", tables_dir
    ).to_pandas()


def make_vectors_df(spark, matrix):
    rows = [
        (
            f"{n:04d}",
            [{"index": i, "value": x} for i, x in enumerate(row) if not np.isnan(x)],
        )
        for n, row in enumerate(matrix)
    ]
    return create_small_dataframe(
        spark, rows, "id string, vector array<struct<index int, value double>>"
    )


@PARAMETRIZE_DATASETS
def test_change_quantiles_are_within_rank_error_bound(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    changes = (
        read_market_polls(tables_dir)
        .dropna(subset=["current_price", CHANGE_24H])
        .groupby("day")[CHANGE_24H]
    )
    actual = sketches.run_approx_change_quantiles(spark, tables_dir).collect()
    assert len(actual) == len(sketches.PERCENTILES) * changes.ngroups
    for row in actual:
        values = changes.get_group(row.poll_date)
        q = row.percentile_no / 100
        assert row.value_count == len(values)
        assert (values < row.change_pct).sum() <= (q + 0.002) * len(values) + 1
        assert (values <= row.change_pct).sum() >= (q - 0.002) * len(values) - 1


@PARAMETRIZE_DATASETS
def test_distinct_coin_counts_are_within_five_percent(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    records = read_market_polls(tables_dir)
    actual = sketches.run_approx_distinct_coins(spark, tables_dir).collect()
    assert {row.poll_date: row.row_count for row in actual} == Counter(records.day)
    for row in actual:
        for estimate, days in (
            (row.coins_day, 0),
            (row.coins_7d, 6),
            (row.coins_to_date, 9999),
        ):
            window_ids = records.id[
                records.day.between(row.poll_date - timedelta(days), row.poll_date)
            ]
            assert estimate == pytest.approx(window_ids.nunique(), rel=0.05)


def test_high_cardinality_estimates_ignore_duplicates_and_order(spark):
    num_coins = 300_000
    polls_df = spark.range(0, num_coins, 1, 1).selectExpr(
        "string(id) AS id",
        "make_timestamp_ntz(2024, 3, 1 + id % 2, 0, 0, 0) AS extracted_at",
    )
    estimates = sorted(sketches.approx_distinct_coins(polls_df).collect())
    assert (
        sorted(sketches.approx_distinct_coins(polls_df.repartition(7)).collect())
        == estimates
    )
    with_duplicates = sorted(
        sketches.approx_distinct_coins(polls_df.union(polls_df)).collect()
    )
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in estimates]
    assert estimates[1][2:] == pytest.approx(
        (num_coins / 2, num_coins, num_coins), rel=0.02
    )


def test_finds_frequent_coins_in_high_cardinality_input(spark):
    # ID frequencies roughly follow a power law, with about 200,000 distinct values.
    coin_id = floor(exp(rand(0) * 17)).cast("string")
    trending_df = spark.range(0, 600_000, 1, 8).withColumn("id", coin_id)
    exact_counts = dict(trending_df.groupBy("id").count().collect())
    error_bound = sum(exact_counts.values()) / 10_000
    null_ids_df = spark.range(99_999).select(lit(None).cast("string"))
    actual = dict(
        sketches.approx_frequent_trending(trending_df.union(null_ids_df)).collect()
    )
    assert len(actual) == 100
    assert all(
        abs(estimate - exact_counts[coin]) <= error_bound
        for coin, estimate in actual.items()
    )
    max_excluded_count = max(
        count for coin, count in exact_counts.items() if coin not in actual
    )
    assert (
        max_excluded_count
        <= min(exact_counts[coin] for coin in actual) + 2 * error_bound
    )


def test_frequent_coins_count_duplicates_and_distinguish_similar_ids(
    spark, awkward_tables
):
    entries = read_table(spark, awkward_tables, "trending_polls").collect()
    actual = sketches.run_approx_frequent_trending(spark, awkward_tables).collect()
    assert dict(actual) == Counter(
        entry.id for entry in entries if entry.id is not None
    )


@pytest.mark.parametrize("coins", [0, 7, 49_153, 98_330, 300_000])
def test_frequent_coins_return_full_top_k_for_uniform_input(spark, coins):
    trending_df = spark.range(0, coins, 1, 1).select(col("id").cast("string"))
    actual = dict(sketches.approx_frequent_trending(trending_df).collect())
    assert len(actual) == min(coins, 100)
    assert all(abs(estimate - 1) <= coins / 10_000 for estimate in actual.values())


@PARAMETRIZE_DATASETS
def test_similar_coins_have_high_recall_and_no_false_positives(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    pairs = run_reference_query(
        similarity_sql.ALL_SIMILAR_COINS, tables_dir
    ).to_pylist()
    expected = {(pair["id_a"], pair["id_b"]): pair["similarity"] for pair in pairs}
    actual = similarity.run_approx_similar_coins(spark, tables_dir).collect()
    assert all(row.similarity == pytest.approx(expected[row[:2]]) for row in actual)
    assert len(actual) == len({row[:2] for row in actual}) >= 0.9 * len(expected)


def test_search_finds_near_threshold_pairs_and_all_duplicate_vectors(spark, tiny_tasks):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(300, 40))
    noisy_copies = originals + rng.normal(scale=0.31, size=originals.shape)
    matrix = np.vstack(
        [originals, noisy_copies, np.tile(rng.normal(size=40), (150, 1))]
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = set(zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T, 1) >= 0.95)))

    rows = find_similar_pairs(make_vectors_df(spark, matrix), 0.95, block=32).collect()
    actual = {(int(row.id_a), int(row.id_b)) for row in rows}
    assert len(actual) == len(rows) and actual <= expected
    near_threshold = {pair for pair in expected if pair[0] < len(originals)}
    assert expected - near_threshold <= actual
    assert len(near_threshold & actual) >= 0.97 * len(near_threshold) > 100


def test_blockwise_correlations_match_pandas(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 25))
    matrix[0], matrix[1, :-1] = 0.1, 0.3
    matrix[rng.random(matrix.shape) < 0.3] = np.nan
    overlap = np.isfinite(matrix).astype(int) @ np.isfinite(matrix).T
    expected = pd.DataFrame(matrix.T).corr().to_numpy()

    rows = correlation_matrix(make_vectors_df(spark, matrix), 10, block=8).collect()
    expected_pairs = list(zip(*np.nonzero(np.triu(overlap, 1) >= 10)))
    assert sorted((int(row.id_a), int(row.id_b)) for row in rows) == expected_pairs
    for row in rows:
        pair = int(row.id_a), int(row.id_b)
        assert row.overlap == overlap[pair]
        assert row.correlation == (
            None if np.isnan(expected[pair]) else pytest.approx(expected[pair])
        )
