"""Test operators that split large groups against a single window or a sequential loop."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, last, lead

from quotemill.operators import series as scans
from quotemill.operators.keyed import upsert
from quotemill.operators.quantiles import (
    exact_quantiles,
    exact_quantiles_over_intervals,
)
from quotemill.operators.series import SLICE_COLUMN, SlicedSeries
from quotemill.operators.skew import HotKeys, KeySet
from quotemill.operators.smoothing import with_exponential_averages
from quotemill.operators.steps import detect_anchored_steps, find_first_step_candidates
from quotemill.runtime import create_small_dataframe
from tests.compare import assert_results_equal


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a DataFrame with two thirds of its rows in two keys (one null) and sparse values."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(200)}"]),
            rng.choice([None, 0.0, -0.0, 1.5]),
            n,
            rng.randrange(999) if rng.random() < 0.03 else None,
        )
        for n in range(3000)
    ]
    return create_small_dataframe(
        spark, rows, "key string, tied double, serial bigint, value bigint"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_scans_match_single_window(skewed, keys, tiny_tasks):
    value = col("value")
    order_by = ["tied", "serial"]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    series = SlicedSeries(skewed, keys, order_by)
    sliced = series.scan(
        skewed,
        place=scans.row_number(),
        total=scans.running_sum(col("serial")),
        peak=scans.running_max(value),
        known=scans.forward_fill(value),
        before=scans.lag_scan(value),
        after=scans.lead_scan(value),
    )
    window_exprs = {
        "place": count("*"),
        "total": F.sum("serial"),
        "peak": F.max(value),
        "known": last(value, ignorenulls=True),
        "before": lag(value),
        "after": lead(value),
    }
    assert_results_equal(
        sliced.drop(SLICE_COLUMN),
        skewed.withColumns({n: f.over(window) for n, f in window_exprs.items()}),
    )
    max_slice_rows = (
        sliced.groupBy(*keys, SLICE_COLUMN).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows <= 2 * tiny_tasks


def test_small_input_is_not_sliced(skewed):
    assert SlicedSeries(skewed, ["key"], ["serial"]).cuts == 0


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark, tiny_tasks):
    df = spark.range(900).selectExpr(
        "'hot' AS key", "struct(greatest(id, 300) AS n) AS _probe"
    )
    distinct_df = SlicedSeries(df, ["key"], ["_probe"]).distinct(df)
    assert distinct_df.sameSemantics(df.distinct())
    assert distinct_df.count() == 600


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how, tiny_tasks):
    lookup = create_small_dataframe(
        spark, [("hot", 1), ("k1", 2), ("absent", 3)], "key string, extra int"
    )
    hot_keys = HotKeys.of(skewed, "key")
    assert_results_equal(
        hot_keys.join(skewed, lookup, how), skewed.join(lookup, "key", how)
    )
    max_count = (
        hot_keys.scatter(skewed)
        .groupBy(hot_keys.join_columns)
        .count()
        .agg(F.max("count"))
    )
    assert max_count.first()[0] <= 2 * tiny_tasks


@pytest.mark.parametrize(("serials", "is_small"), [(20, True), (600, False)])
def test_key_set_is_broadcast_only_if_small(skewed, serials, is_small, tiny_tasks):
    subset_df = skewed.filter(f"serial < {serials} AND key IS NOT NULL")
    keys = KeySet(subset_df, "key")
    assert keys.is_small is is_small
    assert_results_equal(
        keys.within(skewed), skewed.join(subset_df, "key", "left_semi")
    )
    assert_results_equal(
        keys.outside(skewed), skewed.join(subset_df, "key", "left_anti")
    )


@pytest.mark.parametrize("batch_keys", [10, 80])
def test_upsert_keeps_latest_row_per_key(spark, batch_keys, tiny_tasks):
    target = spark.range(5, 60).selectExpr("id", "1L AS version")
    batch = spark.range(batch_keys).selectExpr(
        "id", "id % 2 * 2 AS version", "'new' AS note"
    )
    expected = {n: (n, 1, None) for n in range(5, 60)}
    expected |= {
        n: (n, n % 2 * 2, "new")
        for n in range(batch_keys)
        if n % 2 or n not in expected
    }
    assert sorted(upsert(target, batch, "id", ["version"]).collect()) == sorted(
        expected.values()
    )


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "one": [4.0],
        "even": [1.0, 2.0, 4.0, 9.0],
        "around zero": [-1.0, -5e-324, -0.0, 0.0, 5e-324, 3.0],
        "one band": 1 + rng.random(501) * 1e-9,
        "mostly one value": [2.5] * 400 + list(rng.normal(size=300)),
        "all magnitudes": rng.choice([-1, 1], 1000)
        * 10.0 ** rng.uniform(-300, 300, 1000),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [None, *values]
    ]
    probabilities = {
        "lowest": 0.0,
        "third": 1 / 3,
        "median": 0.5,
        "high": 0.95,
        "highest": 1.0,
    }
    df = create_small_dataframe(
        spark, [*rows, ("no values", None)], "name string, x double"
    )
    result = {
        row.name: row[1:]
        for row in exact_quantiles(df, ["name"], "x", probabilities).collect()
    }
    assert result.keys() == groups.keys()
    for name, group in groups.items():
        assert result[name] == pytest.approx(
            np.quantile(group, list(probabilities.values())), rel=1e-13, abs=0
        )


def test_interval_quantiles_match_numpy_at_every_step(spark):
    rng = random.Random(0)
    intervals = [(40, 40, 7.0), (41, 42, None), (44, 45, -1.0), (45, 45, -1.0)]
    for _ in range(400):
        start, end = sorted(rng.choices(range(30), k=2))
        intervals.append(
            (start, end, rng.choice([None, 0.0, rng.gauss(), rng.gauss(1, 1e-9)]))
        )
    probabilities = {"lowest": 0.0, "median": 0.5, "high": 0.8}
    df = create_small_dataframe(spark, intervals, "since int, until bigint, x double")
    result = (
        exact_quantiles_over_intervals(df, "since", "until", "x", probabilities)
        .orderBy("step")
        .collect()
    )
    assert [row.step for row in result] == [*range(30), 40, 44, 45]
    for step, *quantiles in result:
        values = [
            x for start, end, x in intervals if start <= step <= end and x is not None
        ]
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-13
        )


def test_exponential_averages_match_recurrence_on_long_series(spark):
    prices = np.exp(np.random.default_rng(0).normal(scale=4, size=3000)).tolist()
    df = create_small_dataframe(
        spark,
        [("a", *point) for point in enumerate(prices)],
        "id string, day int, x double",
    )
    smoothed = with_exponential_averages(
        df, ["id"], "day", "x", {"fast": 2, "slow": 400}
    )
    fast = slow = prices[0]
    for row in smoothed.orderBy("day").collect():
        fast = fast + 2 / 3 * (row.x - fast)
        slow = slow + 2 / 401 * (row.x - slow)
        assert (row.fast, row.slow) == pytest.approx((fast, slow), rel=1e-11)


def test_first_step_candidates_are_minimal_and_complete_for_increasing_prices():
    prices = 1.001 ** np.arange(8000)
    candidates = find_first_step_candidates(prices, (0.95, 1.05))
    anchors = np.linspace(0.9, 1.1, 2001)[:, None]
    first_crossings = ((prices < anchors * 0.95) | (prices > anchors * 1.05)).argmax(
        axis=1
    )
    assert set(first_crossings) == set(candidates) and len(candidates) == 102


@pytest.mark.parametrize("block_rows", [1, 7, 100, 5000])
def test_blockwise_step_detection_matches_sequential_scan(
    spark, block_rows, tiny_tasks
):
    rng = np.random.default_rng(0)
    price_paths = {
        "wandering": np.exp(np.cumsum(rng.normal(scale=0.02, size=700))),
        "climbing": 1.003 ** np.arange(500),
        "spiky": rng.choice([1.0, 1.05, 0.95, 1000.0], 300),
        "flat": np.ones(200),
        "single": np.ones(1),
    }
    expected = []
    for name, prices in price_paths.items():
        anchor, step_no = prices[0], 0
        for index, price in enumerate(prices):
            if price > anchor * 1.05 or price < anchor * 0.95:
                step_no += 1
                expected.append((name, index, step_no, anchor))
                anchor = price
    points = [
        (name, *point)
        for name, prices in price_paths.items()
        for point in enumerate(prices)
    ]
    df = create_small_dataframe(spark, points, "name string, at int, x double")
    steps = detect_anchored_steps(
        SlicedSeries(df, ["name"], ["at"]), df, "x", (0.95, 1.05), block_rows
    )
    assert sorted(steps.select("name", "at", "step_no", "anchor").collect()) == sorted(
        expected
    )
