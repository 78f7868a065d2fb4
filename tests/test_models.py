"""Evaluate models on held-out data, and against NumPy where an exact result exists."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quotemill.models import anomalies, factors, forecasts, forecasts_sql, segments
from quotemill.plans.records_sql import RETURNS
from quotemill.schemas import CHANGE_7D, CHANGE_24H
from quotemill.sources.tables import read_table
from tests.compare import assert_results_equal, run_reference_query
from tests.samples import START, make_dataframe, write_tables

EXAMPLE_QUERIES = {
    forecasts.run_next_day_direction: forecasts_sql.DIRECTION_EXAMPLES,
    forecasts.run_volume_forecast: forecasts_sql.VOLUME_EXAMPLES,
    forecasts.run_trending_forecast: forecasts_sql.TRENDING_EXAMPLES,
}


@pytest.fixture(scope="module")
def patterned_tables(tmp_path_factory):
    """Generate a market with autocorrelated returns, stationary volumes and often-trending coins.

    The records include gaps, null values, bad ticks and duplicates.
    """
    rng, records, trending_rows = random.Random(0), [], []
    for coin in range(80):
        price, change = 1.0, 0.0
        for day in range(28):
            change = 0.6 * change + rng.gauss(0, 3)
            price *= 1 + change / 100
            extracted_at = START + timedelta(day)
            row = {
                "id": str(coin),
                "load_id": day,
                "item_no": coin,
                "extracted_at": extracted_at,
            }
            metrics = {
                "current_price": rng.choice([price] * 60 + [None, 0, 1000 * price]),
                "total_volume": rng.choice(
                    [2 ** (coin / 4 + rng.gauss(0, 1))] * 30 + [None]
                ),
                "market_cap": 10.0 ** (coin % 9),
                CHANGE_24H: rng.choice([change] * 30 + [None]),
                CHANGE_7D: rng.gauss(0, 10),
            }
            records += [row | metrics] * rng.choice([1] * 18 + [0, 2])
            if rng.random() < (0.6 if coin < 12 else 0.03):
                trending_rows.append(row | {"rank": coin})
    return write_tables(
        tmp_path_factory.mktemp("patterned"),
        market_polls=records,
        trending_polls=trending_rows,
        market_data={record["id"]: record for record in records}.values(),
    )


@pytest.fixture(params=["usual_tables", "patterned_tables"])
def learnable_tables(request):
    return request.getfixturevalue(request.param)


def load_examples(job, data_dir, days_to_end_filter):
    predicate = f"{forecasts_sql.LAST_DAY} - poll_date {days_to_end_filter}"
    return run_reference_query(
        f"FROM ({EXAMPLE_QUERIES[job]}) WHERE {predicate}", data_dir
    )


@pytest.mark.parametrize("tables", ["usual_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("job", EXAMPLE_QUERIES, ids=lambda job: job.__name__)
def test_every_held_out_example_gets_a_valid_prediction(spark, job, tables, request):
    data_dir = request.getfixturevalue(tables)
    result = job(spark, data_dir).toArrow()
    assert_results_equal(
        result.drop_columns(result.column_names[-1]),
        load_examples(job, data_dir, "BETWEEN 1 AND 7"),
    )
    is_volume = job is forecasts.run_volume_forecast
    for prediction in result.columns[-1].to_pylist():
        assert 0 < prediction < np.inf if is_volume else 0 <= prediction <= 1


def test_direction_forecast_beats_class_prior_on_brier_score(spark, learnable_tables):
    job = forecasts.run_next_day_direction
    prior = load_examples(job, learnable_tables, "> 7").to_pandas().went_up.mean()
    preds = job(spark, learnable_tables).toArrow().to_pandas()
    assert ((preds.p_up - preds.went_up) ** 2).mean() < 0.95 * (
        (prior - preds.went_up) ** 2
    ).mean()


def test_volume_forecast_beats_naive_baseline(spark, learnable_tables):
    preds = forecasts.run_volume_forecast(spark, learnable_tables).toArrow().to_pandas()
    ratios = preds[["volume_predicted", "volume_today"]].div(preds.volume_next, axis=0)
    errors = np.log(ratios).abs().mean()
    assert errors.volume_predicted < 0.9 * errors.volume_today


def test_trending_forecast_exceeds_minimum_auc(spark, learnable_tables):
    preds = (
        forecasts.run_trending_forecast(spark, learnable_tables).toArrow().to_pandas()
    )
    positive_scores, negative_scores = (
        preds.p_trending[preds.trended_next == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (1 + np.sign(positive_scores[:, None] - negative_scores).mean()) / 2
    assert roc_auc > 0.7


def test_forecasts_do_not_leak_future_data(spark, usual_tables):
    polls = read_table(spark, usual_tables, "market_polls")
    trending = read_table(spark, usual_tables, "trending_polls")
    (max_extracted_at,) = polls.agg(F.max("extracted_at")).first()
    first_test_day = max_extracted_at.date() - timedelta(forecasts.TEST_DAYS)
    is_future = col("extracted_at").cast("date") > first_test_day
    metric_columns = ("current_price", "total_volume", CHANGE_24H)
    altered_polls = polls.withColumns(
        {name: when(is_future, 3).otherwise(1) * col(name) for name in metric_columns}
    )

    def predict(polls, trending):
        for result in (
            forecasts.next_day_direction(polls),
            forecasts.volume_forecast(polls),
            forecasts.trending_forecast(polls, trending),
        ):
            first_day_df = result.where(col("poll_date") == first_test_day)
            yield first_day_df.select("id", result.columns[-1])

    altered_trending = trending.where(~is_future)
    for original, altered in zip(
        predict(polls, trending), predict(altered_polls, altered_trending)
    ):
        assert dict(altered.collect()) == pytest.approx(dict(original.collect())) != {}


@pytest.mark.parametrize("days", [2, 9, 12])
def test_forecasts_handle_little_or_no_training_data(spark, days):
    constant_rows = [
        {
            "id": "a",
            "load_id": day,
            "extracted_at": START + timedelta(day),
            "current_price": 1,
            "total_volume": 5,
        }
        for day in range(days)
    ]
    polls = make_dataframe(spark, "market_polls", constant_rows)
    assert all(
        0 <= row.p_up <= 0.5 for row in forecasts.next_day_direction(polls).collect()
    )
    predicted = [
        row.volume_predicted for row in forecasts.volume_forecast(polls).collect()
    ]
    assert predicted == pytest.approx([5] * min(days - 1, forecasts.TEST_DAYS))


@pytest.mark.parametrize(
    "tables", ["patterned_tables", "usual_tables", "larger_tables"]
)
def test_segments_are_compact_and_independent_of_partitioning(spark, tables, request):
    market = read_table(spark, request.getfixturevalue(tables), "market_data")
    result = segments.cluster_coins(market).toArrow()
    assert_results_equal(segments.cluster_coins(market.repartition(5)), result)

    coins = (
        market.toArrow()
        .to_pandas()
        .dropna(subset=["current_price", CHANGE_24H, CHANGE_7D])
    )
    coins = coins.query("market_cap > 0 and total_volume > 0").merge(
        result.to_pandas(), how="outer"
    )
    size = np.log(coins.market_cap)
    turnover = np.log(coins.total_volume / coins.market_cap)
    features = coins[[CHANGE_24H, CHANGE_7D]].assign(size=size, turnover=turnover)
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(coins.segment).mean()
    assert set(centroids.index) == set(range(8))
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert coins.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(coins)), coins.segment]
    )
    assert (coins.distance**2).sum() <= 0.6 * (features**2).to_numpy().sum()
    assert (distances.argmin(axis=1) == coins.segment).mean() >= 0.95


@pytest.mark.parametrize("coins", [0, 1, 30])
def test_identical_coins_form_one_segment(spark, coins):
    quote = {
        "current_price": 0,
        "market_cap": 0.1,
        "total_volume": 3,
        CHANGE_24H: 0.1,
        CHANGE_7D: 0,
    }
    market = make_dataframe(
        spark,
        "market_data",
        [{"id": "bare"}, *(quote | {"id": str(n)} for n in range(coins))],
    )
    assert [row[1:] for row in segments.cluster_coins(market).collect()] == [
        (0, 0.0)
    ] * coins


def test_factors_are_the_leading_singular_vectors(spark, learnable_tables):
    query = f"FROM {RETURNS} QUALIFY count(*) OVER (PARTITION BY id) >= 20"
    returns = run_reference_query(query, learnable_tables).to_pandas()
    matrix = returns.pivot(index="id", columns="poll_date", values="log_return").fillna(
        0
    )
    _, singular_values, singular_vectors = np.linalg.svd(matrix.to_numpy())
    result = factors.run_market_factors(spark, learnable_tables).toArrow().to_pandas()
    assert set(result.factor_no) == {1, 2, 3}
    for factor_no, factor in result.sort_values("poll_date").groupby("factor_no"):
        vector = singular_vectors[factor_no - 1]
        loadings = factor.loading.to_numpy()
        assert list(factor.poll_date) == list(matrix.columns)
        assert loadings == pytest.approx(vector * np.sign(vector @ loadings), abs=1e-9)
        expected_share = (
            singular_values[factor_no - 1] ** 2 / (singular_values**2).sum()
        )
        assert factor.explained_share.to_numpy() == pytest.approx(expected_share)


@pytest.mark.parametrize(
    ("days", "growth", "shares"), [(0, 1.1, []), (25, 1.0, []), (25, 1.1, [1.0] * 24)]
)
def test_factor_count_does_not_exceed_matrix_rank(spark, days, growth, shares):
    rows = [
        {
            "id": coin,
            "load_id": day,
            "extracted_at": START + timedelta(day),
            "current_price": growth**day,
        }
        for coin in "abcd"
        for day in range(days)
    ]
    result = factors.market_factors(
        make_dataframe(spark, "market_polls", rows)
    ).collect()
    assert [row.explained_share for row in result] == pytest.approx(shares)


def test_injected_anomalies_are_flagged_with_few_false_positives(spark, usual_tables):
    query = "SELECT DISTINCT * FROM market_polls ORDER BY load_id, item_no"
    records = run_reference_query(query, usual_tables).to_pylist()
    # Synthetic corruptions, as (column, multiplier) pairs.
    corruptions = [
        ("current_price", 1.3),
        ("market_cap", 0.5),
        ("circulating_supply", 0.1),
        ("total_volume", 1e7),
    ]
    complete = [
        record for record in records if all(record[column] for column, _ in corruptions)
    ]
    injected_keys = set()
    for record, (column, factor) in zip(
        random.Random(0).sample(complete, 80), corruptions * 20
    ):
        record[column] *= factor
        injected_keys.add((record["load_id"], record["item_no"]))
    scores = anomalies.quote_anomaly_scores(
        make_dataframe(spark, "market_polls", records * 2)
    ).collect()
    flagged_keys = {row[:2] for row in scores if row.needs_review}
    assert len(scores) == len(records)
    assert injected_keys <= flagged_keys
    assert len(flagged_keys - injected_keys) < 0.08 * len(records)


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
def test_every_record_gets_a_finite_anomaly_score(spark, tables, request, tiny_tasks):
    data_dir = request.getfixturevalue(tables)
    scores = anomalies.run_quote_anomaly_scores(spark, data_dir).toArrow()
    records = run_reference_query(
        "SELECT DISTINCT load_id, item_no, id FROM market_polls", data_dir
    )
    assert_results_equal(scores.select(records.column_names), records)
    assert np.isfinite(scores["anomaly_score"].to_numpy()).all()
