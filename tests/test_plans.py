"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from quotemill.ingest import extracts
from quotemill.operators.keyed import upsert
from quotemill.plans import backfills, changes, prices, quality, reports
from quotemill.sources.tables import read_table


@pytest.fixture
def plan_of(spark, usual_tables, capsys):
    def explain(job):
        job(spark, usual_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_top_n_per_poll_applies_group_limit_before_shuffle(plan_of):
    assert "WindowGroupLimit Exchange" in " ".join(
        steps(plan_of(backfills.run_top_n_per_poll))
    )


def test_overview_headline_does_not_compute_median(plan_of):
    assert "Window" not in steps(plan_of(reports.run_overview_headline))


def test_small_upsert_shuffles_only_affected_rows(plan_of):
    def run_upsert(spark, data_dir):
        coins = read_table(spark, data_dir, "market_data")
        return upsert(coins, coins.filter("market_cap_rank < 5"), "id", ["load_id"])

    assert steps(plan_of(run_upsert)).count("Exchange") == 1


def test_ordered_scan_and_deduplication_share_one_shuffle(plan_of):
    assert steps(plan_of(quality.run_price_spikes)).count("Exchange") == 1
    assert steps(plan_of(changes.run_trend_signal_runs)).count("Exchange") == 1


def test_daily_series_prune_columns_and_aggregate_before_shuffle(plan_of):
    plan = plan_of(prices.run_rolling_volatility)
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(columns.split(",")) == 6
    assert "partial_max_by" in plan and "GreaterThan(current_price,0.0)" in plan


def test_response_body_is_parsed_once_when_validation_result_is_reused(plan_of):
    assert plan_of(extracts.run_currency_amounts).count("StructField(data,") == 1
