"""Test report and history jobs on small edge-case datasets with hand-calculated results."""

import math
from datetime import date, timedelta

import pytest

from quotemill.ingest import extracts, loads, validation
from quotemill.plans import (
    backfills,
    changes,
    checks,
    indices,
    prices,
    quality,
    reports,
)
from quotemill.schemas import CHANGE_7D, CHANGE_24H, ENDPOINTS, GLOBAL_ENDPOINT
from tests.samples import MICROSECOND, START, poll, response, write_tables

DAY_1, DAY_2, DAY_3 = (date(2024, 3, day) for day in (1, 2, 3))
# Short names for the columns that the examples use.
COLUMN_ALIASES = {
    "load": "load_id",
    "at": "extracted_at",
    "quoted": "last_updated",
    "price": "current_price",
    "cap": "market_cap",
    "place": "market_cap_rank",
    "day": CHANGE_24H,
    "week": CHANGE_7D,
    "total": "total_market_cap_usd",
}


def hours_after_start(hours):
    return START + timedelta(hours=hours)


def table(columns, *rows):
    return [
        {
            COLUMN_ALIASES.get(name, name): value
            for name, value in zip(columns.split(), row)
        }
        for row in rows
    ]


@pytest.fixture
def result_of(spark, tmp_path):
    def run_job(job, columns="*", **tables):
        result_df = job(spark, write_tables(tmp_path, **tables)).select(
            *columns.split()
        )
        return [tuple(row) for row in result_df.orderBy(result_df.columns).collect()]

    return run_job


def test_top_gainers_sort_null_changes_first_and_tie_after_rounding(result_of):
    coins = table(
        "id name price place day",
        *[("a", "A", 1, 250, 5.001), ("b", "B", 1, 1, 5.004), ("c", "C", 0, 2, None)],
        *[("d", "D", 1, 251, 99), ("e", "E", None, 3, 98), ("f", "F", 1, 4, 1.005)],
        *[("g", "G", 1, 5, -1), ("h", "H", 1, 6, -2)],
    )
    columns = "sort_position name change_24h_pct"
    actual = result_of(reports.run_top_gainers, columns, market_data=coins)
    assert actual == [
        (1, "C", None),
        (2, "A", 5.0),
        (3, "B", 5.0),
        (4, "F", 1.01),
        (5, "G", -1.0),
    ]


def test_change_ranks_treat_nulls_as_highest_and_break_ties_by_id(result_of):
    coins = table(
        "id price day week",
        ("a", 1, 2, None),
        ("b", 1, 2, -1),
        ("c", 1),
        ("d", None, 9),
    )
    assert result_of(reports.run_change_ranks, market_data=coins) == [
        ("a", 2.0, None, 2, 1, 1, 2),
        ("b", 2.0, -1.0, 3, 2, 3, 1),
        ("c", None, None, 1, 3, 2, 3),
    ]


def test_price_freshness_counts_zero_price_as_present(result_of):
    coins = table(
        "id price quoted",
        ("a", 0, hours_after_start(1)),
        ("b", None, hours_after_start(2)),
        ("c", 1, None),
    )
    assert result_of(checks.run_check_price_freshness, market_data=coins) == [
        ("crypto_market_summary", 2, 0, hours_after_start(1)),
        ("market_data", 3, 1, hours_after_start(2)),
    ]


def test_top_n_per_poll_keeps_250_coins_ranked_by_latest_record(result_of):
    records = table(
        "load id cap quoted",
        *[(1, f"c{n:03}", 100) for n in range(251)],
        *[
            (1, "c000", 1, hours_after_start(0)),
            (1, "c000", 999),
            (2, "a", None),
            (2, "b", 0),
        ],
    )
    actual = result_of(
        backfills.run_top_n_per_poll, "load_id cap_position id", market_polls=records
    )
    assert actual == [
        *((1, n, f"c{n:03}") for n in range(1, 251)),
        (2, 1, "b"),
        (2, 2, "a"),
    ]


def test_merge_change_log_distinguishes_all_five_outcomes(result_of):
    existing_rows = table(
        "load id quoted", (2, "a", hours_after_start(5)), (0, "b", None)
    )
    records = table(
        "load id quoted",
        *[
            (1, "a", hours_after_start(9)),
            (1, "b", None),
            (1, "c", hours_after_start(1)),
        ],
        *[
            (2, "a", hours_after_start(4)),
            (2, "b", hours_after_start(0)),
            (2, "c", None),
            (2, "c", hours_after_start(1)),
        ],
    )
    assert result_of(
        changes.run_merge_change_log, market_data=existing_rows, market_polls=records
    ) == [
        (1, 3, 1, 0, 1, 0, 1),
        (2, 3, 0, 1, 1, 1, 0),
    ]


def test_reported_change_audit_uses_base_quote_24_to_25_hours_older(result_of):
    quote_times = {
        "a": hours_after_start(24),
        "b": hours_after_start(25),
        "c": hours_after_start(24) - MICROSECOND,
        "d": hours_after_start(25) + MICROSECOND,
    }
    records = table(
        "id price quoted", *[(coin_id, 4, START) for coin_id in quote_times]
    )
    records += table(
        "id price quoted day",
        *[
            (coin_id, 5, ts, 26 if coin_id == "a" else 26.5)
            for coin_id, ts in quote_times.items()
        ],
    )
    columns = "id base_price derived_pct mismatch"
    actual = result_of(quality.run_reported_change_audit, columns, market_polls=records)
    assert actual == [("a", 4.0, 25.0, False), ("b", 4.0, 25.0, True)]


def test_daily_overview_carries_forward_absent_coins_and_ignores_late_older_load(
    result_of,
):
    records = table(
        "load at id price cap day",
        *[
            (2, hours_after_start(0), "a", 1, 10, 4),
            (2, hours_after_start(0), "b", 1, 20, -1),
            (2, hours_after_start(0), "c", 0, None, 0),
        ],
        *[
            (3, hours_after_start(24), "b", None, 99, 9),
            (1, hours_after_start(48), "a", 1, 77, 7),
        ],
    )
    global_stats = table("load at total", (1, hours_after_start(48) - MICROSECOND, 500))
    tables = {"market_polls": records, "global_stats": global_stats}
    assert result_of(backfills.run_daily_market_overview, **tables) == [
        (DAY_1, 3, 30.0, None, 1.0, 0.0, 1, 1, None, None),
        (DAY_2, 2, 10.0, None, 2.0, 2.0, 1, 0, 500.0, None),
        (DAY_3, 2, 10.0, None, 2.0, 2.0, 1, 0, 500.0, None),
    ]


def test_poll_overview_joins_global_stats_as_of_last_response(result_of):
    records = table(
        "load at id price cap day",
        *[
            (1, hours_after_start(0), "a", 1, 10, 1),
            (2, hours_after_start(1), "a", 1, 30, -1),
            (2, hours_after_start(2), "b", None, 5, 1),
        ],
        (3, hours_after_start(9), "a", 1, 10, 0),
    )
    global_stats = table(
        "load at total",
        (7, hours_after_start(2), 60),
        (8, hours_after_start(2), 120),
        (9, hours_after_start(3), 0),
    )
    assert result_of(
        backfills.run_poll_overview, market_polls=records, global_stats=global_stats
    ) == [
        (1, hours_after_start(0), 1, 10.0, 1, 0, None, None, None),
        (2, hours_after_start(2), 1, 30.0, 0, 1, 8, 120.0, 25.0),
        (3, hours_after_start(9), 1, 10.0, 0, 0, 9, 0.0, None),
    ]


def test_universe_churn_compares_polling_days_and_distinguishes_rank_drops_from_missing_coins(
    result_of,
):
    records = table(
        "at id place",
        *[(hours_after_start(0), coin_id, 250) for coin_id in "abc"],
        *[
            (hours_after_start(0), "d", 251),
            (hours_after_start(48), "a", 251),
            (hours_after_start(48), "a", 250),
        ],
        *[(hours_after_start(48), "b", None), (hours_after_start(48), "d", 3)],
    )
    assert result_of(changes.run_universe_churn, market_polls=records) == [
        (DAY_3, "b", "fell", None, 250),
        (DAY_3, "c", "vanished", None, 250),
        (DAY_3, "d", "entered", 3, 251),
    ]


def test_tier_transitions_use_last_known_tier_across_missing_days(result_of):
    records = table(
        "load at id place cap",
        *[
            (1, hours_after_start(0), "a", 10, 5),
            (1, hours_after_start(0), "b", 1, None),
            (2, hours_after_start(24), "b", None, None),
        ],
        *[
            (3, hours_after_start(48), "a", 101, 1),
            (4, hours_after_start(49), "a", 11, 2),
        ],
    )
    assert result_of(changes.run_tier_transitions, market_polls=records) == [
        (DAY_1, "New", "Top 10", 2, 5.0),
        (DAY_2, "Top 10", "Other", 1, None),
        (DAY_3, "Top 10", "Top 50", 1, 2.0),
    ]


def test_index_weight_cap_is_reapplied_after_redistributing_excess(result_of):
    small_caps = [(f"c{n}", 1, 1 + n // 20) for n in range(40)]
    coins = table(
        "id price cap",
        ("a", 1, 9000),
        ("b", 1, 10),
        ("x", None, 5),
        ("y", 1, 0),
        *small_caps,
    )
    actual = result_of(indices.run_capped_index_weights, "weight", market_data=coins)
    assert [weight for (weight,) in actual] == pytest.approx(
        [0.015] * 20 + [0.03] * 20 + [0.05] * 2
    )


def test_market_beta_requires_ten_paired_daily_returns(result_of):
    total_caps = [100, 110, 99, 120, 118, 90, 95, 130, 128, 140, 135]
    global_stats = table(
        "load at total",
        *[(n, hours_after_start(24 * n), cap) for n, cap in enumerate(total_caps)],
    )
    closes = [
        (n, hours_after_start(24 * n), cap**2 * math.exp(0.01 * n))
        for n, cap in enumerate(total_caps)
    ]
    records = table(
        "id load at price",
        *[("a", *c) for c in closes],
        *[("b", *c) for c in closes[1:]],
    )
    (actual,) = result_of(
        prices.run_market_beta, market_polls=records, global_stats=global_stats
    )
    assert actual == pytest.approx(("a", 10, 2, 0.01, 1))


def test_quote_is_frozen_when_unchanged_for_at_least_one_hour(result_of):
    records = table(
        "load at id quoted",
        *[(1, hours_after_start(1), coin_id, START) for coin_id in "abc"],
        *[
            (2, hours_after_start(1.5), "a", None),
            (2, hours_after_start(1.5), "c", hours_after_start(1)),
            (3, hours_after_start(2), "a", START),
        ],
        *[
            (3, hours_after_start(2) - MICROSECOND, "b", START),
            (3, hours_after_start(2), "c", START),
        ],
    )
    actual = result_of(quality.run_frozen_quotes, market_polls=records)
    assert actual == [("a", 1, START, 2, hours_after_start(1), hours_after_start(2))]


def test_unmatched_trending_ids_report_smallest_normalized_match(result_of):
    coins = table("id", ("abc",), ("Abc",))
    trending_rows = table(
        "load at id",
        *[
            (1, hours_after_start(0), coin_id)
            for coin_id in (" ABC", " ABC", "abc", None, "new")
        ],
        (2, hours_after_start(1), " ABC"),
    )
    actual = result_of(
        quality.run_unmatched_trending_ids,
        market_data=coins,
        trending_polls=trending_rows,
    )
    assert actual == [
        (" ABC", 2, hours_after_start(1), "Abc"),
        ("new", 1, hours_after_start(0), None),
    ]


def test_each_parseable_global_response_yields_one_row_even_without_stats(result_of):
    data = {
        "total_market_cap": {"usd": 5, "USD": 6},
        "market_cap_percentage": {"btc": 50.5},
    }
    bodies = [{"data": data}, {}, "<html>"]
    responses = [
        response(load_id, GLOBAL_ENDPOINT, body) for load_id, body in enumerate(bodies)
    ] * 2
    columns = "load_id total_market_cap_usd btc_dominance eth_dominance"
    actual = result_of(extracts.run_global_figures, columns, api_responses=responses)
    assert actual == [(0, 5.0, 50.5, None), (1, None, None, None)]


@pytest.mark.parametrize(
    ("stored_load", "due"), [(5, [(1, "b"), (2, None)]), (6, [(1, "old")])]
)
def test_backlog_replaces_trending_coins_unless_stored_load_is_newer(
    result_of, stored_load, due
):
    backlog = table("load rank id", (5, 1, "b"), (5, 1, "b"), (5, 2, None), (4, 1, "a"))
    tables = {
        "trending_coins": table("load id", (stored_load, "old")),
        "trending_polls": backlog,
    }
    assert result_of(loads.run_replace_from_backlog, "rank id", **tables) == due


def test_endpoint_health_counts_missing_and_invalid_responses_against_all_polls(
    result_of,
):
    responses = [*poll(1), *poll(1), *poll(2, [{"id": None}]), *poll(3)[:2]]
    responses.append(response(4, GLOBAL_ENDPOINT, "{}", status=400))
    markets_endpoint, trending_endpoint, global_endpoint = ENDPOINTS
    columns = "endpoint polls ok missing http_error null_id availability_pct"
    assert result_of(
        validation.run_endpoint_health, columns, api_responses=responses
    ) == [
        (markets_endpoint, 4, 2, 1, 0, 1, 50.0),
        (global_endpoint, 4, 2, 1, 1, 0, 50.0),
        (trending_endpoint, 4, 3, 1, 0, 0, 75.0),
    ]
