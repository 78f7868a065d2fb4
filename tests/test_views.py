"""Test views, reports and checks on boundary values against hand-computed results."""

import pytest

from quotemill.plans import checks, reports
from quotemill.schemas import CHANGE_1H, CHANGE_7D, CHANGE_24H, STORED_TABLES
from tests.samples import make_dataframe

COLUMNS = (
    "id",
    "current_price",
    "ath",
    "market_cap_rank",
    "market_cap",
    "total_volume",
    CHANGE_1H,
    CHANGE_24H,
    CHANGE_7D,
)
COINS = [
    dict(zip(COLUMNS, row))
    for row in [
        ("a", 50, 100, 10, 1000, 75, 1, 10.5, 2),
        ("b", 1, 3, 11, 900, 900, 0, 10, 3),
        ("c", 2, 3, 50, 800, 1000, 1, 5, None),
        ("d", 4, 4, 51, 700, 0, 1, 0, 1),
        ("e", 1, 800, 100, 600, None, -1, -5, -2),
        ("f", 1, None, 101, 500, 5, -1, -10, 4),
        ("g", 1, 2, 250, 400, 1, 1, None, 5),
        ("h", 1, 0, None, 0, 9, -1, -1, -1),
        ("i", None, 1, 1, 5000, 50, 1, 99, 1),
        ("j", 1, 4, 251, 100, 10, 1, 20, 6),
    ]
]
GLOBAL_METRICS_ROWS = [
    {"load_id": 2, "btc_dominance": 51.125, "market_cap_change_percentage_24h": -1.005},
    {"load_id": 1, "btc_dominance": 1.0, "eth_dominance": 1.0},
]
TRENDING_ROWS = [{"id": "a", "market_cap_rank": 9}, {"id": "A"}, {}, {"id": "i"}]


@pytest.fixture(scope="module")
def market(spark):
    return make_dataframe(spark, "market_data", COINS)


def test_top_by_market_cap_includes_null_prices_and_sorts_null_ranks_last(market):
    top_coins = reports.top_by_market_cap(market).orderBy("sort_position").collect()
    assert (top_coins[0].current_price, top_coins[-1].market_cap_rank) == (None, None)


def test_ingestion_check_fails_only_when_market_data_is_empty(spark, market):
    empty_dfs = {name: make_dataframe(spark, name) for name in STORED_TABLES}
    checks.require_ingestion(empty_dfs | {"market_data": market})
    with pytest.raises(checks.CheckFailed, match="market_data"):
        checks.require_ingestion(empty_dfs)
