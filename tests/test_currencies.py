"""Check that quotes are converted using the latest exchange rate as of their load."""

from quotemill.plans.currencies import forward_fill_rates, run_market_in_currencies
from quotemill.runtime import create_small_dataframe
from quotemill.schemas import GLOBAL_ENDPOINT, MARKETS_ENDPOINT
from tests.samples import response, write_tables


def test_uses_rate_from_latest_load_with_positive_totals(spark, tmp_path):
    def make_global_response(load_id, status=200, **market_caps):
        return response(
            load_id,
            GLOBAL_ENDPOINT,
            {"data": {"total_market_cap": market_caps}},
            status,
        )

    listing = [{"id": "a", "current_price": 4, "total_volume": 10}, {"id": "unpriced"}]
    responses = [
        *(response(load_id, MARKETS_ENDPOINT, listing) for load_id in (1, 2, 6, 6)),
        make_global_response(2, usd=10, eur=5),
        make_global_response(3, usd=10, eur=0, EUR=30),
        make_global_response(4, usd=0, eur=9),
        make_global_response(5, status=500, usd=10, eur=9),
        make_global_response(7, usd=10, eur=9, jpy=1000),
    ]
    result_df = run_market_in_currencies(
        spark, write_tables(tmp_path, api_responses=responses)
    )
    assert sorted(result_df.drop("item_no", "id").collect()) == [
        (2, "eur", 2, 0.5, 2, None, 5),
        (2, "usd", 2, 1, 4, None, 10),
        (6, "EUR", 3, 3, 12, None, 30),
        (6, "eur", 2, 0.5, 2, None, 5),
        (6, "usd", 3, 1, 4, None, 10),
    ]


def test_forward_fill_across_buckets_covers_each_load_once(spark, tiny_tasks):
    rates = [(3, "eur", 0.5), (70, "eur", 2.0)]
    rates = create_small_dataframe(
        spark, rates, "load_id bigint, currency string, rate double"
    )
    result_df = forward_fill_rates(rates, spark.range(120).toDF("load_id")).select(
        "load_id", "rate"
    )
    assert sorted(result_df.collect()) == [
        (n, 0.5 if n < 70 else 2) for n in range(3, 120)
    ]
