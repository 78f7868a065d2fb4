"""DuckDB reference queries for the examples used to train and evaluate the forecasts."""

from quotemill.plans.records_sql import CLOSES, latest_record_sql

_DAILY_VOLUMES = latest_record_sql("id, poll_date", "total_volume > 0")
_NEXT_DAY_JOIN_CONDITION = (
    "today.id = morrow.id AND morrow.poll_date = today.poll_date + 1"
)

LAST_DAY = "(SELECT max(extracted_at)::DATE FROM market_polls)"

DIRECTION_EXAMPLES = f"""
    SELECT today.id, today.poll_date, morrow.close_price > today.close_price AS went_up
    FROM {CLOSES} today JOIN {CLOSES} morrow ON {_NEXT_DAY_JOIN_CONDITION}"""

VOLUME_EXAMPLES = f"""
    SELECT today.id, today.poll_date,
           today.total_volume AS volume_today, morrow.total_volume AS volume_next
    FROM {_DAILY_VOLUMES} today JOIN {_DAILY_VOLUMES} morrow ON {_NEXT_DAY_JOIN_CONDITION}"""

TRENDING_EXAMPLES = """
    SELECT *, EXISTS (FROM trending_polls
                      WHERE id = polled.id AND extracted_at::DATE = poll_date + 1) AS trended_next
    FROM (SELECT DISTINCT id, extracted_at::DATE AS poll_date FROM market_polls) polled"""
