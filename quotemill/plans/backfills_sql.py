"""DuckDB SQL queries that reconstruct historical table and view states."""

from quotemill.plans.records_sql import (
    BREADTH,
    C7D,
    C24H,
    NEWEST_FIRST,
    TIER,
    latest_record_sql,
)
from quotemill.plans.views_sql import top_per_category_sql

_POLLING_DAYS = "(SELECT DISTINCT extracted_at::DATE AS poll_date FROM market_polls)"
_PRICED_STATES = f"""(
    SELECT * FROM {_POLLING_DAYS} JOIN market_polls ON extracted_at::DATE <= poll_date
    QUALIFY row_number() OVER (PARTITION BY poll_date, id ORDER BY {NEWEST_FIRST}) = 1
        AND current_price IS NOT NULL)"""

TOP_N_PER_POLL = f"""
    SELECT load_id,
           row_number() OVER (PARTITION BY load_id ORDER BY market_cap DESC NULLS LAST, id)
               AS cap_position,
           id, market_cap, current_price, extracted_at
    FROM {latest_record_sql("load_id, id")} QUALIFY cap_position <= 250"""

MARKET_STATE_AS_OF = f"""
    SELECT id, load_id, name, current_price, market_cap, market_cap_rank, {TIER} AS market_tier,
           last_updated, extracted_at,
           date_diff('microsecond', extracted_at, TIMESTAMP '2024-03-20 12:00:00') / 3.6e9
               AS age_hours
    FROM (FROM market_polls UNION ALL BY NAME FROM market_data)
    WHERE extracted_at <= TIMESTAMP '2024-03-20 12:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY load_id DESC, item_no IS NULL, {NEWEST_FIRST}) = 1"""

DAILY_MARKET_OVERVIEW = f"""
    WITH totals AS (
        SELECT poll_date, count(id) AS total_coins, sum(market_cap) AS total_market_cap,
               sum(total_volume) AS total_volume_24h, avg({C24H}) AS avg_change_24h,
               median({C24H}) AS median_change_24h, {BREADTH}
        FROM {_POLLING_DAYS} LEFT JOIN {_PRICED_STATES} USING (poll_date) GROUP BY poll_date
    )
    SELECT totals.*, total_market_cap_usd AS global_market_cap, btc_dominance
    FROM totals LEFT JOIN global_stats ON extracted_at::DATE <= poll_date
    QUALIFY row_number() OVER (
        PARTITION BY poll_date ORDER BY extracted_at DESC, load_id DESC) = 1"""

DAILY_TOP_PERFORMERS = f"""
    SELECT poll_date, id, performance_category, category_rank, {C24H} AS change_24h,
           {C7D} AS change_7d
    FROM {top_per_category_sql(_PRICED_STATES, per="poll_date")}"""

POLL_OVERVIEW = f"""
    WITH priced AS (
        SELECT * FROM {latest_record_sql("load_id, id")} WHERE current_price IS NOT NULL
    ), totals AS (
        SELECT load_id, polled_at, count(id) AS total_coins, sum(market_cap) AS total_market_cap,
               {BREADTH}
        FROM (SELECT load_id, max(extracted_at) AS polled_at FROM market_polls GROUP BY load_id)
        LEFT JOIN priced USING (load_id) GROUP BY load_id, polled_at
    ), figures AS (
        FROM global_stats
        QUALIFY row_number() OVER (PARTITION BY extracted_at ORDER BY load_id DESC) = 1
    )
    SELECT totals.*, figures.load_id AS global_load_id, total_market_cap_usd AS global_market_cap,
           100 * total_market_cap / nullif(total_market_cap_usd, 0) AS coverage_pct
    FROM totals ASOF LEFT JOIN figures ON polled_at >= extracted_at"""

TRENDING_SUMMARY_HISTORY = f"""
    SELECT entry.load_id, rank AS trending_rank, entry.id,
           entry.extracted_at AS trending_extracted_at,
           quote.load_id AS market_load_id, current_price, market_cap, {C24H},
           last_updated AS market_data_updated
    FROM (SELECT DISTINCT * FROM trending_polls) entry
    ASOF LEFT JOIN {latest_record_sql("load_id, id")} quote
        ON entry.id = quote.id AND entry.load_id >= quote.load_id"""
