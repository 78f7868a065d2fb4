"""DuckDB batch reference queries for the final output of the market streaming jobs."""

from quotemill.plans.records_sql import (
    BREADTH,
    C24H,
    NEWEST_FIRST,
    OLDEST_FIRST,
    RECORDS,
    SIGNAL,
    TIER,
    latest_record_sql,
)

MARKET_STATE = f"""
    SELECT id, load_id, current_price, market_cap, market_cap_rank, {C24H}, last_updated,
           extracted_at,
           {TIER} AS market_tier, {SIGNAL} AS trend_signal
    FROM {latest_record_sql("id")}"""

QUOTE_ARCHIVE = """
    SELECT DISTINCT id, last_updated, current_price, last_updated::DATE AS quote_date
    FROM market_polls WHERE last_updated IS NOT NULL AND current_price IS NOT NULL"""

PRICE_CANDLES = f"""
    SELECT id, date_trunc('hour', last_updated) AS hour_start,
           first(current_price ORDER BY last_updated, load_id, item_no) AS open_price,
           max(current_price) AS high_price, min(current_price) AS low_price,
           last(current_price ORDER BY last_updated, load_id, item_no) AS close_price,
           count(*) AS records
    FROM {RECORDS} WHERE current_price > 0 AND last_updated IS NOT NULL GROUP BY id, hour_start"""

MARKET_BREADTH = f"""
    WITH windowed AS (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, extracted_at)
                  - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM market_polls WHERE current_price IS NOT NULL
    ), coins AS (
        FROM windowed QUALIFY row_number() OVER (
            PARTITION BY window_start, id ORDER BY {NEWEST_FIRST}) = 1
    )
    SELECT window_start, count(*) AS total_coins, {BREADTH},
           100 * coins_up / total_coins AS pct_coins_up
    FROM coins GROUP BY window_start"""

MOVEMENT_ALERTS = f"""
    WITH labelled AS (
        SELECT *, {C24H} AS change_24h,
               CASE WHEN change_24h > 10 THEN 'Strong Gain'
                    WHEN change_24h <= -10 THEN 'Strong Loss'
                    ELSE 'calm' END AS price_movement_24h
        FROM {RECORDS} WHERE current_price IS NOT NULL AND {C24H} IS NOT NULL
    )
    SELECT load_id, item_no, id, price_movement_24h, change_24h,
           lag(change_24h) OVER coin AS previous_change_24h, extracted_at
    FROM labelled WINDOW coin AS (PARTITION BY id ORDER BY {OLDEST_FIRST})
    QUALIFY price_movement_24h NOT IN ('calm', lag(price_movement_24h, 1, 'calm') OVER coin)"""
