"""DuckDB reference queries for the data quality checks."""

from quotemill.plans.records_sql import C24H, OLDEST_FIRST, RECORDS, latest_record_sql

STALE_COINS = """
    SELECT id, market_cap_rank, last_updated,
           date_diff('microsecond', last_updated, newest) / 3.6e9 AS age_hours,
           CASE WHEN extracted_at + INTERVAL 24 HOUR < newest THEN 'not_polled'
                WHEN last_updated IS NULL THEN 'undated' ELSE 'frozen' END AS reason,
           current_price IS NOT NULL AS in_views
    FROM (SELECT *, max(extracted_at) OVER () AS newest FROM market_data)
    WHERE last_updated IS NULL OR last_updated + INTERVAL 24 HOUR < newest"""

POLL_GAPS = """
    SELECT slot + INTERVAL 5 MINUTE AS gap_start, lead(slot) OVER (ORDER BY slot) AS gap_end,
           date_diff('minute', gap_start, gap_end) // 5 AS missed_polls
    FROM (SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, extracted_at) AS slot FROM global_stats)
    QUALIFY gap_end > gap_start"""

QUOTE_LAG = f"""
    SELECT poll_date, count(*) AS records, count(*) - count(age) AS undated,
           count(*) FILTER (age < 0) AS ahead, count(*) FILTER (age > 86400) AS over_24h,
           median(age) AS median_lag_s, quantile_cont(age, 0.95) AS p95_lag_s, max(age) AS max_lag_s
    FROM (SELECT *, date_diff('microsecond', last_updated, extracted_at) / 1e6 AS age
          FROM {RECORDS})
    GROUP BY poll_date"""

MARKET_COLUMN_PROFILE = f"""
    WITH measures AS (
        SELECT * EXCLUDE (load_id, item_no, id, symbol, name, image, market_cap_rank, ath_date,
                          atl_date, last_updated, extracted_at, last_updated_dt)
        FROM {RECORDS}
    )
    SELECT poll_date, column_name, count(*) AS records, count(*) - count(figure) AS null_count,
           count(*) FILTER (figure = 0) AS zero_count,
           min(figure) AS min_value, max(figure) AS max_value, avg(figure) AS mean_value
    FROM measures UNPIVOT INCLUDE NULLS (figure FOR column_name IN (COLUMNS(* EXCLUDE (poll_date))))
    GROUP BY ALL"""

MARKET_RECORD_VIOLATIONS = f"""
    WITH verdicts AS (
        SELECT load_id, item_no, unnest([
            if(current_price IS NULL, 'null_price', NULL),
            if(0 IN (ath, market_cap), 'zero_divisor', NULL),
            if(current_price IS NOT NULL AND {C24H} IS NULL, 'null_change', NULL),
            if(current_price NOT BETWEEN low_24h AND high_24h, 'outside_24h_range', NULL),
            if(current_price NOT BETWEEN atl AND ath, 'outside_all_time_range', NULL),
            if(total_supply NOT BETWEEN circulating_supply AND max_supply, 'excess_supply', NULL)
        ]) AS rule_name, id
        FROM {RECORDS}
    )
    SELECT * FROM verdicts WHERE rule_name IS NOT NULL"""

SYMBOL_COLLISIONS = """
    SELECT lower(trim(symbol, ' ')) AS symbol_key, count(*) AS coins,
           count(DISTINCT symbol) AS spellings,
           first(id ORDER BY market_cap_rank NULLS LAST, id) AS leader_id,
           sum(market_cap) AS total_market_cap
    FROM market_data WHERE symbol_key != '' GROUP BY symbol_key HAVING coins >= 2"""

REPORTED_CHANGE_AUDIT = f"""
    WITH quotes AS (FROM {RECORDS} WHERE current_price > 0 AND last_updated IS NOT NULL)
    SELECT quote.load_id, quote.item_no, quote.id, base.current_price AS base_price,
           quote.{C24H} AS reported_pct,
           100 * (quote.current_price / base.current_price - 1) AS derived_pct,
           abs(reported_pct - derived_pct) > 1 AS mismatch
    FROM quotes quote JOIN quotes base ON base.id = quote.id AND base.last_updated
        BETWEEN quote.last_updated - INTERVAL 25 HOUR AND quote.last_updated - INTERVAL 24 HOUR
    WHERE quote.{C24H} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY quote.load_id, quote.item_no
        ORDER BY base.last_updated DESC, base.load_id DESC, base.item_no DESC) = 1"""

PRICE_SPIKES = f"""
    SELECT load_id, item_no, id, current_price,
           lag(current_price) OVER coin AS previous_price,
           lead(current_price) OVER coin AS next_price,
           CASE WHEN current_price > 5 * previous_price AND current_price > 5 * next_price
                    THEN 'up'
                WHEN previous_price > 5 * current_price AND next_price > 5 * current_price
                    THEN 'down'
           END AS direction
    FROM {RECORDS} WHERE current_price > 0
    WINDOW coin AS (PARTITION BY id ORDER BY {OLDEST_FIRST}) QUALIFY direction IS NOT NULL"""

FROZEN_QUOTES = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_id)
                  - row_number() OVER (PARTITION BY id, last_updated ORDER BY load_id) AS stretch
        FROM {latest_record_sql("load_id, id", "last_updated IS NOT NULL")}
    )
    SELECT id, min(load_id) AS from_load_id, last_updated, count(*) AS polls,
           arg_min(extracted_at, load_id) AS first_polled_at,
           arg_max(extracted_at, load_id) AS last_polled_at
    FROM numbered GROUP BY id, last_updated, stretch
    HAVING last_polled_at >= first_polled_at + INTERVAL 1 HOUR"""

UNMATCHED_TRENDING_IDS = """
    SELECT *, (SELECT min(id) FROM market_data
               WHERE lower(trim(id, ' ')) = lower(trim(listed.id, ' '))) AS likely_id
    FROM (SELECT id, count(DISTINCT load_id) AS lists, max(extracted_at) AS last_listed_at
          FROM trending_polls WHERE id IS NOT NULL GROUP BY id) listed
    WHERE id NOT IN (SELECT id FROM market_data)"""
