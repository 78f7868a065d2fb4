"""DuckDB SQL queries for change history."""

from quotemill.plans.records_sql import (
    OLDEST_FIRST,
    RECORDS,
    SIGNAL,
    TIER,
    latest_record_sql,
)

TIER_TRANSITIONS = f"""
    WITH tiers AS (SELECT *, {TIER} AS to_tier FROM {latest_record_sql("id, poll_date")})
    SELECT poll_date, from_tier, to_tier, count(*) AS coins, sum(market_cap) AS total_market_cap
    FROM (SELECT *, lag(to_tier, 1, 'New') OVER (PARTITION BY id ORDER BY poll_date) AS from_tier
          FROM tiers)
    GROUP BY ALL"""

UNIVERSE_CHURN = f"""
    WITH ranks AS (
        SELECT id, poll_date, min(market_cap_rank) AS best_rank FROM {RECORDS} GROUP BY ALL
    ), days AS (
        SELECT poll_date, lag(poll_date) OVER (ORDER BY poll_date) AS eve
        FROM (SELECT DISTINCT poll_date FROM ranks) QUALIFY eve IS NOT NULL
    ), today AS (
        SELECT ranks.*, true AS seen FROM days JOIN ranks USING (poll_date)
    ), earlier AS (
        SELECT id, days.poll_date, best_rank AS previous_best_rank
        FROM days JOIN ranks ON ranks.poll_date = eve
    )
    SELECT poll_date, id,
           CASE WHEN best_rank <= 250 THEN 'entered' WHEN seen THEN 'fell'
                ELSE 'vanished' END AS movement,
           best_rank, previous_best_rank
    FROM today FULL JOIN earlier USING (id, poll_date)
    WHERE ((best_rank <= 250) IS TRUE) != ((previous_best_rank <= 250) IS TRUE)"""

TREND_SIGNAL_RUNS = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY {OLDEST_FIRST}) AS place,
               row_number() OVER (PARTITION BY id, trend_signal ORDER BY {OLDEST_FIRST})
                   AS place_in_signal
        FROM (SELECT *, {SIGNAL} AS trend_signal FROM {RECORDS} WHERE current_price IS NOT NULL)
    )
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY min(place)) AS run_no, trend_signal,
           count(*) AS records,
           arg_min(extracted_at, place) AS started_at, arg_max(extracted_at, place) AS ended_at,
           arg_min(current_price, place) AS first_price, arg_max(current_price, place) AS last_price
    FROM numbered GROUP BY id, trend_signal, place - place_in_signal"""

COIN_NAME_HISTORY = f"""
    WITH renamings AS (
        SELECT * FROM {latest_record_sql("load_id, id")}
        QUALIFY lag([name, symbol]) OVER (PARTITION BY id ORDER BY load_id)
            IS DISTINCT FROM [name, symbol]
    )
    SELECT id, row_number() OVER coin AS version_no, name, symbol, load_id AS from_load_id,
           lead(load_id) OVER coin AS to_load_id, extracted_at AS first_seen_at,
           to_load_id IS NULL AS is_current
    FROM renamings WINDOW coin AS (PARTITION BY id ORDER BY load_id)"""

MERGE_CHANGE_LOG = f"""
    WITH arrivals AS (
        SELECT id, record.load_id, (stored.load_id > record.load_id) IS TRUE AS late,
               coalesce(record.last_updated, '-infinity') AS new_time,
               if(stored.id IS NULL, NULL, coalesce(stored.last_updated, '-infinity'))
                   AS stored_time
        FROM {latest_record_sql("load_id, id")} record LEFT JOIN market_data stored USING (id)
    ), applied AS (
        SELECT *, if(late, NULL, lag(new_time, 1, stored_time) OVER coin) AS old_time
        FROM arrivals WINDOW coin AS (PARTITION BY id, late ORDER BY load_id)
    )
    SELECT load_id, count(*) AS coins, count(*) FILTER (NOT late AND old_time IS NULL) AS inserted,
           count(*) FILTER (new_time > old_time) AS refreshed,
           count(*) FILTER (new_time = old_time) AS same_time,
           count(*) FILTER (new_time < old_time) AS regressed, count(*) FILTER (late) AS skipped
    FROM applied GROUP BY load_id"""

GLOBAL_DAILY_TREND = """
    WITH days AS (
        SELECT extracted_at::DATE AS poll_date, count(DISTINCT load_id) AS polls,
               first(total_market_cap_usd ORDER BY extracted_at, load_id) AS open_cap,
               max(total_market_cap_usd) AS high_cap, min(total_market_cap_usd) AS low_cap,
               last(total_market_cap_usd ORDER BY extracted_at, load_id) AS close_cap,
               last(btc_dominance ORDER BY extracted_at, load_id) AS btc_dominance,
               last(eth_dominance ORDER BY extracted_at, load_id) AS eth_dominance
        FROM global_stats WHERE total_market_cap_usd > 0 GROUP BY poll_date
    )
    SELECT *,
           (SELECT 100 * (today.close_cap / close_cap - 1)
            FROM days WHERE poll_date = today.poll_date - 1) AS change_pct,
           (SELECT avg(close_cap) FROM days WHERE today.poll_date - poll_date BETWEEN 0 AND 6)
               AS mean_close_7d
    FROM days today"""
