"""DuckDB reference queries for per-coin price time series."""

from quotemill.plans.records_sql import CLOSES, OLDEST_FIRST, RECORDS, RETURNS

DAILY_PRICE_GRID = f"""
    WITH grid AS (
        SELECT id, unnest(generate_series(min(poll_date), max(poll_date), INTERVAL 1 DAY))::DATE
            AS poll_date
        FROM {CLOSES} GROUP BY id
    )
    SELECT grid.*, close_price, market_cap, grid.poll_date - closes.poll_date AS days_carried
    FROM grid ASOF JOIN {CLOSES} closes
        ON grid.id = closes.id AND grid.poll_date >= closes.poll_date"""

ROLLING_VOLATILITY = f"""
    WITH days AS (FROM {CLOSES} LEFT JOIN {RETURNS} USING (id, poll_date))
    SELECT today.id, today.poll_date, today.close_price, today.log_return,
           avg(past.close_price) AS mean_close_7d, count(past.log_return) AS returns_7d,
           stddev_samp(past.log_return) AS volatility_7d
    FROM days today JOIN days past
        ON past.id = today.id AND today.poll_date - past.poll_date BETWEEN 0 AND 6
    GROUP BY ALL"""

SMOOTHED_PRICE_TREND = f"""
    SELECT id, poll_date, close_price,
           list_reduce(past, lambda mean, price: 2 / 8 * price + (1 - 2 / 8) * mean) AS ema_7,
           list_reduce(past, lambda mean, price: 2 / 31 * price + (1 - 2 / 31) * mean) AS ema_30
    FROM (SELECT *, list(close_price) OVER (PARTITION BY id ORDER BY poll_date) AS past
          FROM {CLOSES})"""

MAX_DRAWDOWN = f"""
    WITH peaked AS (
        SELECT *, max(current_price) OVER (PARTITION BY id ORDER BY {OLDEST_FIRST}) AS peak_price
        FROM {RECORDS} WHERE current_price > 0
    )
    SELECT id, count(*) OVER (PARTITION BY id) AS records, peak_price,
           current_price AS trough_price,
           extracted_at AS trough_at, 100 * (1 - current_price / peak_price) AS drawdown_pct
    FROM peaked
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY current_price / peak_price, {OLDEST_FIRST}) = 1"""

PRICE_STEP_ALERTS = f"""
    WITH RECURSIVE ticks AS MATERIALIZED (
        SELECT id, load_id, current_price,
               row_number() OVER (PARTITION BY id ORDER BY {OLDEST_FIRST}) AS place
        FROM {RECORDS} WHERE current_price > 0
    ), walk AS (
        SELECT *, current_price AS anchor_price, false AS fired FROM ticks WHERE place = 1
        UNION ALL
        SELECT ticks.*, if(walk.fired, walk.current_price, walk.anchor_price) AS anchor,
               ticks.current_price NOT BETWEEN anchor * 0.95::DOUBLE AND anchor * 1.05::DOUBLE
        FROM walk JOIN ticks ON ticks.id = walk.id AND ticks.place = walk.place + 1
    )
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY place) AS alert_no, load_id,
           if(current_price > anchor_price, 'up', 'down') AS direction, anchor_price, current_price
    FROM walk WHERE fired"""

MARKET_BETA = f"""
    WITH totals AS (
        SELECT extracted_at::DATE AS poll_date,
               last(total_market_cap_usd ORDER BY extracted_at, load_id) AS cap
        FROM global_stats WHERE total_market_cap_usd > 0 GROUP BY poll_date
    ), market AS (
        SELECT today.poll_date, ln(today.cap / eve.cap) AS x
        FROM totals today JOIN totals eve ON eve.poll_date = today.poll_date - 1
        WHERE today.cap / eve.cap BETWEEN 0.2 AND 5
    )
    SELECT id, count(*) AS paired_days,
           if(count(DISTINCT x) > 1, regr_slope(log_return, x), NULL) AS beta,
           if(count(DISTINCT x) > 1, regr_intercept(log_return, x), NULL) AS alpha,
           if(count(DISTINCT x) > 1 AND count(DISTINCT log_return) > 1, corr(log_return, x), NULL)
               AS correlation
    FROM {RETURNS} JOIN market USING (poll_date) GROUP BY id HAVING paired_days >= 10"""
