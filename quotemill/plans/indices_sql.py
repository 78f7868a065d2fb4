"""DuckDB SQL queries for market-cap-weighted indices and concentration metrics."""

from quotemill.plans.records_sql import RETURNS

_CAPS = """(
    SELECT id, market_cap FROM market_data WHERE current_price IS NOT NULL AND market_cap > 0)"""

MARKET_CONCENTRATION = f"""
    SELECT id, row_number() OVER by_size AS cap_position, market_cap, share_pct,
           sum(share_pct) OVER by_size AS cumulative_pct
    FROM (SELECT *, 100 * market_cap / sum(market_cap) OVER () AS share_pct FROM {_CAPS})
    WINDOW by_size AS (ORDER BY market_cap DESC, id)"""

CAPPED_INDEX_WEIGHTS = f"""
    WITH RECURSIVE passes AS (
        SELECT 0 AS pass, 0::DOUBLE AS factor
        UNION ALL
        SELECT pass + 1,
               (1 - 0.05 * (SELECT count(*) FROM {_CAPS} WHERE factor * market_cap > 0.05))
               / (SELECT sum(market_cap) FROM {_CAPS} WHERE factor * market_cap <= 0.05)
        FROM passes WHERE pass <= 20
    )
    SELECT *, if(count(*) OVER () <= 20, 1 / count(*) OVER (),
                 least(0.05, market_cap * (SELECT arg_max(factor, pass) FROM passes))) AS weight
    FROM {_CAPS}"""

CAP_WEIGHTED_INDEX = f"""
    WITH days AS (
        SELECT poll_date, count(*) AS members, sum(ratio * earlier_cap) / sum(earlier_cap) AS growth
        FROM {RETURNS} WHERE earlier_cap > 0 GROUP BY poll_date
    )
    SELECT *, 100 * product(growth) OVER (ORDER BY poll_date) AS index_level FROM days"""
