"""DuckDB reference queries for return correlation and similarity, using all-pairs comparison."""

from quotemill.plans.records_sql import RETURNS

RETURN_CORRELATIONS = f"""
    WITH universe AS (
        FROM {RETURNS}
        WHERE id IN (SELECT id FROM market_data
                     WHERE current_price IS NOT NULL AND market_cap_rank <= 250)
    )
    SELECT a.id AS id_a, b.id AS id_b, count(*) AS paired_days,
           if(min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return),
              corr(a.log_return, b.log_return), NULL) AS correlation
    FROM universe a JOIN universe b ON a.poll_date = b.poll_date AND a.id < b.id
    GROUP BY id_a, id_b HAVING paired_days >= 10"""

# The exact set of similar pairs; the approximate search may miss a few.
ALL_SIMILAR_COINS = f"""
    WITH units AS (
        SELECT id, poll_date, log_return / sqrt(sum(log_return ** 2) OVER coin) AS part
        FROM {RETURNS} WHERE log_return != 0 WINDOW coin AS (PARTITION BY id)
        QUALIFY count(*) OVER coin >= 20
    )
    SELECT a.id AS id_a, b.id AS id_b, sum(a.part * b.part) AS similarity
    FROM units a JOIN units b ON a.poll_date = b.poll_date AND a.id < b.id
    GROUP BY id_a, id_b HAVING similarity >= 0.95"""
