"""DuckDB SQL query for currency conversion of quotes."""

from quotemill.sources.responses_sql import CURRENCY_AMOUNTS, MARKET_RECORDS

MARKET_IN_CURRENCIES = f"""
    WITH totals AS MATERIALIZED (FROM ({CURRENCY_AMOUNTS}) WHERE total_market_cap > 0),
    quotes AS MATERIALIZED (FROM ({MARKET_RECORDS}) WHERE current_price IS NOT NULL),
    rates AS (
        SELECT load_id AS rate_load_id, own.unit AS currency,
               own.total_market_cap / base.total_market_cap AS rate
        FROM totals own JOIN totals base USING (load_id) WHERE base.unit = 'usd'
    ), in_force AS (
        FROM (SELECT DISTINCT load_id FROM quotes) JOIN rates ON rate_load_id <= load_id
        QUALIFY rate_load_id = max(rate_load_id) OVER (PARTITION BY load_id, currency)
    )
    SELECT load_id, item_no, currency, id, rate_load_id, rate,
           current_price * rate AS current_price, market_cap * rate AS market_cap,
           total_volume * rate AS total_volume
    FROM quotes JOIN in_force USING (load_id)"""
