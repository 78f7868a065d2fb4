"""DuckDB SQL queries for the data quality checks run during a refresh."""

from quotemill.plans import views_sql

_VIEWS = {
    "crypto_market_summary": views_sql.MARKET_SUMMARY,
    "crypto_price_changes": views_sql.PRICE_CHANGES,
    "crypto_top_performers": views_sql.TOP_PERFORMERS,
    "crypto_market_overview": views_sql.MARKET_OVERVIEW,
    "crypto_trending_summary": views_sql.TRENDING_SUMMARY,
}
_VIEW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({query})"
    for name, query in _VIEWS.items()
)

INGESTION_COUNTS = """
    SELECT 'market_data' AS table_name, count(*) AS row_count, count(*) > 0 AS passed
    FROM market_data
    UNION ALL SELECT 'trending_coins', count(*), true FROM trending_coins
    UNION ALL SELECT 'global_stats', count(*), true FROM global_stats"""

VIEW_STATUS = f"""
    SELECT *, if(row_count > 0, 'ok', 'empty') AS status,
           row_count = 0 AND view_name != 'crypto_market_overview' AS warn
    FROM ({_VIEW_COUNTS})"""

PRICE_FRESHNESS = f"""
    SELECT 'market_data' AS object_name, count(*) AS row_count,
           count(*) - count(current_price) AS null_prices, max(last_updated) AS newest_update
    FROM market_data
    UNION ALL
    SELECT 'crypto_market_summary', count(*), 0, max(last_updated) FROM {views_sql.PRICED_COINS}"""
