"""DuckDB reference query for table and view row counts after a continuous refresh."""

from quotemill.ingest.loads_sql import with_loaded_tables
from quotemill.plans.checks_sql import VIEW_STATUS

REFRESHED_OBJECTS = with_loaded_tables(f"""
    SELECT 'market_data' AS object_name, count(*) AS row_count, max(load_id) AS last_load_id,
           false AS warn
    FROM market_data
    UNION ALL SELECT 'trending_coins', count(*), max(load_id), false FROM trending_coins
    UNION ALL SELECT 'global_stats', count(*), max(load_id), false FROM global_stats
    UNION ALL SELECT view_name, row_count, NULL, warn FROM ({VIEW_STATUS})""")
