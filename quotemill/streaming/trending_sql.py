"""DuckDB batch reference queries for the final output of the trending streaming jobs."""

from quotemill.plans.records_sql import C24H, latest_record_sql

ENRICHED_ENTRIES = f"""
    SELECT load_id, rank AS trending_rank, id, price_btc, item_no IS NOT NULL AS matched,
           current_price, market_cap, {C24H}
    FROM (SELECT DISTINCT * FROM trending_polls)
    LEFT JOIN {latest_record_sql("load_id, id")} USING (load_id, id)"""

TRENDING_SESSIONS = """
    WITH openings AS (
        SELECT id, extracted_at AS first_seen_at
        FROM (SELECT DISTINCT id, extracted_at FROM trending_polls)
        QUALIFY (lag(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at)
                 >= extracted_at - INTERVAL 24 HOUR) IS NOT TRUE
    )
    SELECT entry.id, first_seen_at, max(extracted_at) AS last_seen_at,
           count(DISTINCT load_id) AS lists, min(rank) AS best_rank
    FROM trending_polls entry
    ASOF JOIN openings ON entry.id = openings.id AND extracted_at >= first_seen_at
    GROUP BY ALL"""
