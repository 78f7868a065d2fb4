"""DuckDB SQL for the results of the validation, load and export steps."""

from quotemill.plans import views_sql
from quotemill.plans.records_sql import NEWEST_FIRST
from quotemill.sources import responses_sql
from quotemill.sources.responses_sql import (
    ACCEPTED_RESPONSES,
    VALID_RESPONSES,
    CLASSIFIED_RESPONSES,
)


def _upsert_sql(records: str) -> str:
    return f"""
        SELECT * EXCLUDE (item_no) FROM (FROM market_data UNION ALL BY NAME FROM ({records}))
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY load_id DESC, item_no IS NULL, {NEWEST_FIRST}) = 1"""


def _replace_sql(responses: str) -> str:
    return f"""
        WITH newest AS (
            FROM {responses} WHERE endpoint = 'search/trending'
                AND load_id >= ALL (SELECT load_id FROM trending_coins)
            ORDER BY load_id DESC LIMIT 1
        )
        FROM trending_coins WHERE NOT EXISTS (FROM newest)
        UNION ALL BY NAME FROM ({responses_sql.trending_entries_sql("newest")})"""


def _append_sql(responses: str) -> str:
    return f"""
        FROM global_stats UNION ALL BY NAME
        FROM ({responses_sql.global_stats_sql(responses)}) ANTI JOIN global_stats USING (load_id)"""


def with_loaded_tables(query: str) -> str:
    """Wrap ``query`` to run against the three tables with all accepted polls loaded."""
    return f"""
        WITH accepted AS MATERIALIZED {ACCEPTED_RESPONSES},
             merged AS MATERIALIZED ({_upsert_sql(responses_sql.market_records_sql("accepted"))}),
             replaced AS MATERIALIZED ({_replace_sql("accepted")}),
             appended AS MATERIALIZED ({_append_sql("accepted")})
        SELECT * FROM (
            WITH market_data AS (FROM merged), trending_coins AS (FROM replaced),
                 global_stats AS (FROM appended)
            SELECT * FROM ({query}))"""


POLL_VALIDATION_RESULTS = f"""
    WITH expected AS (
        SELECT DISTINCT load_id, unnest(['coins/markets', 'search/trending', 'global']) AS endpoint
        FROM api_responses
    )
    SELECT load_id, endpoint, coalesce(judged.verdict, 'missing') AS verdict,
           count(*) FILTER (judged.verdict = 'ok') OVER (PARTITION BY load_id) = 3 AS accepted
    FROM expected LEFT JOIN {CLASSIFIED_RESPONSES} judged USING (load_id, endpoint)"""

ENDPOINT_HEALTH = f"""
    SELECT (SELECT min(extracted_at)::DATE FROM api_responses WHERE load_id = judged.load_id)
        AS poll_date,
           endpoint, count(*) AS polls, count(*) FILTER (verdict = 'ok') AS ok,
           count(*) FILTER (verdict = 'missing') AS missing,
           count(*) FILTER (verdict = 'http_error') AS http_error,
           count(*) FILTER (verdict = 'bad_body') AS bad_body,
           count(*) FILTER (verdict = 'null_id') AS null_id,
           count(*) FILTER (verdict = 'bad_timestamp') AS bad_timestamp,
           100 * ok / polls AS availability_pct
    FROM ({POLL_VALIDATION_RESULTS}) judged GROUP BY 1, 2"""

MERGED_BACKLOG = _upsert_sql("FROM market_polls")
MERGED_MARKET_DATA = _upsert_sql(responses_sql.MARKET_RECORDS)
REPLACED_TRENDING_COINS = _replace_sql(VALID_RESPONSES)
APPENDED_GLOBAL_STATS = _append_sql(VALID_RESPONSES)
REFRESHED_OVERVIEW = with_loaded_tables(views_sql.MARKET_OVERVIEW)

LATEST_TRENDING_LIST = """
    SELECT DISTINCT * EXCLUDE (extracted)
    FROM (FROM trending_coins UNION ALL BY NAME SELECT *, true AS extracted FROM trending_polls)
    QUALIFY rank() OVER (ORDER BY load_id DESC, extracted NULLS LAST) = 1"""

LOAD_REPORT = with_loaded_tables("""
    SELECT load_id, 'market_data' AS table_name, 'merge' AS write_mode,
           len(records) AS rows_extracted,
           (SELECT count(*) FROM market_data WHERE load_id = accepted.load_id) AS rows_kept
    FROM accepted WHERE endpoint = 'coins/markets'
    UNION ALL
    SELECT load_id, 'trending_coins', 'replace', len(json_extract(document, '$.coins[*]')),
           (SELECT count(*) FROM trending_coins WHERE load_id = accepted.load_id)
    FROM accepted WHERE endpoint = 'search/trending'
    UNION ALL
    SELECT load_id, 'global_stats', 'append', 1,
           (SELECT count(*) FROM global_stats WHERE load_id = accepted.load_id)
    FROM accepted WHERE endpoint = 'global'""")

EXPORTED_ROWS = """
    SELECT 'market_data' AS table_name, load_id, id, name, current_price AS amount, extracted_at
    FROM market_data
    UNION ALL SELECT 'trending_coins', load_id, id, name, price_btc, extracted_at
    FROM trending_coins
    UNION ALL SELECT 'global_stats', load_id, NULL, NULL, total_market_cap_usd, extracted_at
    FROM global_stats"""

VIEWS_AFTER_BACKLOG = f"""
    WITH merged AS MATERIALIZED ({MERGED_BACKLOG})
    SELECT * FROM (
        WITH market_data AS (FROM merged)
        SELECT 'crypto_market_summary' AS view_name, id AS row_key, market_tier AS label,
               pct_from_ath AS amount, extracted_at AS updated_at
        FROM ({views_sql.MARKET_SUMMARY})
        UNION ALL
        SELECT 'crypto_price_changes', id, trend_signal, price_change_percentage_24h, last_updated
        FROM ({views_sql.PRICE_CHANGES})
        UNION ALL
        SELECT 'crypto_top_performers', id, performance_category, change_24h_pct, last_updated
        FROM ({views_sql.TOP_PERFORMERS})
        UNION ALL
        SELECT 'crypto_market_overview', 'all', NULL, median_price_change_24h, market_data_updated
        FROM ({views_sql.MARKET_OVERVIEW})
        UNION ALL
        SELECT 'crypto_trending_summary', trending_rank::VARCHAR, id, current_price,
               market_data_updated
        FROM ({views_sql.TRENDING_SUMMARY}))"""
