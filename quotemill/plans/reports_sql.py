"""DuckDB reference queries for the current market reports."""

from quotemill.plans.records_sql import C7D, C24H, MOVEMENT, TIER
from quotemill.plans.views_sql import (
    MARKET_OVERVIEW,
    PRICED_COINS,
    TOP_PERFORMERS,
    category_ranks_sql,
)

TOP_BY_MARKET_CAP = """
    SELECT row_number() OVER (ORDER BY market_cap_rank NULLS LAST, id) AS sort_position,
           market_cap_rank, name, symbol, current_price, market_cap
    FROM market_data QUALIFY sort_position <= 10"""

TOP_GAINERS = f"""
    SELECT row_number() OVER (ORDER BY change_24h_pct DESC NULLS FIRST, id) AS sort_position,
           name, symbol, current_price, change_24h_pct, performance_category
    FROM (SELECT * EXCLUDE (sort_position) FROM ({TOP_PERFORMERS}))
    WHERE performance_category = 'Top Gainer 24h' QUALIFY sort_position <= 5"""

OVERVIEW_HEADLINE = f"""
    SELECT total_coins, total_market_cap, btc_dominance_pct, eth_dominance_pct, market_data_updated
    FROM ({MARKET_OVERVIEW})"""

CHANGE_RANKS = f"""
    SELECT id, {C24H} AS change_24h, {C7D} AS change_7d,
           places[1] AS rank_gainer_24h, places[2] AS rank_loser_24h,
           places[3] AS rank_gainer_7d, places[4] AS rank_loser_7d
    FROM (SELECT *, {category_ranks_sql()} AS places FROM {PRICED_COINS})"""

TIER_MOVEMENT_BREAKDOWN = f"""
    SELECT coalesce(tier, 'All') AS market_tier, coalesce(movement, 'All') AS price_movement_24h,
           count(*) AS coins, sum(market_cap) AS total_market_cap,
           sum(total_volume) AS total_volume_24h, median({C24H}) AS median_change_24h
    FROM (SELECT *, {TIER} AS tier, {MOVEMENT} AS movement FROM {PRICED_COINS})
    GROUP BY CUBE (tier, movement) HAVING count(*) > 0"""
