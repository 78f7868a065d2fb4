"""DuckDB SQL definitions of the five views."""

from quotemill.plans.records_sql import (
    BREADTH,
    C1H,
    C7D,
    C24H,
    C30D,
    MOVEMENT,
    SIGNAL,
    TIER,
    round_sql,
)

PRICED_COINS = "(SELECT * FROM market_data WHERE current_price IS NOT NULL)"


def category_ranks_sql(per: str = "NULL") -> str:
    """Build a SQL list expression with a coin's rank in each of the four categories."""
    sort_orders = [
        f"{c} {direction}"
        for c in (C24H, C7D)
        for direction in ("DESC NULLS FIRST", "ASC NULLS LAST")
    ]
    ranks = [
        f"row_number() OVER (PARTITION BY {per} ORDER BY {order}, id)"
        for order in sort_orders
    ]
    return f"[{', '.join(ranks)}]"


def top_per_category_sql(coins: str, per: str = "NULL") -> str:
    """Build a subquery for the top ten coins per category, among the top 250 by market cap."""
    return f"""(
        SELECT *, list_position(list_transform(places, lambda place: place <= 10), true)
            AS category_no,
               places[category_no] AS category_rank,
               ['Top Gainer 24h', 'Top Loser 24h', 'Top Gainer 7d', 'Top Loser 7d'][category_no]
                   AS performance_category
        FROM (SELECT *, {category_ranks_sql(per)} AS places FROM {coins} WHERE market_cap_rank <= 250)
        WHERE list_min(places) <= 10)"""


MARKET_SUMMARY = f"""
    SELECT * EXCLUDE ({C1H}, {C7D}, {C30D}, last_updated_dt, load_id), {TIER} AS market_tier,
           {round_sql("current_price / nullif(ath, 0) * 100")} AS pct_from_ath,
           {round_sql("total_volume / nullif(market_cap, 0) * 100")} AS volume_to_mcap_ratio
    FROM {PRICED_COINS} ORDER BY market_cap_rank NULLS LAST, id"""

PRICE_CHANGES = f"""
    SELECT id, symbol, name, current_price, market_cap_rank, COLUMNS('^price_change'),
           {MOVEMENT} AS price_movement_24h, {SIGNAL} AS trend_signal, last_updated, extracted_at
    FROM {PRICED_COINS} ORDER BY market_cap_rank NULLS LAST, id"""

TOP_PERFORMERS = f"""
    SELECT id, symbol, name, current_price, market_cap, market_cap_rank,
           {round_sql(C1H)} AS change_1h_pct, {round_sql(C24H)} AS change_24h_pct,
           {round_sql(C7D)} AS change_7d_pct, {round_sql(C30D)} AS change_30d_pct,
           total_volume, performance_category, last_updated,
           row_number() OVER (ORDER BY category_rank, category_no) AS sort_position
    FROM {top_per_category_sql(PRICED_COINS)} ORDER BY sort_position"""

MARKET_OVERVIEW = f"""
    WITH coins AS (
        SELECT count(*) AS total_coins, sum(market_cap) AS total_market_cap,
               sum(total_volume) AS total_volume_24h,
               {round_sql(f"avg({C24H})")} AS avg_price_change_24h,
               {round_sql(f"median({C24H})")} AS median_price_change_24h, {BREADTH},
               {round_sql("100 * coins_up / nullif(total_coins, 0)")} AS pct_coins_up,
               max(extracted_at) AS market_data_updated
        FROM {PRICED_COINS}
    ), newest AS (SELECT * FROM global_stats ORDER BY extracted_at DESC, load_id DESC LIMIT 1)
    SELECT coins.* EXCLUDE (market_data_updated),
           active_cryptocurrencies AS total_active_cryptos, markets AS total_markets,
           total_market_cap_usd AS global_market_cap, total_volume_usd AS global_volume_24h,
           {round_sql("market_cap_change_percentage_24h")} AS global_mcap_change_24h,
           {round_sql("btc_dominance")} AS btc_dominance_pct,
           {round_sql("eth_dominance")} AS eth_dominance_pct,
           market_data_updated, extracted_at AS global_stats_updated
    FROM coins POSITIONAL JOIN newest WHERE load_id IS NOT NULL"""

TRENDING_SUMMARY = f"""
    WITH entries AS (
        SELECT rank AS trending_rank, id, name, symbol, market_cap_rank, price_btc,
               score AS trending_score, extracted_at AS listed_at
        FROM trending_coins
    )
    SELECT entries.* EXCLUDE (listed_at), current_price, market_cap, total_volume, {C24H},
           {C7D} AS price_change_percentage_7d,
           listed_at AS trending_extracted_at, last_updated AS market_data_updated
    FROM entries LEFT JOIN market_data USING (id) ORDER BY trending_rank"""
