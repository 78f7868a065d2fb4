"""Business rules for filtering and labeling coins.

Rules used by the published views are built as SQL strings, because catalog views are stored as SQL.
The Column functions wrap the same strings, so each rule is defined once.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from quotemill.schemas import CHANGE_1H, CHANGE_7D, CHANGE_24H

# Market cap rank cutoff for the gainer and loser lists.
UNIVERSE_SIZE = 250

HAS_PRICE_SQL = "current_price IS NOT NULL"

# Inclusive rank cutoff for each tier.
MARKET_TIERS = ((10, "Top 10"), (50, "Top 50"), (100, "Top 100"))
LOWEST_TIER = "Other"

# Exclusive lower bound on the 24-hour percent change for each movement label.
STRONG_GAIN = "Strong Gain"
STRONG_LOSS = "Strong Loss"
MOVEMENT_THRESHOLDS = (
    (10, STRONG_GAIN),
    (5, "Moderate Gain"),
    (0, "Slight Gain"),
    (-5, "Slight Loss"),
    (-10, "Moderate Loss"),
)

TREND_HORIZONS = (CHANGE_1H, CHANGE_24H, CHANGE_7D)


def _case_when_sql(cases: list[tuple[str, str]], default: str) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for condition, label in cases
    )
    return f"CASE {branches} ELSE '{default}' END"


def in_universe_sql(size: int = UNIVERSE_SIZE) -> str:
    """Build a predicate for priced coins ranked in the top ``size``, excluding unranked coins."""
    return f"{HAS_PRICE_SQL} AND market_cap_rank <= {size}"


def market_tier_sql(rank_col: str = "market_cap_rank") -> str:
    """Map a rank to its market tier. Unranked coins fall in the lowest tier."""
    return _case_when_sql(
        [(f"{rank_col} <= {max_rank}", tier) for max_rank, tier in MARKET_TIERS],
        LOWEST_TIER,
    )


def price_movement_sql(change_col: str = CHANGE_24H) -> str:
    """Classify a price change. Zero maps to "Slight Loss" and null to "Strong Loss"."""
    return _case_when_sql(
        [
            (f"{change_col} > {threshold}", label)
            for threshold, label in MOVEMENT_THRESHOLDS
        ],
        STRONG_LOSS,
    )


def trend_signal_sql() -> str:
    """Label a coin bullish or bearish if its 1h, 24h and 7d changes agree in sign, else mixed."""
    all_positive = " AND ".join(f"{change_col} > 0" for change_col in TREND_HORIZONS)
    all_negative = " AND ".join(f"{change_col} < 0" for change_col in TREND_HORIZONS)
    return _case_when_sql(
        [(all_positive, "Bullish"), (all_negative, "Bearish")], "Mixed"
    )


def breadth_sql(change_col: str = CHANGE_24H) -> tuple[str, str]:
    """Count advancing and declining coins, ignoring zero and null changes."""
    return (
        f"count_if({change_col} > 0) AS coins_up",
        f"count_if({change_col} < 0) AS coins_down",
    )


def market_tier(rank_col: str = "market_cap_rank") -> Column:
    """Return `market_tier_sql` as a Column."""
    return expr(market_tier_sql(rank_col))


def price_movement(change_col: str = CHANGE_24H) -> Column:
    """Return `price_movement_sql` as a Column."""
    return expr(price_movement_sql(change_col))


def trend_signal() -> Column:
    """Return `trend_signal_sql` as a Column."""
    return expr(trend_signal_sql())


def breadth(change_col: str = CHANGE_24H) -> list[Column]:
    """Return `breadth_sql` as Columns."""
    return [expr(count_sql) for count_sql in breadth_sql(change_col)]
