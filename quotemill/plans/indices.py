"""Market-cap-weighted indices and concentration metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, product

from quotemill.functions import labels
from quotemill.operators.series import SlicedSeries, row_number, running_sum
from quotemill.plans.records import (
    daily_window,
    get_daily_closes,
    with_returns,
    lag_one_day,
)
from quotemill.sources.tables import read_table


def _select_positive_market_caps(market: DataFrame) -> DataFrame:
    return market.filter(f"{labels.HAS_PRICE_SQL} AND market_cap > 0").select(
        "id", "market_cap"
    )


def market_concentration(market: DataFrame) -> DataFrame:
    """Compute each coin's share and cumulative share of total market cap, largest first."""
    cap = col("market_cap")
    caps = _select_positive_market_caps(market).withColumn("smallness", -cap)
    cumulative_caps = SlicedSeries(caps, [], ["smallness", "id"]).scan(
        caps, cap_position=row_number(), piled_up=running_sum(cap)
    )
    return cumulative_caps.withColumn("total", caps.agg(F.sum(cap)).scalar()).select(
        "id",
        "cap_position",
        cap,
        (100 * cap / col("total")).alias("share_pct"),
        least(100 * (col("piled_up") / col("total")), lit(100.0)).alias(
            "cumulative_pct"
        ),
    )


def capped_index_weights(market: DataFrame, max_weight: float = 0.05) -> DataFrame:
    """Weight coins by market cap, redistributing any excess over ``max_weight`` proportionally.

    Fewer than 1 / ``max_weight`` coins can be capped, and they are the largest. If k are capped,
    the rest share the remaining weight proportionally; the correct k maximizes their scale factor.
    Falls back to equal weights when there are too few coins to stay under ``max_weight``.
    """
    cap = col("market_cap")
    caps = _select_positive_market_caps(market)
    max_capped_coins = int(1 / max_weight)
    top_caps = [
        row.market_cap for row in caps.orderBy(cap.desc()).take(max_capped_coins + 1)
    ]
    if len(top_caps) <= max_capped_coins:
        return caps.withColumn("weight", lit(1 / max(len(top_caps), 1)))
    # Sum the small caps separately: subtracting large caps from the total would lose precision.
    large_caps = [value for value in top_caps if value > top_caps[-1]]
    small_cap_total = caps.filter(cap <= top_caps[-1]).agg(F.sum(cap)).first()[0]
    scale_factor = max(
        (1 - k * max_weight) / (small_cap_total + sum(large_caps[k:]))
        for k in range(len(large_caps) + 1)
    )
    return caps.withColumn("weight", least(scale_factor * cap, lit(max_weight)))


def cap_weighted_index(polls: DataFrame) -> DataFrame:
    """Compute a chain-linked daily index (base 100), weighting returns by prior-day market cap."""
    closes = with_returns(get_daily_closes(polls, "market_cap"), "id")
    weighted = closes.withColumn("weight", lag_one_day("market_cap", "id"))
    daily_growth = (
        weighted.filter("growth IS NOT NULL AND weight > 0")
        .groupBy("poll_date")
        .agg(
            count("*").alias("members"),
            (F.sum(col("weight") * col("growth")) / F.sum("weight")).alias("growth"),
        )
    )
    return daily_growth.withColumn(
        "index_level", 100 * product("growth").over(daily_window())
    )


def run_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `market_concentration` on the tables in ``data_dir``."""
    return market_concentration(read_table(spark, data_dir, "market_data"))


def run_capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `capped_index_weights` on the tables in ``data_dir``."""
    return capped_index_weights(read_table(spark, data_dir, "market_data"))


def run_cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `cap_weighted_index` on the tables in ``data_dir``."""
    return cap_weighted_index(read_table(spark, data_dir, "market_polls"))
