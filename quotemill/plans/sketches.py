"""Sketch-based approximate aggregations: single pass, fixed memory per group, known error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from quotemill.functions import labels
from quotemill.functions.times import poll_date
from quotemill.plans.records import daily_window, trailing_days_window
from quotemill.schemas import CHANGE_24H
from quotemill.sources.tables import read_table

PERCENTILES = (1, 25, 50, 75, 99)


def approx_change_quantiles(polls: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate daily percentiles of the 24-hour change, with relative rank error ``rank_error``."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    daily_stats = (
        polls.filter(f"{labels.HAS_PRICE_SQL} AND {CHANGE_24H} IS NOT NULL")
        .groupBy(poll_date())
        .agg(
            count("*").alias("value_count"),
            percentile_approx(CHANGE_24H, probabilities, round(1 / rank_error)).alias(
                "estimates"
            ),
        )
    )
    estimates = daily_stats.select(
        "*", posexplode("estimates").alias("at", "change_pct")
    )
    percentile = lit(list(PERCENTILES))[col("at")].cast("long").alias("percentile_no")
    return estimates.select("poll_date", percentile, "value_count", "change_pct")


def approx_distinct_coins(polls: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate the daily, trailing 7-day and cumulative counts of distinct coins polled.

    Daily theta sketches are merged for the longer windows. Each keeps the ``2 ** precision`` lowest
    hashes, so duplicates and row order do not affect it. The default is exact up to 32,768 coins
    and has a standard error of 0.6 percent above that.
    """
    # Hash the id first because the sketch ignores empty strings.
    daily_sketches = polls.groupBy(poll_date()).agg(
        count("*").alias("row_count"),
        theta_sketch_agg(xxhash64("id"), precision).alias("coins"),
    )
    sketches = {
        "coins_day": col("coins"),
        "coins_7d": theta_union_agg("coins", precision).over(trailing_days_window(7)),
        "coins_to_date": theta_union_agg("coins", precision).over(daily_window()),
    }
    estimates = [
        theta_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]
    return daily_sketches.select("poll_date", "row_count", *estimates)


def approx_frequent_trending(trending: DataFrame, length: int = 100) -> DataFrame:
    """Find the coins that trend most often.

    Estimates would suffice, but exact counts cost no more: they are partially aggregated per task
    and merged in parallel. Frequent-item sketches would all be merged in a single task, and return
    too few coins when there are no heavy hitters.
    """
    valid_entries = trending.filter(col("id").isNotNull())
    counts = valid_entries.groupBy("id").agg(count("*").alias("appearances"))
    return counts.orderBy(desc("appearances"), "id").limit(length)


def run_approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `approx_change_quantiles` on the tables in ``data_dir``."""
    return approx_change_quantiles(read_table(spark, data_dir, "market_polls"))


def run_approx_distinct_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `approx_distinct_coins` on the tables in ``data_dir``."""
    return approx_distinct_coins(read_table(spark, data_dir, "market_polls"))


def run_approx_frequent_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `approx_frequent_trending` on the tables in ``data_dir``."""
    return approx_frequent_trending(read_table(spark, data_dir, "trending_polls"))
