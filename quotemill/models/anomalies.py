"""Anomaly scores for market records, based on their deviation from typical feed values."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    expr,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    zeroifnull,
)

from quotemill.functions.times import seconds_between, time_bucket_index
from quotemill.operators.skew import HotKeys
from quotemill.runtime import materialize
from quotemill.schemas import CHANGE_24H
from quotemill.sources.tables import read_table

# Metrics expected to stay close to the coin's weekly median.
_LEVEL_SIGNALS = {
    "price_level": "current_price",
    "supply_level": "circulating_supply",
    "volume_level": "total_volume",
}
# Cross-field consistency checks within a record; each is a relative difference or a log ratio.
_CONSISTENCY_SIGNALS = {
    "cap_vs_supply": "ln(market_cap) - ln(current_price) - ln(circulating_supply)",
    "price_vs_range": "ln(current_price) - (ln(high_24h) + ln(low_24h)) / 2",
    "price_vs_high": "try_divide(current_price, ath) - 1 - ath_change_percentage / 100",
    "change_vs_amount": (
        f"ln(current_price) - ln(current_price - price_change_24h) - log1p({CHANGE_24H} / 100)"
    ),
    "change_vs_cap": f"(market_cap_change_percentage_24h - {CHANGE_24H}) / 100",
    "turnover": "ln(total_volume) - ln(market_cap)",
}
# Floor the spread at 1% for signals that normally contain only rounding noise.
_MIN_SPREAD = 0.01
# The 10th-to-90th percentile range of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563


def _compute_signals(polls: DataFrame) -> DataFrame:
    quote_age = asinh(seconds_between(col("last_updated"), col("extracted_at")) / 60)
    records = polls.select(
        "load_id",
        "item_no",
        "id",
        time_bucket_index(col("extracted_at"), timedelta(weeks=1)).alias("week"),
        quote_age.alias("quote_age"),
        log("current_price").isNull().cast("double").alias("no_price"),
        *[expr(formula).alias(name) for name, formula in _CONSISTENCY_SIGNALS.items()],
        *[log(column).alias(name) for name, column in _LEVEL_SIGNALS.items()],
    )
    hot_keys = HotKeys.of(records, "id", "week")
    deduplicated = materialize(records.distinct())
    medians = [percentile_approx(name, 0.5, 100).alias(name) for name in _LEVEL_SIGNALS]
    weekly_medians = deduplicated.groupBy("id", "week").agg(
        struct(*medians).alias("usual")
    )
    with_medians = hot_keys.join(deduplicated, weekly_medians)
    deviations = {name: col(name) - col("usual")[name] for name in _LEVEL_SIGNALS}
    return with_medians.withColumns(deviations).drop("usual", "week")


def quote_anomaly_scores(polls: DataFrame, review_threshold: float = 10.0) -> DataFrame:
    """Score each distinct record, identify its ``main_signal``, and flag high scores for review.

    Signals measure cross-field consistency, deviation from the coin's weekly medians, and quote
    age. Each signal's median and spread are estimated from the feed's deciles, which are robust to
    outliers. The score is the Euclidean norm of the resulting robust z-scores; a typical record
    scores about 2.
    """
    key_columns = ["load_id", "item_no", "id"]
    signals = materialize(_compute_signals(polls))
    names = [name for name in signals.columns if name not in key_columns]
    decile_exprs = [percentile_approx(name, [0.1, 0.5, 0.9], 1000) for name in names]
    deciles = signals.agg(*decile_exprs).first()

    def compute_z_score(name: str, quantiles: list[float] | None) -> Column:
        p10, median, p90 = quantiles or (0.0, 0.0, 0.0)
        spread = max((p90 - p10) / _NORMAL_INTERDECILE_RANGE, _MIN_SPREAD)
        return zeroifnull(F.abs(col(name) - median) / spread).alias(name)

    z_scores = signals.select(*key_columns, *map(compute_z_score, names, deciles))
    score = sqrt(sum(col(name) ** 2 for name in names))
    labelled = [
        struct(col(name).alias("size"), lit(name).alias("signal")) for name in names
    ]
    top_signal = greatest(*labelled)
    return z_scores.select(
        *key_columns,
        score.alias("anomaly_score"),
        top_signal.signal.alias("main_signal"),
        (score > review_threshold).alias("needs_review"),
    )


def run_quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `quote_anomaly_scores` on the tables in ``data_dir``."""
    return quote_anomaly_scores(read_table(spark, data_dir, "market_polls"))
