"""Next-day forecasts, each backtested on the feed's last week.

Each example is one coin on one day, with features from that day and earlier and a label from the
next day. Models are trained on examples whose label date falls before the last week. The output
contains predictions and actual values for the held-out examples.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    exp,
    lit,
    log,
    log1p,
    tanh,
    try_divide,
    zeroifnull,
)

from quotemill.functions.numbers import clip
from quotemill.functions.times import hours_between, poll_date
from quotemill.plans.records import (
    daily_window,
    get_daily_closes,
    lead_days,
    get_latest_per_day,
    trailing_days_window,
    with_returns,
    lag_one_day,
)
from quotemill.runtime import materialize
from quotemill.schemas import CHANGE_1H, CHANGE_7D, CHANGE_24H
from quotemill.sources.tables import read_table

TEST_DAYS = 7

_RIDGE = 0.001
# Cap volume ratios at about 20x so that bad ticks do not dominate the fit.
_MAX_LOG_DIFF = 3.0
# Bounds the exponent of a volume forecast, so that the forecast is positive and finite.
_MAX_LOG_VALUE = 700.0


def _backtest(
    examples: DataFrame,
    output_columns: Sequence[str],
    features: Sequence[Column],
    label: Column,
    estimator: Estimator,
    polls: DataFrame,
) -> DataFrame:
    """Fit a linear ``estimator`` on the training set and return the test set with its ``margin``.

    Null features are imputed as zero. The margin is zero if the training set is empty.
    """
    last_day = polls.agg(F.max("extracted_at").cast("date")).scalar()
    dataset = materialize(
        examples.select(
            "id",
            "poll_date",
            *output_columns,
            array(*[zeroifnull(feature.cast("double")) for feature in features]).alias(
                "x"
            ),
            label.cast("double").alias("label"),
            datediff(last_day, "poll_date").alias("days_to_end"),
        ).filter("label IS NOT NULL AND days_to_end > 0")
    )
    is_test = col("days_to_end") <= TEST_DAYS
    training = dataset.filter(~is_test).select(
        array_to_vector("x").alias("features"), "label"
    )
    margin = lit(0.0)
    if not training.isEmpty():
        model = estimator.fit(training)
        weights = model.coefficients.toArray().tolist()
        terms = (weight * col("x")[i] for i, weight in enumerate(weights))
        margin = sum(terms, lit(model.intercept))
    return dataset.filter(is_test).select(
        "id", "poll_date", *output_columns, margin.alias("margin")
    )


def _build_classifier() -> LogisticRegression:
    return LogisticRegression(family="binomial", regParam=_RIDGE, tol=1e-4)


def _with_probability(scored: DataFrame, output_column: str) -> DataFrame:
    return scored.withColumn(output_column, 1 / (1 + exp(-col("margin")))).drop(
        "margin"
    )


def _soft_clip(change: Column | str, scale_pct: float) -> Column:
    """Scale a change to (-1, 1) with tanh, so a bad tick has no more effect than a large move."""
    return tanh(try_divide(change, lit(scale_pct)))


def next_day_direction(polls: DataFrame) -> DataFrame:
    """Predict the probability ``p_up`` of a higher next-day close using logistic regression.

    The features are momentum over several horizons, the position of the close within the daily
    range, and whether the quote is stale.
    """
    close = col("close_price")
    metrics = (CHANGE_1H, CHANGE_24H, CHANGE_7D, "low_24h", "high_24h")
    daily = with_returns(
        get_daily_closes(polls, *metrics, "last_updated", "extracted_at"), "id"
    )
    range_position = try_divide(
        close - col("low_24h"), col("high_24h") - col("low_24h")
    )
    features = [
        _soft_clip(CHANGE_1H, 1),
        _soft_clip(CHANGE_24H, 5),
        _soft_clip(CHANGE_7D, 15),
        _soft_clip(100 * col("log_return"), 5),
        clip(range_position - 0.5, 0.5),
        col("growth") == 1,
        hours_between(col("last_updated"), col("extracted_at")) > 24,
    ]
    examples = daily.withColumn("went_up", lead_days(close, 1, "id") > close)
    scored = _backtest(
        examples, ["went_up"], features, col("went_up"), _build_classifier(), polls
    )
    return _with_probability(scored, "p_up")


def volume_forecast(polls: DataFrame) -> DataFrame:
    """Forecast next-day volume using ridge regression on log volume growth.

    Volume is mean-reverting, so the features compare today's log volume with yesterday's and with
    its 7-day and 30-day moving averages. The magnitude of today's price change is also a feature.
    """
    daily = get_latest_per_day(
        polls.filter("total_volume > 0"), "total_volume", CHANGE_24H
    ).withColumns(
        {
            "volume_today": col("total_volume"),
            "volume_next": lead_days("total_volume", 1, "id"),
        }
    )
    log_volume = log("volume_today")
    features = [
        clip(lag_one_day(log_volume, "id") - log_volume, _MAX_LOG_DIFF),
        clip(
            avg(log_volume).over(trailing_days_window(7, "id")) - log_volume,
            _MAX_LOG_DIFF,
        ),
        clip(
            avg(log_volume).over(trailing_days_window(30, "id")) - log_volume,
            _MAX_LOG_DIFF,
        ),
        F.abs(_soft_clip(CHANGE_24H, 10)),
    ]
    label = clip(log("volume_next") - log_volume, _MAX_LOG_DIFF)
    estimator = LinearRegression(solver="normal", regParam=_RIDGE)
    scored = _backtest(
        daily, ["volume_today", "volume_next"], features, label, estimator, polls
    )
    forecast = exp(clip(log_volume + col("margin"), _MAX_LOG_VALUE))
    return scored.withColumn("volume_predicted", forecast).drop("margin")


def trending_forecast(polls: DataFrame, trending_polls: DataFrame) -> DataFrame:
    """Predict the probability that a polled coin trends the next day using logistic regression.

    The features are its trending list appearances today and in the past week, whether it has ever
    trended, and today's rank, poll count and largest absolute price change.
    """
    daily_market = polls.groupBy("id", poll_date()).agg(
        count_distinct("load_id").alias("polls"),
        F.min("market_cap_rank").alias("rank"),
        F.max(F.abs(CHANGE_24H)).alias("move"),
    )
    daily_trending = (
        trending_polls.filter(col("id").isNotNull())
        .groupBy("id", poll_date())
        .agg(count_distinct("load_id").alias("lists"))
    )
    daily = daily_market.join(daily_trending, ["id", "poll_date"], "full").withColumns(
        {
            "lists_7d": F.sum("lists").over(trailing_days_window(7, "id")),
            "ever_listed": count("lists").over(daily_window("id")) > 0,
            "trended_next": lead_days("lists", 1, "id").isNotNull(),
        }
    )
    features = [
        log1p("lists"),
        log1p("lists_7d"),
        col("ever_listed"),
        log("polls"),
        log("rank"),
        col("rank").isNull(),
        _soft_clip("move", 10),
    ]
    examples = daily.filter(col("polls").isNotNull())
    label = col("trended_next")
    scored = _backtest(
        examples, ["trended_next"], features, label, _build_classifier(), polls
    )
    return _with_probability(scored, "p_trending")


def run_next_day_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `next_day_direction` on the tables in ``data_dir``."""
    return next_day_direction(read_table(spark, data_dir, "market_polls"))


def run_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `volume_forecast` on the tables in ``data_dir``."""
    return volume_forecast(read_table(spark, data_dir, "market_polls"))


def run_trending_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `trending_forecast` on the tables in ``data_dir``."""
    polls = read_table(spark, data_dir, "market_polls")
    return trending_forecast(polls, read_table(spark, data_dir, "trending_polls"))
