"""Shared market feed transformations: per-poll and per-day deduplication, and daily returns."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    date_sub,
    lag,
    log,
    max_by,
    row_number,
    struct,
    unix_date,
    when,
)

from quotemill.functions.times import poll_date
from quotemill.operators.keyed import get_latest_per_key
from quotemill.schemas import RECORD_ORDER

# A day-over-day close ratio outside this range is treated as a feed error rather than a return.
VALID_GROWTH_RANGE = (0.2, 5.0)


def select_record_columns(polls: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the coin id, the ``RECORD_ORDER`` columns and ``columns``."""
    return polls.select("id", *RECORD_ORDER, *columns)


def filter_positive_prices(polls: DataFrame, *columns: Column | str) -> DataFrame:
    """Filter to positive prices and apply `select_record_columns`, including ``current_price``."""
    return select_record_columns(
        polls.filter("current_price > 0"), "current_price", *columns
    )


def get_latest_per_poll(polls: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest record for each coin in each poll."""
    return get_latest_per_key(
        select_record_columns(polls, *columns), ["load_id", "id"], RECORD_ORDER
    )


def get_latest_per_day(polls: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest record for each coin and ``poll_date``."""
    records = select_record_columns(polls, poll_date(), *columns)
    return get_latest_per_key(records, ["id", "poll_date"], RECORD_ORDER)


def get_daily_closes(polls: DataFrame, *columns: str) -> DataFrame:
    """Return ``close_price`` and ``columns`` from each coin's last positive-price row per day."""
    close = struct(col("current_price").alias("close_price"), *columns)
    by_coin_day = polls.filter("current_price > 0").groupBy("id", poll_date())
    closes = by_coin_day.agg(max_by(close, struct(*RECORD_ORDER)).alias("close"))
    return closes.select("id", "poll_date", "close.*")


def daily_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``poll_date``.

    Expects one row per key and day, so the number of days bounds partition size even for hot keys.
    """
    return Window.partitionBy(*keys).orderBy(unix_date("poll_date"))


def trailing_days_window(days: int, *keys: str) -> WindowSpec:
    """Return a per-key window over the last ``days`` calendar days, including the current day."""
    return daily_window(*keys).rangeBetween(1 - days, Window.currentRow)


def lag_one_day(value: Column | str, *keys: str) -> Column:
    """Return ``value`` on the previous calendar day, or null if the key has no row for that day."""
    window = daily_window(*keys)
    is_consecutive = lag("poll_date").over(window) == date_sub("poll_date", 1)
    return when(is_consecutive, lag(value).over(window))


def lead_days(value: Column | str, days: int, *keys: str) -> Column:
    """Return ``value`` exactly ``days`` calendar days ahead, or null if the key has no such row."""
    return F.max(value).over(daily_window(*keys).rangeBetween(days, days))


def with_returns(closes: DataFrame, *keys: str) -> DataFrame:
    """Add the day-over-day ``close_price`` ratio as ``growth``, and its log as ``log_return``.

    Both are null if the previous day is missing or the ratio is outside ``VALID_GROWTH_RANGE``.
    """
    ratio = col("close_price") / lag_one_day("close_price", *keys)
    with_growth = closes.withColumn(
        "growth", when(ratio.between(*VALID_GROWTH_RANGE), ratio)
    )
    return with_growth.withColumn("log_return", log("growth"))


def compute_daily_returns(polls: DataFrame) -> DataFrame:
    """Compute ``log_return`` per coin and day, dropping null returns."""
    returns = with_returns(get_daily_closes(polls), "id")
    return returns.filter(col("log_return").isNotNull()).select(
        "id", "poll_date", "log_return"
    )


def number_polling_days(df: DataFrame) -> DataFrame:
    """Number the distinct poll dates from 1 as ``day_no``, with the maximum as ``last_day_no``.

    The result has at most one row per calendar day, so it is marked for broadcast.
    """
    unbounded = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_columns = {
        "day_no": row_number().over(daily_window()),
        "last_day_no": count("*").over(unbounded),
    }
    return broadcast(df.select("poll_date").distinct().withColumns(day_columns))


def build_return_vectors(polls: DataFrame) -> DataFrame:
    """Collect each coin's returns into a sparse ``vector`` indexed by days since the epoch."""
    entry = struct(
        unix_date("poll_date").alias("index"), col("log_return").alias("value")
    )
    # The list is bounded to one entry per calendar day, regardless of polling frequency.
    return (
        compute_daily_returns(polls)
        .groupBy("id")
        .agg(collect_list(entry).alias("vector"))
    )
