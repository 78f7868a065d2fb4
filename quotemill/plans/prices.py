"""Per-coin price series: daily closes, trends, volatility, drawdowns and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from quotemill.functions.times import poll_date
from quotemill.operators.series import SlicedSeries, running_max
from quotemill.operators.smoothing import with_exponential_averages
from quotemill.operators.steps import detect_anchored_steps
from quotemill.plans.records import (
    daily_window,
    get_daily_closes,
    compute_daily_returns,
    filter_positive_prices,
    trailing_days_window,
    with_returns,
)
from quotemill.runtime import new_scratch_dir
from quotemill.schemas import GLOBAL_STATS_ORDER, RECORD_ORDER
from quotemill.sinks.tables import save_snapshot
from quotemill.sources.tables import read_table


def daily_price_grid(polls: DataFrame) -> DataFrame:
    """Return one row per coin and day from its first close to its last, forward-filling gaps."""
    next_close_date = lead("poll_date").over(daily_window("id"))
    gap_days = zeroifnull(datediff(next_close_date, "poll_date") - 1)
    return (
        get_daily_closes(polls, "market_cap")
        .withColumn("days_carried", gap_days.cast("long"))
        .withColumn("days_carried", explode(sequence(lit(0), "days_carried")))
        .withColumn("poll_date", date_add("poll_date", col("days_carried").cast("int")))
    )


def rolling_volatility(polls: DataFrame) -> DataFrame:
    """Return each daily close with its log return, 7-day moving average and 7-day volatility."""
    window_7d = trailing_days_window(7, "id")
    return with_returns(get_daily_closes(polls), "id").select(
        "id",
        "poll_date",
        "close_price",
        "log_return",
        avg("close_price").over(window_7d).alias("mean_close_7d"),
        count("log_return").over(window_7d).alias("returns_7d"),
        stddev_samp("log_return").over(window_7d).alias("volatility_7d"),
    )


def smoothed_price_trend(polls: DataFrame) -> DataFrame:
    """Compute fast and slow exponential moving averages of each coin's daily closes."""
    spans = {"ema_7": 7, "ema_30": 30}
    return with_exponential_averages(
        get_daily_closes(polls), ["id"], "poll_date", "close_price", spans
    )


def max_drawdown(polls: DataFrame) -> DataFrame:
    """Compute each coin's maximum peak-to-trough drawdown, keeping the earliest on a tie."""
    price = col("current_price")
    records = filter_positive_prices(polls, "extracted_at")
    series = SlicedSeries(records, ["id"], RECORD_ORDER)
    running_peaks = series.scan(series.distinct(records), peak=running_max(price))
    ratio_to_peak = (price / col("peak")).alias("kept")
    trough_candidate = struct(
        ratio_to_peak, *RECORD_ORDER, "peak", price, "extracted_at"
    )
    troughs = running_peaks.groupBy("id").agg(
        count("*").alias("records"), F.min(trough_candidate).alias("trough")
    )
    return troughs.select(
        "id",
        "records",
        col("trough.peak").alias("peak_price"),
        col("trough.current_price").alias("trough_price"),
        col("trough.extracted_at").alias("trough_at"),
        (100 * (1 - col("trough.kept"))).alias("drawdown_pct"),
    )


def price_step_alerts(
    polls: DataFrame, band: tuple[float, float] = (0.95, 1.05)
) -> DataFrame:
    """Backtest an alert that fires when a price leaves ``band`` around the last alert's price."""
    records = filter_positive_prices(polls)
    series = SlicedSeries(records, ["id"], RECORD_ORDER)
    direction = when(col("current_price") > col("anchor"), "up").otherwise("down")
    return detect_anchored_steps(
        series, series.distinct(records), "current_price", band
    ).select(
        "id",
        col("step_no").alias("alert_no"),
        "load_id",
        direction.alias("direction"),
        col("anchor").alias("anchor_price"),
        "current_price",
    )


def market_beta(
    polls: DataFrame, global_stats: DataFrame, min_days: int = 10
) -> DataFrame:
    """Regress each coin's daily log returns on the log returns of the total market cap."""
    market_closes = (
        global_stats.filter("total_market_cap_usd > 0")
        .groupBy(poll_date())
        .agg(
            max_by("total_market_cap_usd", struct(*GLOBAL_STATS_ORDER)).alias(
                "close_price"
            )
        )
    )
    # Small enough to broadcast: one row per calendar day.
    market_returns = broadcast(
        with_returns(market_closes)
        .selectExpr("poll_date", "log_return AS market")
        .dropna()
    )
    coin_return = col("log_return")
    market_return = col("market")
    market_varies = F.min(market_return) < F.max(market_return)
    coin_varies = F.min(coin_return) < F.max(coin_return)
    covariance = covar_pop(coin_return, market_return)
    beta = when(market_varies, try_divide(covariance, var_pop(market_return)))
    correlation = try_divide(
        covariance, stddev_pop(coin_return) * stddev_pop(market_return)
    )
    return (
        compute_daily_returns(polls)
        .join(market_returns, "poll_date")
        .groupBy("id")
        .agg(
            count("*").alias("paired_days"),
            beta.alias("beta"),
            (avg(coin_return) - beta * avg(market_return)).alias("alpha"),
            when(market_varies & coin_varies, correlation).alias("correlation"),
        )
        .filter(col("paired_days") >= min_days)
    )


def run_daily_price_grid(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write `daily_price_grid` of the tables in ``data_dir`` to ``path`` and read it back."""
    grid = daily_price_grid(read_table(spark, data_dir, "market_polls"))
    return save_snapshot(grid, path or new_scratch_dir(spark, "daily-prices"))


def run_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `rolling_volatility` on the tables in ``data_dir``."""
    return rolling_volatility(read_table(spark, data_dir, "market_polls"))


def run_smoothed_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `smoothed_price_trend` on the tables in ``data_dir``."""
    return smoothed_price_trend(read_table(spark, data_dir, "market_polls"))


def run_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `max_drawdown` on the tables in ``data_dir``."""
    return max_drawdown(read_table(spark, data_dir, "market_polls"))


def run_price_step_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `price_step_alerts` on the tables in ``data_dir``."""
    return price_step_alerts(read_table(spark, data_dir, "market_polls"))


def run_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `market_beta` on the tables in ``data_dir``."""
    polls = read_table(spark, data_dir, "market_polls")
    return market_beta(polls, read_table(spark, data_dir, "global_stats"))
