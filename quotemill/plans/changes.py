"""Change history that the upserted and overwritten tables do not retain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from quotemill.functions import labels
from quotemill.functions.numbers import percent_change
from quotemill.functions.times import poll_date
from quotemill.operators.runs import find_consecutive_runs
from quotemill.operators.series import SlicedSeries, forward_fill, lag_scan
from quotemill.plans.records import (
    daily_window,
    get_latest_per_day,
    get_latest_per_poll,
    select_record_columns,
    number_polling_days,
    trailing_days_window,
    lag_one_day,
)
from quotemill.runtime import new_scratch_dir
from quotemill.schemas import GLOBAL_STATS_ORDER, RECORD_ORDER
from quotemill.sinks.tables import save_snapshot
from quotemill.sources.tables import read_table


def tier_transitions(polls: DataFrame) -> DataFrame:
    """Count coins per day by transition from their last observed tier to that day's tier."""
    tiers = get_latest_per_day(
        polls, "market_cap", labels.market_tier().alias("to_tier")
    )
    transitions = tiers.withColumn(
        "from_tier", lag("to_tier", default="New").over(daily_window("id"))
    )
    return transitions.groupBy("poll_date", "from_tier", "to_tier").agg(
        count("*").alias("coins"), F.sum("market_cap").alias("total_market_cap")
    )


def universe_churn(polls: DataFrame, size: int = labels.UNIVERSE_SIZE) -> DataFrame:
    """List coins that entered, fell out of or went missing from the top ``size`` by polling day."""
    records = polls.select("id", poll_date(), "market_cap_rank")
    calendar = number_polling_days(records)
    ranks = records.groupBy("id", "poll_date").agg(
        F.min("market_cap_rank").alias("rank")
    )
    # Emit each rank twice: for its own day and as the previous rank for the next polling day.
    is_same_day = col("days_ahead") == 0
    rank_comparison = (
        ranks.join(calendar, "poll_date")
        .withColumn("days_ahead", explode(lit([0, 1])))
        .groupBy("id", (col("day_no") + col("days_ahead")).alias("day_no"))
        .agg(
            F.min(when(is_same_day, col("rank"))).alias("best_rank"),
            F.min(when(~is_same_day, col("rank"))).alias("previous_best_rank"),
            F.max(is_same_day).alias("seen"),
        )
    )
    is_member = coalesce(col("best_rank") <= size, lit(False))
    was_member = coalesce(col("previous_best_rank") <= size, lit(False))
    movement = (
        when(is_member, "entered").when(col("seen"), "fell").otherwise("vanished")
    )
    return (
        rank_comparison.filter((is_member != was_member) & (col("day_no") > 1))
        .join(calendar, "day_no")
        .select(
            "poll_date",
            "id",
            movement.alias("movement"),
            "best_rank",
            "previous_best_rank",
        )
    )


def trend_signal_runs(polls: DataFrame) -> DataFrame:
    """Find each coin's consecutive bullish, bearish or mixed runs; time gaps do not end a run."""
    signal = labels.trend_signal().alias("trend_signal")
    records = select_record_columns(
        polls.filter(labels.HAS_PRICE_SQL), "extracted_at", "current_price", signal
    )
    series = SlicedSeries(records, ["id"], RECORD_ORDER)
    return find_consecutive_runs(
        series, series.distinct(records), ["trend_signal"]
    ).select(
        "id",
        "run_no",
        "trend_signal",
        col("length").alias("records"),
        col("first.extracted_at").alias("started_at"),
        col("last.extracted_at").alias("ended_at"),
        col("first.current_price").alias("first_price"),
        col("last.current_price").alias("last_price"),
    )


def coin_name_history(polls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of coin names and symbols over end-exclusive load ID ranges."""
    series = SlicedSeries(polls, ["id"], ["load_id"])
    records = get_latest_per_poll(polls, "name", "symbol", "extracted_at")
    return find_consecutive_runs(series, records, ["name", "symbol"]).select(
        "id",
        col("run_no").alias("version_no"),
        "name",
        "symbol",
        col("first.load_id").alias("from_load_id"),
        col("next.load_id").alias("to_load_id"),
        col("first.extracted_at").alias("first_seen_at"),
        col("next").isNull().alias("is_current"),
    )


def merge_change_log(market: DataFrame, polls: DataFrame) -> DataFrame:
    """Count the upsert outcomes per load when loads are merged into the coin table in order.

    A coin is inserted, skipped because the stored row is from a later load, or updated with a quote
    whose timestamp is newer (refreshed), equal (same_time) or older (regressed).
    """
    # The stored row has a null load_id after the union, so it sorts first in each coin's series.
    stored = market.select("id", struct("load_id", "last_updated").alias("stored"))
    records = polls.groupBy("id", "load_id").agg(
        F.max("last_updated").alias("last_updated")
    )
    scanned = SlicedSeries(polls, ["id"], ["load_id"]).scan(
        records.unionByName(stored, allowMissingColumns=True),
        original=forward_fill(col("stored")),
        before=lag_scan(struct("load_id", "last_updated")),
    )
    original = col("original")
    previous = col("before")
    original_is_current = previous.load_id.isNull() | (
        previous.load_id < original.load_id
    )
    target_row = when(original_is_current, original).otherwise(previous)
    # Wrap in arrays for null-safe comparison: null sorts before any timestamp and equals itself.
    new_time = array("last_updated")
    old_time = array(target_row.last_updated)
    outcome = (
        when(original.load_id > col("load_id"), "skipped")
        .when(target_row.isNull(), "inserted")
        .when(new_time > old_time, "refreshed")
        .when(new_time < old_time, "regressed")
        .otherwise("same_time")
    )
    outcomes = ("inserted", "refreshed", "same_time", "regressed", "skipped")
    return (
        scanned.filter(col("load_id").isNotNull())
        .withColumn("outcome", outcome)
        .groupBy("load_id")
        .agg(
            count("*").alias("coins"),
            *[count_if(col("outcome") == name).alias(name) for name in outcomes],
        )
    )


def global_daily_trend(global_stats: DataFrame) -> DataFrame:
    """Compute daily OHLC of total market cap, with percent change and a 7-day moving average."""
    cap = col("total_market_cap_usd")
    sort_key = struct(*GLOBAL_STATS_ORDER)
    closing_metrics = struct(cap.alias("close_cap"), "btc_dominance", "eth_dominance")
    valid_stats = global_stats.filter(cap > 0).select(
        *GLOBAL_STATS_ORDER, cap, "btc_dominance", "eth_dominance"
    )
    daily_ohlc = (
        valid_stats.distinct()
        .groupBy(poll_date())
        .agg(
            count("*").alias("polls"),
            min_by(cap, sort_key).alias("open_cap"),
            F.max(cap).alias("high_cap"),
            F.min(cap).alias("low_cap"),
            max_by(closing_metrics, sort_key).alias("closing"),
        )
        .select("*", "closing.*")
        .drop("closing")
    )
    return daily_ohlc.withColumns(
        {
            "change_pct": percent_change(col("close_cap"), lag_one_day("close_cap")),
            "mean_close_7d": avg("close_cap").over(trailing_days_window(7)),
        }
    )


def run_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `tier_transitions` on the tables in ``data_dir``."""
    return tier_transitions(read_table(spark, data_dir, "market_polls"))


def run_universe_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `universe_churn` on the tables in ``data_dir``."""
    return universe_churn(read_table(spark, data_dir, "market_polls"))


def run_trend_signal_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `trend_signal_runs` on the tables in ``data_dir``."""
    return trend_signal_runs(read_table(spark, data_dir, "market_polls"))


def run_coin_name_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write `coin_name_history` of the tables in ``data_dir`` to ``path`` and read it back."""
    versions = coin_name_history(read_table(spark, data_dir, "market_polls"))
    return save_snapshot(versions, path or new_scratch_dir(spark, "coin-names"))


def run_merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `merge_change_log` on the tables in ``data_dir``."""
    market = read_table(spark, data_dir, "market_data")
    return merge_change_log(market, read_table(spark, data_dir, "market_polls"))


def run_global_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `global_daily_trend` on the tables in ``data_dir``."""
    return global_daily_trend(read_table(spark, data_dir, "global_stats"))
