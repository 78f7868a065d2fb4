"""Backfills that reconstruct historical table and view states from the extracted records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from quotemill.functions import labels
from quotemill.functions.times import hours_between, poll_date
from quotemill.ingest.warehouse import merge_records
from quotemill.operators.asof import as_of_join
from quotemill.operators.keyed import get_top_n_per_key
from quotemill.operators.quantiles import exact_quantiles_over_intervals
from quotemill.plans import views
from quotemill.plans.records import (
    daily_window,
    get_latest_per_day,
    get_latest_per_poll,
    select_record_columns,
    number_polling_days,
)
from quotemill.runtime import materialize
from quotemill.schemas import CHANGE_7D, CHANGE_24H, GLOBAL_STATS_ORDER, RECORD_ORDER
from quotemill.sources.tables import read_table

DEFAULT_AS_OF_TIME = datetime(2024, 3, 20, 12)


def top_n_per_poll(polls: DataFrame, size: int = labels.UNIVERSE_SIZE) -> DataFrame:
    """Return the top ``size`` coins by market cap per poll, mirroring the API's listing limit."""
    columns = ("market_cap", "current_price", "extracted_at")
    order_by = [desc_nulls_last("market_cap"), "id"]
    top_coins = get_top_n_per_key(
        get_latest_per_poll(polls, *columns),
        ["load_id"],
        order_by,
        size,
        "cap_position",
    )
    return top_coins.select("load_id", "cap_position", "id", *columns)


def market_state_as_of(
    market: DataFrame, polls: DataFrame, as_of_time: datetime
) -> DataFrame:
    """Reconstruct the coin table from the records extracted up to ``as_of_time`` (naive UTC)."""
    cutoff = lit(as_of_time.isoformat()).cast("timestamp_ntz")
    within_cutoff = col("extracted_at") <= cutoff
    value_columns = ("name", "current_price", "market_cap", "market_cap_rank")
    records = select_record_columns(
        polls.filter(within_cutoff), *value_columns, "extracted_at"
    )
    stored = market.filter(within_cutoff).select(records.drop("item_no").columns)
    return merge_records(stored, records).select(
        "id",
        "load_id",
        *value_columns,
        labels.market_tier().alias("market_tier"),
        "last_updated",
        "extracted_at",
        hours_between(col("extracted_at"), cutoff).alias("age_hours"),
    )


def record_validity_intervals(
    polls: DataFrame, calendar: DataFrame, condition: str, *columns: Column | str
) -> DataFrame:
    """Return the end-of-day records matching ``condition``, with their validity intervals.

    A coin's record is valid until a later load is extracted. Intervals run from ``day_no`` to
    ``until`` inclusive, using the day numbers in ``calendar`` (`number_polling_days` of the polls).
    """
    matches_condition = expr(condition).alias("wanted")
    daily = get_latest_per_day(polls, matches_condition, *columns).join(
        broadcast(calendar), "poll_date"
    )
    sort_key = struct(*RECORD_ORDER)
    effective_records = daily.withColumn(
        "newest", F.max(sort_key).over(daily_window("id"))
    ).filter(sort_key == col("newest"))
    valid_to = coalesce(lead("day_no").over(daily_window("id")) - 1, col("last_day_no"))
    intervals = effective_records.withColumn("until", valid_to).filter("wanted")
    return materialize(intervals.select("id", *columns, "day_no", "until"))


def end_of_day_states(
    polls: DataFrame, condition: str, *columns: Column | str
) -> DataFrame:
    """Return the coin table's end-of-day snapshot per polling day, filtered by ``condition``."""
    calendar = _build_calendar(polls)
    snapshots = _explode_to_days(
        record_validity_intervals(polls, calendar, condition, *columns)
    )
    return snapshots.join(broadcast(calendar), "day_no").select(
        "poll_date", "id", *columns
    )


def _build_calendar(polls: DataFrame) -> DataFrame:
    return materialize(number_polling_days(polls.select(poll_date())))


def _explode_to_days(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn("day_no", explode(sequence("day_no", "until"))).drop(
        "until"
    )


def _aggregate_daily_totals(intervals: DataFrame) -> DataFrame:
    """Compute daily totals, pre-aggregating by interval so only the partial sums are exploded."""
    interval_totals = intervals.groupBy("day_no", "until").agg(
        count("*").alias("total_coins"),
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("total_volume").alias("total_volume_24h"),
        F.sum(CHANGE_24H).alias("change_sum"),
        count(CHANGE_24H).alias("changes"),
        *labels.breadth(),
    )
    sums = [
        F.sum(name).alias(name)
        for name in interval_totals.drop("day_no", "until").columns
    ]
    totals = _explode_to_days(interval_totals).groupBy("day_no").agg(*sums)
    return totals.withColumn("avg_change_24h", try_divide("change_sum", "changes"))


def daily_market_overview(polls: DataFrame, global_stats: DataFrame) -> DataFrame:
    """Return the unrounded market overview as of the end of each polling day.

    Uses `record_validity_intervals` to avoid rebuilding the coin table for every day.
    """
    calendar = _build_calendar(polls)
    intervals = record_validity_intervals(
        polls, calendar, labels.HAS_PRICE_SQL, "market_cap", "total_volume", CHANGE_24H
    )
    medians = exact_quantiles_over_intervals(
        intervals, "day_no", "until", CHANGE_24H, {"median_change_24h": 0.5}
    )
    global_metrics = struct(
        col("total_market_cap_usd").alias("global_market_cap"), "btc_dominance"
    )
    closing_stats = global_stats.groupBy(poll_date()).agg(
        max_by(global_metrics, struct(*GLOBAL_STATS_ORDER)).alias("known")
    )
    daily_stats = (
        calendar.join(closing_stats, "poll_date", "full")
        .withColumn("known", last("known", ignorenulls=True).over(daily_window()))
        .filter(isnotnull("day_no"))
    )
    return (
        daily_stats.join(_aggregate_daily_totals(intervals), "day_no", "left")
        .join(medians.withColumnRenamed("step", "day_no"), "day_no", "left")
        .fillna(0, ["total_coins", "coins_up", "coins_down"])
        .select(
            "poll_date",
            "total_coins",
            "total_market_cap",
            "total_volume_24h",
            "avg_change_24h",
            "median_change_24h",
            "coins_up",
            "coins_down",
            "known.*",
        )
    )


def daily_top_performers(polls: DataFrame) -> DataFrame:
    """Return the top gainers and losers as of the end of each polling day."""
    universe = end_of_day_states(polls, labels.in_universe_sql(), CHANGE_24H, CHANGE_7D)
    query = views.category_leaders_sql("{universe}", per=["poll_date"])
    return polls.sparkSession.sql(query, universe=universe).select(
        "poll_date",
        "id",
        "performance_category",
        "category_rank",
        col(CHANGE_24H).alias("change_24h"),
        col(CHANGE_7D).alias("change_7d"),
    )


def poll_overview(polls: DataFrame, global_stats: DataFrame) -> DataFrame:
    """Aggregate priced coins per poll, with their share of global market cap as of poll time."""
    priced_quote = when(expr(labels.HAS_PRICE_SQL), struct("market_cap", CHANGE_24H))
    latest_quotes = polls.groupBy("load_id", "id").agg(
        F.max("extracted_at").alias("polled_at"),
        max_by(priced_quote, struct(*RECORD_ORDER)).alias("quote"),
    )
    totals = latest_quotes.groupBy("load_id").agg(
        F.max("polled_at").alias("polled_at"),
        count("quote").alias("total_coins"),
        F.sum("quote.market_cap").alias("total_market_cap"),
        *labels.breadth(f"quote.{CHANGE_24H}"),
    )
    global_caps = global_stats.select(
        col("extracted_at").alias("polled_at"),
        col("load_id").alias("global_load_id"),
        col("total_market_cap_usd").alias("global_market_cap"),
    )
    joined = as_of_join(
        materialize(totals), global_caps, [], "polled_at", ["global_load_id"], "known"
    )
    overview = joined.select(
        *totals.columns, "known.global_load_id", "known.global_market_cap"
    )
    coverage = try_divide(100 * col("total_market_cap"), "global_market_cap")
    return overview.withColumn("coverage_pct", coverage)


def trending_summary_history(trending_polls: DataFrame, polls: DataFrame) -> DataFrame:
    """As-of join each trending entry to its coin's latest record at or before the entry's load."""
    value_columns = ("current_price", "market_cap", CHANGE_24H)
    entries = trending_polls.select("id", "load_id", "rank", "extracted_at")
    quotes = select_record_columns(polls, *value_columns)
    return as_of_join(entries, quotes, ["id"], "load_id", RECORD_ORDER, "quote").select(
        "load_id",
        col("rank").alias("trending_rank"),
        "id",
        col("extracted_at").alias("trending_extracted_at"),
        col("quote.load_id").alias("market_load_id"),
        *[f"quote.{name}" for name in value_columns],
        col("quote.last_updated").alias("market_data_updated"),
    )


def run_top_n_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `top_n_per_poll` on the tables in ``data_dir``."""
    return top_n_per_poll(read_table(spark, data_dir, "market_polls"))


def run_market_state_as_of(
    spark: SparkSession, data_dir: str, as_of_time: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Run `market_state_as_of` on the tables in ``data_dir``."""
    market = read_table(spark, data_dir, "market_data")
    return market_state_as_of(
        market, read_table(spark, data_dir, "market_polls"), as_of_time
    )


def run_daily_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `daily_market_overview` on the tables in ``data_dir``."""
    polls = read_table(spark, data_dir, "market_polls")
    return daily_market_overview(polls, read_table(spark, data_dir, "global_stats"))


def run_daily_top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `daily_top_performers` on the tables in ``data_dir``."""
    return daily_top_performers(read_table(spark, data_dir, "market_polls"))


def run_poll_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `poll_overview` on the tables in ``data_dir``."""
    polls = read_table(spark, data_dir, "market_polls")
    return poll_overview(polls, read_table(spark, data_dir, "global_stats"))


def run_trending_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `trending_summary_history` on the tables in ``data_dir``."""
    trending_polls = read_table(spark, data_dir, "trending_polls")
    return trending_summary_history(
        trending_polls, read_table(spark, data_dir, "market_polls")
    )
