"""Data quality checks for stale, missing, late, inconsistent or anomalous feed data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    posexplode,
    struct,
    trim,
    when,
)

from quotemill.functions import labels
from quotemill.functions.numbers import percent_change
from quotemill.functions.times import (
    hours_between,
    poll_date,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from quotemill.operators.asof import as_of_join
from quotemill.operators.quantiles import exact_quantiles
from quotemill.operators.runs import find_consecutive_runs
from quotemill.operators.series import SlicedSeries, lead_scan, lag_scan
from quotemill.plans.records import get_latest_per_poll, filter_positive_prices
from quotemill.runtime import materialize
from quotemill.schemas import CHANGE_24H, QUOTE_MEASURES, RECORD_ORDER
from quotemill.sources.tables import read_table

DAY = timedelta(hours=24)
POLL_INTERVAL = timedelta(minutes=5)

# Violation predicate for each rule. A comparison with null does not count as a violation.
RECORD_RULES = {
    "null_price": "current_price IS NULL",
    "zero_divisor": "ath = 0 OR market_cap = 0",
    "null_change": f"{labels.HAS_PRICE_SQL} AND {CHANGE_24H} IS NULL",
    "outside_24h_range": "current_price > high_24h OR current_price < low_24h",
    "outside_all_time_range": "current_price > ath OR current_price < atl",
    "excess_supply": "circulating_supply > total_supply OR total_supply > max_supply",
}


def stale_coins(market: DataFrame, max_age: timedelta = DAY) -> DataFrame:
    """Return coins whose quote has no timestamp or exceeds ``max_age`` at the latest extraction.

    The reason is "not_polled" if the coin is no longer listed, "undated" if ``last_updated`` is
    null, and "frozen" if the API keeps returning a stale quote.
    """
    with_reference_time = market.withColumn(
        "now", market.agg(F.max("extracted_at")).scalar()
    )
    cutoff = col("now") - lit(max_age)
    quoted_at = col("last_updated")
    reason = (
        when(col("extracted_at") < cutoff, "not_polled")
        .when(quoted_at.isNull(), "undated")
        .otherwise("frozen")
    )
    return with_reference_time.filter(quoted_at.isNull() | (quoted_at < cutoff)).select(
        "id",
        "market_cap_rank",
        "last_updated",
        hours_between(quoted_at, col("now")).alias("age_hours"),
        reason.alias("reason"),
        F.expr(labels.HAS_PRICE_SQL).alias("in_views"),
    )


def poll_gaps(
    global_stats: DataFrame, interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Find gaps in the polling schedule where no global stats were extracted."""
    buckets = global_stats.select(
        time_bucket_index(col("extracted_at"), interval).alias("slot")
    )
    slots = SlicedSeries(buckets, [], ["slot"]).scan(
        buckets.distinct(), before=lag_scan(col("slot"))
    )
    return slots.select(
        time_bucket_start(col("before") + 1, interval).alias("gap_start"),
        time_bucket_start(col("slot"), interval).alias("gap_end"),
        (col("slot") - col("before") - 1).alias("missed_polls"),
    ).filter("missed_polls > 0")


def quote_lag(polls: DataFrame) -> DataFrame:
    """Compute daily statistics on the lag from quote time to extraction time, in seconds."""
    lag = seconds_between(col("last_updated"), col("extracted_at")).alias("lag")
    records = polls.select("load_id", "item_no", poll_date(), lag).distinct()
    lags = materialize(records.select("poll_date", "lag"))
    totals = lags.groupBy("poll_date").agg(
        count("*").alias("records"),
        count_if(col("lag").isNull()).alias("undated"),
        count_if(col("lag") < 0).alias("ahead"),
        count_if(col("lag") > DAY.total_seconds()).alias("over_24h"),
        F.max("lag").alias("max_lag_s"),
    )
    probabilities = {"median_lag_s": 0.5, "p95_lag_s": 0.95}
    quantiles = exact_quantiles(
        lags, ["poll_date"], "lag", probabilities, few_groups=True
    )
    return totals.join(quantiles, "poll_date", "left").select(
        "poll_date",
        "records",
        "undated",
        "ahead",
        "over_24h",
        *probabilities,
        "max_lag_s",
    )


def market_column_profile(polls: DataFrame) -> DataFrame:
    """Profile each measure column per day to reveal when the API stops populating one."""
    records = polls.select(
        "load_id", "item_no", poll_date(), *QUOTE_MEASURES
    ).distinct()
    exploded_measures = posexplode(array(*QUOTE_MEASURES)).alias("at", "value")
    unpivoted = records.select("poll_date", exploded_measures)
    aggregations = {
        "records": count("*"),
        "null_count": count_if(col("value").isNull()),
        "zero_count": count_if(col("value") == 0),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "mean_value": avg("value"),
    }
    profile = unpivoted.groupBy("poll_date", "at").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    column_name = lit(list(QUOTE_MEASURES))[col("at")].alias("column_name")
    return profile.select("poll_date", column_name, *aggregations)


def market_record_violations(polls: DataFrame) -> DataFrame:
    """Validate records against ``RECORD_RULES``, returning one row per record and violated rule."""
    failed_rules = array(
        *[when(F.expr(rule), name) for name, rule in RECORD_RULES.items()]
    )
    results = polls.select(
        "load_id", "item_no", explode(failed_rules).alias("rule_name"), "id"
    )
    return results.filter(col("rule_name").isNotNull()).distinct()


def symbol_collisions(market: DataFrame) -> DataFrame:
    """Find duplicate tickers, ignoring case and padding, and the top-ranked coin for each."""
    sort_key = struct(col("market_cap_rank").isNull(), "market_cap_rank", "id")
    symbol_stats = market.groupBy("symbol").agg(
        count("*").alias("coins"),
        F.min(sort_key).alias("best"),
        F.sum("market_cap").alias("cap"),
    )
    tickers = symbol_stats.groupBy(lower(trim("symbol")).alias("symbol_key")).agg(
        F.sum("coins").alias("coins"),
        count("*").alias("spellings"),
        F.min("best").id.alias("leader_id"),
        F.sum("cap").alias("total_market_cap"),
    )
    return tickers.filter("symbol_key != '' AND coins >= 2")


def reported_change_audit(
    polls: DataFrame,
    asof_tolerance: timedelta = timedelta(hours=1),
    tolerance_pct: float = 1.0,
) -> DataFrame:
    """Reconcile the API's 24-hour change against the latest price as of 24 hours earlier.

    The baseline quote may precede that time by up to ``asof_tolerance``. Quotes without a baseline
    are excluded.
    """
    quotes = filter_positive_prices(polls, CHANGE_24H).filter(
        col("last_updated").isNotNull()
    )
    shifted_quotes = quotes.filter(col(CHANGE_24H).isNotNull()).withColumn(
        "last_updated", col("last_updated") - lit(DAY)
    )
    base_quotes = quotes.drop(CHANGE_24H)
    matched = as_of_join(
        shifted_quotes, base_quotes, ["id"], "last_updated", RECORD_ORDER, "base"
    )
    recent = matched.filter(
        col("base.last_updated") >= col("last_updated") - lit(asof_tolerance)
    )
    derived_pct = percent_change(col("current_price"), col("base.current_price"))
    return recent.select(
        "load_id",
        "item_no",
        "id",
        col("base.current_price").alias("base_price"),
        col(CHANGE_24H).alias("reported_pct"),
        derived_pct.alias("derived_pct"),
        (F.abs(col(CHANGE_24H) - derived_pct) > tolerance_pct).alias("mismatch"),
    )


def price_spikes(polls: DataFrame, factor: float = 5.0) -> DataFrame:
    """Find outlier ticks: prices more than ``factor`` times above or below both adjacent prices."""
    price = col("current_price")
    prev_price = col("previous_price")
    next_price = col("next_price")
    records = filter_positive_prices(polls)
    series = SlicedSeries(records, ["id"], RECORD_ORDER)
    ticks = series.scan(
        series.distinct(records),
        previous_price=lag_scan(price),
        next_price=lead_scan(price),
    )
    direction = when(
        (price > factor * prev_price) & (price > factor * next_price), "up"
    ).when((prev_price > factor * price) & (next_price > factor * price), "down")
    spikes = ticks.withColumn("direction", direction).filter("direction IS NOT NULL")
    return spikes.select(
        "load_id", "item_no", "id", price, prev_price, next_price, "direction"
    )


def frozen_quotes(
    polls: DataFrame, min_duration: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find runs of polls where a coin's quote time is unchanged for at least ``min_duration``."""
    timestamped = polls.filter(col("last_updated").isNotNull())
    series = SlicedSeries(timestamped, ["id"], ["load_id"])
    runs = find_consecutive_runs(
        series, get_latest_per_poll(timestamped, "extracted_at"), ["last_updated"]
    ).select(
        "id",
        col("first.load_id").alias("from_load_id"),
        "last_updated",
        col("length").alias("polls"),
        col("first.extracted_at").alias("first_polled_at"),
        col("last.extracted_at").alias("last_polled_at"),
    )
    return runs.filter(
        col("last_polled_at") - col("first_polled_at") >= lit(min_duration)
    )


def unmatched_trending_ids(trending: DataFrame, market: DataFrame) -> DataFrame:
    """Return trending ids that are missing from the coin table and so have no market data.

    ``likely_id`` is the smallest stored id that differs only in case or padding, if there is one.
    """
    normalized_id = lower(trim("id"))
    by_coin = trending.filter(col("id").isNotNull()).groupBy("id")
    appearances = by_coin.agg(
        count_distinct("load_id").alias("lists"),
        F.max("extracted_at").alias("last_listed_at"),
    )
    candidates = market.groupBy(normalized_id.alias("loose_id")).agg(
        F.min("id").alias("likely_id")
    )
    unmatched = appearances.join(market, "id", "left_anti").withColumn(
        "loose_id", normalized_id
    )
    return unmatched.join(candidates, "loose_id", "left").drop("loose_id")


def run_stale_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `stale_coins` on the tables in ``data_dir``."""
    return stale_coins(read_table(spark, data_dir, "market_data"))


def run_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `poll_gaps` on the tables in ``data_dir``."""
    return poll_gaps(read_table(spark, data_dir, "global_stats"))


def run_quote_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `quote_lag` on the tables in ``data_dir``."""
    return quote_lag(read_table(spark, data_dir, "market_polls"))


def run_market_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `market_column_profile` on the tables in ``data_dir``."""
    return market_column_profile(read_table(spark, data_dir, "market_polls"))


def run_market_record_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `market_record_violations` on the tables in ``data_dir``."""
    return market_record_violations(read_table(spark, data_dir, "market_polls"))


def run_symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `symbol_collisions` on the tables in ``data_dir``."""
    return symbol_collisions(read_table(spark, data_dir, "market_data"))


def run_reported_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `reported_change_audit` on the tables in ``data_dir``."""
    return reported_change_audit(read_table(spark, data_dir, "market_polls"))


def run_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `price_spikes` on the tables in ``data_dir``."""
    return price_spikes(read_table(spark, data_dir, "market_polls"))


def run_frozen_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `frozen_quotes` on the tables in ``data_dir``."""
    return frozen_quotes(read_table(spark, data_dir, "market_polls"))


def run_unmatched_trending_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `unmatched_trending_ids` on the tables in ``data_dir``."""
    trending = read_table(spark, data_dir, "trending_polls")
    return unmatched_trending_ids(trending, read_table(spark, data_dir, "market_data"))
