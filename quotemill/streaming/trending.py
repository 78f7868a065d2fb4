"""Streaming jobs that maintain tables derived from trending entries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, when

from quotemill.functions.times import time_bucket_index
from quotemill.operators.keyed import get_latest_per_key
from quotemill.operators.skew import HotKeys, KeySet
from quotemill.plans.records import select_record_columns
from quotemill.runtime import new_scratch_dir
from quotemill.schemas import CHANGE_24H, RECORD_KEY, RECORD_ORDER
from quotemill.sinks.keyed import KeyedTable
from quotemill.sinks.tables import AppendTable, list_partitions
from quotemill.sources.tables import stream_table
from quotemill.streaming.jobs import StreamJob
from quotemill.streaming.partitions import PERIOD, LoadIdPartitioner

SESSION_GAP = timedelta(hours=24)


class TrendingEnrichment(StreamJob):
    """Joins each trending entry to its coin's record from the same poll, in any arrival order.

    Entries are written immediately, even if unmatched. Market records are appended to a log, and
    the join is recomputed for every poll affected by a batch.
    """

    _FIGURES = ("current_price", "market_cap", CHANGE_24H)
    _ENTRY = ("load_id", "trending_rank", "id", "price_btc")

    def __init__(self, spark: SparkSession, path: str, period: timedelta = PERIOD):
        super().__init__(spark, path)
        self.loads = LoadIdPartitioner(spark, f"{path}/periods", period)
        metrics_schema = ", ".join(f"{name} double" for name in self._FIGURES)
        self.quotes = AppendTable(
            spark,
            f"{path}/quotes",
            "id string, load_id bigint, last_updated timestamp_ntz, item_no bigint,"
            f" {metrics_schema}, period bigint",
            partition="period",
        )
        self.entries = KeyedTable(
            spark,
            f"{path}/entries",
            "load_id bigint, trending_rank bigint, id string, price_btc double,"
            f" matched boolean, {metrics_schema}, period bigint",
            keys=["load_id", "trending_rank"],
            partition="period",
        )

    def prepare(self, trending_df: DataFrame, market_df: DataFrame) -> DataFrame:
        renamed_df = trending_df.withColumnRenamed("rank", "trending_rank")
        entries_df = renamed_df.select(*self._ENTRY, "extracted_at")
        quotes_df = select_record_columns(market_df, *self._FIGURES, "extracted_at")
        return entries_df.unionByName(quotes_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame) -> None:
        batch_df = batch_df.withColumn("period", self.loads.covering(batch_df))
        periods = list_partitions(batch_df, "period")
        load_filter = KeySet(batch_df, "load_id").or_all()
        join_keys = ["load_id", "id"]
        is_quote = col("item_no").isNotNull()
        self.quotes.append_new(
            get_latest_per_key(batch_df.filter(is_quote), join_keys, RECORD_ORDER),
            RECORD_KEY,
        )
        existing_df = self.entries.read(periods, load_filter)
        entries_df = batch_df.filter(~is_quote).select(*self._ENTRY, "period")
        entries_df = entries_df.unionByName(existing_df.select(entries_df.columns))
        quotes_df = load_filter.within(self.quotes.read(periods)).drop("period")
        latest_quotes_df = get_latest_per_key(quotes_df, join_keys, RECORD_ORDER)
        joined_df = HotKeys.of(entries_df, *join_keys).join(
            entries_df.distinct(), latest_quotes_df, "left"
        )
        self.entries.update(existing_df, joined_df.withColumn("matched", is_quote))

    def result(self) -> DataFrame:
        return self.entries.read().drop("period")


class TrendingSpells(StreamJob):
    """Sessionizes each coin's trending entries; a gap of over 24 hours starts a new session.

    Entries are appended to a log and pre-aggregated into partial sessions (``stays``), about one
    row per coin per day. A batch recomputes the partial sessions in its periods from the log, then
    merges its coins' partial sessions into full sessions (``spells``). A late entry can therefore
    merge two sessions, and a years-long session can be extended without rereading its entries.
    """

    def __init__(self, spark: SparkSession, path: str, period: timedelta = PERIOD):
        super().__init__(spark, path)
        self.loads = LoadIdPartitioner(spark, f"{path}/periods", period)
        session_schema = (
            "id string, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz,"
            " lists bigint, best_rank bigint"
        )
        self.entries = AppendTable(
            spark,
            f"{path}/entries",
            "id string, load_id bigint, extracted_at timestamp_ntz, rank bigint, period bigint",
            partition="period",
        )
        self.stays = KeyedTable(
            spark,
            f"{path}/stays",
            f"{session_schema}, period bigint, slot bigint, counted_at timestamp_ntz",
            keys=["id", "slot", "counted_at"],
            partition="period",
        )
        self.spells = KeyedTable(
            spark, f"{path}/spells", session_schema, keys=["id", "first_seen_at"]
        )

    def prepare(self, trending_df: DataFrame) -> DataFrame:
        return trending_df.filter(col("id").isNotNull()).select(
            "id", "load_id", "extracted_at", "rank"
        )

    def apply(self, batch_df: DataFrame) -> None:
        batch_df = batch_df.withColumn("period", self.loads.covering(batch_df))
        periods = list_partitions(batch_df, "period")
        coin_filter = KeySet(batch_df, "id").or_all()
        self.entries.append_new(batch_df.distinct(), ["load_id", "rank"])
        partial_sessions_df = _build_partial_sessions(
            coin_filter.within(self.entries.read(periods))
        )
        self.stays.update(self.stays.read(periods, coin_filter), partial_sessions_df)
        self.spells.update(
            self.spells.read(only=coin_filter),
            _merge_partial_sessions(self.stays.read(only=coin_filter)),
        )

    def result(self) -> DataFrame:
        return self.spells.read()


def _session_aggregates(list_count: Column) -> list[Column]:
    return [
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        list_count.alias("lists"),
        F.min("best_rank").alias("best_rank"),
    ]


def _build_partial_sessions(entries_df: DataFrame) -> DataFrame:
    """Aggregate each coin's entries into time buckets too short to contain a session gap.

    If one list contains a coin in several buckets, ``counted_at`` holds its previous appearance.
    """
    slot = time_bucket_index(col("extracted_at"), SESSION_GAP).alias("slot")
    listings_df = entries_df.groupBy("id", "period", "load_id", slot).agg(
        F.min("extracted_at").alias("first_seen_at"),
        F.max("extracted_at").alias("last_seen_at"),
        F.min("rank").alias("best_rank"),
    )
    counted_at = lag("last_seen_at").over(
        Window.partitionBy("id", "load_id").orderBy("slot")
    )
    lagged_df = listings_df.withColumn("counted_at", counted_at)
    return lagged_df.groupBy("id", "period", "slot", "counted_at").agg(
        *_session_aggregates(count("*"))
    )


def _merge_partial_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    """Merge partial sessions into full sessions. Rows per coin are bounded by days of history."""
    coin_window = Window.partitionBy("id").orderBy("first_seen_at")
    previous_end = F.max("last_seen_at").over(
        coin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_end.isNull() | (
        col("first_seen_at") > previous_end + lit(SESSION_GAP)
    )
    flagged_df = partial_sessions_df.withColumn(
        "opened_at", when(is_new_session, col("first_seen_at"))
    )
    sessionized_df = flagged_df.withColumn(
        "spell", F.max("opened_at").over(coin_window)
    )
    new_list_count = when(col("counted_at") >= col("spell"), 0).otherwise(col("lists"))
    return sessionized_df.groupBy("id", "spell").agg(
        *_session_aggregates(F.sum(new_list_count))
    )


def run_trending_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new `TrendingEnrichment` job over the entries and records in ``data_dir``."""
    trending_df = stream_table(spark, data_dir, "trending_polls")
    market_df = stream_table(spark, data_dir, "market_polls")
    return TrendingEnrichment(spark, new_scratch_dir(spark, "stream")).catch_up(
        trending_df, market_df
    )


def run_trending_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new `TrendingSpells` job over the entries in ``data_dir``."""
    trending_df = stream_table(spark, data_dir, "trending_polls")
    return TrendingSpells(spark, new_scratch_dir(spark, "stream")).catch_up(trending_df)
