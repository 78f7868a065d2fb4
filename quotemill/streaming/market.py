"""Streaming jobs that maintain tables derived from market records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from quotemill.functions import labels
from quotemill.functions.times import time_bucket_index, time_bucket_start
from quotemill.operators.keyed import get_latest_per_key
from quotemill.operators.series import SlicedSeries, lag_scan
from quotemill.operators.skew import KeySet
from quotemill.plans.records import select_record_columns, filter_positive_prices
from quotemill.runtime import cached, materialize, new_scratch_dir
from quotemill.schemas import CHANGE_24H, RECORD_KEY, RECORD_ORDER
from quotemill.sinks.keyed import KeyedTable
from quotemill.sinks.tables import AppendTable, list_partitions
from quotemill.sources.tables import stream_table
from quotemill.streaming.jobs import StreamJob
from quotemill.streaming.partitions import PERIOD, LoadIdPartitioner

HOUR = timedelta(hours=1)
QUARTER_HOUR = timedelta(minutes=15)

_RECORD_SCHEMA = "id string, load_id bigint, last_updated timestamp_ntz, item_no bigint"


class MarketState(StreamJob):
    """Maintains the latest record per coin, with labels. Older loads never overwrite newer ones."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.coins = KeyedTable(
            spark,
            f"{path}/coins",
            "id string, load_id bigint, item_no bigint, current_price double, market_cap double,"
            f" market_cap_rank bigint, {CHANGE_24H} double, last_updated timestamp_ntz,"
            " extracted_at timestamp_ntz, market_tier string, trend_signal string",
            keys=["id"],
        )

    def prepare(self, market_df: DataFrame) -> DataFrame:
        label_cols = {
            "market_tier": labels.market_tier(),
            "trend_signal": labels.trend_signal(),
        }
        return market_df.withColumns(label_cols).select(self.coins.schema.names)

    def apply(self, batch_df: DataFrame) -> None:
        existing_df = self.coins.read(only=KeySet(batch_df, "id").or_all())
        self.coins.update(
            existing_df,
            get_latest_per_key(existing_df.unionByName(batch_df), ["id"], RECORD_ORDER),
        )

    def result(self) -> DataFrame:
        return self.coins.read().drop("item_no")


class QuoteArchive(StreamJob):
    """Archives deduplicated quotes, partitioned by quote date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "id string, last_updated timestamp_ntz, current_price double, quote_date date"
        self.quotes = AppendTable(
            spark, f"{path}/quotes", schema, partition="quote_date"
        )

    def prepare(self, market_df: DataFrame) -> DataFrame:
        quotes_df = market_df.select("id", "last_updated", "current_price").dropna()
        return quotes_df.withColumn("quote_date", col("last_updated").cast("date"))

    def apply(self, batch_df: DataFrame) -> None:
        self.quotes.append_new(batch_df.distinct(), batch_df.columns)

    def result(self) -> DataFrame:
        return self.quotes.read()


class PriceCandles(StreamJob):
    """Maintains hourly OHLC candles per coin, by quote time.

    New ticks are appended to a log, and the candles affected by a batch are recomputed from it.
    Each record is therefore counted exactly once, even if it arrives late or is duplicated.
    """

    def __init__(self, spark: SparkSession, path: str, period: timedelta = PERIOD):
        super().__init__(spark, path)
        self.period = time_bucket_index(col("hour_start"), period)
        self.ticks = AppendTable(
            spark,
            f"{path}/ticks",
            f"{_RECORD_SCHEMA}, current_price double, hour_start timestamp_ntz, period bigint",
            partition="period",
        )
        self.candles = KeyedTable(
            spark,
            f"{path}/candles",
            "id string, hour_start timestamp_ntz, open_price double, high_price double,"
            " low_price double, close_price double, records bigint, period bigint",
            keys=["id", "hour_start"],
            partition="period",
        )

    def prepare(self, market_df: DataFrame) -> DataFrame:
        hour_start = time_bucket_start(
            time_bucket_index(col("last_updated"), HOUR), HOUR
        ).alias("hour_start")
        return (
            filter_positive_prices(market_df, hour_start)
            .dropna()
            .withColumn("period", self.period)
        )

    def apply(self, batch_df: DataFrame) -> None:
        periods = list_partitions(batch_df, "period")
        self.ticks.append_new(batch_df.distinct(), RECORD_KEY)
        affected_keys = KeySet(batch_df, "id", "hour_start").or_all()
        sort_key = struct("last_updated", "load_id", "item_no")
        candles_df = (
            affected_keys.within(self.ticks.read(periods))
            .groupBy("id", "hour_start", "period")
            .agg(
                min_by("current_price", sort_key).alias("open_price"),
                F.max("current_price").alias("high_price"),
                F.min("current_price").alias("low_price"),
                max_by("current_price", sort_key).alias("close_price"),
                count("*").alias("records"),
            )
        )
        self.candles.update(self.candles.read(periods, affected_keys), candles_df)

    def result(self) -> DataFrame:
        return self.candles.read().drop("period")


class MarketBreadth(StreamJob):
    """Counts advancing and declining coins in one-hour windows that slide every 15 minutes.

    Each coin's latest record per 15-minute bucket is appended to a log, and the windows affected
    by a batch are recomputed from their four buckets.
    """

    def __init__(self, spark: SparkSession, path: str, period: timedelta = PERIOD):
        super().__init__(spark, path)
        self.period = time_bucket_index(
            time_bucket_start(col("quarter"), QUARTER_HOUR), period
        )
        self.quarters = AppendTable(
            spark,
            f"{path}/quarters",
            f"{_RECORD_SCHEMA}, {CHANGE_24H} double, quarter bigint, period bigint",
            partition="period",
        )
        self.windows = KeyedTable(
            spark,
            f"{path}/windows",
            "window_start timestamp_ntz, total_coins bigint, coins_up bigint, coins_down bigint,"
            " pct_coins_up double",
            keys=["window_start"],
        )

    def prepare(self, market_df: DataFrame) -> DataFrame:
        quarter = time_bucket_index(col("extracted_at"), QUARTER_HOUR).alias("quarter")
        records_df = select_record_columns(
            market_df.filter(labels.HAS_PRICE_SQL), CHANGE_24H, quarter
        )
        return records_df.withColumn("period", self.period)

    def apply(self, batch_df: DataFrame) -> None:
        self.quarters.append_new(
            get_latest_per_key(batch_df, ["quarter", "id"], RECORD_ORDER), RECORD_KEY
        )
        quarter = col("quarter")
        max_offset = HOUR // QUARTER_HOUR - 1
        batch_quarters_df = batch_df.select(quarter).distinct()
        quarter_range = sequence(quarter - max_offset, quarter + max_offset)
        quarter_keys = KeySet(
            batch_quarters_df.select(explode(quarter_range).alias("quarter")), "quarter"
        )
        records_df = quarter_keys.within(
            self.quarters.read(list_partitions(quarter_keys.values, self.period))
        )

        def assign_windows(df: DataFrame) -> DataFrame:
            exploded_df = df.withColumn(
                "quarter", explode(sequence(quarter - max_offset, quarter))
            )
            return exploded_df.withColumn(
                "window_start", time_bucket_start(quarter, QUARTER_HOUR)
            )

        affected_windows = KeySet(assign_windows(batch_quarters_df), "window_start")
        latest_df = get_latest_per_key(
            affected_windows.within(assign_windows(records_df)),
            ["window_start", "id"],
            RECORD_ORDER,
        )
        breadth_df = (
            latest_df.groupBy("window_start")
            .agg(count("*").alias("total_coins"), *labels.breadth())
            .withColumn("pct_coins_up", 100 * col("coins_up") / col("total_coins"))
        )
        self.windows.update(self.windows.read(only=affected_windows), breadth_df)

    def result(self) -> DataFrame:
        return self.windows.read()


class MovementAlerts(StreamJob):
    """Emits an alert whenever a coin's price movement changes to a strong gain or a strong loss.

    Every record is stored with the previous record's 24h change, and each coin's series ends with
    a sentinel row that follows its latest record. The row after a new record therefore already
    holds the preceding value, so a batch never looks further back than its oldest new record. Late
    records are inserted the same way, which can add or retract an alert.
    """

    # Used as both load_id and period of the end sentinels, so that they sort last.
    _END = 2**63 - 1

    def __init__(self, spark: SparkSession, path: str, period: timedelta = PERIOD):
        super().__init__(spark, path)
        self.loads = LoadIdPartitioner(spark, f"{path}/periods", period)
        change_schema = (
            "change_24h double, previous_change_24h double, extracted_at timestamp_ntz"
        )
        self.chain = KeyedTable(
            spark,
            f"{path}/chain",
            f"{_RECORD_SCHEMA}, {change_schema}, period bigint",
            keys=["id", *RECORD_KEY],
            partition="period",
        )
        self.alerts = KeyedTable(
            spark,
            f"{path}/alerts",
            "load_id bigint, item_no bigint, id string, price_movement_24h string,"
            f" {change_schema}, period bigint",
            keys=RECORD_KEY,
            partition="period",
        )

    def prepare(self, market_df: DataFrame) -> DataFrame:
        valid_df = market_df.filter(
            f"{labels.HAS_PRICE_SQL} AND {CHANGE_24H} IS NOT NULL"
        )
        return select_record_columns(
            valid_df, col(CHANGE_24H).alias("change_24h"), "extracted_at"
        )

    def apply(self, batch_df: DataFrame) -> None:
        new_df = self._unlinked(
            batch_df.withColumn("period", self.loads.covering(batch_df))
        )
        if not (batch_periods := list_partitions(new_df, "period")):
            return
        periods = {
            *batch_periods,
            *(p for p in self.chain.partitions() if p > batch_periods[0]),
            self._END,
        }
        coin_ids = KeySet(new_df, "id")
        coin_filter = coin_ids.or_all()
        sentinel = lit(self._END)
        end_sentinels_df = coin_ids.values.withColumns(
            {"load_id": sentinel, "period": sentinel}
        )
        existing_df = self.chain.read(periods, coin_filter)
        with cached(self._linked(new_df, end_sentinels_df, existing_df)) as chain_df:
            # Write the chain last, because any record in it is treated as already processed.
            self.alerts.update(
                self.alerts.read(periods, coin_filter), self._alerts(chain_df)
            )
            self.chain.update(existing_df, chain_df)

    def _unlinked(self, batch_df: DataFrame) -> DataFrame:
        if not self.chain.exists():
            return batch_df
        existing_df = self.chain.read(
            list_partitions(batch_df, "period"), KeySet(batch_df, "load_id").or_all()
        )
        return materialize(
            batch_df.distinct().join(existing_df, list(RECORD_KEY), "left_anti")
        )

    def _linked(
        self, batch_df: DataFrame, end_sentinels_df: DataFrame, existing_df: DataFrame
    ) -> DataFrame:
        # Seed each series with the value preceding its existing rows. A null load_id sorts first.
        start_sentinels_df = existing_df.groupBy("id").agg(
            min_by("previous_change_24h", struct(*RECORD_ORDER)).alias("change_24h")
        )
        records_df = batch_df.unionByName(existing_df.select(batch_df.columns))
        sentinels_df = end_sentinels_df.unionByName(
            start_sentinels_df, allowMissingColumns=True
        )
        series = SlicedSeries(records_df, ["id"], RECORD_ORDER)
        chain_df = series.scan(
            series.distinct(
                records_df.unionByName(sentinels_df, allowMissingColumns=True)
            ),
            previous_change_24h=lag_scan(col("change_24h")),
        )
        return chain_df.filter(col("load_id").isNotNull()).select(
            self.chain.schema.names
        )

    def _alerts(self, chain_df: DataFrame) -> DataFrame:
        movement, previous_movement = (
            when(col(change_col).isNotNull(), labels.price_movement(change_col))
            for change_col in ("change_24h", "previous_change_24h")
        )
        is_alert = movement.isin(
            labels.STRONG_GAIN, labels.STRONG_LOSS
        ) & ~movement.eqNullSafe(previous_movement)
        return chain_df.filter(is_alert).withColumn("price_movement_24h", movement)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("period")


def _run_catch_up(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    market_df = stream_table(spark, data_dir, "market_polls")
    return job_class(spark, new_scratch_dir(spark, "stream")).catch_up(market_df)


def run_market_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new `MarketState` job over the records in ``data_dir``."""
    return _run_catch_up(MarketState, spark, data_dir)


def run_quote_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new `QuoteArchive` job over the records in ``data_dir``."""
    return _run_catch_up(QuoteArchive, spark, data_dir)


def run_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new `PriceCandles` job over the records in ``data_dir``."""
    return _run_catch_up(PriceCandles, spark, data_dir)


def run_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new `MarketBreadth` job over the records in ``data_dir``."""
    return _run_catch_up(MarketBreadth, spark, data_dir)


def run_movement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a new `MovementAlerts` job over the records in ``data_dir``."""
    return _run_catch_up(MovementAlerts, spark, data_dir)
