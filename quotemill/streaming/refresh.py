"""Continuous refresh: poll on a schedule, load and check responses, publish and validate views."""

import logging
from collections.abc import Callable
from urllib.request import OpenerDirector, build_opener

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, lit, size
from pyspark.sql.streaming import StreamingQuery

from quotemill.ingest.loads import load_polls, create_scratch_warehouse
from quotemill.ingest.warehouse import Warehouse
from quotemill.operators.skew import KeySet
from quotemill.plans import catalog, checks
from quotemill.runtime import new_scratch_dir
from quotemill.schemas import API_RESPONSES, ENDPOINTS
from quotemill.sinks.keyed import KeyedTable
from quotemill.sources.responses import (
    OK,
    RESPONSE_KEY,
    deduplicate_responses,
    parse_responses,
)
from quotemill.sources.rest import MarketService, poll_once
from quotemill.sources.tables import stream_table
from quotemill.streaming.jobs import REFRESH_INTERVAL, StreamJob

logger = logging.getLogger(__name__)


class WarehouseRefresh(StreamJob):
    """Refreshes a warehouse and its published views from a stream of landed API responses.

    A poll is loaded once all three of its responses have arrived. Until then its responses are
    buffered in a table with no timeout, unless one of them is invalid, in which case the poll is
    quarantined immediately. Nothing is published while the coin table is empty.

    After every refresh that passes its checks, ``on_change`` is called with the lowest load id
    that may have changed the tables, or with None on the first refresh.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        on_change: Callable[[int | None], None] | None = None,
    ):
        super().__init__(warehouse.spark, f"{warehouse.path}/refresh")
        self.warehouse = warehouse
        self.waiting = KeyedTable(
            self.spark, f"{self.path}/waiting", API_RESPONSES, RESPONSE_KEY
        )
        self._on_change = on_change
        self._view_status: DataFrame | None = None

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        return responses_df.filter(col("endpoint").isin(*ENDPOINTS))

    def apply(self, batch_df: DataFrame) -> None:
        load_ids = KeySet(batch_df, "load_id")
        buffered_df = self.waiting.read(only=load_ids)
        pending_df = self.warehouse.applied.pending(batch_df.unionByName(buffered_df))
        deferred_loads = self._undecided(pending_df)
        load_polls(deferred_loads.outside(pending_df), self.warehouse)
        self.waiting.update(
            buffered_df, deduplicate_responses(deferred_loads.within(pending_df))
        )
        self._report_waiting()
        if checks.failed_tables(self.warehouse.tables()):
            # Raising here would replay this batch forever, though a later one may have market data.
            logger.warning("The views are withheld, as there is no market data yet")
        else:
            (min_load_id,) = load_ids.values.agg(F.min("load_id")).first()
            self._publish(None if self._view_status is None else min_load_id)

    def _undecided(self, responses_df: DataFrame) -> KeySet:
        """Return the load ids of incomplete polls with no current or earlier invalid response."""
        endpoint_counts_df = responses_df.groupBy("load_id").agg(
            size(collect_set("endpoint")).alias("answers")
        )
        incomplete_loads = KeySet(
            endpoint_counts_df.filter(col("answers") < len(ENDPOINTS)), "load_id"
        )
        if not incomplete_loads.size:
            return incomplete_loads
        parsed_df = parse_responses(incomplete_loads.within(responses_df)).select(
            "load_id", "verdict"
        )
        quarantined_df = incomplete_loads.within(
            self.warehouse.quarantine.read()
        ).select(parsed_df.columns)
        invalid_df = parsed_df.union(quarantined_df).filter(col("verdict") != OK)
        return KeySet(
            incomplete_loads.values.join(invalid_df, "load_id", "left_anti"), "load_id"
        )

    def _report_waiting(self) -> None:
        buffered_df = self.waiting.read()
        poll_count, min_load_id = buffered_df.agg(
            count_distinct("load_id"), F.min("load_id")
        ).first()
        if poll_count:
            logger.warning(
                "%d poll(s) still lack a response; the oldest is load %d",
                poll_count,
                min_load_id,
            )

    def _publish(self, min_changed_load_id: int | None) -> None:
        catalog.publish(self.spark, self.warehouse.published())
        self._view_status = checks.require_views(self.spark)
        if self._on_change:
            self._on_change(min_changed_load_id)

    def result(self) -> DataFrame:
        """Return row counts for the tables and views; raise if there is still no market data."""
        if self._view_status is None:
            checks.require_ingestion(self.warehouse.tables())
            self.warehouse.create_missing()
            self._publish(None)
        table_stats_df = checks.aggregate_per_table(
            self.warehouse.tables(),
            "object_name",
            count("*").alias("row_count"),
            F.max("load_id").alias("last_load_id"),
            lit(False).alias("warn"),
        )
        view_stats_df = self._view_status.selectExpr(
            "view_name AS object_name", "row_count", "warn"
        )
        return table_stats_df.unionByName(view_stats_df, allowMissingColumns=True)


def start_polling(
    spark: SparkSession,
    service: MarketService,
    landing_dir: str,
    interval: str = REFRESH_INTERVAL,
    make_opener: Callable[[], OpenerDirector] = build_opener,
) -> StreamingQuery:
    """Poll into ``landing_dir`` every ``interval``. Polls never overlap and are not backfilled."""

    def poll_on_trigger(batch_df: DataFrame, batch_id: int) -> None:
        poll_once(spark, service, landing_dir, make_opener)

    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = rate_df.writeStream.foreachBatch(poll_on_trigger)
    # The rate source is only a timer with nothing to resume, so each start uses a new checkpoint.
    writer = writer.option("checkpointLocation", new_scratch_dir(spark, "polling"))
    return writer.trigger(processingTime=interval).start()


def run_stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses in ``data_dir`` on top of its tables; return table and view counts."""
    job = WarehouseRefresh(create_scratch_warehouse(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "api_responses"))
