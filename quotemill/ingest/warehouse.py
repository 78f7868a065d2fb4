"""Warehouse tables: market data (upsert), trending coins (overwrite) and global stats (append)."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from quotemill import schemas
from quotemill.functions.documents import allow_duplicate_keys, extract_unknown_fields
from quotemill.ingest.child_tables import ChildTables
from quotemill.ingest.columns import (
    build_field_catalog,
    get_field_types,
    widen_schema,
    with_leaves,
)
from quotemill.ingest.flat_history import FLAT_FOLDER, FlatHistory
from quotemill.ingest.validation import Quarantine
from quotemill.operators.keyed import get_latest_per_key, upsert
from quotemill.operators.skew import AllKeys, KeySet
from quotemill.runtime import staged
from quotemill.sinks.keyed import KeyedTable
from quotemill.sinks.tables import AppendTable, ProcessedKeyLog, SnapshotTable, Table
from quotemill.sources import responses
from quotemill.sources.tables import open_table, read_table, table_path


def merge_records(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert market records, replacing each coin's entire row with its latest record.

    The highest ``load_id`` takes precedence regardless of quote time, and an incoming record
    replaces an existing row from the same load. Coins are never deleted.
    """
    order_by = ("load_id", "_incoming", "last_updated", "item_no")
    merged = upsert(
        existing, records.withColumn("_incoming", lit(True)), "id", order_by
    )
    return merged.drop("_incoming", "item_no")


def parse_for_loading(landed: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Parse responses into the columns a `Warehouse` needs, and drop the raw bodies."""
    allow_duplicate_keys(landed.sparkSession)
    parsed = responses.parse_responses(landed, endpoint)
    unknown_fields = extract_unknown_fields(col("body"), schemas.QUOTE.names)
    undeclared = when(col("listing").isNotNull(), unknown_fields)
    return parsed.withColumn("undeclared", undeclared).drop("body")


class Warehouse:
    """The tables stored under ``path``. All methods are idempotent and accept out-of-order loads.

    ``start_from`` is a read-only directory of existing tables that seed the warehouse. With
    ``flatten``, loaded polls are also written to the flat history, which keeps superseded records.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start_from: str | None = None,
        flatten: bool = False,
    ):
        def get_table_kwargs(name: str) -> dict:
            seed = open_table(spark, start_from, name) if start_from else None
            return {
                "path": f"{path}/{name}",
                "schema": schemas.TABLES[name],
                "start_from": seed,
            }

        self.spark = spark
        self.path = path
        self.market_data = KeyedTable(
            spark, keys=["id"], **get_table_kwargs("market_data")
        )
        self.children = ChildTables(spark, path)
        self.trending_coins = SnapshotTable(spark, **get_table_kwargs("trending_coins"))
        self.quarantine = Quarantine(spark, f"{path}/quarantine")
        self.applied = ProcessedKeyLog(spark, f"{path}/applied", "load_id bigint")
        self.flat = FlatHistory(spark, f"{path}/{FLAT_FOLDER}") if flatten else None
        self._start_from = start_from

    def history(self, name: str) -> AppendTable:
        """Open an append-only history table."""
        return AppendTable(
            self.spark, table_path(self.path, name), schemas.TABLES[name]
        )

    @cached_property
    def global_stats(self) -> AppendTable:
        """The append-only global stats table. Any seed rows are copied in on first access."""
        table = self.history("global_stats")
        if self._start_from:
            table.append_new(
                read_table(self.spark, self._start_from, "global_stats"), ["load_id"]
            )
        return table

    def stored(self) -> dict[str, Table]:
        """Return the three main tables, keyed by name."""
        return {name: getattr(self, name) for name in schemas.STORED_TABLES}

    def published(self) -> dict[str, Table]:
        """Return the three main tables and the ``market_data`` child tables, keyed by SQL name."""
        return self.stored() | self.children.tables()

    def tables(self) -> dict[str, DataFrame]:
        """Read the three main tables into DataFrames, keyed by name."""
        return {name: table.read() for name, table in self.stored().items()}

    def create_missing(self) -> None:
        """Create any tables not yet written, so that the warehouse directory is self-contained."""
        if not self.market_data.exists():
            self._replace_coins(self.market_data.read())
        if not self.trending_coins.exists():
            self.trending_coins.replace(self.trending_coins.read())
        if not self.global_stats.exists():
            self.global_stats.append(self.global_stats.read())

    def merge_records(self, records: DataFrame) -> None:
        """Upsert typed market records and sync the child tables for the affected coins.

        After a table's initial write, only changes are written.
        """
        if not self.market_data.exists():
            self._replace_coins(merge_records(self.market_data.read(), records))
            return
        coin_ids = KeySet(records, "id").or_all()
        existing = self.market_data.read(only=coin_ids)
        self.market_data.update(existing, merge_records(existing, records))
        self.children.follow(self.market_data, coin_ids)

    def merge_listings(self, parsed: DataFrame) -> None:
        """Upsert records from parsed listings, preserving fields outside the declared schema.

        Scalars become columns and arrays become child tables. ``extra_fields`` holds both as JSON.
        """
        records = responses.extract_market_records(
            parsed, extra_fields=col("undeclared")
        )
        latest_records = get_latest_per_key(records, ["id"], schemas.RECORD_ORDER)
        with staged(
            with_leaves(latest_records, "extra_fields").drop("leaves")
        ) as batch:
            if batch.isEmpty():
                return
            existing = self.market_data.read()
            widened_batch, cast_existing = widen_schema(
                batch, get_field_types(build_field_catalog(batch).collect()), existing
            )
            if set(widened_batch.drop("item_no").dtypes) == set(existing.dtypes):
                self.merge_records(widened_batch)
            else:
                self._replace_coins(merge_records(cast_existing, widened_batch))

    def replace_trending(self, parsed: DataFrame) -> None:
        """Overwrite ``trending_coins`` with the latest list, even if empty, unless it is stale."""
        trending = responses.filter_valid_responses(parsed, schemas.TRENDING_ENDPOINT)
        self.replace_entries(
            responses.extract_trending_entries(trending), _max_load_id(trending)
        )

    def replace_entries(self, entries: DataFrame, load_id: int | None = None) -> None:
        """Overwrite ``trending_coins`` with one load (default: the latest), unless it is stale."""
        if load_id is None:
            load_id = _max_load_id(entries)
        if load_id is None:
            return
        # An empty list has no row to hold its load ID, so the table tracks it as a high-water mark.
        stored_load_id = self.trending_coins.mark
        if stored_load_id is None:
            stored_load_id = _max_load_id(self.trending_coins.read())
        if stored_load_id is None or stored_load_id <= load_id:
            snapshot = entries.filter(col("load_id") == load_id).distinct()
            self.trending_coins.replace(
                snapshot.select(schemas.TRENDING_COINS.names), mark=load_id
            )

    def append_figures(self, parsed: DataFrame) -> None:
        """Append the global market stats for each parsed load that is not already stored."""
        # Rebalance to avoid small files, as these few rows are spread across the input partitions.
        stats = responses.extract_global_stats(parsed).hint("rebalance", "load_id")
        self.global_stats.append_new(stats, ["load_id"])

    def _replace_coins(self, coins: DataFrame) -> None:
        self.market_data.replace(coins)
        self.children.follow(self.market_data, AllKeys())


def _max_load_id(df: DataFrame) -> int | None:
    return df.agg(F.max("load_id")).first()[0]
