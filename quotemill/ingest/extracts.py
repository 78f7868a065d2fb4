"""Typed history per endpoint, with rows from every poll; the warehouse keeps only the latest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.ingest.validation import Quarantine
from quotemill.ingest.warehouse import Warehouse
from quotemill.runtime import materialize, new_scratch_dir
from quotemill.schemas import GLOBAL_ENDPOINT, MARKETS_ENDPOINT, TRENDING_ENDPOINT
from quotemill.sinks.tables import ProcessedKeyLog
from quotemill.sources import responses
from quotemill.sources.tables import read_table


def parse_and_quarantine(
    landed: DataFrame, endpoint: str, quarantine: Quarantine
) -> DataFrame:
    """Parse and materialize one endpoint's responses, and quarantine the invalid ones."""
    parsed = materialize(responses.parse_responses(landed, endpoint).drop("body"))
    quarantine.set_aside(landed, parsed.filter(col("verdict") != responses.OK))
    return parsed


def extract_history(landed: DataFrame, warehouse: Warehouse) -> None:
    """Parse unprocessed responses and append them to the two history tables used for analysis."""
    key_schema = "load_id bigint, endpoint string"
    processed_log = ProcessedKeyLog(
        warehouse.spark, f"{warehouse.path}/extracted", key_schema
    )
    landed = processed_log.pending(landed)
    listings = parse_and_quarantine(landed, MARKETS_ENDPOINT, warehouse.quarantine)
    records = responses.extract_market_records(listings)
    warehouse.history("market_polls").append_new(records, ["load_id", "item_no"])
    trending_lists = parse_and_quarantine(
        landed, TRENDING_ENDPOINT, warehouse.quarantine
    )
    entries = responses.extract_trending_entries(trending_lists)
    warehouse.history("trending_polls").append_new(entries, ["load_id", "rank"])
    processed_log.note(landed)


def _read_and_parse(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    quarantine = Quarantine(spark, new_scratch_dir(spark, "quarantine"))
    return parse_and_quarantine(
        read_table(spark, data_dir, "api_responses"), endpoint, quarantine
    )


def run_market_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all market records from the responses in ``data_dir``."""
    return responses.extract_market_records(
        _read_and_parse(spark, data_dir, MARKETS_ENDPOINT)
    )


def run_trending_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all trending entries from the responses in ``data_dir``."""
    return responses.extract_trending_entries(
        _read_and_parse(spark, data_dir, TRENDING_ENDPOINT)
    )


def run_global_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the global market stats for each poll in ``data_dir``."""
    return responses.extract_global_stats(
        _read_and_parse(spark, data_dir, GLOBAL_ENDPOINT)
    )


def run_currency_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the global market totals in ``data_dir`` for every reported currency."""
    landed = read_table(spark, data_dir, "api_responses")
    return responses.extract_currency_amounts(
        responses.parse_responses(landed, GLOBAL_ENDPOINT)
    )
