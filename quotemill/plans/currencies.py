"""Currency conversion of quotes, using exchange rates implied by the global market cap totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    least,
    lit,
    map_keys,
    sequence,
    try_divide,
)

from quotemill.operators.series import SlicedSeries, lead_scan, row_number
from quotemill.operators.skew import get_rows_per_split
from quotemill.runtime import materialize
from quotemill.schemas import GLOBAL_ENDPOINT, MARKETS_ENDPOINT
from quotemill.sources.responses import (
    extract_market_records,
    parse_responses,
    filter_valid_responses,
)
from quotemill.sources.tables import read_table

BASE_CURRENCY = "usd"
AMOUNT_COLUMNS = ("current_price", "market_cap", "total_volume")


def exchange_rates(responses: DataFrame) -> DataFrame:
    """Compute ``rate`` per load and ``currency`` as its total market cap divided by the USD total.

    A currency has a rate only in the loads where both totals are positive.
    """
    caps = col("figures.data.total_market_cap")
    totals = (
        filter_valid_responses(responses, GLOBAL_ENDPOINT)
        .withColumn("currency", explode(array_distinct(map_keys(caps))))
        .withColumns({"total": caps[col("currency")], "base": caps[BASE_CURRENCY]})
    )
    rate = try_divide("total", "base").alias("rate")
    return totals.filter("total > 0 AND base > 0").select("load_id", "currency", rate)


def forward_fill_rates(rates: DataFrame, loads: DataFrame) -> DataFrame:
    """Forward-fill each currency's ``rate`` and ``rate_load_id`` across the loads in either input.

    Loads are numbered, and each rate is exploded over the numbers before the next rate. This emits
    no rows before a currency's first rate and does not require a list of currencies in advance.
    """
    load_ids = materialize(
        loads.select("load_id").union(rates.select("load_id")).distinct()
    )
    numbered_loads = SlicedSeries(load_ids, [], ["load_id"]).scan(
        load_ids, place=row_number()
    )
    load_positions = materialize(numbered_loads.select("load_id", "place"))
    load_count = load_positions.count()
    intervals = SlicedSeries(rates, ["currency"], ["load_id"]).scan(
        rates.join(load_positions, "load_id"), next_place=lead_scan(col("place"))
    )
    # A discontinued currency's last rate never expires, so split the intervals to avoid skew.
    split_size = get_rows_per_split(rates.sparkSession, load_count)
    end = coalesce(col("next_place") - 1, lit(load_count))
    splits = intervals.withColumn(
        "start", explode(sequence("place", end, lit(split_size)))
    )
    filled_rates = splits.repartition("currency", "start").select(
        explode(sequence("start", least(col("start") + split_size - 1, end))).alias(
            "place"
        ),
        "currency",
        col("load_id").alias("rate_load_id"),
        "rate",
    )
    return filled_rates.join(load_positions, "place").drop("place")


def market_in_currencies(records: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert priced records to each currency at the latest rate as of their load, however old."""
    priced_records = records.filter(isnotnull("current_price"))
    quotes = materialize(
        priced_records.select("load_id", "item_no", "id", *AMOUNT_COLUMNS)
    )
    converted_amounts = [
        (col(name) * col("rate")).alias(name) for name in AMOUNT_COLUMNS
    ]
    return quotes.join(
        forward_fill_rates(materialize(rates), quotes), "load_id"
    ).select(
        "load_id",
        "item_no",
        "currency",
        "id",
        "rate_load_id",
        "rate",
        *converted_amounts
    )


def run_market_in_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `market_in_currencies` on the raw markets and global API responses in ``data_dir``."""
    raw_responses = read_table(spark, data_dir, "api_responses")
    return market_in_currencies(
        extract_market_records(parse_responses(raw_responses, MARKETS_ENDPOINT)),
        exchange_rates(parse_responses(raw_responses, GLOBAL_ENDPOINT)),
    )
