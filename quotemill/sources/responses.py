"""Validate raw API responses and parse their JSON bodies into typed rows.

`parse_responses` parses each body once. The extract functions flatten its output and return no rows
for a response whose ``verdict`` is not "ok".
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    explode,
    inline,
    lit,
    map_keys,
    posexplode,
    struct,
    when,
)

from quotemill import schemas
from quotemill.functions.documents import parse_document
from quotemill.functions.times import parse_iso_time
from quotemill.schemas import GLOBAL_ENDPOINT, MARKETS_ENDPOINT, TRENDING_ENDPOINT

OK = "ok"
ERROR_TYPES = ("http_error", "bad_body", "null_id", "bad_timestamp")
RESPONSE_KEY = ("load_id", "endpoint")
MIN_HTTP_ERROR_STATUS = 400

# Maps each endpoint to the column name and schema of its parsed body.
_ENDPOINT_PAYLOADS = {
    MARKETS_ENDPOINT: ("listing", schemas.MARKETS_BODY),
    TRENDING_ENDPOINT: ("trending", schemas.TRENDING_BODY),
    GLOBAL_ENDPOINT: ("figures", schemas.GLOBAL_BODY),
}


def answered() -> Column:
    """Return a predicate that is true when a request completed without a timeout or HTTP error."""
    return coalesce(col("http_status") < MIN_HTTP_ERROR_STATUS, lit(False))


def deduplicate_responses(landed: DataFrame) -> DataFrame:
    """Deduplicate redelivered responses by load ID and endpoint."""
    return landed.select(schemas.API_RESPONSES.names).dropDuplicates(list(RESPONSE_KEY))


def parse_responses(landed: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Deduplicate, parse and validate responses, optionally for a single ``endpoint``.

    The added ``verdict`` column holds the first status that applies: "http_error", "bad_body"
    (invalid JSON or the wrong JSON type), "null_id", "bad_timestamp" or "ok". One invalid record
    invalidates the whole response, but a malformed body never fails the job.
    """
    if endpoint:
        landed = landed.filter(col("endpoint") == endpoint)
    return validate_responses(deduplicate_responses(landed))


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Parse and validate already deduplicated responses with no shuffle; see `parse_responses`."""
    payload_cols = []
    for endpoint, (col_name, schema) in _ENDPOINT_PAYLOADS.items():
        should_parse = answered() & (col("endpoint") == endpoint)
        payload_cols.append(
            when(should_parse, parse_document(col("body"), schema)).alias(col_name)
        )
    # Use a generator so the optimizer does not repeat the JSON parsing in every downstream filter.
    parsed_df = responses_df.select("*", inline(F.array(struct(*payload_cols))))
    return parsed_df.withColumn("verdict", _validation_status())


def _validation_status() -> Column:
    def has_invalid_timestamp(record: Column) -> Column:
        return (record.last_updated != "") & parse_iso_time(
            record.last_updated
        ).isNull()

    parse_failed = (
        col("listing").isNull() & col("trending").isNull() & col("figures").isNull()
    )
    return (
        when(~answered(), "http_error")
        .when(
            parse_failed | exists("listing", lambda record: record.isNull()), "bad_body"
        )
        .when(exists("listing", lambda record: record.id.isNull()), "null_id")
        .when(exists("listing", has_invalid_timestamp), "bad_timestamp")
        .otherwise(OK)
    )


def filter_valid_responses(parsed_df: DataFrame, endpoint: str) -> DataFrame:
    """Return the responses from ``endpoint`` that passed validation."""
    return parsed_df.filter((col("endpoint") == endpoint) & (col("verdict") == OK))


def _explode_with_position(
    responses_df: DataFrame, array_col: Column | str, place: str
) -> DataFrame:
    exploded_df = responses_df.select(
        "load_id", "extracted_at", posexplode(array_col).alias("index", "element")
    )
    return exploded_df.withColumn(place, col("index").cast("long") + 1)


def _cast_quote_fields(quote: Column) -> list[Column]:
    fields = {name: quote[name] for name in schemas.QUOTE.names}
    fields |= {name: parse_iso_time(quote[name]) for name in schemas.QUOTE_TIMES}
    return [field.alias(name) for name, field in fields.items()]


def extract_market_records(parsed_df: DataFrame, **extra_arrays: Column) -> DataFrame:
    """Return one typed row per coin in each market listing.

    Each array in ``extra_arrays`` must have one element per record and becomes an extra column.
    """
    array_cols = [
        array.alias(name)
        for name, array in ({"quote": col("listing")} | extra_arrays).items()
    ]
    records_df = _explode_with_position(
        filter_valid_responses(parsed_df, MARKETS_ENDPOINT),
        arrays_zip(*array_cols),
        "item_no",
    )
    typed_df = records_df.select(
        "load_id",
        "item_no",
        *_cast_quote_fields(col("element.quote")),
        "extracted_at",
        "element.*",
    )
    return typed_df.drop("quote").withColumn("last_updated_dt", col("last_updated"))


def extract_trending_entries(parsed_df: DataFrame) -> DataFrame:
    """Return one ranked row per trending list entry; an entry with a null item keeps its rank."""
    entries_df = _explode_with_position(
        filter_valid_responses(parsed_df, TRENDING_ENDPOINT), "trending.coins", "rank"
    )
    return entries_df.select("load_id", "rank", "element.item.*", "extracted_at")


def extract_global_stats(parsed_df: DataFrame) -> DataFrame:
    """Return exactly one row of global stats per valid response, even if its payload is empty."""
    data = col("figures.data")
    return filter_valid_responses(parsed_df, GLOBAL_ENDPOINT).select(
        "load_id",
        *[data[name].alias(name) for name in schemas.GLOBAL_COUNTS.names],
        data.total_market_cap["usd"].alias("total_market_cap_usd"),
        data.total_volume["usd"].alias("total_volume_usd"),
        data.market_cap_change_percentage_24h_usd.alias(
            "market_cap_change_percentage_24h"
        ),
        data.market_cap_percentage["btc"].alias("btc_dominance"),
        data.market_cap_percentage["eth"].alias("eth_dominance"),
        data.updated_at.alias("updated_at"),
        "extracted_at",
    )


def extract_currency_amounts(parsed_df: DataFrame) -> DataFrame:
    """Return one row per global response and ``unit`` (any currency or ticker key in its maps)."""
    map_cols = {name: col("figures.data")[name] for name in schemas.GLOBAL_MAPS.names}
    units = concat(
        *[coalesce(map_keys(amounts), F.array()) for amounts in map_cols.values()]
    )
    return (
        filter_valid_responses(parsed_df, GLOBAL_ENDPOINT)
        .withColumn("unit", explode(array_distinct(units)))
        .select(
            "load_id",
            "unit",
            *[amounts[col("unit")].alias(name) for name, amounts in map_cols.items()],
            "extracted_at",
        )
    )
