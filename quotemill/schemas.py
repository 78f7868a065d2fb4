"""Schemas for the API responses and the tables derived from them."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
COUNT = LongType()
MEASURE = DoubleType()
TIME = TimestampNTZType()

MARKETS_ENDPOINT = "coins/markets"
TRENDING_ENDPOINT = "search/trending"
GLOBAL_ENDPOINT = "global"
ENDPOINTS = (MARKETS_ENDPOINT, TRENDING_ENDPOINT, GLOBAL_ENDPOINT)

CHANGE_1H = "price_change_percentage_1h_in_currency"
CHANGE_24H = "price_change_percentage_24h"
CHANGE_7D = "price_change_percentage_7d_in_currency"
CHANGE_30D = "price_change_percentage_30d_in_currency"

# Unique key of a market record; rows with the same key are duplicates.
RECORD_KEY = ("load_id", "item_no")
# Sort order for selecting a coin's latest record; a null quote timestamp sorts first.
RECORD_ORDER = ("load_id", "last_updated", "item_no")
# Sort order for selecting the latest global stats.
GLOBAL_STATS_ORDER = ("extracted_at", "load_id")


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


# Schema of one coin in a market listing, using the API's field names.
QUOTE = _struct(
    id=TEXT,
    symbol=TEXT,
    name=TEXT,
    image=TEXT,
    current_price=MEASURE,
    market_cap=MEASURE,
    market_cap_rank=COUNT,
    fully_diluted_valuation=MEASURE,
    total_volume=MEASURE,
    high_24h=MEASURE,
    low_24h=MEASURE,
    price_change_24h=MEASURE,
    price_change_percentage_24h=MEASURE,
    market_cap_change_24h=MEASURE,
    market_cap_change_percentage_24h=MEASURE,
    circulating_supply=MEASURE,
    total_supply=MEASURE,
    max_supply=MEASURE,
    ath=MEASURE,
    ath_change_percentage=MEASURE,
    ath_date=TIME,
    atl=MEASURE,
    atl_change_percentage=MEASURE,
    atl_date=TIME,
    last_updated=TIME,
    price_change_percentage_1h_in_currency=MEASURE,
    price_change_percentage_7d_in_currency=MEASURE,
    price_change_percentage_30d_in_currency=MEASURE,
)
QUOTE_TIMES = tuple(field.name for field in QUOTE if field.dataType == TIME)
QUOTE_MEASURES = tuple(field.name for field in QUOTE if field.dataType == MEASURE)

# Schema of one coin in a trending list.
TRENDING_ITEM = _struct(
    id=TEXT,
    coin_id=COUNT,
    name=TEXT,
    symbol=TEXT,
    market_cap_rank=COUNT,
    thumb=TEXT,
    small=TEXT,
    large=TEXT,
    slug=TEXT,
    price_btc=MEASURE,
    score=COUNT,
)

# Count fields and per-currency or per-ticker map fields in the global stats response.
GLOBAL_COUNTS = _struct(
    active_cryptocurrencies=COUNT,
    upcoming_icos=COUNT,
    ongoing_icos=COUNT,
    ended_icos=COUNT,
    markets=COUNT,
)
GLOBAL_MAPS = _struct(
    total_market_cap=MapType(TEXT, MEASURE),
    total_volume=MapType(TEXT, MEASURE),
    market_cap_percentage=MapType(TEXT, MEASURE),
)

MARKETS_BODY = ArrayType(
    _struct(**{f.name: TEXT if f.name in QUOTE_TIMES else f.dataType for f in QUOTE})
)
TRENDING_BODY = _struct(coins=ArrayType(_struct(item=TRENDING_ITEM)))
GLOBAL_BODY = _struct(
    data=_concat_schemas(
        GLOBAL_COUNTS,
        GLOBAL_MAPS,
        _struct(market_cap_change_percentage_24h_usd=MEASURE, updated_at=COUNT),
    )
)

API_RESPONSES = _struct(
    load_id=COUNT,
    endpoint=TEXT,
    extracted_at=TIME,
    http_status=IntegerType(),
    body=TEXT,
)
MARKET_DATA = _concat_schemas(
    QUOTE, _struct(extracted_at=TIME, last_updated_dt=TIME, load_id=COUNT)
)
MARKET_POLLS = _concat_schemas(
    _struct(load_id=COUNT, item_no=COUNT),
    QUOTE,
    _struct(extracted_at=TIME, last_updated_dt=TIME),
)
TRENDING_COINS = _concat_schemas(
    _struct(rank=COUNT), TRENDING_ITEM, _struct(extracted_at=TIME, load_id=COUNT)
)
TRENDING_POLLS = _concat_schemas(
    _struct(load_id=COUNT, rank=COUNT), TRENDING_ITEM, _struct(extracted_at=TIME)
)
GLOBAL_STATS = _concat_schemas(
    _struct(load_id=COUNT),
    GLOBAL_COUNTS,
    _struct(
        total_market_cap_usd=MEASURE,
        total_volume_usd=MEASURE,
        market_cap_change_percentage_24h=MEASURE,
        btc_dominance=MEASURE,
        eth_dominance=MEASURE,
        updated_at=COUNT,
        extracted_at=TIME,
    ),
)

TABLES = {
    "api_responses": API_RESPONSES,
    "market_data": MARKET_DATA,
    "market_polls": MARKET_POLLS,
    "trending_coins": TRENDING_COINS,
    "trending_polls": TRENDING_POLLS,
    "global_stats": GLOBAL_STATS,
}

# The three tables that a load maintains, and the SQL schema that exposes them to users.
STORED_TABLES = ("market_data", "trending_coins", "global_stats")
RAW_SCHEMA = "crypto_raw"
