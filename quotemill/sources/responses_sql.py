"""DuckDB SQL for validating raw API responses and parsing them into typed rows."""

from pyspark.sql.types import StructType

from quotemill import schemas

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
)
_SQL_TYPES = {
    schemas.TEXT: "VARCHAR",
    schemas.COUNT: "BIGINT",
    schemas.MEASURE: "DOUBLE",
}


def _parse_timestamp_sql(expr: str) -> str:
    utc_timestamp = f"timezone('UTC', try_cast({expr} AS TIMESTAMPTZ))"
    return f"if(regexp_full_match({expr}, '{_ISO_TIMESTAMP_PATTERN}'), {utc_timestamp}, NULL)"


def _extract_fields_sql(json_expr: str, schema: StructType) -> str:
    def extract_field(name: str) -> str:
        expr = f"({json_expr} ->> '{name}')"
        data_type = schema[name].dataType
        return (
            _parse_timestamp_sql(expr)
            if data_type == schemas.TIME
            else f"{expr}::{_SQL_TYPES[data_type]}"
        )

    return ", ".join(f'{extract_field(name)} AS "{name}"' for name in schema.names)


CLASSIFIED_RESPONSES = f"""(
    WITH documents AS (
        SELECT *, if(json_valid(body), body, NULL)::JSON AS document,
               if(endpoint = 'coins/markets', json_extract(document, '$[*]'), []) AS records
        FROM (SELECT DISTINCT * FROM api_responses)
    )
    SELECT *, CASE
        WHEN (http_status < 400) IS NOT TRUE THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM if(endpoint = 'coins/markets', 'ARRAY', 'OBJECT')
            OR list_bool_or([json_type(r) != 'OBJECT' FOR r IN records]) THEN 'bad_body'
        WHEN list_bool_or([(r ->> 'id') IS NULL FOR r IN records]) THEN 'null_id'
        WHEN list_bool_or([t != '' AND {_parse_timestamp_sql("t")} IS NULL
                           FOR t IN [r ->> 'last_updated' FOR r IN records]]) THEN 'bad_timestamp'
        ELSE 'ok' END AS verdict
    FROM documents WHERE endpoint IN ('coins/markets', 'search/trending', 'global'))"""

VALID_RESPONSES = f"(FROM {CLASSIFIED_RESPONSES} WHERE verdict = 'ok')"
ACCEPTED_RESPONSES = (
    f"(FROM {VALID_RESPONSES} QUALIFY count(*) OVER (PARTITION BY load_id) = 3)"
)


def raw_market_records_sql(responses: str) -> str:
    """Build a subquery that unnests the market listings in ``responses`` into JSON records."""
    return f"""(
        SELECT load_id, extracted_at, generate_subscripts(records, 1) AS item_no,
               unnest(records) AS record
        FROM {responses})"""


def market_records_sql(responses: str) -> str:
    """Build a query that extracts typed market records from ``responses``."""
    return f"""
        SELECT load_id, item_no, {_extract_fields_sql("record", schemas.QUOTE)},
               extracted_at, last_updated AS last_updated_dt
        FROM {raw_market_records_sql(responses)}"""


def trending_entries_sql(responses: str) -> str:
    """Build a query that extracts typed trending entries from ``responses``."""
    return f"""
        WITH lists AS (
            SELECT *, json_extract(document, '$.coins[*]') AS coins
            FROM {responses} WHERE endpoint = 'search/trending'
        )
        SELECT load_id, rank, {_extract_fields_sql("entry -> 'item'", schemas.TRENDING_ITEM)}, extracted_at
        FROM (SELECT *, generate_subscripts(coins, 1) AS rank, unnest(coins) AS entry FROM lists)"""


def global_stats_sql(responses: str) -> str:
    """Build a query that extracts global stats from ``responses``."""
    return f"""
        SELECT load_id, {_extract_fields_sql("data", schemas.GLOBAL_COUNTS)},
               (data ->> '$.total_market_cap.usd')::DOUBLE AS total_market_cap_usd,
               (data ->> '$.total_volume.usd')::DOUBLE AS total_volume_usd,
               (data ->> 'market_cap_change_percentage_24h_usd')::DOUBLE
                   AS market_cap_change_percentage_24h,
               (data ->> '$.market_cap_percentage.btc')::DOUBLE AS btc_dominance,
               (data ->> '$.market_cap_percentage.eth')::DOUBLE AS eth_dominance,
               (data ->> 'updated_at')::BIGINT AS updated_at, extracted_at
        FROM (SELECT *, document -> 'data' AS data FROM {responses} WHERE endpoint = 'global')"""


MARKET_RECORDS = market_records_sql(VALID_RESPONSES)
TRENDING_ENTRIES = trending_entries_sql(VALID_RESPONSES)
GLOBAL_STATS = global_stats_sql(VALID_RESPONSES)

CURRENCY_AMOUNTS = f"""
    WITH maps AS (
        SELECT *, unnest(['total_market_cap', 'total_volume', 'market_cap_percentage']) AS map_name
        FROM {VALID_RESPONSES} WHERE endpoint = 'global'
    ), amounts AS (
        SELECT load_id, extracted_at, map_name,
               unnest(map_entries((document -> 'data' -> map_name)::MAP(VARCHAR, DOUBLE))) AS amount
        FROM maps
    )
    SELECT load_id, amount.key AS unit,
           max(amount.value) FILTER (map_name = 'total_market_cap') AS total_market_cap,
           max(amount.value) FILTER (map_name = 'total_volume') AS total_volume,
           max(amount.value) FILTER (map_name = 'market_cap_percentage') AS market_cap_percentage,
           extracted_at
    FROM amounts GROUP BY ALL"""

RESPONSE_OUTCOMES = """
    SELECT DISTINCT load_id, endpoint, extracted_at,
           CASE WHEN http_status < 400 THEN 'answered' WHEN http_status >= 400 THEN 'http_error'
                ELSE 'timeout' END AS outcome,
           if(http_status < 400, body, NULL) AS body
    FROM api_responses"""
