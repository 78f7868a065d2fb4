"""Shared DuckDB SQL fragments for the reference queries that compute expected results.

They reimplement each rule as simply as possible, with plain windows and self-joins, and share no
code with the Spark jobs they validate.
"""

OLDEST_FIRST = "load_id, last_updated NULLS FIRST, item_no"
NEWEST_FIRST = "load_id DESC, last_updated DESC NULLS LAST, item_no DESC"

C1H = "price_change_percentage_1h_in_currency"
C24H = "price_change_percentage_24h"
C7D = "price_change_percentage_7d_in_currency"
C30D = "price_change_percentage_30d_in_currency"

TIER = """coalesce(
    'Top ' || list_filter([10, 50, 100], lambda worst: market_cap_rank <= worst)[1], 'Other')"""
MOVEMENT = f"""
    ['Strong Loss', 'Moderate Loss', 'Slight Loss', 'Slight Gain', 'Moderate Gain', 'Strong Gain']
    [1 + len(list_filter([-10, -5, 0, 5, 10], lambda bound: {C24H} > bound))]"""
SIGNAL = f"""CASE sign({C1H}) + sign({C24H}) + sign({C7D})
    WHEN 3 THEN 'Bullish' WHEN -3 THEN 'Bearish' ELSE 'Mixed' END"""
BREADTH = f"count(*) FILTER ({C24H} > 0) AS coins_up, count(*) FILTER ({C24H} < 0) AS coins_down"

RECORDS = "(SELECT DISTINCT *, extracted_at::DATE AS poll_date FROM market_polls)"


def latest_record_sql(partition_by: str, where: str = "true") -> str:
    """Build a subquery for the latest record per partition among rows matching ``where``."""
    return f"""(
        SELECT * FROM {RECORDS} WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {NEWEST_FIRST}) = 1)"""


def round_sql(value: str) -> str:
    """Build SQL that rounds ``value`` to 15 significant digits and then to two decimal places."""
    digits = f"printf('%.14e', ({value})::DOUBLE)"
    return f"coalesce(round(try_cast({digits} AS DECIMAL(38, 18)), 2)::VARCHAR, {digits})::DOUBLE"


CLOSES = f"""(
    SELECT id, poll_date, current_price AS close_price, market_cap
    FROM {latest_record_sql("id, poll_date", "current_price > 0")})"""

RETURNS = f"""(
    SELECT today.id, today.poll_date, today.close_price / eve.close_price AS ratio,
           ln(ratio) AS log_return, eve.market_cap AS earlier_cap
    FROM {CLOSES} today JOIN {CLOSES} eve
        ON eve.id = today.id AND eve.poll_date = today.poll_date - 1
    WHERE ratio BETWEEN 0.2 AND 5)"""
