"""Percentage and decimal rounding expressions for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when


def round_sql(value: str) -> str:
    """Round a double to 15 significant digits, then to two decimals, with ties away from zero.

    The first step removes floating-point error, so 28.499999999999996 hundredths counts as a tie.
    Only very large values and near-ties need the slow conversion through a decimal string.
    """
    hundredths = f"({value}) * 100"
    formatted = f"format_string('%.14e', {value})"
    return f"""CASE
        WHEN abs({hundredths}) < 1e10 AND abs({hundredths} - rint({hundredths})) < 0.499D
            THEN rint({hundredths}) / 100 + 0D
        WHEN abs({value}) < 1e15 THEN double(cast({formatted} AS decimal(18, 2)))
        WHEN ({value}) IS NOT NULL THEN double({formatted})
    END"""


def percent_sql(part: str, total: str) -> str:
    """Compute ``part`` as a rounded percentage of ``total``, or null if ``total`` is zero."""
    return round_sql(f"try_divide({part}, {total}) * 100")


def percent_change(current: Column, previous: Column) -> Column:
    """Return the unrounded percent change from ``previous`` to ``current``."""
    return 100 * (try_divide(current, previous) - 1)


def clip(value: Column, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
