"""Parsing and arithmetic for UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    expr,
    floor,
    length,
    lit,
    make_date,
    next_day,
    regexp_replace,
    unix_micros,
    weekofyear,
    when,
)

# ISO-8601 in basic or extended format: a calendar, week or ordinal date, with an optional time of
# any precision and an optional "Z" or offset.
_ISO_TIME = (
    r"^\d{4}(-?)(\d\d\1\d\d|W\d\d\1[1-7]|\d{3})"
    r"([T ]\d\d((:?)\d\d(\5\d\d([.,]\d+)?)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
)
_COMPLETE_ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
# Regex replacements that normalize the time of day and fill in defaults for omitted components.
_ISO_COMPLETION_RULES = (
    (r"^[^T ]+.?", ""),
    (r"^$", "00"),
    (r"^(\d\d)(?![:\d])", "$1:00"),
    (r"^(\d\d:?\d\d)(?![:\d])", "$1:00"),
    (r"^(\d\d):?(\d\d):?(\d\d)", "$1:$2:$3"),
    (r",", "."),
    (r"^([:.\d]+)$", "$1Z"),
)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _parse_iso_date(text: Column) -> Column:
    """Parse the date part of a well-formed ISO-8601 string, returning null for an invalid date."""
    compact_date = regexp_replace(text, r"-|[T ].*", "")
    spans = ((1, 4), (6, 2), (8, 1), (5, 3))
    year, week, weekday, day_of_year = (
        compact_date.substr(*span).try_cast("int") for span in spans
    )
    first_monday = next_day(make_date(year - 1, lit(12), lit(28)), "Monday")
    week_date = date_add(first_monday, 7 * (week - 1) + weekday - 1)
    ordinal_date = date_add(make_date(year, lit(1), lit(1)), day_of_year - 1)
    return (
        when(compact_date.contains("W"), when(weekofyear(week_date) == week, week_date))
        .when(
            length(compact_date) == 7, when(F.year(ordinal_date) == year, ordinal_date)
        )
        .otherwise(
            regexp_replace(compact_date, r"(....)(..)(..)", "$1-$2-$3").try_cast("date")
        )
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 string as a UTC timestamp, returning null for empty or malformed input.

    Strings without an offset are treated as UTC. Input is validated by regex first, because Spark's
    cast would also accept special values such as "now".
    """
    time_of_day = text
    for pattern, replacement in _ISO_COMPLETION_RULES:
        time_of_day = regexp_replace(time_of_day, pattern, replacement)
    normalized = concat(_parse_iso_date(text).cast("string"), lit("T"), time_of_day)
    validated = when(text.rlike(_COMPLETE_ISO_TIME), text).when(
        text.rlike(_ISO_TIME), normalized
    )
    microseconds = unix_micros(validated.try_cast("timestamp"))
    return _epoch() + lit(timedelta(microseconds=1)) * microseconds


def poll_date() -> Column:
    """Return the UTC date on which a row was extracted."""
    return col("extracted_at").cast("date").alias("poll_date")


def _interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18, 6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return _interval_to_seconds(end - start).cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end) / 3600


def time_bucket_index(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket that contains ``timestamp``."""
    return floor(
        floor(_interval_to_seconds(timestamp - _epoch())) / bucket_size.total_seconds()
    )


def time_bucket_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of a bucket, given its `time_bucket_index`."""
    return _epoch() + lit(bucket_size) * bucket_index
