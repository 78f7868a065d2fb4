"""As-of join: match each left row with the latest right row at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from quotemill.operators.series import SlicedSeries, forward_fill


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tie_breakers: Sequence[str],
    match_column: str,
) -> DataFrame:
    """Join each distinct left row to its key's latest right row at or before its timestamp.

    Both sides must have the join ``keys`` and a non-null ``time_column``. Right rows must have
    non-null keys, and those with equal timestamps are ordered by ``tie_breakers``. ``match_column``
    is a struct of the right row's non-key columns, or null if there is no match. The sides are
    unioned into one ordered series, so the cost is linear however many rows share a key.
    """
    join_columns = [*keys, time_column]
    left_columns = [name for name in left.columns if name not in join_columns]
    right_columns = [*tie_breakers, *right.drop(*keys, *tie_breakers).columns]
    timeline = left.select(
        *join_columns, struct(*left_columns).alias("_probe")
    ).unionByName(
        right.select(*join_columns, struct(*right_columns).alias("_fact")),
        allowMissingColumns=True,
    )
    # Right rows have a null _probe, so they sort before left rows with the same timestamp.
    series = SlicedSeries(timeline, keys, [time_column, "_probe", "_fact"])
    matched = series.scan(
        series.distinct(timeline), **{match_column: forward_fill(col("_fact"))}
    )
    return matched.filter(col("_probe").isNotNull()).select(
        *join_columns, "_probe.*", match_column
    )
