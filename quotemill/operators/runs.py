"""Gaps-and-islands grouping of an ordered series into runs of equal values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from quotemill.operators.series import (
    SlicedSeries,
    lead_scan,
    forward_fill,
    lag_scan,
    row_number,
    running_sum,
)


def find_consecutive_runs(
    series: SlicedSeries, df: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    """Return one row per maximal run of consecutive rows in ``series`` with equal ``label_cols``.

    The comparison is null-safe. Each output row contains the keys, the labels, a 1-based
    ``run_no``, the run's ``length``, and three structs of the remaining columns: the run's
    ``first`` and ``last`` rows, and the first row of the ``next`` run (null for the final run).
    """
    label = struct(*label_cols)
    payload = struct(
        *[name for name in df.columns if name not in {*series.keys, *label_cols}]
    )
    lag_lead_df = series.scan(
        df, _before=lag_scan(label), _after=lead_scan(label), _place=row_number()
    )
    is_run_start = ~label.eqNullSafe(col("_before"))
    is_run_end = ~label.eqNullSafe(col("_after"))
    boundaries_df = series.scan(
        lag_lead_df.filter(is_run_start | is_run_end),
        run_no=running_sum(is_run_start.cast("long")),
        first=forward_fill(when(is_run_start, payload)),
        next=lead_scan(payload),
        _opened_at=forward_fill(when(is_run_start, col("_place"))),
    )
    return boundaries_df.filter(is_run_end).select(
        *series.keys,
        *label_cols,
        "run_no",
        (col("_place") - col("_opened_at") + 1).alias("length"),
        "first",
        payload.alias("last"),
        "next",
    )
