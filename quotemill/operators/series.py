"""Skew-resistant window scans (lag, lead, running totals, forward fill).

A window partitioned by key sends all rows of a key to one task. `SlicedSeries` range-partitions
each hot key into slices, evaluates the window within each slice, and propagates one summary row
per slice across the boundaries. The result is the same as with a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from quotemill.functions.folds import count_up_to, bind_once
from quotemill.operators.skew import key_hash, get_rows_per_split

SLICE_COLUMN = "_slice"

_SAMPLES_PER_SLICE = 32
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed into phases so that it can be evaluated across slices."""

    # Computes the slice-local result, given the slice's ordered window.
    within: Callable[[WindowSpec], Column]
    # Aggregates a slice into its summary, given each row's sort key.
    summary: Callable[[Column], Column]
    # Merges the summaries of the preceding slices, in scan order, into a carry value.
    fold: Callable[[Column], Column]
    # Computes the final value from the slice-local result and the carry value.
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def running_sum(value: Column) -> WindowScan:
    """Build a scan for the sum of a non-null ``value`` up to and including each row."""
    return WindowScan(
        within=lambda window: F.sum(value).over(_cumulative_window(window)),
        summary=lambda sort_key: F.sum(value),
        fold=F.sum,
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def row_number() -> WindowScan:
    """Build a scan for the 1-based row number within each key."""
    return running_sum(lit(1))


def running_max(value: Column) -> WindowScan:
    """Build a scan for the maximum ``value`` up to and including each row."""
    return WindowScan(
        within=lambda window: F.max(value).over(_cumulative_window(window)),
        summary=lambda sort_key: F.max(value),
        fold=F.max,
        combine=greatest,
    )


def forward_fill(value: Column) -> WindowScan:
    """Build a scan for the last non-null ``value`` up to and including each row."""
    return WindowScan(
        within=lambda window: _last_non_null(value).over(_cumulative_window(window)),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        fold=_last_non_null,
        combine=coalesce,
    )


def _offset_scan(value: Column, backwards: bool) -> WindowScan:
    # Wrap in a struct to distinguish an adjacent row with a null value from one in another slice.
    wrapped = struct(value.alias("content"))
    offset_fn, boundary_agg = (lead, min_by) if backwards else (lag, max_by)
    return WindowScan(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        fold=_last_non_null,
        combine=lambda local, carry: coalesce(local, carry).content,
        backwards=backwards,
    )


def lag_scan(value: Column) -> WindowScan:
    """Build a scan for the previous row's ``value``, or null for a key's first row."""
    return _offset_scan(value, backwards=False)


def lead_scan(value: Column) -> WindowScan:
    """Build a scan for the next row's ``value``, or null for a key's last row."""
    return _offset_scan(value, backwards=True)


class SlicedSeries:
    """A per-key series in ascending ``order_by`` order (nulls first), with hot keys sliced.

    ``rows`` is read only to compute the slice boundaries, so pass the cheapest DataFrame with the
    right distribution, including duplicates. The boundaries become literals in the query plan: they
    affect load balancing but never the result, and are stable across task retries. If ``keys`` is
    empty, the whole input is one series.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order_by)
        sort_keys_df = rows.select(*keys, *order_by)
        boundaries = _compute_slice_boundaries(sort_keys_df, self.keys, self.order)
        self.cuts = len(boundaries)
        self._is_large = key_hash(keys).isin(*{boundary.key for boundary in boundaries})
        distinct_boundaries = {boundary.position for boundary in boundaries}
        # Duplicates always share a slice, so a repeated boundary means a heavily duplicated row.
        self._has_mass_copies = len(distinct_boundaries) < len(boundaries)
        boundaries_json = lit(f"[{','.join(distinct_boundaries)}]")
        boundary_array = from_json(
            boundaries_json, ArrayType(sort_keys_df.schema), _JSON_TIMESTAMP_OPTIONS
        )
        find_slice = partial(
            count_up_to, sort_array(boundary_array), len(distinct_boundaries)
        )
        slice_index = bind_once(struct(*keys, *order_by), find_slice)
        self._slice = when(self._is_large, slice_index).otherwise(0)
        self._groups = [*keys, SLICE_COLUMN] if boundaries else self.keys

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows using the shuffle that `scan` already requires.

        A separate shuffle is used only if a row has too many duplicates for one task.
        """
        if self._has_mass_copies or not self._groups:
            return rows.distinct()
        return self._sliced(rows).repartition(*self._groups).distinct()

    def scan(self, rows: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column per scan. ``rows`` must be unique on the key and ordering columns.

        If any key is sliced, the result retains ``SLICE_COLUMN`` so that subsequent scans avoid
        another shuffle.
        """
        rows = self._sliced(rows)
        window = Window.partitionBy(*self._groups).orderBy(*self.order)
        scanned_df = rows.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
        if not self.cuts:
            return scanned_df.withColumns(
                {
                    name: scan.combine(col(name), lit(None))
                    for name, scan in scans.items()
                }
            )
        # Safe to broadcast: one row per slice of a hot key, so at most two per boundary.
        carry_df = broadcast(self._handovers(rows, scans))
        joined_df = scanned_df.join(
            carry_df, struct(*self.keys, SLICE_COLUMN) == col("_to"), "left"
        )
        result_cols = {
            name: scan.combine(col(name), col("_carried")[name])
            for name, scan in scans.items()
        }
        return joined_df.withColumns(result_cols).drop("_to", "_carried")

    def _sliced(self, rows: DataFrame) -> DataFrame:
        needs_slice_col = self.cuts and SLICE_COLUMN not in rows.columns
        return rows.withColumn(SLICE_COLUMN, self._slice) if needs_slice_col else rows

    def _handovers(self, rows: DataFrame, scans: dict[str, WindowScan]) -> DataFrame:
        sort_key = struct(*self.order)
        summaries_df = (
            rows.filter(self._is_large)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*[scan.summary(sort_key).alias(name) for name, scan in scans.items()])
        )
        preceding_window = Window.partitionBy(*self.keys).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_cols = [
            scan.fold(col(name))
            .over(
                preceding_window.orderBy(
                    desc(SLICE_COLUMN) if scan.backwards else SLICE_COLUMN
                )
            )
            .alias(name)
            for name, scan in scans.items()
        ]
        return summaries_df.select(
            struct(*self.keys, SLICE_COLUMN).alias("_to"),
            struct(*carry_cols).alias("_carried"),
        )


def _compute_slice_boundaries(
    sort_keys_df: DataFrame, keys: list[str], order_by: list[str]
) -> list[Row]:
    """Sample a JSON-encoded boundary about every `get_rows_per_split` rows of each hot key."""
    total_rows = sort_keys_df.count()
    rows_per_split = get_rows_per_split(sort_keys_df.sparkSession, total_rows)
    if total_rows <= rows_per_split:
        return []
    # As in Spark's range partitioning, sampling only determines the boundaries and drops no rows.
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_split)
    sort_key_json = to_json(struct(*keys, *order_by), _JSON_TIMESTAMP_OPTIONS)
    sample_df = sort_keys_df.sample(samples_per_slice / rows_per_split, seed=0).select(
        key_hash(keys).alias("key"),
        sort_key_json.alias("position"),
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy(*order_by))
        .alias("number"),
    )
    return sample_df.filter(col("number") % samples_per_slice == 0).collect()
