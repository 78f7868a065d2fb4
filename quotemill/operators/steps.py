"""Deadband step detection: a step is a value outside a tolerance band around the current anchor.

Each step becomes the new anchor, so the scan is inherently sequential. It can still be
parallelized, because a block's initial anchor only determines its first step, and the rest of the
block depends on that step alone. First, all blocks compute their final state for each candidate
first step in parallel. A short sequential pass over these summaries then resolves each block's
initial anchor, and finally all blocks are replayed in parallel.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    inline,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from quotemill.operators.series import SlicedSeries, row_number
from quotemill.runtime import materialize

BLOCK_ROWS = 8192

# Inclusive lower and upper bounds, as multiples of the anchor, within which a value is not a step.
Band = tuple[float, float]

_BLOCK_SUMMARY_SCHEMA = "opening double, first_steps array<double>, exits array<double>, totals array<bigint>"


def _iter_step_indexes(values: np.ndarray, anchor: float, band: Band) -> Iterator[int]:
    """Yield the indexes of the steps in a block, given its initial ``anchor``."""
    lower, upper = anchor * band[0], anchor * band[1]
    for index, value in enumerate(values.tolist()):
        if value > upper or value < lower:
            lower, upper = value * band[0], value * band[1]
            yield index


def _find_first_outside_band(
    values: np.ndarray, anchor: float, band: Band
) -> int | None:
    is_outside = (values < anchor * band[0]) | (values > anchor * band[1])
    return int(is_outside.argmax()) if is_outside.any() else None


def find_first_step_candidates(values: np.ndarray, band: Band) -> np.ndarray:
    """Return the candidate indexes for a block's first step, covering every initial anchor.

    Only a new running maximum or minimum can be the first value outside a band, and only if all
    preceding values fit within a single band.
    """
    running_max = np.maximum.accumulate(values)
    running_min = np.minimum.accumulate(values)
    midpoints = running_min / 2 + running_max / 2
    exceeds_band = (running_min < midpoints * band[0]) & (
        running_max > midpoints * band[1]
    )
    is_new_extreme = (np.diff(running_max) > 0) | (np.diff(running_min) < 0)
    return np.flatnonzero(np.r_[True, is_new_extreme & ~exceeds_band[:-1]])


def _summarize_block(values: np.ndarray, band: Band) -> dict:
    """Compute the final anchor and step count for each candidate first step."""
    candidates = find_first_step_candidates(values, band)
    final_states: dict[int, tuple[float, int]] = {}
    for index in candidates.tolist():
        step_indexes = []
        while index is not None and index not in final_states:
            step_indexes.append(index)
            offset = _find_first_outside_band(values[index:], values[index], band)
            index = None if offset is None else index + offset
        anchor, step_count = (
            (values[step_indexes[-1]], 0) if index is None else final_states[index]
        )
        for remaining_steps, step_index in enumerate(
            reversed(step_indexes), step_count + 1
        ):
            final_states[step_index] = (anchor, remaining_steps)
    final_anchors, step_counts = zip(
        *(final_states[index] for index in candidates.tolist())
    )
    return {
        "opening": values[0],
        "first_steps": values[candidates],
        "exits": final_anchors,
        "totals": step_counts,
    }


def _propagate_block_states(
    batches: Iterator[pa.RecordBatch], band: Band
) -> Iterator[pa.RecordBatch]:
    """Compute each block's initial anchor and step count from summaries sorted by key and block."""
    anchor, step_count = None, 0
    for batch in batches:
        initial_anchors, initial_counts = [], []
        for block_index, summary in zip(batch["_block"].to_pylist(), batch["summary"]):
            if block_index == 0:
                anchor, step_count = summary["opening"].as_py(), 0
            initial_anchors.append(anchor)
            initial_counts.append(step_count)
            candidate_index = _find_first_outside_band(
                summary["first_steps"].values.to_numpy(), anchor, band
            )
            if candidate_index is not None:
                anchor = summary["exits"][candidate_index].as_py()
                step_count += summary["totals"][candidate_index].as_py()
        state_batch = batch.drop_columns("summary").append_column(
            "entry", pa.array(initial_anchors, "double")
        )
        yield state_batch.append_column("earlier", pa.array(initial_counts, "int64"))


def _with_initial_state(blocks_df: DataFrame, keys: list[str], band: Band) -> DataFrame:
    """Add each block's initial anchor (``entry``) and its key's prior step count (``earlier``)."""

    @arrow_udf(_BLOCK_SUMMARY_SCHEMA)
    def summarize_blocks(values: pa.Array) -> pa.Array:
        return pa.array(
            [_summarize_block(block.values.to_numpy(), band) for block in values]
        )

    block_key = [*keys, "_block"]
    schema = (
        blocks_df.select(*block_key)
        .schema.add("entry", "double")
        .add("earlier", "long")
    )
    initial_states_df = (
        blocks_df.filter("NOT alone")
        .select(*block_key, summarize_blocks("values").alias("summary"))
        .repartition(*keys)
        .sortWithinPartitions(*block_key)
        .mapInArrow(partial(_propagate_block_states, band=band), schema)
    )
    return blocks_df.join(initial_states_df, block_key, "left").withColumns(
        {"entry": coalesce("entry", col("values")[0]), "earlier": zeroifnull("earlier")}
    )


def _replay_blocks(blocks_df: DataFrame, keys: list[str], band: Band) -> DataFrame:
    """Replay blocks from their initial states, returning each step's ``row``, number and anchor."""

    @arrow_udf("array<int>")
    def find_step_indexes(values: pa.Array, initial_anchors: pa.Array) -> pa.Array:
        pairs = zip(values, initial_anchors.to_pylist())
        step_indexes = [
            list(_iter_step_indexes(block.values.to_numpy(), anchor, band))
            for block, anchor in pairs
        ]
        return pa.array(step_indexes, pa.list_(pa.int32()))

    def build_step(row_index: Column, step_offset: Column) -> Column:
        previous_step_value = col("values")[get("found", step_offset - 1)]
        return struct(
            col("rows")[row_index].alias("row"),
            (col("earlier") + step_offset + 1).alias("step_no"),
            coalesce(previous_step_value, "entry").alias("anchor"),
        )

    replayed_df = blocks_df.withColumn("found", find_step_indexes("values", "entry"))
    return replayed_df.select(*keys, inline(transform("found", build_step)))


def detect_anchored_steps(
    series: SlicedSeries,
    df: DataFrame,
    value_col: str,
    band: Band,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the rows whose ``value_col`` falls outside ``band`` times the current anchor.

    Values must be positive. Each key's first value is its initial anchor. Adds ``step_no`` (1-based
    per key) and the ``anchor`` that the row was compared against.
    """
    keys = series.keys
    payload_cols = [name for name in df.columns if name not in keys]
    blocks_df = materialize(
        series.scan(df, _place=row_number())
        .groupBy(*keys, floor((col("_place") - 1) / block_rows).alias("_block"))
        .agg(sort_array(collect_list(struct("_place", *payload_cols))).alias("rows"))
    )
    # If a key's first block is not full, it is the only block and needs no summary.
    is_only_block = (col("_block") == 0) & (size("rows") < block_rows)
    blocks_df = blocks_df.withColumns(
        {"values": col("rows")[value_col], "alone": is_only_block}
    )
    steps_df = _replay_blocks(_with_initial_state(blocks_df, keys, band), keys, band)
    return steps_df.select(
        *keys, *[f"row.{name}" for name in payload_cols], "step_no", "anchor"
    )
