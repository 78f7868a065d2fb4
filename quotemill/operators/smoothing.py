"""Exponential moving averages (EMAs) as window aggregates, without a Python loop."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    row_number,
    struct,
    transform,
    when,
)

# Values within a block are scaled by the inverse decay, so limit the block size to avoid overflow.
_BLOCK_ROWS = 128


def with_exponential_averages(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_col: str,
    spans: Mapping[str, int],
) -> DataFrame:
    """Add one EMA of ``value_col`` per named span, seeded with each key's first value.

    Spans must be greater than 1. With smoothing factor a = 2 / (span + 1), the recurrence
    ``a * value + (1 - a) * previous`` unrolls into a running sum of decayed terms. The sum is
    computed per block, and each row then adds the decayed final sums of the preceding blocks.
    All rows of a key go to one task, so use this only on short series, such as daily data.
    """
    key_window = Window.partitionBy(*keys).orderBy(order_by)
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_by)
    index = col("_index")
    offset = col("_index") - col("_block") * _BLOCK_ROWS
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}

    def sum_within_block(decay: float) -> Column:
        term = when(index == 0, 1.0).otherwise(1 - decay) * col(value_col)
        return F.sum(term * F.pow(decay, -offset)).over(block_window) * F.pow(
            decay, offset
        )

    def add_preceding_blocks(name: str, decay: float) -> Column:
        block_end = when(
            offset == _BLOCK_ROWS - 1,
            struct(index.alias("at"), col(name).alias("level")),
        )
        block_ends = collect_list(block_end).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        decayed_sums = transform(
            block_ends, lambda end: end.level * F.pow(decay, index - end.at)
        )
        return aggregate(decayed_sums, name, lambda acc, x: acc + x)

    return (
        df.withColumn("_index", row_number().over(key_window) - 1)
        .withColumn("_block", floor(index / _BLOCK_ROWS))
        .withColumns({name: sum_within_block(decay) for name, decay in decays.items()})
        .withColumns(
            {name: add_preceding_blocks(name, decay) for name, decay in decays.items()}
        )
        .drop("_index", "_block")
    )
