"""Helpers for running NumPy and Arrow code on size-bounded chunks of text in Spark tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quotemill.llm.corpus import null_to_empty

CHUNK_BYTES = 2**20


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary so that even invalid UTF-8 can reach Python. Null becomes empty."""
    return null_to_empty(text).cast("binary")


def iter_chunks(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield binary values in chunks of at most ``max_bytes``; a larger value gets its own chunk."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1, start + 1
        )
        yield values[start:stop]
        start = stop


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def apply_in_chunks(
    func: Callable[[pa.Array], Sequence | pa.Array],
    values: Column,
    return_ddl: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of a non-null binary column. It must return one result per value."""
    spark_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), arrow_type) for chunk in iter_chunks(batch, max_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer won't copy it into every filter on its result.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(values)


def sum_over_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: int | tuple[int, ...],
) -> np.ndarray:
    """Map each partition to an array of a fixed ``shape`` and sum the arrays in Spark.

    Only the sum is collected, so driver memory does not depend on the number of partitions.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = func(batches).ravel()
        indices = np.flatnonzero(values)
        yield pa.record_batch(
            {"slot": indices, "value": values[indices].astype(np.float64)}
        )

    sums = (
        df.mapInArrow(process_partition, "slot long, value double")
        .groupBy("slot")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total
