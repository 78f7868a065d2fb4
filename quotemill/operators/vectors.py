"""Sparse vector comparison: Spark partitions the work into tiles and NumPy computes each tile.

Input rows have an ``id`` and a ``vector``: an array of (``index``, ``value``) structs with distinct
integer indexes from a small range, such as days.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    posexplode,
    sequence,
    size,
)

from quotemill.operators.skew import HotKeys, choose_num_partitions
from quotemill.runtime import materialize

BLOCK_VECTORS = 256

_FEWEST_BITS, _MOST_BITS = 4, 30

# Takes both sides of a tile and a candidate pair mask; returns the output mask and result columns.
TileComparator = Callable[
    [pa.Table, pa.Table, np.ndarray], tuple[np.ndarray, dict[str, np.ndarray]]
]


def _to_dense_matrix(
    vectors: pa.Array | pa.ChunkedArray, fill_value: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct indexes and a matrix with one row per vector and one column per index."""
    entries = pc.list_flatten(vectors)
    indexes, col_indexes = np.unique(
        pc.struct_field(entries, "index").to_numpy(), return_inverse=True
    )
    row_indexes = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors).to_numpy()
    )
    matrix = np.full((len(vectors), len(indexes)), fill_value)
    matrix[row_indexes, col_indexes] = pc.struct_field(entries, "value").to_numpy()
    return indexes, matrix


def _to_aligned_matrices(
    left: pa.Table, right: pa.Table, fill_value: float
) -> list[np.ndarray]:
    _, matrix = _to_dense_matrix(pa.concat_tables([left, right])["vector"], fill_value)
    return np.split(matrix, [len(left)])


def _compare_in_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    num_blocks: Column,
    estimated_tiles: float,
    comparator: TileComparator,
    result_schema: str,
) -> DataFrame:
    """Hash each group into ``num_blocks`` blocks and compare them pairwise to bound task memory.

    ``estimated_tiles`` is the expected workload in full tiles. Tiles are cheap to shuffle but
    expensive to compute, so their size in bytes is a poor basis for the partition count.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        low, high = tile["low"][0], tile["high"][0]
        left, right = (
            tile.filter(pc.equal(tile["block"], block)) for block in (low, high)
        )
        cells = np.ones((len(left), len(right)), bool)
        mask, results = comparator(
            left, right, np.triu(cells, 1) if low == high else cells
        )
        left_indexes, right_indexes = np.nonzero(mask)
        ids = {
            "id_a": left["id"].take(left_indexes),
            "id_b": right["id"].take(right_indexes),
        }
        return pa.table(ids | {name: matrix[mask] for name, matrix in results.items()})

    tiled_df = (
        df.withColumn("block", pmod(F.hash("id"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    num_partitions = choose_num_partitions(df.sparkSession, estimated_tiles)
    tiles = tiled_df.repartition(num_partitions, *group_cols, "low", "high").groupBy(
        *group_cols, "low", "high"
    )
    pairs_df = tiles.applyInArrow(
        compare_tile, f"id_a string, id_b string, {result_schema}"
    )
    return pairs_df.withColumns(
        {"id_a": least("id_a", "id_b"), "id_b": greatest("id_a", "id_b")}
    )


def correlation_matrix(
    df: DataFrame, min_overlap: int, block: int = BLOCK_VECTORS
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each pair of vectors over their shared indexes.

    Pairs whose ``overlap`` (the number of shared indexes) is below ``min_overlap`` are excluded.
    The correlation is null if either vector is constant over the shared indexes.
    """

    def correlate(left: pa.Table, right: pa.Table, cells: np.ndarray):
        xs, ys = _to_aligned_matrices(left, right, np.nan)
        overlap = (np.isfinite(xs).astype(float) @ np.isfinite(ys).T).astype(np.int64)
        mask = cells & (overlap >= min_overlap)
        correlation = np.full(mask.shape, np.nan)
        for row, x in enumerate(xs):
            correlation[row, mask[row]] = _pearson(x, ys[mask[row]])
        return mask, {"overlap": overlap, "correlation": correlation}

    eligible_df = materialize(df.filter(size("vector") >= min_overlap))
    num_blocks = max(1, math.ceil(eligible_df.count() / block))
    result_schema = "overlap bigint, correlation double"
    pairs_df = _compare_in_tiles(
        eligible_df, [], lit(num_blocks), num_blocks**2 / 2, correlate, result_schema
    )
    return pairs_df.withColumn("correlation", nanvl("correlation", lit(None)))


def _pearson(x: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Correlate ``x`` with each row of ``ys``, mean-centering each pair over its shared indexes."""
    is_shared = np.isfinite(x) & np.isfinite(ys)

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        # Subtract the maximum first so that a constant vector becomes exactly zero.
        row_max = values.max(axis=1, where=is_shared, initial=-np.inf, keepdims=True)
        shifted = np.where(is_shared, values - row_max, 0)
        return is_shared * (
            shifted
            - shifted.sum(axis=1, keepdims=True) / is_shared.sum(axis=1)[:, None]
        )

    dx = subtract_mean(np.broadcast_to(x, ys.shape))
    dy = subtract_mean(ys)
    with np.errstate(invalid="ignore"):
        norm_product = np.linalg.norm(dx, axis=1) * np.linalg.norm(dy, axis=1)
        return np.clip((dx * dy).sum(axis=1) / norm_product, -1, 1)


def _hyperplane_buckets(num_bands: int, num_bits: int) -> Column:
    """Compute a vector's LSH bucket in each band from ``num_bits`` random hyperplanes per band."""

    @arrow_udf("array<int>")
    def compute_buckets(batch: pa.Array) -> pa.Array:
        indexes, matrix = _to_dense_matrix(batch, 0.0)
        # Seed by index so that every task gets the same hyperplanes without knowing all indexes.
        seeds = indexes.astype(np.uint32)
        hyperplanes = np.array(
            [
                np.random.default_rng(s).standard_normal(num_bands * num_bits)
                for s in seeds
            ]
        )
        sign_bits = (matrix @ hyperplanes > 0).reshape(-1, num_bits)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(
            offsets, sign_bits @ (1 << np.arange(num_bits, dtype=np.int32))
        )

    return compute_buckets("vector")


def _find_similar_pairs_in_tile(
    left: pa.Table, right: pa.Table, cells: np.ndarray, threshold: float
):
    """Find a tile's similar pairs, emitting each only in the first band where its buckets match."""
    xs, ys = (
        m / np.linalg.norm(m, axis=1)[:, None]
        for m in _to_aligned_matrices(left, right, 0.0)
    )
    similarity = np.minimum(xs @ ys.T, 1.0)
    mask = cells & (similarity >= threshold)
    if mask.any():
        left_buckets, right_buckets = (
            pc.list_flatten(side["buckets"])
            .to_numpy()
            .reshape(len(side), -1)[row_indexes]
            for side, row_indexes in zip((left, right), np.nonzero(mask))
        )
        mask[np.nonzero(mask)] = (left_buckets == right_buckets).argmax(axis=1) == left[
            "band"
        ][0].as_py()
    return mask, {"similarity": similarity}


def find_similar_pairs(
    df: DataFrame,
    threshold: float,
    false_negative_rate: float = 0.002,
    block: int = BLOCK_VECTORS,
) -> DataFrame:
    """Find pairs of non-zero vectors whose cosine ``similarity`` is at least ``threshold``.

    Uses random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002), with enough hyperplanes
    for about one block per bucket, then compares vectors exactly within each bucket. The number of
    bands is chosen so that a pair exactly at the threshold is missed with probability at most
    ``false_negative_rate``. Oversized buckets are tiled and still searched exhaustively.
    """
    vectors_df = materialize(df)
    num_full_blocks = vectors_df.count() // block
    num_bits = min(max(_FEWEST_BITS, num_full_blocks.bit_length()), _MOST_BITS)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    num_bands = (
        math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )
    bucket_key = ["band", "bucket"]
    hashed_df = materialize(
        vectors_df.withColumn("buckets", _hyperplane_buckets(num_bands, num_bits))
    )
    bucketed_df = hashed_df.select("*", posexplode("buckets").alias(*bucket_key))
    oversized_df = bucketed_df.groupBy(*bucket_key).count().filter(col("count") > block)
    with_counts_df = HotKeys.of(bucketed_df, *bucket_key).join(
        bucketed_df, oversized_df, how="left"
    )
    num_blocks = coalesce(ceil(col("count") / block), lit(1))
    estimated_tiles = num_bands * num_full_blocks
    comparator = partial(_find_similar_pairs_in_tile, threshold=threshold)
    return _compare_in_tiles(
        with_counts_df,
        bucket_key,
        num_blocks,
        estimated_tiles,
        comparator,
        "similarity double",
    )


def gram_matrix(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct indexes and the Gram matrix (the sum of the vectors' outer products).

    The size of the result depends only on the number of indexes, not on the number of rows.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexes, matrix = _to_dense_matrix(batch["vector"], 0.0)
            row_indexes = np.repeat(indexes, len(indexes))
            col_indexes = np.tile(indexes, len(indexes))
            yield pa.record_batch(
                {
                    "i": row_indexes,
                    "j": col_indexes,
                    "product": (matrix.T @ matrix).ravel(),
                }
            )

    partial_sums_df = df.select("vector").mapInArrow(
        compute_partial_sums, "i int, j int, product double"
    )
    i, j, product = (
        c.to_numpy() for c in partial_sums_df.groupBy("i", "j").sum("product").toArrow()
    )
    indexes = np.unique(i)
    gram = np.zeros((len(indexes), len(indexes)))
    gram[indexes.searchsorted(i), indexes.searchsorted(j)] = product
    return indexes, gram
