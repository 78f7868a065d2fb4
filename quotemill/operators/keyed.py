"""Deduplication, top-N selection and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, struct

from quotemill.operators.skew import KeySet


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_by`` with nulls first.

    Partial aggregation means each task shuffles at most one row per key. Select only the columns
    you need beforehand, since every column of that row is shuffled.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_last")
    )
    return latest_df.select(*keys, "_last.*").select(*map(quoted, df.columns))


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so large groups are truncated early.
    If ``n`` is 1000 or more, raise ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked_df = df.withColumn(rank_col, row_number().over(window))
    return ranked_df.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Merge ``updates_df`` into ``target_df``, keeping the latest row per key by ``order_by``.

    If few keys are updated, the unaffected target rows pass through without a shuffle. Otherwise
    both sides are shuffled once. Columns missing from either side are filled with nulls.
    """
    affected_keys = KeySet(updates_df, key).or_all()
    candidates_df = affected_keys.within(target_df).unionByName(
        updates_df, allowMissingColumns=True
    )
    latest_df = get_latest_per_key(candidates_df, [key], order_by)
    return latest_df.unionByName(
        affected_keys.outside(target_df), allowMissingColumns=True
    )


def quoted(name: str) -> str:
    """Quote an identifier so that any dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
