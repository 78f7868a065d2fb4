"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from quotemill.runtime import materialize

# Session setting: the maximum number of rows a key can have before it is split.
ROWS_PER_SPLIT_SETTING = "spark.quotemill.pieceRows"
DEFAULT_ROWS_PER_SPLIT = 10_000
# Session setting: the maximum number of keys in a broadcast `KeySet`.
BROADCAST_KEYS_SETTING = "spark.quotemill.broadcastKeys"
DEFAULT_BROADCAST_KEYS = 100_000
# Maximum number of splits per input, which bounds everything collected or broadcast here.
MAX_SPLITS = 8192

SALT_COLUMN = "_salt"


def get_rows_per_split(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key is split, for an input of ``total_rows`` rows."""
    configured_rows = int(
        spark.conf.get(ROWS_PER_SPLIT_SETTING, str(DEFAULT_ROWS_PER_SPLIT))
    )
    return max(configured_rows, math.ceil(total_rows / MAX_SPLITS))


def choose_num_partitions(spark: SparkSession, estimated_tasks: float) -> int:
    """Return a partition count for ``estimated_tasks``, capped at the shuffle partition setting."""
    return max(
        1,
        min(
            math.ceil(estimated_tasks),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        ),
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of key columns of any type. ``keys`` may be empty."""
    return xxhash64(lit(0), *keys)


@dataclass(frozen=True)
class HotKeys:
    """The keys with too many rows for one task, and the number of salts used to distribute them."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    salts: int = 1

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> "HotKeys":
        """Find keys exceeding `get_rows_per_split` rows; there are fewer than ``MAX_SPLITS``."""
        total_rows = rows.count()
        rows_per_split = get_rows_per_split(rows.sparkSession, total_rows)
        if total_rows <= rows_per_split:
            return cls(keys)
        row_counts = dict(
            rows.groupBy(key_hash(keys))
            .count()
            .filter(col("count") > rows_per_split)
            .collect()
        )
        return cls(
            keys,
            tuple(row_counts),
            math.ceil(max(row_counts.values(), default=1) / rows_per_split),
        )

    @property
    def join_columns(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return [*self.keys, SALT_COLUMN] if self.hashes else list(self.keys)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return key_hash(self.keys).isin(*self.hashes)

    def scatter(self, fact_df: DataFrame) -> DataFrame:
        """Salt the rows of hot keys, using a content hash to keep task retries deterministic."""
        if not self.hashes:
            return fact_df
        return fact_df.withColumn(SALT_COLUMN, pmod(F.hash("*"), self._salts_of_key()))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate the rows of hot keys once per salt value."""
        if not self.hashes:
            return lookup_df
        return lookup_df.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._salts_of_key() - 1))
        )

    def join(
        self, fact_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a skewed ``fact_df`` to a ``lookup_df`` with one row per key, salting the hot keys.

        Right and full outer joins are not supported.
        """
        joined_df = self.scatter(fact_df).join(
            self.replicate(lookup_df), self.join_columns, how
        )
        return joined_df.drop(SALT_COLUMN)

    def _salts_of_key(self) -> Column:
        return when(self.is_hot(), self.salts).otherwise(1)


class AllKeys:
    """A `KeySet` substitute that matches all keys, optionally limited by ``range_predicate``."""

    def __init__(self, range_predicate: str = "true"):
        self._bounds = range_predicate

    def within(self, rows: DataFrame) -> DataFrame:
        """Return the rows that satisfy the range predicate."""
        return rows.filter(self._bounds)

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows for which the range predicate is false or null."""
        return rows.filter(f"({self._bounds}) IS NOT TRUE")


class KeySet:
    """The distinct values of non-null key columns, used to filter large tables.

    A set within the broadcast threshold is broadcast, so tables are filtered without a shuffle.
    A larger set uses a salted join. In both cases, the min/max range of each ``bigint`` column is
    pushed down to the scan so that Parquet files outside the range can be skipped.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self.keys = keys
        self.values = materialize(rows.select(*keys).distinct())
        broadcast_threshold = rows.sparkSession.conf.get(
            BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS)
        )
        bigint_cols = [name for name, dtype in self.values.dtypes if dtype == "bigint"]
        range_exprs = [
            f"'{name} BETWEEN ' || min({name}) || ' AND ' || max({name})"
            for name in bigint_cols
        ]
        self.size, *range_predicates = self.values.selectExpr(
            "count(*)", *range_exprs
        ).first()
        self._range = AllKeys(" AND ".join(["true", *filter(None, range_predicates)]))
        self.is_small = self.size <= int(broadcast_threshold)

    def within(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._filter(self._range.within(rows), "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._filter(rows, "left_anti")

    def or_all(self) -> "KeySet | AllKeys":
        """Return this set if it is small, or a filter on its key range otherwise.

        Recomputing the whole range is cheaper than joining against a large set twice.
        """
        return self if self.is_small else self._range

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        if not self.size:
            return rows.filter(lit(how == "left_anti"))
        if self.is_small:
            return rows.join(broadcast(self.values), list(self.keys), how)
        return HotKeys.of(rows, *self.keys).join(rows, self.values, how)
