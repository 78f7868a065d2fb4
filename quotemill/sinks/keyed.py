"""Merge-on-read tables that keep one current row per key and write only changed rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from quotemill.operators.keyed import quoted
from quotemill.operators.skew import AllKeys, KeySet
from quotemill.runtime import materialize
from quotemill.sinks.tables import SnapshotTable, Table, list_partitions

# Maximum number of change sets a reader has to merge; eight hours of five-minute polls.
MAX_CHANGE_SETS = 96


class KeyedTable:
    """A merge-on-read table made of a base snapshot and a log of changes since the last compaction.

    Compaction runs once the pending changes reach half the number of rows it would rewrite, or
    the log holds `MAX_CHANGE_SETS` change sets. If ``partition`` is set, compaction rewrites only
    the changed partitions. It must name an integer column whose value never changes for a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        partition: str | None = None,
        start_from: Table | None = None,
    ):
        self._folded = SnapshotTable(spark, path, schema, start_from)
        # The change log's mark counts uncompacted changes and doubles as the next revision number.
        self._changes = SnapshotTable(spark, f"{path}-changes", schema)
        self._keys = list(dict.fromkeys([*keys, partition] if partition else keys))
        self._partition = partition
        self.schema = self._folded.schema

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return self._folded.exists()

    def partitions(self) -> list[int]:
        """List the partitions that may contain rows."""
        changed_partitions = self._changed_partitions() if self._changes.mark else []
        return sorted({*changed_partitions, *self._folded.partitions()})

    def superseded(self) -> list[str]:
        """List the directories the table no longer references, for a retention job."""
        return self._folded.superseded() + self._changes.superseded()

    def read(
        self,
        partitions: Collection[int] | None = None,
        only: KeySet | AllKeys = AllKeys(),
    ) -> DataFrame:
        """Read the current rows, optionally filtered to ``partitions`` and the keys in ``only``."""
        # Open the change log first in case of a concurrent compaction: reapplying changes to a
        # newer base is harmless, but an older base would miss changes since cleared from the log.
        changes_df = self._changes.read() if self._changes.mark else None
        base_df = only.within(self._folded.read(partitions))
        if changes_df is None:
            return base_df
        if partitions is not None:
            changes_df = changes_df.filter(col(self._partition).isin(*partitions))
        query = self._overlaid_sql("{folded}", "{changes}")
        return base_df.sparkSession.sql(
            query, folded=base_df, changes=only.within(changes_df)
        )

    def as_sql(self) -> str:
        """Return a SQL query for the current rows, for use in a view."""
        if not self._changes.mark:
            return self._folded.as_sql()
        changes_sql = self._changes.as_sql()
        return self._overlaid_sql(f"({self._folded.as_sql()})", f"({changes_sql})")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite an unpartitioned table with ``rows``, which may have different columns."""
        if self._changes.mark:
            self._fold()
        self._folded.replace(rows)

    def update(self, before: DataFrame, after: DataFrame) -> None:
        """Replace ``before``, a freshly read subset of the table, with ``after``.

        The update is atomic and is a no-op if the two are equal. A table created with
        ``start_from`` must be written with `replace` first.
        """
        columns = [quoted(name) for name in self._folded.columns]
        before = before.select(columns)
        after = after.select(columns)
        if not self.exists():
            self._rewrite(after, partitions=[])
            return
        pending_count = self._changes.mark or 0
        revision = lit(pending_count).cast("long")
        changes_df = materialize(
            self._difference(before, after).withColumn("_revision", revision)
        )
        if change_count := changes_df.count():
            write = self._changes.extend if pending_count else self._changes.replace
            write(changes_df, mark=pending_count + change_count)
            if self._is_fold_due():
                self._fold()

    def _difference(self, before: DataFrame, after: DataFrame) -> DataFrame:
        join_key = struct(*self._keys).alias("key")
        old_df, new_df = (
            df.select(join_key, struct("*").alias(name))
            for name, df in (("old", before), ("new", after))
        )
        diff_df = old_df.join(new_df, "key", "full").filter("NOT old <=> new")
        changes_df = diff_df.selectExpr(
            "coalesce(new, old) AS row", "new IS NULL AS _withdrawn"
        )
        return changes_df.select("row.*", "_withdrawn")

    def _changed_partitions(self) -> list[int] | None:
        return (
            list_partitions(self._changes.read(), self._partition)
            if self._partition
            else None
        )

    def _is_fold_due(self) -> bool:
        if len(self._changes.locations) >= MAX_CHANGE_SETS:
            return True
        return (
            2 * self._changes.mark
            >= self._folded.read(self._changed_partitions()).count()
        )

    def _fold(self) -> None:
        partitions = self._changed_partitions()
        self._rewrite(self.read(partitions), partitions)
        self._changes.replace(self._changes.read().limit(0), mark=0)

    def _rewrite(self, rows: DataFrame, partitions: list[int] | None) -> None:
        if self._partition:
            self._folded.revise(rows, col(self._partition), partitions)
        else:
            self._folded.replace(rows)

    def _overlaid_sql(self, folded: str, changes: str) -> str:
        join_condition = " AND ".join(
            f"folded.{key} <=> changes.{key}" for key in self._keys
        )
        window_spec = f"PARTITION BY {', '.join(self._keys)} ORDER BY _revision DESC"
        return f"""
            SELECT * FROM {folded} folded LEFT ANTI JOIN {changes} changes ON {join_condition}
            UNION ALL
            SELECT * EXCEPT (_withdrawn, _revision, _place)
            FROM (SELECT *, row_number() OVER ({window_spec}) AS _place FROM {changes})
            WHERE _place = 1 AND NOT _withdrawn"""
