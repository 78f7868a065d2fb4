"""Parquet tables that stay readable during writes and support idempotent retries.

Both table types assume a single writer and any number of concurrent readers.
"""

import json
import secrets
import uuid
from collections import deque
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.files import Folder
from quotemill.operators.keyed import quoted
from quotemill.operators.skew import KeySet
from quotemill.runtime import to_struct_type, materialize, create_small_dataframe

# Number of old versions retained on disk for in-flight readers.
KEPT_VERSIONS = 12

_UNPARTITIONED = "all"
# Spark omits partition columns from data files, so no table may have a column with this name.
_PARTITION_COLUMN = "snapshot_part"


def list_partitions(rows: DataFrame, partition: Column | str) -> list:
    """Collect the sorted distinct partition values. Assumes low cardinality (periods, buckets)."""
    return sorted(row[0] for row in rows.select(partition).distinct().collect())


def parquet_sql(pattern: str) -> str:
    """Build a SQL query over the Parquet directories matching ``pattern``, for use in a view."""
    return f"SELECT * FROM parquet.{quoted(pattern)}"


class Table(Protocol):
    """A table that can be read as a DataFrame or exposed as a view."""

    def read(self) -> DataFrame:
        """Read the current rows."""

    def as_sql(self) -> str:
        """Return a SQL query for the current rows, for use in a view."""


class AppendTable:
    """An append-only Parquet directory, optionally partitioned by the ``partition`` column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = to_struct_type(schema)
        self.partition = partition

    @property
    def location(self) -> str:
        """The table's path, readable by any Parquet reader."""
        return self.folder.path

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return self.folder.exists("_SUCCESS") or bool(self.folder.entries())

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table, or only the given ``partitions`` without listing files in the others."""
        if partitions is None:
            paths = [self.location] if self.folder.exists() else []
        else:
            partition_dirs = {f"{self.partition}={value}" for value in partitions}
            paths = [
                self.folder / name
                for name in self.folder.entries()
                if name in partition_dirs
            ]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        return reader.parquet(*paths).select(self.schema.names)

    def as_sql(self) -> str:
        """Return a SQL query for the table's rows, for use in a view."""
        return parquet_sql(self.location)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, rebalancing partitions to avoid small files and split skewed ones."""
        rows = rows.select(self.schema.names)
        if self.partition:
            writer = rows.hint("rebalance", self.partition).write.partitionBy(
                self.partition
            )
        else:
            writer = rows.write
        # With the default attempt ID, this job's commit would also publish uncommitted files left
        # behind by a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").parquet(self.location)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose ``keys`` are not yet stored, so a retry completes a partial write."""
        if self.exists():
            rows = materialize(rows)
            partitions = (
                list_partitions(rows, self.partition) if self.partition else None
            )
            existing_df = KeySet(rows, *keys).or_all().within(self.read(partitions))
            rows = materialize(
                rows.join(existing_df.select(*keys).distinct(), list(keys), "left_anti")
            )
        if not rows.isEmpty():
            self.append(rows)


class ProcessedKeyLog(AppendTable):
    """A log of the input keys a job has processed, so later runs can skip them."""

    def pending(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to unprocessed keys, including late-arriving data."""
        if not self.exists():
            return rows
        keys = self.schema.names
        pending_keys_df = (
            rows.select(keys).distinct().join(self.read(), keys, "left_anti")
        )
        return KeySet(pending_keys_df, *keys).within(rows)

    def note(self, rows: DataFrame) -> None:
        """Mark the keys of ``rows`` as processed. Call only after all their output is written."""
        if not rows.isEmpty():
            self.append(rows.select(self.schema.names).distinct())


@dataclass(frozen=True)
class _Version:
    """Pointer file contents: each partition's directory, the schema and a caller-defined mark."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    schema: dict | None = None
    mark: int | None = None


class SnapshotTable:
    """A versioned Parquet table that commits each write by publishing a pointer file.

    A job cannot overwrite Parquet data it is reading, and a failed overwrite loses the old rows.
    Each write therefore goes to a new directory, and a numbered pointer file, written last, lists
    the directories that make up the table. Use either `replace` and `extend`, or per-partition
    overwrites with `revise`, but not both. Until the first commit, reads fall back to
    ``start_from``, which is never modified.

    A long-running job cleans up only the superseded directories that it wrote itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        start_from: Table | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = to_struct_type(schema)
        self._start_from = start_from
        self._newest_seen = 0
        self._own_folders: set[str] = set()
        self._recent: deque[set[str]] = deque(maxlen=KEPT_VERSIONS + 1)

    @property
    def locations(self) -> list[str]:
        """The current version's data paths, readable by any Parquet reader."""
        return [self.folder / name for name in self._current().folders.values()]

    @property
    def columns(self) -> list[str]:
        """The column names from the latest commit, or from the declared schema if there is none."""
        return self._schema_of(self._current()).names

    @property
    def mark(self) -> int | None:
        """The caller-defined integer stored with the latest commit."""
        return self._current().mark

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current().number > 0

    def partitions(self) -> list[int]:
        """List the non-empty partitions."""
        return sorted(map(int, self._current().folders))

    def superseded(self) -> list[str]:
        """List the directories the current version does not reference, for a retention job.

        The result includes uncommitted directories, so call this only when no writer is active.
        """
        active_dirs = {
            name.partition("/")[0] for name in self._current().folders.values()
        }
        return [
            self.folder / name
            for name in self.folder.entries()
            if name not in active_dirs
        ]

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given ``partitions``, isolated from later writes."""
        version = self._current()
        if not version.number and self._start_from:
            return self._start_from.read()
        schema = self._schema_of(version)
        paths = [
            self.folder / name
            for part, name in version.folders.items()
            if partitions is None or int(part) in partitions
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        # recursiveFileLookup also disables partition discovery from directory names.
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def as_sql(self) -> str:
        """Return a view query for the current version of a table written by `replace`/`extend`."""
        dir_names = list(self._current().folders.values())
        if len(dir_names) == 1:
            return parquet_sql(self.folder / dir_names[0])
        glob_pattern = "{" + ",".join(dir_names) + "}"
        return f"{parquet_sql(self.folder / glob_pattern)} WITH (mergeSchema = true)"

    def replace(self, rows: DataFrame, mark: int | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the current version."""
        base = self._current()
        self._point_to(base, {_UNPARTITIONED: self._write(rows)}, rows.schema, mark)

    def extend(self, rows: DataFrame, mark: int | None = None) -> None:
        """Append ``rows``, which must include all existing columns and may add new ones."""
        base = self._current()
        dir_name = self._write(rows)
        self._point_to(base, base.folders | {dir_name: dir_name}, rows.schema, mark)

    def revise(
        self, rows: DataFrame, partition_expr: Column, partitions: Collection[int]
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, partitioned by the integer ``partition_expr``."""
        base = self._current()
        updates_df = rows.select(self.schema.names)
        partitioned_df = updates_df.select(
            "*", partition_expr.alias(_PARTITION_COLUMN)
        ).hint("rebalance", _PARTITION_COLUMN)
        dir_name = self._write(partitioned_df, _PARTITION_COLUMN)
        new_dirs = {
            e.removeprefix(f"{_PARTITION_COLUMN}="): f"{dir_name}/{e}"
            for e in self.folder.entries(dir_name)
        }
        unchanged_dirs = {
            part: path
            for part, path in base.folders.items()
            if int(part) not in partitions
        }
        if conflicts := unchanged_dirs.keys() & new_dirs.keys():
            raise ValueError(
                f"Rows lie in partitions that were not named: {sorted(conflicts)}"
            )
        self._point_to(base, unchanged_dirs | new_dirs, updates_df.schema)

    def _schema_of(self, version: _Version) -> StructType:
        return StructType.fromJson(version.schema) if version.number else self.schema

    def _write(self, rows: DataFrame, partition: str | None = None) -> str:
        dir_name = f"data-{uuid.uuid4().hex}"
        rows.write.parquet(self.folder / dir_name, partitionBy=partition)
        return dir_name

    def _current(self) -> _Version:
        """Read the latest pointer file. Versions are consecutive, so no listing is needed."""
        stride = 1
        while stride:
            if self.folder.exists(_version_pointer_path(self._newest_seen + stride)):
                self._newest_seen += stride
                stride *= 2
            else:
                stride //= 2
        if not self._newest_seen:
            return _Version()
        return _Version(
            **json.loads(
                self.folder.read_text(_version_pointer_path(self._newest_seen))
            )
        )

    def _point_to(
        self,
        base: _Version,
        folders: dict[str, str],
        schema: StructType,
        mark: int | None = None,
    ) -> None:
        """Commit the version after ``base``; fails if another writer has already committed it."""
        version = _Version(base.number + 1, folders, schema.jsonValue(), mark)
        self.folder.publish_text(
            _version_pointer_path(version.number), json.dumps(asdict(version))
        )
        self._own_folders |= set(folders.values()) - set(base.folders.values())
        self._recent.append(set(folders.values()))
        for name in self._own_folders.difference(*self._recent):
            self.folder.remove(name)
            self._own_folders.remove(name)


def save_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the `SnapshotTable` at ``path`` with ``rows`` and return the saved snapshot."""
    table = SnapshotTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def _version_pointer_path(version_number: int) -> str:
    return f"_versions/{version_number:010d}.json"
