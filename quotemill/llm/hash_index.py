"""An extendible hash index (Fagin, Nievergelt, Pippenger and Strong, 1979) on shared storage.

The directory maps the leading bits of a key to a bucket. A bucket covers all keys with a given
prefix, and its ID is that prefix with a leading 1 bit: bucket 1 covers every key, and splitting
bucket ``b`` produces ``2b`` and ``2b + 1``. Each bucket is a Parquet file written by a single task.
An insert reads and rewrites only the buckets that its keys map to.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    least,
    lit,
    octet_length,
    row_number,
    sha2,
    shiftleft,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

from quotemill.files import Folder
from quotemill.functions.folds import constant_array
from quotemill.runtime import get_bytes_per_task

# Caps the directory at about a million slots. Buckets at this depth grow instead of splitting.
MAX_DEPTH = 20
_ENTRY_OVERHEAD_BYTES = 100


@dataclass
class Directory:
    """Maps key prefixes to buckets, and buckets to their storage locations."""

    slots: list[int] = field(default_factory=lambda: [1])
    # Folder of each non-empty bucket, keyed by the bucket ID as a string.
    homes: dict[str, str] = field(default_factory=dict)

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits used to select a slot."""
        return _local_depth(len(self.slots))

    def split(self, bucket: int) -> list[int]:
        """Split a bucket on its next bit, doubling the directory if needed. Return the new IDs."""
        if _local_depth(bucket) == self.depth:
            self.slots = [bucket_id for bucket_id in self.slots for _ in range(2)]
        children = [2 * bucket, 2 * bucket + 1]
        for child in children:
            for slot in _bucket_prefixes(child, self.depth):
                self.slots[slot] = child
        self.homes.pop(str(bucket), None)
        return children

    def lookup(self, values: Mapping[int, int] | None = None) -> Column:
        """Map ``key`` to its bucket ID or, given ``values``, to that bucket's value or null."""
        slot_values = self.slots if values is None else map(values.get, self.slots)
        return get(constant_array(slot_values, "int"), _leading_bits(self.depth))


class HashIndex:
    """A persistent index of distinct content values, with their row counts and minimum ``rank``.

    An insert commits atomically when its directory is published; a failure before that leaves the
    index unchanged. Concurrent writers are not supported, and superseded bucket files are left for
    a retention job. ``bucket_bytes`` defaults to the session's bytes per task. Reducing
    ``key_bits`` lengthens the collision chains without affecting results, but the value must not
    change for an existing index.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int | None = None,
        key_bits: int = 64,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._bucket_bytes = bucket_bytes or get_bytes_per_task(spark)
        self._key_bits = key_bits
        published = [
            name for name in self._folder.entries("directory") if name.endswith(".json")
        ]
        self.inserts = int(published[-1].removesuffix(".json")) if published else 0

    @property
    def directory(self) -> Directory:
        """The most recently committed directory."""
        if not self.inserts:
            return Directory()
        return Directory(
            **json.loads(self._folder.read_text(_directory_file(self.inserts)))
        )

    def key_of(self, content: Column | str) -> Column:
        """Hash ``content`` to its index ``key``."""
        return shiftleft(xxhash64(content), 64 - self._key_bits).alias("key")

    def insert(self, df: DataFrame, sizes: DataFrame) -> DataFrame:
        """Upsert rows of ``content`` and ``rank``, and return all entries in the affected buckets.

        ``sizes`` holds the ``key``, SHA-256 ``digest`` and ``size`` of each row's content, so that
        buckets can be split before any content is shuffled. Each entry has those three columns,
        plus ``link`` (its position in the key's collision chain), ``content``, the minimum
        ``rank`` and ``copies`` (its row count).
        """
        directory = self.directory
        entries = df.select(
            self.key_of("content"),
            "content",
            "rank",
            lit(1).cast("long").alias("copies"),
        )
        sizes = sizes.select("key", "digest", "size")
        if stored := self._stored_entries(directory, sizes):
            entries = entries.unionByName(stored.select(entries.columns))
            sizes = sizes.unionByName(stored.select(sizes.columns))
        input_bytes = self._split_overfull(directory, sizes)
        merged = self._merge(entries, directory, input_bytes)
        output_dir = f"buckets/{self.inserts + 1}-{uuid.uuid4().hex}"
        merged.write.partitionBy("bucket").parquet(
            self._folder / output_dir, compression="zstd"
        )
        directory.homes |= {str(bucket): output_dir for bucket in input_bytes}
        self._folder.publish_text(
            _directory_file(self.inserts + 1), json.dumps(asdict(directory))
        )
        self.inserts += 1
        return self._spark.read.schema(merged.schema).parquet(self._folder / output_dir)

    def _stored_entries(
        self, directory: Directory, sizes: DataFrame
    ) -> DataFrame | None:
        if not directory.homes:
            return None
        affected = [
            str(row[0]) for row in sizes.select(directory.lookup()).distinct().collect()
        ]
        paths = [
            self._folder / f"{directory.homes[bucket]}/bucket={bucket}"
            for bucket in affected
            if bucket in directory.homes
        ]
        return self._spark.read.parquet(*paths) if paths else None

    def _split_overfull(self, directory: Directory, sizes: DataFrame) -> dict[int, int]:
        """Split buckets until their deduplicated content fits. Return input bytes per bucket."""
        size = col("size").cast("long") + _ENTRY_OVERHEAD_BYTES
        buckets_needed = (sizes.agg(F.sum(size)).first()[0] or 0) // self._bucket_bytes
        # Hashed keys are uniform, so two bits beyond the average depth suffice for every bucket.
        target_depth = max(directory.depth, buckets_needed.bit_length()) + 2
        depth = min(target_depth, self._key_bits, MAX_DEPTH)
        # Splitting cannot make a single oversized value fit, so cap its size to avoid extra splits.
        capped_size = least(F.max(size), lit(self._bucket_bytes // 2))
        content_sizes = sizes.groupBy("key", "digest").agg(
            capped_size.alias("room"), F.sum(size).alias("all")
        )
        prefix_totals = (
            content_sizes.groupBy(_leading_bits(depth)).sum("room", "all").collect()
        )
        distinct_bytes, raw_bytes = (
            {row[0]: row[i] for row in prefix_totals} for i in (1, 2)
        )

        def sum_bytes(bucket: int, by_prefix: dict[int, int]) -> int:
            return sum(
                by_prefix.get(prefix, 0) for prefix in _bucket_prefixes(bucket, depth)
            )

        pending = list(set(directory.slots))
        while pending:
            bucket = pending.pop()
            if (
                _local_depth(bucket) < depth
                and sum_bytes(bucket, distinct_bytes) > self._bucket_bytes
            ):
                pending += directory.split(bucket)
        input_bytes = {
            bucket: sum_bytes(bucket, raw_bytes)
            for bucket in dict.fromkeys(directory.slots)
        }
        return {
            bucket: num_bytes for bucket, num_bytes in input_bytes.items() if num_bytes
        }

    def _merge(
        self, entries: DataFrame, directory: Directory, input_bytes: dict[int, int]
    ) -> DataFrame:
        """Repartition by bucket and deduplicate entries, comparing content when keys collide."""
        skewed = {
            b: 1
            for b, num_bytes in input_bytes.items()
            if num_bytes > 2 * self._bucket_bytes
        }
        if skewed:
            # Only heavy duplication skews a bucket, so pre-aggregate its rows before repartitioning.
            is_skewed = directory.lookup(skewed).isNotNull()
            entries = entries.filter(~is_skewed).unionByName(
                _merge_entries(entries.filter(is_skewed))
            )
        partition_ids = {bucket: i for i, bucket in enumerate(input_bytes)}
        partitioned = entries.withColumns(
            {"bucket": directory.lookup(), "owner": directory.lookup(partition_ids)}
        ).repartitionById(max(len(partition_ids), 1), "owner")
        chain_window = Window.partitionBy("bucket", "owner", "key").orderBy("content")
        return _merge_entries(partitioned, "bucket", "owner").select(
            *entries.columns,
            row_number().over(chain_window).alias("link"),
            octet_length("content").alias("size"),
            content_digest("content"),
            "bucket",
        )


def content_digest(content: Column | str) -> Column:
    """Return the SHA-256 ``digest`` that matches a row to its entry without comparing content."""
    return unhex(sha2(content, 256)).alias("digest")


def _merge_entries(entries: DataFrame, *group_cols: str) -> DataFrame:
    return entries.groupBy(*group_cols, "key", "content").agg(
        F.min("rank").alias("rank"), F.sum("copies").alias("copies")
    )


def _directory_file(version: int) -> str:
    return f"directory/{version:010}.json"


def _local_depth(bucket: int) -> int:
    return bucket.bit_length() - 1


def _bucket_prefixes(bucket: int, depth: int) -> range:
    """Return the range of ``depth``-bit key prefixes that a bucket covers."""
    extra_bits = depth - _local_depth(bucket)
    start = (bucket << extra_bits) - (1 << depth)
    return range(start, start + (1 << extra_bits))


def _leading_bits(depth: int) -> Column:
    # Shift in two steps, because a single shift by 64 bits is a no-op.
    return shiftrightunsigned(shiftrightunsigned("key", 1), 63 - depth).cast("int")
