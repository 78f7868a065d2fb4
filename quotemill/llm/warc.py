"""Writer and reader for sharded WARC archives of web pages.

Pages are range-partitioned into shards and sorted by ``page_id``. A shard rolls over to a new file
before the compressed file size would exceed a limit. The output is deterministic: it depends only
on the pages and the config, not on input partitioning, time or randomness, so task retries are
idempotent. Each file is renamed into place once complete, and the manifest commits the archive.

Identical payloads of at least a minimum size are deduplicated: the page with the smallest id is
written as a ``response`` record and the rest as ``revisit`` records. A null ``html`` becomes an
empty payload, a null ``url`` becomes ``about:blank`` and a null ``page_id`` sorts last. Duplicate
rows each get their own record and record id. Empty input produces an archive with no files.
"""

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema

from quotemill.files import Folder
from quotemill.functions.folds import constant_array, count_up_to
from quotemill.llm import warc_records as records
from quotemill.llm.batches import CHUNK_BYTES, to_utf8_bytes
from quotemill.llm.corpus import read_corpus, uniform
from quotemill.operators.skew import HotKeys
from quotemill.runtime import to_struct_type, materialize, new_scratch_dir

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file string, shard long, records long, bytes long, sha256 string"
RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "url string, record_id string, file string"
)

_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class ArchiveConfig:
    """Options for writing an archive."""

    # Maximum file size. Only a file containing a single page can exceed it.
    file_bytes: int = 2**30
    # Defaults to the square root of the input size in MB: 32 for 1 GB, 10,240 for 100 TB.
    shards: int | None = None
    # Smaller payloads are cheaper to store again than to reference with a revisit record.
    min_revisit_bytes: int = 100
    # The WARC-Date of every record, since pages have no timestamp.
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, path: str, config: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    ``path`` must be on a file system accessible to both Spark and Arrow, and must not contain a
    committed archive. The call is safe to retry after a failure.
    """
    spark = pages.sparkSession
    folder = Folder(spark, path)
    if folder.exists(MANIFEST):
        raise FileExistsError(f"{folder.path} already holds an archive")
    with_metadata = _add_page_metadata(pages)
    index = materialize(with_metadata.drop("payload"))
    shard, num_shards = _assign_range_shards(index, config.shards)
    # Resolve revisit targets from metadata only. Each reference row goes to the same partition as
    # its page and sorts immediately before it, so payloads are shuffled only once.
    revisit_refs = _find_duplicate_payloads(index, config.min_revisit_bytes)
    combined = with_metadata.unionByName(revisit_refs, allowMissingColumns=True)
    combined = combined.withColumns({"shard": shard, "is_page": isnotnull("payload")})
    refs_first = Window.partitionBy("shard", "position").orderBy("is_page")
    sorted_pages = (
        combined.repartitionById(num_shards, "shard")
        .withColumn("original", first("original").over(refs_first))
        .where("is_page")
        .sortWithinPartitions("shard", "position")
    )
    staging_name = f"_{MANIFEST}-{uuid.uuid4().hex}"
    sorted_pages.mapInArrow(
        _ShardWriter(folder.path, config).run, MANIFEST_SCHEMA
    ).write.json(folder / staging_name)
    folder.publish(staging_name, MANIFEST)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """List an archive's files with their sizes and checksums. File names sort in page order."""
    return spark.read.schema(MANIFEST_SCHEMA).json(Folder(spark, path) / MANIFEST)


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Stream page records from the files listed in the manifest, verifying their digests.

    A revisit record has the size and digest of the original payload, but a null ``payload``. A
    missing, corrupt or truncated file fails the job.
    """
    location = Folder(spark, path).path
    schema = to_struct_type(RECORD_SCHEMA + (", payload binary" if payloads else ""))
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            _read_file(location, entry) for entry in _rows(batches)
        ):
            rows.append(row)
            buffered_bytes += row["payload_bytes"] + _HEADER_BYTES
            if buffered_bytes > CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = read_manifest(spark, path)
    return files.repartitionByRange(max(files.count(), 1), "file").mapInArrow(
        read_partition, schema
    )


def run_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to a new shared scratch directory, then read back the record metadata."""
    path = new_scratch_dir(spark, "archive")
    write_archive(read_corpus(spark, data_dir, "pages"), path)
    return read_archive(spark, path, payloads=False).drop("url", "record_id", "file")


def _add_page_metadata(pages: DataFrame) -> DataFrame:
    """Add each page's payload size, payload digest and ``position``, the archive sort key."""
    normalized = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumns({"size": length("payload"), "digest": sha2("payload", 256)})
    row_hash = sha2(to_json(struct("page_id", "url", "digest")), 256).alias("name")
    position = struct(isnull("page_id").alias("nameless"), "page_id", row_hash)
    return normalized.withColumn("position", position).drop("page_id")


def _assign_range_shards(
    index: DataFrame, num_shards: int | None
) -> tuple[Column, int]:
    """Range-partition positions into shards of similar byte size, using hash-based sampling."""
    weight = col("size").cast("long") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(weight)).first()[0] or 1
    num_shards = num_shards or math.ceil(math.sqrt(total_bytes / 2**20))
    is_sampled = uniform(0, "position") < weight * (
        _SAMPLES_PER_SHARD * num_shards / total_bytes
    )
    sampled_rows = index.where(is_sampled).select("position.*").distinct().collect()
    samples = sorted(
        sampled_rows, key=lambda row: (row.nameless, row.page_id or 0, row.name)
    )
    split_indices = {
        len(samples) * shard // num_shards for shard in range(num_shards)
    } - {0}
    if not split_indices:
        return lit(0), 1
    position_type = index.schema["position"].dataType.simpleString()
    boundaries = constant_array(
        [samples[i].asDict() for i in sorted(split_indices)], position_type
    )
    return (
        count_up_to(boundaries, len(split_indices), col("position")),
        len(split_indices) + 1,
    )


def _find_duplicate_payloads(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``original`` for each ``position`` whose payload occurs more than once."""
    eligible = index.where(col("size") >= min_bytes)
    groups = eligible.groupBy("digest").agg(
        F.min(struct("position", "url")).alias("original"), F.count("*").alias("copies")
    )
    duplicates = materialize(groups.where("copies > 1"))
    return (
        HotKeys.of(eligible, "digest")
        .join(eligible, duplicates)
        .select("position", "original")
    )


@dataclass(frozen=True)
class _ShardWriter:
    location: str
    layout: ArchiveConfig

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition's sorted pages and yield one manifest row per file."""
        for shard, pages in groupby(_rows(batches), itemgetter("shard")):
            members = (
                self._page_record(page, duplicate_index)
                for _, duplicates in groupby(pages, itemgetter("position"))
                for duplicate_index, page in enumerate(duplicates)
            )
            for name, file_members in groupby(
                self._rolled(shard, members), itemgetter(0)
            ):
                entry = self._write_file(name, map(itemgetter(1), file_members))
                yield pa.record_batch({"file": [name], "shard": [shard], **entry})

    def _rolled(
        self, shard: int, members: Iterable[bytes]
    ) -> Iterator[tuple[str, bytes]]:
        """Assign records to size-limited files, starting each file with a ``warcinfo`` record."""
        names = (f"pages-{shard:06}-{file_index:06}.warc.gz" for file_index in count())
        remaining_bytes = -1
        for member in members:
            if len(member) > remaining_bytes:
                name = next(names)
                warcinfo = self._info_record(name)
                remaining_bytes = self.layout.file_bytes - len(warcinfo)
                yield name, warcinfo
            remaining_bytes -= len(member)
            yield name, member

    def _write_file(self, name: str, members: Iterable[bytes]) -> dict[str, list]:
        checksum = hashlib.sha256()
        num_records = 0
        size = 0
        with _atomic_write(self.location, name) as stream:
            for member in members:
                stream.write(member)
                checksum.update(member)
                num_records, size = num_records + 1, size + len(member)
        return {
            "records": [num_records - 1],
            "bytes": [size],
            "sha256": [checksum.hexdigest()],
        }

    def _info_record(self, name: str) -> bytes:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": records.record_id(f"{self.layout.date}/{name}"),
            "WARC-Date": self.layout.date,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        return records.member(
            headers, b"software: quotemill\r\nformat: WARC File Format 1.1\r\n"
        )

    def _page_record(self, page: dict, duplicate_index: int) -> bytes:
        position = page["position"]
        original = page["original"]
        date = self.layout.date
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": records.record_id(
                f"{date}/{position['name']}/{duplicate_index}"
            ),
            "WARC-Date": date,
            "WARC-Target-URI": records.escape_target_uri(page["url"]),
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": position["page_id"],
        }
        http_headers = records.build_http_headers(page["size"])
        if original is None or (
            original["position"] == position and not duplicate_index
        ):
            return records.member(headers, http_headers + page["payload"])
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": records.REVISIT_PROFILE,
            "WARC-Refers-To": records.record_id(
                f"{date}/{original['position']['name']}/0"
            ),
            "WARC-Refers-To-Target-URI": records.escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["position"]["page_id"],
        }
        return records.member(headers | revisit_headers, http_headers)


@contextmanager
def _atomic_write(location: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden staging file unique to this attempt, and rename it on success."""
    filesystem, root = _resolve_filesystem(location)
    filesystem.create_dir(root)
    staging_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
    stream = filesystem.open_output_stream(
        staging_path, compression=None, buffer_size=CHUNK_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(staging_path)
        raise
    filesystem.move(staging_path, f"{root}/{name}")


def _read_file(location: str, entry: dict) -> Iterator[dict]:
    filesystem, root = _resolve_filesystem(location)
    num_records = 0
    with filesystem.open_input_stream(
        f"{root}/{entry['file']}", compression=None
    ) as stream:
        for headers, block in records.parse_records(
            gzip.GzipFile(fileobj=stream, mode="rb")
        ):
            if headers["warc-type"] != "warcinfo":
                num_records += 1
                yield _parse_page_record(headers, block) | {"file": entry["file"]}
    if num_records != entry["records"]:
        raise ValueError(
            f"{entry['file']} has {num_records} of its {entry['records']} records"
        )


def _parse_page_record(headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = records.parse_http_response(block)
    is_response = headers["warc-type"] == "response"
    if (
        is_response
        and records.labelled_digest(payload) != headers["warc-payload-digest"]
    ):
        raise ValueError(
            f"The payload of {headers['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "payload_bytes": int(http_headers["content-length"]),
        "payload_digest": headers["warc-payload-digest"].removeprefix("sha256:"),
        "record_type": headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "url": headers["warc-target-uri"],
        "record_id": headers["warc-record-id"],
        "payload": payload if is_response else None,
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
