"""Test WARC round trips, byte-for-byte reproducibility and corruption detection."""

import gzip
import hashlib

import pytest

from quotemill.files import Folder
from quotemill.llm import warc
from quotemill.llm.corpus import read_corpus
from quotemill.llm.warc_sql import ARCHIVED_PAGES
from tests.compare import assert_results_equal, run_reference_query
from tests.llm.samples import (
    to_multiset,
    make_dataframe,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

PAGES = [
    (n, f"http://example.org/{n}", generate_text(n if n % 3 else 0)) for n in range(300)
]
SMALL_FILE_LAYOUT = warc.ArchiveConfig(file_bytes=8_000, shards=4)


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_records_match_reference_query(spark, corpus):
    assert_results_equal(
        warc.run_archive_round_trip(spark, corpus),
        run_reference_query(ARCHIVED_PAGES, corpus),
    )


def test_payloads_round_trip_and_header_urls_are_escaped(spark, odd_corpus, tmp_path):
    path = str(tmp_path / "an archive")
    warc.write_archive(
        with_conflicting_columns(read_corpus(spark, odd_corpus, "pages")), path
    )
    records = warc.read_archive(spark, path).collect()
    payloads = {
        r.payload_digest: r.payload for r in records if r.record_type == "response"
    }
    assert to_multiset(
        (r.page_id, payloads[r.payload_digest].decode()) for r in records
    ) == to_multiset(
        (page_id, html or "")
        for page_id, html in read_rows(odd_corpus, "pages", "page_id", "html")
    )
    assert len({record.record_id for record in records}) == len(records)
    urls = {record.page_id: record.url for record in records}
    assert urls[7] == "http://b.example/%C3%A4%20b%0D%0AWARC-Type:%20resource"
    assert urls[8] == "about:blank"


def test_files_are_sorted_size_limited_reproducible_and_in_manifest(
    spark, tmp_path, tiny_tasks
):
    pages_df = make_dataframe(spark, "pages", PAGES)
    manifest = warc.write_archive(
        pages_df, str(tmp_path / "a"), SMALL_FILE_LAYOUT
    ).collect()
    warc.write_archive(pages_df.repartition(7), str(tmp_path / "b"), SMALL_FILE_LAYOUT)
    files = read_warc_files(tmp_path / "a")
    assert files == read_warc_files(tmp_path / "b")
    assert {entry.shard for entry in manifest} == {0, 1, 2, 3}
    assert len(files) > 12 and max(map(len, files.values())) <= 8_000
    assert to_multiset(
        (entry.file, entry.bytes, entry.sha256) for entry in manifest
    ) == to_multiset(
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    )
    lines = gzip.decompress(b"".join(files.values())).decode().split("\r\n")

    def get_header_values(header):
        return [line.split()[1] for line in lines if line.startswith(f"{header}: ")]

    assert get_header_values("Page-ID") == [str(n) for n in range(300)]
    assert get_header_values("WARC-Type").count("warcinfo") == len(files)
    assert (
        get_header_values("WARC-Refers-To")
        == [get_header_values("WARC-Record-ID")[1]] * 99
    )


def test_archive_is_committed_only_after_manifest_is_published(
    spark, tmp_path, monkeypatch
):
    def fail_publish(*_):
        raise OSError("power cut")

    pages_df = make_dataframe(spark, "pages", PAGES)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "publish", fail_publish)
        warc.write_archive(pages_df, str(tmp_path), SMALL_FILE_LAYOUT)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        warc.read_archive(spark, str(tmp_path))
    warc.write_archive(pages_df.filter("page_id < 10"), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).count() == 10
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, str(tmp_path))


@pytest.mark.parametrize("complaint", ["altered", "of its 5 records"])
def test_reading_corrupt_archive_raises(spark, tmp_path, complaint):
    warc.write_archive(make_dataframe(spark, "pages", PAGES[:5]), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    data = gzip.decompress(path.read_bytes())
    # Simulate two kinds of corruption: modified content and a missing final record.
    modified = data.replace(b"200 OK", b"200 ok")
    truncated = data[: data.rindex(b"WARC/1.1\r\n")]
    path.write_bytes(gzip.compress(modified if complaint == "altered" else truncated))
    with pytest.raises(Exception, match=complaint):
        warc.read_archive(spark, str(tmp_path)).collect()
