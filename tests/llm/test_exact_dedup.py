"""Test single-batch and incremental exact deduplication with the hash index."""

import pytest
from pyspark.sql import functions as F

from quotemill.llm import exact_dedup
from quotemill.llm.exact_dedup_sql import EXACT_DUPLICATES
from quotemill.llm.hash_index import Directory, HashIndex
from tests.compare import assert_results_equal, run_reference_query
from tests.llm.samples import to_multiset, make_dataframe, generate_text, write_corpus


def get_bucket_paths(index, root):
    return [
        f"{root}/{subdir}/bucket={bucket}"
        for bucket, subdir in index.directory.homes.items()
    ]


def test_duplicate_groups_match_reference_query(spark, corpus):
    assert_results_equal(
        exact_dedup.run_exact_duplicates(spark, corpus),
        run_reference_query(EXACT_DUPLICATES, corpus),
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = [(1, "ab"), (3, "a b"), (2, "a\tb"), (None, "ab\n"), (4, "a b"), (5, "AB")]
    deduped_df = exact_dedup.drop_exact_duplicates(
        make_dataframe(spark, "documents", docs + docs)
    )
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(2, "a\tb"), (4, "a b"), (5, "AB")]
    )


def test_directory_doubles_only_when_local_depth_equals_global_depth():
    directory = Directory()
    for bucket, expected_slots in [(1, [2, 3]), (3, [2, 2, 6, 7]), (2, [4, 5, 6, 7])]:
        directory.split(bucket)
        assert directory.slots == expected_slots


@pytest.mark.parametrize("key_bits", [3, 64])
def test_bucket_splits_hash_collisions_and_skew_do_not_affect_results(
    spark, tmp_path, key_bits, tiny_tasks
):
    docs = [(n, generate_text(n % 200) + " " * (n % 3)) for n in range(300)]
    docs += [(n, generate_text(7)) for n in range(300, 600)]
    index = HashIndex(
        spark, f"{tmp_path}/index", bucket_bytes=12_000, key_bits=key_bits
    )
    actual_df = exact_dedup.find_exact_duplicates(
        make_dataframe(spark, "documents", docs), index
    ).drop("row_key")
    assert_results_equal(
        actual_df,
        run_reference_query(EXACT_DUPLICATES, write_corpus(tmp_path, documents=docs)),
    )
    entries_df = spark.read.parquet(*get_bucket_paths(index, tmp_path / "index"))
    assert index.directory.depth >= 3
    assert len(entries_df.inputFiles()) == len(index.directory.homes)
    assert (entries_df.agg(F.max("link")).first()[0] > 1) == (key_bits == 3)


def test_new_batch_deduplicates_against_index_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    def add_batch(docs):
        index = HashIndex(spark, str(tmp_path), bucket_bytes=5_000)
        result_df = exact_dedup.find_exact_duplicates(
            make_dataframe(spark, "documents", docs), index
        )
        return to_multiset(row[:4] for row in result_df.collect()), set(
            get_bucket_paths(index, tmp_path)
        )

    _, initial_paths = add_batch((n, generate_text(n)) for n in range(10, 60))
    actual, updated_paths = add_batch([(1, generate_text(10) + "   "), (2, "new")])
    assert actual == to_multiset([(1, 10, 2, False), (2, 2, 1, True)])
    assert 1 <= len(initial_paths - updated_paths) <= 2 < len(initial_paths)
    actual, final_paths = add_batch(
        (1000 + n, generate_text(n)) for n in range(11, 300)
    )
    duplicates = [(1000 + n, n, 2, False) for n in range(11, 60)]
    new_ids = range(1060, 1300)
    assert actual == to_multiset(duplicates + [(n, n, 1, True) for n in new_ids])
    assert len(final_paths) > 2 * len(initial_paths)
