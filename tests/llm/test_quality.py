"""Test that quality resampling generalizes to held-out documents and samples by weight."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, desc

from quotemill.llm import quality
from quotemill.llm.corpus import read_corpus, read_documents
from tests.llm.samples import (
    to_multiset,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    read_rows,
)


def test_selection_matches_held_out_labels(spark, larger_tables):
    labels_df = read_corpus(spark, larger_tables, "labels")
    sample = quality.resample(
        read_documents(spark, larger_tables), labels_df.filter("doc_id % 3 > 0")
    )
    held_out_df = sample.verdicts().join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_verdicts_and_filter_both_select_top_k_sampling_keys(spark):
    docs = [
        (n, generate_text(n).replace(" ", " | " if n % 4 == 0 else " "))
        for n in range(200)
    ]
    docs = make_dataframe(spark, "documents", docs)
    labels_df = make_dataframe(
        spark, "labels", [(n, int(n % 4 > 0)) for n in range(100)]
    )
    sample = quality.resample(docs, labels_df, size=70)
    ranked = sample.verdicts().orderBy(desc("sampling_key")).collect()
    assert [row.kept for row in ranked] == [True] * 70 + [False] * 130
    assert all(row.doc_id % 4 for row in ranked[:150])
    assert to_multiset(
        sample.keep(docs.repartition(3)).select("doc_id")
    ) == to_multiset(r[:1] for r in ranked[:70])
    noise = np.array([row.sampling_key - row.log_weight for row in ranked])
    assert (noise.mean(), noise.std()) == pytest.approx(
        (np.euler_gamma, np.pi / 6**0.5), abs=0.25
    )


def test_hashed_ngrams_are_independent_of_batching():
    texts = [b"", b"ab ab, ba", b"ba", b" \n", b"\xff" * 70 + b"!!", b""]
    buckets, offsets = quality.hashed_ngrams(texts)
    assert list(np.diff(offsets)) == [0, 4, 1, 0, 2, 0]
    assert len(set(buckets[0, :4])) == 4
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert np.array_equal(quality.hashed_ngrams([text])[0], buckets[:, start:stop])


def test_every_row_has_non_null_verdict(spark, corpus):
    rows = quality.run_quality_verdicts(spark, corpus).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        read_rows(corpus, "documents", "doc_id")
    )
    assert all(None not in row[1:] for row in rows)


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (None, 1), (77, 1)], [(1, 1), (2, 1), (8, 1)]]
)
def test_keeps_all_rows_when_positive_or_negative_examples_are_missing(spark, labels):
    docs_df = make_dataframe(spark, "documents", make_edge_case_documents())
    sample = quality.resample(docs_df, make_dataframe(spark, "labels", labels))
    assert to_multiset(sample.keep(docs_df)) == to_multiset(make_edge_case_documents())
    assert to_multiset(
        sample.scores.filter("doc_id IN (5, 6, 7)").select("log_weight")
    ) == {(0.0,): 3}
