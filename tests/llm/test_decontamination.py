"""Test pattern matching and benchmark decontamination against reference implementations."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import decontamination
from quotemill.llm.decontamination_sql import BENCHMARK_OVERLAP
from quotemill.llm.wu_manber import PatternSet
from tests.compare import assert_results_equal, run_reference_query
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    make_dataframe,
    get_ids_and_texts,
    make_edge_case_documents,
    generate_text,
)

STRINGS = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"a" * 31, b"\xff" * 9]), min_size=1
)


@settings(deadline=None, max_examples=200)
@given(
    st.sets(STRINGS.map(b"".join), max_size=8),
    st.lists(STRINGS.map(b"".join), max_size=8),
)
def test_finds_all_pattern_occurrences(patterns, fillers):
    patterns = sorted(patterns)
    text = b"".join(filler + pattern for filler, pattern in zip(fillers, patterns * 8))
    expected = [
        (start, pattern_id)
        for pattern_id, pattern in enumerate(patterns)
        for start in range(len(text))
        if text.startswith(pattern, start)
    ]
    assert to_multiset(zip(*PatternSet(patterns).find(text))) == to_multiset(expected)


def test_contamination_report_matches_reference_query(spark, corpus):
    actual_df = decontamination.run_contamination(spark, corpus)
    assert_results_equal(actual_df, run_reference_query(BENCHMARK_OVERLAP, corpus))


def test_spans_cover_full_windows_within_document_boundaries(spark):
    benchmark_df = make_dataframe(
        spark, "benchmark", [(10, "a b c d"), (9, "x-y"), (8, "?!")]
    )
    docs = [(1, "A, b; C. d e x y"), (2, "z a b"), (3, "c d"), (4, "aa b c b c dd")]
    actual_df = decontamination.measure_contamination(
        make_dataframe(spark, "documents", docs), benchmark_df, window_words=3
    )
    assert actual_df.orderBy("doc_id").collect() == [
        (1, 7, 6, ["10", "9"], [(0, 3), (5, 6)]),
        (2, 3, 0, [], []),
        (3, 2, 0, [], []),
        (4, 6, 0, [], []),
    ]


@pytest.mark.parametrize("block_bytes", [2_000, 10**9])
def test_results_are_independent_of_benchmark_block_size(spark, block_bytes):
    items = [(1, generate_text(1, 30)), (2, generate_text(5, 20)), (3, "one")]
    inputs = make_dataframe(
        spark, "documents", make_edge_case_documents()
    ), make_dataframe(spark, "benchmark", items)
    expected = brute_force.compute_contamination(
        get_ids_and_texts(make_edge_case_documents()), items
    )
    actual = decontamination.measure_contamination(
        *inputs, block_bytes=block_bytes
    ).collect()
    assert to_multiset((*row[:3], *row["items"]) for row in actual) == to_multiset(
        (doc_id, num_words, len(hits), *item_ids)
        for doc_id, num_words, hits, item_ids in expected
    )
    clean_docs = [
        doc
        for doc, (_, _, hits, _) in zip(make_edge_case_documents(), expected)
        if not hits
    ]
    assert to_multiset(
        decontamination.drop_contaminated(*inputs, block_bytes=block_bytes)
    ) == to_multiset(clean_docs)
