"""Test that token counts match the tokenizer libraries and that caching avoids re-encoding."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import token_counts
from quotemill.llm.token_counts import VOCABULARY, TokenCountCache
from quotemill.llm.tokenizer import TOKENIZER_DIR_ENV_VAR, Tokenizer
from tests.llm.samples import (
    to_multiset,
    make_dataframe,
    get_ids_and_texts,
    make_edge_case_documents,
    read_rows,
)

EDGE_CASE_STRINGS = [
    *" \t\n\v\f\r\x00\x1c\x85  ́'sSΣİe1!😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def make_reference_token_counter(filename):
    path = str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], filename))
    if filename.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    model = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(model.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counters():
    return token_counts.make_token_counter(
        Tokenizer(VOCABULARY)
    ), make_reference_token_counter(VOCABULARY)


def test_counts_match_reference_tokenizer(spark, corpus):
    count_tokens = make_reference_token_counter(VOCABULARY)
    assert to_multiset(token_counts.run_token_counts(spark, corpus)) == to_multiset(
        (
            doc_id,
            len((text or "").encode()),
            num_tokens := count_tokens(text),
            num_tokens > 2048,
        )
        for doc_id, text in read_rows(corpus, "documents", "doc_id", "text")
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join))
def test_per_word_count_matches_full_text_count(counters, text):
    count_per_word, count_full_text = counters
    assert count_per_word(pa.array([text.encode()])) == [count_full_text(text)]


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    docs = [
        row
        for row in get_ids_and_texts(make_edge_case_documents())
        if row[0] not in (10, 11)
    ]
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        cache, count_tokens = TokenCountCache(
            spark, str(tmp_path), Tokenizer(name)
        ), make_reference_token_counter(name)
        counts_df = cache.count(make_dataframe(spark, "documents", docs)).drop(
            "n_bytes"
        )
        assert to_multiset(counts_df) == to_multiset(
            (doc_id, count_tokens(text)) for doc_id, text in docs
        )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, tiny_tasks
):
    def count_tokens(texts, tokenizer):
        cache = TokenCountCache(spark, str(tmp_path), tokenizer)
        counts_df = cache.count(
            make_dataframe(spark, "documents", enumerate(texts))
        ).orderBy("doc_id")
        return [row.n_tokens for row in counts_df.collect()], cache.entries().count()

    working = Tokenizer(VOCABULARY)
    broken = Tokenizer(VOCABULARY)
    broken.encode = None
    assert count_tokens(["a b", " a\n b", None, ""] * 30, working) == (
        [2, 2, 0, 0] * 30,
        2,
    )
    assert count_tokens(["a b", *("c " * n for n in range(40))], working) == (
        [2, *range(40)],
        41,
    )
    assert count_tokens(["c\tc", "a b"], broken) == ([2, 2], 41)
