"""Test the n-gram string kernel and the language identification model."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from quotemill.llm import language
from tests.llm import brute_force
from tests.llm.samples import (
    SYLLABLES,
    to_multiset,
    make_dataframe,
    generate_text,
    read_rows,
)


def test_predicts_language_of_held_out_documents(spark, usual_tables):
    labels = dict(read_rows(usual_tables, "documents", "doc_id", "lang"))
    rows = language.run_language_predictions(spark, usual_tables).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (n, brute_force.in_fold(n, 4, 2)) for n in labels
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_kernel_counts_shared_distinct_ngrams():
    def extract_ngrams(text):
        return {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}

    left = extract_ngrams(" banana ñu ")
    right = extract_ngrams(" bandana ")
    vectors = language.vectorize_ngrams(("Banana, Ñu!".encode(), b"bandana"))
    cosine = len(left & right) / (len(left) * len(right)) ** 0.5
    assert vectors @ vectors.T == pytest.approx(
        np.array([[1, cosine], [cosine, 1]]), rel=1e-5
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    languages = sorted(SYLLABLES)
    docs = [
        (n, generate_text(n, 8, languages[n % 3]), languages[n % 3]) for n in range(30)
    ]
    model = language.fit_language_model(
        make_dataframe(spark, "documents", docs + docs[:5]), ridge=0.5
    )
    vectors = language.vectorize_ngrams(
        tuple(text.encode() for _, text, _ in docs)
    ).astype(np.float64)
    kernel = vectors @ vectors.T
    expected = kernel @ np.linalg.solve(
        kernel + 0.5 * np.eye(30), np.eye(3)[np.arange(30) % 3]
    )
    assert model.languages == languages
    assert vectors @ model.weights == pytest.approx(expected, abs=1e-3)


def test_sampling_retains_rare_languages_and_long_texts_are_not_truncated(spark):
    docs = [(n, generate_text(n), "north") for n in range(400)]
    docs += [(n, generate_text(n, lang="east"), "east") for n in range(5)]
    model = language.fit_language_model(
        make_dataframe(spark, "documents", docs), max_examples=20, landmarks=16
    )
    texts = [
        (0, generate_text(900, 5)),
        (1, "thing " * 5000 + generate_text(901, 300, "east")),
    ]
    predictions_df = make_dataframe(spark, "documents", texts).select(
        "doc_id", model.predict(col("text"))
    )
    assert [pred.lang_pred for _, pred in sorted(predictions_df.collect())] == [
        "north",
        "east",
    ]


def test_texts_without_letters_are_undetermined(spark, odd_corpus, empty_corpus):
    rows = language.run_language_predictions(spark, odd_corpus).collect()
    undetermined = [
        (row.doc_id, row.score) for row in rows if row.lang_pred not in SYLLABLES
    ]
    assert to_multiset(undetermined) == to_multiset(
        (doc_id, 0.0) for doc_id in (5, 6, 7, 12, None)
    )
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        read_rows(odd_corpus, "documents", "doc_id")
    )
    assert language.run_language_predictions(spark, empty_corpus).collect() == []


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = make_dataframe(spark, "documents", [(1, "words")])
    prediction = language.fit_language_model(docs_df).predict(col("text"))
    assert docs_df.select(prediction).first()[0] == ("und", 0.0)
