"""Test the attention model's normalization, causality and training, and the unigram baseline."""

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotemill.llm import lm_scoring
from quotemill.llm.attention import AttentionModel, ModelConfig
from quotemill.llm.subword_classes import SubwordClasses
from quotemill.llm.tokenizer import Tokenizer
from quotemill.llm.unigrams import UnigramModel, tally, word_counts
from quotemill.llm.words import TokenizedTexts
from quotemill.runtime import materialize
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    make_dataframe,
    get_ids_and_texts,
    make_edge_case_documents,
    generate_text,
    read_rows,
)

TINY_SHAPE = ModelConfig(width=4, window=5, overlap=2, classes=3, embedded=2, paired=3)


@pytest.fixture
def model():
    tiny_model = AttentionModel(
        np.array([5.0, 1, 0, 3]), [b"b", b"a", b"c"], TINY_SHAPE
    )
    tiny_model.weights = np.random.default_rng(1).normal(
        0, 0.7, len(tiny_model.weights)
    )
    tiny_model.classes.learn_pairs(
        tiny_model.classes.count_pairs([pack_sequences([0, 0, 1], [], [0, 0, 0])])
    )
    return tiny_model


def pack_sequences(*seqs):
    return np.array([token for seq in seqs for token in seq], int), np.array(
        list(map(len, seqs))
    )


def to_rounded_multiset(rows):
    return to_multiset((*row[:5], float(f"{row[5]:.7g}")) for row in rows)


def test_overlapping_windows_score_each_token_and_eos_once(model):
    sequences = [[], [0, 1, 2], [2, 1, 0, 0, 1, 2, 1], [1, 1]]
    windows, target_counts, seq_ids = model.windows(*pack_sequences(*sequences))
    for seq_id, sequence in enumerate(sequences):
        targets = [
            windows[i, 3 : 3 + target_counts[i]]
            for i in np.flatnonzero(seq_ids == seq_id)
        ]
        assert list(np.concatenate(targets)) == [*sequence, model.end]
    assert list(windows[seq_ids == 2][1]) == [2, 1, 0, 0, 1, 2]


def test_continuation_probabilities_sum_to_one(model):
    windows = np.array(
        [[0, 2, 1, *continuation] for continuation in product(range(4), repeat=3)]
    )
    assert np.exp(model.evaluate(windows, np.full(64, 3))).sum() == pytest.approx(1)


@pytest.mark.parametrize("scale", [3, 10, 100])
def test_large_weights_do_not_overflow_scores_or_gradients(model, scale):
    model.weights[:-3] *= scale
    model.weights = model.weights.astype(np.float32)
    gradient = np.zeros_like(model.weights)
    windows = np.array(
        [[0, 2, 1, *continuation] for continuation in product(range(4), repeat=3)]
    )
    scores = model.evaluate(windows, np.full(64, 3), gradient)
    assert np.isfinite([*scores, *gradient]).all()
    assert np.exp(scores).sum() == pytest.approx(1, rel=1e-4)


def test_bigram_counts_include_eos_and_do_not_cross_sequences():
    classes = SubwordClasses(np.array([4.0, 3, 3]), [b"a", b"b"], classes=2, paired=3)
    counts = classes.count_pairs(
        [pack_sequences([0, 1, 0, 1], []), pack_sequences([0, 0, 1])]
    )
    assert (
        counts[:3, :3].tolist() == [[1, 3, 0], [1, 0, 2], [2, 0, 1]]
        and counts.sum() == 10
    )
    classes.learn_pairs(counts)
    (prob,) = np.exp(classes.log_shares(np.array([[0, 1]]))[0])
    assert prob == pytest.approx((3 + 4 * 3.5 / 8) / (4 + 4))


@pytest.mark.parametrize("paired", [0, 5, 100])
def test_within_class_probabilities_sum_to_one_after_any_subword(paired):
    ids = np.random.default_rng(0).zipf(1.5, 2000) % 25
    counts = np.append(np.bincount(ids, minlength=30), 1)
    classes = SubwordClasses(counts, [b"%d" % n for n in range(30)], 4, paired)
    classes.learn_pairs(classes.count_pairs([pack_sequences(ids)]))
    for prev_id in range(31):
        probs = np.exp(classes.log_shares(np.array([[prev_id, n] for n in range(31)])))
        assert probs.min() > 0 and np.bincount(
            classes.of, probs.ravel()
        ) == pytest.approx(1)


def test_scores_are_causal_and_independent_of_batching(model):
    windows = np.array([[0, 2, 1, 0, 1, 1], [0, 2, 1, 0, 3, 2], [3, 2, 1, 0, 1, 1]])
    original, suffix_changed, prefix_changed = model.evaluate(windows, np.full(3, 1))
    assert original == pytest.approx(suffix_changed) != prefix_changed
    sequences = [[0, 1] * 700, [], [2, 0, 0, 1]]
    unbatched_scores = [
        model.log_probabilities(*pack_sequences(seq))[0] for seq in sequences
    ]
    assert model.log_probabilities(*pack_sequences(*sequences)) == pytest.approx(
        unbatched_scores
    )


def test_gradient_matches_finite_differences(model):
    windows, target_counts, _ = model.windows(
        *pack_sequences([0, 1, 2, 2, 0, 1, 0], [], [1])
    )
    gradient = np.zeros_like(model.weights)
    weights = model.weights
    model.evaluate(windows, target_counts, gradient)

    def loss(step):
        model.weights = weights + step
        return -model.evaluate(windows, target_counts).sum()

    expected = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(expected, abs=1e-6)


def test_baseline_matches_brute_force_and_all_rows_are_scored(spark, corpus):
    rows = lm_scoring.run_model_scores(spark, corpus).collect()
    expected = brute_force.compute_unigram_scores(
        read_rows(corpus, "documents", "doc_id", "text")
    )
    assert to_rounded_multiset(rows) == to_rounded_multiset(expected)
    assert all(
        -math.inf < row.score < 0 and row.n_subwords >= row.n_tokens for row in rows
    )


@pytest.mark.parametrize("frequent_bytes", [0, 300])
def test_baseline_is_independent_of_broadcast_vocabulary_size(spark, frequent_bytes):
    texts = [
        (n, text)
        for n, (_, text) in enumerate(get_ids_and_texts(make_edge_case_documents()))
    ]
    train_df = make_dataframe(
        spark, "documents", [t for t in texts if not brute_force.in_fold(t[0], 5, 1)]
    )
    baseline = UnigramModel(materialize(word_counts(train_df)), frequent_bytes)
    frequencies = dict(baseline.frequent_words.collect())
    tokenized = TokenizedTexts(pa.array([(text or "").encode() for _, text in texts]))
    tallies = tally(
        tokenized,
        pa.array(map(frequencies.get, tokenized.words.to_pylist()), pa.int64()),
    )
    tallies_df = spark.createDataFrame(
        pa.table({"row_no": range(len(texts)), "tally": tallies})
    )
    scores = baseline.scores(tallies_df).collect()
    rows = [(n, brute_force.in_fold(n, 5, 1), *rest) for n, *rest in scores]
    assert to_rounded_multiset(rows) == to_rounded_multiset(
        brute_force.compute_unigram_scores(texts)
    )


def test_shard_averaged_model_learns_word_order_unlike_baseline(spark):
    words = "one two three four five six seven".split()
    ordered_texts = [
        " ".join(words[(n + i) % 7] for i in range(1500)) for n in range(400)
    ]
    shuffled_text = " ".join(random.Random(0).sample(ordered_texts[0].split(), 1500))
    docs_df = make_dataframe(
        spark, "documents", [(-1, shuffled_text), *enumerate(ordered_texts)]
    )
    tokenizer = Tokenizer(lm_scoring.VOCABULARY)
    scored_df = lm_scoring.score_corpus(
        docs_df, col("doc_id") <= 0, tokenizer, shard_tokens=80_000
    )
    shuffled, ordered = scored_df.filter("held_out").orderBy("doc_id").collect()
    assert shuffled.base_score == pytest.approx(ordered.base_score)
    assert shuffled.score < ordered.base_score < 4 * ordered.score


def test_model_outperforms_baseline_on_held_out_documents(spark, larger_tables):
    held_out_df = lm_scoring.run_model_scores(spark, larger_tables).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


@pytest.mark.parametrize("name", [lm_scoring.VOCABULARY, "piece_bpe_32k.model"])
def test_encoder_matches_tokenizer_without_truncation(spark, name):
    encoder = lm_scoring.SubwordEncoder(Tokenizer(name))
    texts = ["", generate_text(1, 5000, "south")]
    docs_df = make_dataframe(spark, "documents", enumerate(texts))
    encoded = (
        docs_df.select("doc_id", encoder.encode("text")).orderBy("doc_id").toArrow()
    )
    ids, lengths = encoder.unpack(encoded[1].combine_chunks())
    (expected,) = Tokenizer(name).encode(
        [texts[1] if name.endswith("model") else f" {texts[1]}"]
    )
    assert (list(ids), list(lengths)) == (expected, [0, len(expected)])
