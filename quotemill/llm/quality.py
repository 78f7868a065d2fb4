"""Document quality filtering by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two generative models represent texts as bags of hashed unigrams and bigrams: a target model fitted
on documents labelled good, and a raw model fitted on the whole corpus. A document's log weight is
its log-likelihood ratio of target to raw. Adding Gumbel noise and keeping the top k samples k
documents without replacement in proportion to their weights.

Tokens are case-sensitive runs of alphanumerics or of symbols, and consecutive repeats map to a
special token. The features therefore capture all-caps text, leftover markup and repeated words.

A null or blank text has log weight 0. Rows with a null ID are unlabelled, null labels are ignored,
and a document with several labels is good only if all are positive. Duplicate rows get the same
noise and the same result. If no document is labelled good, there is no target and all rows are kept.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, count, floor, isnotnull, log, zeroifnull

from quotemill.llm.batches import (
    lengths_to_offsets,
    apply_in_chunks,
    iter_chunks,
    sum_over_partitions,
    to_utf8_bytes,
)
from quotemill.llm.corpus import read_corpus, read_documents, uniform
from quotemill.operators.quantiles import exact_quantiles
from quotemill.operators.skew import HotKeys, KeySet
from quotemill.runtime import materialize

# Use few buckets, so that a cluster of duplicates barely affects the counts of its own n-grams.
BUCKET_BITS = 13
# Approximate maximum number of labelled documents used to fit the target model.
MAX_TARGETS = 80_000

# Additive smoothing for both models, so that rare n-grams have little effect on the weight.
_PRIOR_COUNT = 4
# Log ratios are quantised to multiples of this, so their sums are exact regardless of batching.
_RESOLUTION = 2.0**-16
_BINS_PER_LOG_UNIT = 16
_CHUNK_BYTES = 2**18
_BLANK, _WORD, _SYMBOL = range(3)
_BYTE_CLASSES = bytes(
    (
        _WORD
        if code > 127 or chr(code).isalnum()
        else _BLANK if chr(code).isspace() else _SYMBOL
    )
    for code in range(256)
)
# Tabulation hashing: one random value per byte value and position in the token (modulo 32).
_BYTE_HASHES = np.random.default_rng(0).integers(2**32, size=32 * 256, dtype=np.uint32)
_TEXT_START, _REPEAT = 1, 2
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ResamplingResult:
    """The result of resampling. Its filter is a column expression, so applying it needs no join."""

    log_ratios: np.ndarray
    threshold: float
    seed: int
    # Columns: doc_id, log_weight and sampling_key (log_weight plus Gumbel noise).
    scores: DataFrame

    def verdicts(self) -> DataFrame:
        """Return the scores of all rows with a boolean ``kept`` column."""
        return self.scores.withColumn("kept", col("sampling_key") >= self.threshold)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to rows whose sampling key meets the threshold. Also works on unseen documents."""
        sampling_key = _log_weight(col("text"), self.log_ratios) + _gumbel_noise(
            self.seed
        )
        return docs.filter(sampling_key >= self.threshold)


def resample(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    max_targets: int = MAX_TARGETS,
    seed: int = 0,
) -> ResamplingResult:
    """Sample ``size`` rows of ``docs`` that resemble those whose ``quality`` in ``labels`` is 1.

    The target model is fitted on the good documents in a training split: half of the labelled
    documents, reduced if needed to yield about ``max_targets`` good ones. ``size`` defaults to the
    value that maximises accuracy on the held-out labels.
    """
    docs = docs.select("doc_id", "text")
    labelled = materialize(
        labels.groupBy("doc_id")
        .agg(F.min(col("quality").cast("boolean").cast("int")).alias("good"))
        .filter(isnotnull("good"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", uniform(seed, "doc_id"))
    )
    num_good, min_draw = (
        labelled.filter("good = 1").agg(count("*"), F.min("draw")).first()
    )
    is_train = col("draw") <= (
        max(min(0.5, max_targets / num_good), min_draw) if num_good else 0
    )
    target_docs = KeySet(labelled.filter(is_train).filter("good = 1"), "doc_id").within(
        docs
    )
    log_ratios = _log_ratios(_count_ngrams(target_docs), _count_ngrams(docs))
    scores = materialize(
        docs.select(
            "doc_id",
            _log_weight(col("text"), log_ratios).alias("log_weight"),
            _gumbel_noise(seed).alias("noise"),
        ).selectExpr("doc_id", "log_weight", "log_weight + noise AS sampling_key")
    )
    if size is None:
        size = (
            _select_sample_size(scores, labelled.filter(~is_train))
            if num_good
            else math.inf
        )
    return ResamplingResult(log_ratios, _top_k_threshold(scores, size), seed, scores)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows selected by `resample`, with the sample size inferred from the labels."""
    return resample(docs, labels).keep(docs)


def run_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents against those labelled good and flag the sampled ones."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    return resample(docs, labels).verdicts()


def hashed_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unigram and bigram hash buckets, and the token offsets of the texts."""
    joined = b" ".join([*texts, b""])
    byte_classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.int8)
    run_starts = np.flatnonzero(np.diff(byte_classes, prepend=np.int8(-1)))
    positions = np.arange(len(joined)) - np.repeat(
        run_starts, np.diff(run_starts, append=len(joined))
    )
    byte_hashes = _BYTE_HASHES.take(
        (positions & 31) << 8 | np.frombuffer(joined, np.uint8)
    )
    is_token = byte_classes[run_starts] != _BLANK
    tokens = np.add.reduceat(byte_hashes, run_starts, dtype=np.uint32)[is_token]
    offsets = np.searchsorted(
        run_starts[is_token], lengths_to_offsets([len(text) + 1 for text in texts])
    )

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.insert(values, 0, _TEXT_START)
        shifted[offsets] = _TEXT_START
        return shifted[:-1]

    tokens[tokens == lag(tokens)] = _REPEAT
    ngrams = np.stack([tokens, lag(tokens) * _HASH_MULTIPLIER + tokens])
    return ngrams * _HASH_MULTIPLIER >> np.uint32(32 - BUCKET_BITS), offsets


def _count_ngrams(docs: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(2**BUCKET_BITS, np.int64)
        for batch in batches:
            for texts in iter_chunks(batch[0], _CHUNK_BYTES):
                buckets, _ = hashed_ngrams(texts.to_pylist())
                counts += np.bincount(buckets.ravel(), minlength=len(counts))
        return counts

    return sum_over_partitions(
        docs.select(to_utf8_bytes("text").alias("text")),
        count_partition,
        2**BUCKET_BITS,
    )


def _log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return quantised log ratios of target counts to raw counts scaled to the same total."""
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    ratios = (target_counts + _PRIOR_COUNT) / (expected + _PRIOR_COUNT)
    return np.rint(np.log(ratios) / _RESOLUTION).astype(np.int32)


def _log_weight(text: Column, log_ratios: np.ndarray) -> Column:
    def score_chunk(texts: pa.Array) -> np.ndarray:
        buckets, offsets = hashed_ngrams(texts.to_pylist())
        return (
            np.diff(lengths_to_offsets(log_ratios.take(buckets).sum(axis=0))[offsets])
            * _RESOLUTION
        )

    return apply_in_chunks(score_chunk, to_utf8_bytes(text), "double", _CHUNK_BYTES)


def _gumbel_noise(seed: int) -> Column:
    return -log(-log(uniform(seed, "text", "doc_id")))


def _select_sample_size(scores: DataFrame, held_out_labels: DataFrame) -> int:
    """Return the sample size that maximises held-out accuracy, using binned sampling keys."""
    bin_id = floor(_BINS_PER_LOG_UNIT * asinh("sampling_key"))
    binned = scores.select("doc_id", bin_id.alias("band"))
    labelled = HotKeys.of(binned, "doc_id").join(binned, held_out_labels, "left")
    bin_stats = labelled.groupBy("band").agg(
        count("*"), zeroifnull(F.sum(2 * col("good") - 1))
    )
    bins, row_counts, net_positives = np.array(
        sorted(bin_stats.collect(), reverse=True)
    ).T
    agreement = np.cumsum(net_positives)
    best_indices = np.flatnonzero(agreement == agreement.max())
    if best_indices[-1] == len(bins) - 1:
        return int(row_counts.sum())
    # Labels cannot rank cutoffs between the last good and first bad example, so use the midpoint.
    return int(
        row_counts[2 * bins > bins[best_indices[0]] + bins[best_indices[-1] + 1]].sum()
    )


def _top_k_threshold(scores: DataFrame, size: float) -> float:
    """Return a threshold that selects exactly the top ``size`` keys, without a global sort."""
    total = scores.count()
    if size >= total:
        return -math.inf
    if size <= 0:
        return math.inf
    quantile = (total - size - 0.5) / (total - 1)
    return exact_quantiles(scores, [], "sampling_key", {"cut": quantile}).first().cut
