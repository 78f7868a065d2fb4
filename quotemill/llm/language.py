"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014) counts the distinct
character n-grams, up to length `MAX_ORDER`, that two texts share, normalised so that
self-similarity is 1. The one-vs-rest regression uses a Nystrom approximation over a small set of
landmark texts. The normal equations are summed across partitions, and the solution is converted to
per-n-gram weights, so scoring a batch of texts takes a single matrix multiplication.

Texts are lowercased and never truncated. Null texts and texts without letters are classified as
``und`` with score 0, as are all texts if there was no training data. Training ignores rows with a
null ``lang`` and deduplicates examples. Ties are broken by language sort order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, broadcast, col, isnotnull, when

from quotemill.llm.batches import apply_in_chunks, sum_over_partitions, to_utf8_bytes
from quotemill.llm.corpus import in_fold, read_documents, uniform
from quotemill.operators.keyed import get_top_n_per_key
from quotemill.runtime import materialize, create_small_dataframe

UNDETERMINED = "und"
MAX_ORDER = 4
# Number of bits used for n-gram feature hashing.
HASH_BITS = 16
LANDMARKS = 256
# Approximate maximum number of training examples sampled per language.
MAX_EXAMPLES = 5_000
# Limit the label count, because the model takes 256 KB per language and is shipped to every task.
MAX_LANGUAGES = 512
RIDGE = 0.01

_BATCH_TEXTS = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one weight per hashed n-gram and language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and its regression ``score``, clipped to [0, 1]."""

        def classify(texts: pa.Array) -> list[tuple[str, float]]:
            results = []
            for batch in batched(texts.to_pylist(), _BATCH_TEXTS):
                scores = vectorize_ngrams(batch) @ self.weights
                predictions = zip(
                    batch, scores.argmax(axis=1), scores.max(axis=1).clip(0, 1)
                )
                results += [
                    (
                        (self.languages[label], float(score))
                        if content
                        else (UNDETERMINED, 0.0)
                    )
                    for content, label, score in predictions
                ]
            return results

        text_bytes = to_utf8_bytes(when(_has_letter(text), text))
        return apply_in_chunks(classify, text_bytes, "lang_pred string, score double")


def vectorize_ngrams(texts: tuple[bytes, ...]) -> np.ndarray:
    """Return an L2-normalised n-gram presence vector per text; the kernel is their dot product."""
    vectors = np.empty((len(texts), 2**HASH_BITS), np.float32)
    for vector, content in zip(vectors, texts):
        present = _ngram_presence(content)
        np.multiply(present, np.float32(np.count_nonzero(present) ** -0.5), out=vector)
    return vectors


def fit_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    landmarks: int = LANDMARKS,
    ridge: float = RIDGE,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``.

    Training uses a seeded sample of up to about ``max_examples`` texts per language.
    """
    labelled = docs.filter(isnotnull("lang") & _has_letter(col("text"))).select(
        "lang", to_utf8_bytes("text").alias("text"), uniform(seed, "text").alias("draw")
    )
    counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return LanguageModel([UNDETERMINED], np.zeros((2**HASH_BITS, 1), np.float32))
    counts.sort()
    sampling_rates = create_small_dataframe(
        docs.sparkSession,
        [
            (lang, label, max_examples / count)
            for label, (lang, count) in enumerate(counts)
        ],
        "lang string, label int, rate double",
    )
    sampled = labelled.join(broadcast(sampling_rates), "lang").filter("draw < rate")
    examples = materialize(sampled.select("label", "text", "draw").distinct())
    landmark_bits = _choose_landmarks(examples, max(landmarks // len(counts), 1))
    products = _normal_equations(examples, landmark_bits, len(counts))
    basis = _unpack_landmarks(landmark_bits)
    system = products[:, : len(landmark_bits)] + ridge * (basis @ basis.T)
    coefficients = np.linalg.lstsq(
        system, products[:, len(landmark_bits) :], rcond=1e-10
    )[0]
    return LanguageModel(
        [lang for lang, _ in counts], basis.T @ coefficients.astype(np.float32)
    )


def run_language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, remainder=2)
    prediction = fit_language_model(docs.filter(~held_out)).predict(col("text"))
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select("doc_id", "held_out", "guess.*")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _ngram_presence(content: bytes) -> np.ndarray:
    words = (
        content.translate(_LETTER_TRANSLATION_TABLE)
        .decode(errors="replace")
        .lower()
        .split()
    )
    code_points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), "<u4")
    present = np.zeros(2**HASH_BITS, bool)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for order in range(MAX_ORDER):
        hashes = (hashes[:-1] + code_points[order:]) * _HASH_MULTIPLIER
        present[(hashes >> np.uint32(32 - HASH_BITS)).astype(np.intp)] = True
    return present


def _choose_landmarks(examples: DataFrame, per_language: int) -> np.ndarray:
    """Collect each language's first examples as bitsets, whose size is independent of the text."""

    def to_bitsets(texts: pa.Array) -> list[bytes]:
        return [
            np.packbits(_ngram_presence(content)).tobytes()
            for content in texts.to_pylist()
        ]

    landmark_keys = get_top_n_per_key(
        examples.select("label", "draw"), ["label"], ["draw"], per_language, "no"
    )
    landmarks_df = examples.join(broadcast(landmark_keys), ["label", "draw"])
    rows = landmarks_df.select(
        "label", "no", apply_in_chunks(to_bitsets, col("text"), "binary")
    ).collect()
    return np.stack([np.frombuffer(bits, np.uint8) for _, _, bits in sorted(rows)])


def _unpack_landmarks(landmark_bits: np.ndarray) -> np.ndarray:
    vectors = np.unpackbits(landmark_bits, axis=1).astype(np.float32)
    vectors /= np.sqrt(vectors.sum(axis=1, keepdims=True))
    return vectors


def _normal_equations(
    examples: DataFrame, landmark_bits: np.ndarray, num_languages: int
) -> np.ndarray:
    """Return [K'K | K'Y] for the example-landmark kernel matrix K and the one-hot labels Y."""
    shape = (len(landmark_bits), len(landmark_bits) + num_languages)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape)
        basis = _unpack_landmarks(landmark_bits)
        for batch in batches:
            for start in range(0, len(batch), _BATCH_TEXTS):
                chunk = batch.slice(start, _BATCH_TEXTS)
                kernels = (
                    vectorize_ngrams(chunk["text"].to_pylist()) @ basis.T
                ).astype(np.float64)
                one_hot_labels = chunk["label"].to_numpy()[:, None] == np.arange(
                    num_languages
                )
                total += kernels.T @ np.hstack([kernels, one_hot_labels])
        return total

    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    return sum_over_partitions(examples.coalesce(num_partitions), sum_products, shape)
