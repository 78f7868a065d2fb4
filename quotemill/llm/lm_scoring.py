"""Corpus scoring with a causal self-attention model trained on the corpus itself.

Texts are encoded to subword IDs once. Training runs one full epoch of local SGD: texts are
hash-partitioned into phases and shards, each task trains the model on its shard, and Spark averages
the tasks' weights after each phase.

A null or blank text is scored as a single end-of-text token. Texts are never truncated; A-Z is
lowercased and whitespace is normalised. Rows are not deduplicated for training or scoring. Without
training data, the model stays close to a uniform distribution.
"""

import math
from array import array
from collections.abc import Iterator
from copy import deepcopy
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from quotemill.llm.attention import AttentionModel, ModelConfig
from quotemill.llm.batches import (
    apply_in_chunks,
    iter_chunks,
    sum_over_partitions,
    to_utf8_bytes,
)
from quotemill.llm.corpus import in_fold, read_documents, uniform
from quotemill.llm.subword_classes import SubwordClasses
from quotemill.llm.tokenizer import Tokenizer
from quotemill.llm.unigrams import TALLY_TYPE, UnigramModel, tally, word_counts
from quotemill.llm.words import SPLIT_CHUNK_BYTES, TokenizedTexts
from quotemill.operators.skew import MAX_SPLITS
from quotemill.runtime import materialize, staged

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PHASES = 4
LEARNING_RATE = 0.02
# Target subwords per shard. Shards grow beyond this once a phase reaches MAX_SPLITS shards.
SHARD_TOKENS = 3_000_000

_WORDS_PER_CALL = 4096


class SubwordEncoder:
    """Encodes texts as packed subword IDs and unpacks them into arrays."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._id_type = np.min_scalar_type(len(tokenizer.spellings()))

    def encode(self, text: Column | str) -> Column:
        """Encode a text as packed subword IDs, tokenizing each word with a leading space."""

        def encode_chunk(texts: pa.Array) -> pa.Array:
            tokenized = TokenizedTexts(texts)
            return self.pack(tokenized, pa.nulls(len(tokenized.words), pa.binary()))

        return apply_in_chunks(
            encode_chunk, to_utf8_bytes(text), "binary", SPLIT_CHUNK_BYTES
        )

    def pack(self, tokenized: TokenizedTexts, cached_ids: pa.Array) -> pa.Array:
        """Encode texts within a task like `encode`, reusing any per-word ``cached_ids``."""
        uncached = batched(
            tokenized.words.filter(cached_ids.is_null()).to_pylist(), _WORDS_PER_CALL
        )
        encoded = pa.chunked_array(
            map(self._pack_words, uncached), pa.binary()
        ).combine_chunks()
        ids_by_word = pc.replace_with_mask(cached_ids, cached_ids.is_null(), encoded)
        return pc.binary_join(tokenized.per_text(ids_by_word), b"")

    def length(self, packed: Column) -> Column:
        """Count the subwords in an encoded text, including the end-of-text token."""
        return (F.length(packed) / self._id_type.itemsize + 1).cast("long")

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated IDs of the encoded texts and the number of IDs per text."""
        texts = packed.to_pylist()
        lengths = np.fromiter(map(len, texts), np.int64) // self._id_type.itemsize
        return np.frombuffer(b"".join(texts), self._id_type), lengths

    def groups(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Unpack a partition's ``ids`` column in chunks of bounded size."""
        return (
            self.unpack(chunk)
            for batch in batches
            for chunk in iter_chunks(batch["ids"])
        )

    def _pack_words(self, words: tuple[bytes, ...]) -> pa.Array:
        # SentencePiece adds the leading space itself.
        prefix = "" if self.tokenizer.library == "sentencepiece" else " "
        encoded = self.tokenizer.encode(
            [prefix + word.decode(errors="replace") for word in words]
        )
        return pa.array([array(self._id_type.char, ids).tobytes() for ids in encoded])


def train_model(
    encoded: DataFrame,
    encoder: SubwordEncoder,
    config: ModelConfig = ModelConfig(),
    shard_tokens: int = SHARD_TOKENS,
) -> AttentionModel:
    """Train on ``ids`` one ``phase`` at a time (1 to `PHASES`), ordering rows by ``draw``."""
    vocab = encoder.tokenizer.spellings()
    counts = _count_subwords(encoded, encoder, len(vocab))
    model = AttentionModel(counts, vocab, config)
    num_shards = min(
        max(math.ceil(counts.sum() / PHASES / shard_tokens), 1), MAX_SPLITS
    )
    shard_id = pmod(xxhash64("draw"), num_shards).cast("int")
    for phase in range(1, PHASES + 1):
        phase_df = encoded.filter(col("phase") == phase).select("ids", "draw")
        sharded = phase_df.repartitionById(num_shards, shard_id).sortWithinPartitions(
            "draw"
        )
        learning_rate = LEARNING_RATE * (PHASES + 1 - phase) / PHASES
        model.weights = _train_and_average_weights(
            sharded.select("ids"), encoder, model, learning_rate
        )
    model.classes.learn_pairs(_count_pairs(encoded, encoder, model.classes))
    return model


def log10_probability(
    ids: Column, encoder: SubwordEncoder, model: AttentionModel
) -> Column:
    """Return the model's log10 probability of a text encoded by `SubwordEncoder.encode`."""

    def score_chunk(packed: pa.Array) -> np.ndarray:
        return model.log_probabilities(*encoder.unpack(packed)) / math.log(10)

    return apply_in_chunks(score_chunk, ids, "double")


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    tokenizer: Tokenizer,
    config: ModelConfig = ModelConfig(),
    shard_tokens: int = SHARD_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then compute a ``score`` for every row.

    ``n_subwords`` is the number of predictions in the score. ``n_tokens``, ``n_known``,
    ``train_tokens`` and ``base_score`` come from a word-unigram baseline fitted on the same rows.
    """
    encoder = SubwordEncoder(tokenizer)
    input_df = docs.select(
        "doc_id",
        "text",
        held_out.eqNullSafe(True).alias("held_out"),
        uniform(seed, "doc_id", "text").alias("draw"),
    )
    with staged(word_counts(input_df.filter(~col("held_out")))) as counts:
        baseline = UnigramModel(counts)
        features = _tally_and_encode(col("text"), encoder, baseline.frequent_words)
        prepared = input_df.withColumn("read", features).select(
            monotonically_increasing_id().alias("row_no"),
            "doc_id",
            "held_out",
            "draw",
            "read.*",
            when(col("held_out"), 0)
            .otherwise(ceil(col("draw") * PHASES))
            .alias("phase"),
        )
        with staged(prepared, "phase") as encoded:
            model = train_model(
                encoded.filter("phase > 0"), encoder, config, shard_tokens
            )
            scored = encoded.select(
                "row_no",
                "doc_id",
                "held_out",
                log10_probability(col("ids"), encoder, model).alias("score"),
                encoder.length(col("ids")).alias("n_subwords"),
            )
            baseline_scores = baseline.scores(encoded)
            columns = [
                "doc_id",
                "held_out",
                *baseline_scores.columns[1:],
                "score",
                "n_subwords",
            ]
            return materialize(scored.join(baseline_scores, "row_no").select(columns))


def run_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on 80% of them."""
    docs = read_documents(spark, data_dir)
    return score_corpus(docs, in_fold(5, remainder=1), Tokenizer(VOCABULARY))


def _tally_and_encode(
    text: Column, encoder: SubwordEncoder, frequent_words: DataFrame
) -> Column:
    """Compute ``tally`` and ``ids`` in one tokenization pass, pre-encoding the frequent words."""
    encoded = frequent_words.withColumn(
        "ids", encoder.encode(col("word").cast("string"))
    ).toArrow()
    lookup = pa.record_batch(
        [column.combine_chunks() for column in encoded], encoded.column_names
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        tokenized = TokenizedTexts(texts)
        matches = tokenized.look_up(lookup)
        fields = [
            tally(tokenized, matches["count"]),
            encoder.pack(tokenized, matches["ids"]),
        ]
        return pa.StructArray.from_arrays(fields, ["tally", "ids"])

    return apply_in_chunks(
        extract_features,
        to_utf8_bytes(text),
        f"tally {TALLY_TYPE}, ids binary",
        SPLIT_CHUNK_BYTES,
    )


def _count_subwords(
    encoded: DataFrame, encoder: SubwordEncoder, vocab_size: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(vocab_size + 1, np.int64)
        for ids, lengths in encoder.groups(batches):
            counts += np.append(np.bincount(ids, minlength=vocab_size), len(lengths))
        return counts

    return sum_over_partitions(encoded.select("ids"), count_partition, vocab_size + 1)


def _count_pairs(
    encoded: DataFrame, encoder: SubwordEncoder, classes: SubwordClasses
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return classes.count_pairs(encoder.groups(batches))

    return sum_over_partitions(
        encoded.select("ids"), count_partition, classes.pair_shape
    )


def _train_and_average_weights(
    shards: DataFrame,
    encoder: SubwordEncoder,
    model: AttentionModel,
    learning_rate: float,
) -> np.ndarray:
    """Train a model copy per partition and average the copies, weighted by training data size."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_model = deepcopy(model)
        train_size = local_model.train(encoder.groups(batches), learning_rate)
        return np.append(local_model.weights.astype(np.float64), 1) * train_size

    sums = sum_over_partitions(shards, train_partition, len(model.weights) + 1)
    return (sums[:-1] / sums[-1]).astype(np.float32) if sums[-1] else model.weights
