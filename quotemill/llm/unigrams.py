"""A smoothed word-level unigram model, used as a baseline for language model scores.

Texts are split on ASCII whitespace, with A-Z lowercased and one EOS token per text. Given ``N``
tokens and vocabulary size ``V``, a token with count ``c`` has probability
(c + 0.5) / (N + 0.5 (V + 1)).

The vocabulary is a table of arbitrary size. The most frequent words are broadcast to the tasks, as
they would be hot keys in a join. All other words are joined to the table, so every count is exact.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    when,
)

from quotemill.llm.batches import iter_chunks, to_utf8_bytes
from quotemill.llm.words import SPLIT_CHUNK_BYTES, TokenizedTexts

# Size limit for the frequent words broadcast to the tasks.
FREQUENT_WORDS_MAX_BYTES = 16 * 2**20
TALLY_TYPE = "struct<words long, log_counts double, others array<binary>>"

_ENTRY_OVERHEAD_BYTES = 12


def word_counts(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in the corpus; the empty word represents EOS."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_chunks(batch[0], SPLIT_CHUNK_BYTES):
                tokens = TokenizedTexts(texts)
                yield pa.record_batch(
                    {"word": tokens.words, "count": np.bincount(tokens.places)}
                )
                yield pa.record_batch({"word": [b""], "count": [len(texts)]})

    partial_counts = docs.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        count_words, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def tally(tokens: TokenizedTexts, counts: pa.Array) -> pa.Array:
    """Return each text's word count, sum of smoothed log ``counts``, and words with no count."""
    is_missing = counts.is_null().to_numpy(zero_copy_only=False)
    log_counts = np.where(is_missing, 0, np.log10(counts.fill_null(0).to_numpy() + 0.5))
    columns = [
        np.bincount(tokens.owners, minlength=tokens.count),
        np.bincount(tokens.owners, log_counts[tokens.places], tokens.count).astype(
            np.float64
        ),
        tokens.per_text(tokens.words, chosen=is_missing[tokens.places]),
    ]
    return pa.StructArray.from_arrays(columns, ["words", "log_counts", "others"])


class UnigramModel:
    """A unigram model over stored `word_counts`. Texts must be tallied with ``frequent_words``."""

    def __init__(
        self, counts: DataFrame, max_frequent_bytes: int = FREQUENT_WORDS_MAX_BYTES
    ):
        bucket = floor(8 * log2("count"))
        buckets = counts.groupBy(bucket.alias("band")).agg(
            count("*").alias("kinds"),
            F.sum("count").alias("tokens"),
            F.sum(when(length("word") == 0, col("count")).otherwise(0)).alias("ends"),
            F.sum(length("word") + _ENTRY_OVERHEAD_BYTES).alias("size"),
        )
        buckets = sorted(buckets.collect(), reverse=True)
        self.tokens, vocab_size, self._ends = (
            sum(row[name] for row in buckets) for name in ("tokens", "kinds", "ends")
        )
        self._log_total = math.log10(self.tokens + 0.5 * (vocab_size + 1))
        cum_sizes = accumulate(row.size for row in buckets)
        selected = [
            row.band
            for row, size in zip(buckets, cum_sizes)
            if size <= max_frequent_bytes
        ]
        is_frequent = bucket >= min(selected, default=math.inf)
        self.frequent_words = counts.filter(is_frequent)
        self._rare = counts.filter(~is_frequent)

    def scores(self, tallies: DataFrame) -> DataFrame:
        """Compute token counts and ``base_score`` from ``tally``; ``row_no`` must be unique."""
        rare_word_stats = (
            tallies.select("row_no", explode("tally.others").alias("word"))
            .join(self._rare, "word")
            .groupBy("row_no")
            .agg(
                count("*").alias("found"),
                F.sum(log10(col("count") + 0.5)).alias("logs"),
            )
        )
        num_tokens = col("tally.words") + 1
        num_oov = F.size("tally.others") - col("found")
        log_counts = col("tally.log_counts") + col("logs") + num_oov * math.log10(0.5)
        score = log_counts + math.log10(self._ends + 0.5) - num_tokens * self._log_total
        return (
            tallies.join(rare_word_stats, "row_no", "left")
            .fillna(0, ["found", "logs"])
            .select(
                "row_no",
                num_tokens.alias("n_tokens"),
                (col("tally.words") - num_oov + min(self._ends, 1)).alias("n_known"),
                lit(self.tokens).cast("long").alias("train_tokens"),
                score.alias("base_score"),
            )
        )
