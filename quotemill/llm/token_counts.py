"""Token counting with a cache keyed by content digest and tokenizer digest.

Corpus digests are joined to the cached counts. Cache misses are deduplicated, encoded and appended
to the cache, and every row then reads its count from the cache. Duplicate texts are therefore
encoded once, and recounting a corpus that has grown only encodes the new texts.

Null text is treated as empty, and invalid UTF-8 bytes as the replacement character. Every row gets
a count regardless of its id. The cache remains valid after an interrupted or repeated append.
"""

from collections.abc import Callable
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, regexp_replace, sha2, trim, unhex

from quotemill.files import Folder
from quotemill.llm.batches import apply_in_chunks, to_utf8_bytes
from quotemill.llm.corpus import null_to_empty, read_documents
from quotemill.llm.tokenizer import Tokenizer
from quotemill.operators.skew import HotKeys, KeySet
from quotemill.runtime import materialize, temporary_folder

VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
# A task clears its in-memory cache of per-word token counts once it exceeds this size.
_CACHE_MAX_BYTES = 96 * 2**20
_CACHE_ENTRY_BYTES = 100
_WORDS_PER_CALL = 4096


class TokenCountCache:
    """A persistent token count cache under ``path``, partitioned by tokenizer version."""

    def __init__(self, spark: SparkSession, path: str, tokenizer: Tokenizer):
        self._spark = spark
        self._tokenizer = tokenizer
        self._folder = Folder(spark, f"{path}/tokenizer={tokenizer.version}")

    def entries(self) -> DataFrame:
        """Read this tokenizer's cached ``digest`` and ``n_tokens`` rows, without deduplicating."""
        schema = "digest binary, n_tokens long"
        paths = [self._folder.path] if self._folder.exists() else []
        return self._spark.read.schema(schema).parquet(*paths)

    def count(self, docs: DataFrame) -> DataFrame:
        """Return ``n_bytes`` and ``n_tokens`` for each row, encoding and storing cache misses."""
        contents = docs.select(
            "doc_id",
            octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
            self._normalised(null_to_empty("text")).alias("content"),
        ).withColumn("digest", unhex(sha2("content", 256)))
        doc_digests = materialize(contents.drop("content"))
        requested = KeySet(doc_digests, "digest")
        # For a small batch, filter the cache before joining to avoid shuffling all of it.
        prune = requested.or_all().within
        missing = KeySet(
            requested.values.join(prune(self.entries()), "digest", "anti"), "digest"
        )
        if missing.size:
            self._append(contents.select("digest", "content"), missing)
        cached = prune(self.entries()).join(requested.values, "digest")
        counts = materialize(cached.dropDuplicates(["digest"]))
        with_counts = HotKeys.of(doc_digests, "digest").join(doc_digests, counts)
        return with_counts.select("doc_id", "n_bytes", "n_tokens")

    def _append(self, contents: DataFrame, missing: KeySet) -> None:
        # With few misses, filter before the shuffle. Otherwise distinct texts are shuffled once.
        distinct = missing.or_all().within(contents).dropDuplicates(["digest"])
        misses = distinct.join(missing.values, "digest", "left_semi")
        counts = misses.select(
            "digest", token_count("content", self._tokenizer).alias("n_tokens")
        )
        counts.write.mode("append").parquet(self._folder.path)

    def _normalised(self, text: Column) -> Column:
        """Normalize whitespace only if the tokenizer drops it, so the count is unaffected."""
        if not self._tokenizer.drops_white_space:
            return text
        return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def token_count(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Count the tokens in a full text, bypassing the persistent cache."""
    return apply_in_chunks(make_token_counter(tokenizer), to_utf8_bytes(text), "long")


def make_token_counter(tokenizer: Tokenizer) -> Callable[[pa.Array], list[int]]:
    """Create a token counter for a task, memoized per word if words encode independently."""
    return (
        _PerWordTokenCounter(tokenizer)
        if tokenizer.drops_white_space
        else _TokenCounter(tokenizer)
    )


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens for all documents with a fresh cache, and flag those over the context limit."""
    with temporary_folder(spark, "token-counts") as path:
        cache = TokenCountCache(spark, path, Tokenizer(VOCABULARY))
        counts = cache.count(read_documents(spark, data_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


class _TokenCounter:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __call__(self, texts: pa.Array) -> list[int]:
        return self._lengths(texts.to_pylist())

    def _lengths(self, texts: list[bytes] | tuple[bytes, ...]) -> list[int]:
        encoded = self._tokenizer.encode(
            [text.decode(errors="replace") for text in texts]
        )
        return [len(ids) for ids in encoded]


class _PerWordTokenCounter(_TokenCounter):
    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._memo: dict[bytes, int] = {}
        self._memo_bytes = 0

    def __call__(self, texts: pa.Array) -> list[int]:
        if self._memo_bytes > _CACHE_MAX_BYTES:
            self._memo, self._memo_bytes = {}, 0
        words_per_text = [text.split() for text in texts.to_pylist()]
        uncached_words = set(chain.from_iterable(words_per_text)).difference(self._memo)
        for batch in batched(uncached_words, _WORDS_PER_CALL):
            self._memo.update(zip(batch, self._lengths(batch)))
            self._memo_bytes += sum(map(len, batch)) + len(batch) * _CACHE_ENTRY_BYTES
        return [sum(map(self._memo.__getitem__, words)) for words in words_per_text]
