"""Benchmark contamination detection using Wu-Manber multi-pattern search.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each n-gram
of ``window_words`` words in a benchmark item is a pattern. A shorter item yields one pattern, and
an item with no words yields none. The search runs within each partition, without a shuffle.

Null text has no words. Items with the same id count once, and a null id is treated as the empty
string. An empty benchmark matches nothing.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    transform,
    translate,
    xxhash64,
)

from quotemill.llm.batches import lengths_to_offsets, apply_in_chunks, to_utf8_bytes
from quotemill.llm.corpus import pack_with_row_key, read_corpus, read_documents
from quotemill.llm.wu_manber import PatternSet
from quotemill.runtime import materialize

WINDOW_WORDS = 10
# Approximate size of the patterns sent to the tasks in each pass.
BLOCK_BYTES = 64 * 2**20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_PATTERN_OVERHEAD_BYTES = 48


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct space-padded ``window`` and the ``items`` that contain it."""
    lower_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item"),
        regexp_extract_all(lower_text, lit(_WORD_PATTERN), 0).alias("words"),
    ).filter(F.size("words") > 0)
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda i: array_join(F.slice("words", i, window_words), " ")
    )
    return (
        items.select("item", explode(windows).alias("words"))
        .groupBy(concat(lit(" "), "words", lit(" ")).cast("binary").alias("window"))
        .agg(collect_set("item").alias("items"))
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``n_words``, matched word count ``n_hit`` and sorted matching ``items``.

    ``spans`` lists contiguous ranges of matched words by zero-based ``first`` and ``last`` index.
    """
    hits = col("hits")
    span_starts, span_ends = (
        sort_array(array_except(hits, transform(hits, shift)))
        for shift in (lambda i: i + 1, lambda i: i - 1)
    )
    return _search_benchmark(docs, benchmark, window_words, block_bytes).select(
        "row_key.doc_id",
        "n_words",
        F.size(hits).cast("long").alias("n_hit"),
        sort_array("items").alias("items"),
        arrays_zip(span_starts.alias("first"), span_ends.alias("last")).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that contain any benchmark window."""
    results = _search_benchmark(docs, benchmark, window_words, block_bytes)
    return results.filter(F.size("hits") == 0).select("row.*")


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each document overlaps the benchmark and which items it matches."""
    docs = read_documents(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Pack the documents with `pack_with_row_key` and add ``n_words``, ``hits`` and ``items``.

    A benchmark larger than ``block_bytes`` is split into blocks, with one pass over the documents
    per block. Later passes materialize only their matches, which are joined to the first pass.
    """
    windows = materialize(benchmark_windows(benchmark, window_words))
    size = (
        length("window")
        + octet_length(array_join("items", ","))
        + _PATTERN_OVERHEAD_BYTES
    )
    num_blocks = math.ceil((windows.agg(F.sum(size)).first()[0] or 1) / block_bytes)
    keyed_docs = pack_with_row_key(docs)

    def search_block(block_id: int) -> DataFrame:
        patterns = windows.filter(
            pmod(xxhash64("window"), num_blocks) == block_id
        ).toArrow()
        matches = _match_windows(col("row.text"), patterns)
        return keyed_docs.withColumn("found", matches).select(
            *keyed_docs.columns, "found.*"
        )

    first_pass = search_block(0)
    if num_blocks == 1:
        return first_pass
    extra_matches = None
    for block_id in range(1, num_blocks):
        matches = (
            search_block(block_id)
            .filter(F.size("hits") > 0)
            .select("row_key", "hits", "items")
        )
        extra_matches = materialize(_merge_matches(matches.distinct(), extra_matches))
    extra_matches = extra_matches.toDF("row_key", "more_hits", "more_items")
    return first_pass.join(extra_matches, "row_key", "left").withColumns(
        {
            name: coalesce(array_union(name, f"more_{name}"), name)
            for name in ("hits", "items")
        }
    )


def _merge_matches(matches: DataFrame, previous_matches: DataFrame | None) -> DataFrame:
    if previous_matches is None:
        return matches
    aggs = (
        array_distinct(flatten(collect_list(c))).alias(c) for c in ("hits", "items")
    )
    return matches.union(previous_matches).groupBy("row_key").agg(*aggs)


def _match_windows(text: Column, windows: pa.Table) -> Column:
    patterns = PatternSet(windows["window"].to_pylist())
    items = windows["items"].combine_chunks()

    def search_chunk(texts: pa.Array) -> list[tuple]:
        doc_words = [
            doc.translate(_WORD_TRANSLATION_TABLE).split() for doc in texts.to_pylist()
        ]
        # Patterns never contain a newline, so a match cannot cross a document boundary.
        lines = [b" %b \n" % b" ".join(words) for words in doc_words]
        match_starts, pattern_ids = patterns.find(b"".join(lines))
        line_offsets = lengths_to_offsets([len(line) for line in lines])
        match_bounds = np.searchsorted(match_starts, line_offsets)
        results = [(len(words), [], []) for words in doc_words]
        for i in np.flatnonzero(np.diff(match_bounds)):
            doc_slice = slice(match_bounds[i], match_bounds[i + 1])
            starts = match_starts[doc_slice] - line_offsets[i]
            hits = _word_indices_in_spans(
                lines[i], starts, starts + patterns.lengths[pattern_ids[doc_slice]]
            )
            item_ids = items.take(np.unique(pattern_ids[doc_slice])).flatten().unique()
            results[i] = (len(doc_words[i]), hits.tolist(), item_ids.to_pylist())
        return results

    return apply_in_chunks(
        search_chunk,
        to_utf8_bytes(text),
        "n_words long, hits array<int>, items array<string>",
    )


def _word_indices_in_spans(
    line: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the indices of words inside any byte span. Spans must start and end with a space."""
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" "))
    start_counts, end_counts = (
        np.bincount(np.searchsorted(spaces, boundaries), minlength=len(spaces))
        for boundaries in (starts, ends - 1)
    )
    return np.flatnonzero(np.cumsum(start_counts - end_counts))
