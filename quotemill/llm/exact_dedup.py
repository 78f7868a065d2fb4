"""Exact deduplication using an extendible hash index.

Texts are duplicates if they are identical after removing ASCII whitespace; null counts as empty.
Each group keeps the text with the most code points, breaking ties by smallest id, nulls last. If
rows still tie, exactly one is kept. This module uses only built-in Spark functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
)

from quotemill.llm.corpus import (
    filter_kept_rows,
    null_to_empty,
    read_documents,
    row_key,
)
from quotemill.llm.hash_index import HashIndex, content_digest
from quotemill.operators.skew import HotKeys
from quotemill.runtime import materialize, temporary_folder

WHITESPACE = " \t\n\v\f\r"


def remove_whitespace(text: Column | str) -> Column:
    """Remove all ASCII whitespace characters."""
    return reduce(
        lambda acc, char: replace(acc, lit(char)), WHITESPACE, null_to_empty(text)
    )


def find_exact_duplicates(docs: DataFrame, index: HashIndex | None = None) -> DataFrame:
    """Label each row with ``kept`` and its group's ``keep_id``, ``group_size`` and ``text_sha256``.

    Pass a persistent ``index`` to deduplicate incrementally: rows kept in earlier batches take
    precedence, and ``group_size`` is cumulative across batches. Otherwise a temporary index is
    built in shared storage for this call.
    """
    spark = docs.sparkSession
    if index is None:
        with temporary_folder(spark, "hash-index") as path:
            return find_exact_duplicates(docs, HashIndex(spark, path))
    rank = struct(
        lit(index.inserts).alias("batch"),
        (-length(null_to_empty("text"))).alias("shortness"),
        isnull("doc_id").alias("nameless"),
        "doc_id",
    )
    normalized = docs.select(
        row_key(), rank.alias("rank"), remove_whitespace("text").alias("content")
    )
    probes = materialize(
        normalized.select(
            index.key_of("content"),
            content_digest("content"),
            octet_length("content").alias("size"),
            struct("rank", "row_key", monotonically_increasing_id().alias("no")).alias(
                "row"
            ),
        )
    )
    entries = index.insert(normalized, probes).select("key", "digest", "rank", "copies")
    top_ranked = probes.groupBy("key", "digest").agg(F.min("row").alias("first"))
    groups = materialize(entries.join(top_ranked, ["key", "digest"]))
    is_kept = (col("row.rank") == col("rank")) & (col("row.no") == col("first.no"))
    return (
        HotKeys.of(probes, "key", "digest")
        .join(probes, groups)
        .select(
            "row.rank.doc_id",
            col("rank.doc_id").alias("keep_id"),
            col("copies").alias("group_size"),
            is_kept.alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "row.row_key",
        )
    )


def drop_exact_duplicates(docs: DataFrame, index: HashIndex | None = None) -> DataFrame:
    """Deduplicate documents, keeping the row that `find_exact_duplicates` selects per group."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, index))


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate group and which copy is kept."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("row_key")
