"""Near-duplicate detection with SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``r`` only if some 64-bit value is within
``ceil(r / 2)`` of both. Each distinct fingerprint is therefore exploded into all variants in its
Hamming ball of that radius, and a single shuffle on the variant co-locates all similar
fingerprints. The number of fingerprints per variant is bounded by the size of the ball, regardless
of how many duplicates the corpus contains.

Null or blank texts have fingerprint zero and are linked like any other. A text shorter than one
shingle is treated as a single shingle. Rows with a null id belong to their component but do not
determine its ``component_id``, which is null only if every id in the component is null.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    first,
    isnull,
    lower,
    lpad,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh64_intdigest

from quotemill.functions.folds import constant_array
from quotemill.llm.batches import apply_in_chunks, to_utf8_bytes
from quotemill.llm.corpus import filter_kept_rows, read_documents, row_key
from quotemill.operators.components import connected_components
from quotemill.operators.skew import HotKeys
from quotemill.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    """

    def hash_text(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, 64
        )
        majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
        return np.packbits(majority).view(np.int64).item()

    def hash_batch(texts: pa.Array) -> list[int]:
        return [hash_text(content) for content in texts.to_pylist()]

    return apply_in_chunks(hash_batch, to_utf8_bytes(text), "long")


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build edges that connect all distinct ``fingerprint`` values within ``max_distance``.

    Instead of generating all pairs that share a variant, each fingerprint is linked to the one
    nearest that variant, which is at least as close to it as the match it would have paired with.
    """
    masks = constant_array(_hamming_ball_masks(radius=(max_distance + 1) // 2), "long")
    simhash = col("fingerprint")
    variants = fingerprints.select(simhash, explode(masks).alias("mask")).select(
        simhash, simhash.bitwiseXOR(col("mask")).alias("variant")
    )
    nearest_first = Window.partitionBy("variant").orderBy(
        _hamming_distance(simhash, col("variant")), simhash
    )
    collisions = variants.select(
        first(simhash).over(nearest_first).alias("hub"), simhash
    )
    pairs = collisions.filter(col("hub") != simhash).distinct()
    return pairs.filter(_hamming_distance(col("hub"), simhash) <= max_distance)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the minimum id in its component.

    ``kept`` is true for exactly one row per connected component, which has that minimum id.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id",
            row_key(),
            monotonically_increasing_id().alias("row_no"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    id_is_null = isnull("doc_id").alias("nameless")
    sort_key = struct(id_is_null, "doc_id", "row_key.content", "row_no")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("head"))
    )
    components = connected_components(link_similar_fingerprints(distinct, max_distance))
    members = materialize(
        distinct.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        ).select(
            "fingerprint",
            "head",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = materialize(
        members.groupBy("component").agg(F.min("head").alias("head"))
    )
    labels = HotKeys.of(members, "component").join(
        members.drop("head"), representatives
    )
    return (
        HotKeys.of(fingerprints, "fingerprint")
        .join(fingerprints, labels)
        .select(
            "doc_id",
            "fingerprint",
            col("head.doc_id").alias("component_id"),
            (col("head.row_no") == col("row_no")).alias("kept"),
            "row_key",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates."""
    return filter_kept_rows(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by SimHash, formatting fingerprints as 16 hexadecimal digits."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex, "component_id", "kept")


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return all signed 64-bit masks with at most ``radius`` bits set."""
    bits = [2**position for position in range(63)] + [-(2**63)]
    return [
        sum(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]


def _hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))
