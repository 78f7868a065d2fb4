"""Brute-force reference implementations of the operators, for small inputs."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | None, pattern: str = WHITESPACE_TOKEN_PATTERN) -> list[str]:
    return re.findall(
        pattern, re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def in_fold(doc_id: int | None, num_folds: int, remainder: int) -> bool:
    return (
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == remainder
    )


def simhash(text: str | None) -> int:
    tokens = words(text)
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_connected_components(
    fingerprints: set[int], max_distance: int
) -> dict[int, int]:
    """Map each fingerprint to the smallest member of its component, comparing all pairs."""
    component_ids = {}
    for root in sorted(fingerprints):
        frontier = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in frontier:
            neighbors = [
                v
                for v in fingerprints
                if (v ^ node).bit_count() <= max_distance and v not in component_ids
            ]
            component_ids.update(dict.fromkeys(neighbors, root))
            frontier += neighbors
    return component_ids


def find_near_duplicates(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    component_ids = find_connected_components(
        {fingerprint for _, fingerprint in fingerprints}, 2
    )
    doc_ids_by_component = defaultdict(set)
    for doc_id, fingerprint in fingerprints:
        doc_ids_by_component[component_ids[fingerprint]].add(doc_id)
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                doc_ids_by_component[component_ids[fingerprint]] - {None}, default=None
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def compute_contamination(
    docs: list[tuple], benchmark_items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return each document's id, token count, and sorted matching positions and benchmark ids."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        tokens = words(text, WORD_TOKEN_PATTERN)
        for i in range(max(len(tokens) - ngram_size + 1, 1) if tokens else 0):
            ngram_index[tuple(tokens[i : i + ngram_size])].add(
                "" if item_id is None else str(item_id)
            )
    lengths = {len(ngram) for ngram in ngram_index}
    results = []
    for doc_id, text in docs:
        tokens = words(text, WORD_TOKEN_PATTERN)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for i in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tuple(tokens[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    matched_item_ids |= item_ids
        results.append(
            (doc_id, len(tokens), sorted(matched_positions), sorted(matched_item_ids))
        )
    return results


def compute_unigram_scores(docs: list[tuple]) -> list[tuple]:
    rows = [
        (doc_id, in_fold(doc_id, 5, 1), [*words(text), None]) for doc_id, text in docs
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for t in tokens
            ),
        )
        for doc_id, held_out, tokens in rows
    ]
