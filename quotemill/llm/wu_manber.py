"""Multi-pattern string search based on Wu and Manber (1994), vectorized with NumPy.

A cursor reads the block of bytes ending at its position. The shift table gives the distance it can
skip without missing a match. When the shift is zero, the hash of the text's suffix selects a bucket
of candidate patterns, which are verified byte for byte. The text is split into lanes with one
cursor each, so a single array operation advances thousands of cursors.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from quotemill.llm.batches import lengths_to_offsets

_LANE_BYTES = 256
# Patterns of at least this length share one table. Shorter ones would reduce every shift, so they
# are grouped into one table per power of two.
_LONG_PATTERN_BYTES = 32
_MAX_SUFFIX = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _ByteView:
    """A byte buffer supporting vectorized reads of up to eight bytes as one integer."""

    def __init__(self, content: bytes):
        self.size = len(content)
        self._padded = bytes(8) + content

    def before(self, ends: np.ndarray, num_bytes: int | np.ndarray) -> np.ndarray:
        """Read the ``num_bytes`` bytes preceding each offset in ``ends``."""
        uint64_view = np.ndarray(self.size + 1, "<u8", self._padded, strides=(1,))
        return uint64_view[ends] >> np.asarray(64 - 8 * num_bytes, np.uint64)


class _SearchTables:
    """The shift table and suffix hash buckets for patterns of similar length."""

    def __init__(
        self, buffer: _ByteView, ends: np.ndarray, pattern_ids: np.ndarray, min_len: int
    ):
        self._suffix = min(min_len, _MAX_SUFFIX)
        self._block = min(self._suffix, max(self._suffix // 2, 3), 8)
        self._bits = min(len(pattern_ids).bit_length() + 8, 24)
        max_shift = self._suffix - self._block + 1
        self._shifts = np.full(2**self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hash(buffer, ends - shift)] = shift
        hashes = self._suffix_hash(buffer, ends)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._numbers = pattern_ids[order]

    def stops(self, text: _ByteView) -> np.ndarray:
        """Return the offsets with a zero shift, where a pattern may end."""
        cursors = np.arange(self._suffix, text.size + 1, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, text.size + 1)
        candidate_ends = [cursors[:0]]
        while cursors.size:
            shifts = self._shifts[self._block_hash(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidate_ends)

    def candidates(self, text: _ByteView) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate end offsets and pattern indices, one batch per position in a bucket."""
        ends = self.stops(text)
        hashes = self._suffix_hash(text, ends)
        slots, limits = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        while (in_bucket := slots < limits).any():
            ends = ends[in_bucket]
            slots = slots[in_bucket]
            limits = limits[in_bucket]
            yield ends, self._numbers[slots]
            slots = slots + 1

    def _block_hash(self, source: _ByteView, ends: np.ndarray) -> np.ndarray:
        hashes = source.before(ends, self._block) * _HASH_MULTIPLIER >> np.uint64(
            64 - self._bits
        )
        return hashes.view(np.int64)

    def _suffix_hash(self, source: _ByteView, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(0, self._suffix, 8):
            hashes ^= source.before(ends - offset, min(self._suffix - offset, 8))
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return hashes


class PatternSet:
    """Non-empty byte patterns, indexed for finding all their occurrences in a text."""

    def __init__(self, patterns: Sequence[bytes]):
        self.lengths = np.fromiter(map(len, patterns), np.int64)
        self._store = _ByteView(b"".join(patterns))
        self._ends = lengths_to_offsets(self.lengths)[1:]
        length_bins = np.log2(np.minimum(self.lengths, _LONG_PATTERN_BYTES)).astype(int)
        groups = (
            np.flatnonzero(length_bins == bin_id) for bin_id in np.unique(length_bins)
        )
        self._tables = [
            _SearchTables(
                self._store, self._ends[ids], ids, int(self.lengths[ids].min())
            )
            for ids in groups
        ]

    def find(self, content: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, sorted by start offset."""
        text = _ByteView(content)
        matches = [np.empty((2, 0), np.int64)]
        for tables in self._tables:
            matches += [
                self._confirm(text, *batch) for batch in tables.candidates(text)
            ]
        starts, pattern_ids = np.concatenate(matches, axis=1)
        order = np.argsort(starts)
        return starts[order], pattern_ids[order]

    def _confirm(
        self, text: _ByteView, ends: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        lengths = self.lengths[pattern_ids]
        is_match = ends >= lengths
        pending, offset = np.flatnonzero(is_match), 0
        while pending.size:
            num_bytes = np.minimum(lengths[pending] - offset, 8)
            expected = self._store.before(
                self._ends[pattern_ids[pending]] - offset, num_bytes
            )
            is_match[pending] = (
                text.before(ends[pending] - offset, num_bytes) == expected
            )
            offset += 8
            pending = pending[is_match[pending] & (lengths[pending] > offset)]
        return np.stack([ends - lengths, pattern_ids])[:, is_match]
