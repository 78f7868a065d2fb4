"""Batch tokenization with dictionary encoding, so each distinct word is processed only once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are tokenized in chunks of this size. Larger chunks have a higher share of repeated words.
SPLIT_CHUNK_BYTES = 8 * 2**20


class TokenizedTexts:
    """Texts tokenized on ASCII whitespace, with A-Z lowercased.

    ``words`` holds the distinct words. For each token in order, ``places`` holds its index into
    ``words`` and ``owners`` holds the index of its source text.
    """

    def __init__(self, texts: pa.Array):
        as_strings = pc.cast(
            texts, options=pc.CastOptions(pa.string(), allow_invalid_utf8=True)
        )
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(as_strings))
        tokens = token_lists.flatten().cast(pa.binary())
        is_nonempty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        self.count = len(texts)
        self.words = encoded.dictionary
        self.places = encoded.indices.to_numpy()
        self.owners = token_lists.value_parent_indices().filter(is_nonempty).to_numpy()

    def look_up(self, lookup: pa.RecordBatch) -> pa.RecordBatch:
        """Left-join the distinct words to ``lookup`` on ``word`` and return its other columns."""
        # Build the hash table on this chunk's words, since they are the smaller side.
        indices = pc.index_in(lookup["word"], self.words)
        rows = np.full(len(self.words), -1)
        rows[indices.drop_null().to_numpy()] = pc.indices_nonzero(
            indices.is_valid()
        ).to_numpy()
        return lookup.drop_columns("word").take(pa.array(rows, mask=rows < 0))

    def per_text(
        self, values: pa.Array, chosen: np.ndarray | slice = slice(None)
    ) -> pa.Array:
        """Map each text's tokens to ``values`` in order, optionally filtered by ``chosen``."""
        offsets = np.searchsorted(self.owners[chosen], np.arange(self.count + 1))
        return pa.ListArray.from_arrays(offsets, values.take(self.places[chosen]))
