"""The second factor of a class-factored softmax (Goodman, 2001): P(subword | class).

The network then only has to predict a few classes instead of the full vocabulary. Within-class
probabilities are estimated from corpus counts, both as unigrams and conditioned on each frequent
preceding subword. If a class is rarely or never seen after a subword, the estimates back off to the
unigram probabilities, so no subword has zero probability.
"""

from collections.abc import Iterable

import numpy as np

from quotemill.llm.batches import lengths_to_offsets

# Pseudocount: the weight of a class's unigram prior, in observations after a given subword.
_PRIOR_COUNT = 4


class SubwordClasses:
    """Class assignments for token ids, built from corpus ``counts``. The last id is the EOS token.

    Subwords are sorted by ``spellings``, so each class holds subwords with similar prefixes. ``of``
    maps each id to its class, and ``mass`` holds the smoothed count of each class. Bigrams are
    counted individually for the ``paired`` most frequent subwords, and by class for the rest.
    """

    def __init__(
        self, counts: np.ndarray, spellings: list[bytes], classes: int, paired: int
    ):
        self._counts = counts + 0.5
        self.of = _partition_into_classes(self._counts[:-1], spellings, classes)
        self.mass = np.bincount(self.of, self._counts)
        self._log_shares = np.log(self._counts / self.mass[self.of])
        self._slots, num_slots = self.slots(paired)
        self.pair_shape = (num_slots, num_slots)
        self._log_lifts = None

    def slots(self, top_k: int) -> tuple[np.ndarray, int]:
        """Map the ``top_k`` most frequent ids to dedicated slots and the rest to per-class slots.

        Returns the slot of each id and the total number of slots.
        """
        top_ids = np.argsort(-self._counts, kind="stable")[:top_k]
        slots = len(top_ids) + self.of
        slots[top_ids] = np.arange(len(top_ids))
        return slots, len(top_ids) + len(self.mass)

    def count_pairs(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Count slot bigrams over batches of texts, with each text delimited by EOS tokens."""
        bigram_counts = np.zeros(self.pair_shape, np.int64)
        for ids, lengths in batches:
            slots = np.insert(
                self._slots.take(ids), lengths_to_offsets(lengths), self._slots[-1]
            )
            np.add.at(
                bigram_counts.ravel(), slots[:-1] * len(bigram_counts) + slots[1:], 1
            )
        return bigram_counts

    def learn_pairs(self, bigram_counts: np.ndarray) -> None:
        """Condition the probabilities on the previous subword, using counts from `count_pairs`."""
        num_slots = len(bigram_counts)
        membership = np.zeros((num_slots, len(self.mass)))
        membership[self._slots, self.of] = 1
        prior = np.bincount(self._slots, np.exp(self._log_shares), num_slots)
        scaled = np.divide(
            bigram_counts, prior, out=np.zeros(bigram_counts.shape), where=prior > 0
        )
        lifts = (scaled + _PRIOR_COUNT) / (
            bigram_counts @ membership @ membership.T + _PRIOR_COUNT
        )
        self._log_lifts = np.log(lifts).astype(np.float32)

    def log_shares(self, sequences: np.ndarray) -> np.ndarray:
        """Return the within-class log probability of every id except the first in each row."""
        log_probs = self._log_shares.take(sequences[:, 1:])
        if self._log_lifts is not None:
            slots = self._slots.take(sequences)
            log_probs += self._log_lifts.take(
                slots[:, :-1] * len(self._log_lifts) + slots[:, 1:]
            )
        return log_probs


def _partition_into_classes(
    mass: np.ndarray, spellings: list[bytes], num_classes: int
) -> np.ndarray:
    """Partition the sorted subwords into classes of similar mass, with a separate class for EOS."""
    order = np.array(sorted(range(len(spellings)), key=spellings.__getitem__))
    midpoints = (np.cumsum(mass[order]) - mass[order] / 2) / mass.sum()
    bins = np.full(len(spellings) + 1, num_classes - 1)
    bins[order] = midpoints * (num_classes - 1)
    return np.unique(bins, return_inverse=True)[1]
