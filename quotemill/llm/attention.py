"""A single-layer causal self-attention language model over subword ids, implemented in NumPy.

Each position attends to itself and to earlier positions in its window, with a linear distance bias
(ALiBi; Press, Smith and Lewis, 2022). With a single head, the query and key matrices are fused,
as are the value and output matrices. The softmax is class-factored: the network predicts the next
subword's class, and `SubwordClasses` gives the probability of the subword within that class.

Each text is left-padded with end-of-sequence (EOS) tokens and terminated by one. Its windows
overlap and only positions past the overlap are scored, so every subword is predicted exactly once
and always has some context.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quotemill.llm.batches import lengths_to_offsets
from quotemill.llm.subword_classes import SubwordClasses

BATCH_WINDOWS = 128
# Batches are processed in blocks of this many windows so that the arrays fit in a core's cache.
_BLOCK_WINDOWS = 64
_DISTANCE_BIAS_SLOPE = 0.25
_ADAM_BETAS = (0.9, 0.99)
# For logits below this magnitude, exp() stays well within the float32 range.
_MAX_SAFE_LOGIT = 50


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. The defaults are small enough to train on every token of a corpus."""

    width: int = 16
    window: int = 32
    overlap: int = 8
    classes: int = 64
    # Number of frequent subwords with their own embedding; the rest share one per class.
    embedded: int = 2048
    # Number of subwords tracked individually in the bigram counts for within-class probabilities.
    paired: int = 1024

    @property
    def stride(self) -> int:
        """Number of subwords scored per window."""
        return self.window - self.overlap


class AttentionModel:
    """A language model over token ids with the given corpus ``counts``. The last id is EOS.

    The untrained model approximates the smoothed unigram distribution of the counts.
    """

    def __init__(
        self, counts: np.ndarray, vocab: list[bytes], config: ModelConfig, seed: int = 0
    ):
        self.shape = config
        self.end = len(vocab)
        self.classes = SubwordClasses(counts, vocab, config.classes, config.paired)
        self._vector_rows, num_embeddings = self.classes.slots(config.embedded)
        dim = config.width
        num_classes = len(self.classes.mass)
        embed_shape = (num_embeddings, dim)
        proj_shape = (dim, dim)
        self._layout = [
            embed_shape,
            proj_shape,
            proj_shape,
            (num_classes, dim),
            (num_classes, 1),
        ]
        self._edges = lengths_to_offsets(
            [rows * columns for rows, columns in self._layout]
        )
        initial_weights = np.random.default_rng(seed).normal(0, 0.1, self._edges[-1])
        self.weights = initial_weights.astype(np.float32)
        self.weights[-num_classes:] = np.log(
            self.classes.mass / self.classes.mass.sum()
        )

    def windows(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split concatenated texts into sliding windows, each with one extra id as its last target.

        Return the windows, their numbers of non-padding targets and their text indices.
        """
        overlap = self.shape.overlap
        stride = self.shape.stride
        num_windows = lengths // stride + 1
        offsets = lengths_to_offsets(overlap + 1 + num_windows * stride)
        padded = np.full(offsets[-1], self.end, np.int32)
        shifts = offsets[:-1] + overlap + 1 - lengths_to_offsets(lengths)[:-1]
        padded[np.arange(len(ids)) + np.repeat(shifts, lengths)] = ids
        text_idx = np.repeat(np.arange(len(lengths)), num_windows)
        starts = (
            np.arange(len(text_idx)) - lengths_to_offsets(num_windows)[text_idx]
        ) * stride
        windows = sliding_window_view(padded, self.shape.window + 1)[
            offsets[text_idx] + starts
        ]
        return windows, np.minimum(lengths[text_idx] + 1 - starts, stride), text_idx

    def log_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text, including its EOS token."""
        windows, target_counts, text_idx = self.windows(ids, lengths)
        return np.bincount(text_idx, self.evaluate(windows, target_counts))

    def train(
        self, chunks: Iterable[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ) -> int:
        """Train with Adam on all windows of the text chunks and return the number of targets."""
        first_moment, second_moment, gradient = (
            np.zeros_like(self.weights) for _ in range(3)
        )
        beta1, beta2 = _ADAM_BETAS
        steps = num_targets = 0
        for ids, lengths in chunks:
            windows, target_counts, _ = self.windows(ids, lengths)
            order = np.random.default_rng(steps).permutation(len(windows))
            for batch in np.array_split(order, -(-len(order) // BATCH_WINDOWS)):
                self.evaluate(windows[batch], target_counts[batch], gradient)
                steps += 1
                # The epsilon keeps the moments of unused weights out of the slow subnormal range.
                gradient += 1e-12
                first_moment += (1 - beta1) * (gradient - first_moment)
                second_moment += (1 - beta2) * (np.square(gradient) - second_moment)
                step_size = (
                    learning_rate * (1 - beta2**steps) ** 0.5 / (1 - beta1**steps)
                )
                self.weights -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-3)
                )
            num_targets += int(target_counts.sum())
        return num_targets

    def evaluate(
        self,
        windows: np.ndarray,
        target_counts: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log probability of each window's first ``target_counts`` targets.

        If given, ``gradient`` is overwritten with the gradient of the total negative
        log-likelihood with respect to the weights.
        """
        stride = self.shape.stride
        embeddings, *params = self._parts(self.weights)
        embed_idx = self._vector_rows.take(windows[:, :-1])
        target_classes = self.classes.of.take(windows[:, -stride:])
        loss_mask = (np.arange(stride) < target_counts[:, None]).astype(
            embeddings.dtype
        )
        log_probs = self.classes.log_shares(windows[:, self.shape.overlap :])
        if gradient is not None:
            gradient.fill(0)
            _, *d_params = self._parts(gradient)
        for start in range(0, len(windows), _BLOCK_WINDOWS):
            block = slice(start, start + _BLOCK_WINDOWS)
            forward = _ForwardPass(
                params, embeddings.take(embed_idx[block], axis=0), self._mask
            )
            log_probs[block] += forward.log_probabilities(target_classes[block])
            if gradient is not None:
                d_context = forward.backward(loss_mask[block].ravel(), d_params)
                weight_idx = self._cells.take(embed_idx[block], axis=0)
                np.add.at(gradient, weight_idx.ravel(), d_context.ravel())
        return np.einsum("ws,ws->w", log_probs, loss_mask)

    @cached_property
    def _cells(self) -> np.ndarray:
        """Index of each embedding component in the flat weight array."""
        return np.arange(self._edges[1]).reshape(self._layout[0])

    @cached_property
    def _mask(self) -> np.ndarray:
        """Additive causal mask and distance bias for one block, with axes (key, window, query)."""
        positions = np.arange(self.shape.window)
        distances = positions[self.shape.overlap :] - positions[:, None, None]
        bias = np.where(distances < 0, -np.inf, -_DISTANCE_BIAS_SLOPE * distances)
        return bias.astype(np.float32).repeat(_BLOCK_WINDOWS, axis=1)

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        spans = zip(self._edges, self._edges[1:], self._layout)
        return [flat[start:stop].reshape(shape) for start, stop, shape in spans]


class _ForwardPass:
    """The forward pass over one block of windows, with activations saved for backpropagation.

    Scores are stored with the softmax axis first so that the softmax operates on long rows.
    """

    def __init__(self, params: list[np.ndarray], context: np.ndarray, mask: np.ndarray):
        self._query_key, self._value_out, self._unembed, bias = params
        # Apply the bias as a per-class factor after exp() to save a pass over all logits.
        self._bias = bias.ravel() - bias.max()
        self._priors = np.exp(self._bias)
        num_windows, seq_len, dim = context.shape
        stride = mask.shape[2]
        self._context = context
        self._current = context[:, -stride:].reshape(-1, dim)
        self._queries = (self._current @ self._query_key).reshape(
            num_windows, stride, dim
        )
        self._attention = self._against_keys(self._queries)
        is_stable = _is_softmax_stable(self._attention)
        self._attention += mask[:, :num_windows]
        if not is_stable:
            self._attention -= self._attention.max(axis=0)
        self._attention *= 1 / _exp_and_sum(
            self._attention, np.ones(seq_len, context.dtype)
        )
        self._mixed = self._over_keys(self._attention)
        self._hidden = self._mixed @ self._value_out
        self._hidden += self._current

    def log_probabilities(self, targets: np.ndarray) -> np.ndarray:
        """Return the log probability of the next token's class at each position."""
        self._classes = targets.ravel()
        self._picks = self._classes * targets.size + np.arange(targets.size)
        self._odds = self._unembed @ self._hidden.T
        if not _is_softmax_stable(self._odds):
            self._odds -= self._odds.max(axis=0)
        target_logits = self._odds.take(self._picks) + self._bias.take(self._classes)
        self._totals = _exp_and_sum(self._odds, self._priors)
        return (target_logits - np.log(self._totals)).reshape(targets.shape)

    def backward(self, loss_mask: np.ndarray, d_params: list[np.ndarray]) -> np.ndarray:
        """Accumulate parameter gradients into ``d_params`` and return the context gradient."""
        d_query_key, d_value_out, d_unembed, d_bias = d_params
        d_odds = self._odds
        d_odds *= loss_mask / self._totals
        d_odds.ravel()[self._picks] -= loss_mask / self._priors.take(self._classes)
        priors = self._priors[:, None]
        d_bias += priors * (d_odds @ loss_mask[:, None])
        d_unembed += priors * (d_odds @ self._hidden)
        d_hidden = d_odds.T @ (priors * self._unembed)
        d_value_out += self._mixed.T @ d_hidden
        d_mixed = (d_hidden @ self._value_out.T.copy()).reshape(self._queries.shape)
        d_scores = self._against_keys(d_mixed)
        d_scores -= np.einsum("kws,kws->ws", d_scores, self._attention)
        d_scores *= self._attention
        d_queries = self._over_keys(d_scores)
        d_query_key += self._current.T @ d_queries
        d_context = _to_window_major(self._attention) @ d_mixed
        d_context += _to_window_major(d_scores) @ self._queries
        d_hidden += d_queries @ self._query_key.T.copy()
        d_context[:, -d_mixed.shape[1] :] += d_hidden.reshape(d_mixed.shape)
        return d_context

    def _against_keys(self, queries: np.ndarray) -> np.ndarray:
        """Compute the dot product of each query vector with every key in its window."""
        num_windows, seq_len, _ = self._context.shape
        products = np.empty((seq_len, num_windows, queries.shape[1]), queries.dtype)
        np.matmul(
            self._context,
            np.ascontiguousarray(queries.mT),
            out=_to_window_major(products),
        )
        return products

    def _over_keys(self, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted sum of the window's key vectors for each query."""
        return (_to_window_major(weights).mT @ self._context).reshape(
            self._current.shape
        )


def _is_softmax_stable(logits: np.ndarray) -> bool:
    """Return whether softmax is numerically stable without subtracting the maximum logit."""
    return -_MAX_SAFE_LOGIT < logits.min() and logits.max() < _MAX_SAFE_LOGIT


def _exp_and_sum(logits: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Exponentiate the logits in place and return their weighted sum over the first axis."""
    np.exp(logits, out=logits)
    return (weights @ logits.reshape(len(logits), -1)).reshape(logits.shape[1:])


def _to_window_major(scores: np.ndarray) -> np.ndarray:
    return scores.transpose(1, 0, 2)
