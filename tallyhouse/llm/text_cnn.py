"""A small convolutional text classifier, implemented and trained in NumPy.

Each word vector is the sum of two hashed embeddings, one for the word and one for its stem. The
model applies convolution filters of several widths, global max pooling and a logistic output layer.
Max pooling means that a phrase gives the same signal regardless of the length of the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallyhouse.llm import arrays
from tallyhouse.llm.texts import TextBatch
from tallyhouse.llm.training import Adam, minibatches, sigmoid

EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6
STEM_BYTES = 4
MAX_EMBEDDINGS = 1 << 16
STEPS = 300
BATCH_SIZE = 64

_RATE, _EMBEDDING_RATE = 0.04, 0.05
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_WORDS_PER_STEP = 1 << 13

# Cap each hash's term frequency per text so that repeated lines do not dominate the counts.
_MAX_TERM_FREQUENCY = 3

# Selects the window inputs of each filter. Narrow filters are zero-padded to the maximum width.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM)
    < EMBEDDING_DIM * np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)


@dataclass(frozen=True)
class TextCNN:
    """A binary text classifier. Row ``i`` of ``embeddings`` corresponds to ``hashes[i]``.

    The vocabulary only includes hashes that occur in multiple training texts, so a rare word cannot
    collide with a toxic one. Out-of-vocabulary hashes and padding share the last, all-zero row.
    """

    hashes: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    readout: np.ndarray
    readout_bias: np.ndarray

    @classmethod
    def fit(cls, texts: TextBatch, labels: np.ndarray, seed: int = 0) -> TextCNN:
        """Minimise log loss on 0/1 labels. With no training examples, every text scores 0.1."""
        base_rate = (labels.sum() + 0.1) / (len(labels) + 1)
        hashes, counts, pos_counts = _count_hashes(texts, labels)
        model = cls._untrained(pd.Index(hashes), base_rate, np.random.default_rng(seed))
        if len(hashes):
            # Exclude each text's own counts from its training features to avoid target leakage.
            leave_one_out = [
                _compute_wilson_features(
                    hashes, counts - tf, pos_counts - label * tf, base_rate
                )
                for label in (0, 1)
                for tf in range(1, _MAX_TERM_FREQUENCY + 1)
            ]
            model._train(
                texts,
                labels,
                np.reshape(leave_one_out, (2, _MAX_TERM_FREQUENCY, -1, 2)),
                seed,
            )
            model.embeddings[:, :2] = _compute_wilson_features(
                hashes, counts, pos_counts, base_rate
            )
        return model

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return the probability of label 1 for each text. Long texts are convolved in chunks."""
        offsets, token_ids = self._rows(texts)
        pooled = np.full((len(self.filters), len(texts)), -np.inf, np.float32)
        for start in range(0, offsets[-1], _WORDS_PER_STEP):
            stop = min(start + _WORDS_PER_STEP, offsets[-1])
            windows = _sliding_windows(
                self._vectors(token_ids[:, start : stop + _MAX_KERNEL_WIDTH - 1])
            )[: stop - start]
            first, last = np.searchsorted(offsets, [start + 1, stop]) - [1, 0]
            starts = np.maximum(offsets[first:last] - start, 0)
            chunk_max = np.maximum.reduceat(self.filters @ windows.T, starts, axis=1)
            pooled[:, first:last] = np.maximum(pooled[:, first:last], chunk_max)
        return self._read_out(pooled)[1]

    @classmethod
    def _untrained(
        cls, hashes: pd.Index, base_rate: float, rng: np.random.Generator
    ) -> TextCNN:
        embeddings = rng.normal(0, 0.01, (len(hashes) + 1, EMBEDDING_DIM))
        embeddings[-1] = embeddings[:, :2] = 0
        weights = (
            embeddings,
            rng.normal(0.2, 0.3, _KERNEL_MASK.shape) * _KERNEL_MASK,
            np.zeros(len(_KERNEL_MASK)),
            np.full(len(_KERNEL_MASK), 0.2),
            np.array([np.log(base_rate / (1 - base_rate))]),
        )
        return cls(hashes, *(array.astype(np.float32) for array in weights))

    def _train(
        self,
        texts: TextBatch,
        labels: np.ndarray,
        wilson_features: np.ndarray,
        seed: int,
    ) -> None:
        chunks = [self._rows(chunk) for chunk in texts.portions()]
        lengths = np.concatenate([np.diff(offsets) for offsets, _ in chunks])
        starts = arrays.lengths_to_offsets(lengths)
        all_token_ids = np.hstack([token_ids for _, token_ids in chunks])
        term_freqs = np.hstack([_term_frequencies(*chunk)[0] for chunk in chunks])
        dense_params = [self.filters, self.filter_bias, self.readout, self.readout_bias]
        optimiser = Adam(dense_params, _RATE, STEPS)

        for batch in minibatches(len(labels), BATCH_SIZE, STEPS, seed):
            word_indices = arrays.ranges(starts[batch], lengths[batch])
            token_ids, word_labels = all_token_ids[:, word_indices], np.repeat(
                labels[batch], lengths[batch]
            )
            vectors = self._vectors(token_ids)
            for channel in (0, 1):
                vectors[:, channel] = wilson_features[
                    word_labels,
                    term_freqs[channel, word_indices] - 1,
                    token_ids[channel],
                    channel,
                ]
            windows = _sliding_windows(vectors)
            feature_maps, offsets = self.filters @ windows.T, arrays.lengths_to_offsets(
                lengths[batch]
            )
            spans = zip(offsets, offsets[1:])
            max_indices = np.stack(
                [start + feature_maps[:, start:end].argmax(1) for start, end in spans],
                1,
            )
            hidden, probability = self._read_out(
                np.take_along_axis(feature_maps, max_indices, 1)
            )

            # Max pooling only backpropagates to the argmax window.
            grad_logits = ((probability - labels[batch]) / len(batch)).astype(
                np.float32
            )
            grad_pooled = np.outer(self.readout, grad_logits) * (hidden > 0)
            grad_vectors = (grad_pooled[..., None] * self.filters[:, None]).reshape(
                -1, EMBEDDING_DIM
            )
            positions = np.minimum(
                max_indices[..., None] + np.arange(_MAX_KERNEL_WIDTH), offsets[-1] - 1
            ).ravel()
            for active_ids in token_ids[:, positions]:
                np.subtract.at(
                    self.embeddings[:, 2:],
                    active_ids,
                    _EMBEDDING_RATE * grad_vectors[:, 2:],
                )
            self.embeddings[-1] = 0
            grad_filters = (
                np.einsum("ft,fti->fi", grad_pooled, windows[max_indices])
                * _KERNEL_MASK
            )
            optimiser.step(
                grad_filters,
                grad_pooled.sum(1),
                hidden @ grad_logits,
                grad_logits.sum(keepdims=True),
            )

    def _rows(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return text offsets and embedding indices of words and stems, padded around each text."""
        offsets, hashes = _word_hashes(texts)
        token_ids = np.full(
            (2, offsets[-1] + _MAX_KERNEL_WIDTH * len(texts)), -1, np.int32
        )
        positions = (
            np.arange(offsets[-1])
            + _MAX_KERNEL_WIDTH * arrays.parent_indices(offsets)
            + _MAX_KERNEL_WIDTH
            - 1
        )
        token_ids[:, positions] = self.hashes.get_indexer(hashes.ravel()).reshape(2, -1)
        return offsets + _MAX_KERNEL_WIDTH * np.arange(len(offsets)), token_ids

    def _vectors(self, token_ids: np.ndarray) -> np.ndarray:
        return self.embeddings.take(token_ids[0], axis=0) + self.embeddings.take(
            token_ids[1], axis=0
        )

    def _read_out(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias[:, None], 0)
        return hidden, sigmoid(
            self.readout.astype(np.float64) @ hidden + self.readout_bias
        )


def _word_hashes(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return text offsets and a two-row array of word hashes (even) and stem hashes (odd).

    Words are runs of letters, digits and non-ASCII characters. ASCII letters are lowercased.
    """
    lowered = texts.lowered()
    data = lowered.data
    words = lowered.runs(
        (data - np.uint8(97) < 26) | (data - np.uint8(48) < 10) | (data >= 128)
    )
    low_bit = np.uint64(1)
    return words.offsets, np.stack(
        [words.hashes() & ~low_bit, words.hashes(STEM_BYTES) | low_bit]
    )


def _term_frequencies(
    offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's frequency in its text and the flat indices of first occurrences per text.

    Frequencies are capped at ``_MAX_TERM_FREQUENCY``.
    """
    text_indices = arrays.parent_indices(offsets).astype(np.uint64)
    codes = arrays.factorize(
        (values.astype(np.uint64) + text_indices * arrays.GOLDEN_GAMMA).ravel()
    )
    term_freqs = np.minimum(np.bincount(codes), _MAX_TERM_FREQUENCY).astype(np.int8)[
        codes
    ]
    return term_freqs.reshape(values.shape), np.unique(codes, return_index=True)[1]


def _count_hashes(
    texts: TextBatch, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary hashes with their counts in all texts and in positive texts."""
    chunk_stats = [(np.zeros(0, np.uint64), np.zeros(0, np.int8), np.zeros(0, bool))]
    text_offset = 0
    for chunk in texts.portions():
        offsets, hashes = _word_hashes(chunk)
        term_freqs, first_indices = _term_frequencies(offsets, hashes)
        is_positive = np.tile(
            labels[text_offset + arrays.parent_indices(offsets)] == 1, len(hashes)
        )
        chunk_stats.append(
            (
                hashes.take(first_indices),
                term_freqs.take(first_indices),
                is_positive[first_indices],
            )
        )
        text_offset += len(chunk)
    hashes, term_freqs, is_positive = map(np.concatenate, zip(*chunk_stats))
    codes, hashes = pd.factorize(hashes)
    doc_freqs = np.bincount(codes)
    vocab_indices = np.argsort(-doc_freqs, kind="stable")[
        : min(MAX_EMBEDDINGS, np.sum(doc_freqs > 1))
    ]
    counts = np.bincount(codes, term_freqs)
    pos_counts = np.bincount(codes, term_freqs * is_positive)
    return hashes[vocab_indices], counts[vocab_indices], pos_counts[vocab_indices]


def _compute_wilson_features(
    hashes: np.ndarray, counts: np.ndarray, pos_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute the first two embedding columns: one for words, one for stems.

    Each value is the amount by which the Wilson lower bound of a hash's positive rate exceeds the
    base rate. Max pooling backpropagates to one window per text, so with random initialisation
    alone a filter would rarely find the few predictive words.
    """
    counts = np.maximum(counts, 1)
    pos_counts = np.clip(pos_counts, 0, counts)
    z_squared = 4.0
    margin = np.sqrt(
        z_squared * (pos_counts * (counts - pos_counts) / counts + z_squared / 4)
    )
    lower_bound = (pos_counts + z_squared / 2 - margin) / (counts + z_squared)
    features = np.zeros((len(hashes) + 1, 2), np.float32)
    features[np.arange(len(hashes)), hashes & np.uint64(1)] = np.maximum(
        lower_bound - base_rate, 0
    )
    return features


def _sliding_windows(vectors: np.ndarray) -> np.ndarray:
    """Return the flattened window of vectors starting at each position, zero-padded at the end."""
    padded = np.append(
        vectors, np.zeros((_MAX_KERNEL_WIDTH - 1) * EMBEDDING_DIM, np.float32)
    )
    return np.lib.stride_tricks.sliding_window_view(padded, _KERNEL_MASK.shape[1])[
        ::EMBEDDING_DIM
    ].copy()
