"""Document quality classifier using ordinal regression with a cumulative logit link.

A text's score is the sum of its hashed feature weights, averaged over its words. All grades share
these weights and differ only in their increasing thresholds:
P(grade > g) = sigmoid(score - threshold[g]). The model outputs an expected grade for ranking and
the probability of reaching a minimum grade for filtering.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallyhouse.llm import arrays
from tallyhouse.llm.texts import TextBatch, map_text_batches
from tallyhouse.llm.training import (
    Adam,
    SampleLimits,
    collect_labelled_sample,
    minibatches,
    sigmoid,
)

FEATURE_BITS = 18
STEPS = 300
BATCH_SIZE = 64

_WEIGHT_RATE, _THRESHOLD_RATE = 0.25, 0.05

# Byte classes for word shape features. Lowercase letters, uppercase letters and digits form one
# class each; other ASCII bytes map to themselves.
_BYTE_CLASS = np.minimum(np.arange(256), 128).astype(np.uint64)
for _first, _last in ("az", "AZ", "09"):
    _BYTE_CLASS[ord(_first) : ord(_last) + 1] = ord(_first)


@dataclass(frozen=True)
class OrdinalModel:
    """Hashed feature weights and one threshold between each pair of adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def rate(
        self, text: Column | str, min_grade: int = 1, min_probability: float = 0.5
    ) -> Column:
        """Return a struct of ``expected_grade``, ``tail_probability`` and ``kept`` for each text.

        ``tail_probability`` is P(grade >= ``min_grade``), and ``kept`` is true if that is at least
        ``min_probability``. Texts are never truncated. A null or empty text scores 0, so its rating
        depends only on the thresholds. Duplicate rows get the same rating. No shuffle is needed.
        """
        if not 1 <= min_grade <= len(self.thresholds):
            raise ValueError(f"min_grade must be from 1 to {len(self.thresholds)}")

        def predict_batch(texts: TextBatch) -> pa.StructArray:
            prob_above = sigmoid(
                _compute_scores(self.weights, *_extract_features(texts))[:, None]
                - self.thresholds
            )
            tail_prob = prob_above[:, min_grade - 1]
            return arrays.struct_array(
                expected_grade=prob_above.sum(1),
                tail_probability=tail_prob,
                kept=tail_prob >= min_probability,
            )

        schema = (
            "struct<expected_grade: double, tail_probability: double, kept: boolean>"
        )
        return map_text_batches(predict_batch, schema, text)


def fit_ordinal_model(
    documents: DataFrame,
    ratings: DataFrame,
    grades: int,
    sample_limits: SampleLimits = SampleLimits(),
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> OrdinalModel:
    """Fit the model by maximum likelihood on rated documents, sampled up to ``sample_limits``.

    ``ratings`` has two columns: an id and a grade from 0 to ``grades - 1``. Other grades raise
    ``ValueError``. Null ratings are ignored, and each distinct rating of a document is a training
    example. Unobserved grades get a low probability. With no rated documents, all grades are
    equally likely.
    """
    texts, labels = collect_labelled_sample(
        documents, ratings, sample_limits, id_column, text_column
    )
    if grades < 2 or not np.isin(labels, range(grades)).all():
        raise ValueError(
            f"ratings must be from 0 to {grades - 1}, and there must be two grades"
        )
    return _fit(texts, labels, grades, seed)


def _fit(texts: TextBatch, labels: np.ndarray, grades: int, seed: int) -> OrdinalModel:
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    prior_cdf = np.cumsum(np.bincount(labels, minlength=grades) + 1)[:-1] / (
        len(labels) + grades
    )
    initial_thresholds = np.log(prior_cdf / (1 - prior_cdf))
    if not len(labels):
        return OrdinalModel(weights, initial_thresholds)

    # Optimise the first threshold and the logs of the gaps, so the thresholds always stay ordered.
    threshold_params = np.append(
        initial_thresholds[0], np.log(np.diff(initial_thresholds))
    )
    chunks = [_extract_features(chunk) for chunk in texts.portions()]
    lengths = np.concatenate([np.diff(offsets) for offsets, _ in chunks])
    starts = arrays.lengths_to_offsets(lengths)
    features = np.hstack([indices for _, indices in chunks])

    optimisers = Adam([weights], _WEIGHT_RATE, STEPS), Adam(
        [threshold_params], _THRESHOLD_RATE, STEPS
    )
    for batch in minibatches(len(labels), BATCH_SIZE, STEPS, seed):
        batch_features = features[:, arrays.ranges(starts[batch], lengths[batch])]
        scores = _compute_scores(
            weights, arrays.lengths_to_offsets(lengths[batch]), batch_features
        )
        score_grad, threshold_grad = _compute_gradients(
            scores, _compute_thresholds(threshold_params), labels[batch]
        )
        word_grad = np.repeat(
            score_grad / np.maximum(lengths[batch], 1), lengths[batch]
        )
        weight_grad = np.bincount(
            batch_features.ravel(),
            np.tile(word_grad, len(batch_features)),
            len(weights),
        )
        optimisers[0].step(weight_grad.astype(np.float32))
        optimisers[1].step(
            np.cumsum(threshold_grad[::-1])[::-1]
            * np.append(1, np.exp(threshold_params[1:]))
        )
    return OrdinalModel(weights, _compute_thresholds(threshold_params))


def _extract_features(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text word offsets and a ``(3, n_words)`` array of hashed feature indices.

    The features are the word itself, its shape, and whether the bigram ending at the word occurs
    more than once in the text.
    """
    words = texts.words()
    hashes = words.hashes()
    lengths = words.ends - words.starts
    word_shape = np.minimum(lengths // 4, 5).astype(np.uint64)
    for position in (words.starts, words.starts + (lengths > 1), words.ends - 1):
        word_shape = word_shape << np.uint64(8) | _BYTE_CLASS[texts.data[position]]

    bigram_ends = words.window_starts(2) + 1
    text_idx = arrays.parent_indices(words.offsets)[bigram_ends].astype(np.uint64)
    bigram_codes = arrays.factorize(
        hashes[bigram_ends - 1] * arrays.GOLDEN_GAMMA + hashes[bigram_ends] + text_idx
    )
    is_repeat = np.zeros(len(hashes), np.uint64)
    is_repeat[bigram_ends] = np.bincount(bigram_codes)[bigram_codes] > 1

    feature_hashes = hashes, arrays.mix64(word_shape), arrays.mix64(~is_repeat)
    return words.offsets, (
        np.stack(feature_hashes) >> np.uint64(64 - FEATURE_BITS)
    ).astype(np.int32)


def _compute_scores(
    weights: np.ndarray, offsets: np.ndarray, features: np.ndarray
) -> np.ndarray:
    return arrays.totals(weights[features].sum(axis=0), offsets) / np.maximum(
        np.diff(offsets), 1
    )


def _compute_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))


def _compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and threshold gradients of the mean negative log-likelihood."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_cdf = sigmoid(edges[labels] - scores)
    upper_cdf = sigmoid(edges[labels + 1] - scores)
    gap_term = 1 / np.expm1(edges[labels + 1] - edges[labels])
    lower_grad = np.bincount(labels, lower_cdf + gap_term, len(edges))
    upper_grad = np.bincount(labels + 1, upper_cdf - 1 - gap_term, len(edges))
    return (1 - lower_cdf - upper_cdf) / len(labels), (lower_grad + upper_grad)[
        1:-1
    ] / len(labels)
