"""Shared training utilities for the text classifiers: bounded sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from tallyhouse.functions.columns import quoted
from tallyhouse.llm.texts import TextBatch, utf8
from tallyhouse.sources.workspace import scratch


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a training sample."""

    rows: int = 10_000
    bytes: int = 32 << 20


def sample_labels(labels: DataFrame, limits: SampleLimits) -> DataFrame:
    """Sample up to ``limits.rows`` (``id``, ``label``) rows deterministically by hash.

    ``labels`` has two columns: an id and a numeric label. Rows with a null in either are dropped,
    and a document with several distinct labels yields one example per label.
    """
    valid_labels = labels.toDF("id", "label").dropna().distinct()
    return valid_labels.orderBy(xxhash64("id"), "label").limit(limits.rows)


def collect_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[TextBatch, np.ndarray]:
    """Collect the full texts and labels selected by ``sample_labels``, up to ``limits``."""
    texts = documents.select(
        col(quoted(id_column)).alias("id"), utf8(text_column).alias("text")
    )
    with scratch(documents.sparkSession, "sample") as store:
        examples = store(
            texts.join(broadcast(sample_labels(labels, limits)), "id")
            .where(length("text") <= limits.bytes)
            .distinct()
            .select("text", "label", xxhash64("id", "label", "text").alias("draw"))
            .withColumn("bytes", length("text"))
        )
        within_limits = (
            examples.select("draw", "bytes")
            .orderBy("draw")
            .limit(limits.rows)
            .withColumn("bytes", F.sum("bytes").over(Window.orderBy("draw")))
            .where(col("bytes") <= limits.bytes)
        )
        cutoff = within_limits.agg(F.max("draw")).first()[0]
        sample = examples.where(col("draw") <= lit(cutoff)).toArrow().sort_by("draw")
    return TextBatch.of(sample["text"]), sample["label"].to_numpy().astype(np.int64)


def minibatches(
    num_examples: int, batch_size: int, steps: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield example indices for each step, sampling without replacement within each epoch."""
    if num_examples:
        rng, batch_size = np.random.default_rng(seed), min(batch_size, num_examples)
        epochs = [
            rng.permutation(num_examples)
            for _ in range(steps * batch_size // num_examples + 1)
        ]
        yield from np.concatenate(epochs)[: steps * batch_size].reshape(
            steps, batch_size
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


class Adam:
    """In-place Adam optimiser whose learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._done = 0

    def step(self, *gradients: np.ndarray) -> None:
        rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        rate *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-4)
