"""Toxicity scoring with a convolutional classifier and per-language flagging thresholds.

The score depends only on the text. Model quality varies by language, so the threshold is calibrated
for each language on held-out labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    sequence,
)

from tallyhouse.functions.columns import unique_column_name
from tallyhouse.llm.text_cnn import TextCNN
from tallyhouse.llm.texts import map_text_batches
from tallyhouse.llm.training import SampleLimits, sample_labels, collect_labelled_sample
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.workspace import materialize

DEFAULT_THRESHOLD = 0.3

# Hold out one in N labelled documents so that even a small dataset has calibration data.
HOLDOUT_MODULUS = 8

# Candidate thresholds are multiples of 1 / _STEPS.
_STEPS = 100


@dataclass(frozen=True)
class ToxicityFilter:
    """A model and a table of (``language``, ``threshold``) overrides of the default threshold."""

    model: TextCNN
    thresholds: DataFrame
    default_threshold: float = DEFAULT_THRESHOLD

    def flag(
        self,
        documents: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
    ) -> DataFrame:
        """Add ``score``, per-language ``threshold`` and ``flagged`` columns.

        Null text is scored as empty, and a null language is treated as its own language. Each input
        row is returned exactly once. Existing columns with these names are overwritten.
        """
        scored = documents.withColumn("score", toxicity_score(text_column, self.model))
        return self.flag_scored(scored, language_column)

    def flag_scored(
        self, scored: DataFrame, language_column: str = "lang"
    ) -> DataFrame:
        """Like ``flag``, for rows that already have a ``score`` column."""
        temp_column = unique_column_name("_threshold", scored)
        thresholds = self.thresholds.toDF(language_column, temp_column)
        joined = lookup_join(
            scored, thresholds, [language_column], "left", nulls_equal=True
        )
        threshold = coalesce(temp_column, lit(self.default_threshold))
        new_columns = {"threshold": threshold, "flagged": col("score") >= threshold}
        return joined.withColumns(new_columns).drop(temp_column)


def fit_toxicity_filter(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    default_threshold: float = DEFAULT_THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> tuple[ToxicityFilter, DataFrame]:
    """Fit a filter and return it with the id, language and prediction of every document.

    ``labels`` has two columns: an id and a 0/1 label. The model is trained on a sample bounded by
    ``limits``, and thresholds are calibrated on the remaining labels. Each text is scored once, for
    both calibration and flagging.

    Null labels are ignored, and a document with both labels yields one example per label. With no
    labels, every text scores 0.1. Empty input gives no predictions, and other columns are ignored.
    """
    labels = labels.toDF("id", "label").dropna().distinct()
    is_holdout = F.hash("id") % HOLDOUT_MODULUS == 0
    train_labels = materialize(
        sample_labels(labels.where(~is_holdout), limits), "fitted-labels"
    )
    model = fit_toxicity_model(documents, train_labels, limits, id_column, text_column)

    score = toxicity_score(text_column, model).alias("score")
    scored = materialize(
        documents.select(id_column, language_column, score), "toxicity-scores"
    )
    calibration_labels = labels.join(broadcast(train_labels), "id", "left_anti")
    examples = lookup_join(
        scored.toDF("id", "language", "score"), calibration_labels, ["id"]
    ).drop("id")
    thresholds = materialize(
        calibrate_thresholds(examples, default_threshold), "thresholds"
    )
    toxicity_filter = ToxicityFilter(model, thresholds, default_threshold)
    return toxicity_filter, toxicity_filter.flag_scored(scored, language_column)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TextCNN:
    """Fit on a labelled sample bounded by ``limits``. Labels other than 0 and 1 raise."""
    texts, train_labels = collect_labelled_sample(
        documents, labels, limits, id_column, text_column
    )
    if not set(train_labels.tolist()) <= {0, 1}:
        raise ValueError("labels must be 0 or 1")
    return TextCNN.fit(texts, train_labels)


def toxicity_score(text: Column | str, model: TextCNN) -> Column:
    """Return the probability that each full text is toxic. Does not shuffle."""
    return map_text_batches(
        lambda texts: pa.array(model.probabilities(texts)), "double", text
    )


def calibrate_thresholds(
    examples: DataFrame, default: float = DEFAULT_THRESHOLD, min_examples: int = 10
) -> DataFrame:
    """Find the ``threshold`` that maximises F1 per ``language`` from (language, score, label) rows.

    Ties go to the threshold closest to ``default``. Languages with fewer than ``min_examples`` of
    either label are omitted. Scores are binned into a histogram first, so each window partition has
    about a hundred rows regardless of the number of examples.
    """
    histogram = (
        examples.toDF("language", "score", "label")
        .groupBy("language", floor(col("score") * _STEPS).alias("reached"))
        .agg(F.sum("label").alias("toxic"), count("*").alias("rows"))
        .withColumn("step", explode(sequence(lit(1), lit(_STEPS - 1))))
    )
    threshold_counts = histogram.groupBy("language", "step").agg(
        expr("sum(if(reached >= step, toxic, 0)) AS caught"),
        expr("sum(if(reached >= step, rows, 0)) AS flagged"),
        expr("sum(toxic) AS toxic"),
        expr("sum(rows - toxic) AS clean"),
    )
    threshold = col("step") / _STEPS
    f1 = expr("2 * caught / (flagged + toxic)")
    rank_window = Window.partitionBy("language").orderBy(
        f1.desc(), F.abs(threshold - default), "step"
    )
    return (
        threshold_counts.where(least("toxic", "clean") >= max(min_examples, 1))
        .withColumn("place", row_number().over(rank_window))
        .where("place = 1")
        .select("language", threshold.alias("threshold"))
    )
