"""Tests for the quality and toxicity classifiers, using synthetic low-quality text and insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.quality_classifier import fit_ordinal_model
from tallyhouse.llm.text_cnn import TextCNN
from tallyhouse.llm.texts import TextBatch
from tallyhouse.llm.toxicity import calibrate_thresholds, fit_toxicity_filter
from tallyhouse.llm.training import SampleLimits, collect_labelled_sample
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows, rows_of

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ["grobnak", "Snivelwort", "blorfed", "blorfing"]


def make_graded_text(seed):
    """Return a text and its grade from 0 to 3. Lower grades have more corrupted words."""
    rng, grade = random.Random(seed), seed % 4
    words = generate_text(rng.randint(150, 300), seed).split()
    return " ".join(w + "###" * (rng.random() < (3 - grade) / 4) for w in words), grade


def make_text_with_phrase(seed, phrase):
    rng = random.Random(seed)
    words = generate_text(rng.randint(5, 200), seed).split()
    words.insert(rng.randint(0, len(words)), phrase)
    return " ".join(words)


def test_sample_respects_limits_without_truncating_texts(frame):
    texts = [generate_text(20, seed) for seed in range(200)]
    docs_df = frame(DOCUMENT_SCHEMA, list(enumerate(texts)) * 2)
    labels_df = frame(
        LABEL_SCHEMA,
        [(n, n) for n in range(100)] * 2 + [(None, 1), (150, None), (999, 1)],
    )
    for limits in (SampleLimits(rows=30), SampleLimits(bytes=1_000)):
        sample, labels = collect_labelled_sample(docs_df, labels_df, limits)
        remaining_bytes = limits.bytes - len(sample.data)
        assert len(labels) == limits.rows or 0 <= remaining_bytes < max(
            len(text.encode()) for text in texts
        )
        assert sample.to_arrow().to_pylist() == [
            texts[label].encode() for label in labels
        ]


def test_ordinal_model_predicts_grades_of_held_out_texts(frame):
    rows = [(doc_id, *make_graded_text(doc_id)) for doc_id in range(800)]
    docs_df = frame(f"{DOCUMENT_SCHEMA}, label int", rows)
    model = fit_ordinal_model(
        docs_df, docs_df.where("doc_id < 600")["doc_id", "label"], 4
    )
    assert (np.diff(model.thresholds) > 0).all()

    predictions = rows_of(
        docs_df.where("doc_id >= 600").select("label", model.rate("text", 2))
    )
    assert (
        np.mean(
            [abs(rating["expected_grade"] - grade) for grade, rating in predictions]
        )
        < 0.25
    )
    assert (
        np.mean([rating["kept"] == (grade >= 2) for grade, rating in predictions])
        > 0.95
    )

    edge_cases_df = frame(
        "text string", [*EDGE_CASE_TEXTS, generate_text(150_000, 1)]
    ).select(model.rate("text", 3))
    ratings = [rating for (rating,) in rows_of(edge_cases_df)]
    assert all(0 <= rating["expected_grade"] <= 3 for rating in ratings)
    assert ratings[0] == ratings[1] and ratings[-1]["kept"]


def test_ordinal_model_with_missing_data_or_out_of_range_labels(frame):
    docs_df = frame(DOCUMENT_SCHEMA, [(1, "some text"), (2, None)])
    model = fit_ordinal_model(frame(DOCUMENT_SCHEMA, []), frame(LABEL_SCHEMA, []), 3)
    assert_rows(docs_df.select(model.rate("text")["expected_grade"]), [(1.0,), (1.0,)])
    null_text_model = fit_ordinal_model(docs_df, frame(LABEL_SCHEMA, [(2, 0)]), 3)
    assert_rows(
        docs_df.select(null_text_model.rate("text")["kept"]), [(False,), (False,)]
    )
    with pytest.raises(ValueError, match="from 0 to 2"):
        fit_ordinal_model(docs_df, frame(LABEL_SCHEMA, [(1, 3)]), 3)


def test_cnn_learns_toxic_phrase_made_of_benign_words():
    phrases = ["rotten egg", "egg rotten", "egg", "rotten"]
    texts = [make_text_with_phrase(seed, phrases[seed % 4]) for seed in range(1_200)]
    labels = (np.arange(1_200) % 4 == 0).astype(int)
    model = TextCNN.fit(TextBatch.of(pa.array(texts[:1_000])), labels[:1_000])
    predictions = model.probabilities(TextBatch.of(pa.array(texts[1_000:]))) >= 0.5
    assert np.mean(predictions == labels[1_000:]) > 0.95


def test_cnn_learns_repeated_insult_from_two_positive_examples():
    def make_text(seed, word):
        return " ".join(
            make_text_with_phrase(10 * seed + part, word) for part in range(3)
        )

    labels = np.array([1, 1] + [0] * 38 + [1, 0] * 50)
    texts = [
        make_text(seed, "grobnak" if label else "") for seed, label in enumerate(labels)
    ]
    model = TextCNN.fit(TextBatch.of(pa.array(texts[:40])), labels[:40])
    predictions = model.probabilities(TextBatch.of(pa.array(texts[40:]))) >= 0.3
    assert np.mean(predictions == labels[40:]) > 0.95


def test_flags_insults_at_any_position_in_held_out_texts(frame):
    rows = [
        (
            n,
            make_text_with_phrase(n, "fine" if n % 5 else INSULTS[n % 4] + "!"),
            "xy"[n % 2],
            int(n % 5 == 0),
        )
        for n in range(1_000)
    ]
    rows += [
        (None, text, None, 0)
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(100_000, 1)]
    ]
    rows += [
        (None, f"{generate_text(100_000, 1)} GROBNAK", "z", 1),
        (None, "blorfed", "z", 1),
    ]
    docs_df = frame(f"{DOCUMENT_SCHEMA}, lang string, label int", rows)
    labels_df = docs_df.where("doc_id < 700").select("doc_id", "label")
    toxicity_filter, predictions_df = fit_toxicity_filter(docs_df, labels_df)
    flagged_df = toxicity_filter.flag(docs_df)
    assert flagged_df.columns == [*docs_df.columns, "score", "threshold", "flagged"]
    assert flagged_df.where(
        "int(flagged) != label OR NOT score BETWEEN 0 AND 1"
    ).isEmpty()
    expected = [(doc_id, lang, bool(label)) for doc_id, _, lang, label in rows]
    assert_rows(predictions_df.select("doc_id", "lang", "flagged"), expected)


def test_toxicity_filter_without_labels_or_documents(frame):
    schema = f"{DOCUMENT_SCHEMA}, lang string, score string, _threshold int"
    docs_df = frame(schema, [(1, "text", None, "mine", 7)])
    toxicity_filter, _ = fit_toxicity_filter(docs_df, frame(LABEL_SCHEMA, [(1, None)]))
    expected = (1, "text", None, pytest.approx(0.1), 7, 0.3, False)
    assert rows_of(toxicity_filter.flag(docs_df)) == [expected]
    _, predictions_df = fit_toxicity_filter(
        frame(schema, []), frame(LABEL_SCHEMA, [(1, 1)])
    )
    assert predictions_df.isEmpty()


def test_calibrates_threshold_per_language(frame):
    def make_examples(language, clean_score, toxic_score, count=20):
        return [(language, clean_score, 0), (language, toxic_score, 1)] * count

    rows = (
        make_examples("shy", 0.02, 0.125)
        + make_examples("bold", 0.555, 0.9)
        + make_examples(None, 0.1, 0.9)
    )
    rows += make_examples("rare", 0.6, 0.9, count=3)
    thresholds_df = calibrate_thresholds(
        frame("lang string, score double, label int", rows)
    )
    assert_rows(thresholds_df, [("shy", 0.12), ("bold", 0.56), (None, 0.3)])
