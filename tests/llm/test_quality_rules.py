import base64
import random

import pytest

from tallyhouse.llm.quality_rules import (
    CompressionBand,
    QualityRules,
    assess_quality,
    drop_low_quality,
    fit_compression_bands,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_quality_counts,
    generate_text,
)
from tests.support import assert_rows, get_executed_plan, rows_of

COUNT_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def make_base64_noise(num_lines):
    """Return synthetic, Base64-encoded random bytes."""
    return base64.encodebytes(
        random.Random(num_lines).randbytes(57 * num_lines)
    ).decode()


def make_counting_text(num_words):
    """Return highly compressible text with no repeated word trigrams."""
    return " ".join(
        f"https://example.org/catalogue/item/{number}" for number in range(num_words)
    )


def assess_texts(frame, texts, rules=QualityRules()):
    documents = frame(DOCUMENT_SCHEMA, list(enumerate(texts)))
    return documents.select("doc_id", assess_quality("text", rules).alias("v")).select(
        "doc_id", "v.*"
    )


def test_counts_match_python_reference(frame):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab é#\n\n\t", k=rng.randint(0, 400))) for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(150_000, 1),
        "x" * 700_000,
        "a b c a b c",
        "a b",
        "c",
    ]
    expected = [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows(assess_texts(frame, texts).select("doc_id", *COUNT_COLUMNS), expected)


def test_reports_rejection_reason_for_each_quality_issue(frame):
    reasons = {
        None: "few_words",
        generate_text(49, 1): "few_words",
        (generate_text(40, 1) + "\n") * 3: "repeated_words",
        make_counting_text(300): "repetitive",
        make_base64_noise(200): "incompressible",
        make_counting_text(300) + make_base64_noise(150): "odd_chunks",
        generate_text(3_000, 1) + make_base64_noise(30): None,
    } | {
        generate_text(num_words, num_words): None
        for num_words in (50, 100, 300, 2_000, 8_000, 100_000)
    }
    expected = [
        (doc_id, reason is None, reason)
        for doc_id, reason in enumerate(reasons.values())
    ]
    assert_rows(
        assess_texts(frame, reasons).select("doc_id", "kept", "reason"), expected
    )


def test_compression_thresholds_depend_on_text_length(frame):
    rules = QualityRules(
        bands=(CompressionBand(0, 0, 9), CompressionBand(2_000, 0.9, 9))
    )
    result_df = assess_texts(
        frame, [generate_text(250, 1), generate_text(500, 1)], rules
    )
    assert_rows(result_df.select("doc_id", "reason"), [(0, None), (1, "repetitive")])
    with pytest.raises(ValueError, match="start at 0"):
        QualityRules(bands=(CompressionBand(10, 0, 1),))


def test_fitted_bands_reject_outliers_for_their_length(frame):
    typical_texts = [generate_text(620, seed) for seed in range(60)]
    # A synthetic navigation menu. Its many duplicates must not skew the fitted bands.
    menu = "-->| ".join(generate_text(360, "menu").split())
    rare_length_menu = "-->| ".join(generate_text(60, "menu").split())
    texts = [
        *typical_texts[:40],
        *[menu] * 200,
        *EDGE_CASE_TEXTS,
        rare_length_menu,
        generate_text(100_000, 1),
    ]
    rules = fit_compression_bands(
        frame("text string, band int, verdict int", [(t, 1, None) for t in texts])
    )

    eval_texts = [menu, rare_length_menu, *typical_texts[40:]]
    assert assess_texts(frame, eval_texts).where("NOT kept").isEmpty()
    rejected_df = assess_texts(frame, eval_texts, rules).where("NOT kept")
    assert_rows(rejected_df.select("doc_id", "reason"), [(0, "repetitive")])
    assert fit_compression_bands(frame(DOCUMENT_SCHEMA, [])) == QualityRules()


def test_chunks_cover_end_of_text(frame):
    result_df = assess_texts(
        frame, ["a" * 1_023, "a" * 1_024, generate_text(20, 1)[:50] + "a" * 1_024, None]
    )
    expected = [(0, 0, 0), (1, 1, 1), (2, 2, 2), (3, 0, 0)]
    assert_rows(result_df.select("doc_id", "n_chunks", "n_low_chunks"), expected)


def test_filter_preserves_duplicate_rows_and_columns_with_colliding_names(frame):
    schema = f"{DOCUMENT_SCHEMA}, kept boolean, _verdict string"
    valid_row = (None, generate_text(80, 1), False, "mine")
    filtered_df = drop_low_quality(
        frame(schema, [valid_row, valid_row, (2, None, True, None)])
    )
    assert rows_of(filtered_df) == [valid_row, valid_row]
    plan = get_executed_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert drop_low_quality(frame(schema, [])).isEmpty()
