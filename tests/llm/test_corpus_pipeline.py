import os

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, generate_text, split_words
from tests.support import assert_rows, rows_of

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "kept",
    "size",
    "tokens",
    "component_id",
    "repeats",
    "_key",
    "_verdict",
    "_salt",
]


def test_each_stage_applies_without_modifying_clean_documents(spark, frame):
    schema = ", ".join([SCHEMA, *(f"{name} int" for name in CONFLICTING_COLUMNS)])

    def make_row(doc_id, text, source="a"):
        return (
            doc_id,
            text,
            None,
            source,
            len(text or ""),
            *range(len(CONFLICTING_COLUMNS)),
        )

    def run_stage(stage_index, rows):
        result_df = corpus_pipeline.STAGES[stage_index][1](
            spark, frame(schema, rows), ""
        )
        assert stage_index == 4 or result_df.dtypes == frame(schema, []).dtypes
        return result_df

    passage = generate_text(60, "passage")
    unique_texts = [generate_text(90, "own"), generate_text(90, "other")]
    clean = [
        make_row(n, generate_text(100, n), [None, "a", "b"][n % 3]) for n in range(30)
    ]
    clean.append(make_row(None, generate_text(2_000, "no id")))
    low_quality = [make_row(40, text) for text in [*EDGE_CASE_TEXTS, "spam " * 200_000]]
    duplicates = [
        clean[0],
        make_row(50, clean[1][1]),
        make_row(51, replace_words(clean[2][1], 1, 1)),
    ]
    overlapping = [
        make_row(60, f"{unique_texts[0]}<{passage}"),
        make_row(61, f"{passage}>{unique_texts[1]}"),
    ]
    trimmed = [make_row(60, f"{unique_texts[0]}<"), make_row(61, f">{unique_texts[1]}")]

    assert_rows(
        run_stage(0, clean + low_quality + duplicates + overlapping),
        clean + duplicates + overlapping,
    )
    assert_rows(run_stage(1, clean + duplicates + overlapping), clean + overlapping)
    assert_rows(run_stage(2, clean + overlapping), clean + trimmed)

    mixed = rows_of(run_stage(3, clean[:30]))
    assert set(mixed) <= set(clean)
    word_counts = {
        s: sum(len(split_words(r[1])) for r in mixed if r[3] == s)
        for s in ("a", "b", None)
    }
    assert word_counts == {"a": 500, "b": 1_000, None: 1_500}

    # The tokenizer's whitespace marker (U+2581) decodes to a space, so it does not round-trip.
    expected = [
        (doc_id, "▁" not in (text or "")) for doc_id, text, *_ in mixed + low_quality
    ]
    assert_rows(
        run_stage(4, mixed + low_quality).select("doc_id", "round_trips"), expected
    )


@pytest.mark.parametrize("count", [0, 5])
def test_pipeline_runs_from_input_directory(spark, frame, tmp_path, count):
    rows = [(n, generate_text(100, n), "en", "a", None) for n in range(count)]
    frame(SCHEMA, rows * 2).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows(
        encoded_df.selectExpr("doc_id", "element_at(ids, -1)"),
        [(n, 2) for n in range(count)],
    )


def test_failed_run_resumes_unless_input_changed(spark, frame, tmp_path, monkeypatch):
    stage_calls = []

    def first_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs

    def second_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        if stage_calls.count("second") == 1:
            raise RuntimeError("stopped")
        return docs

    def append_document(doc_id):
        df = frame(SCHEMA, [(doc_id, "text", "en", "a", 4)])
        df.write.parquet(str(tmp_path / "documents.parquet"), mode="append")

    def run_pipeline():
        return corpus_pipeline.run(
            spark, str(tmp_path), work_dir=str(tmp_path / "work")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    append_document(1)
    with pytest.raises(RuntimeError, match="stopped"):
        run_pipeline()
    assert_rows(run_pipeline().select("doc_id"), [(1,)])
    assert stage_calls == ["first", "second", "second"]
    append_document(2)
    assert_rows(run_pipeline().select("doc_id"), [(1,), (2,)])
