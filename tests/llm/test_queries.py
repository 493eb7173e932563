"""Validate reports on full tables against SQL, Python references and held-out labels."""

import os
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import queries, queries_sql, tokens
from tests.llm.corpus import reference_quality_counts, split_words
from tests.support import assert_matches_sql, assert_rows, data_dir, rows_of


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        rows_of(queries.read_table(spark, folder, "documents").select("doc_id", "text"))
    )


@pytest.mark.parametrize(
    "name", ["near_duplicate_classes", "nearest_vectors", "url_verdicts"]
)
def test_report_matches_reference_sql(spark, folder, name):
    report = getattr(queries, name)(spark, folder)
    assert_matches_sql(report, getattr(queries_sql, name.upper()), folder)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_token_digests_match_sentencepiece(spark, folder, texts):
    tokenizer = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{tokens.DEFAULT_MODEL}"
    )
    expected = []
    for doc_id, ids in zip(texts, tokenizer.encode(list(texts.values()), add_eos=True)):
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    assert_rows(queries.token_round_trip(spark, folder), expected)


def test_shards_contain_each_document_exactly_once(spark, folder, texts):
    shards = queries.hilbert_shards(spark, folder)
    encoded = zip(texts, map(str.encode, texts.values()))
    expected_metadata = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    ]
    assert_rows(shards.select("doc_id", "size", "text_crc32"), expected_metadata)
    expected_positions = [
        divmod(row_index, len(texts) // 8) for row_index in range(len(texts))
    ]
    assert_rows(shards.select("shard", "slot"), expected_positions)


def test_quality_rules_match_reference_counts_and_retain_high_quality_documents(
    spark, folder, texts
):
    verdicts = queries.quality_verdicts(spark, folder)
    expected = [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in texts.items()
    ]
    assert_rows(verdicts.select(verdicts.columns[:7]), expected)
    high_quality_df = queries.read_table(spark, folder, "labels").where("quality = 1")
    assert (
        verdicts.join(high_quality_df, "doc_id").where("kept = base_failed").isEmpty()
    )


def test_mix_is_within_one_document_of_each_source_target(spark, folder, texts):
    mix = queries.source_mix(spark, folder)
    sizes = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert_rows(mix.select("doc_id", "size"), sizes.items())
    source_totals = mix.groupBy("source", "target").agg({"taken": "sum", "size": "max"})
    assert sum(row["target"] for row in source_totals.collect()) == pytest.approx(
        sum(sizes.values())
    )
    assert source_totals.where("abs(`sum(taken)` - target) >= `max(size)`").isEmpty()


# About one in fifteen documents labelled toxic contains no detectable insult.
@pytest.mark.parametrize(
    ("report", "decision", "rare_label", "least_f1"),
    [
        (queries.quality_grades, "NOT kept", "quality = 0", 0.95),
        (queries.toxicity_scores, "predicted = 1", "toxic = 1", 0.9),
    ],
)
def test_classifiers_exceed_minimum_f1_on_held_out_rows(
    spark, report, decision, rare_label, least_f1
):
    folder = data_dir("sf0.1")
    predictions_df = report(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        rows_of(predictions_df.where("held_out").selectExpr(decision, rare_label))
    )
    true_positives = confusion_matrix[True, True]
    errors = confusion_matrix[True, False] + confusion_matrix[False, True]
    assert 2 * true_positives / (2 * true_positives + errors) > least_f1
