import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.mixing import cycling_weights, mix_sources
from tallyhouse.llm.texts import word_count
from tests.llm.corpus import generate_text
from tests.support import assert_rows, rows_of

DOCUMENT_SIZE_SCHEMA = "doc_id long, source string, words long"
WEIGHT_SCHEMA = "source string, weight double"
MAX_DOCUMENT_WORDS = 30


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: one source dominates, and another is too small for its weight."""
    rng = random.Random(1)
    sources = (
        ["hot"] * 1_000
        + ["even"] * 300
        + [None] * 300
        + ["tiny"] * 10
        + ["unlisted"] * 50
    )
    return [
        (doc_id, source, rng.randint(1, MAX_DOCUMENT_WORDS))
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def weights():
    return {"hot": 1.0, "even": 2.0, None: 1.5, "tiny": 3.0}


@pytest.fixture(scope="module")
def mix(frame, rows, weights):
    return mix_sources(
        frame(DOCUMENT_SIZE_SCHEMA, rows),
        frame(WEIGHT_SCHEMA, weights.items()),
        col("words"),
    )


def test_sources_reach_targets_after_redistributing_small_source_shortfall(mix, rows):
    budget = sum(size for *_, size in rows)
    tiny_capacity = 3 * sum(size for _, source, size in rows if source == "tiny")
    budget_per_weight = (budget - tiny_capacity) / 4.5
    targets = {
        "hot": budget_per_weight,
        "even": 2 * budget_per_weight,
        None: 1.5 * budget_per_weight,
        "tiny": tiny_capacity,
        "unlisted": 0,
    }

    shares = mix.shares()
    assert_rows(shares.select("doc_id", "source", "size"), rows)
    assert shares.where("taken NOT IN (0, size, 2 * size, 3 * size)").isEmpty()
    source_totals = rows_of(shares.groupBy("source", "target").sum("taken"))
    assert {source: target for source, target, _ in source_totals} == pytest.approx(
        targets
    )
    assert all(
        abs(sampled_size - target) < 2 * MAX_DOCUMENT_WORDS
        for _, target, sampled_size in source_totals
    )
    assert (
        budget - MAX_DOCUMENT_WORDS
        < sum(sampled_size for *_, sampled_size in source_totals)
        <= budget
    )


def test_stream_is_ordered_by_virtual_finish_time(mix, weights):
    stream = rows_of(mix.stream())
    assert [row[4] for row in stream] == [0, *accumulate(row[2] for row in stream)][:-1]
    cumulative_sizes = Counter()
    epochs = {}
    finish_times = []
    for _, source, size, epoch, _ in stream:
        cumulative_sizes[source] += size
        finish_times.append(cumulative_sizes[source] / weights[source])
        assert epoch >= epochs.get(source, 0)
        epochs[source] = epoch
    assert finish_times == sorted(finish_times)
    assert len({(doc_id, epoch) for doc_id, _, _, epoch, _ in stream}) == len(stream)
    hot_doc_ids = [doc_id for doc_id, source, *_ in stream if source == "hot"]
    assert hot_doc_ids != sorted(hot_doc_ids)


def test_mix_depends_on_seed_but_not_row_order(frame, mix, rows, weights):
    def mix_reversed_rows(seed):
        documents = frame(DOCUMENT_SIZE_SCHEMA, rows[::-1]).repartition(5)
        return mix_sources(
            documents, frame(WEIGHT_SCHEMA, weights.items()), col("words"), seed=seed
        )

    assert (
        rows_of(mix_reversed_rows(0).stream())
        == rows_of(mix.stream())
        != rows_of(mix_reversed_rows(1).stream())
    )


def test_weights_cycle_by_code_point_with_null_last(frame):
    sources = frame("source string", ["b", None, "😀", "B", "\uff5e", "b"])
    expected = [("B", 1.0), ("b", 2.0), ("\uff5e", 3.0), ("😀", 1.0), (None, 2.0)]
    assert_rows(cycling_weights(sources, [1, 2, 3]), expected)


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(frame):
    schema = (
        "doc_id long, source string, text string, size string, row int, document int"
    )
    sampled_rows = [(1, "a", "x y", "mine", 7, None)] * 2 + [
        (None, "a", generate_text(100_000, 1), None, None, 8)
    ]
    documents = frame(
        schema, [*sampled_rows, (2, "a", None, None, 1, 1), (3, "b", " ", None, 1, 1)]
    )
    mix = mix_sources(documents, cycling_weights(documents, [1]), word_count("text"))
    assert_rows(mix.stream(numbered=False), sampled_rows)
    expected = [(1, 2, 2), (1, 2, 2), (None, 100_000, 100_000), (2, 0, 0), (3, 0, 0)]
    assert_rows(mix.shares().select("doc_id", "size", "taken"), expected)


def test_empty_input_returns_empty_mix(frame):
    documents = frame(DOCUMENT_SIZE_SCHEMA, [])
    mix = mix_sources(documents, cycling_weights(documents, [1, 2]), col("words"))
    assert mix.shares().isEmpty() and mix.stream().isEmpty()


@pytest.mark.parametrize("seed", [0, 1])
def test_document_exceeding_budget_does_not_block_its_source(frame, seed):
    document_sizes = [("a", 5_000)] * 20 + [("a", 10)] * 200 + [("b", 10)] * 400
    documents = frame(
        DOCUMENT_SIZE_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(document_sizes)],
    )
    equal_weights = frame(WEIGHT_SCHEMA, [("a", 1.0), ("b", 1.0)])
    mix = mix_sources(documents, equal_weights, col("words"), budget=3_000, seed=seed)
    assert_rows(
        mix.shares().groupBy("source").sum("taken"), [("a", 1_500), ("b", 1_500)]
    )


def test_uses_only_positive_finite_weights(frame):
    weights = {"a": 1.0, "b": float("nan"), "c": float("inf"), "d": -1.0, "e": None}
    documents = frame(
        DOCUMENT_SIZE_SCHEMA,
        [(doc_id, source, 5) for doc_id, source in enumerate(weights)],
    )
    mix = mix_sources(
        documents, frame(WEIGHT_SCHEMA, weights.items()), col("words"), budget=10
    )
    expected = [("a", 10.0, 10), *((source, 0.0, 0) for source in "bcde")]
    assert_rows(mix.shares().select("source", "target", "taken"), expected)


def test_preserves_columns_with_duplicate_names(frame):
    documents = frame(DOCUMENT_SIZE_SCHEMA, [(1, "a", 5)]).selectExpr(
        "*", "1 AS x", "'two' AS x", "array(3) AS X"
    )
    stream = mix_sources(
        documents, frame(WEIGHT_SCHEMA, [("a", 1.0)]), col("words")
    ).stream()
    assert stream.columns == [*documents.columns, "epoch", "token_offset"]
    assert [tuple(row) for row in stream.collect()] == [
        (1, "a", 5, 1, "two", [3], 0, 0)
    ]
