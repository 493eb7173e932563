import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import arrays, jaccard_join, signature_tree
from tallyhouse.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    NO_BROADCAST,
    EDGE_CASE_TEXTS,
    replace_words,
    reference_similarity_classes,
    generate_text,
)
from tests.support import assert_rows, assert_values, settings


def assert_classes_match_reference(frame, texts, words=5, threshold="0.8", **options):
    documents = frame(DOCUMENT_SCHEMA, list(enumerate(texts)))
    classes = similarity_classes(documents, words, float(threshold), **options)
    expected = [
        (n, *row)
        for n, row in enumerate(reference_similarity_classes(texts, words, threshold))
    ]
    assert_rows(classes.drop("text"), expected)


def test_signature_tree_finds_exactly_the_similar_pairs_and_prunes_most_candidates(
    monkeypatch,
):
    rng = random.Random(1)
    base_sets = [range(100 * cluster, 100 * cluster + 60) for cluster in range(40)]
    token_sets = [
        set(rng.sample(rng.choice(base_sets), rng.randint(48, 60))) for _ in range(400)
    ]
    sizes = np.array([len(tokens) for tokens in token_sets])
    tokens = np.array([token for tokens in token_sets for token in sorted(tokens)])
    bitmaps = signature_tree.token_bitmaps(arrays.lengths_to_offsets(sizes), tokens)
    all_pairs = combinations(enumerate(token_sets), 2)
    expected = {
        (i, j) for (i, a), (j, b) in all_pairs if 5 * len(a & b) >= 4 * len(a | b)
    }

    def spy_bound_check(left, left_indices, *args):
        comparison_counts.append(len(left_indices))
        return original_bound_check(left, left_indices, *args)

    comparison_counts = []
    original_bound_check = signature_tree._may_be_similar
    monkeypatch.setattr(signature_tree, "_may_be_similar", spy_bound_check)
    pairs = signature_tree.find_similar_pairs(
        bitmaps, sizes, Fraction(4, 5), np.arange(400)
    )
    assert sorted(map(tuple, np.sort(pairs, axis=0).T)) == sorted(expected)
    assert len(expected) < sum(comparison_counts) < 400 * 399 / 2 / 5

    join_sides = np.arange(30), np.arange(30, 400)
    cross_pairs = signature_tree.find_similar_pairs(
        bitmaps, sizes, Fraction(4, 5), *join_sides
    )
    assert set(zip(*cross_pairs)) == {(i, j) for i, j in expected if i < 30 <= j}


@pytest.mark.parametrize("sets_per_piece", [6, 512])
def test_similarity_classes_match_brute_force(spark, frame, sets_per_piece):
    passage = generate_text(60, "passage")
    long_text = generate_text(120_000, "long")
    chain = generate_text(400, "chain").split()
    texts = [replace_words(generate_text(150, n % 4), n % 6, n) for n in range(160)]
    texts += [f"{passage} {generate_text(n % 30, n)}" for n in range(60)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\nwords",
        "É",
        "é",
        long_text,
        replace_words(long_text, 2_000, 1),
    ]
    with settings(spark, NO_BROADCAST):
        assert_classes_match_reference(frame, texts, sets_per_piece=sets_per_piece)


def test_pairs_at_the_threshold_are_linked(frame):
    rng = random.Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 7))) for _ in range(150)
    ]
    assert_classes_match_reference(
        frame, texts, words=1, threshold="0.6", sets_per_piece=8
    )


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of token sets shuffled to tiles in each join."""
    counts, original_tiles = [], jaccard_join._tiles

    def spy_tiles(members, destinations):
        counts.append(destinations.count())
        return original_tiles(members, destinations)

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    return counts


def test_dense_near_duplicate_cluster_skips_pairwise_comparison(frame, shipped):
    texts = [f"{generate_text(300, 1)} page {number}" for number in range(300)]
    assert_classes_match_reference(frame, texts, sets_per_piece=10)
    assert shipped == [0]


def test_deduplicating_sparse_cluster_compares_only_documents_dissimilar_to_original(
    frame, shipped
):
    texts = [
        replace_words(generate_text(400, 1), 7 if n % 40 else 10, n)
        for n in range(1, 300)
    ] + [generate_text(400, 1)]
    deduplicated_df = drop_near_duplicates(
        frame(DOCUMENT_SCHEMA, list(enumerate(texts))), sets_per_piece=10
    )
    assert_values(
        deduplicated_df.select("doc_id"),
        {component_id for *_, component_id in reference_similarity_classes(texts)},
    )
    assert shipped[0] < len(texts) ** 2 / 10 / 4


def test_keeps_one_row_per_class_with_null_or_duplicate_ids(frame):
    schema = f"{DOCUMENT_SCHEMA}, n_links string, _key int"
    text = generate_text(200, 1)
    other_text = generate_text(200, 2)
    retained_rows = [
        (4, replace_words(text, 1, 1), "a", 1),
        (None, other_text, None, 2),
        (4, "one", "b", 3),
    ]
    retained_rows += [
        (7, None, None, None),
        (7, None, None, None),
        (8, " ", None, None),
    ]
    duplicate_rows = [
        retained_rows[0],
        retained_rows[1],
        (5, text, "c", 4),
        (None, text.upper().lower(), "d", 5),
    ]
    documents = frame(schema, retained_rows + duplicate_rows)
    assert_rows(drop_near_duplicates(documents), retained_rows)

    classes = similarity_classes(documents).select("_key", "n_links", "component_id")
    expected = [
        (1, 3, 4),
        (1, 3, 4),
        (4, 3, 4),
        (5, 3, 4),
        (2, 1, None),
        (2, 1, None),
        (3, 0, 4),
    ]
    assert_rows(classes, [*expected, (None, 0, 7), (None, 0, 7), (None, 0, 8)])


def test_empty_input_returns_no_classes(frame):
    assert similarity_classes(frame(DOCUMENT_SCHEMA, [])).isEmpty()
