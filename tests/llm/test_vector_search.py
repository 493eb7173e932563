import numpy as np
import pytest

from tallyhouse.llm.kd_tree import TopKBuffer, KDTree
from tallyhouse.llm.vector_search import quantise, top_k
from tests.support import assert_rows, get_executed_plan, rows_of

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, vectors, k):
    hits = []
    for query_id, query in queries:
        candidates = [(id_, vector) for id_, vector in vectors if id_ != query_id]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in candidates
        )
        hits += [
            (query_id, n + 1, id_, -negated_score)
            for n, (negated_score, id_) in enumerate(ranked[:k])
        ]
    return hits


def test_search_prunes_by_bounding_box_and_reuses_kth_score_across_trees():
    rng = np.random.default_rng(1)
    points = rng.integers(-999, 999, (8_000, 3))
    queries = rng.integers(-99, 99, (50, 3))
    first_tree, second_tree = (
        KDTree(points[offset::2], np.arange(8_000)[offset::2], 16) for offset in (0, 1)
    )
    buffer = TopKBuffer.none(50, 5)
    assert first_tree.search(queries, None, buffer) < 50 * 4_000 / 10
    assert second_tree.search(queries, None, buffer) < second_tree.search(
        queries, None, TopKBuffer.none(50, 5)
    )
    assert np.array_equal(
        buffer.ids, np.argsort(-queries @ points.T, kind="stable")[:, :5]
    )


@pytest.mark.parametrize("bits", [23, 24, 25, 52, 53, 54])
def test_distinguishes_adjacent_scores_at_float_precision_limits(bits):
    half_bits = bits // 2
    points = np.array([[1 << half_bits, delta] for delta in (0, 1, -1, 2, 1, -2, 3)])
    query = np.array([[1 << bits - half_bits, 1]])
    buffer = TopKBuffer.none(1, 4)
    KDTree(points, np.arange(len(points)), 2).search(query, None, buffer)
    assert buffer.ids.tolist() == [[6, 3, 1, 4]]
    assert (buffer.scores - (1 << bits)).tolist() == [[3, 2, 1, 1]]


@pytest.mark.parametrize(
    ("dimensions", "limit"), [(2, 3), (40, 100), (4, 1_400_000_000)]
)
def test_top_k_matches_brute_force(frame, dimensions, limit):
    points = np.random.default_rng(limit).integers(-limit, limit, (900, dimensions))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    size_options = {"block_queries": 20, "shard_vectors": 100, "leaf_vectors": 8}
    hits = top_k(
        frame(VECTOR_SCHEMA, rows[::20]), frame(VECTOR_SCHEMA, rows), 5, **size_options
    )
    assert_rows(hits, reference_top_k(rows[::20], rows, 5))
    assert not any(
        node in get_executed_plan(hits) for node in ("Broadcast", "Cartesian")
    )


def test_handles_edge_case_rows_small_inputs_and_column_name_collisions(frame):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (2, [0, 1, 9]),
        (3, []),
        (4, [-1, -1]),
    ]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [9, None]), (7, [2**62])]
    df = frame(
        f"{VECTOR_SCHEMA}, score string, id int",
        [(*row, "x", 0) for row in valid_rows + invalid_rows],
    )
    assert_rows(top_k(df, df, 5), reference_top_k(valid_rows, valid_rows, 5))
    assert_rows(top_k(df.where("vec_id = 4"), df, 1, skip_own_id=False), [(4, 1, 4, 2)])
    assert top_k(df, df.limit(0), 5).isEmpty() and top_k(df.limit(0), df, 5).isEmpty()


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(frame):
    vectors = frame(
        "v array<float>", [([0.5, -0.001, float("nan"), float("inf"), 1e30, None],)]
    )
    assert rows_of(vectors.select(quantise("v"))) == [
        ([128, -1, None, None, None, None],)
    ]
    with pytest.raises(TypeError, match="integers"):
        top_k(*[vectors.selectExpr("1 AS vec_id", "v AS vector")] * 2, k=1)
