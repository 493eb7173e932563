import random
from collections import defaultdict

from tallyhouse.operators.clusters import cluster_by_shared_values, connected_components
from tests.support import assert_rows, rows_of, settings


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(neighbours), set()
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        components.add(frozenset(component))
    return components


def test_connected_components_across_partitions_match_reference(frame):
    rng = random.Random(3)
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, n) for n in range(1001, 1200)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = [*chain, *star, *random_edges, (5000, 5000)]

    members = defaultdict(set)
    for node, label in rows_of(connected_components(frame("a int, b int", edges), 50)):
        members[label].add(node)
    assert set(map(frozenset, members.values())) == reference_connected_components(
        edges
    )


def test_clustering_is_transitive_and_does_not_link_on_nulls(frame):
    rows = [
        ("c", 1),
        ("b", 1),
        ("b", 2),
        ("d", 2),
        ("d", 2),
        ("a", None),
        ("e", None),
        (None, 1),
    ]
    assert_rows(
        cluster_by_shared_values(frame("who string, token int", rows), "who", "token"),
        [("a", "a", 1), ("b", "b", 3), ("c", "b", 3), ("d", "b", 3), ("e", "e", 1)],
    )


def test_clustering_handles_skewed_values(spark):
    df = spark.range(90_000).selectExpr("id AS who", "if(id % 3 = 0, -1, id) AS token")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sizes_df = (
            cluster_by_shared_values(df, "who", "token").groupBy("cluster_size").count()
        )
        assert_rows(sizes_df, [(1, 60_000), (30_000, 30_000)])
