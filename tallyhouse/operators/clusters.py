"""Cluster directly or transitively linked records using connected components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnotnull

from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.workspace import materialize

EDGES_PER_PARTITION = 1_000_000


def cluster_by_shared_values(
    df: DataFrame, member_col: str, value_col: str
) -> DataFrame:
    """Return each member's ``cluster_id`` (the cluster's smallest member) and ``cluster_size``.

    Members are linked if they share a non-null ``value_col``. Each is connected only to the
    smallest member with that value, so a value shared by n members yields n edges, not n squared.
    """
    member_values = materialize(
        df.select(member_col, value_col).where(isnotnull(member_col)).distinct(),
        "values",
    )
    value_stats = member_values.groupBy(value_col).agg(
        F.min(member_col).alias("_least"), F.count("*").alias("_members")
    )
    edges = lookup_join(
        member_values, value_stats.where("_members > 1"), [value_col]
    ).select(member_col, "_least")

    components = connected_components(edges).toDF(member_col, "_component")
    labelled = materialize(
        member_values.select(member_col)
        .distinct()
        .join(components, member_col, "left")
        .withColumn("_component", coalesce("_component", member_col)),
        "cluster-members",
    )
    clusters = labelled.groupBy("_component").agg(
        F.min(member_col).alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(labelled, clusters, ["_component"]).drop("_component")


def connected_components(
    edges: DataFrame, edges_per_subgraph: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Assign each ``node`` in a two-column edge list a ``label`` unique to its component.

    Each iteration partitions the edges by node, merges connected nodes within each local subgraph,
    and keeps the edges between the merged nodes. The graph shrinks by at least a constant factor
    per iteration, so even long chains converge in a logarithmic number of iterations. Each one is
    materialized to shared storage to truncate the query plan and tolerate executor loss.
    """
    edges = materialize(edges.toDF("node", "other"), "component-edges")
    labels_by_iteration = []
    for seed in count():
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        partitioned_edges = symmetric_edges.hint(
            "rebalance", "node"
        ).sortWithinPartitions("node")
        local_labels = _label_local_components(
            partitioned_edges, edges_per_subgraph, seed
        )
        min_hash_label = expr(f"min_by(label, xxhash64(label, {seed})) AS label")
        labels = materialize(
            local_labels.groupBy("node").agg(min_hash_label), "component-labels"
        )
        labels_by_iteration.append(labels)
        edges = materialize(_contract_edges(edges, labels), "component-edges")
        if edges.isEmpty():
            break

    labels = labels_by_iteration.pop()
    for previous_labels in reversed(labels_by_iteration):
        merged = lookup_join(
            previous_labels, labels.toDF("label", "merged"), ["label"], "left"
        )
        labels = merged.selectExpr("node", "coalesce(merged, label) AS label")
    return labels


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    source_labelled = lookup_join(edges, labels, ["node"])
    return (
        lookup_join(
            source_labelled, labels.toDF("other", "other_label"), ["other"], probe=edges
        )
        .where("label != other_label")
        .selectExpr(
            "least(label, other_label) AS node", "greatest(label, other_label) AS other"
        )
        .distinct()
    )


def _label_local_components(
    edges: DataFrame, edges_per_subgraph: int, seed: int
) -> DataFrame:
    """Label each node with the lowest-hash node reachable within its local subgraph.

    Reseeding the hash each iteration prevents a chain of ascending IDs from shrinking by only one
    node at a time. A task holds one subgraph in memory, regardless of partition size.
    """

    def label_subgraph(subgraph: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            subgraph["node"].chunks + subgraph["other"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate([subgraph["node_hash"], subgraph["other_hash"]])
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        left, right = np.argsort(hash_order)[codes].reshape(2, -1)

        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            lower, higher = np.sort([root[left], root[right]], axis=0)
            np.minimum.at(root, higher, lower)
            while (root[root] != root).any():
                root = root[root]
        return pa.record_batch({"node": nodes, "label": nodes.take(root)})

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for offset in range(0, len(batch), edges_per_subgraph):
                buffer.append(batch.slice(offset, edges_per_subgraph))
                if sum(map(len, buffer)) >= edges_per_subgraph:
                    yield label_subgraph(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield label_subgraph(pa.Table.from_batches(buffer))

    hashed_edges = edges.selectExpr(
        "*",
        f"xxhash64(node, {seed}) AS node_hash",
        f"xxhash64(other, {seed}) AS other_hash",
    )
    return hashed_edges.mapInArrow(label_partition, edges.toDF("node", "label").schema)
