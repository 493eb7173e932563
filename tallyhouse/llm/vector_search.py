"""Exact top-k search by inner product, for query sets and tables of any size.

Queries are partitioned into blocks and vectors into stripes, and each block-stripe pair (a tile) is
searched within one task. The stripe is streamed in shards, each indexed as a KD-tree. A query's
k-th best score from earlier shards prunes its search in later ones. Nothing is broadcast or
collected.

Bounding-box pruning works well for vectors of low intrinsic dimension. Otherwise the search is
still exact, but costs about as much as brute force.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.kd_tree import SENTINEL_SCORE, TopKBuffer, KDTree
from tallyhouse.session import get_shuffle_partitions

BLOCK_QUERIES = 16_384
STRIPE_VECTORS = 262_144
SHARD_VECTORS = 8_192
LEAF_VECTORS = 256

# If both squared norms are below this limit, the inner product cannot overflow int64.
MAX_SQUARED_LENGTH = 9e18


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Multiply each component by ``scale`` and floor it. Values outside int64 become null."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantise_component)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    block_queries: int = BLOCK_QUERIES,
    shard_vectors: int = SHARD_VECTORS,
    leaf_vectors: int = LEAF_VECTORS,
) -> DataFrame:
    """Return the top ``k`` matches per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both tables need an integer id and an integer vector (see ``quantise``); other columns are
    ignored. Ties go to the smaller id, and a query gets fewer than ``k`` rows if there are too few
    vectors. ``skip_own_id`` excludes vectors with the same id as the query.

    A row is dropped if its id, its vector or any component is null, or if its squared norm is at
    least ``MAX_SQUARED_LENGTH``. Shorter vectors are zero-padded. Duplicate rows count as separate
    queries and separate matches. If either table is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    shuffle_partitions = get_shuffle_partitions(vectors.sparkSession)
    num_blocks = max(math.ceil(queries.count() / block_queries), 1)
    num_vectors = max(vectors.count(), 1)
    stripes_for_parallelism = min(
        math.ceil(shuffle_partitions / num_blocks),
        math.ceil(num_vectors / leaf_vectors),
    )
    num_stripes = max(math.ceil(num_vectors / STRIPE_VECTORS), stripes_for_parallelism)

    def partition_and_replicate(
        df: DataFrame, num_partitions: int, num_replicas: int
    ) -> DataFrame:
        partition_id = pmod(
            xxhash64("id", "vector", spark_partition_id()), lit(num_partitions)
        )
        partitioned = _filter_valid_vectors(df, id_column, vector_column).withColumn(
            "part", partition_id
        )
        return partitioned.withColumn(
            "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    tiled_queries = partition_and_replicate(
        queries, num_blocks, num_stripes
    ).selectExpr(
        f"part * {num_stripes} + copy AS tile", "true AS is_query", "id", "vector"
    )
    tiled_vectors = partition_and_replicate(
        vectors, num_stripes, num_blocks
    ).selectExpr(f"bigint(copy) * {num_stripes} + part", "false", "id", "vector")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_batches = arrays.split_batches_by_key(batches, "tile", "is_query")
        for tile, tile_batches in groupby(
            keyed_batches, lambda batch: batch["tile"][0].as_py()
        ):
            matches = _search_tile(
                tile_batches, k, skip_own_id, shard_vectors, leaf_vectors
            )
            if matches:
                yield matches.append_column(
                    "block", pa.repeat(tile // num_stripes, len(matches))
                )

    # Queries are sorted by value, so a query has the same index in every tile of its block.
    num_tasks = min(num_blocks * num_stripes, 16 * shuffle_partitions)
    candidates = (
        tiled_queries.union(tiled_vectors)
        .repartitionById(num_tasks, (col("tile") % num_tasks).cast("int"))
        .sortWithinPartitions("tile", desc("is_query"), "id", "vector")
        .mapInArrow(
            search_partition,
            "number long, query_id long, vec_id long, score long, block long",
        )
    )
    rank_window = Window.partitionBy("block", "number").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(id_column, vector_column).toDF("id", "vector")
    if vectors.dtypes[1][1] not in [
        f"array<{size}int>" for size in ("tiny", "small", "", "big")
    ]:
        raise TypeError(f"{vector_column} must be an array of integers")
    squared_length = expr("aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)")
    valid_vectors = vectors.where(
        isnotnull("id") & (squared_length < MAX_SQUARED_LENGTH)
    )
    return valid_vectors.selectExpr(
        "bigint(id) AS id", "CAST(vector AS array<bigint>) AS vector"
    )


def _search_tile(
    batches: Iterator[pa.RecordBatch],
    k: int,
    skip_own_id: bool,
    shard_size: int,
    leaf_size: int,
) -> pa.RecordBatch | None:
    groups = groupby(batches, lambda batch: batch["is_query"][0].as_py())
    has_queries, first_group = next(groups)
    if not has_queries:
        return None
    block = pa.concat_batches(list(first_group))
    query_ids = block["id"].to_numpy()
    queries = _to_matrix(block)
    top_matches = TopKBuffer.none(len(block), k)

    for batch in next(groups, (False, []))[1]:
        for start in range(0, len(batch), shard_size):
            shard = batch.slice(start, shard_size)
            points = _to_matrix(shard)[:, : queries.shape[1]]
            tree = KDTree(points, shard["id"].to_numpy(), leaf_size)
            tree.search(
                queries[:, : points.shape[1]],
                query_ids if skip_own_id else None,
                top_matches,
            )

    query_indices, match_indices = np.nonzero(top_matches.scores != SENTINEL_SCORE)
    return pa.record_batch(
        {
            "number": query_indices,
            "query_id": query_ids[query_indices],
            "vec_id": top_matches.ids[query_indices, match_indices],
            "score": top_matches.scores[query_indices, match_indices],
        }
    )


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    offsets, values = arrays.unpack_lists(batch["vector"])
    lengths = np.diff(offsets)
    matrix = np.zeros((len(batch), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return matrix
