"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated into one shingle set with a copy count.
2. Shingle frequencies are counted across all sets. Sets with too few shared shingles are pruned.
   The rest keep their shared shingles, and can match only if their prefixes (the rarest shingles)
   overlap.
3. Sets are grouped by their most frequent prefix token, and groups are split into bounded
   partitions. A set is replicated only to partitions of groups it shares a prefix token with.
4. For each pair of partitions (a tile), signature trees find the similar pairs. The output is each
   set's link count and one edge to its local component; the pairs themselves are never emitted.

In a large group, sets within half the maximum distance of a representative set (the pivot) are all
similar to each other. They form a core, which is compared with other groups but not with itself.
When link counts are not needed, every set that is similar to the pivot belongs to the core.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    sha2,
    sqrt,
    struct,
    unhex,
    when,
)

from tallyhouse.functions.columns import unique_column_name, quoted
from tallyhouse.llm import arrays
from tallyhouse.llm.shingles import find_shared_shingles
from tallyhouse.llm.signature_tree import find_similar_pairs, token_bitmaps
from tallyhouse.llm.texts import WORD_PATTERN, utf8
from tallyhouse.operators.clusters import connected_components
from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import Materializer, materialize, scratch

SETS_PER_PIECE = 512

# Sets with more tokens than this count as multiple sets when sizing partitions.
_TOKENS_PER_SET = 1_024

_LEAST_PIECE = 32
_TILES_PER_TASK = 8


@dataclass(frozen=True)
class _JoinConfig:
    words: int
    threshold: Fraction
    sets_per_piece: int
    counts_links: bool

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and words at least 1"
            )


def similarity_classes(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text: str = "text",
    sets_per_piece: int = SETS_PER_PIECE,
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` and ``component_id`` (the connected component's minimum id).

    Two rows are linked if the shingle sets of their full texts (see ``shingle_sets``) have a
    Jaccard similarity of at least ``threshold``. Shingles are compared by 64-bit hash.

    A null, empty or blank text has no shingles or links and forms a singleton component. Duplicate
    rows count as separate documents. Rows with a null id are linked normally, but nulls are ignored
    when taking the minimum id. Empty input gives empty output. Existing columns with any of the
    three output names are overwritten.
    """
    config = _JoinConfig(
        words, _to_fraction(threshold), sets_per_piece, counts_links=True
    )
    classes = _build_similarity_classes(
        _deduplicate_texts(documents, id_column, text), config
    )
    digest_col = unique_column_name("_digest", documents)
    class_col = unique_column_name("_class", documents)
    class_lookup = classes.select("digest", struct("size", "links", "first.id")).toDF(
        digest_col, class_col
    )
    joined = lookup_join(
        documents.withColumn(digest_col, _digest(text)), class_lookup, [digest_col]
    )
    size, links, min_id = (col(class_col)[name] for name in ("size", "links", "id"))
    return joined.withColumns(
        {
            "n_shingles": size,
            "n_links": when(size > 0, links).otherwise(0),
            "component_id": when(size > 0, min_id).otherwise(col(quoted(id_column))),
        }
    ).drop(digest_col, class_col)


def drop_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text: str = "text",
    sets_per_piece: int = SETS_PER_PIECE,
) -> DataFrame:
    """Keep exactly one row per ``similarity_classes`` component, with its columns unchanged.

    The row with the minimum id is kept, with ties broken by text digest. Rows with no words are
    never treated as duplicates and are all kept.
    """
    config = _JoinConfig(
        words, _to_fraction(threshold), sets_per_piece, counts_links=False
    )
    classes = _build_similarity_classes(
        _deduplicate_texts(documents, id_column, text), config
    )
    key_col = unique_column_name("_key", documents)
    canonical_keys = classes.where("digest = first.digest").select(
        struct("first.id", "digest")
    )
    row_key = struct(col(quoted(id_column)).alias("id"), _digest(text).alias("digest"))
    has_words = coalesce(text, lit("")).rlike(WORD_PATTERN)
    distinct = (
        documents.where(has_words)
        .withColumn(key_col, row_key)
        .dropDuplicates([key_col])
    )
    deduplicated = distinct.join(canonical_keys.toDF(key_col), key_col).drop(key_col)
    return deduplicated.union(documents.where(~has_words))


def _build_similarity_classes(
    distinct_texts: DataFrame, config: _JoinConfig
) -> DataFrame:
    """Return each text's ``digest``, ``size``, ``links`` and its component's ``first`` row."""
    with scratch(distinct_texts.sparkSession, "jaccard") as store:
        texts = store(distinct_texts, keep_order=True)
        sets = store(find_shared_shingles(texts, config.words, config.threshold))
        links = store(_build_similarity_edges(sets.where("prefix > 0"), config, store))
        edges = links.where("set_id != label").select("set_id", "label").distinct()
        labelled = store(
            texts.select("set_id", "digest", "id")
            .join(sets.select("set_id", "size", "copies"), "set_id")
            .join(
                links.groupBy("set_id").agg(F.sum("links").alias("links")),
                "set_id",
                "left",
            )
            .join(
                connected_components(edges).toDF("set_id", "component"),
                "set_id",
                "left",
            )
            .withColumn("component", coalesce("component", "set_id"))
        )
        canonical_rows = labelled.groupBy("component").agg(
            expr("min(struct(id IS NULL AS lacks_id, id, digest)) AS first")
        )
        classes = lookup_join(labelled, canonical_rows, ["component"]).selectExpr(
            "digest", "size", "coalesce(links, 0) + copies - 1 AS links", "first"
        )
        return materialize(classes, "similarity-classes")


def _deduplicate_texts(documents: DataFrame, id_column: str, text: str) -> DataFrame:
    """Return one row per distinct text, with its minimum id, copy count and a new ``set_id``.

    Sorting by digest interleaves long and short texts, so id ranges hold similar amounts of data.
    """
    return (
        documents.select(utf8(text).alias("text"), col(quoted(id_column)).alias("id"))
        .groupBy("text")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
        .withColumns({"digest": _digest("text"), "bytes": length("text")})
        .sortWithinPartitions("digest")
        .withColumn("set_id", monotonically_increasing_id())
    )


def _build_similarity_edges(
    sets: DataFrame, config: _JoinConfig, store: Materializer
) -> DataFrame:
    """Return edges from ``set_id`` to a connected set (``label``), with partial link counts."""
    postings = store(_shared_prefix_tokens(sets))
    members = store(_assign_candidate_groups(sets, postings, config, store))
    groups = store(_group_sizes(members, config.sets_per_piece))
    members = lookup_join(members, groups, ["group"])
    core_edges = members.where("group.is_core").selectExpr(
        "set_id", "label", "all_copies - copies AS links"
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_partitions(tile, config.threshold)

    tiles = _tiles(members, _assign_target_partitions(members, postings, groups, store))
    tile_edges = tiles.groupBy("tile").applyInArrow(
        compare_tile, "set_id long, label long, links long"
    )
    return tile_edges.union(core_edges)


def _shared_prefix_tokens(sets: DataFrame) -> DataFrame:
    """Return postings for tokens that appear in more than one prefix.

    Each includes the token's frequency (``holders``) and its most representative set (``pivot``).
    """
    postings = sets.selectExpr(
        "set_id", "typicality", "explode(slice(tokens, 1, prefix)) AS token"
    )
    token_stats = postings.groupBy("token").agg(
        count("*").alias("holders"), max_by("set_id", "typicality").alias("pivot")
    )
    return lookup_join(
        postings.drop("typicality"), token_stats.where("holders > 1"), ["token"]
    )


def _assign_candidate_groups(
    sets: DataFrame, postings: DataFrame, config: _JoinConfig, store: Materializer
) -> DataFrame:
    """Assign a ``group`` to each set that shares a prefix token with another set."""
    top_token = F.max(struct("holders", "token", "pivot")).alias("favourite")
    top_tokens = store(
        postings.groupBy("set_id").agg(top_token).select("set_id", "favourite.*")
    )
    hot_tokens = top_tokens.where(col("holders") > config.sets_per_piece)
    pivots = sets.selectExpr(
        "set_id AS pivot", "size AS pivot_size", "tokens AS centre"
    ).join(hot_tokens.select("pivot").distinct(), "pivot")
    group = when(
        _is_core(config), expr("struct(true AS is_core, pivot AS key)")
    ).otherwise(expr("struct(false AS is_core, token AS key)"))
    candidates = sets.join(top_tokens, "set_id")
    with_pivots = lookup_join(
        candidates, store(pivots), ["pivot"], "left", probe=top_tokens
    )
    return with_pivots.select(
        "set_id", "copies", "size", "tokens", group.alias("group")
    )


def _is_core(config: _JoinConfig) -> Column:
    """Return whether a set is close enough to the pivot to skip comparisons within the core.

    Two sets are similar if and only if their symmetric difference is at most (1 - t) / (1 + t)
    times the sum of their sizes. By the triangle inequality, this holds when each set's distance
    from a common centre is within its own share of that bound.
    """
    distance_ratio = (1 - config.threshold) / (1 + config.threshold)
    centre_size, allowance = (
        ("size(centre)", "0") if config.counts_links else ("pivot_size", "pivot_size")
    )
    distance = expr(f"size + {centre_size} - 2 * size(array_intersect(tokens, centre))")
    return (
        distance * distance_ratio.denominator
        <= expr(f"size + {allowance}") * distance_ratio.numerator
    )


def _group_sizes(members: DataFrame, sets_per_partition: int) -> DataFrame:
    """Return each group's partition count (``pieces``), total copies and minimum id (``label``).

    Partitions must fit in memory and produce enough tiles to fill the group's share of tasks.
    """
    weighted_size = F.sum(
        greatest(F.size("tokens") / _TOKENS_PER_SET, lit(1)).cast("long")
    )
    tiles_per_set = (
        _TILES_PER_TASK
        * get_shuffle_partitions(members.sparkSession)
        / max(members.count(), 1)
    )
    min_partitions = least(
        sqrt(weighted_size * tiles_per_set), weighted_size / _LEAST_PIECE
    )
    return members.groupBy("group").agg(
        ceil(greatest(weighted_size / sets_per_partition, min_partitions)).alias(
            "pieces"
        ),
        F.sum("copies").alias("all_copies"),
        F.min("set_id").alias("label"),
    )


def _assign_target_partitions(
    members: DataFrame, postings: DataFrame, groups: DataFrame, store: Materializer
) -> DataFrame:
    """Return one row per set and partition (``other``) that it must be compared with."""
    member_tokens = store(
        postings.select("set_id", "token").join(members["set_id", "group"], "set_id")
    )
    token_groups = member_tokens.selectExpr("token", "group AS other").distinct()
    target_groups = store(
        lookup_join(member_tokens, token_groups, ["token"])
        .where("NOT (group.is_core AND group = other)")
        .selectExpr("set_id", "other AS group")
        .distinct()
    )
    return (
        lookup_join(target_groups, groups, ["group"])
        .selectExpr("set_id", "group", "explode(sequence(0L, pieces - 1)) AS piece")
        .selectExpr("set_id", "struct(group, piece) AS other")
    )


def _tiles(members: DataFrame, target_partitions: DataFrame) -> DataFrame:
    """Assign sets to tiles, each of which pairs a partition with another one or with itself.

    Any two sets are compared in at most one tile.
    """
    own_partition = expr("struct(group, pmod(xxhash64(set_id), pieces) AS piece)")
    return (
        members.withColumn("own", own_partition)
        .join(target_partitions, "set_id")
        .selectExpr(
            "struct(least(own, other) AS left, greatest(own, other) AS right) AS tile",
            "own < other AS is_left",
            "own > other AS is_right",
            "set_id",
            "copies",
            "size",
            "tokens",
        )
    )


def _compare_partitions(tile: pa.Table, threshold: Fraction) -> pa.Table:
    set_ids, copies, sizes = (
        tile[name].to_numpy() for name in ("set_id", "copies", "size")
    )
    offsets, tokens = arrays.unpack_lists(tile["tokens"])
    sides = [np.flatnonzero(tile[name].to_numpy()) for name in ("is_left", "is_right")]
    if not any(map(len, sides)):
        sides = [np.arange(len(tile))]
    left, right = find_similar_pairs(
        token_bitmaps(offsets, tokens.to_numpy()), sizes, threshold, *sides
    )

    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, copies[dst])
    root = np.arange(len(tile))
    while (root[left] != root[right]).any():
        np.minimum.at(root, root[src], root[dst])
        root = root[root]
    return pa.table(
        {"set_id": set_ids, "label": set_ids[root], "links": link_counts}
    ).filter(link_counts > 0)


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(1_000_000)


def _digest(text: str) -> Column:
    return unhex(sha2(utf8(text), 256))
