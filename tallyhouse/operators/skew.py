"""Utilities for handling data skew, where one key accounts for a large fraction of the rows.

Spark splits skewed join partitions automatically, but it detects them by compressed size, and rows
with the same key compress well enough to go undetected. This module detects hot keys by row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DataType, VariantType

from tallyhouse.functions.columns import unique_column_name, all_not_null, quoted
from tallyhouse.session import (
    can_broadcast,
    estimate_input_bytes,
    get_shuffle_partitions,
    estimate_num_tasks,
)

# A single task can easily process a group below this size, regardless of its share of the table.
SMALL_GROUP_ROWS = 20_000

# Fraction of rows sampled for hot key detection.
PROBE_SHARE = 0.01

# Spark decides to broadcast based on compressed size, but the in-memory table is over 10x larger.
# Recurring joins only broadcast a side whose input files are below this size.
RECURRING_BROADCAST_BYTES = 2 << 20

_SALTS_PER_TASK = 4

# Rows added to a sampled count to allow for sampling error.
_PROBE_MARGIN = 5


def detect_hot_keys(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate for keys with more rows than an average partition, or None if none exist.

    Row counts are estimated from a sample. Estimation errors only affect performance: the predicate
    is a deterministic function of the key, so it treats all rows of a key alike in any table.
    """
    sample_df = rows.select(*key).sample(PROBE_SHARE, seed=1)
    return detect_hot_keys_in_sample(sample_df, key, SMALL_GROUP_ROWS * PROBE_SHARE)


def detect_hot_keys_in_sample(
    probe: DataFrame, key: Sequence[str], min_rows: float
) -> Column | None:
    """Like ``detect_hot_keys``, but use the caller-provided sample ``probe``."""
    key_hash_sql = f"xxhash64({', '.join(map(quoted, key))})"
    num_partitions = get_shuffle_partitions(probe.sparkSession)
    # The rollup adds the total under a null key. Fewer than ``num_partitions`` keys can be hot.
    counts_df = probe.selectExpr(f"{key_hash_sql} AS key").rollup("key").count()
    key_counts = dict(counts_df.orderBy(desc("count")).take(num_partitions + 1))
    threshold = max(key_counts.pop(None, 0) / num_partitions, min_rows)
    hot_hashes = [
        f"{key_hash}L" for key_hash, count in key_counts.items() if count > threshold
    ]
    return expr(f"{key_hash_sql} IN ({', '.join(hot_hashes)})") if hot_hashes else None


def may_skew_after_join(
    rows: DataFrame, key: Sequence[str], other: DataFrame, other_key: Sequence[str]
) -> bool:
    """Return whether fan-out from a join with ``other`` could make a key of ``rows`` hot.

    The estimate uses the largest group on each side, so the join does not need to be executed.
    """

    def get_max_group_size(df: DataFrame, key_cols: Sequence[str]) -> int:
        counts_df = df.where(all_not_null(key_cols)).groupBy(*key_cols).count()
        return counts_df.agg(F.max("count")).first()[0] or 0

    sample_max = (
        get_max_group_size(rows.select(*key).sample(PROBE_SHARE, seed=1), key)
        + _PROBE_MARGIN
    )
    return (
        sample_max / PROBE_SHARE * max(get_max_group_size(other, other_key), 1)
        > SMALL_GROUP_ROWS
    )


def lookup_join(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    nulls_equal: bool = False,
    condition: Column | None = None,
    probe: DataFrame | None = None,
    recurring: bool = False,
) -> DataFrame:
    """Equi-join to a lookup table with few rows per key, salting the hot keys of ``rows``.

    Rows of ``other`` with a hot key are replicated for every salt value. Sampling and salting are
    skipped if a side is small enough for Spark to broadcast. If ``rows`` is expensive to compute,
    pass a cheaper DataFrame with the same hot keys as ``probe``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Key columns are not duplicated.

    Set ``recurring`` if the join runs on every load or read of a growing table. This forces a
    sort-merge join unless a side is very small, because every broadcast goes through the driver.
    """
    shuffled = recurring and not _has_broadcastable_side(rows, other, how)
    join = partial(
        _join, how=how, nulls_equal=nulls_equal, condition=condition, shuffled=shuffled
    )
    if _can_salt(rows, other, key, how, shuffled):
        is_hot = detect_hot_keys(rows if probe is None else probe, key)
        if is_hot is not None:
            salt_col = unique_column_name("_salt", rows, other)
            rows, other = _with_salt(rows, other, is_hot, salt_col)
            return join(rows, other, [*key, salt_col]).drop(salt_col)
    return join(rows, other, key)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    nulls_equal: bool = False,
    recurring: bool = False,
) -> DataFrame:
    """Like ``lookup_join``, but handle hot keys on either side of the join."""
    shuffled = recurring and not _has_broadcastable_side(rows, other, how)
    join_lookup = partial(
        lookup_join, rows, nulls_equal=nulls_equal, recurring=recurring
    )
    is_hot = (
        detect_hot_keys(other, key)
        if _can_salt(rows, other, key, how, shuffled)
        else None
    )
    if is_hot is None:
        return join_lookup(other, key, how)

    keys_df = other.select(*map(quoted, key)).distinct()
    if how in ("left_semi", "left_anti"):
        return join_lookup(keys_df, key, how)
    salt_col = unique_column_name("_salt", rows, other)
    joinable_df = rows if nulls_equal else rows.where(all_not_null(key))
    salted_df, replicated_df = _with_salt(other, joinable_df, is_hot, salt_col)
    matched_df = _join(
        replicated_df,
        salted_df,
        [*key, salt_col],
        "inner",
        nulls_equal,
        shuffled=shuffled,
    ).drop(salt_col)
    if how == "inner":
        return matched_df
    unmatched_df = join_lookup(keys_df, key, "left_anti")
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def partitioned_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], row_counts: Mapping[Any, int]
) -> DataFrame:
    """Run an inner ``lookup_join`` whose output is already partitioned by the first key column.

    The result can be written by that column without another shuffle. ``row_counts`` gives the
    approximate row count for each of its values. Each value gets a proportional, contiguous range
    of partitions, so partitions are balanced and hold few values each. Inaccurate counts only
    affect performance. The join key must have the same data types on both sides.
    """
    salt_col, task_col = (
        unique_column_name(name, rows, other) for name in ("_salt", "_task")
    )
    is_hot = detect_hot_keys(rows, key)
    if is_hot is not None:
        rows, other = _with_salt(rows, other, is_hot, salt_col)
        key = [*key, salt_col]

    partition_values = lit(list(row_counts))
    counts = list(row_counts.values())
    *offsets, total_rows = accumulate(counts, initial=0)
    offset, count = (
        try_element_at(
            map_from_arrays(partition_values, lit(map_values)), quoted(key[0])
        )
        for map_values in (offsets, counts)
    )
    position = coalesce(offset + pmod(xxhash64(*map(quoted, key)), count), lit(0))
    num_tasks = estimate_num_tasks(rows.sparkSession, total_rows)
    rows, other = (
        df.withColumn(
            task_col, (position * num_tasks / total_rows).cast("int")
        ).repartitionById(num_tasks, task_col)
        for df in (rows, other)
    )
    return _join(rows, other, [*key, task_col], "inner", False, shuffled=True).drop(
        salt_col, task_col
    )


def _has_broadcastable_side(rows: DataFrame, other: DataFrame, how: str) -> bool:
    sides = (rows, other) if how == "inner" else (other,)
    return any(
        estimate_input_bytes(side) <= RECURRING_BROADCAST_BYTES for side in sides
    )


def _can_salt(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str, shuffled: bool
) -> bool:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if not shuffled and (
        (how == "inner" and can_broadcast(rows)) or can_broadcast(other)
    ):
        return False
    # Join keys with different data types would hash differently.
    return rows.select(*key).dtypes == other.select(*key).dtypes


def _join(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str,
    nulls_equal: bool,
    condition: Column | None = None,
    shuffled: bool = False,
) -> DataFrame:
    other = other.hint("merge") if shuffled else other
    aliases = {
        name: unique_column_name(f"_other_key_{i}", rows, other)
        for i, name in enumerate(key)
    }
    eq_op = "<=>" if nulls_equal else "="
    keys_match = expr(
        " AND ".join(f"{quoted(old)} {eq_op} {new}" for old, new in aliases.items())
    )
    join_expr = keys_match if condition is None else keys_match & condition
    return rows.join(other.withColumnsRenamed(aliases), join_expr, how).drop(
        *aliases.values()
    )


def _with_salt(
    spread: DataFrame, lookup_df: DataFrame, is_hot: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt hot-key rows in ``spread`` and replicate those in ``lookup_df`` for every salt value.

    The salt is a row hash plus the input partition ID. The hash distributes rows from one file,
    and the partition ID distributes duplicate rows. Unlike a random salt, the sum is deterministic
    when a task is retried after executor loss.
    """
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(spread.sparkSession)
    hash_cols = [
        quoted(field.name)
        for field in spread.schema
        if _is_primitive_type(field.dataType)
    ]
    row_salt = pmod(
        F.hash(lit(0), *hash_cols) % num_salts + spark_partition_id(), lit(num_salts)
    )
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return (
        spread.withColumn(salt_col, when(is_hot, row_salt).otherwise(0)),
        lookup_df.withColumn(salt_col, explode(all_salts)),
    )


def _is_primitive_type(kind: DataType) -> bool:
    return isinstance(kind, AtomicType) and not isinstance(kind, VariantType)


def repeat_rows(
    rows: DataFrame, copies: str, index_col: str | None = None, spread: bool = True
) -> DataFrame:
    """Repeat each row the number of times given by the column named in ``copies``.

    Copies are generated in chunks that are repartitioned across the cluster, so even a billion
    copies of a row do not overload one task. Disable ``spread`` if a later shuffle by key would undo
    the repartitioning. If set, ``index_col`` names an output column with each copy's 1-based index.
    """
    chunk_size = SMALL_GROUP_ROWS
    count_col = quoted(copies)
    chunk_starts = expr(f"explode(sequence(1L, {count_col}, {chunk_size}))")
    chunks_df = rows.where(f"{count_col} > 0").withColumn("_first_copy", chunk_starts)
    if spread:
        chunks_df = chunks_df.repartition(
            get_shuffle_partitions(rows.sparkSession), *chunks_df.columns
        )
    indices = expr(
        f"explode(sequence(_first_copy, least(_first_copy + {chunk_size - 1}, {count_col})))"
    )
    exploded_df = chunks_df.withColumn("_copy", indices).drop(copies, "_first_copy")
    return (
        exploded_df.withColumnRenamed("_copy", index_col)
        if index_col
        else exploded_df.drop("_copy")
    )
