"""Table sharding with Hilbert curve clustering on multiple columns.

Rows that are close on the curve have similar values in all clustering columns. Each shard, and each
file within it, therefore covers a narrow range of every column, so readers can skip most files when
filtering on any of them. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    floor,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)

from tallyhouse.functions.columns import unique_column_name, quoted
from tallyhouse.llm.ordering import with_row_index, with_running_total
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.workspace import Materializer, materialize, scratch

MAX_DIMENSIONS = 5


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_breakers: Sequence[str] = (),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (0-based) and ``slot`` (0-based position within the shard).

    Each dimension can be of any orderable type and is quantised to ``bits`` bits using exact
    quantiles, with nulls first. Rows are sorted by curve index and ``tie_breakers``, then split
    into contiguous shards whose row counts differ by at most one. Boundaries can fall between equal
    values, so skew and duplicate rows do not unbalance the shards. Some shards are empty if there
    are fewer rows than shards, and empty input stays empty. Existing columns with any of the three
    output names are overwritten.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = rows.sparkSession
    with scratch(spark, "quantiles") as materializer:
        coords = run_in_parallel(
            spark, partial(_quantile_bucket, rows, bits, materializer), dimensions
        )

    curve_column = unique_column_name("_curve", rows)
    position_column = unique_column_name("_position", rows)
    indexed_df = rows.withColumn(curve_column, hilbert_index(coords, bits))
    sort_keys = [curve_column, *map(quoted, tie_breakers)]
    ranked_df = with_row_index(
        indexed_df,
        sort_keys,
        position_column,
        partial(materialize, label="curve-order"),
    )

    n_rows = max(ranked_df.count(), 1)
    shard = f"({position_column} * {n_shards} DIV {n_rows})"
    slot = f"{position_column} - ({shard} * {n_rows} + {n_shards - 1}) DIV {n_shards}"
    shard_columns = {
        "curve_index": col(curve_column),
        "shard": expr(f"int{shard}"),
        "slot": expr(slot),
    }
    return ranked_df.withColumns(shard_columns).drop(curve_column, position_column)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write the output of ``assign_shards`` partitioned by shard, without another shuffle.

    Multiple tasks write each shard, each covering a contiguous range of the curve. ``path`` must
    not already exist.
    """
    writer = sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of the grid cell at ``coords``, with ``bits`` bits per coordinate.

    Coordinates are processed one bit at a time, most significant first. At each level the bits
    select a corner of the current hypercube, and a transition table gives that corner's position
    along the curve and the curve's orientation at the next level.
    """
    n_dims = len(coords)
    if not (1 <= n_dims <= MAX_DIMENSIONS and 1 <= bits <= 16 and n_dims * bits < 64):
        raise ValueError(
            f"use 1 to {MAX_DIMENSIONS} dimensions of 1 to 16 bits, 63 bits in all"
        )
    transitions = expr(f"array({', '.join(map(str, _build_transition_table(n_dims)))})")

    def advance_state(state: Column, level: Column) -> Column:
        level_bits = (getbit(state["cells"][axis], level) for axis in range(n_dims))
        corner = sum(
            shiftleft(bit.cast("int"), axis) for axis, bit in enumerate(level_bits)
        )
        transition = transitions[shiftleft(state["turn"], n_dims) + corner]
        index = shiftleft(state["index"], n_dims) + transition % (1 << n_dims)
        return _hilbert_state(state["cells"], shiftright(transition, n_dims), index)

    initial_state = _hilbert_state(array(*coords), lit(0), lit(0).cast("long"))
    return aggregate(sequence(lit(bits - 1), lit(0)), initial_state, advance_state)[
        "index"
    ]


def _hilbert_state(coords: Column, orientation: Column, index: Column) -> Column:
    return struct(
        coords.alias("cells"), orientation.alias("turn"), index.alias("index")
    )


def _build_transition_table(n_dims: int) -> list[int]:
    """Build the Hilbert curve state transition table, indexed by orientation and corner.

    Each entry packs the next orientation into the high bits and the corner's position along the
    curve into the low bits. An orientation encodes the curve's entry corner and exit axis for a
    hypercube, as in Hamilton, "Compact Hilbert Indices" (2006).
    """
    n_corners = 1 << n_dims

    def to_gray_code(value: int) -> int:
        return value ^ value >> 1

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> n_dims - shift) % n_corners

    def count_trailing_ones(value: int) -> int:
        return (value ^ value + 1).bit_length() - 1

    transitions = [0] * (n_corners * n_dims * n_corners)
    for orientation in range(n_corners * n_dims):
        entry, axis = divmod(orientation, n_dims)
        for position in range(n_corners):
            subcube_entry = to_gray_code((position - 1) // 2 * 2) if position else 0
            subcube_axis = count_trailing_ones((position - 1) | 1) if position else 0
            next_entry = entry ^ rotate_left(subcube_entry, axis + 1)
            next_orientation = next_entry * n_dims + (axis + subcube_axis + 1) % n_dims
            corner = entry ^ rotate_left(to_gray_code(position), axis + 1)
            transitions[orientation << n_dims | corner] = (
                next_orientation << n_dims | position
            )
    return transitions


def _quantile_bucket(
    rows: DataFrame, bits: int, materializer: Materializer, dimension: str
) -> Column:
    """Map each value of ``dimension`` to the quantile bucket that contains its midpoint rank.

    The driver collects only the minimum of each bucket, so at most ``2 ** bits`` values.
    """
    value = col(quoted(dimension))
    counts_df = materializer(rows.groupBy(value.alias("value")).count())
    total = counts_df.agg(F.sum("count")).scalar()
    mid_quantile = (col("so_far") - col("count") / 2) / total
    boundaries = (
        with_running_total(counts_df, ["value"], "count", "so_far", materializer)
        .where("value IS NOT NULL")
        .groupBy(floor(mid_quantile * (1 << bits)))
        .agg(F.min("value"))
        .collect()
    )
    data_type = counts_df.schema["value"].dataType

    def binary_search(bounds: Sequence[tuple]) -> Column:
        if len(bounds) == 1:
            return lit(bounds[0][0])
        mid = len(bounds) // 2
        in_upper_half = value >= lit(bounds[mid][1]).cast(data_type)
        return when(in_upper_half, binary_search(bounds[mid:])).otherwise(
            binary_search(bounds[:mid])
        )

    return binary_search([(0, None), *sorted(boundaries)])
