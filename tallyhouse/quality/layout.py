"""Schema checks on column names and types, across any number of files at once.

Checks run on a DataFrame of layouts with one row per file or table. The ``columns`` array holds the
uppercase column names and the optional ``types`` array holds their Spark types. A rule is an
expression that returns an array of violations, and ``find_layout_violations`` applies multiple
rules in one pass. Positions are 1-based, and a duplicate name resolves to its first position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    col,
    concat,
    expr,
    get,
    inline,
    lit,
    nullif,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.csv_text import FIELD_TYPES, TEXT, infer_field_type
from tallyhouse.quality.bounds import Bounds, exactly
from tallyhouse.session import create_small_df
from tallyhouse.sources.files import HADOOP_S3_SCHEMES

ColumnNames = Sequence[str] | Column

_LAYOUT_SCHEMA = "columns array<string>, types array<string>"
_VIOLATION_TYPE = (
    "struct<rule_name string, column_name string, expected string, observed string>"
)


def get_table_layout(table: DataFrame) -> DataFrame:
    """Return the layout of a DataFrame without reading any data."""
    layout = (
        [name.upper() for name in table.columns],
        [dtype for _, dtype in table.dtypes],
    )
    return create_small_df(table.sparkSession, [layout], _LAYOUT_SCHEMA)


def read_parquet_layouts(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``path`` and layout of every Parquet file under ``directory``.

    The footers are read on the executors.
    """

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            footers = map(pq.read_schema, batch["uri"].to_pylist())
            schemas = [
                from_arrow_schema(footer, prefer_timestamp_ntz=True)
                for footer in footers
            ]
            columns = [[name.upper() for name in schema.names] for schema in schemas]
            types = [
                [field.dataType.simpleString() for field in schema]
                for schema in schemas
            ]
            yield pa.record_batch(
                {"path": batch["path"], "columns": columns, "types": types}
            )

    files_df = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    uri = regexp_replace("_metadata.file_path", HADOOP_S3_SCHEMES, "s3:").alias("uri")
    return files_df.select("path", uri).mapInArrow(
        read_footers, f"path string, {_LAYOUT_SCHEMA}"
    )


def find_layout_violations(layouts: DataFrame, *rules: Column) -> DataFrame:
    """Return one row per violation: ``rule_name``, ``column_name``, ``expected``, ``observed``."""
    return layouts.select("*", inline(concat(*rules))).drop("columns", "types")


def layout_faults(table: DataFrame, rules: Sequence[Column]) -> DataFrame:
    """Return the layout violations of a single table, for use as a check in a suite."""
    return find_layout_violations(get_table_layout(table), *rules)


def has_columns(names: ColumnNames) -> Column:
    """Report required columns that are ``missing``."""
    expected = _upper(names)
    missing = array_except(expected, "columns")
    return transform(
        missing,
        lambda name: _build_violation("missing", name, _place(expected, name), None),
    )


def lacks_columns(names: ColumnNames) -> Column:
    """Report ``forbidden`` columns that are present."""
    return _violations_with_positions(
        "forbidden", array_intersect("columns", _upper(names))
    )


def has_only_columns(names: ColumnNames) -> Column:
    """Report columns not listed in ``names`` as ``unexpected``."""
    return _violations_with_positions(
        "unexpected", array_except("columns", _upper(names))
    )


def has_exact_columns(names: ColumnNames, ordered: bool = False) -> Column:
    """Report missing and unexpected columns and, if ``ordered``, columns that have ``moved``."""
    expected = _upper(names)
    name_violations = concat(has_columns(expected), has_only_columns(expected))
    if not ordered:
        return name_violations
    moved = F.filter(
        expected, lambda name: _place("columns", name) != _place(expected, name)
    )
    order_violations = transform(
        moved,
        lambda name: _build_violation(
            "moved", name, _place(expected, name), _place("columns", name)
        ),
    )
    return concat(name_violations, order_violations)


def has_column_at(name: str, position: int) -> Column:
    """Report a column that is missing or has ``moved`` from the expected position."""
    observed = _place("columns", lit(name.upper()))
    moved = _violation_if(
        observed != position,
        _build_violation("moved", name.upper(), position, observed),
    )
    return concat(has_columns([name]), moved)


def has_column_count(allowed: Bounds | Column | int) -> Column:
    """Report a column ``count`` that is out of bounds or differs from the given number."""
    bounds = allowed if isinstance(allowed, Bounds) else exactly(allowed)
    expected = f"{bounds.low} to {bounds.high}" if bounds is allowed else allowed
    observed = size("columns")
    return _violation_if(
        ~bounds.hold(observed), _build_violation("count", None, expected, observed)
    )


def has_type_in(name: str, types: Sequence[str]) -> Column:
    """Report a ``type`` violation if the column is missing or its type is not in ``types``."""
    allowed = [dtype.lower() for dtype in types]
    observed = get("types", _place("columns", lit(name.upper())) - 1)
    violation = _build_violation("type", name.upper(), " or ".join(allowed), observed)
    return _violation_if(observed.isNull() | ~observed.isin(allowed), violation)


def find_inferred_type_mismatches(
    values: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Return groups with a string ``value`` that does not match the group's ``expected_type``.

    ``observed_type`` is the narrowest type that matches every value in the group, and
    ``bad_values`` counts the values that do not match the expected type. Any value is valid text,
    and an integer is a valid decimal.
    """
    type_predicates = {dtype: f"kind = '{dtype}'" for dtype in FIELD_TYPES}
    type_predicates["decimal"] = "kind IN ('integer', 'decimal')"
    observed_cases = " ".join(
        f"WHEN bool_and({predicate}) THEN '{dtype}'"
        for dtype, predicate in type_predicates.items()
    )
    expected_cases = " ".join(
        f"WHEN '{dtype}' THEN {predicate}"
        for dtype, predicate in type_predicates.items()
    )
    return (
        values.where(col("expected_type") != TEXT)
        .withColumn("kind", infer_field_type(col("value"), col("expected_type")))
        .groupBy(*group_by, "expected_type")
        .agg(
            expr(f"CASE {observed_cases} ELSE '{TEXT}' END AS observed_type"),
            expr(
                f"count_if(NOT CASE expected_type {expected_cases} END) AS bad_values"
            ),
        )
        .where("bad_values > 0")
    )


def _upper(names: ColumnNames) -> Column:
    if isinstance(names, Column):
        return names
    return lit([name.upper() for name in names]).cast("array<string>")


def _place(names: Column | str, name: Column) -> Column:
    return nullif(array_position(names, name), lit(0)).cast("int")


def _violations_with_positions(rule_name: str, names: Column) -> Column:
    return transform(
        names,
        lambda name: _build_violation(rule_name, name, None, _place("columns", name)),
    )


def _violation_if(condition: Column, violation: Column) -> Column:
    return when(condition, array(violation)).otherwise(array())


def _build_violation(
    rule_name: str, column: Any, expected: Any, observed: Any
) -> Column:
    return struct(*map(lit, (rule_name, column, expected, observed))).cast(
        _VIOLATION_TYPE
    )
