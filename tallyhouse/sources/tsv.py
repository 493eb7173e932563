"""Read and write headerless TSV files in the text format used by database bulk loaders.

Tabs, line breaks and backslashes are backslash-escaped, and nulls use a dedicated marker.
Unlike quoted CSV, every value round-trips exactly and each record is a single line, so Spark can
split a large file across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    get,
    lit,
    raise_error,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

NULL_MARKER = "\\N"

_BACKSLASH = "\\"
_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def write_tsv(df: DataFrame, path: str) -> None:
    """Write one TSV line per row to a directory that must not already exist."""
    values = array(*(col(name).cast("string") for name in df.columns))
    df.select(array_join(transform(values, _escape), "\t", NULL_MARKER)).write.text(
        path
    )


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read such files with declared types; a line with a wrong number of fields fails the read."""
    fields = split("value", "\t")
    error_message = concat(
        lit(f"expected {len(schema)} tab-separated fields in: "), "value"
    )
    values = when(size(fields) == len(schema), transform(fields, _unescape))
    lines = spark.read.text(path, lineSep="\n").select(
        values.otherwise(raise_error(error_message)).alias("values")
    )
    return lines.select(
        *(get("values", i).cast(c.dataType).alias(c.name) for i, c in enumerate(schema))
    )


def _escape(text: Column) -> Column:
    text = replace(text, lit(_BACKSLASH), lit(_BACKSLASH * 2))
    for char, escaped in _ESCAPES.items():
        text = replace(text, lit(char), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for char, escaped in _ESCAPES.items():
            segment = replace(segment, lit(escaped), lit(char))
        return segment

    # Split on double backslashes first so an escaped backslash cannot start an escape sequence.
    unescaped = array_join(
        transform(split(text, r"\\\\"), unescape_segment), _BACKSLASH
    )
    return when(~text.contains(_BACKSLASH), text).when(text != NULL_MARKER, unescaped)
