"""Strict parsing of CSV text with one record per line.

Spark's CSV reader repairs malformed quotes and accepts numbers such as ``1e5`` or ``+7``. Bank feed
ingestion must reject those lines, and these expressions let it do so inside the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    split,
    substr,
    when,
)

TEXT = "text"


class FieldType(NamedTuple):
    """The validation regex and target Spark type for a CSV field type."""

    pattern: str
    spark_type: str


# Most specific first. Anything else is text.
FIELD_TYPES = {
    "boolean": FieldType(r"(?i:true|false)", "boolean"),
    "integer": FieldType(r"-?[0-9]+", "int"),
    "decimal": FieldType(r"-?[0-9]+(?:\.[0-9]+)?", "double"),
    "date": FieldType(r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date"),
}

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED = r'[^",]*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED})'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD = rf'\G"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED})"?,'
_FIRST_LINE = rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"


def split_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, stripping any leading byte-order mark."""
    body = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    return array_remove(split(replace(body, lit("\r\n"), lit("\n")), "\n"), "")


def extract_first_line(text: Column) -> Column:
    """Return the first ``split_lines`` line without splitting the rest; null if there is none."""
    return nullif(regexp_extract(text, _FIRST_LINE, 1), lit(""))


def split_fields(line: Column) -> Column:
    """Split a line into raw fields for ``field_value``; null if its quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD), 1)
    unquoted_fields = when(~line.contains('"'), split(line, ","))
    return unquoted_fields.when(line.rlike(_WELL_FORMED_LINE), quoted_fields)


def field_value(field: Column) -> Column:
    """Unescape doubled quotes in a field; null if it is empty, whether quoted or not."""
    return nullif(replace(field, lit('""'), lit('"')), lit(""))


def try_cast_value(value: Column, type_name: str) -> Column:
    """Cast a value to the Spark type for ``type_name``; null if malformed or out of range."""
    if type_name == TEXT:
        return value
    pattern, spark_type = FIELD_TYPES[type_name]
    return when(rlike(value, lit(rf"\A{pattern}\z")), value.try_cast(spark_type))


def infer_field_type(value: Column, expected_type: Column) -> Column:
    """Infer a non-null value's type: ``expected_type`` if valid, else the most specific match."""
    type_checks = {name: isnotnull(try_cast_value(value, name)) for name in FIELD_TYPES}
    preferred = [
        when((expected_type == name) & is_valid, name)
        for name, is_valid in type_checks.items()
    ]
    fallbacks = [when(is_valid, name) for name, is_valid in type_checks.items()]
    return coalesce(*preferred, *fallbacks, lit(TEXT))
