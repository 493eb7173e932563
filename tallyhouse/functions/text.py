"""String functions for surrogate keys, regex matching and column name slugs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat_ws,
    lit,
    lower,
    md5,
    nullif,
    rlike,
    substr,
    when,
)

from tallyhouse.functions.columns import Expression, as_column

# Captures an escape sequence or character class (where $ is literal), or matches a bare $ anchor.
_END_ANCHOR = re.compile(r"(\\Q.*?\\E|\\.|\[\^?\]?(?:\\.|[^\]\\])*\])|\$", re.DOTALL)


def surrogate_key(*columns: Expression) -> Column:
    """Return the hex MD5 of the dash-joined string values. Nulls hash the same as empty strings."""
    string_cols = [
        coalesce(as_column(column).cast("string"), lit("")) for column in columns
    ]
    return md5(concat_ws("-", *string_cols))


def matches_regex(text: Expression, pattern: str, flags: str = "") -> Column:
    """Check whether a Java regular expression matches anywhere in the text; false for null.

    By default, a dot matches line breaks, and ``^`` and ``$`` anchor to the whole string. Flags:
    ``i`` case-insensitive (ASCII), ``c`` case-sensitive (default), ``m`` multiline, ``s`` single-line
    (default), ``x`` ignore whitespace in the pattern. If flags conflict, the last takes precedence.
    """
    if unknown_flags := set(flags) - set("icmsx"):
        raise ValueError(
            f"unknown regular expression flags: {''.join(sorted(unknown_flags))}"
        )
    multiline = flags.rfind("m") > flags.rfind("s")
    ignore_case = flags.rfind("i") > flags.rfind("c")
    if not multiline:
        # Java's $ would also match before a final line break.
        pattern = _END_ANCHOR.sub(lambda match: match.group(1) or r"\z", pattern)
    inline_flags = (
        ("md" if multiline else "s") + "i" * ignore_case + "x" * ("x" in flags)
    )
    return coalesce(
        rlike(as_column(text), lit(f"(?{inline_flags}){pattern}")), lit(False)
    )


def lower_locale_independent(text: Expression) -> Column:
    """Lowercase text using Unicode rules, regardless of the JVM locale."""
    return collate(lower(collate(as_column(text), "UNICODE")), "UTF8_BINARY")


def empty_to_null(text: Expression) -> Column:
    """Convert empty strings to null. Whitespace is preserved."""
    return nullif(as_column(text), lit(""))


def right(text: Expression, length: Expression) -> Column:
    """Return the last ``length`` characters or, if negative, all but the first ``-length``."""
    text, length = as_column(text), as_column(length)
    return when(length < 0, substr(text, 1 - length)).when(
        length >= 0, F.right(text, length)
    )


def slugify(text: str) -> str:
    """Build a lowercase column name: spaces and dashes become ``_``; only ``[a-z0-9_]`` is kept."""
    return re.sub(r"[^a-z0-9_]", "", re.sub(r"[ -]+", "_", text.lower()))
