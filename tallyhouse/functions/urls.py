"""Extract components from raw URLs.

Tracking data contains schemeless URLs, app links and unescaped text, for which ``parse_url`` fails
or returns null. These functions use plain string operations, so they never fail and do not decode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import instr, lit, replace, split_part, substring_index, when

from tallyhouse.functions.columns import Expression, as_column
from tallyhouse.functions.text import empty_to_null, right

# Schemes that are removed wherever they occur, in this order.
APP_SCHEME = "android-app://"
WEB_SCHEMES = ("http://", "https://")


def url_host(url: Expression) -> Column:
    """Extract the host: the text before the first ``/`` or ``?`` after stripping schemes."""
    return _before(_before(_strip_schemes(url, APP_SCHEME, *WEB_SCHEMES), "/"), "?")


def url_path(url: Expression) -> Column:
    """Extract the path between the first slash and the query, or all the text if it has neither."""
    stripped_url = _strip_schemes(url, *WEB_SCHEMES)
    slash_pos = instr(stripped_url, "/")
    return (
        when(slash_pos > 0, _before(right(stripped_url, -slash_pos), "?"))
        .when(stripped_url.contains("?"), "")
        .otherwise(stripped_url)
    )


def url_section(url: Expression) -> Column:
    """Extract the first segment of the path."""
    return _before(url_path(url), "/")


def url_parameter(url: Expression, name: str) -> Column:
    """Extract the value after the first ``name=``, even in a longer name; null if absent or empty."""
    after_name = split_part(as_column(url), lit(f"{name}="), lit(2))
    return empty_to_null(_before(after_name, "&"))


def _strip_schemes(url: Expression, *schemes: str) -> Column:
    text = as_column(url)
    for scheme in schemes:
        text = replace(text, lit(scheme))
    return text


def _before(text: Column, delimiter: str) -> Column:
    return substring_index(text, delimiter, 1)
