"""Discover tables by name pattern so that related tables can be read together."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.stored_table import StoredTable

_WILDCARDS = {"%": ".*", "_": "."}


def find_stored_tables(
    spark: SparkSession,
    root: str,
    schema_pattern: str,
    table_pattern: str,
    exclude: str = "",
) -> dict[str, DataFrame]:
    """Return the matching tables at ``root/<schema>/<table>``, keyed by ``schema.table``.

    Patterns use case-insensitive SQL LIKE wildcards: ``%`` matches any string and ``_`` matches
    one character. Use ``prefix%`` for a prefix search.
    """
    tables = {}
    for schema in SharedPath(spark, root).children():
        if not _matches_like_pattern(schema, schema_pattern):
            continue
        for name in SharedPath(spark, f"{root}/{schema}").children():
            table = StoredTable(spark, f"{root}/{schema}/{name}")
            if (
                _matches_like_pattern(name, table_pattern)
                and not _matches_like_pattern(name, exclude)
                and table.exists()
            ):
                tables[f"{schema}.{name}"] = table.read()
    return tables


def find_catalog_tables(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Like ``find_stored_tables``, for the permanent tables and views in Spark's catalog."""
    schemas = [
        db.name
        for db in spark.catalog.listDatabases()
        if _matches_like_pattern(db.name, schema_pattern)
    ]
    return {
        f"{schema}.{table.name}": spark.table(f"`{schema}`.`{table.name}`")
        for schema in schemas
        for table in spark.catalog.listTables(schema)
        if not table.isTemporary
        and _matches_like_pattern(table.name, table_pattern)
        and not _matches_like_pattern(table.name, exclude)
    }


def _matches_like_pattern(name: str, pattern: str) -> bool:
    regex = "".join(_WILDCARDS.get(char) or re.escape(char) for char in pattern)
    return re.fullmatch(regex, name, re.IGNORECASE | re.DOTALL) is not None
