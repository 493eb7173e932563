"""Deduplicate, parse and validate the daily CSV files uploaded by offices."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    posexplode_outer,
    size,
    sort_array,
    transform,
    try_element_at,
    upper,
    when,
)

from tallyhouse.functions.columns import any_of
from tallyhouse.functions.csv_text import (
    FIELD_TYPES,
    TEXT,
    field_value,
    split_fields,
    extract_first_line,
    split_lines,
    try_cast_value,
)
from tallyhouse.sources import tables
from tallyhouse.sources.workspace import materialize_for_broadcast


class FeedColumn(NamedTuple):
    """A mapping from a CSV header name to its warehouse column name and data type."""

    heading: str
    name: str
    kind: str = TEXT

    @property
    def spark_type(self) -> str:
        return "string" if self.kind == TEXT else FIELD_TYPES[self.kind].spark_type


@dataclass(frozen=True)
class Feed:
    """The files matching ``<folder>/*.csv``, which are loaded into one source table."""

    folder: str
    source: str
    columns: tuple[FeedColumn, ...]

    @property
    def headings(self) -> list[str]:
        """The header names in order, uppercased for case-insensitive matching."""
        return [column.heading.upper() for column in self.columns]

    def owns_key(self) -> Column:
        """Check whether ``object_key`` belongs to this feed. The prefix filter is pushed down."""
        return expr(
            f"startswith(object_key, '{self.folder}/') AND endswith(object_key, '.csv') "
            f"AND NOT contains(substr(object_key, {len(self.folder) + 2}), '/')"
        )


# The directories and file schemas agreed with the offices.
CUSTOMER_FILES = Feed(
    "customer",
    tables.CUSTOMER_CHANGES,
    (
        FeedColumn("date", "record_date", "date"),
        FeedColumn("customerId", "customer_id"),
        FeedColumn("firstName", "first_name"),
        FeedColumn("lastName", "last_name"),
        FeedColumn("phone", "phone"),
        FeedColumn("email", "email"),
        FeedColumn("gender", "gender"),
        FeedColumn("address", "address"),
        FeedColumn("is_active", "is_active", "boolean"),
    ),
)
RISK_DRIVER_FILES = Feed(
    "customerDrivers",
    tables.RISK_DRIVERS,
    (
        FeedColumn("date", "record_date", "date"),
        FeedColumn("customerId", "customer_id"),
        FeedColumn("monthly_salary", "monthly_salary", "decimal"),
        FeedColumn("health_score", "health_score", "integer"),
        FeedColumn("current_debt", "current_debt", "decimal"),
        FeedColumn("category", "category"),
    ),
)
LOAN_FILES = Feed(
    "transactions",
    tables.LOANS,
    (
        FeedColumn("date", "record_date", "date"),
        FeedColumn("customerId", "customer_id"),
        FeedColumn("paymentPeriod", "payment_period", "integer"),
        FeedColumn("loanAmount", "loan_amount", "decimal"),
        FeedColumn("currencyType", "currency_type"),
        FeedColumn("evaluationChannel", "evaluation_channel"),
        FeedColumn("interest_rate", "interest_rate", "decimal"),
    ),
)
FEEDS = (CUSTOMER_FILES, RISK_DRIVER_FILES, LOAN_FILES)

# Row types returned by ``parse_feed_lines``: a file record, a valid line or a rejected line.
FILE = "file"
ACCEPTED = "accepted"
REJECTED = "rejected"

NO_HEADER = "no header"
WRONG_HEADER = "header does not name the feed's columns"

LINES_PER_BLOCK = 2_000


def lookup_by_feed(
    get_value: Callable[[Feed], Any], feeds: Sequence[Feed] = FEEDS
) -> Column:
    """Return a per-feed literal based on ``object_key``, or null if no feed matches."""
    return coalesce(*(when(feed.owns_key(), lit(get_value(feed))) for feed in feeds))


def get_latest_files(uploads: DataFrame) -> DataFrame:
    """Return the latest upload per ``object_key``, with the upload count in ``uploads``.

    Duplicates are detected from the keys alone, so only re-uploaded file contents are shuffled.
    """
    if "file_text" not in uploads.columns:
        return _get_latest_uploads(uploads)
    duplicate_keys = (
        uploads.groupBy("object_key").count().where("count > 1").drop("count")
    )
    duplicate_keys = materialize_for_broadcast(duplicate_keys, "resent-keys")
    single_uploads = uploads.join(duplicate_keys, "object_key", "left_anti").selectExpr(
        "*", "1L AS uploads"
    )
    return single_uploads.unionByName(
        _get_latest_uploads(uploads.join(duplicate_keys, "object_key", "left_semi"))
    )


def get_latest_feed_files(
    uploads: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Apply ``get_latest_files`` to the uploads that belong to the given feeds."""
    return get_latest_files(uploads.where(any_of(feed.owns_key() for feed in feeds)))


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` column with the uppercased fields of the first line of ``file_text``.

    The header is empty if the file has no lines or its first line has malformed quoting.
    """
    fields = split_fields(col("header"))
    header_names = transform(
        fields, lambda raw: upper(coalesce(field_value(raw), lit("")))
    )
    first_lines = files.withColumn("header", extract_first_line(col("file_text")))
    return first_lines.withColumn("header", coalesce(header_names, array()))


def is_valid_header(expected_header: Column) -> Column:
    """Check whether ``header`` contains exactly the expected columns, in any order."""
    return sort_array("header") == sort_array(expected_header)


def parse_feed_lines(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate every file and line of a feed in a single pass.

    ``part`` holds the row type. Each file produces one ``FILE`` row, with a ``reason`` if it is
    empty or rejected. Each data line produces an ``ACCEPTED`` row with the feed's typed columns,
    or a ``REJECTED`` row with the ``line`` and the ``reason``. ``line_number`` indexes the
    non-empty lines, starting at 0 for the header.

    Lines are repartitioned in blocks before parsing, so a large file does not cause task skew.
    """
    upload_columns = ("object_key", "upload_id", "uploaded_at")
    file_error = when(size("lines") == 0, NO_HEADER).when(
        ~is_valid_header(lit(feed.headings)), WRONG_HEADER
    )
    indices_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in feed.headings
    )
    lines = (
        with_header(files)
        .withColumn("lines", split_lines(col("file_text")))
        .withColumns(
            {"file_fault": file_error, "places": expr(f"array({indices_sql})")}
        )
        .select(
            *upload_columns,
            "file_fault",
            "places",
            posexplode_outer("lines").alias("at", "line"),
        )
        .transform(_parse_fields_in_blocks)
    )
    text_columns = {
        f"{column.name}_text": field_value(expr(f"get(fields, places[{i}])"))
        for i, column in enumerate(feed.columns)
    }
    typed_columns = {
        c.name: try_cast_value(col(f"{c.name}_text"), c.kind) for c in feed.columns
    }
    line_error = when(expr("at > 0"), _line_rejection_reason(feed))
    row_type_sql = (
        f"if(at > 0, if(reason IS NULL, '{ACCEPTED}', '{REJECTED}'), '{FILE}')"
    )
    return (
        lines.withColumns(text_columns)
        .withColumns(typed_columns)
        .withColumn("reason", coalesce("file_fault", line_error))
        .withColumn("part", expr(row_type_sql))
        .selectExpr(
            *upload_columns,
            "coalesce(at, 0) AS line_number",
            f"if(part = '{ACCEPTED}', NULL, line) AS line",
            "reason",
            *(
                f"if(part = '{ACCEPTED}', {name}, NULL) AS {name}"
                for name in typed_columns
            ),
            "part",
        )
    )


def extract_feed_values(files: DataFrame) -> DataFrame:
    """Return one row per non-null field value, whether or not it matches the expected type.

    Values are extracted only where the header, quoting and field count are valid. The output
    columns are ``object_key``, the uppercased ``column_name``, ``expected_type`` and ``value``.
    """
    expected_header = lookup_by_feed(lambda feed: feed.headings)
    type_by_column = map_from_arrays(
        expected_header, lookup_by_feed(lambda feed: [c.kind for c in feed.columns])
    )
    expected_types = transform(
        "header", lambda name: try_element_at(type_by_column, name)
    )
    file_columns = ("object_key", "header", "kinds")
    lines = when(is_valid_header(expected_header), split_lines(col("file_text")))
    # Keep the conditions inside the generators; as filters they would parse the text again.
    return (
        with_header(files)
        .withColumn("kinds", expected_types)
        .select(*file_columns, posexplode_outer(lines).alias("at", "line"))
        .where("at > 0")
        .transform(_parse_fields_in_blocks)
        .selectExpr(
            *file_columns,
            "posexplode_outer(if(size(fields) = size(header), fields, NULL))",
        )
        .where("col != ''")
        .withColumn("value", field_value(col("col")))
        .selectExpr("*", "header[pos] AS column_name", "kinds[pos] AS expected_type")
        .select("object_key", "column_name", "expected_type", "value")
    )


def _get_latest_uploads(uploads: DataFrame) -> DataFrame:
    columns_sql = ", ".join(name for name in uploads.columns if name != "object_key")
    latest_sql = (
        f"max_by(struct({columns_sql}), struct(uploaded_at, upload_id)) AS latest"
    )
    latest_per_key = uploads.groupBy("object_key").agg(
        expr(latest_sql), expr("count(*) AS uploads")
    )
    return latest_per_key.select("object_key", "latest.*", "uploads")


def _parse_fields_in_blocks(lines: DataFrame) -> DataFrame:
    blocks = lines.withColumn("block", expr(f"at DIV {LINES_PER_BLOCK}"))
    rebalanced = blocks.hint("rebalance", "object_key", "block")
    return rebalanced.withColumn("fields", split_fields(col("line")))


def _line_rejection_reason(feed: Feed) -> Column:
    type_checks_sql = " ".join(
        f"WHEN {name}_text IS NOT NULL AND {name} IS NULL THEN '{header_name} is not a valid {field_type}'"
        for header_name, name, field_type in feed.columns
        if field_type != TEXT
    )
    return expr(f"""CASE WHEN fields IS NULL THEN 'broken quoting'
                 WHEN size(fields) != {len(feed.columns)} THEN 'wrong number of fields'
                 {type_checks_sql} END""")
