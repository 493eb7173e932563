"""Tests for strict CSV parsing, using synthetic valid and malformed lines."""

import csv
import itertools
import re
from datetime import date

import pytest
from pyspark.sql.functions import col, transform

from tallyhouse.functions import csv_text
from tests.support import assert_rows, assert_values


def parse_lines(lines_df):
    fields = csv_text.split_fields(col("line"))
    return lines_df.select("line", transform(fields, csv_text.field_value))


def test_all_short_lines_match_python_csv_reader_or_are_rejected(frame):
    lines = [
        "".join(s) for n in range(1, 8) for s in itertools.product('a",', repeat=n)
    ]
    field_pattern = '("([^"]|"")*"|[^",]*)'

    def reference_parse(line):
        if re.fullmatch(f"{field_pattern}(,{field_pattern})*", line):
            return [value or None for value in next(csv.reader([line]))]
        return None

    assert_rows(
        parse_lines(frame("line string", lines)),
        [(line, reference_parse(line)) for line in lines],
    )


def test_parses_very_long_quoted_field(frame):
    line = '"' + 'a"",' * 100_000 + '",z'
    assert_rows(
        parse_lines(frame("line string", [line])), [(line, ['a",' * 100_000, "z"])]
    )


def test_split_lines_drops_only_leading_bom_and_empty_lines(frame):
    files_df = frame("text string", ["\ufeffa\r\n\r\n \n\ufeffb\n", "\ufeff", ""])
    assert_values(
        files_df.select(csv_text.split_lines(col("text"))),
        [["a", " ", "\ufeffb"], [], []],
    )


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            "integer",
            {"-2147483648": -(2**31), "007": 7},
            ["2147483648", "+1", "1.0", " 1", "١"],
        ),
        ("decimal", {"-1.50": -1.5, "3": 3.0}, ["1e5", ".5", "5.", "NaN", "1,5", "1d"]),
        ("boolean", {"TRUE": True, "fAlse": False}, ["t", "1", "yes", "true "]),
        (
            "date",
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2020-2-1", "2020-02-01T00"],
        ),
    ],
)
def test_try_cast_value_requires_strict_format(frame, kind, accepted, refused):
    raw_df = frame("value string", [*accepted, *refused])
    typed_df = raw_df.select("value", csv_text.try_cast_value(col("value"), kind))
    assert_rows(typed_df, (accepted | dict.fromkeys(refused)).items())
