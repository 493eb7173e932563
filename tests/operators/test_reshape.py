import operator

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tallyhouse.operators import reshape
from tests.support import assert_rows, settings


@pytest.fixture(scope="module")
def shirts(frame):
    rows = [
        ("S", "red", 1),
        ("S", "red", 1),
        ("S", "sky-blue", 5),
        ("M", "red", 2),
        ("M", None, 9),
    ]
    return frame("size string, colour string, sold int", rows)


def test_select_except_is_case_insensitive(shirts):
    assert reshape.select_except(shirts, ["COLOUR"], "a_", "_z").columns == [
        "a_size_z",
        "a_sold_z",
    ]


def test_only_empty_strings_become_null(frame):
    df = frame("a string, b string, n int", [("", "", 0), (" ", "x", 1)])
    assert_rows(reshape.empty_text_to_null(df), [(None, None, 0), (" ", "x", 1)])
    assert_rows(
        reshape.empty_text_to_null(df, ["B", "n"]), [("", None, 0), (" ", "x", 1)]
    )


def test_union_uses_first_seen_column_names_and_types(frame):
    tables = {
        "old": frame("id int, lucky string", [(1, "pi")]),
        "new": frame("colour string, LUCKY int, ID int", [("red", 7, 2)]),
    }
    union_df = reshape.union_tables(tables, types={"Id": "double"})
    assert union_df.columns == ["source_relation", "id", "lucky", "colour"]
    assert_rows(union_df, [("old", 1.0, "pi", None), ("new", 2.0, "7", "red")])
    assert reshape.union_tables(tables, "from", include=["COLOUR"]).columns == [
        "from",
        "colour",
    ]
    with pytest.raises(ValueError, match="not both"):
        reshape.union_tables(tables, include=["id"], exclude=["lucky"])


def test_unpivot_keeps_null_values(frame):
    df = frame(
        "id int, secret string, paid boolean, note string", [(1, "x", True, None)]
    )
    assert_rows(
        reshape.unpivot(df, keep=["id"], remove=["SECRET"]),
        [(1, "paid", "true"), (1, "note", None)],
    )


def test_pivot_aggregates_are_zero_when_no_rows_match(shirts):
    aggregates = [
        *reshape.pivot_aggregates("colour", ["red", "sky-blue"]),
        *reshape.pivot_aggregates("sold", [2], compare=operator.ge, prefix="from_"),
        *reshape.pivot_aggregates(
            "colour",
            ["red"],
            aggregate=count_distinct,
            then=col("sold"),
            otherwise=None,
            suffix="_kinds",
        ),
    ]
    pivoted_df = shirts.groupBy("size").agg(*aggregates)
    assert pivoted_df.columns == ["size", "red", "sky_blue", "from_2", "red_kinds"]
    assert_rows(pivoted_df, [("S", 2, 1, 1, 1), ("M", 1, 0, 2, 1)])


def test_colliding_pivot_column_names_get_numeric_suffixes():
    names = reshape.pivot_column_names(["A", "a", "a_2", "", "?", "Day"], taken=["day"])
    assert names == ["a", "a_2", "a_2_2", "blank", "blank_2", "day_2"]


def test_values_sort_by_descending_frequency_with_nulls_last_on_ties(shirts):
    assert_rows(
        reshape.top_values(shirts, "colour", 2), [(1, "red", 3), (2, "sky-blue", 1)]
    )
    assert reshape.collect_distinct_values(shirts, "colour") == [
        "red",
        "sky-blue",
        None,
    ]
    assert reshape.collect_distinct_values(
        shirts, "colour", F.max("sold").desc(), 2
    ) == [None, "sky-blue"]


def test_exceeding_pivot_max_values_raises_instead_of_truncating(spark, shirts):
    with settings(spark, {"spark.sql.pivotMaxValues": "2"}), pytest.raises(ValueError):
        reshape.collect_distinct_values(shirts, "colour")
