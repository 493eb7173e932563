"""Tests for checks given expressions instead of column names, or value sets containing null."""

from datetime import date

from pyspark.sql.functions import lower

from tallyhouse.quality import keys, measures, rows, sequences, values
from tallyhouse.quality.bounds import at_most
from tests.support import assert_rows, assert_values

JAN, FEB, MAR, APR = (date(2020, month, 1) for month in (1, 2, 3, 4))


def test_null_in_value_set_is_treated_as_regular_value(frame):
    df = frame("x string", ["a", "z", "z", None])
    assert_values(rows.in_set("x", ["a", None])(df), ["z", "z"])
    assert_values(rows.not_in_set("x", ["a", None])(df), ["a", None])
    assert_values(values.common_value_outside(df, "x", ["a", None]).select("x"), ["z"])
    mismatches_df = values.find_value_set_mismatches(df, "x", ["a", "b", None])
    assert_rows(mismatches_df, [("z", "unexpected"), ("b", "missing")])
    assert_values(values.missing_values(df.dropna(), "x", ["a", None]), [None])


def test_open_ended_range_can_be_bounded_by_expression(frame):
    ranges = [("a", JAN, FEB), ("A", FEB, None), ("b", MAR, None), ("B", APR, None)]
    df = frame("id string, starts date, ends date", ranges)
    end_expr = "coalesce(ends, DATE '2099-01-01')"

    def find_invalid_starts(*group_by, gaps):
        return sequences.find_overlapping_ranges(
            df, "starts", end_expr, group_by, gaps
        ).select("starts")

    assert_values(find_invalid_starts("lower(id)", gaps="not_allowed"), [MAR])
    assert_values(find_invalid_starts(lower("id"), gaps="required"), [JAN, MAR])
    assert_values(find_invalid_starts(gaps="allowed"), [FEB, MAR])


def test_keys_groups_and_sequences_accept_expressions(frame):
    df = frame(
        "name string, n double", [("a", 0.5), (" A", 1.0), ("b", 2.0), (None, 2.5)]
    )
    normalized_name = "lower(trim(name)) AS name"
    assert_rows(keys.duplicate_values(df, normalized_name), [("a", 2)])
    single_spelling_rule = measures.MeasureRule("count(DISTINCT name)", at_most(1))
    assert_rows(single_spelling_rule(df, [normalized_name]), [("a", 2)])
    medians_df = measures.quantile_outside(df, "n", at_most(1), group_by=["n > 1.5"])
    assert_values(medians_df.select("observed"), [2.25])
    assert_rows(sequences.find_sequence_violations(df, "n / 0.5"), [(4.0, 2.0)])
