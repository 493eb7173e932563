"""Test that operators accept column names that require quoting in SQL."""

from datetime import date

import pytest

from tallyhouse.operators import calendar, history, incremental, statistics
from tallyhouse.quality import measures, sequences, values
from tallyhouse.quality.bounds import at_least

OWNER = "plan id"
FROM = "valid from"
TO = "valid-to"
AMOUNT = "owner's share"
FIRST, LAST = date(2022, 1, 1), date(2022, 1, 4)

# Case name -> (operator, expected row count).
CASES = {
    "open": (
        lambda df: calendar.open_ranges_by_day(df, [OWNER], FROM, TO, FIRST, LAST),
        3,
    ),
    "as of": (
        lambda df: history.join_as_of(df.select(OWNER, FROM), df, [OWNER], FROM),
        2,
    ),
    "batches": (lambda df: incremental.keep_latest_batch_per_key(df, [OWNER], FROM), 1),
    "quantiles": (
        lambda df: statistics.exact_quantiles(df, df[AMOUNT], [50], [OWNER]),
        1,
    ),
    "estimates": (
        lambda df: statistics.estimate_quantiles(df, df[AMOUNT], [50], [OWNER]),
        1,
    ),
    "completeness": (
        lambda df: measures.completeness(df, [TO, AMOUNT], at_least(1), [OWNER]),
        2,
    ),
    "trend": (lambda df: sequences.not_decreasing(df, AMOUNT, [FROM], [OWNER]), 1),
    "ranges": (lambda df: sequences.find_overlapping_ranges(df, FROM, TO), 1),
    "casing": (lambda df: values.find_inconsistent_casing(df, OWNER), 0),
}


@pytest.mark.parametrize("case", CASES)
def test_operator_accepts_special_characters_in_column_names(frame, case):
    rows = [("a", FIRST, LAST, 1), ("a", date(2022, 1, 2), LAST, 2)]
    df = frame("a string, b date, c date, d int", rows).toDF(OWNER, FROM, TO, AMOUNT)
    operator, expected_count = CASES[case]
    assert len(operator(df).collect()) == expected_count
