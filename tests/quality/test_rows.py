from datetime import datetime

import pytest

from tallyhouse.quality import rows
from tallyhouse.quality.bounds import (
    Bounds,
    at_most,
    between,
    exactly,
    strictly_between,
)
from tests.support import assert_rows, assert_values

# Each case pairs a rule factory with the IDs of the rows in ``table`` that violate the rule.
CASES = {
    "inclusive range": (lambda: rows.within("a", between(1, 2)), [3]),
    "strict range": (lambda: rows.within("a", strictly_between(1, 3)), [1, 3]),
    "bound of zero": (lambda: rows.within("a", at_most(0)), [1, 2, 3]),
    "expression": (lambda: rows.satisfies("a + b = 3"), [2, 3]),
    "not null": (lambda: rows.not_null("word"), [4]),
    "null": (lambda: rows.is_null("word"), [1, 2, 3]),
    "not empty": (lambda: rows.not_empty("word"), [3]),
    "condition": (lambda: rows.is_null("word").where("a > 1"), [2, 3]),
    "length in code points": (lambda: rows.length_within("word", exactly(2)), [3]),
    "set fails null": (lambda: rows.in_set("a", [1, 2]), [3, 4]),
    "set passes null": (lambda: rows.in_set("a", [1, 2], null_passes=True), [3]),
    "forbidden set": (lambda: rows.not_in_set("a", [1, 1]), [1]),
    "like any": (lambda: rows.like("word", "a%", "_🙂"), [3]),
    "like all": (lambda: rows.like("word", "a%", "__", match_on="all"), [2, 3]),
    "like none": (lambda: rows.not_like("word", "a%", "__"), [1, 2]),
    "like not all": (lambda: rows.not_like("word", "a%", "__", match_on="any"), [1]),
    "regex fails null": (lambda: rows.matches("word", "^a", flags="i"), [3, 4]),
    "regex all": (lambda: rows.matches("word", "a", "b", match_on="all"), [2, 3, 4]),
    "regex none": (lambda: rows.not_matches("word", "a", "A"), [1, 2]),
    "regex not all": (lambda: rows.not_matches("word", "a", "A", match_on="any"), []),
    "greater": (lambda: rows.greater_than("a", "b"), [1, 2]),
    "greater or equal": (lambda: rows.greater_than("a", "b", or_equal=True), [1]),
    "equal": (lambda: rows.equal_to("a", "b"), [1, 3]),
    "equal with nulls": (lambda: rows.equal_to("a", "b", null_safe=True), [1, 3, 4]),
    "pair that a null could be": (lambda: rows.pair_in_set("a", "b", [(1, 2)]), [2, 3]),
    "pair that a null cannot be": (
        lambda: rows.pair_in_set("a", "b", [(3, 1)]),
        [1, 2, 4],
    ),
    "distinct in row": (lambda: rows.distinct_within_row(["a", "b"]), [2, 4]),
    "distinct in full row": (
        lambda: rows.distinct_within_row(["a", "b"], rows.ANY_MISSING),
        [2],
    ),
}


@pytest.fixture(scope="module")
def table(frame):
    return frame(
        "id int, a int, b int, word string",
        [(1, 1, 2, "ab"), (2, 2, 2, "A🙂"), (3, 3, 1, ""), (4, None, 2, None)],
    )


@pytest.mark.parametrize("case", CASES)
def test_rule_returns_violating_rows(table, case):
    make_rule, expected_ids = CASES[case]
    assert [row.id for row in make_rule()(table).collect()] == expected_ids


def test_row_is_reported_once_per_violated_rule(table):
    rules = {"small": rows.within("a", at_most(1)), "filled": rows.not_empty("word")}
    assert_rows(
        rows.find_rule_violations(table, rules, ["id"]),
        [("small", 2, "2"), ("small", 3, "3"), ("filled", 3, "")],
    )


def test_timestamp_bounds_ignore_session_time_zone(frame):
    df = frame(
        "at timestamp_ntz", [datetime(2022, 1, 1, hour) for hour in (11, 12, 13)]
    )
    rule = rows.within("at", at_most(datetime(2022, 1, 1, 12)))
    assert_values(rule(df), [datetime(2022, 1, 1, 13)])


@pytest.mark.parametrize(
    "make_rule",
    [
        lambda: Bounds(),
        lambda: rows.like("word", "%", match_on="some"),
        lambda: rows.pair_in_set("a", "b", [(1, 2, 3)]),
        lambda: rows.distinct_within_row(["a", "b"], ignore_row_if="never"),
    ],
)
def test_rejects_invalid_rule_arguments(spark, make_rule):
    with pytest.raises(ValueError):
        make_rule()
