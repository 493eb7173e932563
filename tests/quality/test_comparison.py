import pytest

from tallyhouse.quality import comparison
from tests.support import assert_rows, assert_values


@pytest.fixture(scope="module")
def booked(frame):
    return frame(
        "day int, amount int", [(1, 100), (1, 100), (2, 50), (3, 0), (None, 5)]
    )


@pytest.fixture(scope="module")
def paid(frame):
    return frame("day int, amount int", [(1, 100), (2, 51), (3, 9), (4, 1), (None, 5)])


def test_tables_are_compared_as_sets_unless_copies_count(booked, paid):
    assert_rows(comparison.table_difference(booked, paid, ["day"]), [("b_minus_a", 4)])
    assert_rows(
        comparison.table_difference(booked, paid, ["day"], count_copies=True),
        [("a_minus_b", 1), ("b_minus_a", 4)],
    )


def test_failures_add_the_imbalance_between_the_sides(booked, paid):
    difference = comparison.table_difference(booked, paid)
    assert_values(difference.agg(comparison.difference_failures()), [5 + 1])


def test_cardinalities(booked, paid):
    assert_rows(
        comparison.cardinality_differences(
            booked, "day", paid.toDF("other", "amount"), "other"
        ),
        [("left", 1, 2), ("right", 1, 1), ("right", 4, 1)],
    )


@pytest.mark.parametrize(
    ("tolerance", "days"),
    [
        ({}, [1, 2, 3, 4, None, None]),
        ({"tolerance": 5}, [1, 3]),
        ({"relative_tolerance": 0.02}, [1, None]),
        ({"relative_tolerance": 0}, [1, 2, None]),
    ],
)
def test_tolerances(booked, paid, tolerance, days):
    mismatches = comparison.aggregate_mismatches(
        booked, paid, "sum(amount)", ["day"], **tolerance
    )
    assert_values(mismatches.select("day"), days)


def test_two_tolerances_are_refused(booked, paid):
    with pytest.raises(ValueError, match="not both"):
        comparison.aggregate_mismatches(
            booked, paid, "count(*)", tolerance=1, relative_tolerance=1
        )


def test_row_counts(booked, paid):
    assert_rows(comparison.row_count_mismatches(booked, paid), [])
    assert_rows(
        comparison.row_count_mismatches(booked, paid, factor=3), [(5, 15, 10, 2.0)]
    )
    assert_rows(comparison.not_fewer_rows(booked.limit(4), paid), [])
    assert_rows(comparison.not_fewer_rows(booked, paid), [(5, 5, 1)])
    assert_rows(comparison.not_fewer_rows(booked, paid.limit(0)), [(5, 0, 5)])
