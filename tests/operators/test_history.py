from datetime import date

from tallyhouse.operators import history
from tests.support import assert_rows

DAY = {n: date(2022, 1, n) for n in range(1, 10)}


def test_latest_per_key_returns_whole_row_and_ranks_nulls_lowest(frame):
    df = frame(
        "note string, id int, day date",
        [
            ("z", 1, DAY[1]),
            (None, 1, DAY[2]),
            ("z", 1, None),
            ("a", 2, DAY[1]),
            ("b", 2, DAY[1]),
        ],
    )
    latest_df = history.latest_per_key(df, ["id"], ["day"])
    assert_rows(latest_df, [(None, 1, DAY[2]), ("b", 2, DAY[1])])


def test_scd2_versions_skip_unchanged_days(frame):
    states = [
        (1, DAY[n], state)
        for n, state in enumerate([None, None, "a", "a", "b", "a"], 1)
    ]
    assert_rows(
        history.build_scd2_versions(
            frame("id int, day date, s string", states), ["id"], "day", "s"
        ),
        [
            (1, DAY[1], DAY[3], 1, None),
            (1, DAY[3], DAY[5], 2, "a"),
            (1, DAY[5], DAY[6], 3, "b"),
            (1, DAY[6], None, 4, "a"),
        ],
    )


def test_as_of_join_matches_all_changes_on_latest_day(frame):
    dated_rows = [
        (1, DAY[2], "a"),
        (1, DAY[2], "c"),
        (1, DAY[4], "b"),
        (1, DAY[4], "b"),
    ]
    changes_df = frame(
        "id int, day date, city string",
        [*dated_rows, (1, None, "x"), (None, DAY[1], "x")],
    )
    df = frame(
        "id int, day date", [(1, DAY[1]), (1, DAY[3]), (1, DAY[4]), (None, DAY[4])]
    )
    assert_rows(
        history.join_as_of(df, changes_df, ["id"], "day"),
        [
            (1, DAY[1], None, 1),
            (1, DAY[3], "a", 1),
            (1, DAY[3], "c", 1),
            (1, DAY[4], "b", 2),
            (None, DAY[4], None, 1),
        ],
    )


def test_running_totals_include_same_day_rows_and_sort_null_days_last(frame):
    rows = [(None, DAY[1], None), (None, DAY[2], 1), (None, DAY[2], 2), (None, None, 4)]
    totals_df = history.with_running_totals(
        frame("id int, day date, x int", rows), ["id"], "day", "x", "so_far", "to_come"
    )
    assert_rows(
        totals_df.select("x", "so_far", "to_come"),
        [(None, None, 7), (1, 3, 7), (2, 3, 7), (4, 7, 4)],
    )


def test_prior_year_maps_leap_day_to_february_28(frame):
    days = [date(2019, 2, 28), date(2019, 3, 2), date(2020, 2, 28), date(2020, 2, 29)]
    daily_df = frame(
        "id int, day date, x int", [(1, day, n) for n, day in enumerate(days)]
    )
    assert_rows(
        history.with_prior_year(daily_df, ["id"], "day", "x").drop("id", "day"),
        [(0, None, None), (1, None, None), (2, 0, None), (3, 0, 1)],
    )
