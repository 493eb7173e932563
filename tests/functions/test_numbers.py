import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions import geo, numbers
from tests.support import assert_rows, assert_values


def test_safe_add_treats_null_as_zero(frame):
    df = frame("a int, b int", [(1, 2), (None, 2), (None, None)])
    assert_values(df.select(numbers.safe_add("a", "b")), [3, 2, 0])


def test_floor_division_is_exact_for_large_and_negative_numbers(frame):
    values = [-8, -7, -1, 0, 6, 7, 2**62 + 1]
    result_df = frame("n bigint", values).select("n", numbers.floor_div(col("n"), 7))
    assert_rows(result_df, [(n, n // 7) for n in values])


def test_bucket_lower_bound_is_inclusive(frame):
    expected = {4.0: 0, 5.0: 1, 14.9: 1, 15.0: 2, 34.9: 3, 35.0: 4, None: None}
    df = frame("x double", list(expected))
    assert_rows(
        df.select("x", numbers.equal_width_bucket("x", 5, 35, 3)), expected.items()
    )
    with pytest.raises(ValueError, match="low edge"):
        numbers.equal_width_bucket("x", 5, 5, 3)


def test_haversine_distance(frame):
    miles_per_degree = 3961 * math.pi / 180
    coordinates_df = frame(
        "a double, b double, c double, d double",
        [(0.0, 179.5, 0.0, -179.5), (12.0, 30.0, -12.0, -150.0), (0.0, None, 0.0, 0.0)],
    )
    assert_rows(
        coordinates_df.select(
            *(F.round(geo.haversine(*"abcd", unit), 3) for unit in ("mi", "km"))
        ),
        [
            (round(miles_per_degree, 3), round(miles_per_degree * 1.60934, 3)),
            (
                round(180 * miles_per_degree, 3),
                round(180 * miles_per_degree * 1.60934, 3),
            ),
            (None, None),
        ],
    )
    with pytest.raises(ValueError, match="unit"):
        geo.haversine(*"abcd", "m")
