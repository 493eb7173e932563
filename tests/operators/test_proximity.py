import math
import random

import pytest

from tallyhouse.operators.proximity import distance_join
from tests.support import assert_rows


def haversine_miles(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 3961
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


@pytest.mark.parametrize("limit", [0, 15, 20_000])
def test_distance_join_matches_brute_force(frame, limit):
    rng = random.Random(5)
    pole_coords = [(rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(60)]
    antimeridian_coords = [
        (rng.uniform(-0.4, 0.4), rng.choice([-1, 1]) * rng.uniform(179.6, 180))
        for _ in range(60)
    ]
    locations = list(enumerate(pole_coords + antimeridian_coords))
    rows = [(n, *coords) for n, coords in locations] + [
        (-1, None, 0.0),
        (-2, 90.01, 0.0),
    ]
    points_df = frame("point int, latitude double, longitude double", rows)
    sites_df = frame("site int, latitude double, longitude double", rows)
    assert_rows(
        distance_join(points_df, sites_df, limit),
        [
            (p, s, haversine_miles(a, b))
            for p, a in locations
            for s, b in locations
            if haversine_miles(a, b) <= limit
        ],
    )
