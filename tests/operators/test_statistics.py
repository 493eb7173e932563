import random

import numpy as np
import pytest

from tallyhouse.operators import statistics
from tests.support import assert_rows, rows_of

PERCENTILES = [0, 5, 50, 99, 100]


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(2)
    return {
        "spread": [rng.gauss(0, 1000) for _ in range(3001)],
        "mostly one value": [7.0] * 900 + [rng.uniform(0, 14) for _ in range(100)],
        "far apart": [-1e12, 1e12],
        None: [4.5],
    }


def test_exact_quantiles_match_numpy(frame, samples):
    rows = [
        (group, value) for group, values in samples.items() for value in [*values, None]
    ]
    df = frame("kind string, x double", [*rows, ("no values", None)])
    expected = [
        (
            group,
            percentile,
            float(np.percentile(values, percentile)) if values else None,
        )
        for group, values in (samples | {"no values": []}).items()
        for percentile in PERCENTILES
    ]
    assert_rows(statistics.exact_quantiles(df, "x", PERCENTILES, ["kind"]), expected)


def test_exact_quantiles_without_grouping(frame):
    quantiles_df = statistics.exact_quantiles(
        frame("x int", [4, 1, 3, 2]), "x", [12.5, 50.0]
    )
    assert_rows(quantiles_df, [(12.5, 1.375), (50.0, 2.5)])


def test_profile(frame):
    df = frame(
        "`a.b` string, n int, flag boolean",
        [("🙂", 1, None), ("", 3, None), ("", 5, None)],
    )
    assert_rows(
        statistics.profile(df),
        [
            ("a.b", 3, 0, 2, None, None, None, None, 2, 0, 1),
            ("n", 3, 0, 3, 1.0, 5.0, 3.0, 2.0, None, None, None),
            ("flag", 3, 3, 0, None, None, None, None, None, None, None),
        ],
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5000).selectExpr("nullif(id % 2000, 0) AS n")
    sample = rows_of(statistics.deterministic_sample(df, 0.2, seed=1))
    assert_rows(statistics.deterministic_sample(df.repartition(3), 0.2, seed=1), sample)
    assert set(rows_of(statistics.deterministic_sample(df, 0.2, seed=2))) != set(sample)


def test_duplicate_rows_are_sampled_independently(spark):
    duplicates_df = spark.range(50_000).selectExpr("'same' AS value")
    assert (
        4_600
        < statistics.deterministic_sample(duplicates_df, 0.1, seed=1).count()
        < 5_400
    )
