"""Warehouse table definitions: layers, keys and data tests."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from tallyhouse.quality import rows
from tallyhouse.quality.bounds import Bounds, at_least, between
from tallyhouse.quality.keys import duplicate_values
from tallyhouse.quality.suite import DataTest
from tallyhouse.sources import tables
from tallyhouse.warehouse.rules import (
    AGGREGATE_KEY,
    CUSTOMER_DAY_KEY,
    LOAN_KEY,
    MINIMUM_LOAN,
    MINIMUM_SCORE,
)

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
LAYERS = (BRONZE, SILVER, GOLD)


@dataclass(frozen=True, eq=False)
class Model:
    """A table built from a ``source`` or from upstream models, and upserted on ``key``.

    ``tests`` returns its data tests. It is a callable because checks need an active SparkSession.
    """

    name: str
    layer: str
    key: tuple[str, ...]
    source: str | None = None
    depends_on: tuple[Model, ...] = ()
    tests: Callable[[], list[DataTest]] = list

    @property
    def partition_by(self) -> str | None:
        """Partition by ``record_date`` if it is in the key, so a load touches only its own dates."""
        return "record_date" if "record_date" in self.key else None

    def sources(self) -> set[str]:
        """Return the source tables this model depends on, directly or transitively."""
        if self.source:
            return {self.source}
        return {name for upstream in self.depends_on for name in upstream.sources()}


def _not_null_test(column: str) -> DataTest:
    return DataTest("not_null", rows.not_null(column), column)


def _bounds_test(column: str, bounds: Bounds) -> DataTest:
    return DataTest("between", rows.within(column, bounds), column)


def _customer_id_tests() -> list[DataTest]:
    """Return unique and not-null tests. Returning customers fail uniqueness in date-keyed tables."""
    find_duplicates = partial(duplicate_values, column="customer_id")
    return [
        DataTest("unique", find_duplicates, "customer_id"),
        _not_null_test("customer_id"),
    ]


CUSTOMERS = Model(
    "silver_customer_information",
    SILVER,
    key=("customer_id",),
    source=tables.CUSTOMER_CHANGES,
    tests=lambda: [
        *_customer_id_tests(),
        _not_null_test("first_name"),
        _not_null_test("last_name"),
    ],
)
RISK_DRIVERS = Model(
    "silver_customer_drivers",
    SILVER,
    key=CUSTOMER_DAY_KEY,
    source=tables.RISK_DRIVERS,
    tests=lambda: [
        *_customer_id_tests(),
        _bounds_test("monthly_salary", between(600, 150_000)),
        _bounds_test("health_score", between(MINIMUM_SCORE, 900)),
    ],
)
LOANS = Model(
    "silver_loan_transactions",
    SILVER,
    key=LOAN_KEY,
    source=tables.LOANS,
    tests=lambda: [
        *_customer_id_tests(),
        _bounds_test("payment_period", at_least(12)),
        _bounds_test("loan_amount", at_least(MINIMUM_LOAN)),
        _bounds_test("interest_rate", at_least(0.05)),
    ],
)
LOANS_WITH_DRIVERS = Model(
    "gold_loans_with_drivers",
    GOLD,
    key=LOAN_KEY,
    depends_on=(CUSTOMERS, RISK_DRIVERS, LOANS),
    tests=_customer_id_tests,
)
LOAN_AGGREGATES = Model(
    "gold_loan_aggregates", GOLD, key=AGGREGATE_KEY, depends_on=(LOANS_WITH_DRIVERS,)
)

# Tables within a stage depend only on earlier stages, so they can be loaded in parallel.
LOAD_STAGES = (
    (CUSTOMERS, RISK_DRIVERS, LOANS),
    (LOANS_WITH_DRIVERS,),
    (LOAN_AGGREGATES,),
)
MODELS = tuple(model for stage in LOAD_STAGES for model in stage)

# In a multi-day load, gold starts from the customer snapshot that precedes the date range. The
# customer table is loaded last so that a retry after an interruption still sees that snapshot.
RANGE_LOAD_STAGES = (
    (RISK_DRIVERS, LOANS),
    (LOANS_WITH_DRIVERS,),
    (LOAN_AGGREGATES, CUSTOMERS),
)
