"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    calendars,
    customers,
    feeds,
    intake,
    learning,
    loads,
    loans,
    portal,
    row_checks,
    series_checks,
    squads,
    streams,
    suites,
    table_checks,
    warehouse,
)

Job = Callable[..., DataFrame]

_MODULES = (
    intake,
    squads,
    warehouse,
    loads,
    streams,
    customers,
    loans,
    feeds,
    portal,
    calendars,
    row_checks,
    table_checks,
    series_checks,
    suites,
    learning,
)

# A job is a public function that takes ``spark`` and ``data_dir``. Any additional parameters are
# keyword-only and have defaults.
JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.getfullargspec(function).args == ["spark", "data_dir"]
}


def get_job_parameters(job: Job) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults."""
    return inspect.getfullargspec(job).kwonlydefaults or {}
