"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os

import pytest

from tallyhouse.session import build_session, create_small_df
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.workspace import CHECKPOINT_SETTING
from tests.odd_rows import generate_edge_case_sources, write_sources
from tests.support import data_dir

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Use a zone with daylight saving time; results must not depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.ui.showConsoleProgress": "false",
    # Update completed task counts immediately so that tests can inject faults into a running stage.
    "spark.ui.liveUpdate.period": "0",
    "spark.driver.memory": "6g",
    # Tests run many small plans once each, so favor fast JIT compilation over full optimization.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    catalog_conf = {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    session = build_session("local[*]", TEST_SETTINGS | catalog_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """DataFrame factory that takes a schema and rows. Single-column rows may be scalars."""

    def create_df(schema, rows):
        return create_small_df(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Directory of small source tables containing mostly nulls, duplicates and edge cases."""
    return write_sources(tmp_path_factory.mktemp("odd"), generate_edge_case_sources())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Directory of empty source tables."""
    return write_sources(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="session")
def data_dirs(odd_dir, empty_dir):
    """Edge-case and empty source directories, plus typical sample data if TEST_DATA_DIR is set."""
    sample_dirs = [data_dir("sf0.001")] if "TEST_DATA_DIR" in os.environ else []
    return [*sample_dirs, odd_dir, empty_dir]
