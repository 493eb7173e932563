import random

import pytest

from tallyhouse.operators.incremental import SchemaChangeError, upsert
from tallyhouse.operators.keyed_log import UpsertLog
from tallyhouse.sources.stored_table import WriterProgress, StoredTable
from tests.support import assert_rows, get_executed_plan, rows_of

SCHEMA = "id string, amount int"


@pytest.fixture
def log(spark, tmp_path):
    return UpsertLog(spark, tmp_path / "log", ["id"])


def test_log_matches_stored_table_after_same_upserts(spark, frame, log, tmp_path):
    reference_table = StoredTable(spark, tmp_path / "plain")
    rng = random.Random(1)
    for step, nulls_equal in enumerate([False, False, True, False, False, True]):
        batch_df = frame(
            SCHEMA, [(id_, step) for id_ in [None, *rng.choices("abcdef", k=4)]]
        )
        upsert(reference_table, batch_df, ["id"], nulls_equal=nulls_equal)
        log.upsert(batch_df, nulls_equal=nulls_equal)
        if step == 3:
            log.compact()
            assert "Join" not in get_executed_plan(log.read())
        assert_rows(log.read(), rows_of(reference_table.read()))


def test_small_upsert_does_not_read_or_rewrite_existing_files(
    spark, frame, log, monkeypatch
):
    log.upsert(
        spark.range(0, 40, numPartitions=4).selectExpr(
            "string(id) AS id", "0 AS amount"
        )
    )
    original_files = set(log.read().inputFiles())
    with monkeypatch.context() as patch:
        patch.delattr(StoredTable, "scan")
        log.upsert(frame(SCHEMA, [(str(n), 1) for n in range(0, 40, 5)]))
    assert (
        original_files < set(log.read().inputFiles()) and log.log.unused_paths() == []
    )
    assert_rows(log.read(), [(str(n), int(n % 5 == 0)) for n in range(40)])


def test_log_skips_committed_batch_and_rejects_schema_change(frame, log):
    for _ in range(2):
        log.upsert(frame(SCHEMA, [(None, 1)]), progress=WriterProgress("nightly", 1))
    with pytest.raises(SchemaChangeError):
        log.upsert(frame("id string", ["a"]))
    assert_rows(log.read(), [(None, 1)])
