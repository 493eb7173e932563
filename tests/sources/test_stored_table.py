from types import SimpleNamespace

import pytest

from tallyhouse.operators.incremental import append
from tallyhouse.sources import workspace
from tallyhouse.sources.discovery import find_catalog_tables, find_stored_tables
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.stored_table import StoredTable
from tests.support import assert_rows, assert_values, settings


def test_failed_overwrite_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.overwrite(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.overwrite(
            spark.range(80).selectExpr("if(id < 79, id, raise_error('lost')) AS id")
        )
    assert_values(table.read(), [0, 1])


def test_reader_keeps_its_snapshot_after_overwrite(frame, spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.overwrite(frame("n int", [1]))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.selectExpr("n + 1 AS n"))
    assert_values(snapshot_df, [1])
    assert_values(table.read(), [2])
    (unused_path,) = table.unused_paths()
    assert_values(spark.read.parquet(unused_path), [1])


def test_rejects_conflicting_commit(frame, spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    schema = frame("n int", []).schema
    base_version = table.version()
    table.publish(base_version, schema, [])
    with pytest.raises(FileExistsError):
        table.publish(base_version, schema, [])


def test_special_partition_values_round_trip(frame, spark, tmp_path):
    rows = [
        (value, n)
        for n, value in enumerate(["a/b=c", "50%", "x, y", "[*]", "007", None])
    ]
    table = StoredTable(spark, tmp_path, "kind")
    table.overwrite(frame("kind string, n int", rows))
    assert_rows(table.read(), rows)
    assert_rows(table.read(lambda kind: kind in ("50%", None)), [("50%", 1), (None, 5)])


def test_rejects_commit_with_mismatched_partitioning(frame, spark, tmp_path):
    StoredTable(spark, tmp_path, "day").overwrite(frame("day int, n int", [(1, 1)]))
    unpartitioned_table = StoredTable(spark, tmp_path)
    base_version = unpartitioned_table.version()
    with pytest.raises(ValueError, match="partition_by"):
        unpartitioned_table.publish(
            base_version, base_version.schema, base_version.chunks
        )


def test_reading_missing_table_raises(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "absent")
    assert (table.exists(), table.count()) == (False, 0)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_lists_directories_with_special_characters(spark, tmp_path):
    names = sorted(["a,b", "{c}", "d e", "é%20"])
    for name in names:
        (tmp_path / "x, y" / name).mkdir(parents=True)
    assert SharedPath(spark, f"{tmp_path}/x, y").children() == names
    assert SharedPath(spark, f"{tmp_path}/x, y/d e").children() == []


def test_stored_tables_are_found_by_pattern(frame, spark, tmp_path):
    for name in (
        "web/events_1",
        "web/Events_2",
        "web/events_old",
        "web/users",
        "app/events_1",
    ):
        table = StoredTable(spark, tmp_path / name)
        table.publish(table.version(), frame("n int", []).schema, [])
    (tmp_path / "web" / "events_not_a_table").mkdir()
    matched_tables = find_stored_tables(
        spark, str(tmp_path), "W_B", "EVENTS%", exclude="%old"
    )
    assert set(matched_tables) == {"web.events_1", "web.Events_2"}


def test_catalog_tables_are_found_by_pattern(spark):
    spark.sql("CREATE DATABASE portal")
    for name in ("events_1", "users"):
        spark.sql(f"CREATE VIEW portal.{name} AS SELECT 1 AS n")
    spark.range(1).createOrReplaceTempView("events_2")
    assert set(find_catalog_tables(spark, "port%", "Events%")) == {"portal.events_1"}


def test_cluster_requires_configured_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_checkpoint_root(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={workspace.CHECKPOINT_SETTING: "/shared/"}
    )
    assert workspace.new_work_path(configured_spark, "job").startswith(
        "/shared/tallyhouse/job-"
    )


def test_compaction_rewrites_only_fragmented_partitions(frame, spark, tmp_path):
    table = StoredTable(spark, tmp_path, "day")
    rows = [(1, 0), (2, 1), (2, 2), (2, 3), (3, 4)]
    for version_number, row in enumerate(rows):
        assert table.version().number == version_number
        append(table, frame("day int, n int", [row]))
    chunks_before = set(table.version().chunks)
    table.compact()
    assert sorted(
        chunk.partition for chunk in chunks_before & set(table.version().chunks)
    ) == ["1", "3"]
    assert len(table.version().chunks) == 3
    assert_rows(table.read(), rows)


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    materialized_df = workspace.materialize(spark.range(1), "lasting")
    with pytest.raises(OSError), workspace.scratch(spark, "passing") as store:
        (scratch_file,) = store(spark.range(3).coalesce(1)).inputFiles()
        assert SharedPath(spark, scratch_file).exists()
        raise OSError("power cut")
    assert not SharedPath(spark, scratch_file).exists()
    assert_values(materialized_df, [0])


def test_materialize_coalesces_small_table_unless_keep_order_is_set(spark):
    df = spark.range(100).repartition(8, "id")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(workspace.materialize(df, "few").inputFiles()) == 1
        assert len(workspace.materialize(df, "many", keep_order=True).inputFiles()) == 8
