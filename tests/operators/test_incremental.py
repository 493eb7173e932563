from datetime import datetime

import pytest

from tallyhouse.operators import incremental
from tallyhouse.operators.incremental import SchemaChangeError, upsert
from tallyhouse.operators.period_load import PERIOD_NUMBER, PeriodLoader
from tallyhouse.sources.stored_table import WriterProgress, StoredTable
from tests.support import assert_rows, assert_values

SCHEMA = "day int, id string, amount int"
KEY = ["day", "id"]


@pytest.fixture
def by_day(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table", "day")


@pytest.mark.parametrize("partition_by", [None, "day", "amount"])
def test_upsert_deletes_matching_keys_and_inserts_entire_batch(
    spark, frame, tmp_path, partition_by
):
    table = StoredTable(spark, tmp_path, partition_by)
    upsert(
        table, frame(SCHEMA, [(1, "a", 1), (1, "a", 2), (1, "b", 3), (1, None, 4)]), KEY
    )
    batch = [(1, "a", 5), (1, "a", 5), (1, None, 4), (2, "b", 6)]
    assert upsert(table, frame(SCHEMA, batch), KEY) == 2
    assert_rows(table.read(), [(1, "b", 3), (1, None, 4), *batch])


def test_null_safe_upsert_is_idempotent(frame, by_day):
    rows = [(1, None, 1), (None, "a", 2), (None, None, 3)]
    for _ in range(2):
        upsert(by_day, frame(SCHEMA, rows), KEY, nulls_equal=True)
    assert_rows(by_day.read(), rows)


def test_upsert_preserves_files_in_unaffected_partitions(frame, by_day):
    upsert(by_day, frame(SCHEMA, [(1, "a", 1), (2, "a", 1), (3, "a", 1)]), KEY)
    original_chunks = set(by_day.version().chunks)
    upsert(by_day, frame(SCHEMA, [(2, "a", 2), (3, "new", 2)]), KEY)
    assert {
        chunk.partition for chunk in original_chunks - set(by_day.version().chunks)
    } == {"2"}


def test_upsert_rewrites_only_files_with_matching_keys(spark, frame, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.overwrite(
        spark.range(0, 40, numPartitions=4).selectExpr("id", "'old' AS state")
    )
    original_files = set(table.read().inputFiles())
    for updated_id in (5, 15, 5):
        assert (
            upsert(table, frame("id long, state string", [(updated_id, "new")]), ["id"])
            == 1
        )
    assert_rows(
        table.read(), [(n, "new" if n in (5, 15) else "old") for n in range(40)]
    )

    active_files = set(table.read().inputFiles())
    assert len(original_files & active_files) == 2
    unused_files = set(spark.read.parquet(*table.unused_paths()).inputFiles())
    assert (
        unused_files >= original_files - active_files
        and not unused_files & active_files
    )


def test_upsert_handles_special_characters_in_partition_values(spark, frame, tmp_path):
    table = StoredTable(spark, tmp_path / "a b", "id")
    ids = ["a/b=c", "50%", "x +y", "é"]
    upsert(table, frame(SCHEMA, [(day, id_, 0) for day in (1, 2) for id_ in ids]), KEY)
    upsert(table, frame(SCHEMA, [(2, id_, 1) for id_ in ids]), KEY)
    assert_rows(table.read(), [(day, id_, day - 1) for day in (1, 2) for id_ in ids])


@pytest.mark.parametrize(
    ("columns", "offenders"),
    [
        (["*", "1 AS Remark"], ["remark"]),
        (["day", "id"], ["amount"]),
        (["day", "id", "bigint(amount) AS amount"], ["amount"]),
        (["*", "id AS ID"], ["id"]),
    ],
)
def test_upsert_rejects_schema_change_before_writing(frame, by_day, columns, offenders):
    batch_df = frame(SCHEMA, [(1, "a", 1)])
    by_day.publish(by_day.version(), batch_df.schema, [])
    with pytest.raises(SchemaChangeError) as exc_info:
        upsert(by_day, batch_df.selectExpr(*columns), KEY)
    assert exc_info.value.columns == offenders
    assert (by_day.version().number, by_day.unused_paths()) == (1, [])


def test_upsert_ignores_column_order_and_case(frame, by_day):
    upsert(by_day, frame(SCHEMA, [(1, "a", 1)]), KEY)
    upsert(by_day, frame("AMOUNT int, Id string, DAY int", [(7, "a", 1)]), KEY)
    assert by_day.read().columns == ["day", "id", "amount"]
    assert_rows(by_day.read(), [(1, "a", 7)])


def test_writes_skip_already_committed_positions(frame, by_day):
    batch_df = frame(SCHEMA, [(1, None, 1)])
    for position in (1, 1, 0):
        upsert(by_day, batch_df, KEY, progress=WriterProgress("nightly", position))
        incremental.append(by_day, batch_df, WriterProgress("manual", position))
    assert by_day.count() == 2


def test_replace_partitions_drops_keys_missing_from_batch(frame, by_day):
    by_day.overwrite(
        frame(SCHEMA, [(1, "a", 1), (1, None, 1), (2, "a", 1), (None, "a", 1)])
    )
    incremental.replace_partitions(by_day, frame(SCHEMA, [(1, "b", 2)]))
    assert_rows(by_day.read(), [(1, "b", 2), (2, "a", 1), (None, "a", 1)])


def test_latest_batch_per_key_matches_sequential_upserts(spark, frame, tmp_path):
    df = frame(
        SCHEMA,
        [(day, id_, n) for n, id_ in enumerate(["a", "b", None]) for day in (1, 2)],
    )
    df = df.union(frame(SCHEMA, [(3, "a", 8), (3, "a", 9), (1, "c", 1)]))
    table = StoredTable(spark, tmp_path)
    for day in (1, 2, 3):
        upsert(table, df.where(f"day = {day}"), ["id"])
    assert_rows(
        incremental.keep_latest_batch_per_key(df, ["id"], "day"), table.read().collect()
    )


def test_split_into_tables_truncates_table_with_no_incoming_rows(frame, tmp_path):
    schema = "team string, id int"
    root = str(tmp_path)
    incremental.split_into_tables(
        frame(schema, [("red", 1), ("blue", 2)]), "team", root
    )
    next_batch_df = frame(schema, [("red", 3), ("red", 3), (None, 4)])
    tables = incremental.split_into_tables(
        next_batch_df, "team", root, always=["red", "blue"]
    )
    assert_values(tables["red"].read(), [3, 3])
    assert tables["blue"].count() == 0


def test_split_into_tables_rejects_path_traversal(frame, tmp_path):
    df = frame("team string, id int", [("../red", 1)])
    with pytest.raises(ValueError, match="cannot name a table"):
        incremental.split_into_tables(df, "team", f"{tmp_path}/root")
    assert not (tmp_path / "red").exists()


class TestPeriodLoader:
    START = datetime(2018, 1, 1)
    TIMES = [
        START,
        datetime(2018, 1, 2),
        datetime(2018, 2, 1),
        datetime(2018, 2, 1, 0, 0, 0, 1),
        datetime(2018, 4, 30, 23, 59, 59, 998_000),
        datetime(2018, 4, 30, 23, 59, 59, 999_000),
        None,
    ]
    LOADED = [(1, 1), (2, 1), (3, 2), (4, 4)]

    @pytest.fixture
    def source(self, frame):
        return frame("id int, at timestamp_ntz", list(enumerate(self.TIMES)))

    @pytest.fixture
    def loader(self, spark, tmp_path):
        return PeriodLoader(
            StoredTable(spark, tmp_path, PERIOD_NUMBER), "at", self.START, "month"
        )

    def test_periods_are_end_inclusive_and_loads_are_idempotent(self, source, loader):
        for stop in (datetime(2018, 1, 15), datetime(2018, 5, 1), datetime(2018, 5, 1)):
            loader.load(source, stop)
        assert_rows(loader.table.read().drop("at"), self.LOADED)
        assert loader.table.unused_paths() == []

    def test_failed_load_keeps_complete_periods_and_resumes(
        self, source, loader, monkeypatch
    ):
        original_stage = loader.table.stage

        def fail_after_first_write(df):
            if loader.table.version().chunks:
                raise OSError("storage is away")
            return original_stage(df)

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(loader.table, "stage", fail_after_first_write)
            loader.load(source, datetime(2018, 5, 1), periods_per_write=1)
        assert_rows(loader.table.read().drop("at"), self.LOADED[:2])
        loader.load(source, datetime(2018, 5, 1), periods_per_write=2)
        assert_rows(loader.table.read().drop("at"), self.LOADED)

    def test_late_arriving_rows_require_full_refresh(self, source, loader):
        loader.load(source.where("id > 2"), datetime(2018, 5, 1))
        loader.load(source, datetime(2018, 5, 1))
        assert loader.table.count() == 2
        loader.load(source, datetime(2018, 5, 1), full_refresh=True)
        assert_rows(loader.table.read().drop("at"), self.LOADED)
