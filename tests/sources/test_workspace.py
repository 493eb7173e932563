import pytest
from pyspark.errors import PySparkException

from tallyhouse.sources.workspace import (
    fingerprint_files,
    materialize,
    materialize_once,
)
from tests.support import assert_rows


def test_materialize_preserves_duplicate_column_names(spark):
    materialized_df = materialize(
        spark.sql("SELECT 1 AS x, 'two' AS x, 3 AS X, 4 AS x_0"), "names"
    )
    assert materialized_df.columns == ["x", "x", "X", "x_0"]
    assert tuple(materialized_df.first()) == (1, "two", 3, 4)


def test_materialize_once_reuses_first_successful_result(spark, tmp_path):
    def run_step(expr):
        return materialize_once(
            spark, str(tmp_path), "step", lambda: spark.range(2).selectExpr(expr)
        )

    with pytest.raises(PySparkException, match="stopped"):
        run_step("if(id = 1, raise_error('stopped'), id) AS value")
    assert_rows(run_step("id + 10 AS value"), [(10,), (11,)])
    assert_rows(run_step("id + 20 AS value"), [(10,), (11,)])


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    table_path = str(tmp_path / "table")
    spark.range(2).write.parquet(f"{table_path}/day=1")
    original_fingerprint = fingerprint_files(spark, table_path)
    assert fingerprint_files(spark, table_path) == original_fingerprint
    spark.range(2).write.parquet(f"{table_path}/day=2")
    assert fingerprint_files(spark, table_path) != original_fingerprint
