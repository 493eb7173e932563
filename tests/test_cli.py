from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.plans import (
    intake_sql,
    loads_sql,
    loans_sql,
    squads_sql,
    streams_sql,
    warehouse_sql,
)
from tallyhouse.plans.catalog import JOBS
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.tables import CUSTOMER_CHANGES
from tallyhouse.streaming.jobs import CustomerUpsertJob
from tests.odd_rows import generate_edge_case_sources, write_rows
from tests.support import assert_matches_sql, assert_values


@pytest.fixture
def assert_stored(spark, odd_dir, tmp_path):
    def assert_table_matches_sql(table, sql):
        assert_matches_sql(StoredTable(spark, tmp_path / table).read(), sql, odd_dir)

    return assert_table_matches_sql


def test_historical_load_daily_runs_and_quality_gate(
    odd_dir, tmp_path, assert_stored, capsys
):
    path_args = ["--data", odd_dir, "--root", str(tmp_path)]
    assert cli.main(["load", *path_args, "--last", "2022-09-10"]) == 0
    assert cli.main(["run", *path_args, "--day", "2022-09-11"]) == 0
    assert "rows_inserted" in capsys.readouterr().out
    assert (
        cli.main(
            ["backfill", *path_args, "--first", "2022-09-12", "--last", "2022-09-12"]
        )
        == 0
    )
    assert_stored("gold/loan_aggregates", warehouse_sql.GOLD_LOAN_AGGREGATES)
    assert cli.main(["test", "--root", str(tmp_path)]) == cli.EXIT_TESTS_FAILED
    assert (
        cli.main(["build", *path_args, "--tables", "silver_customer_drivers"])
        == cli.EXIT_TESTS_FAILED
    )


def test_publish_and_from_files_build_gold_table(odd_dir, tmp_path, assert_stored):
    raw_args = ["--raw", f"{tmp_path}/raw"]
    date_args = ["--first", "2022-09-10", "--last", "2022-09-12"]
    assert cli.main(["publish", "--data", odd_dir, *raw_args]) == 0
    assert cli.main(["from-files", *raw_args, "--root", str(tmp_path), *date_args]) == 0
    assert_stored("gold/loan_aggregates", intake_sql.FILES_TO_GOLD)


def test_land_prints_file_status_summary(odd_dir, tmp_path, capsys):
    assert cli.main(["land", "--data", odd_dir, "--root", str(tmp_path)]) == 0
    stdout = capsys.readouterr().out
    assert all(status in stdout for status in ("loaded", "refused", "empty", "ignored"))


def test_squads_imports_players(odd_dir, tmp_path, assert_stored):
    assert cli.main(["squads", "--data", odd_dir, "--root", str(tmp_path)]) == 0
    assert_stored("players", squads_sql.SQUAD_PLAYERS_IMPORT)


def test_stream_processes_inbox_and_compact_merges_chunks(spark, odd_dir, tmp_path):
    rows = generate_edge_case_sources()[CUSTOMER_CHANGES]
    root_arg = f"--root={tmp_path}"
    for n in range(2):
        write_rows(tmp_path / "in" / f"{n}.parquet", CUSTOMER_CHANGES, rows[n::2])
        assert (
            cli.main(["stream", "customers", f"--inbox={tmp_path}/in", root_arg]) == 0
        )
    assert cli.main(["compact", root_arg]) == 0
    customers_table = CustomerUpsertJob(spark, tmp_path).table
    assert len(customers_table.log.version().chunks) == 1
    assert_matches_sql(
        customers_table.read(), streams_sql.STREAM_CUSTOMER_UPSERT, odd_dir
    )


def test_rerun_loads_single_tables_and_union_combines_them_by_name(
    spark, odd_dir, tmp_path
):
    root_arg = f"--root={tmp_path}/root"
    date_args = ["--first=2022-09-10", "--last=2022-09-11"]
    for table in ("silver_customer_drivers", "silver_loan_transactions"):
        assert (
            cli.main(["rerun", table, f"--data={odd_dir}", root_arg, *date_args]) == 0
        )
    assert cli.main(["union", "silver", "%", root_arg, f"--output={tmp_path}/all"]) == 0
    union_df = spark.read.parquet(f"{tmp_path}/all").select(
        "source_relation", "record_date"
    )
    assert union_df.distinct().count() == 4


def test_job_writes_output(spark, odd_dir, tmp_path):
    output_path = f"{tmp_path}/result"
    assert (
        cli.main(
            ["job", "top_column_values", "--data", odd_dir, "--output", output_path]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), loans_sql.TOP_COLUMN_VALUES, odd_dir
    )


def test_job_accepts_parameters_and_loads_incrementally(spark, odd_dir, tmp_path):
    def load_until(stop_date, output_name):
        settings = [f"root={tmp_path}/table", f"stop={stop_date}", "full_refresh=false"]
        path_args = ["--data", odd_dir, "--output", f"{tmp_path}/{output_name}"]
        assert (
            cli.main(["job", "insert_by_period_load", *path_args, "--set", *settings])
            == 0
        )
        return spark.read.parquet(f"{tmp_path}/{output_name}")

    assert_values(load_until("2021-01-01", "early").select("period_number"), [1])
    assert_matches_sql(
        load_until("2022-09-13", "all"), loads_sql.INSERT_BY_PERIOD_LOAD, odd_dir
    )


@pytest.mark.parametrize("setting", ["colour=red", "limit=many"])
def test_job_rejects_invalid_parameter(spark, setting):
    with pytest.raises(SystemExit, match=setting.partition("=")[0]):
        cli.main(["job", "top_column_values", "--data", "unused", "--set", setting])


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in jobs_doc] == []
