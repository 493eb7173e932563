"""Command-line interface for scheduled and manual runs. Exit status 1 means that tests failed."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reshape import union_tables
from tallyhouse.plans.catalog import JOBS, Job, get_job_parameters
from tallyhouse.plans.settings import DEFAULT_TARGET_DAY
from tallyhouse.session import build_session
from tallyhouse.sources import tables
from tallyhouse.sources.day_files import FEEDS, get_latest_feed_files
from tallyhouse.sources.discovery import find_catalog_tables, find_stored_tables
from tallyhouse.sources.raw_zone import publish_files, read_raw_files
from tallyhouse.sources.tables import read_source
from tallyhouse.streaming.jobs import (
    CustomerUpsertJob,
    EventMonitorJob,
    FileLandingJob,
    LoanAggregationJob,
)
from tallyhouse.streaming.runner import FILES_PER_BATCH
from tallyhouse.warehouse import runs
from tallyhouse.warehouse.days import DateRange
from tallyhouse.warehouse.landing import LandingZone
from tallyhouse.warehouse.models import LAYERS, MODELS
from tallyhouse.warehouse.squads import import_players, split_by_position
from tallyhouse.warehouse.store import Warehouse

EXIT_TESTS_FAILED = 1
MAX_DISPLAY_ROWS = 50

STREAM_JOBS = {
    "loan-files": FileLandingJob,
    "customers": CustomerUpsertJob,
    "loan-totals": LoanAggregationJob,
    "event-monitor": EventMonitorJob,
}

# String parsers for job parameters, keyed by type annotation.
_ARGUMENT_PARSERS = {
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "bool": lambda text: {"true": True, "false": False}[text.lower()],
    "int": int,
    "float": float,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    return options.command(spark, options) or 0


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the latest upload of each daily file to the raw zone."""
    latest_files_df = get_latest_feed_files(
        read_source(spark, options.data, tables.DAY_FILES)
    )
    _show_report(publish_files(latest_files_df, options.raw))


def _land(spark: SparkSession, options: Namespace) -> None:
    """Fully refresh the landing tables and report loaded and rejected rows by feed and status."""
    uploads_df = _read_uploads(spark, options)
    landing = LandingZone(spark, options.root)
    landing.refresh(uploads_df)
    _show_report(
        landing.report(uploads_df)
        .groupBy("feed", "status")
        .sum("rows_loaded", "rows_rejected")
    )


def _backfill_from_files(spark: SparkSession, options: Namespace) -> None:
    """Ingest the daily files and backfill from them. Rerun the command to resume."""
    date_range = DateRange(options.first, options.last)
    uploads_df = _read_uploads(spark, options)
    retry_policy = runs.RetryPolicy(options.retries, options.retry_delay)
    warehouse = runs.run_from_files(
        uploads_df,
        options.root,
        date_range,
        options.run_id,
        retry_policy,
        options.full_refresh,
    )
    _show_report(date_range.rows_of(runs.count_rows_per_day(warehouse)))


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load history in one pass, without tests. Rerun the command to resume."""
    date_range = DateRange(options.first, options.last)
    _create_warehouse(spark, options).load(
        date_range, run_id=f"load-{date_range.first}-to-{date_range.last}"
    )


def _run(spark: SparkSession, options: Namespace) -> None:
    """Load one day, store the test results, and report rows added and removed per table."""
    _show_report(
        runs.run_day(_create_warehouse(spark, options), options.day, options.layer)
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Load and test a date range one day at a time. Rerun the command to resume."""
    warehouse = _create_warehouse(spark, options)
    date_range = DateRange(options.first, options.last)
    retry_policy = runs.RetryPolicy(options.retries, options.retry_delay)
    runs.backfill(warehouse, date_range, options.run_id, retry_policy)
    _show_report(date_range.rows_of(runs.count_rows_per_day(warehouse)))


def _rerun(spark: SparkSession, options: Namespace) -> None:
    """Reload one table for a date range from the current state of its upstream tables."""
    (model,) = (model for model in MODELS if model.name == options.table)
    _create_warehouse(spark, options).load_table(
        model, DateRange(options.first, options.last), alone=True
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small writes in warehouse or streaming tables. Run only with no active writers."""
    root = options.root
    warehouse_tables = map(Warehouse(spark, root, sources={}).table, MODELS)
    streaming_tables = [
        CustomerUpsertJob(spark, root).table,
        EventMonitorJob(spark, root).seen,
    ]
    for table in [
        *warehouse_tables,
        *streaming_tables,
        *LandingZone(spark, root).tables,
    ]:
        table.compact()


def _union(spark: SparkSession, options: Namespace) -> None:
    """Union the tables matching the name patterns, from a storage directory or the catalog."""
    patterns = options.schemas, options.tables, options.exclude
    if options.root:
        matched_tables = find_stored_tables(spark, options.root, *patterns)
    else:
        matched_tables = find_catalog_tables(spark, *patterns)
    if not matched_tables:
        raise SystemExit("no table matches")
    union_tables(matched_tables).write.parquet(options.output)


def _build(spark: SparkSession, options: Namespace) -> int:
    """Load one day table by table, skipping tables downstream of a failure."""
    selected_models = [model for model in MODELS if model.name in options.tables]
    report_df = runs.run_gated_build(
        _create_warehouse(spark, options), options.day, selected_models
    )
    _show_report(report_df)
    return (
        0
        if report_df.where(report_df.status != runs.PASSED).isEmpty()
        else EXIT_TESTS_FAILED
    )


def _test(spark: SparkSession, options: Namespace) -> int:
    """Run the warehouse's declared tests and store their results."""
    gate_result = runs.run_quality_gate(Warehouse(spark, options.root, sources={}))
    _show_report(gate_result.outcomes)
    return 0 if gate_result.passed else EXIT_TESTS_FAILED


def _reload_squads(spark: SparkSession, options: Namespace) -> None:
    """Reload the players table and the four position tables."""
    players = import_players(
        read_source(spark, options.data, tables.SQUAD_RESPONSES), options.root
    )
    split_by_position(players.read(), options.root)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table from Parquet files arriving in a directory."""
    job_class = STREAM_JOBS[options.name]
    if job_class is not LoanAggregationJob:
        job = job_class(spark, options.root)
    elif options.data:
        job = LoanAggregationJob(
            spark, options.root, read_source(spark, options.data, tables.RISK_DRIVERS)
        )
    else:
        raise SystemExit("loan-totals needs --data to find the risk drivers")
    job.start(
        job.watch(options.inbox, options.files_per_batch), options.every
    ).awaitTermination()


def _run_job(spark: SparkSession, options: Namespace) -> None:
    """Run a report or check by name, then preview the result or write it as Parquet."""
    job = JOBS[options.name]
    result_df = job(spark, options.data, **_parse_job_arguments(job, options.set))
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show_report(result_df)


def _parse_job_arguments(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    defaults, arguments = get_job_parameters(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{name} is not among this job's parameters: {', '.join(defaults)}"
            )
        type_name = inspect.get_annotations(job)[name].removesuffix(" | None")
        try:
            arguments[name] = _ARGUMENT_PARSERS.get(type_name, str)(raw_value)
        except (KeyError, ValueError):
            raise SystemExit(
                f"{name} needs a value of type {type_name}, not {raw_value!r}"
            ) from None
    return arguments


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse.over_feeds(
        spark, options.root, options.data, nulls_equal=options.nulls_equal
    )


def _read_uploads(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.raw:
        return read_raw_files(spark, options.raw, [feed.folder for feed in FEEDS])
    return read_source(spark, options.data, tables.DAY_FILES)


def _show_report(report_df: DataFrame) -> None:
    report_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    def make_parent_parser(flag: str, **kwargs: object) -> ArgumentParser:
        parent = ArgumentParser(add_help=False)
        parent.add_argument(flag, **kwargs)
        return parent

    data = make_parent_parser(
        "--data", required=True, help="folder with the source tables"
    )
    root = make_parent_parser(
        "--root", required=True, help="folder for the stored tables"
    )
    day = make_parent_parser(
        "--day", type=date.fromisoformat, default=DEFAULT_TARGET_DAY, help="day to load"
    )
    first = make_parent_parser(
        "--first", type=date.fromisoformat, required=True, help="first day to load"
    )
    last = make_parent_parser(
        "--last", type=date.fromisoformat, required=True, help="last day to load"
    )
    layer = make_parent_parser("--layer", choices=LAYERS, help="load only this layer")
    nulls_equal = make_parent_parser(
        "--nulls-equal", action="store_true", help="let upsert keys match on nulls"
    )

    resumable = make_parent_parser(
        "--run-id", help="name under which progress is kept; a new one starts over"
    )
    resumable.add_argument("--retries", type=int, default=runs.RetryPolicy.times)
    resumable.add_argument(
        "--retry-delay",
        type=float,
        default=runs.RetryPolicy.delay_seconds,
        help="first wait, seconds",
    )

    file_source = ArgumentParser(add_help=False)
    source_group = file_source.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder with the table of uploads")
    source_group.add_argument("--raw", help="raw folder with the CSV files")

    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("publish", _publish, data).add_argument(
        "--raw", required=True, help="folder to fill"
    )
    add_command("land", _land, file_source, root)
    from_files = add_command(
        "from-files", _backfill_from_files, file_source, root, first, last, resumable
    )
    from_files.add_argument(
        "--full-refresh", action="store_true", help="empty all tables first"
    )
    load = add_command("load", _load, data, root, last, nulls_equal)
    load.add_argument(
        "--first", type=date.fromisoformat, default=date.min, help="default: all"
    )
    add_command("run", _run, data, root, day, layer, nulls_equal)
    add_command("backfill", _backfill, data, root, first, last, nulls_equal, resumable)
    table_names = [model.name for model in MODELS]
    build = add_command("build", _build, data, root, day, nulls_equal)
    build.add_argument("--tables", nargs="+", choices=table_names, default=table_names)
    add_command("rerun", _rerun, data, root, first, last, nulls_equal).add_argument(
        "table", choices=table_names
    )
    add_command("test", _test, root)
    add_command("compact", _compact, root)
    add_command("squads", _reload_squads, data, root)

    stream = add_command("stream", _run_stream, root)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument("--inbox", required=True, help="folder to watch")
    stream.add_argument("--data", help="folder with the risk drivers, for loan-totals")
    stream.add_argument(
        "--every", help='such as "5 minutes"; without it, stop when caught up'
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    union = add_command("union", _union)
    union.add_argument("schemas", help="pattern as in LIKE")
    union.add_argument("tables", help="pattern as in LIKE")
    union.add_argument("--exclude", default="", help="pattern of tables to leave out")
    union.add_argument(
        "--root", help="folder of stored tables; without it, the catalog"
    )
    union.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )

    job = add_command("job", _run_job, data)
    job.add_argument("name", choices=JOBS, metavar="name", help=", ".join(JOBS))
    job.add_argument(
        "--set", nargs="+", default=[], metavar="NAME=VALUE", help="job parameters"
    )
    job.add_argument("--output", help="new folder for the result, as Parquet")
    return parser
