"""Tests for landing daily files and importing squads. All data, valid or malformed, is synthetic."""

import json
from datetime import date, datetime

import pytest

from tallyhouse.sources import tables
from tallyhouse.sources.day_files import (
    LINES_PER_BLOCK,
    RISK_DRIVER_FILES,
    extract_feed_values,
)
from tallyhouse.sources.raw_zone import publish_files, read_raw_files
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.warehouse.landing import LandingTable
from tallyhouse.warehouse.squads import import_players, split_by_position
from tests.support import assert_rows, assert_values

HEADER = "date,customerId,monthly_salary,health_score,current_debt,category"
NOON = datetime(2022, 9, 11, 12)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingTable(spark, str(tmp_path), RISK_DRIVER_FILES)


@pytest.fixture
def uploads(frame):
    def make_uploads(**contents):
        rows = [
            (n, f"customerDrivers/{name}.csv", NOON, contents[name])
            for n, name in enumerate(contents)
        ]
        return frame(tables.SCHEMAS[tables.DAY_FILES], rows)

    return make_uploads


def test_every_line_is_loaded_or_rejected_with_reason(landing, uploads):
    lines = [
        HEADER,
        '2022-09-11, C1,1.5,7,,""',
        "2022-09-11,C2,1,7.0,1,A",
        "1,2",
        '"open',
    ]
    landing.refresh(uploads(mixed="\n".join(lines), drifted="date,id\n1,2", empty=""))

    loaded_df = landing.rows().drop("object_key", "upload_id")
    assert_rows(loaded_df, [(date(2022, 9, 11), " C1", 1.5, 7, None, None)])
    assert_rows(
        landing.rejected_lines().drop("object_key"),
        [
            (0, 2, lines[2], "health_score is not a valid integer"),
            (0, 3, lines[3], "wrong number of fields"),
            (0, 4, lines[4], "broken quoting"),
            (1, 1, "1,2", "header does not name the feed's columns"),
        ],
    )
    assert_rows(
        landing.report().drop("object_key", "feed"),
        [(0, "loaded", 4, 1, 3), (1, "refused", 1, 0, 1), (2, "empty", 0, 0, 0)],
    )


def test_refresh_removes_rows_from_deleted_files(landing, uploads):
    landing.refresh(uploads(a=f"{HEADER}\n2022-09-11,C1,1,1,1,A"))
    expected_dtypes = landing.rows().dtypes
    landing.refresh(uploads())
    assert (landing.rows().count(), landing.rows().dtypes) == (0, expected_dtypes)


def test_large_file_is_parsed_by_multiple_tasks(landing, uploads):
    num_rows = 10 * LINES_PER_BLOCK
    lines = [HEADER, *(f"2022-09-11,C{n},1,{n},1,A" for n in range(num_rows))]
    landing.refresh(uploads(long="\r\n".join(lines)))
    assert_values(landing.rows().select("health_score"), range(num_rows))
    assert len(landing.rows().inputFiles()) > 1


def test_update_scans_only_writes_containing_replaced_keys(
    landing, uploads, monkeypatch
):
    def upsert_and_get_scanned_writes(**scores):
        contents = {
            key: f"{HEADER}\n2022-09-11,{key},1,{score},1,A"
            for key, score in scores.items()
        }
        scanned_chunks.clear()
        existing_chunks = {
            chunk
            for chunk in landing._table.version().chunks
            if chunk.partition != "file"
        }
        landing.update(uploads(**contents).union(uploads(**contents)))
        return {chunk.write_id for chunk in existing_chunks & set(scanned_chunks)}

    def scan_spy(table, chunks, *args, **kwargs):
        scanned_chunks.extend(chunks)
        return original_scan(table, chunks, *args, **kwargs)

    scanned_chunks = []
    original_scan = StoredTable.scan
    monkeypatch.setattr(StoredTable, "scan", scan_spy)
    assert (
        upsert_and_get_scanned_writes(a=1)
        == upsert_and_get_scanned_writes(b=2)
        == upsert_and_get_scanned_writes(c=3)
        == set()
    )
    assert len(upsert_and_get_scanned_writes(d=4, b=5)) == 1
    landing.compact()
    assert_values(landing.rows().select("health_score"), [1, 3, 4, 5])
    assert len({chunk.write_id for chunk in landing._table.version().chunks}) == 1


def test_raw_zone_load_includes_hidden_files_and_reports_empty_files(
    spark, landing, uploads, tmp_path
):
    content = f"{HEADER}\n2022-09-11,C1,1,1,1,A"
    publish_files(
        uploads(**{"a": content, "_late": content, ".b": content, "nil": ""}),
        f"{tmp_path}/raw",
    )
    landing.refresh(read_raw_files(spark, f"{tmp_path}/raw", ["customerDrivers"]))
    report_df = landing.report().selectExpr(
        "substr(object_key, 17)", "status", "rows_loaded"
    )
    expected_loaded = [(name, "loaded", 1) for name in ("a.csv", "_late.csv", ".b.csv")]
    assert_rows(report_df, [*expected_loaded, ("nil.csv", "empty", 0)])


def test_large_file_values_are_cast_by_multiple_tasks(uploads):
    lines = [
        HEADER,
        *(f"2022-09-11,C{n},1,{n},1,A" for n in range(10 * LINES_PER_BLOCK)),
    ]
    values_df = extract_feed_values(uploads(long="\n".join(lines)))
    assert values_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_import_accepts_payload_with_duplicate_json_keys(frame, tmp_path):
    payloads = [
        '{"response": [{"players": [{"id": 1}]}]}',
        '{"get": 1, "get": 2, "response": [{"players": [{"id": 7, "id": 2}]}]}',
    ]
    rows = [(n, 1, NOON, payload) for n, payload in enumerate(payloads)]
    players = import_players(
        frame(tables.SCHEMAS[tables.SQUAD_RESPONSES], rows), str(tmp_path)
    )
    assert_values(players.read().select("player_id"), [2])


def test_import_overwrites_players_and_quarantines_invalid_records(
    spark, frame, tmp_path
):
    def make_responses(*payloads):
        rows = [(n, 1, NOON, payload) for n, payload in enumerate(payloads)]
        return frame(tables.SCHEMAS[tables.SQUAD_RESPONSES], rows)

    def make_payload(*players):
        return json.dumps({"response": [{"players": players}]})

    root = str(tmp_path)
    import_players(
        make_responses(make_payload({"id": 1, "position": "Attacker"})), root
    )
    new_payload = make_payload(
        {"id": 2, "number": 4, "position": "Defender"}, {"id": 3, "age": "old"}
    )
    players = import_players(make_responses(new_payload, new_payload[:-1]), root)

    assert_rows(players.read(), [(1, 2, None, None, "4", "Defender", None)])
    assert_rows(
        StoredTable(spark, f"{root}/rejects").read(),
        [
            (1, 0, '{"age":"old","id":3}', "bad age"),
            (1, 1, new_payload[:-1], "payload is not valid JSON"),
        ],
    )
    row_counts = {
        name: table.count()
        for name, table in split_by_position(players.read(), root).items()
    }
    assert row_counts == {
        "players_goalkeeper": 0,
        "players_defender": 1,
        "players_midfielder": 0,
        "players_attacker": 0,
    }
