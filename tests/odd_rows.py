"""Generate small source tables by sampling from short lists of edge-case values.

All people, contact details, URLs and deliberately malformed files are synthetic test data.
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources import tables
from tallyhouse.sources.day_files import FEEDS, Feed

FILE_DAYS = [
    date(2022, 7, 31),
    date(2022, 8, 31),
    *(date(2022, 9, d) for d in (9, 10, 11, 12, 13)),
]
DAYS = [*FILE_DAYS, None]
IDS = ["CUS00000000001"] * 3 + [
    "CUS00000000002",
    "cus00000000002",
    " C3",
    "C4",
    "C5",
    "",
    None,
]
NAMES = ["Ada", "ada", "ADA", "Émile", "émile", "李", "🙂", "Ada ", "", None]
PHONES = [
    "(555) 010-0001",
    "5550100001",
    "5550100002\n",
    "(000) 000-0000",
    "n/a",
    "Ada",
    "",
    None,
]
EMAILS = [
    "a@example.org",
    " A@Example.org ",
    "B1&@example.org",
    "d@example.org\n",
    "Ada",
    "",
    None,
]
ADDRESSES = [
    "1 Elm Road",
    "Flat 2, Elm",
    "PO Box 7",
    "unknown",
    '3 "A"\nLane',
    "9" * 300,
    "",
    None,
]
AMOUNTS = [-5.0, 0.0, 999.75, 1000.0, 2500.0, 6000.5, 50_000.0, 60_000.0, 1e7, None]
CHANNELS = ["Branch", "Web", "web", "Mobile App", "Call-Center", "ATM", "", None]
SEGMENTS = ["MASS", "mass", "PRIVATE", "record_date", "a.b`c", " ", "", None]

TIMESTAMPS = [
    datetime(2020, 2, 29, 12),
    datetime(2020, 8, 1),
    datetime(2020, 8, 8),
    datetime(2021, 1, 2, 23, 59, 59, 999_999),
    datetime(2021, 2, 28, 11, 59, 59),
    datetime(2021, 8, 1),
    datetime(2021, 8, 7),
    datetime(2021, 11, 7, 1, 30),
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 8, 15),
    datetime(2022, 8, 31, 23, 59, 59, 999_000),
    datetime(2022, 9, 6),
    *(datetime(2022, 9, 12, hour) for hour in (11, 12, 12, 13, 23)),
    datetime(2022, 9, 12, 23, 59, 59, 999_000),
    datetime(2022, 9, 13),
    datetime(2024, 2, 29),
    None,
]
URLS = [
    "https://bank.example/offers/12?utm_source=mail&utm_medium=",
    "HTTPS://bank.example?xutm_source=a&utm_source=b",
    "http://bank.example/go?to=https://other.example/x",
    "android-app://example.bank/home#top",
    "bank.example?next=/loans/new",
    "bank.example/a\nb?utm_medium=xutm_medium=y",
    "bank.example",
    "?",
    "",
    None,
]
COORDINATES = [
    (10.0, 179.99),
    (10.0, -179.99),
    (10.0, 180.0),
    (89.99, 0.0),
    (89.99, 170.0),
    (90.0, -45.0),
    (0.0, 0.0),
    (0.04, 0.0),
    (0.05, 0.0),
    (91.0, 0.0),
    (None, 181.0),
    (0.0, None),
]

# Raw field values for the daily CSV files, by type: mostly valid, occasionally malformed.
FIELD_TEXTS = {
    "date": ["2022-09-10", "2022-09-11", '"2022-09-12"'] * 6
    + ["", "2022-02-30", "2022-9-1"],
    "integer": ["12", "-7", "150", '"024"', ""] * 4 + ["2147483648", "+1", "1.0"],
    "decimal": ["500", "1500.25", "-0.5", '""'] * 6 + ["1e5", ".5", " 7"],
    "boolean": ["true", "FALSE", ""] * 4 + ["yes"],
    "text": ["a", "a", "b", " a", '"x,""y"""', '""', ""] * 6
    + ['half"quoted', '"open', "a,b"],
}

PLAYERS = [
    {
        "id": 1,
        "name": "A. One",
        "age": 20,
        "number": 9,
        "position": "Attacker",
        "photo": "p.png",
    },
    {
        "id": 2,
        "name": ' tab\t"quote" \\N \\t \r\n é 🙂 ',
        "position": "Defender",
        "extra": [1],
    },
    {
        "id": 2**63 - 1,
        "name": "",
        "number": -1,
        "position": "Goalkeeper",
        "photo": "\\N",
    },
    {"id": None, "name": "🙂" * 100, "position": "defender"},
    {},
    {"id": 2**63},
    {"id": "3"},
    {"age": 2**31},
    {"age": 20.0},
    {"name": 7},
    {"name": "x" * 101},
    {"position": ["Attacker"]},
    {"number": True},
    "A. One",
    [],
    None,
]


def generate_edge_case_sources(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every source table. The output is deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_rows(count: int, *column_values: Sequence) -> list[tuple]:
        base_rows = [
            tuple(rng.choice(values) for values in column_values) for _ in range(count)
        ]
        return base_rows + rng.choices(base_rows, k=count // 5)

    contacts = (
        NAMES,
        NAMES,
        PHONES,
        EMAILS,
        ["Male", "male", "Female", "", None],
        ADDRESSES,
    )
    active_flags = [True, True, False, None]
    salaries = [599.0, 600.0, 4000.0, 150_001.0, None]
    scores = [-1, 99, 100, 900, 901, None]
    terms = [0, 6, 12, 12, 36, 361, None]
    currencies = ["USD", "USD", "EUR", "XXX", "", None]
    period_bounds = [
        date(2014, 12, 1),
        date(2016, 2, 29),
        date(2022, 12, 31),
        date(2023, 2, 1),
        *DAYS,
    ]
    shares = [0, 2500, 5000, None]
    amounts = [0.0, 10.5, 10.5, 20.0, None]
    block_bounds = [0, 0, None, *range(2**40, 2**40 + 12)]
    return {
        tables.CUSTOMER_CHANGES: generate_rows(
            50, DAYS, IDS, *contacts, active_flags, FILE_DAYS
        ),
        tables.RISK_DRIVERS: generate_rows(
            90, DAYS, IDS, salaries, scores, AMOUNTS, SEGMENTS, FILE_DAYS
        ),
        tables.LOANS: generate_rows(
            300,
            DAYS,
            [*IDS, "stranger"],
            terms,
            AMOUNTS,
            currencies,
            CHANNELS,
            [0.01, 0.05, 0.125, 12.5, None],
            FILE_DAYS,
        ),
        tables.DAY_FILES: _generate_uploads(rng),
        tables.SQUAD_RESPONSES: _generate_responses(rng),
        tables.PORTAL_EVENTS: _generate_events(rng),
        tables.BRANCHES: [
            (n, "Main", *location)
            for n, location in enumerate([*COORDINATES, COORDINATES[0]])
        ],
        tables.BRANCH_METRICS: generate_rows(
            150, [1, 1, 2, None], TIMESTAMPS, [-1.0, *amounts]
        )
        + generate_rows(10, [3, 4, None], TIMESTAMPS[:4], amounts),
        tables.REPAYMENT_PERIODS: generate_rows(
            150,
            [1] * 15 + list(range(2, 32)),
            period_bounds,
            period_bounds,
            shares,
            shares,
            amounts,
            amounts,
            amounts,
        ),
        tables.NUMBER_BLOCKS: [
            (-n, *block)
            for n, block in enumerate(
                generate_rows(40, CHANNELS, block_bounds, block_bounds)
            )
        ],
    }


def write_sources(output_dir: Path, sources: Mapping[str, Sequence[tuple]]) -> str:
    """Write source tables with their declared schemas and return the output directory."""
    for table_name, rows in sources.items():
        write_rows(Path(tables.source_path(output_dir, table_name)), table_name, rows)
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write one Parquet file with the schema of a source table."""
    schema = to_arrow_schema(StructType.fromDDL(tables.SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def _generate_uploads(rng: random.Random) -> list[tuple]:
    files = [
        (
            f"{feed.folder}/{rng.choice('abcdefghijklmn')} 1+%.csv",
            _generate_file_text(rng, feed),
        )
        for feed in FEEDS
        for _ in range(20)
    ]
    for feed in FEEDS:
        header = ",".join(column.heading for column in feed.columns)
        files += [
            (f"{feed.folder}/empty.csv", ""),
            (f"{feed.folder}/blank.csv", "\N{BYTE ORDER MARK}\r\n\n"),
            (f"{feed.folder}/header.csv", header),
            (f"{feed.folder}/added.csv", f"{header},nationalId\n1\n"),
            (f"{feed.folder}/twice.csv", f"{header},DATE\n1\n"),
            (f"{feed.folder}/renamed.csv", f"my{header}\n1\n2"),
            (f"{feed.folder}/broken.csv", f'"{header}\n1\n'),
            (f"{feed.folder}/old/a.csv", _generate_file_text(rng, feed)),
            (f"{feed.folder}/a.CSV", _generate_file_text(rng, feed)),
            (f"{feed.folder.upper()}/a.csv", _generate_file_text(rng, feed)),
        ]
    upload_times = [datetime(2022, 9, 12, 23, 45), datetime(2022, 9, 11)]
    return [
        (n, key, rng.choice(upload_times), text) for n, (key, text) in enumerate(files)
    ]


def _generate_file_text(rng: random.Random, feed: Feed) -> str:
    columns = rng.choice([feed.columns, rng.sample(feed.columns, len(feed.columns))])
    format_heading = rng.choice([str, str.upper, '"{}"'.format])
    header = ",".join(format_heading(column.heading) for column in columns)
    records = [
        ",".join(rng.choice(FIELD_TEXTS[c.kind]) for c in columns) for _ in range(5)
    ]
    lines = [header, *records, *rng.choices([*records, header, "", " "], k=2)]
    return rng.choice(["", "\N{BYTE ORDER MARK}", "\n"]) + rng.choice(
        ["\n", "\r\n"]
    ).join(lines)


def _generate_responses(rng: random.Random) -> list[tuple]:
    def build_payload(players: object) -> str:
        return json.dumps(
            {"response": [{"players": players}, {"players": [{"id": 99}]}]}
        )

    full_payload = build_payload(PLAYERS)
    invalid_payloads = [
        None,
        "",
        full_payload[:-3],
        f"{full_payload}x",
        f"{full_payload},1",
        '{"errors": 1}',
        "[]",
        build_payload({}),
    ]
    payloads = [
        full_payload,
        full_payload,
        build_payload([]),
        *(build_payload(rng.choices(PLAYERS, k=6)) for _ in range(6)),
    ]
    fetch_times = [datetime(2022, 9, 11), datetime(2022, 9, 12, 12, 30)]
    responses = [
        (rng.randrange(1, 10), rng.choice(fetch_times), p)
        for p in (payloads + invalid_payloads) * 2
    ]
    return [
        (n, *response)
        for n, response in enumerate([(0, fetch_times[0], full_payload), *responses])
    ]


def _generate_events(rng: random.Random) -> list[tuple]:
    events = []
    for event_id in rng.sample(range(-5, 200), 170):
        created_at = rng.choice(
            [*TIMESTAMPS, datetime(1969, 12, 31, 23, 59, 59, 500_000)]
        )
        delay = timedelta(
            seconds=rng.choice([-1, 0, 3600, 3601, 8 * 3600, 30 * 86_400])
        )
        received_epoch = (
            (created_at or TIMESTAMPS[7]) + delay - datetime(1970, 1, 1)
        ) // timedelta(seconds=1)
        name = rng.choice(["login", "Login", None])
        url = rng.choice(URLS)
        event = (
            event_id,
            rng.choice(IDS),
            name,
            created_at,
            received_epoch,
            url,
            *rng.choice(COORDINATES),
        )
        events += [event] * rng.choice([1, 1, 1, 2, 4])
    return rng.sample(events, len(events))
