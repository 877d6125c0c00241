"""Generate a small synthetic dataset with ties, duplicates, DST transitions and malformed records."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from gridtally.schemas import EVENT_FIELDS, HUB_NAME, MARKET_ZONE
from gridtally.sources.datasets import TABLE_SCHEMAS
from gridtally.sources.reports import format_report_name
from gridtally.sources.tables import create_local_df
from tests.builders import flush, make_report, utc

DAYS = [
    dt.date(2025, 10, 31),
    dt.date(2025, 11, 1),
    dt.date(2025, 11, 2),
    *(dt.date(2026, 3, n) for n in (7, 8, 17)),
]
ZONES = ["ZONE", "zone", "ZONE "]
# The last two names sort in opposite orders by code point and by UTF-16 code unit.
NAMES = (
    [HUB_NAME] * 4
    + ZONES
    + ["", 'A, "B"', "C\\", "twin 1", "twin 2", "Ａ", "\U0001f600"]
)
PRICES = ["30", "30.00", " 31.5 ", "3.2e1", "+33", "29.0000000005", "28.123456789"] * 4
PRICES += ["100", "99.999999999", "-0.000000001", "0", "-40", "650"]
INVALID_NUMBERS = ["", "NaN", "1,204.50", "\t5", None]


def write_edge_case_dataset(
    spark: SparkSession, output_dir: Path, seed: int = 0
) -> str:
    rng = random.Random(seed)
    files = _generate_report_files(rng)
    paths = [path for _, path, _, _ in files] + ["unknown", None]
    tables = {
        "landed_prices": _generate_landed_prices(rng),
        "report_files": files,
        "load_requests": [
            (
                request_id,
                _generate_tied_timestamp(rng),
                rng.choice(["", "a", "A"]),
                rng.choice(["append"] * 4 + [None, "x"]),
                inputs,
            )
            for request_id in range(30)
            for inputs in [
                rng.choice(
                    [None, *[rng.choices(paths, k=k) for k in (0, 1, 1, 1, 2, 3)]]
                )
            ]
        ],
        "normalized_prices": [
            (i, *event.values())
            for i, event in enumerate(_generate_events(rng, DAYS[1:3]))
        ],
        "price_messages": _generate_price_messages(rng),
        "replay_runs": [
            (run_id, utc("00:00"), "file", rng.choice([None, 0, 9999]), run_id % 2 == 0)
            for run_id in range(1, 6)
        ],
        "dashboard_requests": [
            (
                request_id,
                utc("00:00"),
                rng.choice([*DAYS, None, dt.date.min]),
                rng.choice([*NAMES, None, "?"]),
                top_n,
            )
            for request_id, top_n in enumerate([None, -1, 10, 11, 500] * 12)
        ],
    }
    for name, table_rows in tables.items():
        rng.shuffle(table_rows)
        pq.write_table(
            create_local_df(spark, table_rows, TABLE_SCHEMAS[name]).toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _maybe_inject_edge_case(
    rng: random.Random, default: object, edge_cases: list, share: float = 0.02
) -> object:
    return rng.choice(edge_cases) if rng.random() < share else default


def _generate_tied_timestamp(rng: random.Random) -> dt.datetime:
    return utc(f"0{rng.randrange(3)}:00")


def _generate_record_values(
    rng: random.Random, day: dt.date, hour: int, location_id: int
) -> list:
    """Return the nine field values of one record. The "twin" locations always have valid values and equal prices."""
    if NAMES[location_id].startswith("twin"):
        return [
            f"{day:%m/%d/%Y}",
            str(hour),
            str(location_id),
            NAMES[location_id],
            "NODE",
            str(hour),
            str(hour),
            "0",
            "0",
        ]
    return [
        _maybe_inject_edge_case(
            rng,
            f"{day:%m/%d/%Y}",
            [f"{day.month}/{day.day}/{day.year}", "02/30/2026", str(day), None],
        ),
        _maybe_inject_edge_case(
            rng, f"{hour:02}", [f" {hour}", "02X", "0", "25", None]
        ),
        _maybe_inject_edge_case(
            rng, str(location_id), ["", None, f"{location_id}.0", HUB_NAME], share=0.01
        ),
        _maybe_inject_edge_case(
            rng, NAMES[location_id], [None, f"renamed {location_id // 2}"], share=0.01
        ),
        _maybe_inject_edge_case(
            rng, "ZONE" if NAMES[location_id] in ZONES else "NODE", ["", None, "zone"]
        ),
        *[
            _maybe_inject_edge_case(
                rng, rng.choice(PRICES), INVALID_NUMBERS, share=0.05
            )
            for _ in range(4)
        ],
    ]


def _generate_day_values(
    rng: random.Random, day: dt.date, location_ids: list[int]
) -> list[list]:
    return [
        _generate_record_values(rng, day, hour, location_id)
        for hour in range(1, 25)
        for location_id in location_ids
    ]


def _generate_landed_prices(rng: random.Random) -> list[tuple]:
    loads = [("1762000000.0000001", day, list(range(len(NAMES)))) for day in DAYS]
    loads += [
        (load_id, day, rng.choices(range(10), k=3))
        for load_id in ("1773000000.5", "later")
        for day in DAYS
    ]
    landed_rows = [
        (
            *values,
            format_report_name(day),
            _maybe_inject_edge_case(rng, str(row_number), ["7", "x", " 9"], share=0.2),
            load_id,
        )
        for load_id, day, location_ids in loads
        for row_number, values in enumerate(
            _generate_day_values(rng, day, location_ids), start=7
        )
    ]
    return [(*row, str(row_id)) for row_id, row in enumerate(landed_rows)]


def _generate_report_files(rng: random.Random) -> list[tuple]:
    files = []
    for file_id, day in enumerate([*DAYS[2:], dt.date(2026, 3, 18)] * 4):
        buffer = io.StringIO()
        records = [
            ["D", *values]
            for values in _generate_day_values(
                rng, day, rng.choices(range(len(NAMES)), k=4)
            )
        ]
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerows([[], *records, ["T"]])
        content = make_report() + buffer.getvalue()
        malformed = {
            1: None,
            2: content + "D,1\n",
            7: "\n" + content,
            9: content[:60],
            13: content.replace("Hour ", ""),
        }
        path = f"area {file_id % 3}/_{file_id}/{format_report_name(day)}"
        files.append(
            (
                file_id,
                path,
                _generate_tied_timestamp(rng),
                malformed.get(file_id, content),
            )
        )
    return files


def _generate_events(rng: random.Random, days: list[dt.date]) -> list[dict]:
    events = []
    for day, hour, location_id in [
        (day, hour, location_id)
        for day in days
        for hour in range(1, 25)
        for location_id in range(12)
    ]:
        start_local = dt.datetime.combine(day, dt.time(hour - 1), ZoneInfo(MARKET_ZONE))
        start_utc = start_local.astimezone(dt.UTC)
        shifted = [
            str(start_utc + dt.timedelta(seconds=seconds))
            for seconds in (4, 5, 1800, -3600, -3600, -7200)
        ]
        event_time = _maybe_inject_edge_case(
            rng, str(start_utc), [None, "", str(start_local), *shifted], share=0.2
        )
        market_type = _maybe_inject_edge_case(rng, "day-ahead", [None, "real-time"])
        events.append(
            dict(
                zip(
                    EVENT_FIELDS,
                    [
                        *_generate_record_values(rng, day, hour, location_id),
                        event_time,
                        market_type,
                        "file",
                        "run",
                    ],
                )
            )
        )
    return events


def _generate_price_messages(rng: random.Random) -> list[tuple]:
    payloads = []
    for event in _generate_events(rng, DAYS[1:5]):
        event_json = json.dumps(
            event
            | _maybe_inject_edge_case(
                rng, {}, [{"replay_control": "WATERMARK_FLUSH"}, {"lmp_total": 100.5}]
            )
        )
        payloads += [
            _maybe_inject_edge_case(
                rng,
                event_json,
                [None, event_json[:-1], f"[{event_json}]", event_json + "x"],
            )
        ] * rng.choice([1, 1, 1, 2])
    payloads.insert(300, flush("2025-11-02 03:00:05"))
    return [
        (
            i,
            rng.choice([0, 0, 7]),
            65_000 + i // 2,
            _generate_tied_timestamp(rng),
            rng.choice([None, 1, 2, 9]),
            payload,
        )
        for i, payload in enumerate(payloads)
    ]
