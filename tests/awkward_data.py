"""A small synthetic test dataset covering every edge case that the feeds allow."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq

from railtide.schemas import (
    FORECAST_LOG_SCHEMA,
    LINE_HOURS_SCHEMA,
    LINE_PLANS_SCHEMA,
    STATION_HOURS_SCHEMA,
)
from tests.helpers import make_arrow_table, at

SCHEMAS = {
    "station_hours": STATION_HOURS_SCHEMA,
    "station_recounts": STATION_HOURS_SCHEMA.replace("reading_id", "recount_id")
    + ", remark string",
    "line_hours": LINE_HOURS_SCHEMA,
    "forecast_log": FORECAST_LOG_SCHEMA,
    "station_files": "file_id bigint, file_name string, body string, received_at timestamp_ntz",
    "line_plans": LINE_PLANS_SCHEMA,
}

TRUNK_LINE = "L00000 (Trunk)"
EDGE_CASE_NAMES = [
    "",
    " padded ",
    'a "quoted", name',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "#hash",
]
EDGE_CASE_NAMES += ["ياقوت", "\uffee", "🚆"]

# Series start a week before the DST transition in the test time zone, and extend into Ramadan and Eid.
START = datetime(2024, 3, 3)

FULL_HEADER = "timestamp,line,station_id,station_type,ridership,temperature,is_weekend,is_holiday,is_ramadan"

# Deliberately malformed operator files.
FILE_BODIES = [
    None,
    "",
    "\n\r\n\n",
    FULL_HEADER,
    "Timestamp,line\n2024-03-03 00:00:00,P1\n",
    "\ufefftimestamp,line,ridership\n2024-03-03 00:00:00,P9,1\n",
    f"\n\r\n{FULL_HEADER}\r\n2024-03-03 00:00:00,P1,P1_00,airport,10,20.5,0,0,0\r\n\r\n{FULL_HEADER}\r\n"
    "2024-03-03 04:00:00,P1,P1_00,,30,,1,0,1\r\n2024-03-03 04:00:00,P1,P1_00,,50,,1,0,1\r\n"
    "2024-03-03 04:30:00,P1,P1_00,,7,,,,",
    'ridership,note,"line",timestamp,ridership\n'
    '5,"a, ""b""","P2 (x, ""y"")",2024-03-10 01:00:00,bad\n'
    '"-7.50","","P2 (x, ""y"")","2024-03-10 02:00:00",\n'
    ',,"P2 (x, ""y"")",2024-03-10 05:00:00,1\n'
    '1,"open,P2,2024-03-10 06:00:00,1\n1,"closed"late,P2,2024-03-10 06:00:00,1\n1,mid"dle,P2,2024-03-10 06:00:00,1\n'
    '1,x,"",2024-03-10 06:00:00,1\n1,x, P2 ,2024-03-10 06:00:00,1\n1,lone\rreturn,P3,2024-03-10 06:00:00,1\n',
    "timestamp,line,ridership\n"
    + "".join(
        f"2024-03-03 00:00:00,P4,{text}\n"
        for text in ["1.", ".5", "+1", "1e3", " 1", "NaN", "٣", "1,2", "-0"]
    )
    + "".join(
        f"{time},P4,1\n"
        for time in [
            "2023-02-29 00:00:00",
            "2024-03-03 24:00:00",
            "2024-03-03 23:59:60",
            "2024-3-3 01:00:00",
            "",
        ]
    )
    + "2024-03-03T01:00:00,P4,1\n2024-03-03 02:00:00,P4\n \n2024-02-29 22:00:00,P4,8\n2024-03-03 03:00:00,P4,1\r",
    "timestamp,line,station_id,ridership\n2024-03-03 00:00:00,P1,P1_00,\n2024-03-03 02:00:00,P1,P1_00,99\n",
]

LINE_PLAN_ROWS = [
    (
        1,
        TRUNK_LINE,
        "Main",
        date(2024, 3, 1),
        45,
        0,
        4,
        500,
        [("business", [0, 1]), ("airport", [1, 2, 60])],
    ),
    (
        2,
        TRUNK_LINE,
        None,
        date(2024, 3, 9),
        3,
        2,
        3,
        20,
        [(None, [2]), ("Business", [2, None]), ("airport", None), None],
    ),
    (3, TRUNK_LINE, "Main", date(2019, 1, 1), 0, 0, 2, 500, None),
    (4, "🚆🚆🚆🚆🚆🚆🚆", "Wide", date(2023, 12, 31), 2, 98, 300, 0, []),
    (5, "", "Long", date(2025, 2, 20), 500, -1, 2, 700, [("interchange", [-1])]),
    (6, 'a "quoted", name', "", date(2024, 6, 5), 18, 7, 1, 300, [("residential", [])]),
    (7, "unbuilt", "None", date(2023, 9, 22), 3, 0, 0, 100, None),
    (8, "undone", "None", date(2030, 1, 1), -2, 0, -3, 100, None),
]


def _maybe_replace(rng: random.Random, default, *alternatives, share: float = 0.03):
    return rng.choice(alternatives) if rng.random() < share else default


def _generate_ridership(rng: random.Random, ts: datetime, level: float) -> int:
    return round(
        level * (1.2 - math.cos(ts.hour / 24 * math.tau)) * rng.uniform(0.9, 1.1)
    )


def _generate_arrival_time(rng: random.Random, ts: datetime) -> datetime:
    lateness_cutoff = datetime.combine(ts.date(), datetime.min.time()) + timedelta(
        hours=48
    )
    return _maybe_replace(
        rng,
        at(1.2, ts),
        at(500, ts),
        lateness_cutoff,
        lateness_cutoff + timedelta(microseconds=1),
    )


def _add_duplicates_and_null_keys(
    rng: random.Random, rows: list[tuple], key_positions: tuple[int, ...]
) -> list[tuple]:
    """Add exact duplicates and rows with a null key column."""
    ids = count(len(rows) + 1)
    null_key_rows = [
        (next(ids), *row[1:pos], None, *row[pos + 1 :])
        for pos in key_positions
        for row in rng.sample(rows, 3)
    ]
    rows = rows + null_key_rows
    rows += rng.sample(rows, len(rows) // 20) + null_key_rows[:2]
    rng.shuffle(rows)
    return rows


def _generate_station_hours(rng: random.Random) -> list[tuple]:
    series = {
        (TRUNK_LINE, f"L00000_{index:02d}"): range(1000 if index < 3 else 30)
        for index in range(23)
    }
    series |= {
        (name, f"S{index}"): range(index * 40, index * 45 + 1)
        for index, name in enumerate(EDGE_CASE_NAMES)
    }
    series[TRUNK_LINE.lower(), "L00000_00"] = range(-30, 10)
    series["half past", "H"] = [0.5 + hour for hour in range(400)] + [7, 8, 401.75]
    series["stray first", "F"] = [-0.25, *range(50), 3.75, 1e-6 / 3600]
    series["long outage", "O"] = [-9000, -8999, 5, 6, 990]
    series["long ago", "A"] = [-480_000, -479_997, -479_990.5]
    rows, ids = [], count(1)
    for series_index, ((line, station), hours) in enumerate(series.items()):
        default_type = ["airport", "business", "interchange", "residential", "depot"][
            series_index % 5
        ]
        for position, hour in enumerate(hours):
            ts = at(hour, START)
            for _ in range(
                _maybe_replace(rng, 1, 0, 2, 3, share=0.1)
                if position and len(hours) > 5
                else 1
            ):
                ridership = _maybe_replace(
                    rng, _generate_ridership(rng, ts, 50 + 31 * series_index), None, 0
                )
                temperature = _maybe_replace(
                    rng,
                    rng.randrange(-20, 1100, 50) / 20,
                    None,
                    math.nan,
                    math.inf,
                    40.0,
                    20.0,
                )
                flags = [
                    _maybe_replace(rng, int(hour % 200 > 120), None, 0, 1, 2)
                    for _ in range(3)
                ]
                station_type = _maybe_replace(
                    rng, default_type, None, "Business", share=0.2
                )
                rows.append(
                    (
                        next(ids),
                        ts,
                        line,
                        station,
                        station_type,
                        ridership,
                        temperature,
                        *flags,
                        _generate_arrival_time(rng, ts),
                    )
                )
    for station, ridership in [
        ("zeros", 0),
        ("nulls", None),
        ("flat_a", 7),
        ("flat_b", 7),
    ]:
        constant_values = (None, ridership, None, None, None, None)
        rows += [
            (
                next(ids),
                at(hour, START),
                station[:4],
                station,
                *constant_values,
                at(hour + 2, START),
            )
            for hour in range(200)
        ]
    return _add_duplicates_and_null_keys(rng, rows, (1, 2, 3))


def _generate_line_hours(rng: random.Random) -> list[tuple]:
    series = {
        "T1": range(-4000, 1500),
        "All Lines": range(300, 1500),
        "late opener": range(1250, 1500),
    }
    series |= {
        name: range(index * 30 + 1) for index, name in enumerate(EDGE_CASE_NAMES)
    }
    series["sparse"] = [hour * 50 + 1 / 3 for hour in range(-300, 25)] + [1e-6 / 3600]
    rows, ids = [], count(1)
    for series_index, (line, hours) in enumerate(series.items()):
        for hour in hours:
            ts = at(hour, START)
            for _ in range(_maybe_replace(rng, 1, 0, 2, share=0.01)):
                level = 0 if 100 < hour < 300 else 900 + 100 * series_index
                ridership = _maybe_replace(
                    rng, _generate_ridership(rng, ts, level), None, share=0.001
                )
                temperature = _maybe_replace(rng, 25.5, None, math.nan, -math.inf)
                flags = [
                    _maybe_replace(rng, int(hour > 200), None, 0, 2) for _ in range(3)
                ]
                rows.append(
                    (
                        next(ids),
                        ts,
                        line,
                        ridership,
                        temperature,
                        *flags,
                        _generate_arrival_time(rng, ts),
                    )
                )
    return _add_duplicates_and_null_keys(rng, rows, (1, 2))


def _generate_recounts(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    sampled_readings = rng.choices([row for row in readings if row[1]][:150], k=200)
    rows = [
        (
            recount_id,
            _maybe_replace(rng, ts, at(2000, ts), share=0.1),
            line,
            _maybe_replace(rng, station, "new", share=0.1),
        )
        + (
            None,
            _maybe_replace(rng, recount_id, None, share=0.2),
            _maybe_replace(rng, 21.5, math.nan, share=0.2),
            *flags,
        )
        + (at(100, ts), None)
        for recount_id, (_, ts, line, station, _, _, _, *flags, _) in enumerate(
            sampled_readings, start=1
        )
    ]
    return _add_duplicates_and_null_keys(rng, rows, (1, 2, 3))


def _generate_forecasts(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    rows, ids = [], count(1)
    for _, ts, line, station, _, ridership, *_ in [row for row in readings if row[1]][
        :1500
    ]:
        for model in ["alpha", "Beta", *_maybe_replace(rng, [], ["alpha"], share=0.2)]:
            prediction = _maybe_replace(
                rng,
                round((ridership or 5) * rng.uniform(0.7, 1.3), 1),
                None,
                math.nan,
                math.inf,
                -4.0,
            )
            rows.append(
                (
                    next(ids),
                    model,
                    ts,
                    line,
                    station,
                    prediction,
                    at(rng.choice([-10, 600]), ts),
                )
            )
    rows += [
        (next(ids), "only zeros", at(hour, START), "zero", "zeros", 3.0, START)
        for hour in range(30)
    ]
    return _add_duplicates_and_null_keys(rng, rows, (2, 3, 4))


def write_tables(data_dir: str, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return data_dir


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all feed tables, keyed by table name."""
    rng = random.Random(seed)
    readings = _generate_station_hours(rng)
    return {
        "station_hours": readings,
        "station_recounts": _generate_recounts(rng, readings),
        "line_hours": _generate_line_hours(rng),
        "forecast_log": _generate_forecasts(rng, readings),
        "station_files": [
            (file_id, "day.csv", body, at(-file_id))
            for file_id, body in enumerate(FILE_BODIES, start=1)
        ],
        "line_plans": LINE_PLAN_ROWS,
    }
