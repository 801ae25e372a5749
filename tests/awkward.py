"""Synthetic test data for a small station network, covering edge cases and malformed input.

The data is skewed: one station has over a third of the rows, many with the same timestamp. Gaps fall
at and around every threshold, and readings span midnight, month ends and a skipped daylight-saving
hour. Some stations share coordinates; others are near a pole or on either side of the date line.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta

from isohyet.schema import (
    CURRENT_FIELDS,
    HISTORY_FIELDS,
    OBSERVATION_COLUMNS,
    column_type,
)
from tests.building import make_timestamp, make_response_body

_STATION_COORDINATES = {
    "BUSY": (14.52, 121.02),
    "busy": (14.52, 121.02),
    "BUSY ": (14.52, 121.02),
    "": (14.55, 121.04),
    'a,"b"\\': (14.59, 121.09),
    "Ñ": (14.61, 121.11),
    "EAST": (-16.5, 179.99),
    "WEST": (-16.51, -179.98),
    "WEST2": (-16.49, -180.0),
    "POLE": (89.98, 10.0),
    "UNLISTED": (-0.05, -0.05),
}
_START_TIMES = [
    "2023-06-30 22:00",
    "2023-07-21 23:00",
    "2023-07-23 13:00",
    "2023-07-24 13:00",
    "2023-08-03 22:30",
    "2023-09-02 23:00",
    "2023-09-27 23:10",
    "2023-09-28 23:10",
]
_GAP_SECONDS = [0, 1, 60, 239, 240, 301, 600, 899, 900, 1800, 1801, 3600, 3601] + [
    300
] * 30
_DOUBLE_COLUMNS = [
    name for name in OBSERVATION_COLUMNS if column_type(name) == "double"
]
_BAD_BODIES = [
    None,
    "",
    " \t\r\n",
    "<html>Busy</html>",
    '{"observations":[{"metric":{"temp":27.',
    '{"observations":[]} trailing',
    '{"observations":null}',
    '{"observations":{}}',
    '{"observations":[null]}',
    '{"observations":[{},1]}',
    '{"Observations":[]}',
    '[{"observations":[]}]',
    '{"errors":[]}',
    "7",
]
_INVALID_VALUES = [
    None,
    "--",
    "12.5",
    7,
    1.5,
    True,
    [1],
    {"deep": {"er": 1}},
    "2023-02-30 10:00:00",
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    measurements = _generate_measurements(rng)
    rows_with_keys = [
        m for m in measurements if m["station_id"] is not None and m["obs_time_local"]
    ]
    return {
        "measurements": measurements,
        "history_payloads": _generate_payloads(
            rng, rows_with_keys, HISTORY_FIELDS, 90, elements=6
        ),
        "current_payloads": _generate_payloads(
            rng, rows_with_keys, CURRENT_FIELDS, 250, elements=2
        ),
        "observation_files": _generate_csv_files(rng, rows_with_keys),
        "backfill_requests": _generate_requests(),
        "station_lists": [
            {"station_ids": ids}
            for ids in (
                None,
                "",
                "BUSY, BUSY, EAST,WEST, NOBODY, ",
                ", ".join(_STATION_COORDINATES),
            )
        ],
        "stations": _generate_stations(rng),
        "neighborhood_names": [
            {"station_id": station, "cleaned_neighborhood": name}
            for station, name in [
                ("BUSY", "Peña, City"),
                ("Ñ", "Peña, City"),
                ("EAST", ' "E"\n'),
            ]
        ],
        "monthly_normals": [
            {
                "month_no": m,
                "normal_min_temp": 24,
                "normal_max_temp": 28,
                "normal_avg_temp": 26.5,
            }
            for m in (6, 7, 9)
        ],
        "storm_periods": [
            {
                "storm_name": name,
                "start_local": make_timestamp(start),
                "end_local": end and make_timestamp(end),
            }
            for name, start, end in [
                ("Before", "2022-01-01", "2022-01-02"),
                ("Long", "2023-07-01", "2023-08-04"),
                ("Within", "2023-07-21 23:30", "2023-07-23 14:00"),
                ("Reversed", "2023-07-24", "2023-07-22"),
                ("Reversed in a day", "2023-07-23 20:00", "2023-07-23 10:00"),
                ("Open", "2023-09-03 00:30", None),
                ("Open and later", "2024-01-01", None),
            ]
        ],
    }


def _generate_measurements(rng: random.Random) -> list[dict]:
    rows = []
    for station in _STATION_COORDINATES:
        for start in rng.sample(_START_TIMES, 6):
            rows += _generate_station_series(
                rng,
                station,
                make_timestamp(start),
                rng.choices(_GAP_SECONDS, k=rng.choice([1, 3, 60])),
            )
    for station in ("Ñ", "", "busy", "WEST"):
        for start in _START_TIMES[-3:]:
            rows += _generate_station_series(
                rng, station, make_timestamp(start), rng.choices(_GAP_SECONDS, k=25)
            )
    rows += _generate_station_series(
        rng,
        "BUSY",
        make_timestamp("2023-09-27 23:50"),
        rng.choices([0, 1, 2, 7], k=500),
    )
    rows += _generate_station_series(
        rng, "BUSY", make_timestamp("2023-09-28 00:05"), [0] * 400
    )
    stuck_sensor_rows = _generate_station_series(
        rng, "EAST", make_timestamp("2023-08-10 20:00"), [1800] * 120
    )
    rows += [
        {**row, "temperature_avg": 30.0, "humidity_avg": 70.0}
        for row in stuck_sensor_rows
    ]
    rng.shuffle(rows)
    return [{**row, "id": 3 * index - 100} for index, row in enumerate(rows)]


def _generate_station_series(
    rng: random.Random, station: str, obs_time: datetime, gaps: list[int]
) -> list[dict]:
    rows = []
    total = 0.0
    rate = 0.0
    temperature = rng.randint(26, 31)
    latitude, longitude = _STATION_COORDINATES[station]
    for gap in gaps:
        obs_time += timedelta(seconds=gap)
        if rng.random() < 0.25:
            rate = rng.choice([0.0, 0.0, 2.25, 2.5, 12.0])
        total = (
            rng.choice([0.0, -0.5])
            if rng.random() < 0.03
            else total + (rate > 0) * 0.25
        )
        row = {name: float(rng.randint(20, 44)) for name in _DOUBLE_COLUMNS}
        row.update(
            station_id=station,
            obs_time_local=obs_time,
            obs_time_utc=(
                obs_time - timedelta(hours=rng.choice([8, 8, 8, 7, -3.5]))
            ).replace(tzinfo=UTC),
            latitude=latitude + rng.choice([0] * 12 + [-0.1, -0.3]),
            longitude=longitude,
            qc_status=rng.choice([1, 1, 1, 1, 1, 0, -1]),
            temperature_avg=temperature
            + rng.choice([0, 0.5, 1] * 10 + [5, 5.5, -20, 70]),
            temperature_low=temperature - 1.0,
            temperature_high=temperature + 2.0,
            humidity_avg=rng.choice([70.0] * 10 + [100.0, 255.0]),
            wind_direction_avg=rng.choice(
                [0, 10, 19, 22.5, 180, 337.5, 350, 360, -5, -15, 511]
            ),
            wind_gust_avg=rng.choice([0.0, 5.0, 30.0, 30.0, 31.5]),
            wind_gust_low=0.0,
            pressure_min=rng.choice([0.0] + [1000 + step / 4 for step in range(30)]),
            pressure_max=1007.0,
            precipitation_rate=rate,
            precipitation_total=total,
        )
        for name in OBSERVATION_COLUMNS:
            if rng.random() < 0.03:
                row[name] = (
                    rng.choice([None, math.nan]) if name in _DOUBLE_COLUMNS else None
                )
        rows.append(row)
    return rows


def _as_text(row: dict, column: str) -> object:
    value = row.get(column, row.get(f"{column}_avg"))
    if isinstance(value, datetime):
        return (
            f"{value:%Y-%m-%dT%H:%M:%SZ}"
            if value.tzinfo
            else f"{value:%Y-%m-%d %H:%M:%S}"
        )
    return value


def _generate_payloads(
    rng: random.Random, rows: list[dict], fields: dict, count: int, elements: int
) -> list:
    def make_observation(row: dict) -> dict:
        shifted_time = row["obs_time_local"] + timedelta(
            seconds=rng.choice([0, 0, 300, 301, 600, 601])
        )
        row = {
            **row,
            "obs_time_local": shifted_time,
            "neighborhood": ' "Roof",\ndeck ',
            "country": "PH",
        }
        observation = {"tz": "Zone/X", "metric": {}}
        for field, column in fields.items():
            value = _as_text(row, column)
            if rng.random() < 0.03 or value != value:
                value = rng.choice(_INVALID_VALUES)
            if rng.random() > 0.02:
                (observation["metric"] if "." in field else observation)[
                    field.split(".")[-1]
                ] = value
        if rng.random() < 0.05:
            observation["metric"] = rng.choice(_INVALID_VALUES)
        return observation

    payloads = []
    for payload_id in range(count):
        first_row = rng.choice(rows)
        sampled_rows = [first_row, first_row, *rng.sample(rows, elements)][
            : rng.randint(0, elements)
        ]
        body = make_response_body(*map(make_observation, sampled_rows))
        if payload_id % 9 == 0:
            body = json.dumps(json.loads(body), indent=1)
        payloads.append(
            {
                "payload_id": payload_id,
                "station_id": first_row["station_id"],
                "date_key": f"{first_row['obs_time_local']:%Y%m%d}",
                "fetched_at": datetime(2023, 10, rng.randint(1, 4), tzinfo=UTC),
                "http_status": rng.choice([200, 200, 503, None]),
                "body": (
                    _BAD_BODIES[payload_id // 4 % len(_BAD_BODIES)]
                    if payload_id % 4 == 1
                    else body
                ),
            }
        )
    return payloads


def _generate_csv_files(rng: random.Random, rows: list[dict]) -> list[dict]:
    texts = ["", "station_id,obs_time_local", "station_id\nBUSY\n"]
    for _ in range(12):
        columns = [
            "station_id",
            "obs_time_local",
            "obs_time_utc",
            "",
            "tz",
            "qc_status",
        ]
        columns += rng.sample(_DOUBLE_COLUMNS, 25)
        rng.shuffle(columns)
        lines = [",".join(columns)]
        for row in rng.sample(rows, 20):
            fields = (
                "" if (value := _as_text(row, c)) is None else str(value)
                for c in columns
            )
            corrupted_fields = (
                rng.choice(["--", "78F", "2023"]) if rng.random() < 0.03 else f
                for f in fields
            )
            line = ",".join(corrupted_fields)
            lines.append(
                rng.choice([line] * 12 + ["", lines[0], line[:40], line + ","])
            )
        line_ending = rng.choice(["\n", "\r\n"])
        texts.append(
            rng.choice(["", "\N{BOM}"])
            + line_ending.join(lines)
            + rng.choice(["", line_ending])
        )
    received_at = datetime(2023, 10, 9, tzinfo=UTC)
    return [
        {"file_name": "x.csv", "received_at": received_at, "csv_text": t}
        for t in texts + texts[-1:]
    ]


def _generate_requests() -> list[dict]:
    ranges = [
        (station, "2023-06-30", "2023-09-29") for station in _STATION_COORDINATES
    ] + [
        ("BUSY", "2023-09-28", "2023-09-28"),
        ("BUSY", "2023-09-27", "2023-09-30"),
        ("BUSY", "2023-09-29", "2023-09-27"),
        ("BUSY", "2023-9-27", "2023-09-28"),
        ("BUSY", "2023-09-27", "2023-09-31"),
        ("BUSY", "2023-09-27", "2023-09-28\n"),
        ("BUSY", "YYYY-MM-DD", None),
        ("NOBODY", "2023-09-02", "2023-09-04"),
        (None, "2023-09-27", "2023-09-28"),
    ]
    return [
        {"station_id": s, "start_date": start, "end_date": end}
        for s, start, end in ranges
    ]


def _generate_stations(rng: random.Random) -> list[dict]:
    locations = [
        (station, *coords)
        for station, coords in _STATION_COORDINATES.items()
        if station != "UNLISTED"
    ]
    locations += [(f"ZERO{n}", 0.0, 0.0) for n in range(12)] + [
        ("MINUS ZERO", -0.0, -0.0)
    ]
    locations += [
        (f"TOWN{n}", rng.gauss(14.5, 0.02), rng.gauss(121, 0.02)) for n in range(60)
    ]
    locations += [(f"CHAIN{n}", 40 + 0.044 * n, 7.0) for n in range(25)]
    locations += [(f"ICE{n}", 89.97, 40.0 * n - 160) for n in range(9)]
    locations += [
        ("BUSY", 121.02, 14.52),
        ("EAST", None, 5.0),
        ("NAN", math.nan, 1.0),
        (None, 1.0, 1.0),
    ]
    locations += [("Ñ", 14.61, 121.1), ("LONELY", -40.0, -40.0)]
    neighborhoods = [None, "", "  padded ", 'a, "b"\r\nc\\', "Peña ☂"]
    rows = [
        {
            "station_id": station,
            "neighborhood": neighborhoods[index % len(neighborhoods)],
            "country": rng.choice([None, "PH", "PH", "FJ"]),
            "latitude": latitude,
            "longitude": longitude,
        }
        for index, (station, latitude, longitude) in enumerate(locations)
    ]
    return rows + rows[:2]
