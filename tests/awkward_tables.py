"""Generate a small synthetic dataset in which nearly every row is an edge case.

Timestamps fall on slot, day and DST boundaries. IDs differ only in case or padding. Values include ties, nulls and
the maximum for their type. Coordinates are duplicated, or lie at a pole or on the antimeridian.
"""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from docklake.feeds import (
    ALL_FEEDS,
    REGIONS,
    EXTRACTED_AT_COL,
    STATIONS,
    STATUS,
    WEATHER,
    Feed,
)
from tests.support import create_arrow_table

START = datetime(2025, 11, 1, 2, tzinfo=timezone.utc)
SLOTS = 3 * 144
INT_MAX, BIGINT_MAX = 2**31 - 1, 2**63 - 1
NAN = float("nan")

STATION_IDS = [
    "a",
    "A",
    "a ",
    "",
    "01",
    "1",
    "10",
    "￮",
    "\U0001f6b2",
    "hot",
    "pole",
    "east",
    "west",
    "unlisted",
]
REGION_IDS = ["1", "01", "2", "unknown", ""]
PLACES = {
    "pole": (90.0, 13.0),
    "east": (-16.5, 179.9995),
    "west": (-16.5, -179.9995),
    "A": (40.7, -74.0),
}
NAMES = [None, "", "Pier", "pier", "Pier ", "Café", "Café"]
MICROS_INTO_SLOT = [0, 0, 0, 1, 7_500_000, 300_000_000, 599_999_999]


def write_tables(data_dir: Path, seed: int = 0, empty: bool = False) -> str:
    rng = Random(seed)
    histories = {
        STATUS: _generate_status_rows(rng),
        STATIONS: _stations(rng),
        REGIONS: _generate_region_rows(rng),
    }
    histories[WEATHER] = _generate_weather_rows(rng)
    systems = [
        (1, "x", "https://one.example//"),
        (2, None, "https://two.example"),
        (9, "x", "https://nine.example/"),
    ]
    sites = [
        ("1", 40.7, -74.0),
        ("01", 40.7, -74.0),
        ("2", 0.0, 0.0),
        ("", None, 1.0),
        ("far", 91.0, 0.0),
    ]
    tables = {
        "bike_systems": create_arrow_table(
            systems, "system_id bigint, name string, base_url string"
        ),
        "weather_sites": create_arrow_table(
            sites, "region_id string, lat double, lon double"
        ),
    }
    for feed in ALL_FEEDS:
        tables[feed.table] = create_arrow_table(
            _with_duplicates(rng, histories[feed]), feed.table_schema
        )
        polls = _with_duplicates(rng, _generate_polls(rng, feed, histories[feed]))
        tables[feed.polls_table] = create_arrow_table(polls, feed.poll_schema)
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_skewed_town(data_dir: Path) -> str:
    """Write hundreds of stations clustered at and around one point, with fewer of them having bikes in each snapshot."""
    rng, stations, status = Random(0), [], []
    for index in range(360):
        stddev = (0, 0.0003, 0.002, 0.01)[index % 4]
        coords = {"lat": 40.7 + rng.gauss(0, stddev), "lon": -74 + rng.gauss(0, stddev)}
        stations.append({"station_id": str(index), **coords, EXTRACTED_AT_COL: START})
        for slot, availability_rate in enumerate((0.9, 0.5, 0.05, 0.01, 0)):
            bikes = rng.randint(1, 9) if rng.random() < availability_rate else 0
            status.append(
                {
                    "station_id": str(index),
                    "num_bikes_available": bikes,
                    EXTRACTED_AT_COL: _random_timestamp(rng, 5 * slot),
                }
            )
    for feed, rows in ((STATIONS, stations), (STATUS, status)):
        pq.write_table(
            create_arrow_table(rows, feed.table_schema),
            data_dir / f"{feed.table}.parquet",
        )
    return str(data_dir)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _sample_with_outliers(rng: Random, default, *outliers):
    return rng.choice(outliers) if rng.random() < 0.08 else default


def _random_timestamp(rng: Random, slot: int) -> datetime:
    return START + timedelta(
        minutes=10 * slot, microseconds=rng.choice(MICROS_INTO_SLOT)
    )


def _generate_polled_slots(rng: Random) -> list[int]:
    """Return mostly consecutive slots, with duplicates and with gaps near the thresholds used by the reports."""
    slots = [rng.randrange(4)]
    while slots[-1] < SLOTS:
        slots.append(
            slots[-1]
            + _sample_with_outliers(
                rng, rng.choice([0, 1, 1, 1, 1]), 2, 3, 3, 4, 7, 8, 13, 19, 25
            )
        )
    return [*slots, 7 * 144 + 20, *range(8 * 144 + 20, 8 * 144 + 44)]


def _generate_status_rows(rng: Random) -> list[dict]:
    rows = []
    for station_id in [*STATION_IDS, "hot", "hot"]:
        bikes, is_renting = 0, 1
        for slot in _generate_polled_slots(rng):
            extracted_at = _random_timestamp(rng, slot)
            now = int(extracted_at.timestamp())
            bikes = (
                3
                if station_id == "10"
                else min(
                    12,
                    max(
                        0, bikes + _sample_with_outliers(rng, rng.randint(-2, 1), 10, 9)
                    ),
                )
            )
            is_renting = _sample_with_outliers(rng, is_renting, 0, 1, 1, 1)
            boundary_times = (
                now + 600,
                now + 601,
                now - 86400,
                now - 86401,
                now - 30 * 86400,
                now - 30 * 86400 - 1,
            )
            rows.append(
                {
                    "station_id": station_id,
                    "num_bikes_available": _sample_with_outliers(
                        rng, bikes, None, -1, 0, 3 if station_id < "a" else INT_MAX
                    ),
                    "num_ebikes_available": _sample_with_outliers(
                        rng, bikes // 2, None, -2, bikes + 1, INT_MAX
                    ),
                    "num_bikes_disabled": _sample_with_outliers(
                        rng, 0, None, -1, 2, INT_MAX
                    ),
                    "num_docks_available": _sample_with_outliers(
                        rng, 12 - bikes, None, -INT_MAX - 1, 0, INT_MAX
                    ),
                    "num_docks_disabled": _sample_with_outliers(rng, 0, None, -1, 1),
                    "is_installed": _sample_with_outliers(rng, 1, None, 0, 2),
                    "is_renting": _sample_with_outliers(rng, is_renting, None, -1),
                    "is_returning": _sample_with_outliers(rng, 1, None, 0),
                    "last_reported": _sample_with_outliers(
                        rng,
                        now // 1500 * 1500,
                        None,
                        0,
                        BIGINT_MAX,
                        -BIGINT_MAX,
                        *boundary_times,
                    ),
                    "eightd_has_available_keys": _sample_with_outliers(
                        rng, False, None, True
                    ),
                    "legacy_id": rng.choice(
                        [None, "", {"a": "x", "01": "x", "1": "y"}.get(station_id)]
                    ),
                    EXTRACTED_AT_COL: extracted_at,
                }
            )
        if station_id in STATION_IDS[::2]:
            rows[-1][
                "num_bikes_available"
            ] = 11  # End with a bike surplus to offset the other stations' deficits.
    return rows


def _stations(rng: Random) -> list[dict]:
    rows = []
    for index, station_id in enumerate([*STATION_IDS[:-1], "silent"]):
        lat, lon = PLACES.get(station_id, (40.7 + index // 2 * 0.0031, -74.0))
        name = rng.choice(NAMES)
        capacity = 12
        region_id = REGION_IDS[index % 3]
        for slot in sorted(
            rng.choices(
                range(-30, SLOTS, 6 if station_id == "hot" else 40), k=14 + index**2
            )
        ):
            name = _sample_with_outliers(rng, name, *NAMES)
            capacity = _sample_with_outliers(
                rng, capacity, None, -1, 0, 12, 13, INT_MAX
            )
            outlier_coords = [
                (0.0, 0.0),
                (-0.0, 0.0),
                (-0.0, lon),
                (0.0, lon),
                (lat, lon + 0.0007),
            ]
            coords = _sample_with_outliers(
                rng, (lat, lon), *outlier_coords, (None, lon), (NAN, lon), (lat, 180.5)
            )
            rows.append(
                {
                    **{
                        "station_id": station_id,
                        "name": name,
                        "capacity": capacity,
                        "lat": coords[0],
                        "lon": coords[1],
                    },
                    "short_name": _sample_with_outliers(rng, "0520.10", None, "520.1"),
                    "region_id": _sample_with_outliers(
                        rng, region_id, None, "nowhere", *REGION_IDS
                    ),
                    "has_kiosk": _sample_with_outliers(rng, True, None, False),
                    "external_id": rng.choice(
                        [
                            None,
                            "",
                            {"01": "y", "pole": "y", "east": "x"}.get(station_id),
                        ]
                    ),
                    "rental_methods": rng.choice(
                        [
                            ["KEY", "CARD"],
                            ["CARD", None, "KEY", "KEY"],
                            ["key"],
                            [],
                            None,
                        ]
                    ),
                    "rental_uris": rng.choice(
                        [{"web": "w", "ios": "i"}, {"ios": None, "IOS": ""}, {}, None]
                    ),
                    "eightd_station_services": rng.choice(
                        [[], ["valet", "valet"], [None], None]
                    ),
                    EXTRACTED_AT_COL: START + timedelta(minutes=10 * slot),
                }
            )
    return rows


def _generate_region_rows(rng: Random) -> list[dict]:
    return [
        {
            "region_id": region_id,
            "name": rng.choice(NAMES),
            EXTRACTED_AT_COL: START + timedelta(minutes=10 * slot),
        }
        for region_id in [*REGION_IDS, "dry"]
        for slot in rng.choices(range(6, SLOTS, 60), k=8)
    ]


def _generate_weather_rows(rng: Random) -> list[dict]:
    rows = []
    for region_id in REGION_IDS[:4]:
        is_raining = False
        for slot in _generate_polled_slots(rng):
            extracted_at = _random_timestamp(rng, slot)
            now = int(extracted_at.timestamp())
            is_raining = (
                _sample_with_outliers(rng, is_raining, True, False) and region_id != "2"
            )
            rows.append(
                {
                    **{
                        "region_id": region_id,
                        "feels_like": rng.choice([0.0, -0.0]),
                        "pressure": 1000,
                    },
                    "temp": _sample_with_outliers(
                        rng,
                        rng.randint(-30, 30) / 4,
                        None,
                        -60.0,
                        60.0,
                        60.5,
                        280.0,
                        -0.0,
                        NAN,
                    ),
                    "humidity": _sample_with_outliers(rng, 50, None, -1, 0, 100, 101),
                    "wind_speed": _sample_with_outliers(
                        rng, 2.5, None, 100.0, 100.5, NAN, float("inf")
                    ),
                    "rain_1h": (
                        _sample_with_outliers(
                            rng, rng.randint(1, 9) / 4, 0.0, -1.0, 500.0, 501.0
                        )
                        if is_raining
                        else None
                    ),
                    "weather_main": rng.choice([None, "Rain", "rain", "Clear"]),
                    "dt": _sample_with_outliers(
                        rng,
                        now // 900 * 900,
                        None,
                        now,
                        now + 86400,
                        now - 86401,
                        BIGINT_MAX,
                    ),
                    EXTRACTED_AT_COL: extracted_at,
                }
            )
    return rows


def _generate_polls(rng: Random, feed: Feed, history: list[dict]) -> list[dict]:
    """Build poll responses from history rows, with new or existing snapshot timestamps. Many are deliberately malformed."""
    polls, body = [], None
    for poll_id in range(160):
        rows = rng.choices(
            history, k=rng.choice([0, 1, 3, 6]) if feed.records_at else 1
        )
        if feed == WEATHER or rng.random() < 0.6:
            text = json.dumps(
                _generate_document(rng, feed, rows), indent=rng.choice([None, 1])
            )
            body = _sample_with_outliers(
                rng,
                text,
                None,
                "",
                "null",
                "[]",
                "<html>",
                text[:-1],
                f"{text} x",
                f"{text},{text}",
            )
        fetched_at = (
            rows[0][EXTRACTED_AT_COL]
            if rows and rng.random() < 0.3
            else _random_timestamp(rng, SLOTS - 40 + poll_id // 2)
        )
        polls.append(
            {
                **{
                    "poll_id": poll_id,
                    "system_id": rng.choice([1, 1, 1, 2]),
                    "body": body,
                    "fetched_at": fetched_at,
                },
                "region_id": rng.choice(REGION_IDS),
                "http_status": rng.choice([*[200] * 24, None, 304, 399, 400, 599, 600]),
                "error": _sample_with_outliers(rng, None, "Timeout", ""),
            }
        )
    return polls


def _generate_document(rng: Random, feed: Feed, rows: list[dict]) -> dict:
    def maybe_corrupt(record: dict) -> dict:
        key = rng.choice(list(record))
        without_key = {name: value for name, value in record.items() if name != key}
        mutations = (
            {**record, key: value}
            for value in (None, "7", 7.5, True, [1], {"k": 1}, 2**31)
        )
        return _sample_with_outliers(
            rng, record, without_key, {**without_key, key.upper(): 1}, *mutations
        )

    if feed.records_at:
        records = [
            maybe_corrupt({name: row.get(name) for name in feed.record_schema.names})
            for row in rows
        ]
        return {
            "data": {
                feed.records_at[-1]: _sample_with_outliers(
                    rng, records, None, {}, [*records, None], [*records, 1]
                )
            }
        }
    (row,) = rows
    condition = maybe_corrupt({"main": row["weather_main"], "description": "made up"})
    document = {
        "weather": _sample_with_outliers(
            rng,
            [condition],
            [],
            condition,
            [condition, condition, None, 7, {"main": 1}],
        ),
        "main": maybe_corrupt(
            {name: row[name] for name in ("temp", "feels_like", "pressure", "humidity")}
        ),
        "wind": maybe_corrupt({"speed": 3, "deg": 90}),
        "clouds": maybe_corrupt({"all": 20}),
        "dt": row["dt"],
    }
    return maybe_corrupt(
        {
            **document,
            **rng.choice(
                [{}, {}, {"rain": maybe_corrupt({"1h": 0.5})}, {"visibility": 900}]
            ),
        }
    )
