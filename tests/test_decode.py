"""Tests for response validation and decoding. All bodies are synthetic, and many are deliberately malformed."""

import json
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StringType

from docklake.analytics.diagnostics import recover_valid_rows
from docklake.feeds import (
    REGIONS,
    EXTRACTED_AT_COL,
    STATIONS,
    STATUS,
    WEATHER,
    Feed,
    Field,
)
from docklake.operators.decode import decode, decode_to_rows
from docklake.sources.files import FILE, read_files
from tests.support import (
    assert_same_rows,
    minutes_after_noon,
    make_feed_body,
    create_df,
    make_poll_row,
    make_weather_body,
)

VALID_BODY = make_feed_body(STATUS, [{"station_id": "a", "num_bikes_available": 5}])


def make_status_body(record: str) -> str:
    return '{"data": {"stations": [' + record + "]}}"


STATUS_CASES = {
    "sound": ({"body": VALID_BODY}, None),
    "padded with white space": ({"body": f"\n {VALID_BODY}\r\n\t"}, None),
    "no records": ({"body": make_status_body("")}, None),
    "status 399": ({"body": VALID_BODY, "http_status": 399}, None),
    "status 600": ({"body": VALID_BODY, "http_status": 600}, None),
    "timeout": ({"body": None, "http_status": None, "error": "Timeout"}, "transport"),
    "error before status": (
        {"body": VALID_BODY, "http_status": 500, "error": ""},
        "transport",
    ),
    "status 400": ({"body": VALID_BODY, "http_status": 400}, "http_status"),
    "status 500 before body": ({"body": "<html>", "http_status": 500}, "http_status"),
    "null body": ({"body": None}, "malformed_json"),
    "empty body": ({"body": ""}, "malformed_json"),
    "cut off": ({"body": VALID_BODY[:-1]}, "malformed_json"),
    "single quotes": ({"body": VALID_BODY.replace('"', "'")}, "malformed_json"),
    "text after": ({"body": f"{VALID_BODY} ok"}, "malformed_json"),
    "brace after": ({"body": VALID_BODY + "}"}, "malformed_json"),
    "brackets after": ({"body": VALID_BODY + "]}"}, "malformed_json"),
    "forged end mark": (
        {"body": VALID_BODY + ',{"docklake_end_of_text":true}'},
        "malformed_json",
    ),
    "forged end": (
        {"body": VALID_BODY + ',{"docklake_end_of_text":""}]} rest'},
        "malformed_json",
    ),
    "two documents": ({"body": f"{VALID_BODY},{VALID_BODY}"}, "malformed_json"),
    "trailing comma": (
        {"body": make_status_body('{"station_id": "a"},')},
        "malformed_json",
    ),
    "NaN in an unknown key": (
        {"body": make_status_body('{"station_id": "a", "x": NaN}')},
        "malformed_json",
    ),
    "leading zero": (
        {"body": make_status_body('{"station_id": "a", "is_renting": 01}')},
        "malformed_json",
    ),
    "raw line break in text": (
        {"body": make_status_body('{"station_id": "a\nb"}')},
        "malformed_json",
    ),
    "null document": ({"body": "null"}, "missing_path"),
    "document in an array": ({"body": f"[{VALID_BODY}]"}, "missing_path"),
    "wrong-case envelope": (
        {"body": VALID_BODY.replace("data", "Data")},
        "missing_path",
    ),
    "null array": ({"body": '{"data": {"stations": null}}'}, "missing_path"),
    "object for array": (
        {"body": '{"data": {"stations": {"station_id": "a"}}}'},
        "missing_path",
    ),
    "array replaced by a later key": (
        {"body": '{"data": {"stations": []}, "data": {}}'},
        "missing_path",
    ),
    "number for record": ({"body": make_status_body("1")}, "type_mismatch"),
    "7.0 for integer": (
        {"body": make_status_body('{"station_id": "a", "is_renting": 7.0}')},
        "type_mismatch",
    ),
    "exponent for integer": (
        {"body": make_status_body('{"station_id": "a", "is_renting": 1e0}')},
        "type_mismatch",
    ),
    "text for integer": (
        {"body": make_status_body('{"station_id": "a", "is_renting": "7"}')},
        "type_mismatch",
    ),
    "empty text for integer": (
        {"body": make_status_body('{"station_id": "a", "is_renting": ""}')},
        "type_mismatch",
    ),
    "true for integer": (
        {"body": make_status_body('{"station_id": "a", "is_renting": true}')},
        "type_mismatch",
    ),
    "33 bits": (
        {"body": make_status_body('{"station_id": "a", "is_renting": 2147483648}')},
        "type_mismatch",
    ),
    "65 bits": (
        {"body": make_status_body(f'{{"station_id": "a", "last_reported": {2**63}}}')},
        "type_mismatch",
    ),
    "1 for boolean": (
        {
            "body": make_status_body(
                '{"station_id": "a", "eightd_has_available_keys": 1}'
            )
        },
        "type_mismatch",
    ),
    "misfit before null key": (
        {"body": make_status_body('{}, {"station_id": "a", "is_renting": []}')},
        "type_mismatch",
    ),
    "misfit replaced": (
        {
            "body": make_status_body(
                '{"station_id": "a", "is_renting": "x", "is_renting": 1}'
            )
        },
        None,
    ),
    "null record": (
        {"body": make_status_body('{"station_id": "a"}, null')},
        "null_key",
    ),
    "null key": ({"body": make_status_body('{"station_id": null}')}, "null_key"),
    "wrong-case key": ({"body": make_status_body('{"Station_id": "a"}')}, "null_key"),
    "key replaced by null": (
        {"body": make_status_body('{"station_id": "a", "station_id": null}')},
        "null_key",
    ),
}

MAIN_FIELD_PATHS = ["main.temp", "main.feels_like", "main.humidity", "main.pressure"]
FIRST_CONDITION_PATHS = ["weather[0].main", "weather[0].description"]

WEATHER_CASES = {
    "sound": (make_weather_body(), None, []),
    "null leaf": (make_weather_body(clouds={"all": None}), None, []),
    "rain without amount": (make_weather_body(rain={}), None, []),
    "junk after the first condition": (
        make_weather_body(weather=[{"main": "a", "description": "b"}, 7]),
        None,
        [],
    ),
    "null rain": (make_weather_body(rain=None), "type_mismatch", []),
    "number for rain": (make_weather_body(rain=0.5), "type_mismatch", []),
    "fraction for integer": (make_weather_body(visibility=0.5), "type_mismatch", []),
    "text for number": (make_weather_body(wind={"speed": "3.5"}), "type_mismatch", []),
    "quoted NaN": (make_weather_body(wind={"speed": "NaN"}), "type_mismatch", []),
    "null parent": (make_weather_body(main=None), "missing_path", MAIN_FIELD_PATHS),
    "no conditions": (
        make_weather_body(weather=[], wind={"deg": "x"}),
        "missing_path",
        ["wind.speed", *FIRST_CONDITION_PATHS],
    ),
    "object for conditions": (
        make_weather_body(weather={"main": "a", "description": "b"}),
        "missing_path",
        FIRST_CONDITION_PATHS,
    ),
}


def decode_bodies(spark, feed: Feed, *bodies: str) -> list[dict]:
    polls_df = create_df(
        spark,
        [make_poll_row(poll_id, body) for poll_id, body in enumerate(bodies)],
        feed.poll_schema,
    )
    return decode_to_rows(polls_df.coalesce(1), feed).toArrow().to_pylist()


@pytest.fixture(scope="module")
def status_reasons(spark) -> dict[str, str | None]:
    polls = [
        make_poll_row(poll_id, **poll_fields)
        for poll_id, (poll_fields, _) in enumerate(STATUS_CASES.values())
    ]
    decoded_df = decode(create_df(spark, polls, STATUS.poll_schema), STATUS).orderBy(
        "poll_id"
    )
    return {
        case: row.reason
        for case, row in zip(STATUS_CASES, decoded_df.collect(), strict=True)
    }


@pytest.fixture(scope="module")
def weather_verdicts(spark) -> dict[str, tuple]:
    polls = [
        make_poll_row(poll_id, body)
        for poll_id, (body, *_) in enumerate(WEATHER_CASES.values())
    ]
    decoded_df = decode(create_df(spark, polls, WEATHER.poll_schema), WEATHER).orderBy(
        "poll_id"
    )
    return dict(
        zip(
            WEATHER_CASES,
            decoded_df.select("reason", "missing_paths").collect(),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", STATUS_CASES)
def test_status_response_reports_first_matching_rejection_reason(status_reasons, case):
    assert status_reasons[case] == STATUS_CASES[case][1]


@pytest.mark.parametrize("case", WEATHER_CASES)
def test_weather_response_reports_rejection_reason_and_missing_paths(
    weather_verdicts, case
):
    assert tuple(weather_verdicts[case]) == WEATHER_CASES[case][1:]


def test_conforms_records_to_table_schema_and_adds_extraction_timestamp(spark):
    records = [
        {"num_bikes_available": 5, "station_id": " a", "unknown": 1, "IS_RENTING": 1},
        {"station_id": 72},
    ]
    base_row = {
        **dict.fromkeys(STATUS.table_schema.names),
        EXTRACTED_AT_COL: minutes_after_noon(0),
    }
    rows = decode_bodies(spark, STATUS, make_feed_body(STATUS, records))
    assert rows == [
        {**base_row, "station_id": " a", "num_bikes_available": 5},
        {**base_row, "station_id": "72"},
    ]
    assert list(rows[0]) == STATUS.table_schema.names


def test_preserves_duplicate_polls_and_records(spark):
    body = make_feed_body(REGIONS, [{"region_id": "1", "name": ""}] * 2)
    assert (
        decode_bodies(spark, REGIONS, body, body)
        == [{"region_id": "1", "name": "", EXTRACTED_AT_COL: minutes_after_noon(0)}] * 4
    )


def test_preserves_collection_types_and_keeps_last_duplicate_key(spark):
    record = """{"station_id": "a", "lat": 41, "rental_methods": ["KEY", null, "KEY", 7],
                 "rental_uris": {"ios": "old", "web": null, "ios": "new"}, "eightd_station_services": [{"id": 1}]}"""
    (row,) = decode_bodies(spark, STATIONS, make_status_body(record))
    assert row["lat"] == 41.0
    assert row["rental_methods"] == ["KEY", None, "KEY", "7"]
    assert sorted(row["rental_uris"]) == [("ios", "new"), ("web", None)]
    assert row["eightd_station_services"] == ['{"id":1}']


def test_weather_is_flattened_and_missing_rain_is_null(spark):
    expected = {
        **{
            "region_id": "r",
            "temp": 11.5,
            "feels_like": 9.25,
            "humidity": 71,
            "pressure": 1004,
            "wind_speed": 6.0,
        },
        **{
            "wind_deg": 250,
            "rain_1h": None,
            "visibility": 8000,
            "clouds_pct": 40,
            "weather_main": "Mist",
        },
        **{
            "weather_description": "thin mist",
            "dt": 1761998280,
            EXTRACTED_AT_COL: minutes_after_noon(0),
        },
    }
    dry_row, rainy_row = decode_bodies(
        spark,
        WEATHER,
        make_weather_body(),
        make_weather_body(rain={"1h": 1.75}, wind={"speed": 6}),
    )
    assert dry_row == expected
    assert rainy_row == {**expected, "rain_1h": 1.75, "wind_deg": None}


def reference_station_rows(records: list) -> list[tuple]:
    """Return the ID, capacity, latitude and kiosk flag of each station record, or no rows if any record is invalid."""

    def is_valid(record) -> bool:
        return (
            isinstance(record, dict)
            and record.get("station_id") is not None
            and type(record.get("capacity")) in (int, type(None))
            and -(2**31) <= (record.get("capacity") or 0) < 2**31
            and type(record.get("lat")) in (int, float, type(None))
            and type(record.get("has_kiosk")) in (bool, type(None))
        )

    def to_string(value) -> str:
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    if not all(map(is_valid, records)):
        return []
    return [
        (
            to_string(r["station_id"]),
            r.get("capacity"),
            r.get("lat"),
            r.get("has_kiosk"),
        )
        for r in records
    ]


ANY_VALUE = st.sampled_from(
    [None, True, 0, -1, 2**31 - 1, 2**31, -(2**31), 0.5, "", "1", [], [1], {"k": None}]
)
RECORDS = st.fixed_dictionaries(
    {"station_id": st.text(max_size=4) | ANY_VALUE},
    optional={
        "capacity": ANY_VALUE,
        "lat": ANY_VALUE,
        "has_kiosk": ANY_VALUE,
        "Capacity": ANY_VALUE,
    },
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(RECORDS | ANY_VALUE, max_size=2), min_size=60, max_size=60))
def test_decoding_matches_python_reference(spark, documents):
    polls = [
        make_poll_row(poll_id, make_feed_body(STATIONS, records))
        for poll_id, records in enumerate(documents)
    ]
    decoded_df = decode_to_rows(
        create_df(spark, polls, STATIONS.poll_schema), STATIONS, keep=["poll_id"]
    )
    expected = [
        (poll_id, *row)
        for poll_id, records in enumerate(documents)
        for row in reference_station_rows(records)
    ]
    assert_same_rows(
        decoded_df.select("poll_id", "station_id", "capacity", "lat", "has_kiosk"),
        expected,
    )


STRING_COERCION_CASES = {
    **{
        raw_json: raw_json
        for raw_json in (
            "7.0",
            "72",
            "-0.5",
            "true",
            '{"b":1,"a":[2.0,"x"]}',
            str(10**30),
        )
    },
    **{
        raw_json: raw_json
        for raw_json in (
            "5200.10",
            "12345678.5",
            "1e3",
            "-2.50E-07",
            "1e999",
            r'["a\"1.50\\",1.50]',
        )
    },
    **{
        '"[1, 2]"': "[1, 2]",
        r'"\"station_id\": 1.50"': '"station_id": 1.50',
        '{"lat" : [ 0.10 ]}': '{"lat":[0.10]}',
    },
}


def test_string_coercion_is_consistent_across_read_paths(spark, tmp_path):
    records = [f'{{"station_id": {raw_json}}}' for raw_json in STRING_COERCION_CASES]
    (tmp_path / "list.json").write_text(f"[{', '.join(records)}]")

    def create_combined_poll_df(extra_record: str):
        return create_df(
            spark,
            [make_poll_row(1, make_status_body(", ".join([*records, extra_record])))],
            STATUS.poll_schema,
        )

    single_record_polls_df = create_df(
        spark,
        [
            make_poll_row(n, make_status_body(record))
            for n, record in enumerate(records)
        ],
        STATUS.poll_schema,
    )
    evolved_feed = replace(
        STATUS, added=(Field("added", StringType(), ("station_id",)),)
    )
    for decoded_df in (
        decode_to_rows(single_record_polls_df, STATUS),
        decode_to_rows(single_record_polls_df, evolved_feed).selectExpr(
            "added AS station_id"
        ),
        decode_to_rows(create_combined_poll_df('{"station_id": "other"}'), STATUS),
        decode_to_rows(
            create_combined_poll_df(
                '{"station_id": "other", "is_renting": "misfit", "is_renting": 1}'
            ),
            STATUS,
        ),
        recover_valid_rows(
            create_combined_poll_df('{"station_id": "other", "is_renting": "misfit"}'),
            STATUS,
        ),
        read_files(spark, f"{tmp_path}/*.json", {"station_id": StringType()}).rows.drop(
            FILE
        ),
    ):
        assert_same_rows(
            decoded_df.select("station_id").filter("station_id != 'other'"),
            zip(STRING_COERCION_CASES.values()),
        )


def test_preserves_numeric_literals_in_collections_under_escaped_keys_and_in_large_bodies(
    spark,
):
    json_fields = [
        '"rental_methods": ["KEY", "]", 1.50]',
        '"rental_uris": {"ios": "x", "ios": 1.50}',
        r'"short_n\u0061me": 1.50',
        f'"unknown": {json.dumps(["a quote: " + chr(34), 7] * 50_000)}, "short_name"\n:\n1.50',
    ]
    bodies = [
        make_status_body(
            f'{{"station_id": "a", "lat": 40.50, "capacity": 3, {json_field}}}'
        )
        for json_field in json_fields
    ]
    decoded_df = decode_to_rows(
        create_df(
            spark,
            [make_poll_row(n, body) for n, body in enumerate(bodies)],
            STATIONS.poll_schema,
        ),
        STATIONS,
    )
    actual_df = decoded_df.selectExpr(
        "lat", "capacity", "coalesce(rental_methods[2], rental_uris.ios, short_name)"
    )
    assert_same_rows(actual_df, [(40.5, 3, "1.50")] * len(json_fields))
