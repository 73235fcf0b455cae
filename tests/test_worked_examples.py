"""Test reports on synthetic rows at their threshold boundaries against hand-computed results."""

import math
from datetime import date

from docklake.analytics import (
    diagnostics,
    feed_health,
    movement,
    quality,
    regions,
    stations,
)
from docklake.feeds import REGIONS, EXTRACTED_AT_COL, STATIONS, STATUS, WEATHER
from docklake.jobs import maintenance, mart
from tests.support import (
    assert_same_rows,
    minutes_after_noon,
    make_feed_body,
    create_df,
    make_poll_row,
    create_status_df,
    make_status_row,
    make_weather_body,
)

SATURDAY, DAY = date(2025, 11, 1), 1440
DEGREES_PER_METRE = 180 / math.pi / 6_371_000


def make_status_series(
    station_id: str, first_minute: int, *bike_counts: int
) -> list[dict]:
    return [
        make_status_row(station_id, first_minute + 10 * slot, bikes)
        for slot, bikes in enumerate(bike_counts)
    ]


def test_audit_classifies_new_stored_and_partly_stored_polls(spark):
    body = make_feed_body(STATUS, [{"station_id": station_id} for station_id in "aab"])
    polls_df = create_df(
        spark,
        [
            make_poll_row(1, body),
            make_poll_row(1, body),
            make_poll_row(2, body, 10),
            make_poll_row(3, body, 20),
        ],
        STATUS.poll_schema,
    )
    stored_df = create_status_df(
        spark,
        [
            *make_status_series("a", 0, 1, 1),
            make_status_row("b", 0),
            make_status_row("c", 20),
            make_status_row("a", 21),
        ],
    )
    expected = [
        (1, minutes_after_noon(0), 2, 2, "stored"),
        (2, minutes_after_noon(10), 2, 1, "partly_stored"),
        (3, minutes_after_noon(20), 2, 0, "new"),
    ]
    assert_same_rows(
        maintenance.audit_polls({STATUS: polls_df}, {STATUS: stored_df}).drop("feed"),
        expected,
    )


def test_recovers_only_valid_rows_from_polls_rejected_for_invalid_records(spark):
    valid_record = {"station_id": "a", "is_renting": 1}
    mistyped_record = {"station_id": "b", "is_renting": 1.0}
    records_per_poll = [
        [mistyped_record, valid_record],
        [valid_record, None, {"is_renting": 0}, 5],
        [valid_record],
    ]
    polls = [
        make_poll_row(poll_id, make_feed_body(STATUS, records))
        for poll_id, records in enumerate(records_per_poll)
    ]
    polls = create_df(
        spark,
        [*polls, polls[0], make_poll_row(9, polls[0]["body"], http_status=500)],
        STATUS.poll_schema,
    )
    recovered_df = diagnostics.recover_valid_rows(polls, STATUS).select(
        "poll_id", "record_index", "station_id", "is_renting"
    )
    assert_same_rows(recovered_df, [(0, 1, "a", 1), (1, 0, "a", 1)])


def test_weather_health_counts_failures_by_type_and_local_date(spark):
    valid_body = make_weather_body()
    local_midnight = 16 * 60
    failed_polls = [
        make_poll_row(2, None, 10, error="Timeout"),
        make_poll_row(3, valid_body, 20, http_status=401),
        make_poll_row(4, "{}", 30),
    ]
    polls = [
        make_poll_row(1, valid_body),
        make_poll_row(1, valid_body),
        *failed_polls,
        make_poll_row(5, valid_body, 40.5),
        make_poll_row(6, valid_body, local_midnight),
    ]
    health_df = feed_health.compute_daily_health(
        {WEATHER: create_df(spark, polls, WEATHER.poll_schema)}
    ).drop("feed", "region_id")
    assert_same_rows(
        health_df,
        [
            (SATURDAY, 5, 1, 1, 1, 2, 0.4, 2430),
            (date(2025, 11, 2), 1, 0, 0, 0, 1, 1.0, None),
        ],
    )


def test_schedule_adherence_flags_delays_over_one_minute_and_deduplicates_polls(spark):
    polls = [
        make_poll_row(1, "", 1),
        make_poll_row(1, "", 1),
        make_poll_row(2, "", 11.5),
        make_poll_row(3, "", 19),
        make_poll_row(4, "", 40),
    ]
    adherence_df = feed_health.compute_schedule_adherence(
        {STATUS: create_df(spark, polls, STATUS.poll_schema)}
    )
    assert_same_rows(adherence_df, [("status", "1", SATURDAY, 3, 2, 1, 1, 50.0, 90.0)])


def test_nonzero_count_is_stuck_after_72_consecutive_slots(spark):
    rows = [
        *make_status_series("stuck", 0, 2, *[3] * 72, 4),
        *make_status_series("nearly", 0, *[3] * 71),
        *make_status_series("empty", 0, *[0] * 80),
    ]
    rows += [
        *make_status_series("gap", 0, *[3] * 40),
        *make_status_series("gap", 410, *[3] * 40),
    ]
    assert_same_rows(
        quality.detect_stuck_counts(create_status_df(spark, rows)),
        [("stuck", minutes_after_noon(10), minutes_after_noon(720), 72, 3)],
    )


def test_unmet_demand_uses_hourly_departure_rate_and_falls_back_to_overall_rate(spark):
    # Hour 1: 4 departures in two stocked intervals, plus two empty intervals. Hour 3: one empty interval.
    # Hour 5: no departures in two stocked intervals.
    rows = [
        *make_status_series("a", 0, 4, 3, 0, 0, 0),
        *make_status_series("a", 120, 0, 1),
        *make_status_series("a", 240, 2, 2, 2),
        *make_status_series("b", 0, 0, 0),
    ]
    assert_same_rows(
        movement.estimate_unmet_demand(create_status_df(spark, rows)),
        [("a", 7, 3, 4, 2 * 2.0 + 1 * 1.0, 5 / 9)],
    )


def test_dock_requirements_use_90th_percentile_and_exclude_rebalancing(spark):
    daily_counts = [(5, 4, 5)] * 8 + [(5, 3, 6, 46, 45), (5, 1, 5, 9)]
    status_df = create_status_df(
        spark,
        [
            row
            for day, counts in enumerate(daily_counts)
            for row in make_status_series("a", DAY * day, *counts)
        ],
    )
    stations_df = create_df(
        spark,
        [{"station_id": "a", "capacity": 20, EXTRACTED_AT_COL: minutes_after_noon(0)}],
        STATIONS.table_schema,
    )
    assert_same_rows(
        movement.estimate_dock_requirements(status_df, stations_df),
        [("a", 10, 3, 2, 20, 17)],
    )


def test_reverted_region_name_starts_new_validity_period(spark):
    names = [
        (0, "Old"),
        (1, "Old"),
        (2, "New"),
        (2, "Mew"),
        (3, None),
        (4, "Old"),
        (4, "Old"),
    ]
    snapshots_df = create_df(
        spark,
        [("r", name, minutes_after_noon(minute)) for minute, name in names],
        REGIONS.table_schema,
    )
    expected = [
        ("Old", minutes_after_noon(0), minutes_after_noon(2), 2),
        ("New", minutes_after_noon(2), minutes_after_noon(3), 1),
        (None, minutes_after_noon(3), minutes_after_noon(4), 1),
        ("Old", minutes_after_noon(4), None, 1),
    ]
    assert_same_rows(
        regions.build_name_history(snapshots_df).drop("region_id"), expected
    )


def test_relocation_requires_25_metres_and_ignores_missing_coordinates(spark):
    lats = [40.0, 40 + 24.9 * DEGREES_PER_METRE, None, 0.0, 40 + 50 * DEGREES_PER_METRE]
    rows = [
        {
            "station_id": "a",
            "lat": lat,
            "lon": 0.0,
            EXTRACTED_AT_COL: minutes_after_noon(minute),
        }
        for minute, lat in enumerate(lats)
    ]
    relocations_df = stations.detect_relocations(
        create_df(spark, rows, STATIONS.table_schema)
    )
    assert_same_rows(
        relocations_df, [("a", minutes_after_noon(4), lats[1], 0.0, lats[4], 0.0, 25.1)]
    )


def test_hourly_facts_are_split_at_station_version_boundary(spark):
    reports = [
        ("a", minutes_after_noon(minute), bikes)
        for minute, bikes in ((29, 9), (30, 0), (59, 5), (60, 4))
    ]
    facts_df = mart.build_hourly_facts(
        create_df(
            spark, reports, "station_id string, reported_at timestamp, bikes int"
        ),
        create_df(
            spark,
            [("a", 1, "r", 10, minutes_after_noon(30))],
            "station_id string, version int, region_id string, capacity int, valid_from timestamp",
        ),
        create_df(
            spark,
            [
                ("r", minutes_after_noon(0), 8.0, 1.0),
                ("r", minutes_after_noon(50), None, 0.0),
            ],
            "region_id string, observed_at timestamp, temp double, rain_mm double",
        ),
    )
    expected = [
        (0, minutes_after_noon(0), None, None, 1, 0, 9.0, None, None, None),
        (1, minutes_after_noon(0), "r", 10, 2, 1, 2.5, 0.25, 8.0, 0.5),
        (1, minutes_after_noon(60), "r", 10, 1, 0, 4.0, 0.4, None, None),
    ]
    assert_same_rows(facts_df.drop("station_id"), expected)
