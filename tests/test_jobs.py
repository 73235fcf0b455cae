"""Tests for batch job output, idempotency and crash recovery."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, unix_seconds

from docklake.feeds import (
    ALL_FEEDS,
    REGIONS,
    EXTRACTED_AT_COL,
    STATIONS,
    STATUS,
    WEATHER,
)
from docklake.functions.clock import utc_date
from docklake.jobs import (
    archive,
    board,
    hourly,
    load,
    maintenance,
    migration,
    silver,
    station_tables,
)
from docklake.jobs.history import compact
from docklake.jobs.load import LoadReport
from docklake.plans import sql
from docklake.sinks import AppendTable, ReplaceTable, SchemaMismatch
from docklake.sources.dataset import Dataset
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    minutes_after_noon,
    make_feed_body,
    create_df,
    make_poll_row,
    collect_sorted_rows,
    create_status_df,
    make_status_row,
    inject_crash_once,
)

VALID_BODY = make_feed_body(
    STATUS, [{"station_id": "a", "num_bikes_available": 1}, {"station_id": "b"}]
)
PARTIALLY_VALID_BODY = make_feed_body(
    STATUS, [{"station_id": "c"}, {"station_id": None}]
)


@pytest.fixture
def data(spark, awkward) -> Dataset:
    return Dataset(spark, awkward)


@pytest.fixture
def mixed_polls(spark):
    return create_df(
        spark,
        [
            make_poll_row(1, VALID_BODY),
            make_poll_row(1, VALID_BODY),
            make_poll_row(2, PARTIALLY_VALID_BODY, 10),
        ],
        STATUS.poll_schema,
    )


def split_by_poll_id_parity(polls_df) -> list:
    return [polls_df.filter(col("poll_id") % 2 == parity) for parity in (1, 0)]


def test_load_quarantines_entire_invalid_poll_and_appends_valid_polls(
    mixed_polls, schema, namespace
):
    for _ in range(2):
        assert load.load_feed(mixed_polls, STATUS, schema=schema) == LoadReport(
            "status", 4, 1
        )
    stored_df = namespace.read(STATUS.table)
    assert stored_df.schema == STATUS.table_schema
    assert_same_rows(stored_df.select("station_id"), [("a",), ("b",)] * 4)
    rejected_df = namespace.read(load.quarantine_table_name(STATUS))
    assert_same_rows(
        rejected_df.select("poll_id", "body", "reason"),
        [(2, PARTIALLY_VALID_BODY, "null_key")] * 2,
    )


def test_strict_load_writes_nothing_if_any_poll_is_invalid(spark, mixed_polls, schema):
    with pytest.raises(load.RejectedPollError, match="Poll 2 .* null_key"):
        load.load_feed(mixed_polls, STATUS, schema=schema, strict=True)
    assert not spark.catalog.listTables(schema)
    assert (
        load.load_feed(
            mixed_polls.filter("poll_id = 1"), STATUS, schema=schema, strict=True
        ).rows_appended
        == 4
    )


def test_load_creates_default_dev_schema(spark, mixed_polls):
    assert not spark.catalog.databaseExists("dev")
    load.load_feed(mixed_polls, STATUS)
    assert spark.table("dev.station_status").count() == 4


def test_failing_feed_does_not_block_other_feeds(data, mixed_polls, schema, namespace):
    AppendTable(namespace, REGIONS.table, WEATHER.table_schema)
    with pytest.raises(SchemaMismatch):
        load.load_feeds(
            {REGIONS: data.polls(REGIONS), STATUS: mixed_polls}, schema=schema
        )
    assert namespace.read(STATUS.table).count() == 4


def test_archive_deduplicates_and_round_trips_polls(data, schema, namespace):
    polls_by_feed = data.polls_by_feed(ALL_FEEDS)
    assert (
        archive.archive_polls(
            {STATUS: split_by_poll_id_parity(polls_by_feed[STATUS])[0]}, schema=schema
        )
        == 80
    )
    assert archive.archive_polls(polls_by_feed, schema=schema) == 4 * 160 - 80
    assert archive.archive_polls(polls_by_feed, schema=schema) == 0
    archive_df = namespace.read(archive.ARCHIVE_TABLE)
    fetch_date = date(2025, 11, 3)
    assert_same_rows(
        archive.read_archived_polls(archive_df, STATUS),
        polls_by_feed[STATUS].distinct(),
    )
    expected_df = (
        polls_by_feed[WEATHER].filter(utc_date("fetched_at") == fetch_date).distinct()
    )
    assert_same_rows(
        archive.read_archived_polls(archive_df, WEATHER, [fetch_date]), expected_df
    )


def test_backfill_inserts_only_missing_id_timestamp_pairs(spark, schema, namespace):
    migration.import_history(
        create_status_df(spark, [make_status_row("a", 0, 9)] * 2), STATUS, schema=schema
    )
    body = make_feed_body(
        STATUS,
        [
            {"station_id": station_id, "num_bikes_available": bikes}
            for bikes, station_id in enumerate("abb")
        ],
    )
    polls_df = create_df(
        spark,
        [
            make_poll_row(1, body),
            make_poll_row(1, body),
            make_poll_row(2, PARTIALLY_VALID_BODY),
        ],
        STATUS.poll_schema,
    )
    for added, skipped in ((2, 1), (0, 3)):
        assert_same_rows(
            maintenance.backfill(polls_df, STATUS, schema=schema),
            [(minutes_after_noon(0).date(), added, skipped)],
        )
    stored_df = namespace.read(STATUS.table).select("station_id", "num_bikes_available")
    assert_same_rows(stored_df, [("a", 9), ("a", 9), ("b", 1), ("b", 2)])
    assert namespace.read(load.quarantine_table_name(STATUS)).count() == 1


def test_compaction_preserves_rows_in_one_file_per_day_and_is_idempotent(data, schema):
    compacted_df = compact(data.status.repartition(20), STATUS, schema=schema)
    compacted_df = compact(
        compacted_df, STATUS, schema=schema, dates=[date(2025, 11, 2)]
    )
    assert (
        len(compacted_df.inputFiles())
        == compacted_df.select("snapshot_date").distinct().count()
    )
    assert_same_rows(compacted_df.drop("snapshot_date"), data.status)


@pytest.mark.parametrize(
    ("build", "feed", "table"),
    [
        (silver.build_status, STATUS, silver.STATUS_TABLE),
        (silver.build_weather, WEATHER, silver.WEATHER_TABLE),
    ],
)
def test_incremental_silver_rebuild_matches_full_build(
    data, schema, build, feed, table
):
    history_df = data.history(feed)
    cutoff = minutes_after_noon(48 * 60)
    # Rows polled after the first build may have event times up to a day old, and a few arrive thirty days late.
    is_very_late = (
        col("last_reported" if feed == STATUS else "dt")
        < unix_seconds(EXTRACTED_AT_COL) - 2 * 86400
    )
    build(
        history_df.filter((col(EXTRACTED_AT_COL) < cutoff) | is_very_late),
        schema=schema,
    )
    silver_df = build(
        history_df, schema=schema, since=cutoff.date() - timedelta(days=1)
    )
    assert_matches_sql(silver_df, sql.get_query_sql(table), data.folder)


def test_invalid_status_rows_are_quarantined_with_a_reason(spark, schema, namespace):
    now = int(minutes_after_noon(0).timestamp())
    cases = {
        "valid": (1, now + 600),
        "missing_count": (None, now),
        "negative_count": (-1, now),
        "missing_report_time": (1, None),
        "implausible_report_time": (1, now * 1000),
    }
    rows = [
        make_status_row(
            name, 0, bikes, num_docks_available=0, last_reported=reported_at
        )
        for name, (bikes, reported_at) in cases.items()
    ]
    assert_same_rows(
        silver.build_status(create_status_df(spark, rows), schema=schema).select(
            "station_id"
        ),
        [("valid",)],
    )
    rejected_df = namespace.read(f"{silver.STATUS_TABLE}_quarantine").select(
        "station_id", "reason"
    )
    assert_same_rows(rejected_df, [(name, name) for name in cases if name != "valid"])


def test_current_stations_upsert_is_idempotent(data, schema):
    station_tables.build_current(data.stations, schema=schema)
    first_upsert_rows = collect_sorted_rows(
        station_tables.upsert_current(data.polls(STATIONS), schema=schema)
    )
    assert_same_rows(
        station_tables.upsert_current(data.polls(STATIONS), schema=schema),
        first_upsert_rows,
    )


@pytest.mark.parametrize(
    ("build", "merge", "feed", "query"),
    [
        (
            station_tables.build_periods,
            station_tables.merge_periods,
            STATIONS,
            "station_history_merge",
        ),
        (hourly.build_hourly, hourly.refresh_hourly, STATUS, "station_hourly_refresh"),
    ],
)
def test_incremental_merge_after_crash_matches_full_rebuild(
    data, schema, monkeypatch, build, merge, feed, query
):
    history_df, (first_batch_df, second_batch_df) = data.history(
        feed
    ), split_by_poll_id_parity(data.polls(feed))
    build(history_df, schema=schema)
    inject_crash_once(monkeypatch, ReplaceTable, "replace")
    with pytest.raises(SimulatedCrash):
        merge(first_batch_df, history_df, schema=schema)
    for batch_df in (first_batch_df, second_batch_df, first_batch_df):
        merged_df = merge(batch_df, history_df, schema=schema)
    assert_matches_sql(merged_df, sql.get_query_sql(query), data.folder)


def test_board_refresh_overwrites_existing_rows(data, schema):
    board.refresh_board(data.polls_by_feed([STATUS, REGIONS]), schema=schema)
    refreshed_df = board.refresh_board(
        data.polls_by_feed([STATIONS, REGIONS, WEATHER]), schema=schema
    )
    assert_matches_sql(
        refreshed_df, sql.get_query_sql("region_board_refresh"), data.folder
    )
