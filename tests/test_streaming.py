"""Each streaming job must match its batch SQL query, regardless of how rows are batched or where the job crashes."""

from collections.abc import Callable, Iterator
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from docklake.feeds import REGIONS, EXTRACTED_AT_COL, STATIONS, STATUS, WEATHER
from docklake.folders import Folder
from docklake.jobs.load import LoadReport, quarantine_table_name
from docklake.jobs.polling import land_polls
from docklake.plans import sql
from docklake.sinks import AppendTable, Namespace, ReplaceTable, scratch_schema
from docklake.sources.dataset import Dataset
from docklake.streaming import alerts, ingest, liveness, status_tables
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    minutes_after_noon,
    make_feed_body,
    create_df,
    local_path,
    make_poll_row,
    run_sql,
    make_status_row,
    inject_crash_once,
    unreadable,
    make_weather_body,
)

# SQL query name -> (start function of the job that must match it, output table, input names).
JOBS = {
    "stream_latest_status": (
        status_tables.start_latest_status,
        status_tables.LATEST_STATUS_TABLE,
        ["polls"],
    ),
    "stream_new_reports": (
        status_tables.start_new_reports,
        status_tables.REPORTS_TABLE,
        ["status"],
    ),
    "stream_region_windows": (
        status_tables.start_region_windows,
        status_tables.REGION_WINDOWS_TABLE,
        ["status", "stations"],
    ),
    "stream_status_weather_join": (
        status_tables.start_status_weather_pairs,
        status_tables.STATUS_WEATHER_TABLE,
        ["status", "weather", "stations"],
    ),
    "stream_closure_sessions": (
        alerts.start_closure_sessions,
        alerts.CLOSURES_TABLE,
        ["status"],
    ),
    "stream_empty_alerts": (
        alerts.start_empty_alerts,
        alerts.EMPTY_ALERTS_TABLE,
        ["status"],
    ),
    "stream_feed_failure_alerts": (
        alerts.start_feed_failure_alerts,
        alerts.FEED_FAILURES_TABLE,
        ["polls"],
    ),
    "stream_silence_alerts": (
        liveness.start_silence_alerts,
        liveness.SILENCE_ALERTS_TABLE,
        ["status"],
    ),
}


@pytest.fixture
def stream_with(spark, tmp_path) -> Callable[[list[dict]], DataFrame]:
    """Provide a function that appends rows to the status source and returns the streaming DataFrame."""
    source_dir = tmp_path / f"{STATUS.table}.parquet"
    source_dir.mkdir()

    def append_rows(rows: list[dict]) -> DataFrame:
        pq.write_table(
            create_arrow_table(rows, STATUS.table_schema), source_dir / "_unfinished"
        )
        (source_dir / "_unfinished").rename(source_dir / f"{uuid4().hex}.parquet")
        return Dataset(spark, str(tmp_path)).history_stream(STATUS)

    return append_rows


def deliver_in_batches(
    source_dir: str, landing_dir: Path, num_batches: int = 3
) -> Iterator[int]:
    """Copy the source rows to the landing directory in batches, yielding each batch index once it is written.

    Most rows arrive in event-time order. About 20% go to a random batch, so they can be days early or late.
    """
    rng, batched_tables = np.random.default_rng(0), {}
    for name, time_col in (
        (STATUS.table, EXTRACTED_AT_COL),
        (WEATHER.table, EXTRACTED_AT_COL),
        (STATUS.polls_table, "fetched_at"),
    ):
        table = pq.read_table(f"{source_dir}/{name}.parquet").sort_by(time_col)
        on_time_batch_ids = np.arange(len(table)) * num_batches // len(table)
        batched_tables[name] = table, np.where(
            rng.random(len(table)) < 0.2,
            rng.integers(num_batches, size=len(table)),
            on_time_batch_ids,
        )
        (landing_dir / f"{name}.parquet").mkdir()
    for batch_id in range(num_batches):
        for name, (table, row_batch_ids) in batched_tables.items():
            pq.write_table(
                table.filter(row_batch_ids == batch_id),
                landing_dir / f"{name}.parquet" / f"{batch_id}.parquet",
            )
        yield batch_id


def crash_after_first_write(monkeypatch, table_name: str) -> None:
    """Crash a job once, after it writes the table but before it commits its checkpoint, so the batch is replayed."""
    crashed = []

    def with_crash(write):
        def write_then_crash(self, *args, **kwargs):
            result = write(self, *args, **kwargs)
            if self.name.endswith(f"`{table_name}`") and not crashed:
                crashed.append(True)
                raise InterruptedError
            return result

        return write_then_crash

    monkeypatch.setattr(AppendTable, "append", with_crash(AppendTable.append))
    monkeypatch.setattr(ReplaceTable, "replace", with_crash(ReplaceTable.replace))


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_sql_despite_late_rows_and_crash(
    spark, awkward, schema, namespace, tmp_path, monkeypatch, name
):
    start_job, table_name, input_names = JOBS[name]
    dataset = Dataset(spark, str(tmp_path))

    def run_job() -> None:
        streams = {
            "polls": dataset.poll_stream(STATUS),
            "status": dataset.history_stream(STATUS),
        }
        inputs = {
            **streams,
            "weather": dataset.history_stream(WEATHER),
            "stations": Dataset(spark, awkward).stations,
        }
        start_job(
            *(inputs[input_name] for input_name in input_names),
            schema=schema,
            every=None,
        ).awaitTermination()

    for batch_id in deliver_in_batches(awkward, tmp_path):
        if batch_id == 1:
            crash_after_first_write(monkeypatch, table_name)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                run_job()
        else:
            run_job()

    expected = run_sql(sql.get_query_sql(name), awkward)
    assert len(expected) > 0
    assert_same_rows(
        namespace.read(table_name).select(*expected.column_names), expected
    )


def test_empty_alert_is_raised_continued_cleared_and_split_by_late_row(
    schema, namespace, stream_with
):
    steps = [
        ({0: 0, 10: 0, 29: 0}, []),
        ({minute: 0 for minute in range(45, 900, 30)}, [(0, 45, None)]),
        ({900: 0, 930: 4}, [(0, 45, 930)]),
        ({20: 2, 885: 1}, [(29, 75, 885)]),
        ({400: 3}, [(29, 75, 400), (405, 435, 885)]),
    ]
    for readings, expected in steps:
        status_stream = stream_with(
            [make_status_row("a", minute, bikes) for minute, bikes in readings.items()]
        )
        alerts.start_empty_alerts(
            status_stream, schema=schema, every=None
        ).awaitTermination()
        alerts_df = namespace.read(alerts.EMPTY_ALERTS_TABLE).select(
            "empty_since", "alert_at", "cleared_at"
        )
        assert_same_rows(
            alerts_df,
            [
                tuple(None if m is None else minutes_after_noon(m) for m in alert)
                for alert in expected
            ],
        )


def test_station_numbers_are_stable_after_new_stations_and_crash(
    schema, namespace, stream_with, monkeypatch
):
    def run_job(rows: list[dict]) -> None:
        alerts.start_empty_alerts(
            stream_with(rows), schema=schema, every=None
        ).awaitTermination()

    table_name = f"{alerts.EMPTY_ALERTS_TABLE}_seen_readings_stations"
    station_ids = [str(i) for i in range(600)]
    run_job(
        [make_status_row(station_id, 0, 0) for station_id in [None, *station_ids[::2]]]
    )
    initial_rows = set(namespace.read(table_name).collect())
    crash_after_first_write(monkeypatch, table_name)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run_job(
            [
                make_status_row(station_id, 30, 0)
                for station_id in [None, *station_ids, *station_ids]
            ]
        )
    run_job([])
    final_rows = namespace.read(table_name).collect()
    assert initial_rows < set(final_rows) and len(final_rows) == len(
        {row.station_number for row in final_rows}
    ) == len(station_ids)
    alerts_df = namespace.read(alerts.EMPTY_ALERTS_TABLE).select(
        "station_id", "empty_since", "alert_at"
    )
    assert_same_rows(
        alerts_df,
        [
            (station_id, minutes_after_noon(0), minutes_after_noon(30))
            for station_id in station_ids[::2]
        ],
    )


def test_legacy_state_keyed_by_station_id_is_still_used(
    spark, schema, namespace, stream_with
):
    legacy_schema = f"station_id string, {EXTRACTED_AT_COL} timestamp, num_bikes_available int, utc_date date"
    legacy_df = create_df(
        spark,
        [
            (station_id, minutes_after_noon(0), 0, minutes_after_noon(0).date())
            for station_id in "ab"
        ],
        legacy_schema,
    )
    AppendTable(
        namespace,
        f"{alerts.EMPTY_ALERTS_TABLE}_seen_readings",
        legacy_df.schema,
        ["utc_date"],
    ).append(legacy_df)
    status_stream = stream_with(
        [make_status_row("a", 30, 0), make_status_row("a", 40, 2)]
    )
    alerts.start_empty_alerts(
        status_stream, schema=schema, every=None
    ).awaitTermination()
    alerts_df = namespace.read(alerts.EMPTY_ALERTS_TABLE).select(
        "station_id", "empty_since", "alert_at", "cleared_at"
    )
    assert_same_rows(
        alerts_df,
        [("a", minutes_after_noon(0), minutes_after_noon(30), minutes_after_noon(40))],
    )


def test_rows_from_other_stations_trigger_silence_alert_despite_crash(
    schema, namespace, stream_with, monkeypatch
):
    def run_job(**minutes_by_station: list[int]) -> DataFrame:
        status_stream = stream_with(
            [
                make_status_row(station_id, minute)
                for station_id in minutes_by_station
                for minute in minutes_by_station[station_id]
            ]
        )
        liveness.start_silence_alerts(
            status_stream, schema=schema, every=None
        ).awaitTermination()
        return namespace.read(liveness.SILENCE_ALERTS_TABLE).drop("last_date")

    assert run_job(gone=[0, 11], slow=[10], steady=[0, 40, 80]).isEmpty()
    crash_after_first_write(monkeypatch, liveness.SILENCE_ALERTS_TABLE)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run_job(slow=[70], steady=[90])
    assert_same_rows(
        run_job(steady=[100]),
        [("gone", minutes_after_noon(11), minutes_after_noon(70))],
    )
    assert_same_rows(
        run_job(gone=[-5000, 65]),
        [("gone", minutes_after_noon(-5000), minutes_after_noon(-4940))],
    )


def test_backlog_silence_alerts_are_independent_of_batch_size(
    spark, stream_with, tmp_path
):
    for station_id, minutes in (
        ("steady", range(120, 300, 10)),
        ("gone", range(0, 60, 10)),
        ("steady", range(0, 120, 10)),
    ):
        stream_with([make_status_row(station_id, minute) for minute in minutes])
    for files_per_batch in (1, 3):
        reader = spark.readStream.schema(STATUS.table_schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        status_stream = reader.parquet(f"{tmp_path}/{STATUS.table}.parquet")
        schema = scratch_schema(spark)
        liveness.start_silence_alerts(
            status_stream, schema=schema, every=None
        ).awaitTermination()
        alerts_df = Namespace(spark, schema=schema).read(liveness.SILENCE_ALERTS_TABLE)
        assert_same_rows(
            alerts_df.drop("last_date"),
            [("gone", minutes_after_noon(50), minutes_after_noon(110))],
        )


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if "status" in job[2]]
)
def test_late_row_does_not_read_or_rewrite_intervening_partitions(
    spark, schema, namespace, stream_with, tmp_path, name
):
    def make_rows(day: int, *minutes: int) -> list[dict]:
        minute_offsets = (1440 * day + minute for minute in minutes)
        closed_fields = {"is_renting": 0, "region_id": "r"}
        return [
            make_status_row(
                "a",
                n,
                0,
                last_reported=int(minutes_after_noon(n).timestamp()),
                **closed_fields,
            )
            for n in minute_offsets
        ]

    def list_intervening_files() -> set[Path]:
        files = local_path(namespace.location).rglob("*_date=*/part-*")
        return {
            file
            for file in files
            if "2025-11-03" <= file.parent.name[-10:] <= "2025-11-13"
        }

    def run_job(status_rows: list[dict]) -> None:
        inputs = {
            "status": stream_with(status_rows),
            "weather": dataset.history_stream(WEATHER),
            "stations": dataset.stations,
        }
        start_job(
            *(inputs[input_name] for input_name in input_names),
            schema=schema,
            every=None,
        ).awaitTermination()

    (start_job, table_name, input_names), dataset = JOBS[name], Dataset(
        spark, str(tmp_path)
    )
    on_time_rows = [
        row for day in (0, 3, 7, 11, 14) for row in make_rows(day, 0, 20, 40)
    ]
    for feed in (WEATHER, STATIONS):
        pq.write_table(
            create_arrow_table(on_time_rows, feed.table_schema),
            tmp_path / f"{feed.table}.parquet",
        )
    run_job(on_time_rows)
    with unreadable(files_before := list_intervening_files()):
        run_job(make_rows(0, 42) + make_rows(14, 42))
    assert list_intervening_files() == files_before
    expected = run_sql(sql.get_query_sql(name), tmp_path)
    assert_same_rows(
        namespace.read(table_name).select(*expected.column_names), expected
    )


def test_running_query_picks_up_new_stations(
    spark, schema, namespace, stream_with, monkeypatch
):
    def load_stations() -> DataFrame:
        return create_df(
            spark,
            [
                make_status_row(station_id, 0, region_id=station_id)
                for station_id in station_ids
            ],
            STATIONS.table_schema,
        )

    station_ids = []
    monkeypatch.setattr(
        status_tables, "time", SimpleNamespace(time=lambda: 3600 * len(station_ids))
    )
    query = status_tables.start_region_windows(
        stream_with([]), load_stations, schema=schema, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        station_ids.append("new")
        for _ in range(2):
            stream_with([make_status_row("new", 0, 1)])
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        namespace.read(status_tables.REGION_WINDOWS_TABLE).select("row_count"),
        [(2,)] * 3,
    )


@pytest.mark.parametrize("finished_moves", [0, 1])
def test_ingest_is_exactly_once_after_crash(
    spark, schema, namespace, monkeypatch, finished_moves
):
    valid_poll = make_poll_row(1, make_feed_body(STATUS, [{"station_id": "a"}]))
    land_polls(
        create_df(
            spark, [valid_poll, valid_poll, make_poll_row(2, "")], STATUS.poll_schema
        ),
        STATUS,
        schema=schema,
    )
    inject_crash_once(monkeypatch, Folder, "move_files", after_calls=finished_moves)
    with pytest.raises(StreamingQueryException):
        ingest.start_ingest(namespace, STATUS, every=None).awaitTermination()

    late_poll = make_poll_row(
        3, make_feed_body(STATUS, [{"station_id": "b"}]), minutes=-50_000
    )
    land_polls(create_df(spark, [late_poll], STATUS.poll_schema), STATUS, schema=schema)
    ingest.start_ingest(namespace, STATUS, every=None).awaitTermination()
    assert_same_rows(
        namespace.read(STATUS.table).select("station_id"), [("a",), ("a",), ("b",)]
    )
    assert_same_rows(
        namespace.read(quarantine_table_name(STATUS)).select("poll_id", "reason"),
        [(2, "malformed_json")],
    )


def test_daily_job_reports_only_new_rows(spark, schema):
    polls_df = create_df(
        spark,
        [
            make_poll_row(1, make_feed_body(REGIONS, [{"region_id": "1"}] * 2)),
            make_poll_row(2, ""),
        ],
        REGIONS.poll_schema,
    )
    land_polls(polls_df, REGIONS, schema=schema)
    empty_report = LoadReport(STATIONS.name, 0, 0)
    assert ingest.daily_job(spark, schema=schema) == [
        empty_report,
        LoadReport(REGIONS.name, 2, 1),
    ]
    assert ingest.daily_job(spark, schema=schema) == [
        empty_report,
        LoadReport(REGIONS.name, 0, 0),
    ]


def test_failing_feed_does_not_block_other_feed(spark, schema, namespace):
    AppendTable(namespace, STATUS.table, REGIONS.table_schema)
    for feed, body in (
        (STATUS, make_feed_body(STATUS, [])),
        (WEATHER, make_weather_body()),
    ):
        land_polls(
            create_df(spark, [make_poll_row(1, body)], feed.poll_schema),
            feed,
            schema=schema,
        )
    with pytest.raises(StreamingQueryException, match="SchemaMismatch"):
        ingest.ten_minute_job(spark, schema=schema, every=None)
    assert namespace.read(WEATHER.table).count() == 1


def test_running_query_ingests_responses_as_they_land(spark, schema, namespace):
    query = ingest.start_ingest(namespace, WEATHER, every="200 milliseconds")
    try:
        for poll_number in (1, 2):
            land_polls(
                create_df(
                    spark,
                    [make_poll_row(poll_number, make_weather_body())],
                    WEATHER.poll_schema,
                ),
                WEATHER,
                schema=schema,
            )
            query.processAllAvailable()
            assert namespace.read(WEATHER.table).count() == poll_number
    finally:
        query.stop()
