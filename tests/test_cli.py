"""End-to-end CLI tests. The URLs are fake and use an unsupported scheme, so no connection is opened."""

import pytest

from docklake.cli import main
from docklake.feeds import STATUS, WEATHER
from docklake.jobs.load import RejectedPollError, quarantine_table_name
from docklake.jobs.polling import land_polls
from docklake.plans import sql
from docklake.sinks import scratch_schema
from docklake.sources.endpoints import WEATHER_KEY_NAME, MissingApiKeyError
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_feed_body,
    create_df,
    make_poll_row,
)

SYSTEM_ARGS = ["--system", "7", "none://bikes.example"]
SITE_ARGS = ["--site", "r", "40.5", "-74.25", "--weather-url", "none://weather.example"]


def test_lists_queries_with_descriptions(capsys):
    main(["queries"])
    assert (
        "station_freshness: Which stations are live, silent or gone"
        in capsys.readouterr().out
    )


def test_query_writes_full_result(spark, awkward, tmp_path):
    main(["query", "station_freshness", awkward, "--output", f"{tmp_path}/out"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"),
        sql.get_query_sql("station_freshness"),
        awkward,
    )


def test_load_and_downstream_jobs(awkward, schema, namespace, capsys):
    for command in (
        ["load", "status", "weather", "--folder", awkward],
        ["clean"],
        ["compact", "status"],
        ["compact", "status", "--dates", "2025-11-03"],
        ["follow", "station_reports", "--once"],
        ["superseded", "station_status_by_day"],
    ):
        main([*command, "--schema", schema])
    compacted_df = namespace.read("station_status_by_day").drop("snapshot_date")
    assert_matches_sql(
        compacted_df, sql.get_query_sql("bronze_station_status"), awkward
    )
    assert not any(
        namespace.read(name).isEmpty() for name in ("silver_weather", "station_reports")
    )
    assert [path.rpartition("/")[2] for path in capsys.readouterr().out.split()] == [
        "snapshot_date=2025-11-03"
    ]


def test_replay_of_archived_responses_is_idempotent(spark, schema, namespace):
    polls = [
        make_poll_row(
            day, make_feed_body(STATUS, [{"station_id": str(day)}]), minutes=1440 * day
        )
        for day in (0, 1, 1, 2)
    ]
    land_polls(create_df(spark, polls, STATUS.poll_schema), STATUS, schema=schema)
    main(
        ["archive", "status", "--schema", schema, "--dates", "2025-11-01", "2025-11-02"]
    )
    main(["replay", "status", "--schema", schema, "--dates", "2025-11-02"])
    main(["replay", "status", "--schema", schema])
    assert_same_rows(
        namespace.read(STATUS.table).select("station_id"), [("0",), ("1",)]
    )


def test_polled_responses_land_and_are_ingested(schema, namespace, monkeypatch):
    monkeypatch.setenv(WEATHER_KEY_NAME, "made-up-key")
    main(
        [
            "poll",
            "status",
            "weather",
            *SYSTEM_ARGS,
            *SITE_ARGS,
            "--once",
            "--schema",
            schema,
        ]
    )
    main(["ingest", "--once", "--schema", schema])
    for feed, source_id in ((STATUS, 7), (WEATHER, "r")):
        rejected_df = namespace.read(quarantine_table_name(feed)).select(
            feed.source.name, "error"
        )
        assert_same_rows(rejected_df, [(source_id, "UnsupportedScheme")])


def test_strict_extract_raises_on_rejected_poll(schema):
    with pytest.raises(RejectedPollError, match="transport"):
        main(["extract", "regions", *SYSTEM_ARGS, "--strict", "--schema", schema])


def test_missing_weather_api_key_fails_before_creating_schema(spark, monkeypatch):
    monkeypatch.delenv(WEATHER_KEY_NAME, raising=False)
    with pytest.raises(MissingApiKeyError):
        main(["extract", "weather", *SITE_ARGS, "--schema", "never_made"])
    assert not spark.catalog.databaseExists("never_made")


def test_history_is_imported_migrated_expired_and_compacted(spark, awkward, schema):
    target_schema = scratch_schema(spark)
    main(["import", "regions", "--folder", awkward, "--schema", schema])
    main(
        [
            "migrate",
            "regions",
            "--source",
            schema,
            "--format",
            "orc",
            "--by-date",
            "--schema",
            target_schema,
        ]
    )
    for command in (
        ["expire", "regions", "--keep", "1"],
        ["compact", "regions"],
        ["compact", "regions"],
    ):
        main([*command, "--schema", target_schema])
    assert (
        spark.table(f"{target_schema}.system_regions")
        .select("snapshot_date")
        .distinct()
        .count()
        == 1
    )
    compacted_df = spark.table(f"{target_schema}.system_regions_by_day").drop(
        "snapshot_date"
    )
    assert_matches_sql(compacted_df, "FROM system_regions", awkward)
