"""Test the raw table lifecycle: creation, loading, import, compaction, expiry, migration and schema evolution."""

import inspect
from datetime import date
from uuid import uuid4

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType, IntegerType, StringType

from docklake.feeds import ALL_FEEDS, EXTRACTED_AT_COL, STATIONS, STATUS, Field
from docklake.folders import Folder
from docklake.jobs import board, history, load, migration
from docklake.jobs.polling import land_polls
from docklake.operators.rows import with_maps_as_entries
from docklake.plans import sql
from docklake.sinks import Layout, Namespace, RawTable, SchemaMismatch, raw
from docklake.sources.dataset import Dataset
from docklake.streaming import ingest
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_feed_body,
    create_df,
    local_path,
    make_poll_row,
    collect_sorted_rows,
    run_sql,
    create_status_df,
    make_status_row,
    inject_crash_once,
    unreadable,
)

BY_DATE = Layout(by_date=True)
MINUTES_PER_DAY = 1440
NEW_FIELDS = [
    Field("cargo", IntegerType()),
    Field("charge", DoubleType(), ("battery", "level")),
]


@pytest.fixture
def polls_on(spark):
    """Return a factory that builds one valid poll per given day, with the day as station ID, plus one invalid poll."""

    def create_polls_df(*days: int, **fields):
        polls = [
            make_poll_row(
                day,
                make_feed_body(STATUS, [{"station_id": str(day), **fields}]),
                MINUTES_PER_DAY * day,
            )
            for day in days
        ]
        return create_df(spark, [*polls, make_poll_row(-1, "")], STATUS.poll_schema)

    return create_polls_df


def collect_station_ids(df) -> list[int]:
    return sorted(int(row.station_id) for row in df.collect())


def create_schema_at_same_location(namespace: Namespace) -> str:
    """Create a schema with no registered tables at the namespace's location and return its name."""
    schema = f"again_{uuid4().hex}"
    Namespace(namespace.spark, schema=schema, location=namespace.location)
    return schema


def test_load_creates_managed_table_in_requested_format_without_jvm_access(
    spark, schema, polls_on, monkeypatch
):
    def forbid_jvm_access(session: SparkSession, name: str):
        caller_module = inspect.currentframe().f_back.f_globals["__name__"]
        assert name not in (
            "_jvm",
            "_jsc",
            "sparkContext",
        ) or not caller_module.startswith("docklake")
        return object.__getattribute__(session, name)

    monkeypatch.setattr(SparkSession, "__getattribute__", forbid_jvm_access)
    monkeypatch.setattr(type(polls_on()), "persist", None)
    load.load_feeds({STATUS: polls_on(0)}, schema=schema, layout=Layout("orc"))
    assert load.load_feed(polls_on(1), STATUS, schema=schema) == load.LoadReport(
        "status", 1, 1
    )
    table = RawTable(Namespace(spark, schema=schema), STATUS)
    assert table.storage().is_managed and all(
        file.endswith(".orc") for file in table.read().inputFiles()
    )
    assert collect_station_ids(table.rows()) == [0, 1]


def test_unavailable_format_is_rejected_before_writing(spark, polls_on):
    with pytest.raises(ValueError, match="not available"):
        load.load_feed(
            polls_on(0), STATUS, schema="never_written", layout=Layout("papyrus")
        )
    assert not spark.catalog.databaseExists("never_written")


def test_new_catalog_recovers_date_partitions_from_batch_and_streaming_writes(
    spark, schema, namespace, polls_on
):
    load.load_feed(
        polls_on(0, 1), STATUS, schema=schema, layout=Layout("orc", by_date=True)
    )
    land_polls(polls_on(1, 2), STATUS, schema=schema)
    ingest.start_ingest(namespace, STATUS, every=None).awaitTermination()
    table = RawTable(
        Namespace(spark, schema=create_schema_at_same_location(namespace)), STATUS
    )
    assert collect_station_ids(table.rows()) == [0, 1, 1, 2]
    with unreadable(
        file for file in table.read().inputFiles() if "2025-11-02" not in file
    ):
        assert collect_station_ids(table.rows([date(2025, 11, 2)])) == [1, 1]


def test_appends_reject_rows_with_null_key_or_timestamp(spark, schema, namespace):
    status_df = create_status_df(
        spark,
        [
            *[make_status_row("", 0)] * 2,
            make_status_row(None, 0),
            {},
            {"station_id": "a"},
        ],
    )
    with pytest.raises(migration.RejectedRowsError):
        migration.import_history(status_df, STATUS, schema=schema, strict=True)
    with pytest.raises(SchemaMismatch):
        migration.import_history(
            status_df.withColumn("is_renting", lit(0.5)), STATUS, schema=schema
        )
    assert not spark.catalog.listTables(schema)
    with pytest.raises(SparkRuntimeException, match="no row without station_id"):
        RawTable(namespace, STATUS).append(status_df)

    assert migration.import_history(
        status_df, STATUS, schema=schema
    ) == migration.ImportReport(2, 3)
    assert (
        collect_sorted_rows(namespace.read(STATUS.table).select("station_id"))
        == [("",)] * 2
    )
    rejected_df = namespace.read(migration.rejected_rows_table_name(STATUS)).select(
        "station_id", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [
        (None, "null_key"),
        (None, "null_key"),
        ("a", "null_stamp"),
    ]


def test_jobs_read_compacted_partitions_unless_late_rows_arrived(
    spark, schema, namespace, polls_on
):
    load.load_feed(polls_on(0, 0, 1), STATUS, schema=schema, layout=BY_DATE)
    history.compact_raw_table(spark, STATUS, schema=schema)
    load.load_feed(polls_on(1, 2), STATUS, schema=schema)
    raw_files = namespace.read(STATUS.table).inputFiles()
    with unreadable(file for file in raw_files if "2025-11-01" in file):
        assert collect_station_ids(history.read_history(namespace, STATUS)) == [
            0,
            0,
            1,
            1,
            2,
        ]
        history.compact_raw_table(spark, STATUS, schema=schema)
    with unreadable(raw_files):
        assert collect_station_ids(history.read_history(namespace, STATUS)) == [
            0,
            0,
            1,
            1,
            2,
        ]


def test_expire_recovers_from_crash_without_losing_or_duplicating_rows(
    spark, schema, namespace, polls_on, monkeypatch
):
    load.load_feed(polls_on(0, 1, 2, 4), STATUS, schema=schema, layout=BY_DATE)
    inject_crash_once(monkeypatch, Folder, "move_files", after_calls=1)
    with pytest.raises(SimulatedCrash):
        history.expire(spark, STATUS, 3, schema=schema)
    assert collect_station_ids(history.read_history(namespace, STATUS)) == [0, 1, 2, 4]
    load.load_feed(polls_on(0), STATUS, schema=schema)
    assert history.expire(spark, STATUS, 3, schema=schema) == [
        date(2025, 11, 1),
        date(2025, 11, 2),
    ]
    assert history.expire(spark, STATUS, 3, schema=schema) == []
    assert collect_station_ids(namespace.read(STATUS.table)) == [2, 4]
    assert collect_station_ids(namespace.read(f"{STATUS.table}_archive")) == [0, 0, 1]
    reopened_namespace = Namespace(
        spark, schema=create_schema_at_same_location(namespace)
    )
    assert collect_station_ids(history.read_history(reopened_namespace, STATUS)) == [
        0,
        0,
        1,
        2,
        4,
    ]


def test_second_board_refresh_reads_only_new_rows(
    spark, awkward, schema, namespace, polls_on
):
    RawTable(namespace.with_layout("orc", by_date=True), STATUS)
    initial_rows = collect_sorted_rows(
        board.refresh_board(
            Dataset(spark, awkward).polls_by_feed(ALL_FEEDS), schema=schema
        )
    )
    with unreadable(
        file for feed in ALL_FEEDS for file in namespace.read(feed.table).inputFiles()
    ):
        assert_same_rows(
            board.refresh_board({STATUS: polls_on(999)}, schema=schema), initial_rows
        )
    assert_same_rows(
        run_sql(sql.get_query_sql("region_board_refresh"), awkward), initial_rows
    )


def test_migration_publishes_table_only_after_verifying_copy(
    spark, awkward, schema, namespace, monkeypatch
):
    source_df = Dataset(spark, awkward).stations
    original_append = RawTable.append
    with monkeypatch.context() as lossy_patch, pytest.raises(
        migration.CopyVerificationError
    ):
        lossy_patch.setattr(
            RawTable,
            "append",
            lambda table, rows: original_append(table, rows.fillna(0)),
        )
        migration.migrate(source_df, STATIONS, Layout("orc"), schema=schema)
    assert not namespace.has(STATIONS.table)
    assert (
        migration.migrate(
            source_df, STATIONS, Layout("orc", True), schema=schema
        ).rows_copied
        == source_df.count()
    )
    assert_same_rows(
        *map(with_maps_as_entries, (RawTable(namespace, STATIONS).rows(), source_df))
    )


@pytest.mark.parametrize("layout", [Layout(), BY_DATE], ids=["flat", "by date"])
def test_added_fields_are_backfilled_and_populated_by_later_loads(
    spark, schema, namespace, polls_on, monkeypatch, layout
):
    retained_polls_df = (
        polls_on(0, cargo=2, battery={"level": 1})
        .union(polls_on(0, cargo=3))
        .union(polls_on(1, cargo="7"))
    )
    load.load_feed(
        retained_polls_df.union(polls_on(2, cargo=9)),
        STATUS,
        schema=schema,
        layout=layout,
    )
    inject_crash_once(monkeypatch, raw, "_rename", after_calls=2)
    with pytest.raises(SimulatedCrash):
        migration.add_fields(retained_polls_df, STATUS, NEW_FIELDS, schema=schema)
    load.load_feed(
        polls_on(3, cargo=7.0, battery={"level": 0.5}), STATUS, schema=schema
    )

    upgraded_df = migration.add_fields(
        retained_polls_df, STATUS, NEW_FIELDS, schema=schema
    )
    assert upgraded_df.columns[12:] == [EXTRACTED_AT_COL, "cargo", "charge"]
    expected = [
        *[("0", 3, 1.0)] * 2,
        ("1", None, None),
        ("2", None, None),
        ("3", None, 0.5),
    ]
    assert_same_rows(upgraded_df.select("station_id", "cargo", "charge"), expected)

    reopened_schema = create_schema_at_same_location(namespace)
    load.load_feed(polls_on(4, cargo=1), STATUS, schema=reopened_schema)
    extended_df = migration.add_fields(
        retained_polls_df,
        STATUS,
        [Field("sent", StringType(), ("cargo",))],
        schema=reopened_schema,
    )
    expected = [
        *[("0", 3, "3")] * 2,
        ("1", None, "7"),
        ("2", None, None),
        ("3", None, None),
        ("4", 1, None),
    ]
    assert_same_rows(extended_df.select("station_id", "cargo", "sent"), expected)


def test_running_stream_keeps_only_latest_staging_dir(schema, namespace, polls_on):
    query = ingest.start_ingest(namespace, STATUS, every="100 milliseconds")
    try:
        for day in range(3):
            land_polls(polls_on(day), STATUS, schema=schema)
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        len(
            list((local_path(namespace.location) / "_staging" / STATUS.table).iterdir())
        )
        == 1
    )
