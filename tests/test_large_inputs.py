"""Tests for optimizations that limit shuffle, spill and task size at scale, using small tables and lowered thresholds."""

import re
from contextlib import ExitStack

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_distinct, length, sha2

from docklake import plans
from docklake.feeds import STATUS
from docklake.jobs import hourly, migration, silver
from docklake.operators import shuffles, skew
from docklake.operators.rows import rows_differing
from docklake.operators.shuffles import Shuffler
from docklake.plans import sql
from docklake.session import get_parallelism, temporary_default
from docklake.sinks import AppendTable, Layout, Namespace
from docklake.sources.dataset import Dataset
from docklake.streaming import alerts
from tests.awkward_tables import write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    minutes_after_noon,
    make_feed_body,
    create_df,
    local_path,
    get_query_plan,
    make_poll_row,
    create_status_df,
    make_status_row,
)

QUERIES = plans.get_query_registry()
STATIONS, SLOTS, TASKS = 50, 40, 10
ROW_COUNT = STATIONS * SLOTS
MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
CODEC_KEY = "spark.sql.parquet.compression.codec"


def make_station_record(station: int, slot: int) -> dict:
    """Build a synthetic status record. The first five stations are empty for 40 minutes."""
    return {
        "station_id": f"{station:036}",
        "num_bikes_available": 0 if station < 5 and 10 <= slot < 15 else 1 + slot % 3,
        "num_docks_available": 9,
        "last_reported": int(minutes_after_noon(20 * (slot // 2)).timestamp()),
    }


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory) -> str:
    """Return a directory with synthetic status history and a poll that repeats eight of its rows with an extra field."""
    data_dir = tmp_path_factory.mktemp("town")
    rows = [
        make_status_row("", 10 * slot) | make_station_record(station, slot)
        for station in range(STATIONS)
        for slot in range(SLOTS)
    ]
    body = make_feed_body(
        STATUS,
        [
            make_station_record(station, 0) | {"num_cargo_bikes": station}
            for station in range(8)
        ],
    )
    write_tables(data_dir, empty=True)
    polls_df = create_df(spark, [make_poll_row(1, body)], STATUS.poll_schema)
    for table, df in (
        (STATUS.table, create_status_df(spark, rows)),
        (STATUS.polls_table, polls_df),
    ):
        df.coalesce(2).write.parquet(f"{data_dir}/{table}.parquet", mode="overwrite")
    return str(data_dir)


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(shuffles, "MIN_TASKS", 0)
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", ROW_COUNT // TASKS)


@pytest.fixture
def large_awkward(spark, awkward, monkeypatch) -> str:
    """Return the edge-case dataset, with the task size lowered so its status history spans `TASKS` tasks."""
    monkeypatch.setattr(
        shuffles, "ROWS_PER_TASK", Dataset(spark, awkward).status.count() // TASKS + 1
    )
    return awkward


@pytest.fixture
def shuffled_facts(monkeypatch) -> dict[tuple, DataFrame]:
    """Capture the fact rows that each join shuffles, indexed by join keys."""
    facts_by_join_keys = {}
    original_salt = skew.salt_hot_buckets

    def spy_salt(facts, lookup, keys):
        facts_by_join_keys[tuple(keys)] = facts.localCheckpoint()
        return original_salt(facts, lookup, keys)

    monkeypatch.setattr(skew, "salt_hot_buckets", spy_salt)
    return facts_by_join_keys


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame that is written."""
    captured_plans = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        captured_plans.append(get_query_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    return captured_plans


def run_and_verify_query(spark, name: str, data_dir: str) -> DataFrame:
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, sql.get_query_sql(name), data_dir)
    return result_df


def get_compression_codecs(df: DataFrame) -> set[str]:
    return {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in df.inputFiles()
    }


@pytest.mark.parametrize(
    ("how", "words"), [("inner", 1000), ("left", 1000), ("left", 1)]
)
def test_bloom_filter_join_matches_plain_join_even_when_saturated(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr(skew, "MAX_SIEVE_WORDS", words)
    facts_df = create_df(
        spark, [(key,) for key in [None, 7, *range(300)]], "key bigint"
    )
    lookup_df = create_df(
        spark,
        [(key, "found") for key in [None, 7, *range(0, 400, 7)]],
        "key bigint, note string",
    )
    assert_same_rows(
        skew.bloom_filter_join(
            facts_df, skew.materialize_lookup(lookup_df), ["key"], how
        ),
        facts_df.join(lookup_df, "key", how),
    )


def test_schema_upgrade_shuffles_only_backfill_candidates(spark, town, shuffled_facts):
    assert (
        run_and_verify_query(spark, "status_schema_upgrade", town)
        .filter("num_cargo_bikes IS NOT NULL")
        .count()
        == 16
    )
    assert shuffled_facts[("_old",)].count() < ROW_COUNT / 10


def test_surrogate_keys_stay_unique_for_unseen_and_surrogate_like_ids(spark):
    known_ids = ["a" * 36, "A" * 36, "", "1", None]
    df = create_df(
        spark,
        [(key, key) for key in [*known_ids, "0", "=0", "=", "new"]],
        "id string, original string",
    )
    shuffler = Shuffler.fitted(
        create_df(spark, [(key,) for key in known_ids * 2], "id string"), "id"
    )
    encoded_df = shuffler.shorten(df)
    distinct_count, max_length = encoded_df.agg(
        count_distinct("id"), F.max(length("id"))
    ).first()
    assert distinct_count == 8 and max_length <= 8
    assert_same_rows(shuffler.restore(encoded_df), df)


def test_shuffle_preserves_integer_boundary_values(spark):
    values = [None, -(2**31), -1, 0, 128, 254, 255, 256, 2**31 - 1]
    rows = [
        (position, *[7] * position, value, *[None] * (8 - position))
        for position in range(9)
        for value in values
    ]
    df = create_df(
        spark,
        rows,
        "key bigint, " + ", ".join(f"count_{position} int" for position in range(9)),
    )
    assert_same_rows(Shuffler(2).by_range(df, ["key"]), rows)


def test_task_count_respects_max_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(shuffles, "MAX_ROWS_PER_TASK", 100)
    assert [
        Shuffler.fitted(spark.range(row_count)).tasks
        for row_count in (95, 5_000, 50_000)
    ] == [10, 200, 500]


def test_mart_shuffles_station_hours_with_surrogate_keys(
    spark, large_awkward, shuffled_facts
):
    run_and_verify_query(spark, "availability_mart_refresh", large_awkward)
    hourly_df = shuffled_facts["region_id", "hour_start"]
    assert hourly_df.agg(bool_and(col("station_id").rlike("^[0-9A-Z]{1,8}$"))).first()[
        0
    ]


def test_migration_verifies_copy_with_bounded_task_size(
    spark, town, schema, monkeypatch
):
    status_df = Dataset(spark, town).status
    captured_plans = []
    original_first = type(status_df).first
    monkeypatch.setattr(
        type(status_df),
        "first",
        lambda df: captured_plans.append(get_query_plan(df)) or original_first(df),
    )
    assert migration.migrate(
        status_df, STATUS, Layout("orc"), schema=schema
    ) == migration.CopyReport(ROW_COUNT, 0)
    assert re.search(
        rf"rangepartitioning\(_extracted_at.*, {2 * TASKS}\), REPARTITION_BY_NUM",
        "".join(captured_plans),
    )


def test_repartitioned_diff_counts_every_unmatched_row(spark):
    shared_row = make_status_row("a", 0, 1)
    null_key_row = make_status_row(None, 0)
    left_df = create_status_df(
        spark,
        [
            shared_row,
            shared_row,
            null_key_row,
            make_status_row("b", 0, 1),
            make_status_row("c", 0),
        ],
    )
    right_df = create_status_df(
        spark,
        [
            shared_row,
            null_key_row,
            make_status_row("b", 0, num_ebikes_available=1),
            make_status_row("C", 0),
        ],
    )
    assert rows_differing(left_df, right_df, "station_id") == 5


@pytest.mark.parametrize(
    "name",
    [
        "region_bikes_in_use",
        "stuck_bike_counts",
        "turnover_by_weather",
        "station_dock_needs",
        "weather_turnover_regression",
    ],
)
def test_bike_level_reports_scale_partitions_with_row_count(spark, large_awkward, name):
    plan = get_query_plan(run_and_verify_query(spark, name, large_awkward))
    (num_partitions,) = set(
        re.findall(
            r"hashpartitioning\(station_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan
        )
    )
    assert re.search(
        rf"hashpartitioning\(station_id#\d+, stretch#\d+L, {num_partitions}\), REPARTITION_BY_NUM",
        plan,
    )
    levels_df = Dataset(spark, large_awkward).status.filter("num_bikes_available >= 0")
    assert levels_df.count() / int(num_partitions) <= shuffles.ROWS_PER_TASK


@pytest.mark.parametrize("name", ["silver_station_status", "silver_weather"])
def test_silver_table_is_built_and_partitioned_by_date_in_one_shuffle(
    spark, large_awkward, written_plans, name
):
    run_and_verify_query(spark, name, large_awkward)
    (plan,) = (plan for plan in written_plans if "times_seen" in plan)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_silver_status_uses_zstd_and_concurrent_writers_to_avoid_extra_sort(
    spark, town, monkeypatch
):
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        if f"/{silver.STATUS_TABLE}/" in path:
            writer_limits.append(int(spark.conf.get(MAX_WRITERS_KEY)))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    silver_df = run_and_verify_query(spark, "silver_station_status", town)
    assert len(writer_limits) == 1 and writer_limits[0] > 1
    assert get_compression_codecs(silver_df) == {"ZSTD"}
    assert (
        spark.conf.get(MAX_WRITERS_KEY, None) is None
        and spark.conf.get(CODEC_KEY, None) is None
    )


def test_hourly_refresh_shuffles_only_readings_in_affected_hours(
    spark, town, shuffled_facts
):
    run_and_verify_query(spark, "station_hourly_refresh", town)
    assert shuffled_facts["station_id", "hour_start"].count() < ROW_COUNT / 10


def test_hourly_table_is_built_in_one_shuffle(spark, town, schema, written_plans):
    hourly.build_hourly(Dataset(spark, town).status, schema=schema)
    assert len(re.findall(r"^\(\d+\) Exchange", written_plans[-1], re.MULTILINE)) == 1


def test_status_weather_join_uses_surrogate_keys_without_caching(
    spark, large_awkward, written_plans
):
    run_and_verify_query(spark, "stream_status_weather_join", large_awkward)
    (plan,) = (plan for plan in written_plans if "Join" in plan and "Union" in plan)
    assert "_alias" in plan and "InMemory" not in plan.replace("InMemoryFileIndex", "")


def test_temporary_default_spans_overlapping_contexts_and_respects_explicit_config(
    spark,
):
    session = spark.newSession()
    with ExitStack() as stack:
        with temporary_default(session, MAX_WRITERS_KEY, "5"):
            stack.enter_context(temporary_default(session, MAX_WRITERS_KEY, "5"))
        assert session.conf.get(MAX_WRITERS_KEY) == "5"
    assert session.conf.get(MAX_WRITERS_KEY, None) is None
    session.conf.set(MAX_WRITERS_KEY, "0")
    with temporary_default(session, MAX_WRITERS_KEY, "5"):
        assert session.conf.get(MAX_WRITERS_KEY) == "0"
    assert session.conf.get(MAX_WRITERS_KEY, None) == "0"


def test_retention_writes_live_table_partitions_concurrently(spark, town, monkeypatch):
    writer_limits = []
    original_insert_into = DataFrameWriter.insertInto

    def spy_insert_into(writer, table):
        if table.endswith(f"`{STATUS.table}`"):
            writer_limits.append(int(spark.conf.get(MAX_WRITERS_KEY)))
        original_insert_into(writer, table)

    monkeypatch.setattr(DataFrameWriter, "insertInto", spy_insert_into)
    run_and_verify_query(spark, "status_retention", town)
    assert len(writer_limits) == 2 and min(writer_limits) > 7
    assert spark.conf.get(MAX_WRITERS_KEY, None) is None


def test_retention_uses_zstd_compression(spark, town):
    assert get_compression_codecs(
        run_and_verify_query(spark, "status_retention", town)
    ) == {"ZSTD"}
    assert spark.conf.get(CODEC_KEY, None) is None


def test_append_respects_configured_codec(spark, schema):
    session = spark.newSession()
    session.conf.set(CODEC_KEY, "gzip")
    df = create_df(session, [("a", 1)], "id string, part int").coalesce(1)
    table = AppendTable(Namespace(session, schema=schema), "ids", df.schema, ["part"])
    table.append(df)
    assert get_compression_codecs(table.read()) == {"GZIP"}


def test_new_reports_deduplicate_with_surrogate_keys_and_bounded_task_size(
    spark, town, written_plans
):
    run_and_verify_query(spark, "stream_new_reports", town)
    assert "_alias" in written_plans[-1]
    assert re.search(
        rf"hashpartitioning\(_key#\d+, {TASKS}\), REPARTITION_BY_NUM", written_plans[-1]
    )


def test_append_missing_matches_existing_rows_using_later_batch_surrogate_keys(
    spark, namespace
):
    batches = [
        create_df(spark, [(key,) for key in keys], "id string")
        for keys in (["0", "b", None], [None, *"bcc"])
    ]
    table = AppendTable(namespace, "ids", batches[0].schema)
    assert [
        table.append_missing(batch_df, ["id"], shuffler=Shuffler.fitted(batch_df, "id"))
        for batch_df in batches
    ] == [3, 1]
    assert_same_rows(table.read(), [("0",), ("b",), ("c",), (None,)])


@pytest.mark.parametrize("name", ["station_outage_episodes", "stream_empty_alerts"])
def test_only_readings_around_zero_availability_are_shuffled(
    spark, town, shuffled_facts, name
):
    assert run_and_verify_query(spark, name, town).count() == 5
    assert shuffled_facts["station_id", "half_hour"].count() < ROW_COUNT / 10


def test_empty_alerts_state_stores_every_reading_with_zstd(
    spark, town, namespace, schema
):
    alerts.start_empty_alerts(
        Dataset(spark, town).history_stream(STATUS), schema=schema, every=None
    ).awaitTermination()
    seen_df = namespace.read(f"{alerts.EMPTY_ALERTS_TABLE}_seen_readings")
    assert seen_df.count() == ROW_COUNT and get_compression_codecs(seen_df) == {"ZSTD"}


def test_empty_alerts_state_is_smaller_than_raw_station_ids(
    spark, namespace, schema, tmp_path
):
    # Synthetic IDs of 32 random bytes each. No ID repeats, as in the files of a very large feed.
    status_df = create_status_df(
        spark, [make_status_row(str(station), 0, 1) for station in range(ROW_COUNT)]
    )
    status_df.withColumn("station_id", sha2("station_id", 256)).write.parquet(
        f"{tmp_path}/{STATUS.table}.parquet"
    )
    status_stream = Dataset(spark, str(tmp_path)).history_stream(STATUS)
    alerts.start_empty_alerts(
        status_stream, schema=schema, every=None
    ).awaitTermination()
    seen_df = namespace.read(f"{alerts.EMPTY_ALERTS_TABLE}_seen_readings")
    assert seen_df.count() == ROW_COUNT
    assert (
        sum(local_path(file).stat().st_size for file in seen_df.inputFiles())
        < 16 * ROW_COUNT
    )


def test_empty_alerts_repartition_readings_once_by_station_number(
    spark, town, written_plans, monkeypatch
):
    # Lower the task size so the few readings around zero availability span multiple tasks.
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 10)
    run_and_verify_query(spark, "stream_empty_alerts", town)
    (plan,) = (plan for plan in written_plans if "_block" in plan)
    assert (
        len(
            re.findall(
                r"hashpartitioning\(station_number#\d+L, FLOOR.*REPARTITION_BY_NUM",
                plan,
            )
        )
        == 1
    )
    assert not re.search(r"hashpartitioning\(.*_block#", plan)


def test_empty_alerts_coalesce_batch_to_one_partition_per_core_for_aggregation(
    spark, town, written_plans
):
    status_df = (
        Dataset(spark, town)
        .status.repartition(3 * get_parallelism(spark))
        .localCheckpoint()
    )
    assert alerts._changed_time_ranges(status_df).count() == STATIONS
    assert re.search(
        rf"\) Coalesce\n.*\nArguments: {get_parallelism(spark)}\n", written_plans[-1]
    )


def test_outages_restore_original_ids_after_episode_aggregation(spark, town):
    plan = get_query_plan(run_and_verify_query(spark, "station_outage_episodes", town))
    assert plan.index("BroadcastHashJoin") < plan.index("Window")
    assert re.search(
        rf"hashpartitioning\(station_id#\d+, kind#\d+, FLOOR.*, {TASKS}\), REPARTITION_BY_NUM",
        plan,
    )
    assert not re.search(r"hashpartitioning\(.*_block#", plan)
