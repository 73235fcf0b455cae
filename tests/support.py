"""Test helpers for building small tables and comparing results."""

import io
import itertools
import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path
from threading import Lock
from urllib.parse import unquote, urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from docklake.feeds import ALL_FEEDS, EXTRACTED_AT_COL, STATUS, Feed
from docklake.session import apply_defaults

TABLES = (
    "bike_systems",
    "weather_sites",
    *(name for feed in ALL_FEEDS for name in (feed.table, feed.polls_table)),
)

NOON = datetime(2025, 11, 1, 12, tzinfo=timezone.utc)

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
"""Disable automatic broadcast joins and partition coalescing so small tables get the same plans as large ones."""

_capture_lock = Lock()
"""Threads share stdout, so only one may capture it at a time."""


def create_local_session(warehouse_dir: Path) -> SparkSession:
    """Create a local SparkSession. The time zone is deliberately unusual, since no result should depend on it."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(warehouse_dir))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    apply_defaults(spark)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash_once(
    monkeypatch, target_class: type, method_name: str, after_calls: int = 0
) -> None:
    """Patch a method so that one call, after `after_calls` calls, raises `SimulatedCrash` instead of running."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count()

    def crash_once(*args, **kwargs):
        if next(call_counter) == after_calls:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target_class, method_name, crash_once)


def local_path(uri: str) -> Path:
    return Path(unquote(urlsplit(uri).path))


@contextmanager
def unreadable(files: Iterable[str | Path]) -> Iterator[None]:
    """Temporarily corrupt files owned by the test to verify that nothing reads them."""
    contents = {
        path: path.read_bytes() for path in (local_path(str(file)) for file in files)
    }
    assert contents
    try:
        for path, content in contents.items():
            path.write_bytes(bytes(len(content)))
        yield
    finally:
        for path, content in contents.items():
            path.write_bytes(content)


def get_query_plan(df: DataFrame) -> str:
    with _capture_lock, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    partition_sizes = Counter(collect_sorted_rows(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def minutes_after_noon(minutes: float) -> datetime:
    """Return `NOON` plus the given number of minutes."""
    return NOON + timedelta(minutes=minutes)


def create_arrow_table(rows: Iterable, schema: str | StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable, schema: str | StructType
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def make_status_row(
    station_id: str, minutes: float, bikes: int | None = None, **overrides
) -> dict:
    return {
        "station_id": station_id,
        EXTRACTED_AT_COL: minutes_after_noon(minutes),
        "num_bikes_available": bikes,
        **overrides,
    }


def create_status_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, STATUS.table_schema)


def make_feed_body(feed: Feed, records: list) -> str:
    return json.dumps({"ttl": 60, "data": {feed.records_at[-1]: records}})


def make_weather_body(**overrides) -> str:
    """Build a valid synthetic weather response body, optionally adding or replacing top-level keys."""
    payload = {
        "weather": [
            {"main": "Mist", "description": "thin mist"},
            {"main": "Clouds", "description": "low clouds"},
        ],
        "main": {"temp": 11.5, "feels_like": 9.25, "pressure": 1004, "humidity": 71},
        "wind": {"speed": 6.0, "deg": 250},
        "clouds": {"all": 40},
        "visibility": 8000,
        "dt": 1761998280,
    }
    return json.dumps({**payload, **overrides})


def make_poll_row(
    poll_id: int, body: str | None, minutes: float = 0, **overrides
) -> dict:
    """Build a poll response row compatible with any feed."""
    source_ids = {"system_id": 1, "region_id": "r"}
    return {
        "poll_id": poll_id,
        **source_ids,
        "http_status": 200,
        "body": body,
        "fetched_at": minutes_after_noon(minutes),
        **overrides,
    }


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (
            (0, 0)
            if value is None
            else (1, repr(value) if isinstance(value, list | dict) else value)
        )

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring row order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sort_rows(expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"
        assert len(row) == len(expected_row)
    assert len(actual_rows) == len(expected_rows)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if table in sql:
                # If it read the files directly, DuckDB would skip range checks based on Parquet statistics that omit NaN.
                connection.register(table, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    actual = df.toArrow()
    if not _tables_equal(actual, expected):
        assert_same_rows(actual, expected)


def _tables_equal(one: pa.Table, other: pa.Table) -> bool:
    """Check exact equality as a fast path for large tables without nested columns. False is inconclusive."""
    if one.schema.types != other.schema.types or any(
        map(pa.types.is_nested, one.schema.types)
    ):
        return False
    sort_keys = [(name, "ascending") for name in one.column_names]
    return one.sort_by(sort_keys).columns == other.sort_by(sort_keys).columns
