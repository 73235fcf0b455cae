"""Queries that run a streaming job on a folder's tables until it catches up, then return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docklake.feeds import STATUS, WEATHER
from docklake.sinks import Namespace, scratch_schema
from docklake.sources.dataset import Dataset
from docklake.streaming import alerts, liveness, status_tables


def _run_stream_and_read(
    start: Callable[..., StreamingQuery], table: str, *inputs: DataFrame
) -> DataFrame:
    spark = inputs[0].sparkSession
    schema = scratch_schema(spark)
    start(*inputs, schema=schema, every=None).awaitTermination()
    return Namespace(spark, schema=schema).read(table).drop("utc_date", "last_date")


def stream_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each station's latest status from the stream of raw responses."""
    poll_stream = Dataset(spark, folder).poll_stream(STATUS)
    return _run_stream_and_read(
        status_tables.start_latest_status,
        status_tables.LATEST_STATUS_TABLE,
        poll_stream,
    )


def stream_new_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate station reports, which repeat in every poll until the station reports again."""
    status_stream = Dataset(spark, folder).history_stream(STATUS)
    return _run_stream_and_read(
        status_tables.start_new_reports, status_tables.REPORTS_TABLE, status_stream
    )


def stream_region_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each region's availability over sliding one-hour windows."""
    dataset = Dataset(spark, folder)
    inputs = (dataset.history_stream(STATUS), dataset.stations)
    windows_df = _run_stream_and_read(
        status_tables.start_region_windows, status_tables.REGION_WINDOWS_TABLE, *inputs
    )
    return windows_df.select(
        "region_id",
        "window_start",
        "row_count",
        "mean_bikes",
        "empty_rows",
        "closed_rows",
    )


def stream_status_weather_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join status and weather rows from the same scheduled run, even though their timestamps differ."""
    dataset = Dataset(spark, folder)
    inputs = (
        dataset.history_stream(STATUS),
        dataset.history_stream(WEATHER),
        dataset.stations,
    )
    return _run_stream_and_read(
        status_tables.start_status_weather_pairs,
        status_tables.STATUS_WEATHER_TABLE,
        *inputs
    )


def stream_closure_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each station's out-of-service reports into closure incidents."""
    status_stream = Dataset(spark, folder).history_stream(STATUS)
    return _run_stream_and_read(
        alerts.start_closure_sessions, alerts.CLOSURES_TABLE, status_stream
    )


def stream_empty_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert whenever a station is empty for half an hour, and record when it clears."""
    status_stream = Dataset(spark, folder).history_stream(STATUS)
    return _run_stream_and_read(
        alerts.start_empty_alerts, alerts.EMPTY_ALERTS_TABLE, status_stream
    ).drop("last_at")


def stream_feed_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each hour in which a system's status feed fails repeatedly."""
    poll_stream = Dataset(spark, folder).poll_stream(STATUS)
    return _run_stream_and_read(
        alerts.start_feed_failure_alerts, alerts.FEED_FAILURES_TABLE, poll_stream
    )


def stream_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert whenever a station is missing from the status feed for an hour."""
    status_stream = Dataset(spark, folder).history_stream(STATUS)
    return _run_stream_and_read(
        liveness.start_silence_alerts, liveness.SILENCE_ALERTS_TABLE, status_stream
    )
