"""Queries that inspect pending responses without loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docklake.analytics import diagnostics, feed_health
from docklake.feeds import (
    ALL_FEEDS,
    BIKE_FEEDS,
    REGIONS,
    EXTRACTED_AT_COL,
    STATIONS,
    STATUS,
    TEN_MINUTE_FEEDS,
    WEATHER,
    Feed,
)
from docklake.operators.decode import filter_accepted, decode_to_rows
from docklake.operators.rows import with_maps_as_entries
from docklake.sources.dataset import Dataset


def _rows_with_poll_id(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return with_maps_as_entries(
        decode_to_rows(Dataset(spark, folder).polls(feed), feed, keep=["poll_id"])
    )


def status_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status rows a load would append, with their source poll IDs."""
    return _rows_with_poll_id(spark, folder, STATUS)


def station_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the station rows a load would append, with their source poll IDs."""
    return _rows_with_poll_id(spark, folder, STATIONS)


def region_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the region rows a load would append, with their source poll IDs."""
    return _rows_with_poll_id(spark, folder, REGIONS)


def weather_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flattened weather rows a load would append, with their source poll IDs."""
    return _rows_with_poll_id(spark, folder, WEATHER)


def station_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station record's payment methods, app links and services as typed collections."""
    collection_cols = ("rental_methods", "rental_uris", "eightd_station_services")
    return station_rows(spark, folder).select("poll_id", "station_id", *collection_cols)


def weather_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each weather response's required measurements as flattened columns."""
    measurement_cols = (
        "temp",
        "feels_like",
        "humidity",
        "pressure",
        "wind_speed",
        "clouds_pct",
    )
    return weather_rows(spark, folder).select("poll_id", "region_id", *measurement_cols)


def optional_weather_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each weather response's wind direction, rain and visibility. Missing values are null, never 0."""
    return weather_rows(spark, folder).select(
        "poll_id", "region_id", "wind_deg", "rain_1h", "visibility"
    )


def primary_weather_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each weather response's first condition, which is the one stored in the table."""
    return weather_rows(spark, folder).select(
        "poll_id", "region_id", "weather_main", "weather_description"
    )


def weather_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid weather responses as typed, nested records with their extraction timestamps."""
    accepted_df = filter_accepted(Dataset(spark, folder).polls(WEATHER), WEATHER)
    return accepted_df.select(
        "poll_id", "region_id", "document.*", col("fetched_at").alias(EXTRACTED_AT_COL)
    )


def weather_conditions_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """Explode all reported weather conditions, including those dropped from the flattened table."""
    return diagnostics.explode_weather_conditions(Dataset(spark, folder).polls(WEATHER))


def record_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source response and position of each loadable bike-feed record."""
    return diagnostics.get_record_positions(
        Dataset(spark, folder).polls_by_feed(BIKE_FEEDS)
    )


def snapshot_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extraction timestamp and row count of each valid poll."""
    return diagnostics.get_poll_snapshots(
        Dataset(spark, folder).polls_by_feed(ALL_FEEDS)
    )


def column_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Count the loadable records that populate each column of the fixed schemas."""
    return diagnostics.compute_column_completeness(
        Dataset(spark, folder).polls_by_feed(ALL_FEEDS)
    )


def failed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find polls across all feeds that received no response or an error status."""
    return diagnostics.failed_deliveries(
        Dataset(spark, folder).polls_by_feed(ALL_FEEDS)
    )


def body_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return each response body's size and JSON type. The type is null if the body is not strict JSON."""
    return diagnostics.get_body_types(Dataset(spark, folder).polls_by_feed(ALL_FEEDS))


def absent_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find required JSON paths missing from well-formed responses across all feeds."""
    return diagnostics.find_missing_paths(
        Dataset(spark, folder).polls_by_feed(ALL_FEEDS)
    )


def misfit_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find type mismatches that cause a poll to be rejected."""
    return diagnostics.find_type_mismatches(
        Dataset(spark, folder).polls_by_feed(ALL_FEEDS)
    )


def keyless_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find records whose missing ID causes a poll to be rejected."""
    return diagnostics.find_records_missing_keys(
        Dataset(spark, folder).polls_by_feed(BIKE_FEEDS)
    )


def salvaged_status_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Recover valid status records from polls rejected because another record was invalid."""
    return diagnostics.recover_valid_rows(Dataset(spark, folder).polls(STATUS), STATUS)


def records_per_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Compare record counts between consecutive accepted responses to detect empty or shrinking snapshots."""
    return feed_health.count_records_per_poll(
        Dataset(spark, folder).polls_by_feed(BIKE_FEEDS)
    )


def feed_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily polling success and the longest gap in usable data, per system and feed."""
    return feed_health.compute_daily_health(
        Dataset(spark, folder).polls_by_feed(BIKE_FEEDS)
    )


def weather_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily polling success and the longest gap in usable readings, per weather site."""
    return feed_health.compute_daily_health(
        Dataset(spark, folder).polls_by_feed([WEATHER])
    ).drop("feed")


def poll_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Report missed, duplicate and late runs of the ten-minute schedule, per system or site and day."""
    return feed_health.compute_schedule_adherence(
        Dataset(spark, folder).polls_by_feed(TEN_MINUTE_FEEDS)
    )


def frozen_feed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale status feeds that keep responding successfully with an identical document."""
    return feed_health.find_stale_feed_runs(Dataset(spark, folder).polls(STATUS))


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and JSON types observed in the feeds, including those the fixed schemas drop."""
    return feed_health.detect_schema_drift(
        Dataset(spark, folder).polls_by_feed(BIKE_FEEDS)
    )


def station_roster_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff full station snapshots to produce added and removed events per system."""
    return feed_health.diff_station_snapshots(Dataset(spark, folder).polls(STATIONS))
