"""Data quality checks on the raw tables, and the cleaned silver tables built from them."""

from pyspark.sql import DataFrame, SparkSession

from docklake.analytics import quality, sketches
from docklake.feeds import STATIONS, STATUS, WEATHER
from docklake.jobs import silver
from docklake.sinks import scratch_schema
from docklake.sources.dataset import Dataset


def status_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the status rows that violate each validation rule, per day."""
    return quality.build_status_quality_report(Dataset(spark, folder).status)


def history_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every numeric column of the status, station and weather tables."""
    dataset = Dataset(spark, folder)
    return quality.profile_numeric_columns(
        {feed.table: dataset.history(feed) for feed in (STATUS, STATIONS, WEATHER)}
    )


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys that never appear in the feed they reference."""
    dataset = Dataset(spark, folder)
    return quality.orphan_keys(
        dataset.status, dataset.stations, dataset.regions, dataset.weather
    )


def station_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Which stations are live, silent or gone from the status feed."""
    return quality.station_freshness(Dataset(spark, folder).status)


def status_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the gaps in each station's ten-minute time series."""
    return quality.find_coverage_gaps(Dataset(spark, folder).status)


def stuck_bike_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect stations whose bike count was unchanged for at least twelve hours, e.g. jammed docks or a frozen counter."""
    return quality.detect_stuck_counts(Dataset(spark, folder).status)


def capacity_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each station's reported bikes and docks with its listed capacity at the time."""
    dataset = Dataset(spark, folder)
    return quality.summarize_capacity_mismatches(dataset.status, dataset.stations)


def approx_report_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily median and tail quantiles of the lag between station report time and poll time."""
    return sketches.estimate_report_lag_quantiles(Dataset(spark, folder).status)


def approx_distinct_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct reports captured per day and trailing week, to evaluate the polling rate."""
    return sketches.estimate_distinct_reports(Dataset(spark, folder).status)


def approx_dominant_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter station ids in the status table, such as placeholders shared by many docks."""
    return sketches.find_heavy_hitter_stations(Dataset(spark, folder).status)


def silver_station_status(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver status table: one typed row per station report, deduplicated across polls."""
    return silver.build_status(
        Dataset(spark, folder).status, schema=scratch_schema(spark)
    )


def silver_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver weather table: the latest revision of each observation, with invalid values set to null."""
    return silver.build_weather(
        Dataset(spark, folder).weather, schema=scratch_schema(spark)
    )
