"""Availability and bike movement per station."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docklake.analytics import availability, enrichment, movement
from docklake.concurrency import run_concurrently
from docklake.feeds import STATIONS, STATUS, WEATHER
from docklake.jobs import hourly, mart, migration
from docklake.sinks import scratch_schema
from docklake.sources.dataset import Dataset


def status_station_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each status row with station and region details as of its poll time."""
    dataset = Dataset(spark, folder)
    return enrichment.with_station_details(
        dataset.status, dataset.stations, dataset.regions
    )


def status_ten_minute_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each station's availability to ten-minute intervals, filling short gaps."""
    return availability.resample_to_ten_minutes(Dataset(spark, folder).status)


def station_hourly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly availability table from the history, then refresh it with the pending responses."""
    dataset = Dataset(spark, folder)
    schema = scratch_schema(spark)
    hourly.build_hourly(dataset.status, schema=schema)
    return hourly.refresh_hourly(dataset.polls(STATUS), dataset.status, schema=schema)


def station_weekly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's typical availability by weekday and local hour."""
    return availability.compute_weekly_profile(Dataset(spark, folder).status)


def station_outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods in which a station had no bikes or no free docks."""
    return availability.find_outage_episodes(Dataset(spark, folder).status)


def station_service_level(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each day that a station had bikes, time-weighted to account for irregular polling."""
    return availability.compute_service_level(Dataset(spark, folder).status)


def availability_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bike counts that are outliers for the station and time of day."""
    return availability.detect_anomalies(Dataset(spark, folder).status)


def disabled_bike_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's share of disabled bikes by day, over the trailing week, and one week earlier."""
    return availability.compute_disabled_bike_trend(Dataset(spark, folder).status)


def station_daily_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate departures and arrivals per station and day from changes in bike counts."""
    return movement.compute_daily_flows(Dataset(spark, folder).status)


def rebalancing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Detect likely truck drop-offs and pick-ups, with the time of the station's next stockout."""
    return movement.rebalancing_events(Dataset(spark, folder).status)


def busiest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three stations by bike movement for each region and day."""
    dataset = Dataset(spark, folder)
    return movement.busiest_stations(dataset.status, dataset.stations)


def unmet_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the departures that each station lost to stockouts."""
    return movement.estimate_unmet_demand(Dataset(spark, folder).status)


def station_dock_needs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the docks and midnight bike inventory each station needs to avoid rebalancing on 90% of days."""
    dataset = Dataset(spark, folder)
    return movement.estimate_dock_requirements(dataset.status, dataset.stations)


def availability_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run all pipeline layers to build hourly station facts with point-in-time station versions and weather."""
    dataset = Dataset(spark, folder)
    schema = scratch_schema(spark)
    feeds = (STATUS, STATIONS, WEATHER)
    import_jobs = {
        feed.name: partial(
            migration.import_history, dataset.history(feed), feed, schema=schema
        )
        for feed in feeds
    }
    run_concurrently(spark, import_jobs)
    return mart.refresh_mart(dataset.polls_by_feed(feeds), schema=schema)
