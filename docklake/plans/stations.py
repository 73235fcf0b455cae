"""Station history, identity resolution and geospatial queries."""

from pyspark.sql import DataFrame, SparkSession

from docklake.analytics import geography, stations
from docklake.feeds import STATIONS
from docklake.jobs import station_tables
from docklake.sinks import scratch_schema
from docklake.sources.dataset import Dataset


def station_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the one-row-per-station table from history, then upsert the pending responses."""
    dataset = Dataset(spark, folder)
    schema = scratch_schema(spark)
    station_tables.build_current(dataset.stations, schema=schema)
    return station_tables.upsert_current(dataset.polls(STATIONS), schema=schema)


def station_history(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse daily snapshots into numbered versions with validity periods (SCD Type 2)."""
    return station_tables.build_versions(
        Dataset(spark, folder).stations, schema=scratch_schema(spark)
    )


def station_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the validity period table, then merge in pending snapshots that may split or extend its periods."""
    dataset = Dataset(spark, folder)
    schema = scratch_schema(spark)
    station_tables.build_periods(dataset.stations, schema=schema)
    return station_tables.merge_periods(
        dataset.polls(STATIONS), dataset.stations, schema=schema
    )


def station_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List every change to a station's descriptive fields, with the old and new values."""
    return stations.build_change_log(Dataset(spark, folder).stations)


def station_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Detect station moves of 25 metres or more, after which historical demand may no longer apply."""
    return stations.detect_relocations(Dataset(spark, folder).stations)


def station_rental_options(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stations offering each payment method, app platform and service, per region."""
    return stations.count_rental_options(Dataset(spark, folder).stations)


def station_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve physical stations across ID changes to link each station's full history."""
    dataset = Dataset(spark, folder)
    return stations.resolve_station_identities(dataset.stations, dataset.status)


def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find each station's five nearest neighbours."""
    return geography.nearest_stations(Dataset(spark, folder).stations)


def nearest_weather_site(spark: SparkSession, folder: str) -> DataFrame:
    """Find each station's nearest weather site, even if its own region has none."""
    dataset = Dataset(spark, folder)
    return geography.find_nearest_weather_site(dataset.stations, dataset.sites)


def station_walk_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stations connected by short walks to identify service areas and isolated stations."""
    return geography.find_walkable_clusters(Dataset(spark, folder).stations)


def empty_station_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest station with bikes within walking distance each time a station was empty."""
    dataset = Dataset(spark, folder)
    return geography.empty_station_fallback(dataset.status, dataset.stations)


def availability_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate bike supply and shortage by map grid cell and hour of day."""
    dataset = Dataset(spark, folder)
    return geography.build_availability_heatmap(dataset.status, dataset.stations)


def neighbour_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate availability at nearby stations to show whether they fill and empty together or inversely."""
    dataset = Dataset(spark, folder)
    return geography.compute_neighbour_correlation(dataset.status, dataset.stations)
