"""Availability per service region."""

from pyspark.sql import DataFrame, SparkSession

from docklake.analytics import regions
from docklake.feeds import ALL_FEEDS
from docklake.jobs import board
from docklake.sinks import scratch_schema
from docklake.sources.dataset import Dataset


def region_availability_now(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each region's current bike availability relative to its capacity."""
    dataset = Dataset(spark, folder)
    return regions.compute_current_availability(
        dataset.status, dataset.stations, dataset.regions
    )


def region_board_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and return the board of current bikes and weather per region, using responses from all four feeds."""
    return board.refresh_board(
        Dataset(spark, folder).polls_by_feed(ALL_FEEDS), schema=scratch_schema(spark)
    )


def region_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up availability and e-bike share by region and day, with subtotals and a grand total."""
    dataset = Dataset(spark, folder)
    return regions.compute_daily_rollup(dataset.status, dataset.stations)


def region_bikes_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Count each region's docked bikes throughout the day and estimate how many are in use."""
    dataset = Dataset(spark, folder)
    return regions.estimate_bikes_in_use(dataset.status, dataset.stations)


def region_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse daily region snapshots into validity periods for each name."""
    return regions.build_name_history(Dataset(spark, folder).regions)
