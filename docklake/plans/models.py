"""Forecasting, station clustering, trip estimation and rebalancing plans."""

from pyspark.sql import DataFrame, SparkSession

from docklake.models import forecast, rebalancing, stockout, trip_flows, usage_clusters
from docklake.sources.dataset import Dataset


def availability_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each station's bike count three hours ahead, using the last four days as the test period."""
    return forecast.forecast_availability(Dataset(spark, folder).status)


def stockout_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each stocked station's one-hour stockout probability, using the last four days as the test period."""
    return stockout.stockout_risk(Dataset(spark, folder).status)


def station_usage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group stations into four clusters by daily usage pattern."""
    return usage_clusters.usage_clusters(Dataset(spark, folder).status)


def trip_flow_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate trips between the stations of each region from bike count changes alone."""
    dataset = Dataset(spark, folder)
    return trip_flows.trip_flows(dataset.status, dataset.stations)


def rebalancing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan short-distance bike transfers within each region that bring stations towards 50% of capacity."""
    dataset = Dataset(spark, folder)
    return rebalancing.rebalancing_plan(dataset.status, dataset.stations)
