"""Queries on weather and its effect on bike turnover."""

from pyspark.sql import DataFrame, SparkSession

from docklake.analytics import enrichment, weather
from docklake.sources.dataset import Dataset


def status_weather_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each status row with its region's latest weather using an as-of join."""
    dataset = Dataset(spark, folder)
    return enrichment.with_weather(dataset.status, dataset.stations, dataset.weather)


def weather_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate each site's temperature at exact ten-minute boundaries."""
    return weather.interpolate_temperature(Dataset(spark, folder).weather)


def weather_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each site's weather per local day without double-counting overlapping rain readings."""
    return weather.summarize_daily_weather(Dataset(spark, folder).weather)


def rain_spell_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare bike turnover during each rain spell with the same hours a day earlier."""
    dataset = Dataset(spark, folder)
    return weather.compute_rain_spell_impact(
        dataset.status, dataset.stations, dataset.weather
    )


def turnover_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate bike turnover by temperature band, wet or dry hour, and weekday or weekend."""
    dataset = Dataset(spark, folder)
    return weather.turnover_by_weather(
        dataset.status, dataset.stations, dataset.weather
    )


def weather_turnover_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress bike turnover on temperature and rain per region, controlling for hour of day."""
    dataset = Dataset(spark, folder)
    return weather.fit_turnover_regression(
        dataset.status, dataset.stations, dataset.weather
    )
