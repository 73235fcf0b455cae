"""Enrich status rows with the data known at poll time. Feeds never share timestamps, so these are as-of joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docklake.analytics import basis
from docklake.analytics.basis import BIKES_COL
from docklake.feeds import EXTRACTED_AT_COL
from docklake.operators.skew import lookup_join, materialize_lookup
from docklake.operators.temporal import asof_join, count_rows_per_day, snapshot_join


def with_station_details(
    status: DataFrame, stations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Join each status row to its station's name, capacity, region and region name as of the poll time."""
    facts = status.select("station_id", EXTRACTED_AT_COL, BIKES_COL)
    enriched_facts = snapshot_join(
        facts, stations, "station_id", ["capacity", "name", "region_id"]
    )
    enriched_facts = enriched_facts.select(
        *facts.columns, col("name").alias("station_name"), "capacity", "region_id"
    )
    return snapshot_join(
        enriched_facts, regions, "region_id", ["name"]
    ).withColumnRenamed("name", "region_name")


def with_weather(
    status: DataFrame, stations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Join each status row to the latest weather for its station's region, if that is at most 30 minutes old."""
    facts = status.select("station_id", EXTRACTED_AT_COL, BIKES_COL)
    region_lookup = materialize_lookup(basis.get_station_regions(stations))
    facts_with_region = lookup_join(facts, region_lookup, ["station_id"], "left")
    weather_cols = ["temp", "rain_1h", "weather_main"]
    daily_row_counts = (
        count_rows_per_day(facts, "station_id")
        .join(region_lookup.rows, "station_id", "left")
        .drop("station_id")
    )
    match = col("match")
    return asof_join(
        facts_with_region,
        weather,
        "region_id",
        weather_cols,
        basis.MAX_READING_GAP,
        daily_row_counts,
    ).select(
        *facts_with_region.columns,
        match[EXTRACTED_AT_COL].alias("weather_at"),
        *(match[name].alias(name) for name in weather_cols)
    )
