"""Availability per service region."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    grouping_id,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from docklake.analytics import basis
from docklake.analytics.basis import BIKES_COL
from docklake.feeds import EXTRACTED_AT_COL
from docklake.functions import clock
from docklake.functions.aggregates import max_pair
from docklake.functions.clock import LOCAL_ZONE, SLOT
from docklake.operators.rows import latest_row_per_key
from docklake.operators.temporal import validity_periods


def _sum_non_negative(column: str) -> Column:
    return F.sum(greatest(column, lit(0)))


def _get_current_stations(
    status_df: DataFrame, stations_df: DataFrame, how: str
) -> DataFrame:
    latest_stations_df = latest_row_per_key(
        stations_df, "station_id", ["capacity", "region_id"]
    ).drop(EXTRACTED_AT_COL)
    latest_status_df = basis.get_latest_bike_counts(status_df).withColumnRenamed(
        EXTRACTED_AT_COL, "status_at"
    )
    return latest_stations_df.join(latest_status_df, "station_id", how)


def _get_latest_region_names(regions_df: DataFrame) -> DataFrame:
    return latest_row_per_key(regions_df, "region_id", ["name"]).select(
        "region_id", col("name").alias("region_name")
    )


def build_name_history(regions_df: DataFrame) -> DataFrame:
    """Build the validity periods of each region's names; ``valid_to`` is null for the latest period."""
    return validity_periods(regions_df, "region_id", ["name"])


def compute_current_availability(
    status_df: DataFrame, stations_df: DataFrame, regions_df: DataFrame
) -> DataFrame:
    """Compute the fill ratio per region from the latest rows of stations in both the station and status feeds."""
    totals_df = (
        _get_current_stations(status_df, stations_df, "inner")
        .groupBy("region_id")
        .agg(
            count("*").alias("stations"),
            _sum_non_negative(BIKES_COL).alias("bikes"),
            _sum_non_negative("capacity").alias("capacity"),
        )
    )
    return (
        _get_latest_region_names(regions_df)
        .join(totals_df, "region_id")
        .withColumn("fill_ratio", try_divide("bikes", "capacity"))
    )


def build_region_board(
    status_df: DataFrame,
    stations_df: DataFrame,
    regions_df: DataFrame,
    weather_df: DataFrame,
) -> DataFrame:
    """Summarize current stations, bikes and temperature for every known region, with freshness timestamps."""
    totals_df = (
        _get_current_stations(status_df, stations_df, "left")
        .groupBy("region_id")
        .agg(
            count("*").alias("stations"),
            count("status_at").alias("reporting_stations"),
            _sum_non_negative(BIKES_COL).alias("bikes"),
            _sum_non_negative("capacity").alias("capacity"),
            F.max("status_at").alias("status_at"),
        )
    )
    latest_temps_df = latest_row_per_key(weather_df, "region_id", ["temp"]).select(
        "region_id", "temp", col(EXTRACTED_AT_COL).alias("weather_at")
    )
    return (
        _get_latest_region_names(regions_df)
        .join(totals_df, "region_id", "left")
        .fillna(0, ["stations", "reporting_stations", "bikes", "capacity"])
        .join(latest_temps_df, "region_id", "left")
    )


def compute_daily_rollup(
    status_df: DataFrame, stations_df: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate availability and e-bike share by region and local day, by region, by day, and in total.

    Stations without a region are grouped under 'unknown'. The e-bike share uses only rows with a valid e-bike count.
    """
    # Null and negative e-bike counts are both invalid, so they map to one sentinel that sorts below all other counts.
    bikes, ebikes_plus_one = max_pair(
        col(BIKES_COL), greatest("num_ebikes_available", lit(-1)).cast("long") + 1
    )
    has_valid_ebike_count = col("ebikes").between(0, col("bikes"))
    station_daily_df = (
        status_df.filter(col(BIKES_COL) >= 0)
        .groupBy("station_id", EXTRACTED_AT_COL)
        .agg(bikes.alias("bikes"), (ebikes_plus_one - 1).alias("ebikes"))
        .groupBy(
            "station_id", clock.local_date(EXTRACTED_AT_COL, zone).alias("local_date")
        )
        .agg(
            count("*").alias("readings"),
            F.sum("bikes").alias("bikes"),
            count_if(col("bikes") == 0).alias("empty_readings"),
            F.sum(when(has_valid_ebike_count, col("ebikes"))).alias("ebikes"),
            F.sum(when(has_valid_ebike_count, col("bikes"))).alias("classified_bikes"),
        )
    )
    grain = get(
        lit(["region_date", "region", "date", "total"]), grouping_id().cast("int")
    )
    return (
        station_daily_df.join(
            basis.get_station_regions(stations_df), "station_id", "left"
        )
        .fillna("unknown", ["region_id"])
        .cube("region_id", "local_date")
        .agg(
            grain.alias("grain"),
            F.sum("readings").alias("readings"),
            count_distinct("station_id").alias("stations"),
            (F.sum("bikes") / F.sum("readings")).alias("mean_bikes"),
            (F.sum("empty_readings") / F.sum("readings")).alias("empty_share"),
            try_divide(F.sum("ebikes"), F.sum("classified_bikes")).alias("ebike_share"),
        )
        .select(
            "grain",
            "region_id",
            "local_date",
            "readings",
            "stations",
            "mean_bikes",
            "empty_share",
            "ebike_share",
        )
    )


def estimate_bikes_in_use(
    status_df: DataFrame,
    stations_df: DataFrame,
    max_age_slots: int = 6,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Estimate bikes in use per region and slot as the day's peak docked count minus the slot's docked count.

    Bike counts are forward-filled for up to ``max_age_slots`` slots so that missed polls are not counted as rides.
    """
    docked_bikes_df = (
        basis.get_slot_levels(status_df)
        .join(basis.get_station_regions(stations_df), "station_id")
        .withColumn(
            "age", explode(sequence(lit(0), least("empty_slots", lit(max_age_slots))))
        )
        .groupBy(
            "region_id",
            clock.period_start(col("slot") + col("age"), SLOT).alias("slot_start"),
        )
        .agg(
            count("*").alias("stations"),
            F.sum("bikes").alias("docked_bikes"),
            F.min("age").alias("least_age"),
        )
        .filter(col("least_age") == 0)
        .drop("least_age")
    )
    daily_peak = F.max("docked_bikes").over(
        Window.partitionBy("region_id", clock.local_date("slot_start", zone))
    )
    return docked_bikes_df.withColumn("bikes_out", daily_peak - col("docked_bikes"))
