"""Bike movement, inferred from changes in each station's bike count between consecutive slots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    try_divide,
    when,
)

from docklake.analytics import basis
from docklake.feeds import EXTRACTED_AT_COL
from docklake.functions.clock import LOCAL_ZONE, is_weekend, local_date, local_hour
from docklake.operators.rows import latest_row_per_key

REBALANCING_THRESHOLD = 10
"""A change of at least this many bikes in one slot is attributed to truck rebalancing rather than riders."""


def departures() -> Column:
    """Sum the absolute decreases in bike count, as an aggregate over `basis.get_level_changes`."""
    return F.sum(greatest(-col("change"), lit(0))).alias("departures")


def arrivals() -> Column:
    """Sum the increases in bike count, as an aggregate over `basis.get_level_changes`."""
    return F.sum(greatest("change", lit(0))).alias("arrivals")


def compute_daily_flows(status_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute departures, arrivals, net flow and cumulative net flow per station and local day."""
    cumulative_window = Window.partitionBy("station_id").orderBy("local_date")
    return (
        basis.get_level_changes(status_df)
        .groupBy("station_id", local_date("slot_start", zone).alias("local_date"))
        .agg(
            count("*").alias("intervals"),
            departures(),
            arrivals(),
            F.sum("change").alias("net_flow"),
        )
        .withColumn("running_net", F.sum("net_flow").over(cumulative_window))
    )


def rebalancing_events(
    status_df: DataFrame, min_bikes: int = REBALANCING_THRESHOLD
) -> DataFrame:
    """Detect likely rebalancing (a change of ``min_bikes`` or more in one slot) and when the station was next empty."""
    empty_at = when(col("bikes") == 0, col("slot_start"))
    # A running minimum in descending time order is O(n); an unbounded following frame is recomputed for every row.
    later_slots_window = (
        Window.partitionBy("station_id")
        .orderBy(desc("slot_start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_rebalancing = F.abs("change") >= min_bikes
    return (
        basis.get_slot_levels(status_df)
        .filter(is_rebalancing | (col("bikes") == 0))
        .withColumn("next_empty_at", F.min(empty_at).over(later_slots_window))
        .filter(is_rebalancing)
        .select(
            "station_id",
            "slot_start",
            when(col("change") > 0, "dropoff").otherwise("pickup").alias("kind"),
            (col("bikes") - col("change")).alias("bikes_before"),
            col("bikes").alias("bikes_after"),
            "next_empty_at",
        )
    )


def _get_rider_changes(status_df: DataFrame) -> DataFrame:
    return basis.get_level_changes(status_df).filter(
        F.abs("change") < REBALANCING_THRESHOLD
    )


def estimate_unmet_demand(status_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Estimate the departures each station lost while empty, which cannot be observed directly.

    Intervals that started empty are imputed with the mean departures of those that started with bikes, for the same
    local hour and day type, falling back to the station's overall mean. Stations that never had bikes are excluded.
    """
    was_empty = col("bikes") == col("change")
    non_empty_intervals = col("intervals") - col("empty_intervals")
    hourly_df = (
        _get_rider_changes(status_df)
        .groupBy(
            "station_id", is_weekend("slot_start", zone), local_hour("slot_start", zone)
        )
        .agg(
            count("*").alias("intervals"),
            count_if(was_empty).alias("empty_intervals"),
            departures(),
        )
    )
    station_window = Window.partitionBy("station_id")
    overall_rate = try_divide(
        F.sum("departures").over(station_window),
        F.sum(non_empty_intervals).over(station_window),
    )
    expected_rate = coalesce(
        try_divide("departures", non_empty_intervals), overall_rate
    )
    sum_columns = ("intervals", "empty_intervals", "departures", "lost_departures")
    return (
        hourly_df.withColumn("lost_departures", expected_rate * col("empty_intervals"))
        .groupBy("station_id")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .filter(non_empty_intervals > 0)
        .withColumn(
            "lost_share",
            try_divide("lost_departures", col("lost_departures") + col("departures")),
        )
    )


def estimate_dock_requirements(
    status_df: DataFrame,
    stations_df: DataFrame,
    percentile: int = 90,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Estimate the docks and midnight bike count each station needs, at the given ``percentile`` of its days.

    Rider changes are summed cumulatively over each local day, excluding rebalancing. The docks must cover the range
    of that running total, and the midnight bike count must cover its largest deficit.
    """
    station_day_keys = ["station_id", "local_date"]
    cumulative_window = (
        Window.partitionBy(*station_day_keys)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    max_deficit = greatest(-F.min("drift"), lit(0))
    max_surplus = greatest(F.max("drift"), lit(0))
    requirements_df = (
        _get_rider_changes(status_df)
        .withColumn("local_date", local_date("slot_start", zone))
        .withColumn("drift", F.sum("change").over(cumulative_window))
        .groupBy(*station_day_keys)
        .agg((max_deficit + max_surplus).alias("docks"), max_deficit.alias("bikes"))
        .groupBy("station_id")
        .agg(
            count("*").alias("days"),
            *(
                expr(
                    f"bigint(percentile_disc({percentile / 100}) WITHIN GROUP (ORDER BY {input_col}))"
                ).alias(output_col)
                for input_col, output_col in (
                    ("docks", "docks_needed"),
                    ("bikes", "midnight_bikes_needed"),
                )
            ),
        )
    )
    capacities_df = latest_row_per_key(stations_df, "station_id", ["capacity"]).drop(
        EXTRACTED_AT_COL
    )
    spare_docks = col("capacity") - col("docks_needed")
    return requirements_df.join(capacities_df, "station_id", "left").withColumn(
        "spare_docks", spare_docks
    )


def busiest_stations(
    status_df: DataFrame, stations_df: DataFrame, top_n: int = 3, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the ``top_n`` stations by turnover per region and local day, with their share of the region's total."""
    region_day_keys = ["region_id", "local_date"]
    turnover_df = (
        basis.get_level_changes(status_df)
        .groupBy("station_id", local_date("slot_start", zone).alias("local_date"))
        .agg(F.sum(F.abs("change")).alias("turnover"))
        .filter(col("turnover") > 0)
        .join(basis.get_station_regions(stations_df), "station_id")
    )
    # Aggregate the totals separately so that Spark can limit each partition to its top N rows before the shuffle.
    totals_df = turnover_df.groupBy(*region_day_keys).agg(
        F.sum("turnover").alias("region_turnover")
    )
    turnover_rank = row_number().over(
        Window.partitionBy(*region_day_keys).orderBy(desc("turnover"), "station_id")
    )
    return (
        turnover_df.withColumn("place", turnover_rank)
        .filter(col("place") <= top_n)
        .join(totals_df, region_day_keys)
        .withColumn("region_share", col("turnover") / col("region_turnover"))
        .select(*region_day_keys, "place", "station_id", "turnover", "region_share")
    )
