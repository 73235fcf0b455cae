"""Definitions shared by all reports: readings, levels, level changes, and a station's region and position.

Each is an aggregate of a raw table, so rows are deduplicated before any sort. Levels and changes have at most
one row per station and ten-minute slot, so a window partitioned by station is safe however often it reports.
Readings have no such bound and go through `docklake.operators.sequences`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from docklake.feeds import EXTRACTED_AT_COL
from docklake.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    is_epoch_near,
    micros_between,
    period_index,
)
from docklake.functions.geo import has_valid_position
from docklake.operators.rows import latest_row_per_key
from docklake.operators.sequences import SequenceSpec
from docklake.operators.slots import resample_to_slots

BIKES_COL = "num_bikes_available"
DOCKS_COL = "num_docks_available"

MAX_READING_GAP = 30 * MINUTE
"""How long a reading stays valid when no newer one follows."""

CLOCK_TOLERANCE = 10 * MINUTE
"""Allowed clock skew: how far a station's clock may run ahead of the poller's."""

MAX_REPORT_AGE = 30 * DAY

READING_TIMELINE = SequenceSpec(
    ["station_id"], [EXTRACTED_AT_COL], block_seconds=3 * HOUR
)


def get_bike_readings(status: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the maximum non-negative bike count per station and timestamp as ``bikes``.

    ``extra_cols`` must be functionally dependent on the station and timestamp.
    """
    return (
        status.filter(col(BIKES_COL) >= 0)
        .groupBy("station_id", EXTRACTED_AT_COL, *extra_cols)
        .agg(F.max(BIKES_COL).alias("bikes"))
    )


def get_slot_levels(status: DataFrame) -> DataFrame:
    """Return the level (maximum non-negative bike count) per station and ten-minute slot as ``bikes``.

    ``change`` is the difference from the immediately preceding slot, or null if that slot has no level. The columns
    ``stretch``, ``slot``, ``slot_start`` and ``empty_slots`` come from `resample_to_slots`.
    """
    return resample_to_slots(
        status.filter(col(BIKES_COL) >= 0), "station_id", col(BIKES_COL)
    ).selectExpr(
        *("station_id", "stretch", "slot", "slot_start", "empty_slots"),
        "value AS bikes",
        "value - value_before AS change",
    )


def aggregate_levels_by_hour(status: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate `get_slot_levels` per station and UTC ``hour`` index.

    Each slot chunk (``stretch``) spans whole hours, so no extra shuffle is needed.
    """
    hour = period_index("slot_start", HOUR).alias("hour")
    return (
        get_slot_levels(status)
        .groupBy("station_id", "stretch", hour)
        .agg(*aggregates)
        .drop("stretch")
    )


def get_level_changes(status: DataFrame) -> DataFrame:
    """Return the slot levels with a non-null ``change``, including zero. No change is inferred across missing slots."""
    return get_slot_levels(status).filter(col("change").isNotNull())


def get_latest_bike_counts(status: DataFrame) -> DataFrame:
    """Return the timestamp and bike count of each station's latest row.

    A station has few distinct counts, so pre-aggregating by count, which needs no sort, leaves few rows to sort.
    """
    return latest_row_per_key(
        status.groupBy("station_id", BIKES_COL).agg(
            F.max(EXTRACTED_AT_COL).alias(EXTRACTED_AT_COL)
        ),
        "station_id",
        [BIKES_COL],
    )


def get_station_regions(stations: DataFrame) -> DataFrame:
    """Return the ``region_id`` of each station's latest row, excluding stations where it is null."""
    return (
        latest_row_per_key(stations, "station_id", ["region_id"])
        .filter(col("region_id").isNotNull())
        .drop(EXTRACTED_AT_COL)
    )


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return the latest valid ``lat`` and ``lon`` of each station that ever had a valid position."""
    return latest_row_per_key(
        stations.filter(has_valid_position()), "station_id", ["lat", "lon"]
    ).drop(EXTRACTED_AT_COL)


def is_within_max_gap(earlier: Column, later: Column) -> Column:
    """Check whether two timestamps are at most `MAX_READING_GAP` apart."""
    return micros_between(earlier, later) <= MAX_READING_GAP * MICROS_PER_SECOND


def has_plausible_report_time() -> Column:
    """Check whether a status row's ``last_reported`` is plausible; false for 0, epoch milliseconds and null."""
    return is_epoch_near(
        "last_reported", EXTRACTED_AT_COL, before=MAX_REPORT_AGE, after=CLOCK_TOLERANCE
    ).eqNullSafe(True)


def has_plausible_observation_time() -> Column:
    """Check whether a weather row's ``dt`` is within a day of its poll time."""
    return is_epoch_near("dt", EXTRACTED_AT_COL, before=DAY, after=DAY).eqNullSafe(True)


def has_plausible_temp() -> Column:
    """Check whether a weather row's ``temp`` is plausible in degrees Celsius; some values arrive in kelvin."""
    return col("temp").between(-60, 60)


def rain_mm() -> Column:
    """Return a weather row's rainfall over the last hour, treating null and out-of-range values as 0."""
    return when(col("rain_1h").between(0, 500), col("rain_1h")).otherwise(0.0)
