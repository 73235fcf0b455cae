"""Bike availability and outages per station over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    stack,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from docklake.analytics import basis
from docklake.analytics.basis import (
    BIKES_COL,
    DOCKS_COL,
    MAX_READING_GAP,
    READING_TIMELINE,
)
from docklake.feeds import EXTRACTED_AT_COL
from docklake.functions import clock
from docklake.functions.aggregates import max_pair, pack_pair, unpack_pair
from docklake.functions.clock import LOCAL_ZONE, MICROS_PER_SECOND, SLOT
from docklake.operators import quantiles
from docklake.operators.sequences import SequenceSpec, runs
from docklake.operators.shuffles import Shuffler
from docklake.operators.skew import materialize_lookup, bloom_filter_join
from docklake.operators.slots import resample_to_slots


def resample_to_ten_minutes(status: DataFrame, max_age_slots: int = 6) -> DataFrame:
    """Return one row per station and ten-minute slot between the station's first and last reading.

    Each slot uses its latest reading. Empty slots are forward-filled for up to ``max_age_slots`` slots and are
    null after that; ``age_slots`` is the number of slots since the last reading.
    """
    micros_into_slot = pmod(
        unix_micros(EXTRACTED_AT_COL), lit(SLOT * MICROS_PER_SECOND)
    )
    observed_slots = resample_to_slots(
        status.filter(col(BIKES_COL) >= 0),
        "station_id",
        pack_pair(micros_into_slot, col(BIKES_COL)),
    )
    _, latest_bikes = unpack_pair(col("value"))
    ages = sequence(lit(0), coalesce(col("empty_slots").cast("int"), lit(0)))
    return observed_slots.withColumn("age_slots", explode(ages)).select(
        "station_id",
        clock.period_start(col("slot") + col("age_slots"), SLOT).alias("slot_start"),
        when(col("age_slots") <= max_age_slots, latest_bikes.cast("int")).alias(
            "bikes"
        ),
        "age_slots",
    )


def aggregate_hourly_stats(readings: DataFrame) -> DataFrame:
    """Aggregate `basis.get_bike_readings` per station and UTC hour: count, min, max, mean, last value and zero count.

    Input that already has an ``hour_start`` column and is partitioned by it is not shuffled again.
    """
    if "hour_start" not in readings.columns:
        readings = readings.withColumn(
            "hour_start", clock.truncate_to_period(EXTRACTED_AT_COL, clock.HOUR)
        )
    return readings.groupBy("station_id", "hour_start").agg(
        count("*").alias("readings"),
        F.min("bikes").alias("min_bikes"),
        F.max("bikes").alias("max_bikes"),
        avg("bikes").alias("mean_bikes"),
        max_by("bikes", EXTRACTED_AT_COL).alias("last_bikes"),
        count_if(col("bikes") == 0).alias("empty_readings"),
    )


def compute_weekly_profile(status: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute bike count statistics per station, weekday (1 is Monday) and local hour, with exact percentiles."""
    group_keys = ["station_id", "weekday", "local_hour"]
    histogram = (
        basis.get_bike_readings(status)
        .withColumns(
            {
                "weekday": clock.local_weekday(EXTRACTED_AT_COL, zone),
                "local_hour": clock.local_hour(EXTRACTED_AT_COL, zone),
            }
        )
        .groupBy(*group_keys, "bikes")
        .count()
    )
    reading_count = F.sum("count")
    return (
        quantiles.with_cumulative_counts(histogram, group_keys, "bikes")
        .groupBy(*group_keys)
        .agg(
            reading_count.alias("readings"),
            (F.sum(col("bikes").cast("double") * col("count")) / reading_count).alias(
                "mean_bikes"
            ),
            (
                F.sum(when(col("bikes") == 0, col("count")).otherwise(0))
                / reading_count
            ).alias("empty_share"),
            quantiles.percentile("bikes", 10).alias("p10_bikes"),
            quantiles.percentile("bikes", 50).alias("median_bikes"),
            quantiles.percentile("bikes", 90).alias("p90_bikes"),
        )
    )


def detect_anomalies(
    status: DataFrame,
    zone: str = LOCAL_ZONE,
    min_group_size: int = 20,
    mad_multiplier: float = 5,
) -> DataFrame:
    """Return readings far from the median for their station, local hour and day type (weekday or weekend).

    ``spread`` is the median absolute deviation (MAD), which is robust to outliers. A reading is flagged if it
    deviates by more than ``mad_multiplier`` times the MAD, using a minimum MAD of 1 for stations that hardly vary.
    """
    calendar_cols = {
        "weekend": clock.is_weekend(EXTRACTED_AT_COL, zone),
        "local_hour": clock.local_hour(EXTRACTED_AT_COL, zone),
    }
    group_keys = ["station_id", *calendar_cols]
    histogram = (
        basis.get_bike_readings(status)
        .withColumns(calendar_cols)
        .groupBy(*group_keys, "bikes")
        .count()
    )
    deviation = F.abs(col("bikes") - col("usual_bikes"))
    is_outlier = deviation > mad_multiplier * greatest("spread", lit(1.0))
    deviation_histogram = quantiles.with_median(
        histogram, group_keys, "bikes", "usual_bikes"
    ).withColumn("deviation", deviation)
    anomalous_groups = (
        quantiles.with_median(deviation_histogram, group_keys, "deviation", "spread")
        .groupBy(*group_keys, "usual_bikes", "spread")
        .agg(
            ((F.sum("count") >= min_group_size) & bool_or(is_outlier)).alias("affected")
        )
        .filter("affected")
    )
    # Reprocess only the few groups that contain an anomaly, to recover the timestamps.
    return (
        bloom_filter_join(
            status.select("station_id", EXTRACTED_AT_COL, BIKES_COL).withColumns(
                calendar_cols
            ),
            materialize_lookup(anomalous_groups),
            group_keys,
        )
        .groupBy("station_id", EXTRACTED_AT_COL, "usual_bikes", "spread")
        .agg(F.max(BIKES_COL).alias("bikes"))
        .filter((col("bikes") >= 0) & is_outlier)
        .select("station_id", EXTRACTED_AT_COL, "bikes", "usual_bikes", "spread")
    )


def get_readings_near_zeros(
    status: DataFrame, zero_readings: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum of each of ``count_cols`` per station and timestamp, for rows near ``zero_readings``.

    Only the half-hour bucket of a zero and the following bucket can affect a run of zeros, so only that small subset
    needs sorting. A count is null where only another count is near a zero. ``station_id`` may be a short surrogate key.
    """
    half_hour = clock.period_index(EXTRACTED_AT_COL, MAX_READING_GAP)
    relevant_buckets = (
        zero_readings.withColumn("half_hour", explode(array(half_hour, half_hour + 1)))
        .groupBy("station_id", "half_hour")
        .agg(*(bool_or(col(name) == 0).alias(f"no_{name}") for name in count_cols))
    )
    bucketed_status = status.select(
        "station_id", EXTRACTED_AT_COL, *count_cols, half_hour.alias("half_hour")
    )
    return (
        bloom_filter_join(
            bucketed_status,
            materialize_lookup(relevant_buckets),
            ["station_id", "half_hour"],
        )
        .groupBy("station_id", EXTRACTED_AT_COL)
        .agg(
            *(
                F.max(when(col(f"no_{name}"), col(name))).alias(name)
                for name in count_cols
            )
        )
    )


def find_zero_episodes(
    readings: DataFrame,
    keys: Sequence[str],
    value_col: str,
    shuffler: Shuffler = Shuffler(),
) -> DataFrame:
    """Find maximal runs of zeros at most `MAX_READING_GAP` apart, with the recovery time if it is within that gap."""

    def is_zero(row: Column) -> Column:
        return row["is_zero"]

    def is_same_run(earlier: Column, later: Column) -> Column:
        return (is_zero(earlier) == is_zero(later)) & basis.is_within_max_gap(
            earlier[EXTRACTED_AT_COL], later[EXTRACTED_AT_COL]
        )

    timeline = SequenceSpec(keys, [EXTRACTED_AT_COL], READING_TIMELINE.block_seconds)
    partition_keys = [
        *keys,
        clock.period_index(EXTRACTED_AT_COL, timeline.block_seconds),
    ]
    flagged_readings = shuffler.by_hash(
        readings.select(
            *keys, EXTRACTED_AT_COL, (col(value_col) == 0).alias("is_zero")
        ),
        partition_keys,
    )
    last_at = col("last")[EXTRACTED_AT_COL]
    next_at = col("next")[EXTRACTED_AT_COL]
    return runs(
        flagged_readings, timeline, ["is_zero"], is_same_run, wanted=is_zero
    ).select(
        *keys,
        col("first")[EXTRACTED_AT_COL].alias("started_at"),
        last_at.alias("last_at"),
        col("length").alias("readings"),
        when(basis.is_within_max_gap(last_at, next_at), next_at).alias("recovered_at"),
    )


def find_outage_episodes(status: DataFrame) -> DataFrame:
    """Find the periods in which a station had no bikes (kind 'empty') or no free docks (kind 'full')."""
    shuffler = Shuffler.fitted(status, "station_id")
    compact_status = shuffler.shorten(status)
    counts = get_readings_near_zeros(
        compact_status,
        compact_status.filter((col(BIKES_COL) == 0) | (col(DOCKS_COL) == 0)),
        [BIKES_COL, DOCKS_COL],
    )
    kind_cols = [col(BIKES_COL).alias("empty"), col(DOCKS_COL).alias("full")]
    readings = counts.unpivot(
        ["station_id", EXTRACTED_AT_COL], kind_cols, "kind", "available"
    ).filter(col("available") >= 0)
    return shuffler.restore(
        find_zero_episodes(readings, ["station_id", "kind"], "available", shuffler)
    )


def compute_service_level(status: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute time-weighted bike availability per station and local day.

    A reading is valid until the next one, for at most `basis.MAX_READING_GAP`; durations are split at local midnight.
    Readings are sorted and summed within blocks of a few hours. Only a block's last reading depends on a later block.
    """
    block_keys = ["station_id", "local_date", "_block"]
    next_in_block = lead(EXTRACTED_AT_COL).over(
        Window.partitionBy(*block_keys).orderBy(EXTRACTED_AT_COL)
    )
    next_block_at = lead("first_at").over(
        Window.partitionBy("station_id").orderBy("first_at")
    )

    def get_capped_duration(start_col: str, next_at: Column) -> Column:
        micros = coalesce(clock.micros_between(start_col, next_at), lit(0))
        return least(micros, lit(MAX_READING_GAP * MICROS_PER_SECOND))

    def get_weighted_metrics(micros: Column) -> list[Column]:
        return [
            micros,
            when(col("bikes") == 0, micros).otherwise(0),
            col("bikes").cast("double") * micros,
        ]

    metric_cols = ["observed", "empty", "bike_micros"]
    block_totals = (
        READING_TIMELINE.blocked(basis.get_bike_readings(status))
        .withColumn("local_date", clock.local_date(EXTRACTED_AT_COL, zone))
        .withColumn("micros", get_capped_duration(EXTRACTED_AT_COL, next_in_block))
        .groupBy(*block_keys)
        .agg(
            F.min(EXTRACTED_AT_COL).alias("first_at"),
            F.max(EXTRACTED_AT_COL).alias("last_at"),
            max_by("bikes", EXTRACTED_AT_COL).alias("bikes"),
            *(
                F.sum(value).alias(name)
                for name, value in zip(metric_cols, get_weighted_metrics(col("micros")))
            ),
        )
        .withColumn("micros", get_capped_duration("last_at", next_block_at))
    )
    next_date = date_add("local_date", 1)
    micros_before_midnight = least(
        "micros", clock.micros_between("last_at", clock.local_midnight(next_date, zone))
    )
    daily_contributions = stack(
        lit(3),
        *("local_date", *metric_cols),
        *("local_date", *get_weighted_metrics(micros_before_midnight)),
        *(next_date, *get_weighted_metrics(col("micros") - micros_before_midnight)),
    )
    observed_micros, empty_micros, bike_micros = map(F.sum, metric_cols)
    return (
        block_totals.select(
            "station_id", daily_contributions.alias("local_date", *metric_cols)
        )
        .filter(col("observed") > 0)
        .groupBy("station_id", "local_date")
        .agg(
            (observed_micros / MICROS_PER_SECOND).alias("observed_seconds"),
            (empty_micros / MICROS_PER_SECOND).alias("empty_seconds"),
            ((observed_micros - empty_micros) / observed_micros).alias("availability"),
            (bike_micros / observed_micros).alias("mean_bikes"),
        )
    )


def compute_disabled_bike_trend(status: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute each station's share of disabled bikes per local day, over the trailing week, and seven days earlier."""
    disabled, available = max_pair(col("num_bikes_disabled"), col(BIKES_COL))
    daily_totals = (
        status.filter((col("num_bikes_disabled") >= 0) & (col(BIKES_COL) >= 0))
        .groupBy("station_id", EXTRACTED_AT_COL)
        .agg(disabled.alias("disabled"), (disabled + available).alias("fleet"))
        .groupBy(
            "station_id", clock.local_date(EXTRACTED_AT_COL, zone).alias("local_date")
        )
        .agg(F.sum("disabled").alias("disabled"), F.sum("fleet").alias("fleet"))
    )
    station_window = Window.partitionBy("station_id").orderBy("day_number")
    trailing_week_window = station_window.rangeBetween(-6, 0)
    week_ago_window = station_window.rangeBetween(-7, -7)

    def get_disabled_share(window: Window) -> Column:
        return try_divide(F.sum("disabled").over(window), F.sum("fleet").over(window))

    return daily_totals.withColumn("day_number", unix_date("local_date")).select(
        "station_id",
        "local_date",
        try_divide("disabled", "fleet").alias("day_share"),
        get_disabled_share(trailing_week_window).alias("week_share"),
        count("*").over(trailing_week_window).cast("int").alias("week_days"),
        get_disabled_share(week_ago_window).alias("week_ago_share"),
    )
