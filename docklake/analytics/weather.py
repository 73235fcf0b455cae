"""Weather per site, and its effect on bike movement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from docklake.analytics import basis
from docklake.feeds import EXTRACTED_AT_COL
from docklake.functions import clock
from docklake.functions.clock import HOUR, LOCAL_ZONE, SLOT
from docklake.operators.rows import max_row_per_key

_COLLINEARITY_TOLERANCE = 1e-10
"""Two predictors are treated as collinear if their squared correlation is within this tolerance of 1."""


def summarize_daily_weather(weather_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Summarize temperature, rainfall and the most frequent condition per site and local day.

    Each reading reports a full hour of rainfall, so readings are averaged per hour before being summed.
    """
    site_day_keys = ["region_id", "local_date"]
    valid_temp = when(basis.has_plausible_temp(), col("temp"))
    grouping_sets_df = (
        max_row_per_key(
            weather_df,
            ["region_id", EXTRACTED_AT_COL],
            ["temp", "rain_1h", "weather_main"],
        )
        .withColumns(
            {
                "local_date": clock.local_date(EXTRACTED_AT_COL, zone),
                "hour": clock.period_index(EXTRACTED_AT_COL, HOUR),
            }
        )
        .groupingSets(
            [[*site_day_keys, "hour"], [*site_day_keys, "weather_main"]],
            *site_day_keys,
            "hour",
            "weather_main",
        )
        .agg(
            count("*").alias("readings"),
            F.min(valid_temp).alias("min_temp"),
            F.max(valid_temp).alias("max_temp"),
            F.sum(valid_temp).alias("temp_sum"),
            count(valid_temp).alias("temps"),
            avg(basis.rain_mm()).alias("rain_mm"),
        )
    )

    def get_hourly_value(column: str) -> Column:
        return when(col("hour").isNotNull(), col(column))

    condition_sort_key = when(
        col("weather_main").isNotNull(), struct(-col("readings"), "weather_main")
    )
    return grouping_sets_df.groupBy(*site_day_keys).agg(
        F.sum(get_hourly_value("readings")).alias("readings"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        try_divide(
            F.sum(get_hourly_value("temp_sum")), F.sum(get_hourly_value("temps"))
        ).alias("mean_temp"),
        F.sum(get_hourly_value("rain_mm")).alias("rain_mm"),
        count_if(get_hourly_value("rain_mm") > 0).cast("int").alias("wet_hours"),
        F.min(condition_sort_key)["weather_main"].alias("main_condition"),
    )


def interpolate_temperature(
    weather_df: DataFrame, max_gap: int = 3 * HOUR
) -> DataFrame:
    """Resample each site's temperature to a ten-minute grid by linear interpolation on observation time.

    Values are not extrapolated, and gaps longer than ``max_gap`` seconds are not filled.
    """
    valid_df = weather_df.filter(
        basis.has_plausible_temp() & basis.has_plausible_observation_time()
    )
    observations_df = max_row_per_key(
        valid_df, ["region_id", "dt"], [EXTRACTED_AT_COL, "temp"]
    )
    dt, block_seconds = col("dt"), 8 * max_gap
    # Partition by site and time block. Rows early in a block are replicated to the previous one so lead() sees them.
    own_block = floor(dt / block_seconds)
    blocks = sequence(floor((dt - max_gap) / block_seconds), own_block)
    next_observation = lead(struct("dt", "temp")).over(
        Window.partitionBy("region_id", "block").orderBy("dt")
    )
    span = col("next.dt") - dt
    last_second = when(span <= max_gap, col("next.dt") - 1).otherwise(dt)
    first_slot = ceil(dt / SLOT)
    last_slot = floor(last_second / SLOT)
    elapsed = col("mark") * SLOT - dt
    interpolated_temp = col("temp") + (col("next.temp") - col("temp")) * elapsed / span
    return (
        observations_df.withColumn("block", explode(blocks))
        .withColumn("next", next_observation)
        .filter((col("block") == own_block) & (first_slot <= last_slot))
        .withColumn("mark", explode(sequence(first_slot, last_slot)))
        .select(
            "region_id",
            clock.period_start("mark", SLOT).alias("mark_at"),
            when(elapsed == 0, col("temp")).otherwise(interpolated_temp).alias("temp"),
            when(elapsed == 0, 0).otherwise(span).alias("span_seconds"),
        )
    )


def _aggregate_hourly_movement(
    status_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Count the ``intervals`` with a known change and sum the bikes ``moved``, per region and UTC hour index."""
    return (
        basis.get_level_changes(status_df)
        .join(basis.get_station_regions(stations_df), "station_id")
        .groupBy("region_id", clock.period_index("slot_start", HOUR).alias("hour"))
        .agg(count("*").alias("intervals"), F.sum(F.abs("change")).alias("moved"))
    )


def _join_movement_with_weather(
    status_df: DataFrame, stations_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Join `_aggregate_hourly_movement` to the maximum ``temp`` and ``rain`` of hours with a plausible temperature."""
    hourly_weather_df = (
        weather_df.filter(basis.has_plausible_temp())
        .groupBy("region_id", clock.period_index(EXTRACTED_AT_COL, HOUR).alias("hour"))
        .agg(
            F.max("temp").alias("temp"),
            F.max(coalesce("rain_1h", lit(0.0))).alias("rain"),
        )
    )
    return _aggregate_hourly_movement(status_df, stations_df).join(
        hourly_weather_df, ["region_id", "hour"]
    )


def compute_rain_spell_impact(
    status_df: DataFrame, stations_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Compare a region's mean bike movement in each run of consecutive wet hours with the same hours a day earlier."""
    wet_hours_df = weather_df.filter(col("rain_1h") > 0).select(
        "region_id", clock.period_index(EXTRACTED_AT_COL, HOUR).alias("wet_hour")
    )
    row_number = F.row_number().over(
        Window.partitionBy("region_id").orderBy("wet_hour")
    )
    comparison_hours_df = (
        wet_hours_df.distinct()
        .withColumn("spell", col("wet_hour") - row_number)
        .withColumn("hours_back", explode(lit([0, 24])))
        .withColumn("hour", col("wet_hour") - col("hours_back"))
    )

    def compute_mean_movement(hours_back: int) -> Column:
        matches_offset = col("hours_back") == hours_back
        return F.sum(when(matches_offset, col("moved"))) / F.sum(
            when(matches_offset, col("intervals"))
        )

    return (
        comparison_hours_df.join(
            _aggregate_hourly_movement(status_df, stations_df),
            ["region_id", "hour"],
            "left",
        )
        .groupBy("region_id", "spell")
        .agg(
            clock.period_start(F.min("wet_hour"), HOUR).alias("spell_start"),
            count_if(col("hours_back") == 0).cast("int").alias("wet_hours"),
            compute_mean_movement(0).alias("movement"),
            compute_mean_movement(24).alias("movement_day_before"),
        )
        .drop("spell")
    )


def turnover_by_weather(
    status_df: DataFrame,
    stations_df: DataFrame,
    weather_df: DataFrame,
    band_degrees: int = 5,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compute mean bike movement by temperature band, wet or dry hour, and weekday or weekend."""
    return (
        _join_movement_with_weather(status_df, stations_df, weather_df)
        .groupBy(
            (floor(col("temp") / band_degrees) * band_degrees)
            .cast("int")
            .alias("temp_band"),
            (col("rain") > 0).alias("wet"),
            clock.is_weekend(clock.period_start("hour", HOUR), zone).alias("weekend"),
        )
        .agg(
            F.sum("intervals").alias("intervals"),
            count("*").alias("region_hours"),
            (F.sum("moved") / F.sum("intervals")).alias("movement"),
        )
    )


def fit_turnover_regression(
    status_df: DataFrame,
    stations_df: DataFrame,
    weather_df: DataFrame,
    min_samples: int = 48,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Fit a least-squares regression of hourly bike movement on temperature (degrees) and rainfall (mm) per region.

    Each local hour of the day has its own intercept. Centring within those hours removes the intercepts and leaves
    two normal equations, solved in closed form from five sums. The slopes are null if there is no unique solution.
    """
    samples_df = _join_movement_with_weather(
        status_df, stations_df, weather_df
    ).withColumns(
        {
            "movement": col("moved") / col("intervals"),
            "local_hour": clock.local_hour(clock.period_start("hour", HOUR), zone),
        }
    )
    covariance_pairs = [
        ("temp", "temp"),
        ("rain", "rain"),
        ("temp", "rain"),
        ("temp", "movement"),
        ("rain", "movement"),
    ]
    hourly_stats_df = samples_df.groupBy("region_id", "local_hour").agg(
        count("*").alias("samples"),
        *(
            (covar_pop(a, b) * count("*")).alias(f"{a}_{b}")
            for a, b in covariance_pairs
        ),
    )
    temp_temp, rain_rain, temp_rain, temp_movement, rain_movement = (
        F.sum(f"{a}_{b}") for a, b in covariance_pairs
    )
    determinant = temp_temp * rain_rain - temp_rain * temp_rain
    divisor = when(
        determinant > _COLLINEARITY_TOLERANCE * temp_temp * rain_rain, determinant
    )
    return (
        hourly_stats_df.groupBy("region_id")
        .agg(
            F.sum("samples").alias("samples"),
            ((rain_rain * temp_movement - temp_rain * rain_movement) / divisor).alias(
                "temp_slope"
            ),
            ((temp_temp * rain_movement - temp_rain * temp_movement) / divisor).alias(
                "rain_slope"
            ),
        )
        .filter(col("samples") >= min_samples)
    )
