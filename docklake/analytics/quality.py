"""Data quality checks on the raw tables: implausible values, coverage gaps, stale stations and orphan keys."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from docklake.analytics import basis
from docklake.analytics.basis import BIKES_COL, CLOCK_TOLERANCE, DOCKS_COL
from docklake.feeds import EXTRACTED_AT_COL
from docklake.functions import clock
from docklake.functions.clock import HOUR, SLOT
from docklake.operators.rows import latest_row_per_key, union_all
from docklake.operators.slots import resample_to_slots
from docklake.operators.temporal import snapshot_join

SERVICE_FLAGS = ("is_installed", "is_renting", "is_returning")
DOCK_COUNT_COLUMNS = (BIKES_COL, "num_bikes_disabled", DOCKS_COL, "num_docks_disabled")
"""The counts that should add up to a station's capacity. E-bikes are included in the available bikes."""


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def build_status_quality_report(status_df: DataFrame) -> DataFrame:
    """Count violations of each validation rule and duplicates by station and timestamp, per UTC day."""
    rules = {
        "missing_counts": col(BIKES_COL).isNull() | col(DOCKS_COL).isNull(),
        "negative_counts": _any_of(
            col(name) < 0 for name in (*DOCK_COUNT_COLUMNS, "num_ebikes_available")
        ),
        "ebikes_over_total": col("num_ebikes_available") > col(BIKES_COL),
        "bad_flags": _any_of(~col(name).between(0, 1) for name in SERVICE_FLAGS),
        "bad_report_time": ~basis.has_plausible_report_time(),
    }
    snapshot_date = clock.utc_date(EXTRACTED_AT_COL).alias("snapshot_date")
    violations_df = status_df.groupBy(snapshot_date).agg(
        count("*").alias("row_count"),
        *(count_if(rule).alias(name) for name, rule in rules.items()),
    )
    # Shuffle only a 64-bit hash of each row's values. xxhash64 skips nulls, so the null flags are hashed too.
    value_columns = [
        name
        for name in status_df.columns
        if name not in ("station_id", EXTRACTED_AT_COL)
    ]
    row_hash = xxhash64(*value_columns, *(isnull(name) for name in value_columns))
    duplicates_df = (
        status_df.select("station_id", EXTRACTED_AT_COL, row_hash.alias("digest"))
        .groupBy("station_id", EXTRACTED_AT_COL)
        .agg(
            (count("*") - 1).alias("surplus"),
            (F.min("digest") != F.max("digest")).alias("conflicting"),
        )
        .groupBy(snapshot_date)
        .agg(
            F.sum("surplus").alias("surplus_rows"),
            count_if("conflicting").alias("conflicting_keys"),
        )
    )
    return violations_df.join(duplicates_df, "snapshot_date")


def profile_numeric_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute missing and distinct counts, range and mean of int, bigint and double columns, in one scan per table."""
    frequencies_df = union_all(
        _count_value_frequencies(df).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    value = coalesce("fraction", col("whole").cast("double"))
    frequency = col("count")
    return frequencies_df.groupBy("table_name", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(value.isNull(), frequency).otherwise(0)).alias("missing_count"),
        count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (F.sum(value * frequency) / F.sum(when(value.isNotNull(), frequency))).alias(
            "mean_value"
        ),
    )


def _count_value_frequencies(df: DataFrame) -> DataFrame:
    """Count value frequencies per numeric column. Integers are kept separate from doubles to avoid precision loss."""
    numeric_dtypes = {
        name: dtype for name, dtype in df.dtypes if dtype in ("int", "bigint", "double")
    }
    value_exprs = [
        (
            f"named_struct('whole', bigint(null), 'fraction', if(abs(`{name}`) < double('inf'), `{name}`, null))"
            if dtype == "double"
            else f"named_struct('whole', bigint(`{name}`), 'fraction', double(null))"
        )
        for name, dtype in numeric_dtypes.items()
    ]
    column_names = lit(list(numeric_dtypes))
    frequencies_df = (
        df.select(posexplode(expr(f"array({', '.join(value_exprs)})")))
        .groupBy("pos", "col.whole", "col.fraction")
        .count()
        .select(
            get(column_names, "pos").alias("column_name"), "whole", "fraction", "count"
        )
    )
    zero_count_placeholders_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(column_names).alias("column_name"), lit(0).cast("bigint").alias("count")
    )
    return union_all([frequencies_df, zero_count_placeholders_df])


def orphan_keys(
    status_df: DataFrame,
    stations_df: DataFrame,
    regions_df: DataFrame,
    weather_df: DataFrame,
) -> DataFrame:
    """Find ids present in one feed but missing from a related feed, with row counts and first and last seen times."""

    def summarize_keys(df: DataFrame, key: str, feed_name: str) -> DataFrame:
        key_stats = struct(
            count("*").alias("row_count"),
            F.min(EXTRACTED_AT_COL).alias("first_seen"),
            F.max(EXTRACTED_AT_COL).alias("last_seen"),
        )
        return (
            df.filter(col(key).isNotNull())
            .groupBy(col(key).alias("orphan_id"))
            .agg(key_stats.alias(feed_name))
        )

    def flag_orphan(problem: str, present_in: str, missing_from: str) -> Column:
        violation = struct(lit(problem).alias("problem"), col(present_in).alias("seen"))
        return when(col(present_in).isNotNull() & col(missing_from).isNull(), violation)

    station_ids_df = summarize_keys(status_df, "station_id", "status").join(
        summarize_keys(stations_df, "station_id", "stations"), "orphan_id", "full"
    )
    region_ids_df = (
        summarize_keys(regions_df, "region_id", "regions")
        .join(summarize_keys(weather_df, "region_id", "weather"), "orphan_id", "left")
        .join(summarize_keys(stations_df, "region_id", "stations"), "orphan_id", "full")
    )
    station_problem = coalesce(
        flag_orphan("status_without_station", "status", "stations"),
        flag_orphan("station_without_status", "stations", "status"),
    )
    region_problem = coalesce(
        flag_orphan("station_without_region", "stations", "regions"),
        flag_orphan("region_without_weather", "regions", "weather"),
    )
    return (
        station_ids_df.select("orphan_id", station_problem.alias("found"))
        .union(region_ids_df.select("orphan_id", region_problem.alias("found")))
        .filter(col("found").isNotNull())
        .select("found.problem", "orphan_id", "found.seen.*")
    )


def station_freshness(status_df: DataFrame, stale_after: int = HOUR) -> DataFrame:
    """Classify each station as 'gone' (left the feed), 'unknown' (invalid report time), 'silent' (stale) or 'live'."""
    latest_poll = status_df.agg(F.max(EXTRACTED_AT_COL)).scalar()
    polled_at = unix_seconds("last_seen")
    lag = when(
        col("last_reported").between(1, polled_at + CLOCK_TOLERANCE),
        polled_at - col("last_reported"),
    )
    state = (
        when(clock.add_seconds("last_seen", stale_after) < latest_poll, "gone")
        .when(col("lag_seconds").isNull(), "unknown")
        .when(col("lag_seconds") > stale_after, "silent")
        .otherwise("live")
    )
    return (
        latest_row_per_key(status_df, "station_id", ["last_reported"])
        .withColumnRenamed(EXTRACTED_AT_COL, "last_seen")
        .withColumn("lag_seconds", lag)
        .withColumn("state", state)
    )


def find_coverage_gaps(status_df: DataFrame) -> DataFrame:
    """Find runs of ten-minute slots with no data between each station's first and last row."""
    slots_before_gaps_df = resample_to_slots(status_df, "station_id", lit(True)).filter(
        col("empty_slots") > 0
    )
    return slots_before_gaps_df.select(
        "station_id",
        clock.period_start(col("slot") + 1, SLOT).alias("gap_start"),
        clock.period_start(col("slot") + 1 + col("empty_slots"), SLOT).alias("gap_end"),
        col("empty_slots").alias("missed_slots"),
    )


def detect_stuck_counts(status_df: DataFrame, min_slots: int = 72) -> DataFrame:
    """Find runs of consecutive slots with the same positive bike count, suggesting jammed docks or a frozen counter."""
    cumulative_window = (
        Window.partitionBy("station_id")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        basis.get_slot_levels(status_df)
        .filter(col("bikes") > 0)
        .withColumn(
            "spell", count_if(~col("change").eqNullSafe(0)).over(cumulative_window)
        )
        .groupBy("station_id", "spell", "bikes")
        .agg(
            F.min("slot_start").alias("first_slot"),
            F.max("slot_start").alias("last_slot"),
            count("*").alias("slots"),
        )
        .filter(col("slots") >= min_slots)
        .select("station_id", "first_slot", "last_slot", "slots", "bikes")
    )


def summarize_capacity_mismatches(
    status_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Compare each station's total reported bikes and docks with its point-in-time capacity."""
    valid_df = status_df.filter(~_any_of(col(name) < 0 for name in DOCK_COUNT_COLUMNS))
    totals_df = valid_df.select(
        "station_id",
        EXTRACTED_AT_COL,
        sum(col(name).cast("bigint") for name in DOCK_COUNT_COLUMNS).alias("docks"),
    )
    difference = col("docks") - col("capacity")
    return (
        snapshot_join(totals_df, stations_df, "station_id", ["capacity"])
        .filter(difference.isNotNull())
        .groupBy("station_id")
        .agg(
            count("*").alias("checked_rows"),
            count_if(difference > 0).alias("over_rows"),
            count_if(difference < 0).alias("under_rows"),
            avg(difference).alias("mean_difference"),
            F.max(F.abs(difference)).alias("max_abs_difference"),
        )
    )
