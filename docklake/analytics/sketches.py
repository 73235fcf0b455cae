"""Approximate daily status aggregates. Each scans the table once and shuffles fixed-size sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    unix_seconds,
    when,
    xxhash64,
)

from docklake.analytics.basis import MAX_REPORT_AGE
from docklake.feeds import EXTRACTED_AT_COL
from docklake.functions.clock import utc_date

_QUANTILE_ACCURACY = 2_000  # The relative rank error is at most 1 / accuracy.
_HLL_LOG2_BUCKETS = 15  # The standard error is about 0.6%.
_MAX_TRACKED_IDS = 2_000  # The count error is less than 0.2% of the day's rows.


def estimate_report_lag_quantiles(
    status_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the report-to-poll lag in seconds per UTC day, excluding out-of-range lags."""
    polled_at = unix_seconds(EXTRACTED_AT_COL)
    lag_quantiles = percentile_approx(
        polled_at - col("last_reported"),
        [p / 100 for p in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        status_df.filter(
            col("last_reported").between(polled_at - MAX_REPORT_AGE, polled_at)
        )
        .groupBy(utc_date(EXTRACTED_AT_COL).alias("snapshot_date"))
        .agg(
            count("*").alias("row_count"),
            map_from_arrays(lit(list(percentiles)), lag_quantiles).alias("lags"),
        )
        .select("*", explode("lags").alias("percent", "lag_seconds"))
        .select("snapshot_date", "percent", "row_count", "lag_seconds")
    )


def estimate_distinct_reports(status_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct reports, keyed by station and report time, per UTC day and trailing week.

    Far fewer reports than rows means that the feeds are polled more often than stations report.
    """
    daily_sketches_df = (
        status_df.filter(col("last_reported").isNotNull())
        .groupBy(utc_date(EXTRACTED_AT_COL).alias("day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(
                xxhash64("station_id", "last_reported"), _HLL_LOG2_BUCKETS
            ).alias("sketch"),
        )
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches_df.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "days_later").alias("snapshot_date"))
        .agg(
            F.max(when(is_same_day, col("row_count"))).alias("row_count"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "day_reports"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_reports"),
        )
        .filter(col("row_count").isNotNull())
    )


def find_heavy_hitter_stations(
    status_df: DataFrame, min_share: float = 0.02
) -> DataFrame:
    """Find station ids with more than ``min_share`` of a UTC day's rows, such as placeholder ids shared by many docks.

    The sketch never underestimates, so there are no false negatives; ids just below the threshold may be included.
    """
    candidates = expr(
        f"approx_top_k(station_id, {round(2 / min_share)}, {max(_MAX_TRACKED_IDS, round(40 / min_share))})"
    )
    return (
        status_df.groupBy(utc_date(EXTRACTED_AT_COL).alias("snapshot_date"))
        .agg(candidates.alias("candidates"), count("*").alias("total_rows"))
        .select(
            "snapshot_date",
            inline("candidates").alias("station_id", "estimated_rows"),
            "total_rows",
        )
        .filter(col("estimated_rows") > min_share * col("total_rows"))
    )
