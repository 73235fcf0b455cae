"""Build the silver tables, cleaned and deduplicated to one row per report or observation."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    lit,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from docklake.analytics import basis
from docklake.analytics.basis import BIKES_COL, DOCKS_COL
from docklake.analytics.quality import SERVICE_FLAGS
from docklake.concurrency import run_concurrently
from docklake.feeds import EXTRACTED_AT_COL
from docklake.functions.clock import DAY, add_seconds, utc_date, utc_midnight
from docklake.operators.shuffles import Shuffler
from docklake.sinks import DEFAULT_CATALOG, DEFAULT_SCHEMA, Namespace, ReplaceTable

STATUS_TABLE = "silver_station_status"
WEATHER_TABLE = "silver_weather"


def status_rejection_reason() -> Column:
    """Return the rejection reason for a raw status row, or null if the row is valid."""
    return (
        when(col(BIKES_COL).isNull() | col(DOCKS_COL).isNull(), "missing_count")
        .when((col(BIKES_COL) < 0) | (col(DOCKS_COL) < 0), "negative_count")
        .when(col("last_reported").isNull(), "missing_report_time")
        .when(~basis.has_plausible_report_time(), "implausible_report_time")
    )


def weather_rejection_reason() -> Column:
    """Return the rejection reason for a raw weather row, or null if the row is valid."""
    return when(col("dt").isNull(), "missing_observation_time").when(
        ~basis.has_plausible_observation_time(), "implausible_observation_time"
    )


def clean_status(status: DataFrame) -> DataFrame:
    """Deduplicate by station and report time, keeping the first polled values and the first and last poll times."""
    in_service = array(*SERVICE_FLAGS) == lit([1] * len(SERVICE_FLAGS))
    valid = status.filter(
        (col(BIKES_COL) >= 0)
        & (col(DOCKS_COL) >= 0)
        & basis.has_plausible_report_time()
    ).select(
        *("station_id", "last_reported", EXTRACTED_AT_COL),
        col(BIKES_COL).alias("bikes"),
        col(DOCKS_COL).alias("docks"),
        col("num_ebikes_available").alias("ebikes"),
        in_service.alias("in_service"),
    )
    earliest_first = struct(
        (-unix_micros(EXTRACTED_AT_COL)).alias("recency"),
        "bikes",
        "docks",
        "ebikes",
        "in_service",
    )
    # A single range shuffle by time covers the aggregation, its distinct count and the date-partitioned write.
    shuffler = Shuffler.fitted(status, "station_id")
    report_keys = ["last_reported", "station_id"]
    return shuffler.restore(
        shuffler.by_range(shuffler.shorten(valid), report_keys)
        .groupBy(*report_keys)
        .agg(
            F.max(earliest_first).alias("first"),
            F.max(EXTRACTED_AT_COL).alias("last_seen"),
            count_distinct(EXTRACTED_AT_COL).alias("times_seen"),
        )
        .select(
            "station_id",
            timestamp_seconds("last_reported").alias("reported_at"),
            *("first.bikes", "first.docks", "first.ebikes", "first.in_service"),
            timestamp_micros(-col("first.recency")).alias("first_seen"),
            *("last_seen", "times_seen"),
        )
    )


def clean_weather(weather: DataFrame) -> DataFrame:
    """Return the latest revision per site and observation time, with out-of-range values set to null."""
    revision = struct(
        col(EXTRACTED_AT_COL).alias("last_seen"),
        when(basis.has_plausible_temp(), col("temp")).alias("temp"),
        *(
            when(col(name).between(0, 100), col(name)).alias(name)
            for name in ("humidity", "wind_speed")
        ),
        basis.rain_mm().alias("rain_mm"),
        "weather_main",
    )
    return (
        Shuffler.fitted(weather)
        .by_range(
            weather.filter(weather_rejection_reason().isNull()), ["dt", "region_id"]
        )
        .groupBy("region_id", "dt")
        .agg(
            F.max(revision).alias("last"),
            count_distinct(EXTRACTED_AT_COL).alias("times_seen"),
        )
        .select(
            "region_id",
            timestamp_seconds("dt").alias("observed_at"),
            *(
                f"last.{name}"
                for name in (
                    "temp",
                    "humidity",
                    "wind_speed",
                    "rain_mm",
                    "weather_main",
                    "last_seen",
                )
            ),
            "times_seen",
        )
    )


def build_status(
    status: DataFrame,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    since: date | None = None,
) -> DataFrame:
    """Write and return the `clean_status` table. Rejected raw rows are quarantined with a reason.

    If ``since`` is given, only the UTC dates on or after it are rebuilt.
    """
    recent = _filter_since_with_lookback(status, since)
    flagged = recent.withColumn("reason", status_rejection_reason())
    return _publish(
        STATUS_TABLE,
        clean_status(recent),
        "reported_at",
        flagged,
        catalog,
        schema,
        since,
    )


def build_weather(
    weather: DataFrame,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    since: date | None = None,
) -> DataFrame:
    """Write and return the `clean_weather` table. Rejected rows and ``since`` are handled as in `build_status`."""
    recent = _filter_since_with_lookback(weather, since)
    flagged = recent.withColumn("reason", weather_rejection_reason())
    return _publish(
        WEATHER_TABLE,
        clean_weather(recent),
        "observed_at",
        flagged,
        catalog,
        schema,
        since,
    )


def _filter_since_with_lookback(rows: DataFrame, since: date | None) -> DataFrame:
    """Keep rows polled from one day before ``since``, as a valid event time is at most a day after its poll time."""
    return (
        rows
        if since is None
        else rows.filter(
            col(EXTRACTED_AT_COL) >= add_seconds(utc_midnight(since), -DAY)
        )
    )


def _publish(
    table_name: str,
    cleaned: DataFrame,
    event_time_col: str,
    flagged: DataFrame,
    catalog: str,
    schema: str,
    since: date | None,
) -> DataFrame:
    namespace = Namespace(cleaned.sparkSession, catalog, schema)

    def write_table(
        name: str, rows: DataFrame, timestamp_col: str, prepartitioned: bool
    ) -> None:
        rows = rows.withColumn("utc_date", utc_date(timestamp_col))
        target = ReplaceTable(namespace, name, rows.schema, "utc_date")
        if since is None:
            target.replace(rows, gathered=prepartitioned)
        else:
            dates = [day for day in target.dates() if day >= since]
            target.replace(
                rows.filter(col("utc_date") >= since), dates, gathered=prepartitioned
            )

    rejected = flagged.filter(col("reason").isNotNull())
    outputs = {
        table_name: (cleaned, event_time_col, True),
        f"{table_name}_quarantine": (rejected, EXTRACTED_AT_COL, False),
    }
    run_concurrently(
        namespace.spark,
        {name: partial(write_table, name, *output) for name, output in outputs.items()},
    )
    return namespace.read(table_name).drop("utc_date")
