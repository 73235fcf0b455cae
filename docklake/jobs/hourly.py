"""Build the hourly station availability table and refresh it incrementally with new and late-arriving polls."""

from pyspark.sql import DataFrame

from docklake.analytics import basis
from docklake.analytics.availability import aggregate_hourly_stats
from docklake.analytics.basis import BIKES_COL
from docklake.feeds import EXTRACTED_AT_COL, STATUS
from docklake.functions.clock import HOUR, on_utc_dates, truncate_to_period, utc_date
from docklake.operators.decode import decode_to_rows
from docklake.operators.shuffles import Shuffler
from docklake.operators.skew import materialize_lookup, bloom_filter_join
from docklake.scratch import materialize
from docklake.sinks import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    AppendTable,
    Namespace,
    ReplaceTable,
)

HOURLY_TABLE = "station_hourly"

_READING_COLUMNS = ["station_id", EXTRACTED_AT_COL, BIKES_COL]
_STATION_HOUR_KEYS = ["station_id", "hour_start"]


def _with_hour_start(status: DataFrame, shuffler: Shuffler) -> DataFrame:
    return shuffler.shorten(
        status.select(
            *_READING_COLUMNS,
            truncate_to_period(EXTRACTED_AT_COL, HOUR).alias("hour_start"),
        )
    )


def _aggregate_station_hours(rows: DataFrame, shuffler: Shuffler) -> DataFrame:
    """Aggregate `_with_hour_start` rows. One shuffle covers the readings, hourly aggregation and date partitioning."""
    readings = basis.get_bike_readings(
        shuffler.by_range(rows, ["hour_start", "station_id"]), "hour_start"
    )
    return shuffler.restore(aggregate_hourly_stats(readings)).withColumn(
        "utc_date", utc_date("hour_start")
    )


def build_hourly(
    status: DataFrame, catalog: str = DEFAULT_CATALOG, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Write and return the hourly table for the full status history."""
    shuffler = Shuffler.fitted(status, "station_id")
    hourly_stats = _aggregate_station_hours(
        _with_hour_start(status, shuffler), shuffler
    )
    table = ReplaceTable(
        Namespace(status.sparkSession, catalog, schema),
        HOURLY_TABLE,
        hourly_stats.schema,
        "utc_date",
    )
    table.replace(hourly_stats, gathered=True)
    return table.read().drop("utc_date")


def refresh_hourly(
    polls: DataFrame,
    history: DataFrame,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Update the table built from ``history`` with new, late-arriving or duplicate status responses, and return it.

    Only the affected station hours are recomputed, from readings rather than stored aggregates. No poll is
    double-counted and the refresh is idempotent, even after an interrupted run.
    """
    namespace = Namespace(polls.sparkSession, catalog, schema)
    incoming = (
        basis.get_bike_readings(decode_to_rows(polls, STATUS))
        .toDF(*_READING_COLUMNS)
        .withColumn("utc_date", utc_date(EXTRACTED_AT_COL))
    )
    incoming = materialize(incoming, "readings")
    # Store the readings: a later refresh may recompute these hours before the polls are loaded into the history.
    merged_table = AppendTable(
        namespace, f"{HOURLY_TABLE}_merged_readings", incoming.schema, ["utc_date"]
    )
    partitions = merged_table.partitions_of(incoming)
    merged_table.append_missing(incoming, _READING_COLUMNS, partitions)

    history_readings = history.filter(
        on_utc_dates(EXTRACTED_AT_COL, partitions["utc_date"])
    ).select(*_READING_COLUMNS)
    readings = history_readings.union(
        merged_table.read_partitions(partitions).select(*_READING_COLUMNS)
    )
    shuffler = Shuffler.fitted(readings, "station_id")
    affected_keys = materialize_lookup(
        _with_hour_start(incoming, shuffler).select(*_STATION_HOUR_KEYS).distinct()
    )
    hourly_stats = _aggregate_station_hours(
        bloom_filter_join(
            _with_hour_start(readings, shuffler), affected_keys, _STATION_HOUR_KEYS
        ),
        shuffler,
    )

    table = ReplaceTable(namespace, HOURLY_TABLE, hourly_stats.schema, "utc_date")
    table.upsert(
        materialize(hourly_stats, "hours"), _STATION_HOUR_KEYS, partitions, shuffler
    )
    return table.read().drop("utc_date")
