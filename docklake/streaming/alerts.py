"""Incrementally maintain incident and alert tables. Late data may create, merge, update or retract their records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from docklake.analytics import basis
from docklake.analytics.availability import get_readings_near_zeros, find_zero_episodes
from docklake.analytics.basis import BIKES_COL, MAX_READING_GAP
from docklake.feeds import EXTRACTED_AT_COL
from docklake.functions import clock
from docklake.functions.clock import HOUR, MINUTE
from docklake.operators import guards
from docklake.operators.rows import union_all
from docklake.operators.shuffles import Shuffler
from docklake.operators.skew import LookupTable, lookup_join, materialize_lookup
from docklake.operators.temporal import band_join
from docklake.scratch import materialize
from docklake.session import get_parallelism
from docklake.sinks import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    AppendTable,
    Batch,
    Namespace,
    ReplaceTable,
)
from docklake.streaming.runner import TEN_MINUTES, start
from docklake.streaming.seen import STATION_NUMBER, SeenRows
from docklake.streaming.spans import (
    SpanTable,
    group_consecutive_dates,
    dates_within,
    with_session,
)

FEED_FAILURES_TABLE = "feed_failure_alerts"
CLOSURES_TABLE = "station_closures"
EMPTY_ALERTS_TABLE = "station_empty_alerts"

MIN_EMPTY_DURATION = 30 * MINUTE
"""How long a station must be empty to trigger an alert."""

_LOOK_BACK = MIN_EMPTY_DURATION + MAX_READING_GAP
"""An episode that started this long before a new reading and extends to it has already triggered its alert."""

_LOOK_AHEAD = _LOOK_BACK + MAX_READING_GAP
"""The forward counterpart of `_LOOK_BACK`, plus one gap to include the reading that clears a shorter episode."""


def start_feed_failure_alerts(
    polls: DataFrame,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    every: str | None = TEN_MINUTES,
    min_failures: int = 2,
) -> StreamingQuery:
    """Maintain an alert per system and UTC hour with at least ``min_failures`` failed polls.

    A failure is a missing response or an error status; response bodies are not read. Poll outcomes are deduplicated,
    so a redelivered poll is not counted twice.
    """
    namespace = Namespace(polls.sparkSession, catalog, schema)
    outcomes = polls.select(
        *("poll_id", "system_id", "fetched_at"),
        when(guards.delivery_failure().isNotNull(), col("fetched_at")).alias(
            "failed_at"
        ),
        clock.utc_date("fetched_at").alias("utc_date"),
    )

    def find_failing_hours(df: DataFrame) -> DataFrame:
        hourly_stats = df.groupBy(
            "system_id",
            clock.truncate_to_period("fetched_at", HOUR).alias("hour_start"),
            "utc_date",
        ).agg(
            count("*").alias("polls"),
            count("failed_at").alias("failures"),
            F.min("failed_at").alias("first_failure_at"),
            F.max("failed_at").alias("last_failure_at"),
        )
        return hourly_stats.filter(col("failures") >= min_failures)

    state_table = AppendTable(
        namespace, f"{FEED_FAILURES_TABLE}_seen_polls", outcomes.schema, ["utc_date"]
    )
    alerts_table = ReplaceTable(
        namespace, FEED_FAILURES_TABLE, find_failing_hours(outcomes).schema, "utc_date"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        affected_partitions = state_table.partitions_of(batch_df)
        state_table.append_missing(
            batch_df, ["poll_id", "fetched_at"], affected_partitions
        )
        alerts_table.replace(
            find_failing_hours(state_table.read_partitions(affected_partitions)),
            dates=(),
            batch=batch,
        )

    return start(outcomes, namespace, FEED_FAILURES_TABLE, process_batch, every)


def start_closure_sessions(
    status: DataFrame,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    every: str | None = TEN_MINUTES,
) -> StreamingQuery:
    """Sessionize each station's not-renting or not-installed readings, with a maximum gap of 30 minutes."""
    namespace = Namespace(status.sparkSession, catalog, schema)
    closed_readings = status.filter(
        (col("is_renting") == 0) | (col("is_installed") == 0)
    ).select(
        "station_id",
        col(EXTRACTED_AT_COL).alias("started_at"),
        col(EXTRACTED_AT_COL).alias("last_at"),
        lit(1).cast("bigint").alias("row_count"),
        col("is_installed").eqNullSafe(0).alias("uninstalled"),
        clock.utc_date(EXTRACTED_AT_COL).alias("last_date"),
    )
    sessions_table = SpanTable(
        namespace, CLOSURES_TABLE, closed_readings.schema, "started_at"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Rows in the same 30-minute bucket always share a session. Pre-aggregating them bounds the window partition size.
        new_spans = materialize(
            _merge_session_spans(
                batch_df.withColumn(
                    "session", clock.period_index("started_at", MAX_READING_GAP)
                )
            ),
            "closures",
        )
        affected_dates = sessions_table.dates_reaching(
            dates_within(new_spans, "started_at", 2 * MAX_READING_GAP)
        )
        combined_spans = new_spans.unionByName(sessions_table.read(affected_dates))
        merged_spans = _merge_session_spans(
            with_session(
                combined_spans,
                col("started_at"),
                clock.add_seconds("last_at", MAX_READING_GAP),
            )
        )
        sessions_table.replace(merged_spans, affected_dates, batch)

    return start(closed_readings, namespace, CLOSURES_TABLE, process_batch, every)


def _merge_session_spans(spans: DataFrame) -> DataFrame:
    return (
        spans.groupBy("station_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_at").alias("last_at"),
            F.sum("row_count").alias("row_count"),
            bool_or("uninstalled").alias("uninstalled"),
            F.max("last_date").alias("last_date"),
        )
        .drop("session")
    )


def start_empty_alerts(
    status: DataFrame,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    every: str | None = TEN_MINUTES,
) -> StreamingQuery:
    """Raise an alert whenever a station has been empty for 30 minutes, and clear it when bikes return.

    A late reading can split an episode, so readings are kept in a state table. For each station, a micro-batch
    reprocesses the time range of its new readings plus a margin, and relies on the stored alerts outside that range.
    Non-contiguous date ranges are processed one at a time, so the partitions between them are neither read nor written.
    """
    namespace = Namespace(status.sparkSession, catalog, schema)
    bike_counts = status.filter(col(BIKES_COL) >= 0).select(
        "station_id",
        EXTRACTED_AT_COL,
        BIKES_COL,
        clock.utc_date(EXTRACTED_AT_COL).alias("utc_date"),
    )
    state_table = SeenRows(
        namespace, f"{EMPTY_ALERTS_TABLE}_seen_readings", bike_counts.schema
    )
    alert_schema = StructType.fromDDL(
        "station_id string, empty_since timestamp, alert_at timestamp, cleared_at timestamp, last_at timestamp, "
        "last_date date"
    )
    alerts_table = SpanTable(namespace, EMPTY_ALERTS_TABLE, alert_schema, "empty_since")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        date_ranges = list(
            group_consecutive_dates(
                dates_within(batch_df, EXTRACTED_AT_COL, _LOOK_AHEAD)
            )
        )
        if not date_ranges:
            return
        time_range_dfs = [
            _changed_time_ranges(batch_df.filter(col("utc_date").isin(dates)))
            for dates in date_ranges
        ]
        station_numbers = state_table.numbers_for(union_all(time_range_dfs))
        state_table.append(batch_df, station_numbers, batch)
        for dates, time_range_df in zip(date_ranges, time_range_dfs):
            changed_ranges = materialize_lookup(
                time_range_df.join(station_numbers.rows, "station_id")
            )
            readings = _readings_to_reprocess(
                state_table.read(dates, station_numbers), changed_ranges
            )
            affected_dates = alerts_table.dates_reaching(dates)
            stored_alerts = lookup_join(
                alerts_table.read(affected_dates),
                changed_ranges,
                ["station_id"],
                "left",
            ).drop(STATION_NUMBER)
            updated_alerts = _update_alerts(stored_alerts, readings, changed_ranges)
            alerts_table.replace(
                updated_alerts,
                affected_dates,
                Batch(f"{batch.writer}-{dates[0]}", batch.number),
            )

    return start(bike_counts, namespace, EMPTY_ALERTS_TABLE, process_batch, every)


def _changed_time_ranges(df: DataFrame) -> DataFrame:
    """Return each station's earliest and latest timestamp.

    Each task shuffles a row for nearly every station, so the input is coalesced to one partition per core.
    """
    bounds = (
        F.min(EXTRACTED_AT_COL).alias("changed_at"),
        F.max(EXTRACTED_AT_COL).alias("changed_until"),
    )
    return materialize(
        df.coalesce(get_parallelism(df.sparkSession))
        .groupBy("station_id")
        .agg(*bounds),
        "changes",
    )


def _readings_to_reprocess(status: DataFrame, changed_ranges: LookupTable) -> DataFrame:
    """Return each station's readings near a zero count, from ``changed_at`` to ``changed_until`` plus a margin."""

    def filter_to_reprocess_range(df: DataFrame) -> DataFrame:
        bounds = clock.add_seconds("changed_at", -_LOOK_BACK), clock.add_seconds(
            "changed_until", _LOOK_AHEAD
        )
        return lookup_join(
            df,
            changed_ranges,
            [STATION_NUMBER],
            condition=col(EXTRACTED_AT_COL).between(*bounds),
        ).select(*df.columns)

    join_inputs = status, filter_to_reprocess_range(status.filter(col(BIKES_COL) == 0))
    nearby_readings = get_readings_near_zeros(
        *(df.withColumnRenamed(STATION_NUMBER, "station_id") for df in join_inputs),
        [BIKES_COL],
    )
    return materialize(
        filter_to_reprocess_range(
            nearby_readings.withColumnsRenamed(
                {"station_id": STATION_NUMBER, BIKES_COL: "bikes"}
            )
        ),
        "readings",
    )


def _update_alerts(
    stored_alerts: DataFrame, readings: DataFrame, changed_ranges: LookupTable
) -> DataFrame:
    """Return the updated alerts, assuming a station's readings changed only from ``changed_at`` to ``changed_until``."""

    def is_affected(start_col: str) -> Column:
        ends_late_enough = basis.is_within_max_gap(col("last_at"), col("changed_at"))
        return (
            ends_late_enough
            & basis.is_within_max_gap(col("changed_until"), col(start_col))
        ).eqNullSafe(True)

    affected_alerts = stored_alerts.filter(is_affected("empty_since"))
    earlier_alerts = affected_alerts.filter(
        col("empty_since") < clock.add_seconds("changed_at", -_LOOK_BACK)
    ).select(
        "station_id", struct("empty_since", "alert_at", "last_at").alias("earlier")
    )
    later_alerts = affected_alerts.filter(
        col("last_at") > clock.add_seconds("changed_until", _LOOK_BACK)
    ).select(
        "station_id", struct("empty_since", "cleared_at", "last_at").alias("later")
    )
    overlaps_later_alert = (col("last_at") > col("changed_until")) & (
        col("last_at") >= col("later.empty_since")
    )
    last_at = when(overlaps_later_alert, col("later.last_at")).otherwise(col("last_at"))
    starts_before_change = col("started_at") < col("changed_at")
    earlier_alert = when(
        starts_before_change & (col("started_at") <= col("earlier.last_at")),
        col("earlier"),
    )
    due_at = clock.add_seconds("started_at", MIN_EMPTY_DURATION)
    zero_episodes = materialize(
        find_zero_episodes(
            readings, [STATION_NUMBER], "bikes", Shuffler.fitted(readings)
        ),
        "runs",
    )
    alerting_episodes = (
        lookup_join(zero_episodes, changed_ranges, [STATION_NUMBER])
        .filter(
            is_affected("started_at")
            & ((col("last_at") >= due_at) | starts_before_change)
        )
        .join(earlier_alerts, "station_id", "left")
        .join(later_alerts, "station_id", "left")
        .withColumns({"earlier": earlier_alert, "due_at": due_at})
        .filter(col("earlier").isNotNull() | (col("last_at") >= col("due_at")))
    )
    episodes = materialize(alerting_episodes, "episodes")
    # Within an episode, the first reading at or after due_at is at most MAX_READING_GAP later.
    zero_readings = readings.filter(col("bikes") == 0).select(
        STATION_NUMBER, EXTRACTED_AT_COL
    )
    alert_times = (
        band_join(
            zero_readings,
            episodes.select(STATION_NUMBER, "due_at"),
            STATION_NUMBER,
            EXTRACTED_AT_COL,
            "due_at",
            MAX_READING_GAP,
        )
        .filter(col(EXTRACTED_AT_COL) >= col("due_at"))
        .groupBy(STATION_NUMBER, "due_at")
        .agg(F.min(EXTRACTED_AT_COL).alias("raised_at"))
    )
    updated_alerts = episodes.join(
        alert_times, [STATION_NUMBER, "due_at"], "left"
    ).select(
        "station_id",
        coalesce("earlier.empty_since", "started_at").alias("empty_since"),
        coalesce("earlier.alert_at", "raised_at").alias("alert_at"),
        when(overlaps_later_alert, col("later.cleared_at"))
        .otherwise(col("recovered_at"))
        .alias("cleared_at"),
        last_at.alias("last_at"),
        clock.utc_date(last_at).alias("last_date"),
    )
    return updated_alerts.unionByName(
        stored_alerts.filter(~is_affected("empty_since")).drop(
            "changed_at", "changed_until"
        )
    )
