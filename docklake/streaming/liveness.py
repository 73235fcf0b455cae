"""Detect stations that have dropped out of the status feed, which can only be inferred from missing rows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from docklake.feeds import EXTRACTED_AT_COL
from docklake.functions.clock import (
    DAY,
    HOUR,
    SLOT,
    period_index,
    add_seconds,
    truncate_to_period,
    utc_date,
)
from docklake.scratch import materialize, materialize_with_metric
from docklake.sinks import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    Batch,
    Namespace,
    ReplaceTable,
)
from docklake.streaming.runner import TEN_MINUTES, start
from docklake.streaming.spans import SpanTable, dates_within, with_session

SILENCE_ALERTS_TABLE = "station_silence_alerts"


def start_silence_alerts(
    status: DataFrame,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    every: str | None = TEN_MINUTES,
    silence: int = HOUR,
    patience: int = 2 * SLOT,
) -> StreamingQuery:
    """Raise an alert whenever a station has no row in the slots starting within ``silence`` seconds of its last row.

    Other stations' rows advance event time: the alert is emitted once it is ``patience`` seconds past ``silent_until``,
    the last of those slots. Each station's activity spans are kept in a state table, so a late row can shorten, split
    or retract an alert, and the result is independent of arrival order and micro-batch boundaries.
    """
    namespace = Namespace(status.sparkSession, catalog, schema)
    heartbeats = status.select(
        "station_id",
        *(col(EXTRACTED_AT_COL).alias(name) for name in ("first_seen", "last_seen")),
    )
    heartbeats = heartbeats.withColumn("last_date", utc_date("last_seen"))
    silent_until = add_seconds(truncate_to_period("last_seen", SLOT), silence)
    alert_cols = [
        "station_id",
        "last_seen",
        silent_until.alias("silent_until"),
        "last_date",
    ]
    spans_table = SpanTable(
        namespace, f"{SILENCE_ALERTS_TABLE}_spans", heartbeats.schema, "first_seen"
    )
    alerts_table = ReplaceTable(
        namespace,
        SILENCE_ALERTS_TABLE,
        heartbeats.select(alert_cols).schema,
        "last_date",
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_spans = materialize(
            _merge_session_spans(
                batch_df.withColumn(
                    "session",
                    period_index(truncate_to_period("last_seen", SLOT), silence),
                )
            ),
            "heard",
        )
        affected_dates = set(
            spans_table.dates_reaching(
                dates_within(new_spans, "last_seen", 2 * (silence + SLOT))
            )
        )
        if latest_date := spans_table.last_date():
            # Any batch may advance event time enough to time out recently ended spans, so always recheck them.
            affected_dates |= {
                latest_date - timedelta(days_back)
                for days_back in range((silence + patience + SLOT) // DAY + 2)
            }
        combined_spans = new_spans.unionByName(spans_table.read(sorted(affected_dates)))
        merged_spans = _merge_session_spans(
            with_session(
                combined_spans, truncate_to_period("first_seen", SLOT), silent_until
            )
        )
        merged_spans, last_slot = materialize_with_metric(
            merged_spans, "heard", F.max(period_index("last_seen", SLOT))
        )
        is_due = unix_seconds(silent_until) + patience <= (last_slot or 0) * SLOT
        # Write alerts first: as long as the spans are unchanged, a replayed batch selects the same partitions.
        alerts_table.replace(
            merged_spans.filter(is_due).select(alert_cols), affected_dates, batch
        )
        spans_table.replace(merged_spans, sorted(affected_dates), batch)

    return start(heartbeats, namespace, SILENCE_ALERTS_TABLE, process_batch, every)


def _merge_session_spans(spans: DataFrame) -> DataFrame:
    end_aggs = (F.max(name).alias(name) for name in ("last_seen", "last_date"))
    return (
        spans.groupBy("station_id", "session")
        .agg(F.min("first_seen").alias("first_seen"), *end_aggs)
        .drop("session")
    )
