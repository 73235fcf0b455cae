"""Backfill gaps in the raw tables without duplicating snapshots."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, count_if, lit, when

from docklake.feeds import EXTRACTED_AT_COL, Feed
from docklake.functions.clock import on_utc_dates, utc_date
from docklake.jobs.history import read_history
from docklake.jobs.load import quarantine_rejected_polls
from docklake.operators.decode import decode, decode_to_rows, explode_records
from docklake.operators.rows import union_all
from docklake.operators.skew import lookup_join, materialize_lookup
from docklake.scratch import materialize_with_count
from docklake.sinks import DEFAULT_CATALOG, DEFAULT_SCHEMA, Namespace, RawTable

log = logging.getLogger(__name__)


def _flag_existing_rows(
    rows: DataFrame, polls: DataFrame, history: DataFrame, feed: Feed
) -> DataFrame:
    """Add ``known`` to rows decoded from ``polls``: true if their id and timestamp exist in the history, else null."""
    join_keys = [feed.subject, EXTRACTED_AT_COL]
    timestamps = materialize_lookup(
        polls.select(col("fetched_at").alias(EXTRACTED_AT_COL)).distinct()
    )
    # Prune the history scan by date, then filter by poll timestamp to reduce the rows to aggregate.
    dates = timestamps.rows.agg(collect_set(utc_date(EXTRACTED_AT_COL))).first()[0]
    existing_keys = lookup_join(
        history.filter(on_utc_dates(EXTRACTED_AT_COL, dates)).select(*join_keys),
        timestamps,
        [EXTRACTED_AT_COL],
    )
    return rows.join(
        existing_keys.distinct().withColumn("known", lit(True)), join_keys, "left"
    )


def audit_polls(
    polls: Mapping[Feed, DataFrame], histories: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Classify each loadable poll as 'new', 'stored' or 'partly_stored' by comparing its rows with the history.

    Loads do not deduplicate, so use `backfill` for any poll that is not new.
    """

    def audit_feed(feed: Feed) -> DataFrame:
        incoming_keys = (
            decode_to_rows(polls[feed], feed, keep=["poll_id"])
            .select("poll_id", feed.subject, EXTRACTED_AT_COL)
            .distinct()
        )
        return (
            _flag_existing_rows(incoming_keys, polls[feed], histories[feed], feed)
            .groupBy(
                lit(feed.name).alias("feed"),
                "poll_id",
                col(EXTRACTED_AT_COL).alias("fetched_at"),
            )
            .agg(count("*").alias("ids"), count("known").alias("stored_ids"))
        )

    stored_count = col("stored_ids")
    state = (
        when(stored_count == 0, "new")
        .when(stored_count == col("ids"), "stored")
        .otherwise("partly_stored")
    )
    return union_all(map(audit_feed, polls)).withColumn("state", state)


def backfill(
    polls: DataFrame,
    feed: Feed,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Replay responses into the raw table, appending only rows whose id and timestamp are not already stored.

    Polls are deduplicated. A rerun, including after an interruption, adds only the rows still missing. Returns
    ``rows_added`` and ``rows_skipped`` per UTC ``snapshot_date``.
    """
    namespace = Namespace(polls.sparkSession, catalog, schema)
    table = RawTable(namespace, feed)
    is_new = col("known").isNull()
    decoded = decode(polls, feed)
    quarantine_rejected_polls(decoded, feed, namespace)
    candidates = explode_records(
        decoded.dropDuplicates(["poll_id", "fetched_at"]), table.feed
    )
    flagged = _flag_existing_rows(
        candidates, polls, read_history(namespace, feed), feed
    )
    flagged, missing_count = materialize_with_count(flagged, "backfill", is_new)

    if missing_count:
        # Write each key to a single file. Otherwise a partial write could make a rerun skip the key's remaining rows.
        table.append(
            flagged.filter(is_new)
            .drop("known")
            .repartition(feed.subject, EXTRACTED_AT_COL)
        )
    log.info("%s: %d missing rows added", table.name, missing_count)
    return flagged.groupBy(utc_date(EXTRACTED_AT_COL).alias("snapshot_date")).agg(
        count_if(is_new).alias("rows_added"), count_if(~is_new).alias("rows_skipped")
    )
