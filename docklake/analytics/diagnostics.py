"""Diagnostics for each decoding step, for debugging rejected polls and null columns.

Reports take responses keyed by feed and expose the polled system or site as ``source_id``. Duplicate deliveries
are counted once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    col,
    explode,
    is_variant_null,
    octet_length,
    posexplode,
    size,
    when,
)

from docklake.analytics.feed_health import summarize_feeds
from docklake.feeds import EXTRACTED_AT_COL, WEATHER, Feed
from docklake.functions import json
from docklake.operators import guards
from docklake.operators.decode import filter_accepted, decode, extract_records


def _poll_columns(feed: Feed) -> list[Column]:
    return [
        col("poll_id"),
        col(feed.source.name).cast("string").alias("source_id"),
        col("fetched_at"),
    ]


def _get_rejected_records(polls: DataFrame, feed: Feed, *reasons: str) -> DataFrame:
    """Return the raw records, with zero-based indexes, of polls rejected for any of ``reasons``."""
    raw_records = guards.extract_raw_records(json.parse_variant(col("body")), feed)
    rejected_polls = decode(polls, feed).filter(col("reason").isin(*reasons))
    return rejected_polls.select(
        *_poll_columns(feed), posexplode(raw_records).alias("record_index", "record")
    )


def failed_deliveries(polls: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find polls with no response or an HTTP error status, without reading response bodies."""

    def find_in_feed(responses: DataFrame, feed: Feed) -> DataFrame:
        outcomes = responses.select(
            *_poll_columns(feed),
            guards.delivery_failure().alias("reason"),
            "http_status",
            "error",
        )
        return outcomes.filter(col("reason").isNotNull())

    return summarize_feeds(polls, find_in_feed).distinct()


def get_body_types(polls: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each successful response's body size and JSON type (null unless the body is exactly one JSON value)."""

    def describe_bodies(responses: DataFrame, feed: Feed) -> DataFrame:
        json.allow_duplicate_json_keys(responses.sparkSession)
        return responses.filter(guards.delivery_failure().isNull()).select(
            *_poll_columns(feed),
            octet_length("body").alias("body_bytes"),
            json.json_type(json.parse_variant(col("body"))).alias("json_type"),
        )

    return summarize_feeds(polls, describe_bodies).distinct()


def find_missing_paths(polls: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row for each required path missing from a well-formed response."""

    def find_in_feed(responses: DataFrame, feed: Feed) -> DataFrame:
        return decode(responses, feed).select(
            *_poll_columns(feed), explode("missing_paths").alias("path")
        )

    return summarize_feeds(polls, find_in_feed).distinct()


def find_type_mismatches(polls: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the record index, path and JSON type of each value that caused a type mismatch rejection."""

    def find_in_feed(responses: DataFrame, feed: Feed) -> DataFrame:
        return (
            _get_rejected_records(responses, feed, guards.TYPE_MISMATCH)
            .withColumn(
                "path", explode(guards.type_mismatch_paths(col("record"), feed))
            )
            .withColumn(
                "json_type",
                json.json_type(guards.get_variant_at_path(col("record"), col("path"))),
            )
            .drop("record")
        )

    return summarize_feeds(polls, find_in_feed).distinct()


def find_records_missing_keys(polls: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find records whose missing key caused a poll rejection, labelled 'null_record', 'absent_key' or 'null_key'."""

    def find_in_feed(responses: DataFrame, feed: Feed) -> DataFrame:
        key = json.variant_at(col("record"), (feed.key,))
        problem = (
            when(is_variant_null("record"), "null_record")
            .when(key.isNull(), "absent_key")
            .when(is_variant_null(key), "null_key")
        )
        labelled_records = _get_rejected_records(
            responses, feed, guards.NULL_KEY
        ).withColumn("problem", problem)
        return labelled_records.filter(col("problem").isNotNull()).drop("record")

    return summarize_feeds(polls, find_in_feed).distinct()


def recover_valid_rows(polls: DataFrame, feed: Feed) -> DataFrame:
    """Recover valid bike feed rows that were rejected only because another record in the same poll was invalid.

    Loads reject the entire poll, since a partial snapshot looks like missing stations. These rows can backfill the gap.
    """
    body = col("body")
    raw = col("raw")
    dedup_keys = ["poll_id", "record_index"]
    typed_records = json.struct_at(
        json.parse_struct_lenient(body, raw, feed.document_schema), feed.records_at
    )
    zipped_records = arrays_zip(
        typed_records.alias("typed"), guards.extract_raw_records(raw, feed).alias("raw")
    )
    return (
        decode(polls, feed)
        .filter(col("reason").isin(guards.TYPE_MISMATCH, guards.NULL_KEY))
        .withColumn("raw", json.parse_variant(body))
        .select(
            "poll_id",
            "fetched_at",
            posexplode(zipped_records).alias("record_index", "record"),
        )
        .filter(size(guards.type_mismatch_paths(col("record.raw"), feed)) == 0)
        .select(
            *dedup_keys, "record.typed.*", col("fetched_at").alias(EXTRACTED_AT_COL)
        )
        .filter(col(feed.key).isNotNull())
        .dropDuplicates(dedup_keys)
    )


def compute_column_completeness(polls: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count accepted records and non-null values per feed and declared field."""

    def count_non_nulls(responses: DataFrame, feed: Feed) -> DataFrame:
        field_names = feed.record_schema.names
        non_null_counts = [
            size(array_compact(col("records")[name])).alias(name)
            for name in field_names
        ]
        counts_per_poll = (
            filter_accepted(responses, feed)
            .select("poll_id", extract_records(feed).alias("records"))
            .select("poll_id", size("records").alias("records"), *non_null_counts)
            .distinct()
        )
        return counts_per_poll.unpivot("records", field_names, "column_name", "filled")

    return (
        summarize_feeds(polls, count_non_nulls)
        .groupBy("feed", "column_name")
        .agg(F.sum("records").alias("records"), F.sum("filled").alias("filled"))
    )


def get_poll_snapshots(polls: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each accepted poll's extraction timestamp and row count, for tracing a raw row back to its poll."""

    def describe_snapshots(responses: DataFrame, feed: Feed) -> DataFrame:
        return filter_accepted(responses, feed).select(
            *_poll_columns(feed), size(extract_records(feed)).alias("row_count")
        )

    return (
        summarize_feeds(polls, describe_snapshots)
        .withColumnRenamed("fetched_at", EXTRACTED_AT_COL)
        .distinct()
    )


def get_record_positions(polls: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each accepted record's id and zero-based index in its response array."""

    def explode_record_ids(responses: DataFrame, feed: Feed) -> DataFrame:
        ids = posexplode(extract_records(feed)[feed.key]).alias(
            "record_index", "record_id"
        )
        return decode(responses, feed).select("poll_id", ids)

    return summarize_feeds(polls, explode_record_ids).distinct()


def explode_weather_conditions(weather_polls: DataFrame) -> DataFrame:
    """Return one row per condition in the accepted weather responses; the flattened table keeps only index 0."""
    return (
        filter_accepted(weather_polls, WEATHER)
        .select(
            "*", posexplode("document.weather").alias("condition_index", "condition")
        )
        .select(
            "poll_id",
            "condition_index",
            "region_id",
            col("condition.main").alias("weather_main"),
            col("condition.description").alias("weather_description"),
            col("fetched_at").alias(EXTRACTED_AT_COL),
        )
        .distinct()
    )
