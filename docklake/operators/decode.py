"""Decode responses into typed table rows, in batch or streaming mode, without shuffles or Python UDFs.

Each response is accepted or rejected as a whole, before its records are exploded. A valid body is parsed once,
directly into the feed's schema. A body is reparsed only if that parse is inconclusive, either to identify the exact
error or to preserve the original digits of a number sent in a string field.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    exists,
    expr,
    inline,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import MapType

from docklake.feeds import EXTRACTED_AT_COL, Feed, Field
from docklake.functions import json
from docklake.operators import guards


def decode(polls: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate each response, adding three columns.

    * ``reason``: the first failed validation check, or null if the response is accepted.
    * ``missing_paths``: the missing required paths; empty unless that is the rejection reason.
    * ``document``: the typed, nested content; null if the response is rejected.
    """
    json.allow_duplicate_json_keys(polls.sparkSession)
    decoded = polls
    for stage in _build_decode_stages(feed):
        decoded = decoded.select("*", *stage)
    return decoded.select(*polls.columns, "reason", "missing_paths", "document")


@cache
def _build_decode_stages(feed: Feed) -> tuple[list[Column], ...]:
    """Build the columns to add, in stages that depend on earlier ones. Cached because streams decode every micro-batch."""
    body = col("body")
    typed = col("_typed")
    raw = col("_raw")
    document = col("_document")
    delivery_failure = guards.delivery_failure()
    schema = feed.document_schema
    is_inconclusive = delivery_failure.isNull() & ~_is_provably_complete(
        typed, body, feed
    )
    string_keys = [
        field.path[-1] for field in feed.fields if _contains_string_type(field)
    ]
    needs_reparse = is_inconclusive | json.may_have_reformatted_numbers(
        body, typed, schema, string_keys
    )
    # A duplicate key whose earlier value has the wrong type fails the typed parse even though the document is valid.
    recovered = when(
        (size("_missing") == 0) & ~col("_misfits"),
        json.parse_struct_lenient(body, raw, schema),
    )
    missing = when(raw.isNotNull(), guards.missing_paths(raw, feed)).otherwise(array())
    has_type_mismatch = exists(
        guards.extract_raw_records(raw, feed),
        lambda record: size(guards.type_mismatch_paths(record, feed)) > 0,
    )
    content_failure = (
        when(is_inconclusive & raw.isNull(), guards.MALFORMED_JSON)
        .when(size("_missing") > 0, guards.MISSING_PATH)
        .when(col("_misfits"), guards.TYPE_MISMATCH)
        .when(
            guards.has_null_key(document, feed) | isnull("fetched_at"), guards.NULL_KEY
        )
    )
    result_sql = "struct(_reason AS reason, _missing AS missing_paths, if(_reason IS NULL, _document, null) AS document)"
    return (
        [
            when(delivery_failure.isNull(), json.parse_struct(body, schema)).alias(
                "_typed"
            )
        ],
        [when(needs_reparse, json.parse_variant(body)).alias("_raw")],
        [
            missing.alias("_missing"),
            (raw.isNotNull() & has_type_mismatch).alias("_misfits"),
        ],
        [coalesce(recovered, typed).alias("_document")],
        [coalesce(delivery_failure, content_failure).alias("_reason")],
        # A generator blocks predicate pushdown. With a plain projection, each pushed-down filter would reparse the body.
        [expr(f"inline(array({result_sql}))")],
    )


def _is_provably_complete(typed: Column, body: Column, feed: Feed) -> Column:
    """Check whether the typed parse alone proves nothing is missing. It cannot distinguish absent keys from nulls."""
    required_paths = (
        [feed.records_at]
        if feed.records_at
        else [field.path for field in feed.fields if field.required]
    )
    is_complete = typed.isNotNull()
    for path in required_paths:
        is_complete &= json.struct_at(typed, path).isNotNull()
    for path in feed.optional_objects:
        is_complete &= json.struct_at(typed, path).isNotNull() | ~body.contains("null")
    return is_complete


def filter_accepted(polls: DataFrame, feed: Feed) -> DataFrame:
    """Return the responses that pass validation, each with its parsed ``document``."""
    return decode(polls, feed).filter(col("reason").isNull())


def extract_records(feed: Feed) -> Column:
    """Return a decoded response's flat, typed records as an array, or null if it was rejected."""
    document = col("document")
    if feed.records_at:
        return json.struct_at(document, feed.records_at)
    flat_record = struct(
        *(
            json.struct_at(document, field.path).alias(field.name)
            for field in feed.fields
        )
    )
    return when(document.isNotNull(), array(flat_record))


def explode_records(
    decoded: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode accepted responses into one timestamped row per record, with the response columns in ``keep`` first."""
    keep = [*keep, feed.source.name] if feed.stores_source else keep
    map_cols = [
        field.name for field in feed.fields if isinstance(field.data_type, MapType)
    ]
    extracted_at = col("fetched_at").alias(EXTRACTED_AT_COL)
    if feed.added:
        added_cols = [field.name for field in feed.added]
        values = arrays_zip(
            extract_records(feed),
            *(_extract_added_field(col("_raw"), feed, field) for field in feed.added),
        )
        rows = decoded.withColumn("_raw", json.parse_variant(col("body")))
        rows = rows.select(
            *keep, extracted_at, inline(values).alias("_record", *added_cols)
        )
        rows = rows.select(*keep, "_record.*", EXTRACTED_AT_COL, *added_cols)
    else:
        rows = decoded.select(*keep, inline(extract_records(feed)), extracted_at)
    return rows.withColumns(
        {name: json.deduplicate_map_keys(col(name)) for name in map_cols}
    )


def _extract_added_field(raw: Column, feed: Feed, field: Field) -> Column:
    """Extract an added field from each record of ``raw``, the body parsed as a variant. Type mismatches become null."""

    def extract_value(record: Column, parsed: Column | None = None) -> Column:
        raw_value = json.variant_at(record, field.path)
        has_valid_type = raw_value.isNotNull() & json.matches_type(
            raw_value, lit(field.data_type.typeName())
        )
        return when(
            has_valid_type,
            (
                raw_value.try_cast(field.data_type)
                if parsed is None
                else json.struct_at(parsed, field.path)
            ),
        )

    raw_records = guards.extract_raw_records(raw, feed)
    if not _contains_string_type(field):
        return transform(raw_records, lambda record: extract_value(record))
    document = json.parse_struct_lenient(
        col("body"), raw, feed.document_schema_of(field)
    )
    parsed_records = (
        json.struct_at(document, feed.records_at)
        if feed.records_at
        else array(document)
    )
    return zip_with(raw_records, parsed_records, extract_value)


def _contains_string_type(field: Field) -> bool:
    return "string" in field.data_type.simpleString()


def decode_to_rows(polls: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Decode responses into the table rows that a load would append."""
    return explode_records(decode(polls, feed), feed, keep)
