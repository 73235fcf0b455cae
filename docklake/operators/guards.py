"""Validation checks that a response must pass before any of its rows are stored."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    exists,
    expr,
    isnull,
    lit,
    map_filter,
    map_keys,
    try_variant_get,
    when,
)

from docklake.feeds import Feed
from docklake.functions.json import (
    matches_type,
    json_type,
    format_path,
    struct_at,
    variant_at,
)

TRANSPORT = "transport"
HTTP_STATUS = "http_status"
MALFORMED_JSON = "malformed_json"
MISSING_PATH = "missing_path"
TYPE_MISMATCH = "type_mismatch"
NULL_KEY = "null_key"


def delivery_failure() -> Column:
    """Return a response's transport or HTTP failure reason, or null if there is none. The body is not inspected."""
    return when(col("error").isNotNull(), TRANSPORT).when(
        col("http_status").between(400, 599), HTTP_STATUS
    )


def extract_raw_records(document: Column, feed: Feed) -> Column:
    """Return a variant document's records as an array of variants, or null if the records path is not an array."""
    return (
        variant_at(document, feed.records_at, "array<variant>")
        if feed.records_at
        else array(document)
    )


def missing_paths(document: Column, feed: Feed) -> Column:
    """Return the required paths missing from a variant document, in column order. A null leaf counts as present."""
    if feed.records_at:
        return array_compact(
            array(
                when(
                    extract_raw_records(document, feed).isNull(),
                    format_path(feed.records_at),
                )
            )
        )
    required_paths = lit(
        [format_path(field.path) for field in feed.fields if field.required]
    )
    return F.filter(
        required_paths, lambda path: get_variant_at_path(document, path).isNull()
    )


def type_mismatch_paths(record: Column, feed: Feed) -> Column:
    """Return the paths in a variant record whose values don't match their column types; ``$`` if it is not an object."""
    type_entries = ", ".join(
        f"'{format_path(field.path)}', '{field.data_type.typeName()}'"
        for field in feed.fields
    )
    field_mismatches = map_filter(
        expr(f"map({type_entries})"),
        lambda path, type_name: ~matches_type(
            get_variant_at_path(record, path), type_name
        ),
    )
    object_mismatches = [
        when(~json_type(record).isin("object", "null"), "$"),
        *(
            when(json_type(variant_at(record, path)) != "object", format_path(path))
            for path in feed.optional_objects
        ),
    ]
    return concat(array_compact(array(*object_mismatches)), map_keys(field_mismatches))


def get_variant_at_path(record: Column, path: Column) -> Column:
    """Return the variant at ``path``, given in the format used by `missing_paths` and `type_mismatch_paths`."""
    return try_variant_get(
        record, when(path == "$", path).otherwise(concat(lit("$."), path)), "variant"
    )


def has_null_key(document: Column, feed: Feed) -> Column:
    """Check a typed document for null records or keys. For feeds without a key, check for a null source site."""
    if feed.key is None:
        return isnull(feed.source.name)
    return exists(
        struct_at(document, feed.records_at), lambda record: record[feed.key].isNull()
    )
