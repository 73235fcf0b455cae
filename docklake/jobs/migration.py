"""Import external raw rows, migrate raw tables to another format, and add columns to them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct, when

from docklake.feeds import EXTRACTED_AT_COL, Feed, Field
from docklake.operators.decode import decode_to_rows
from docklake.operators.rows import comparable_columns, rows_differing
from docklake.operators.skew import materialize_lookup, bloom_filter_join
from docklake.sinks import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    AppendTable,
    Layout,
    Namespace,
    RawTable,
)
from docklake.sinks.tables import validate_schema


class RejectedRowsError(ValueError):
    """A strict import encountered rows with a null id or timestamp."""


class CopyVerificationError(RuntimeError):
    """The rows read back from a copy do not match the source."""


@dataclass(frozen=True)
class ImportReport:
    """Counts of imported and rejected rows for one import, including duplicates."""

    rows_imported: int
    rows_refused: int


@dataclass(frozen=True)
class CopyReport:
    """Counts of the rows read back from a copy and of the unmatched rows between the copy and its source."""

    rows_copied: int
    rows_differing: int


def rejected_rows_table_name(feed: Feed) -> str:
    """Return the name of the table of rows rejected by imports, each with its ``reason``."""
    return f"{feed.table}_quarantine"


def import_history(
    rows: DataFrame,
    feed: Feed,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    strict: bool = False,
    layout: Layout = Layout(),
) -> ImportReport:
    """Append rows that were loaded elsewhere, such as in another environment, unchanged.

    The rows must match the table schema. A row with a null id is quarantined as 'null_key', and one with a null
    timestamp as 'null_stamp'; if ``strict``, either raises `RejectedRowsError` and nothing is written.
    """
    namespace = Namespace(rows.sparkSession, catalog, schema, layout=layout)
    expected_schema = (
        RawTable(namespace, feed).rows().schema
        if namespace.has(feed.table)
        else feed.table_schema
    )
    validate_schema(rows, expected_schema, feed.table)
    reason = when(isnull(feed.subject), "null_key").when(
        isnull(EXTRACTED_AT_COL), "null_stamp"
    )
    rejected = rows.filter(isnull(feed.subject) | isnull(EXTRACTED_AT_COL)).withColumn(
        "reason", reason
    )
    if strict and not rejected.isEmpty():
        raise RejectedRowsError(
            f"Some rows for {feed.table} lack their {feed.subject} or {EXTRACTED_AT_COL}"
        )
    quarantine = AppendTable(
        namespace, rejected_rows_table_name(feed), rejected.schema, managed=True
    )
    quarantine.add_columns(rejected.schema)
    rejected_count = quarantine.append(rejected)
    return ImportReport(
        RawTable(namespace, feed).append(
            rows.dropna(subset=[feed.subject, EXTRACTED_AT_COL])
        ),
        rejected_count,
    )


def migrate(
    source: DataFrame,
    feed: Feed,
    layout: Layout,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
) -> CopyReport:
    """Copy a raw history into a new managed table, and verify it row by row.

    The source is not modified. The copy is staged and renamed only after verification, so no load can reach it earlier.
    """
    namespace = Namespace(source.sparkSession, catalog, schema, layout=layout)
    if namespace.has(feed.table):
        raise ValueError(f"{namespace.qualify(feed.table)} exists already")
    staging = RawTable(
        namespace, replace(feed, table=f"{feed.table}_draft_{uuid4().hex[:8]}")
    )
    staging.append(source)
    report = CopyReport(
        staging.rows().count(), rows_differing(source, staging.rows(), feed.subject)
    )
    if report.rows_differing:
        raise CopyVerificationError(
            f"{staging.name} differs from its source in {report.rows_differing} rows"
        )
    staging.take_the_name(feed.table)
    return report


def add_fields(
    polls: DataFrame,
    feed: Feed,
    fields: Sequence[Field],
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Add columns for ``fields`` that earlier loads dropped, backfill them from ``polls``, and return the raw table.

    Each stored row gets the maximum value among the records that match it on the original columns. Later loads
    populate the new columns automatically, and existing fields are skipped. The table is rewritten through a staging
    table, so pause its loads and restart its downstream streams from scratch.
    """
    namespace = Namespace(polls.sparkSession, catalog, schema)
    table = RawTable(namespace, feed)
    stored = table.rows()
    new_fields = tuple(field for field in fields if field.name not in stored.columns)
    if not new_fields:
        return stored

    # Wrap the original columns in a struct to make the join null-safe.
    join_key = struct(*comparable_columns(feed.table_schema)).alias("_old")
    decoded = decode_to_rows(polls, replace(feed, added=new_fields)).dropna(
        how="all", subset=[field.name for field in new_fields]
    )
    max_values = decoded.groupBy(join_key).agg(
        *(F.max(field.name).alias(field.name) for field in new_fields)
    )
    backfilled = bloom_filter_join(
        stored.select("*", join_key), materialize_lookup(max_values), ["_old"], "left"
    ).drop("_old")
    staging = table.sibling(f"draft_{uuid4().hex[:8]}", new_fields)
    if staging.append(backfilled) != table.read().count():
        raise CopyVerificationError(
            f"{table.name} has changed while {staging.name} was written"
        )
    staging.take_the_name(feed.table)
    return RawTable(namespace, feed).rows()
