"""Read, compact and archive a feed's raw rows across the live table, the compacted daily files and the archive."""

import hashlib
import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StringType, StructType

from docklake.feeds import EXTRACTED_AT_COL, Feed
from docklake.folders import Folder
from docklake.functions.clock import on_utc_dates, utc_date
from docklake.operators.rows import union_all
from docklake.sinks import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    AppendTable,
    Namespace,
    RawTable,
    ReplaceTable,
)
from docklake.sinks.raw import SNAPSHOT_DATE, with_origin

log = logging.getLogger(__name__)

ARCHIVE_SUFFIX = "archive"

_SOURCE_DIGEST_SCHEMA = StructType().add("digest", StringType())


class CompactionError(RuntimeError):
    """The compacted files failed row count verification. The table still points to its previous files."""


def compacted_table_name(feed: Feed) -> str:
    return f"{feed.table}_by_day"


def read_history(namespace: Namespace, feed: Feed) -> DataFrame:
    """Return all live and archived raw rows of a feed. Use this in jobs that need the full history.

    If the raw table is partitioned by date, each date is read from its compacted files instead of its many small
    files, unless new rows have arrived for that date since compaction.
    """
    tiers = _get_storage_tiers(namespace, feed)
    compacted_dates, stale_digests = _get_compaction_state(namespace, feed, tiers)
    if not compacted_dates:
        return union_all(tier.rows() for tier in tiers)
    compacted = (
        namespace.read(compacted_table_name(feed))
        .filter(col(SNAPSHOT_DATE).isin(compacted_dates))
        .drop(SNAPSHOT_DATE)
    )
    return union_all([*(tier.rows(list(stale_digests)) for tier in tiers), compacted])


def compact(
    history: DataFrame,
    feed: Feed,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Compact a raw history, or only the given UTC ``dates``, into a few large sorted files partitioned by date.

    All rows are preserved. The new files replace the previous ones only after their row counts are verified, so an
    interrupted run loses no data, and ``history`` may be the compacted table itself. Returns the compacted table.
    """
    if dates is not None:
        history = history.filter(on_utc_dates(EXTRACTED_AT_COL, dates))
    rows = history.withColumn(SNAPSHOT_DATE, utc_date(EXTRACTED_AT_COL))

    def verify_row_counts(written: DataFrame) -> None:
        count_deltas = rows.select(SNAPSHOT_DATE, lit(1).alias("rows")).union(
            written.select(SNAPSHOT_DATE, lit(-1))
        )
        if (
            mismatch := count_deltas.groupBy(SNAPSHOT_DATE)
            .agg(F.sum("rows").alias("lost"))
            .filter("lost != 0")
            .first()
        ):
            raise CompactionError(
                f"The files for {mismatch.snapshot_date} are off by {abs(mismatch.lost)} rows"
            )

    namespace = Namespace(history.sparkSession, catalog, schema)
    table = ReplaceTable(
        namespace, compacted_table_name(feed), rows.schema, SNAPSHOT_DATE
    )
    table.add_columns(map(with_origin, feed.added))
    table.replace(
        rows, dates, sort_by=[feed.subject, EXTRACTED_AT_COL], verify=verify_row_counts
    )
    return table.read()


def compact_raw_table(
    spark: SparkSession,
    feed: Feed,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    dates: list[date] | None = None,
) -> None:
    """Run `compact` on a schema's raw rows for `read_history`. If partitioned by date, skip unchanged dates."""
    namespace = Namespace(spark, catalog, schema)
    tiers = _get_storage_tiers(namespace, feed)
    # List the files before reading them, so a file that arrives in between makes its date stale and is not lost.
    _, stale_digests = _get_compaction_state(namespace, feed, tiers)
    if tiers[0].partition_by:
        dates = [day for day in stale_digests if dates is None or day in dates]
    compact(
        union_all(tier.rows(dates) for tier in tiers),
        tiers[0].feed,
        catalog,
        schema,
        dates,
    )
    if digests := [digest for day, digest in stale_digests.items() if day in dates]:
        digest_rows = spark.range(1, numPartitions=1).select(
            explode(lit(digests)).alias("digest")
        )
        AppendTable(
            namespace, f"{compacted_table_name(feed)}_sources", _SOURCE_DIGEST_SCHEMA
        ).append(digest_rows)


def expire(
    spark: SparkSession,
    feed: Feed,
    keep_dates: int,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
) -> list[date]:
    """Retain the last ``keep_dates`` UTC dates in a raw table, archive older rows, and return the archived dates.

    The table must be partitioned by date. Whole files are moved, so each row is always in one of the two tables,
    a rerun after an interruption moves the remaining files, and late-arriving rows are added to their date's
    archived partition.
    """
    live = RawTable(Namespace(spark, catalog, schema), feed)
    if keep_dates < 1 or not live.partition_by:
        raise ValueError(
            f"{live.name} must keep at least one date and have date partitions; 'migrate' can add them"
        )
    files_by_date = _list_files_by_date([live])
    expired = sorted(
        day
        for day in files_by_date
        if day <= max(files_by_date) - timedelta(keep_dates)
    )
    archive = live.sibling(ARCHIVE_SUFFIX)
    archive.add_columns(map(with_origin, live.feed.added))
    live.hand_over([f"{SNAPSHOT_DATE}={day}" for day in expired], archive)
    log.info("%s: %d dates moved to %s", live.name, len(expired), archive.name)
    return expired


def _get_storage_tiers(namespace: Namespace, feed: Feed) -> list[RawTable]:
    live = RawTable(namespace, feed)
    archive_name = f"{feed.table}_{ARCHIVE_SUFFIX}"
    # Also check the filesystem: a session-scoped catalog does not list an archive created by an earlier session.
    has_archive = namespace.has(archive_name) or Folder(
        namespace.spark, namespace.location
    ).glob(archive_name)
    return [live, live.sibling(ARCHIVE_SUFFIX)] if has_archive else [live]


def _list_files_by_date(tiers: list[RawTable]) -> dict[date, list[str]]:
    files = defaultdict(list)
    for path in (
        path for tier in tiers if tier.partition_by for path in tier.read().inputFiles()
    ):
        day, name = re.search(rf"{SNAPSHOT_DATE}=([^/]+)/([^/]+)$", path).groups()
        files[date.fromisoformat(day)].append(name)
    return files


def _get_compaction_state(
    namespace: Namespace, feed: Feed, tiers: list[RawTable]
) -> tuple[list[date], dict[date, str]]:
    """Return the dates whose files are unchanged since compaction, and a file listing digest for every other date."""
    sources_table = f"{compacted_table_name(feed)}_sources"
    compacted_digests = (
        {row.digest for row in namespace.read(sources_table).collect()}
        if namespace.has(sources_table)
        else set()
    )
    listings = {
        day: "/".join([str(day), *sorted(names)])
        for day, names in _list_files_by_date(tiers).items()
    }
    digests = {
        day: hashlib.sha256(listing.encode()).hexdigest()
        for day, listing in listings.items()
    }
    stale_digests = {
        day: digest
        for day, digest in digests.items()
        if digest not in compacted_digests
    }
    return sorted(digests.keys() - stale_digests.keys()), stale_digests
