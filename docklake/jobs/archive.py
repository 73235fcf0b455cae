"""Archive the raw responses of all feeds so that any load can be replayed."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, octet_length
from pyspark.sql.types import DateType, StringType, StructType

from docklake.feeds import ALL_FEEDS, Feed
from docklake.functions.clock import utc_date
from docklake.operators.rows import union_all
from docklake.sinks import DEFAULT_CATALOG, DEFAULT_SCHEMA, AppendTable, Namespace

ARCHIVE_TABLE = "poll_archive"

_PARTITION_COLUMNS = ["feed", "fetch_date"]
_SOURCE_COLUMNS = {feed.source.name: feed.source.data_type for feed in ALL_FEEDS}


def get_archive_table(namespace: Namespace) -> AppendTable:
    """Return the archive table, which has the response columns of all feeds. A feed's unused source column is null."""
    fields_by_name = {
        field.name: field for feed in ALL_FEEDS for field in feed.poll_schema
    }
    schema = (
        StructType(list(fields_by_name.values()))
        .add("feed", StringType())
        .add("fetch_date", DateType())
    )
    return AppendTable(namespace, ARCHIVE_TABLE, schema, _PARTITION_COLUMNS)


def archive_polls(
    polls: Mapping[Feed, DataFrame],
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
) -> int:
    """Append new polls, including failed ones, to the archive, partitioned by feed and UTC date.

    Idempotent: each poll is stored once, unmodified, despite duplicate input or job restarts. Returns the number of
    polls added.
    """

    def to_archive_rows(responses: DataFrame, feed: Feed) -> DataFrame:
        null_columns = {
            name: lit(None).cast(data_type)
            for name, data_type in _SOURCE_COLUMNS.items()
            if name != feed.source.name
        }
        partition_columns = {
            "feed": lit(feed.name),
            "fetch_date": utc_date("fetched_at"),
        }
        return responses.select(*feed.poll_schema.names).withColumns(
            {**null_columns, **partition_columns}
        )

    incoming_df = union_all(
        to_archive_rows(responses, feed) for feed, responses in polls.items()
    )
    archive_table = get_archive_table(
        Namespace(incoming_df.sparkSession, catalog, schema)
    )
    return archive_table.append_missing(incoming_df, ["feed", "poll_id", "fetched_at"])


def read_archived_polls(
    archive_df: DataFrame, feed: Feed, dates: Collection[date] | None = None
) -> DataFrame:
    """Return a feed's responses for replay, optionally filtered by UTC date. Only matching partitions are read."""
    if dates is not None:
        archive_df = archive_df.filter(col("fetch_date").isin(list(dates)))
    return archive_df.filter(col("feed") == feed.name).select(*feed.poll_schema.names)


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Count polls, null bodies, empty bodies and total body bytes per archive partition."""
    return archive_df.groupBy(*_PARTITION_COLUMNS).agg(
        count("*").alias("polls"),
        count_if(col("body").isNull()).alias("null_bodies"),
        count_if(col("body") == "").alias("empty_bodies"),
        F.sum(coalesce(octet_length("body"), lit(0))).alias("body_bytes"),
    )
