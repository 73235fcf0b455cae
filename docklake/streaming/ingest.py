"""Load landed responses into the raw tables exactly once, regardless of late arrivals or interrupted runs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docklake.concurrency import run_concurrently
from docklake.feeds import DAILY_FEEDS, TEN_MINUTE_FEEDS, Feed
from docklake.jobs.load import LoadReport, load_into
from docklake.jobs.polling import get_landing_table
from docklake.sinks import DEFAULT_CATALOG, DEFAULT_SCHEMA, Batch, Namespace, RawTable
from docklake.streaming.runner import TEN_MINUTES, read_table_stream, start


def start_ingest(
    namespace: Namespace,
    feed: Feed,
    every: str | None = TEN_MINUTES,
    on_load: Callable[[LoadReport], None] = lambda report: None,
) -> StreamingQuery:
    """Start ingesting one feed's landing table, with the same rules as `docklake.jobs.load.load_feed`."""
    RawTable(
        namespace, feed
    )  # Create the table so it can be queried before the first response arrives.

    def process_batch(polls: DataFrame, batch: Batch) -> None:
        on_load(load_into(namespace, polls, feed, batch=batch))

    return start(
        read_table_stream(get_landing_table(namespace, feed)),
        namespace,
        f"ingest_{feed.name}",
        process_batch,
        every,
    )


def run_ingest(
    namespace: Namespace, feeds: Sequence[Feed], every: str | None
) -> list[LoadReport]:
    """Run one stream per feed until all terminate, and return their load reports. Streams fail independently."""

    def ingest_feed(feed: Feed) -> LoadReport:
        reports: list[LoadReport] = []
        start_ingest(namespace, feed, every, reports.append).awaitTermination()
        return LoadReport(
            feed.name,
            sum(x.rows_appended for x in reports),
            sum(x.polls_rejected for x in reports),
        )

    return list(
        run_concurrently(
            namespace.spark, {feed.name: partial(ingest_feed, feed) for feed in feeds}
        ).values()
    )


def ten_minute_job(
    spark: SparkSession,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    every: str | None = TEN_MINUTES,
) -> list[LoadReport]:
    """Continuously load status and weather responses as they land."""
    return run_ingest(Namespace(spark, catalog, schema), TEN_MINUTE_FEEDS, every)


def daily_job(
    spark: SparkSession, catalog: str = DEFAULT_CATALOG, schema: str = DEFAULT_SCHEMA
) -> list[LoadReport]:
    """Load the station and region responses that have landed since the last run, then stop."""
    return run_ingest(Namespace(spark, catalog, schema), DAILY_FEEDS, every=None)
