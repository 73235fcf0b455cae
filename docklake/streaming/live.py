"""Poll live endpoints on a stream's trigger and land the responses for the ingest job."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docklake.feeds import Feed
from docklake.jobs.polling import Poller, get_landing_table
from docklake.sinks import DEFAULT_CATALOG, DEFAULT_SCHEMA, Batch, Namespace
from docklake.streaming.runner import TEN_MINUTES, start


def start_polling(
    poller: Poller,
    feed: Feed,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    every: str | None = TEN_MINUTES,
) -> StreamingQuery:
    """Poll one feed for every system or site on each trigger, or just once with ``every=None``.

    The stream only provides a tick; the requests run on the executors. Ticks missed during downtime are not
    backfilled, since a live feed has no history, and a tick already written is not polled again after a restart.
    """
    spark = poller.responses(feed).sparkSession
    namespace = Namespace(spark, catalog, schema)
    landing_table = get_landing_table(namespace, feed)

    def poll_feed(_tick: DataFrame, batch: Batch) -> None:
        landing_table.append(poller.responses(feed), batch)

    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start(ticks, namespace, f"poll_{feed.name}", poll_feed, every)
