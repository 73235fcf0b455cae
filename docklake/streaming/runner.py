"""Start streaming queries that update tables with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docklake.scratch import discarding_intermediates
from docklake.session import get_parallelism
from docklake.sinks import AppendTable, Batch, Namespace
from docklake.sources.dataset import file_stream_reader

TEN_MINUTES = "10 minutes"
"""The default trigger interval (``every``). With ``every=None`` a job processes the available data and stops."""


def start(
    stream_df: DataFrame,
    namespace: Namespace,
    job_name: str,
    process_batch: Callable[[DataFrame, Batch], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch. On restart, an interrupted one is replayed with the same `Batch`.

    The checkpoint is stored alongside the schema's tables, so that they are retained, copied and dropped together.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = namespace.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with discarding_intermediates():
            process_batch(batch_df, Batch(query_id, batch_id))

    writer = stream_df.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", f"{namespace.location}/_progress/{job_name}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.queryName(f"{namespace.name}.{job_name}").start()


def read_table_stream(
    table: AppendTable, max_bytes_per_core: int = 64 * 2**20
) -> DataFrame:
    """Read an append-only table as a stream, splitting any backlog into micro-batches sized for the cluster."""
    max_bytes = max_bytes_per_core * get_parallelism(table.spark)
    return (
        file_stream_reader(table.spark)
        .option("maxBytesPerTrigger", max_bytes)
        .table(table.name)
    )
