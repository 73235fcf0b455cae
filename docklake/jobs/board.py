"""Publish a board of current bike availability and weather per region from the raw responses of all four feeds."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from docklake.analytics import regions
from docklake.analytics.basis import BIKES_COL
from docklake.concurrency import run_concurrently
from docklake.feeds import REGIONS, EXTRACTED_AT_COL, STATIONS, STATUS, WEATHER, Feed
from docklake.jobs.load import load_feeds
from docklake.operators.rows import latest_row_per_key
from docklake.sinks import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    Batch,
    Namespace,
    RawTable,
    ReplaceTable,
)
from docklake.streaming.runner import read_table_stream, start

BOARD_TABLE = "region_board"

# Columns the board uses from each feed's latest rows, in tie-breaking order.
_BOARD_COLUMNS_BY_FEED = {
    STATUS: [BIKES_COL],
    STATIONS: ["capacity", "region_id"],
    REGIONS: ["name"],
    WEATHER: ["temp"],
}


def refresh_board(
    polls: Mapping[Feed, DataFrame],
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Load the responses, rebuild the board from the raw tables, replace it atomically, and return it.

    The latest row per station and region is persisted, so each refresh reads only newly appended raw rows.
    """
    load_feeds(polls, catalog, schema)
    namespace = Namespace(next(iter(polls.values())).sparkSession, catalog, schema)
    latest_by_feed = run_concurrently(
        namespace.spark,
        {
            feed.name: partial(_refresh_latest_rows, namespace, feed)
            for feed in _BOARD_COLUMNS_BY_FEED
        },
    )
    board_df = regions.build_region_board(*latest_by_feed.values())
    table = ReplaceTable(namespace, BOARD_TABLE, board_df.schema)
    table.replace(board_df)
    return table.read()


def _refresh_latest_rows(namespace: Namespace, feed: Feed) -> DataFrame:
    table_name = f"{BOARD_TABLE}_newest_{feed.name}"
    raw_stream = read_table_stream(RawTable(namespace, feed)).select(
        feed.subject, EXTRACTED_AT_COL, *_BOARD_COLUMNS_BY_FEED[feed]
    )
    table = ReplaceTable(namespace, table_name, raw_stream.schema)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.replace(
            latest_row_per_key(
                batch_df.unionByName(table.read()),
                feed.subject,
                _BOARD_COLUMNS_BY_FEED[feed],
            ),
            batch=batch,
        )

    start(
        raw_stream, namespace, table_name, upsert_batch, every=None
    ).awaitTermination()
    return table.read()
