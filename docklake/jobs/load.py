"""Load responses into the append-only raw tables and quarantine those that cannot be loaded."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import ArrayType, StringType

from docklake.concurrency import run_concurrently
from docklake.feeds import Feed
from docklake.operators.decode import decode, explode_records
from docklake.sinks import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    AppendTable,
    Batch,
    Layout,
    Namespace,
    RawTable,
)

log = logging.getLogger(__name__)

_NUM_BUCKETS = 2**14
_BUCKET_EXPR = f"pmod(xxhash64(poll_id), {_NUM_BUCKETS})"


class RejectedPollError(ValueError):
    """A strict load encountered a response that cannot be loaded."""


@dataclass(frozen=True)
class LoadReport:
    """Counts of appended rows and rejected polls for one load, including duplicate deliveries."""

    feed: str
    rows_appended: int
    polls_rejected: int


def quarantine_table_name(feed: Feed) -> str:
    """Return the name of a feed's quarantine table: all response columns, plus ``reason`` and ``missing_paths``."""
    return f"{feed.polls_table}_quarantine"


def _quarantine(namespace: Namespace, feed: Feed) -> AppendTable:
    schema = feed.poll_schema.add("reason", StringType()).add(
        "missing_paths", ArrayType(StringType())
    )
    return AppendTable(namespace, quarantine_table_name(feed), schema, managed=True)


def _filter_rejected_polls(decoded: DataFrame, feed: Feed) -> DataFrame:
    return decoded.filter(col("reason").isNotNull()).select(
        *feed.poll_schema.names, "reason", "missing_paths"
    )


def quarantine_rejected_polls(
    decoded: DataFrame, feed: Feed, namespace: Namespace
) -> int:
    """Append rejected responses to the quarantine table, skipping duplicates, and return the number appended."""
    return _quarantine(namespace, feed).append_missing(
        _filter_rejected_polls(decoded, feed), ["poll_id", "fetched_at"]
    )


def quarantine_polls(
    polls: DataFrame,
    feed: Feed,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Quarantine the responses that a load would reject, without loading the others. Returns the quarantine table."""
    namespace = Namespace(polls.sparkSession, catalog, schema)
    quarantine_rejected_polls(decode(polls, feed), feed, namespace)
    return namespace.read(quarantine_table_name(feed))


def load_into(
    namespace: Namespace,
    polls: DataFrame,
    feed: Feed,
    strict: bool = False,
    batch: Batch | None = None,
) -> LoadReport:
    """Like `load_feed`, but load into an existing namespace. Passing a ``batch`` makes the call idempotent."""
    decoded = decode(polls, feed)
    if strict and (
        first_rejected := _filter_rejected_polls(decoded, feed)
        .agg(F.min(struct("poll_id", "reason")))
        .first()[0]
    ):
        raise RejectedPollError(
            f"Poll {first_rejected.poll_id} of the {feed.name} feed cannot be loaded: {first_rejected.reason}"
        )
    table = RawTable(namespace, feed)
    quarantine = _quarantine(namespace, feed)

    # Write valid rows in a single pass without caching. An observation collects the hash buckets that contain
    # rejected polls, so only the polls in those buckets are decoded a second time.
    observation = Observation()
    will_write = table.will_write(batch)
    decoded = decoded.observe(
        observation,
        expr(f"collect_set(if(reason IS NULL, null, {_BUCKET_EXPR})) AS buckets"),
    )
    appended_count = table.append(explode_records(decoded, table.feed), batch)
    buckets = ", ".join(
        map(str, observation.get["buckets"] if will_write else range(_NUM_BUCKETS))
    )
    rejected_count = 0
    if buckets:
        rejected_count = quarantine.append(
            _filter_rejected_polls(
                decode(polls.filter(f"{_BUCKET_EXPR} IN ({buckets})"), feed), feed
            ),
            batch,
        )
    report = LoadReport(feed.name, appended_count, rejected_count)
    log.info(
        "%s: %d rows appended, %d polls set aside",
        table.name,
        report.rows_appended,
        report.polls_rejected,
    )
    return report


def load_feed(
    polls: DataFrame,
    feed: Feed,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    strict: bool = False,
    layout: Layout = Layout(),
) -> LoadReport:
    """Append one timestamped row per record of each valid response to the feed's raw table.

    The schema and a managed table with the given ``layout`` are created if missing. Nothing is cleaned or
    deduplicated. An invalid response is quarantined with its rejection reason while the others load; if ``strict``, it
    raises `RejectedPollError` instead and nothing is written.
    """
    return load_into(
        Namespace(polls.sparkSession, catalog, schema, layout=layout),
        polls,
        feed,
        strict,
    )


def load_feeds(
    polls: Mapping[Feed, DataFrame],
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    strict: bool = False,
    layout: Layout = Layout(),
) -> list[LoadReport]:
    """Load several feeds concurrently. If one fails, the others still finish before its error is raised."""
    spark = next(iter(polls.values())).sparkSession
    namespace = Namespace(spark, catalog, schema, layout=layout)
    loads = {
        feed.name: partial(load_into, namespace, responses, feed, strict)
        for feed, responses in polls.items()
    }
    return list(run_concurrently(spark, loads).values())
