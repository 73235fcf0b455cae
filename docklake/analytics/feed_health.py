"""Feed health metrics computed from raw responses.

Bodies are decoded before any shuffle. Only small summaries are shuffled, even when deduplicating deliveries.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    sha2,
    size,
    struct,
    when,
)

from docklake.feeds import STATIONS, Feed
from docklake.functions import clock, json
from docklake.functions.aggregates import fraction_where
from docklake.functions.clock import LOCAL_ZONE, MICROS_PER_SECOND, MINUTE, SLOT
from docklake.operators import guards
from docklake.operators.decode import filter_accepted, decode, extract_records
from docklake.operators.rows import union_all
from docklake.operators.sequences import SequenceSpec, runs, with_previous

_POLL_COLUMNS = ("poll_id", "system_id", "fetched_at")
_POLL_ORDER = ("fetched_at", "poll_id")


def summarize_feeds(
    polls: Mapping[Feed, DataFrame], summarize: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    """Summarize each feed's responses and union the results, with ``feed`` as the first column."""
    return union_all(
        summarize(responses, feed).select(lit(feed.name).alias("feed"), "*")
        for feed, responses in polls.items()
    )


def count_records_per_poll(polls: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count records and distinct ids per accepted poll, with the change in records since the system's previous one."""

    def count_records(responses: DataFrame, feed: Feed) -> DataFrame:
        ids = extract_records(feed)[feed.key]
        return filter_accepted(responses, feed).select(
            *_POLL_COLUMNS,
            size(ids).alias("record_count"),
            size(array_distinct(ids)).alias("id_count")
        )

    counts = summarize_feeds(polls, count_records).distinct()
    return with_previous(
        counts, SequenceSpec(["feed", "system_id"], _POLL_ORDER), ["record_count"]
    ).select(
        *counts.columns,
        (col("record_count") - col("previous.record_count")).alias("count_change")
    )


def compute_daily_health(
    polls: Mapping[Feed, DataFrame], zone: str = LOCAL_ZONE
) -> DataFrame:
    """Summarize poll outcomes and the longest gap between accepted polls per feed, source and local day.

    All feeds must poll the same source type: either systems or weather sites.
    """
    (source_col,) = {feed.source.name for feed in polls}
    group_keys = ["feed", source_col, "poll_date"]
    reason = col("reason")
    is_accepted = col("loaded")
    outcomes = (
        summarize_feeds(
            polls,
            lambda responses, feed: decode(responses, feed).select(
                source_col, *_POLL_ORDER, "reason"
            ),
        )
        .distinct()
        .withColumns(
            {
                "poll_date": clock.local_date("fetched_at", zone),
                "loaded": reason.isNull(),
            }
        )
    )
    gap_micros = when(
        is_accepted, clock.micros_between("previous.fetched_at", "fetched_at")
    )
    return (
        with_previous(
            outcomes, SequenceSpec([*group_keys, "loaded"], _POLL_ORDER), ["fetched_at"]
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("polls"),
            count_if(reason == guards.TRANSPORT).alias("transport_failures"),
            count_if(reason == guards.HTTP_STATUS).alias("http_failures"),
            count_if(~reason.isin(guards.TRANSPORT, guards.HTTP_STATUS)).alias(
                "content_failures"
            ),
            count_if(is_accepted).alias("accepted"),
            fraction_where(is_accepted).alias("success_rate"),
            floor(F.max(gap_micros) / MICROS_PER_SECOND).alias("longest_gap_seconds"),
        )
    )


def compute_schedule_adherence(
    polls: Mapping[Feed, DataFrame], late_after_seconds: int = MINUTE
) -> DataFrame:
    """Measure adherence to the ten-minute polling schedule per feed, source and UTC day, without reading bodies.

    A run is due at the start of every slot from the day's first poll to its last. Its delay is measured to the slot's
    first poll, successful or not, and it counts as repeated if the slot contains more than one distinct poll.
    """

    def get_scheduled_runs(responses: DataFrame, feed: Feed) -> DataFrame:
        source_id = col(feed.source.name).cast("string").alias("source_id")
        return responses.groupBy(
            source_id, clock.period_index("fetched_at", SLOT).alias("slot")
        ).agg(
            F.min("fetched_at").alias("ran_at"),
            (F.min("poll_id") != F.max("poll_id")).alias("repeated"),
        )

    delay_seconds = (
        clock.micros_between(clock.period_start("slot", SLOT), "ran_at")
        / MICROS_PER_SECOND
    )
    return (
        summarize_feeds(polls, get_scheduled_runs)
        .groupBy("feed", "source_id", clock.utc_date("ran_at").alias("poll_date"))
        .agg(
            count("*").alias("runs"),
            (F.max("slot") - F.min("slot") + 1 - count("*")).alias("missed_runs"),
            count_if("repeated").alias("repeated_runs"),
            count_if(delay_seconds > late_after_seconds).alias("late_runs"),
            avg(delay_seconds).alias("mean_delay_seconds"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )


def find_stale_feed_runs(polls: DataFrame, min_polls: int = 3) -> DataFrame:
    """Find runs of ``min_polls`` or more successful polls in which a system returned an identical body."""
    is_successful = (
        col("error").isNull()
        & col("http_status").between(200, 299)
        & col("body").isNotNull()
    )
    digests = (
        polls.filter(is_successful)
        .select(*_POLL_COLUMNS, sha2("body", 256).alias("digest"))
        .distinct()
    )
    return (
        runs(
            digests,
            SequenceSpec(["system_id"], _POLL_ORDER),
            ["digest"],
            lambda a, b: a["digest"] == b["digest"],
        )
        .filter(col("length") >= min_polls)
        .select(
            "system_id",
            col("first.poll_id").alias("first_poll_id"),
            col("first.fetched_at").alias("first_at"),
            col("last.fetched_at").alias("last_at"),
            col("length").alias("polls"),
        )
    )


def detect_schema_drift(polls: Mapping[Feed, DataFrame]) -> DataFrame:
    """Report each feed's observed record fields and JSON types, and whether they are ``declared`` in the schema.

    Rejected polls are included if they are JSON with an array of records, since drift often causes the rejection.
    """
    field_keys = ["field_name", "json_type"]

    def count_field_occurrences(responses: DataFrame, feed: Feed) -> DataFrame:
        json.allow_duplicate_json_keys(responses.sparkSession)
        records = json.variant_at(
            json.parse_variant(col("body")),
            feed.records_at,
            "array<map<string, variant>>",
        )
        return (
            responses.select(*_POLL_COLUMNS, explode(records).alias("record"))
            .select(*_POLL_COLUMNS, explode("record").alias("field_name", "value"))
            .groupBy(
                *_POLL_COLUMNS,
                "field_name",
                json.json_type(col("value")).alias("json_type")
            )
            .count()
            .withColumn("declared", col("field_name").isin(feed.record_schema.names))
        )

    # A poll's deliveries are identical, so dividing by the delivery count deduplicates without shuffling bodies.
    delivery_counts = summarize_feeds(
        polls,
        lambda responses, _: responses.groupBy(*_POLL_COLUMNS).agg(
            count("*").alias("copies")
        ),
    )
    return (
        summarize_feeds(polls, count_field_occurrences)
        .join(delivery_counts, ["feed", *_POLL_COLUMNS])
        .groupBy("feed", *field_keys)
        .agg(
            F.sum(expr("count div copies")).alias("records"),
            count_distinct("system_id").alias("systems"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            bool_or("declared").alias("declared"),
        )
    )


def diff_station_snapshots(station_polls: DataFrame) -> DataFrame:
    """Return the stations 'added' and 'removed' between consecutive snapshots of each system.

    Failed and empty polls are skipped, so that an outage does not look like the closure of every station.
    """
    snapshots = (
        filter_accepted(station_polls, STATIONS)
        .select(*_POLL_COLUMNS, extract_records(STATIONS)["station_id"].alias("ids"))
        .filter(size("ids") > 0)
        .distinct()
    )

    def diff_ids(left_col: str, right_col: str, change_type: str) -> Column:
        return struct(
            lit(change_type).alias("change_type"),
            array_except(left_col, right_col).alias("changed"),
        )

    changes = array(
        diff_ids("ids", "previous.ids", "added"),
        diff_ids("previous.ids", "ids", "removed"),
    )
    return (
        with_previous(
            snapshots, SequenceSpec(["system_id"], _POLL_ORDER), ["fetched_at", "ids"]
        )
        .select(
            *_POLL_COLUMNS,
            col("previous.fetched_at").alias("previous_at"),
            inline(changes)
        )
        .withColumns(
            {"station_id": explode("changed"), "changed_at": col("fetched_at")}
        )
        .select(
            "poll_id",
            "station_id",
            "system_id",
            "change_type",
            "changed_at",
            "previous_at",
        )
    )
