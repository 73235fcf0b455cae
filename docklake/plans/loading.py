"""Ingestion of responses into raw tables, and maintenance of those tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit
from pyspark.sql.types import DoubleType, IntegerType

from docklake.concurrency import run_concurrently
from docklake.feeds import (
    ALL_FEEDS,
    BIKE_FEEDS,
    REGIONS,
    EXTRACTED_AT_COL,
    STATIONS,
    STATUS,
    WEATHER,
    Feed,
    Field,
)
from docklake.functions.clock import utc_date
from docklake.jobs import archive, history, load, maintenance, migration
from docklake.operators.rows import union_all, with_maps_as_entries
from docklake.operators.shuffles import Shuffler
from docklake.sinks import Layout, Namespace, RawTable, scratch_schema
from docklake.sources.dataset import Dataset


def _load_and_read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    schema = scratch_schema(spark)
    load.load_feed(Dataset(spark, folder).polls(feed), feed, schema=schema)
    return Namespace(spark, schema=schema).read(feed.table)


def _count_literal(count: int) -> Column:
    return lit(count).cast("bigint")


def bronze_station_status(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending responses and return the raw status table: one timestamped row per station and valid poll."""
    return _load_and_read_feed(spark, folder, STATUS)


def bronze_station_information(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending responses and return the raw station table, with its map column as sorted entries."""
    return with_maps_as_entries(_load_and_read_feed(spark, folder, STATIONS))


def bronze_system_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending responses and return the raw region table."""
    return _load_and_read_feed(spark, folder, REGIONS)


def bronze_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending responses and return the raw weather table: one flattened row per valid poll."""
    return _load_and_read_feed(spark, folder, WEATHER)


def bike_poll_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quarantined bike-feed response with its first applicable rejection reason."""
    dataset = Dataset(spark, folder)
    schema = scratch_schema(spark)
    jobs = {
        feed.name: partial(
            load.quarantine_polls, dataset.polls(feed), feed, schema=schema
        )
        for feed in BIKE_FEEDS
    }
    return union_all(
        rejected_df.select(
            lit(feed_name).alias("feed"), "poll_id", "system_id", "fetched_at", "reason"
        )
        for feed_name, rejected_df in run_concurrently(spark, jobs).items()
    )


def weather_poll_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quarantined weather response with its rejection reason and missing paths."""
    rejected_df = load.quarantine_polls(
        Dataset(spark, folder).polls(WEATHER), WEATHER, schema=scratch_schema(spark)
    )
    return rejected_df.select(
        "poll_id", "region_id", "fetched_at", "reason", "missing_paths"
    )


def snapshot_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append all four feeds to a copy of the history and report the row counts for each load."""
    dataset = Dataset(spark, folder)
    schema = scratch_schema(spark)

    def load_and_summarize(feed: Feed) -> DataFrame:
        rows_before = migration.import_history(
            dataset.history(feed), feed, schema=schema
        ).rows_imported
        report = load.load_feed(dataset.polls(feed), feed, schema=schema)
        table_df = Namespace(spark, schema=schema).read(feed.table)
        return table_df.select(
            lit(feed.table).alias("table_name"),
            _count_literal(rows_before).alias("rows_before"),
            _count_literal(report.rows_appended).alias("rows_appended"),
            F.count("*").alias("rows_after"),
            _count_literal(report.polls_rejected).alias("polls_rejected"),
            F.max(EXTRACTED_AT_COL).alias("newest_at"),
        )

    return union_all(
        run_concurrently(
            spark, {feed.name: partial(load_and_summarize, feed) for feed in ALL_FEEDS}
        ).values()
    )


def appended_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feed's appended row count, both from write metrics and as read back, and its rejected poll count."""
    schema = scratch_schema(spark)
    reports = load.load_feeds(
        Dataset(spark, folder).polls_by_feed(ALL_FEEDS), schema=schema
    )
    namespace = Namespace(spark, schema=schema)
    return union_all(
        namespace.read(feed.table).select(
            lit(feed.name).alias("feed"),
            _count_literal(report.rows_appended).alias("rows_appended"),
            F.count("*").alias("rows_stored"),
            _count_literal(report.polls_rejected).alias("polls_rejected"),
        )
        for feed, report in zip(ALL_FEEDS, reports)
    )


def regions_by_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare per-region row counts of a trial load in a development schema and the history in a production schema."""
    dataset = Dataset(spark, folder)
    dev_schema = scratch_schema(spark)
    prod_schema = scratch_schema(spark)
    migration.import_history(dataset.regions, REGIONS, schema=prod_schema)
    load.load_feed(dataset.polls(REGIONS), REGIONS, schema=dev_schema)
    dev_counts, prod_counts = (
        Namespace(spark, schema=schema)
        .read(REGIONS.table)
        .groupBy("region_id")
        .agg(F.count("*").alias(count_col))
        for schema, count_col in ((dev_schema, "dev_rows"), (prod_schema, "prod_rows"))
    )
    return dev_counts.join(prod_counts, "region_id", "full").fillna(0)


def poll_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all responses twice to exercise idempotency, then summarize the archive by feed and day."""
    polls = Dataset(spark, folder).polls_by_feed(ALL_FEEDS)
    schema = scratch_schema(spark)
    for _ in range(2):
        archive.archive_polls(polls, schema=schema)
    return archive.summarize_archive(
        Namespace(spark, schema=schema).read(archive.ARCHIVE_TABLE)
    )


def poll_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which pending responses are already fully or partly in the history and would create duplicates if loaded."""
    dataset = Dataset(spark, folder)
    return maintenance.audit_polls(
        dataset.polls_by_feed(ALL_FEEDS),
        {feed: dataset.history(feed) for feed in ALL_FEEDS},
    )


def status_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a copy of the history from pending responses and count the rows added per UTC day; a rerun adds none."""
    dataset = Dataset(spark, folder)
    schema = scratch_schema(spark)
    migration.import_history(dataset.status, STATUS, schema=schema)
    first_run_counts = maintenance.backfill(
        dataset.polls(STATUS), STATUS, schema=schema
    )
    maintenance.backfill(dataset.polls(STATUS), STATUS, schema=schema)

    def count_by_date(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(utc_date(EXTRACTED_AT_COL).alias("snapshot_date")).agg(
            F.count("*").alias(count_col)
        )

    backfilled_df = Namespace(spark, schema=schema).read(STATUS.table)
    counts = union_all(
        [
            count_by_date(dataset.status, "rows_before"),
            first_run_counts,
            count_by_date(backfilled_df, "rows_after"),
        ]
    )
    return (
        counts.fillna(0)
        .groupBy("snapshot_date")
        .agg(*(F.sum(name).alias(name) for name in counts.columns[1:]))
    )


def status_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the status history into daily partitions, then read back and summarize each partition."""
    compacted_df = history.compact(
        Dataset(spark, folder).status, STATUS, schema=scratch_schema(spark)
    )
    time_bounds = (
        F.min(EXTRACTED_AT_COL).alias("first_at"),
        F.max(EXTRACTED_AT_COL).alias("last_at"),
    )
    return compacted_df.groupBy("snapshot_date").agg(
        *_status_aggregates(), *time_bounds
    )


def _status_aggregates() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        count_distinct("station_id").alias("stations"),
        count_distinct(EXTRACTED_AT_COL).alias("snapshots"),
        F.sum("num_bikes_available").alias("bikes_sum"),
    ]


def status_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Apply seven-day retention before and after a load, then summarize the live and archived status rows by date."""
    dataset = Dataset(spark, folder)
    schema = scratch_schema(spark)
    apply_retention = partial(
        history.expire, spark, STATUS, keep_dates=7, schema=schema
    )
    migration.import_history(
        dataset.status, STATUS, schema=schema, layout=Layout(by_date=True)
    )
    apply_retention()
    load.load_feed(dataset.polls(STATUS), STATUS, schema=schema)
    apply_retention()
    apply_retention()
    namespace = Namespace(spark, schema=schema)
    tables_by_tier = {"live": STATUS.table, "archive": f"{STATUS.table}_archive"}
    status_df = union_all(
        namespace.read(table).withColumn("tier", lit(tier))
        for tier, table in tables_by_tier.items()
    )
    return status_df.groupBy("tier", "snapshot_date").agg(*_status_aggregates())


def managed_table_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the four histories to managed ORC tables, verify them, append new data, and report metadata and counts."""
    dataset = Dataset(spark, folder)
    schema = scratch_schema(spark)

    def migrate_and_summarize(feed: Feed) -> DataFrame:
        report = migration.migrate(
            dataset.history(feed), feed, Layout("orc"), schema=schema
        )
        load.load_feed(dataset.polls(feed), feed, schema=schema)
        table = RawTable(Namespace(spark, schema=schema), feed)
        storage = table.storage()
        timestamps = table.read().select(EXTRACTED_AT_COL)
        timestamps = Shuffler.fitted(timestamps).by_hash(timestamps, [EXTRACTED_AT_COL])
        return timestamps.select(
            lit(feed.table).alias("table_name"),
            lit(storage.file_format).alias("table_format"),
            lit(storage.is_managed).alias("managed"),
            _count_literal(report.rows_copied).alias("rows_copied"),
            _count_literal(report.rows_differing).alias("rows_differing"),
            F.count("*").alias("rows_after"),
            count_distinct(EXTRACTED_AT_COL).alias("snapshots"),
        )

    return union_all(
        run_concurrently(
            spark,
            {feed.name: partial(migrate_and_summarize, feed) for feed in ALL_FEEDS},
        ).values()
    )


def status_schema_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    """Add cargo bike and battery level columns to the status table, backfilling them from the retained responses."""
    dataset = Dataset(spark, folder)
    schema = scratch_schema(spark)
    new_fields = [
        Field("num_cargo_bikes", IntegerType()),
        Field("battery_level", DoubleType(), ("battery", "level")),
    ]
    migration.import_history(dataset.status, STATUS, schema=schema)
    load.load_feed(dataset.polls(STATUS), STATUS, schema=schema)
    upgraded_df = migration.add_fields(
        dataset.polls(STATUS), STATUS, new_fields, schema=schema
    )
    return upgraded_df.select(
        "station_id",
        EXTRACTED_AT_COL,
        "num_bikes_available",
        *(field.name for field in new_fields),
    )
