"""Run the pipeline from responses through the raw and cleaned tables to the hourly station fact table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from docklake.concurrency import run_concurrently
from docklake.feeds import EXTRACTED_AT_COL, STATIONS, STATUS, WEATHER, Feed
from docklake.functions.clock import HOUR, truncate_to_period
from docklake.jobs import silver, station_tables
from docklake.jobs.history import read_history
from docklake.jobs.load import load_feeds
from docklake.operators.shuffles import Shuffler
from docklake.operators.skew import lookup_join, materialize_lookup
from docklake.operators.temporal import snapshot_join
from docklake.scratch import materialize
from docklake.sinks import DEFAULT_CATALOG, DEFAULT_SCHEMA, Namespace, ReplaceTable

FACT_TABLE = "station_hour_facts"


def refresh_mart(
    polls: Mapping[Feed, DataFrame],
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Load the responses, rebuild the cleaned and version tables, then publish and return the hourly facts.

    The output of `build_hourly_facts` is swapped in atomically as the last step, so a failed run leaves the published
    facts unchanged. Cleaning deduplicates reports, so reloading the same responses does not change the facts.
    """
    load_feeds(polls, catalog, schema)
    namespace = Namespace(next(iter(polls.values())).sparkSession, catalog, schema)
    builders = {
        STATUS: silver.build_status,
        STATIONS: station_tables.build_versions,
        WEATHER: silver.build_weather,
    }
    jobs = {
        feed.name: partial(job, read_history(namespace, feed), catalog, schema)
        for feed, job in builders.items()
    }
    facts = build_hourly_facts(*run_concurrently(namespace.spark, jobs).values())
    table = ReplaceTable(namespace, FACT_TABLE, facts.schema)
    table.replace(facts, sort_by=["hour_start"])
    return table.read()


def build_hourly_facts(
    reports: DataFrame, versions: DataFrame, observations: DataFrame
) -> DataFrame:
    """Aggregate reports by station, version and UTC hour, adding the version's region, capacity and regional weather.

    Reports that predate a station's first version, or belong to a station that was never listed, get version 0.
    """
    version_columns = ["version", "region_id", "capacity"]
    shuffler = Shuffler.fitted(reports, "station_id")
    reports = shuffler.shorten(
        reports.select(
            "station_id", col("reported_at").alias(EXTRACTED_AT_COL), "bikes"
        )
    )
    version_starts = shuffler.shorten(
        versions.withColumnRenamed("valid_from", EXTRACTED_AT_COL)
    )
    hourly_stats = (
        snapshot_join(reports, version_starts, "station_id", version_columns)
        .fillna(0, ["version"])
        .groupBy(
            "station_id",
            "version",
            truncate_to_period(EXTRACTED_AT_COL, HOUR).alias("hour_start"),
            *version_columns[1:]
        )
        .agg(
            count("*").alias("reports"),
            count_if(col("bikes") == 0).alias("empty_reports"),
            avg("bikes").alias("mean_bikes"),
        )
        .withColumn(
            "fill_ratio", when(col("capacity") > 0, col("mean_bikes") / col("capacity"))
        )
    )
    weather = observations.groupBy(
        "region_id", truncate_to_period("observed_at", HOUR).alias("hour_start")
    ).agg(*(avg(name).alias(name) for name in ("temp", "rain_mm")))
    # Materialize first: the join reads the fact side twice if the lookup cannot be broadcast.
    facts = lookup_join(
        materialize(hourly_stats, "hours"),
        materialize_lookup(weather),
        ["region_id", "hour_start"],
        "left",
    )
    return shuffler.restore(facts)
