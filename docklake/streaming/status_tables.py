"""Tables maintained incrementally from the status stream. Results are independent of arrival order and restarts."""

import time
from collections.abc import Callable
from datetime import timedelta
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from docklake.analytics import basis
from docklake.analytics.basis import BIKES_COL, CLOCK_TOLERANCE, DOCKS_COL
from docklake.concurrency import run_concurrently
from docklake.feeds import EXTRACTED_AT_COL, STATUS
from docklake.functions import clock
from docklake.functions.clock import DAY, HOUR, MINUTE
from docklake.operators.decode import decode_to_rows
from docklake.operators.rows import latest_row_per_key, union_all
from docklake.operators.shuffles import Shuffler
from docklake.operators.skew import LookupTable, lookup_join, materialize_lookup
from docklake.operators.temporal import band_join
from docklake.scratch import cached, keeping_intermediates, materialize
from docklake.sinks import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    AppendTable,
    Batch,
    Namespace,
    ReplaceTable,
)
from docklake.streaming.runner import TEN_MINUTES, start

LATEST_STATUS_TABLE = "station_latest_status"
REPORTS_TABLE = "station_reports"
REGION_WINDOWS_TABLE = "region_windows"
STATUS_WEATHER_TABLE = "status_weather_pairs"

WINDOW_STEP = 20 * MINUTE
STEPS_PER_WINDOW = 3
JOIN_TOLERANCE = 5 * MINUTE
"""Status and weather rows with timestamps at most this far apart belong to the same scheduled run."""

StationSource = DataFrame | Callable[[], DataFrame]


def _make_region_lookup_loader(stations: StationSource) -> Callable[[], LookupTable]:
    """Return a cached loader for the station-to-region lookup. If ``stations`` is callable, it is refreshed hourly."""

    @lru_cache(maxsize=1)
    def load_regions(_hour: float) -> LookupTable:
        with keeping_intermediates():
            return materialize_lookup(
                basis.get_station_regions(
                    stations() if callable(stations) else stations
                )
            )

    return lambda: load_regions(time.time() // HOUR if callable(stations) else 0)


def start_latest_status(
    polls: DataFrame,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    every: str | None = TEN_MINUTES,
) -> StreamingQuery:
    """Upsert each station's latest status from a stream of responses. An older row never replaces a newer one."""
    namespace = Namespace(polls.sparkSession, catalog, schema)
    value_cols = ["last_reported", BIKES_COL, DOCKS_COL, "is_renting"]
    status = decode_to_rows(polls, STATUS).select(
        "station_id", EXTRACTED_AT_COL, *value_cols
    )
    table = ReplaceTable(namespace, LATEST_STATUS_TABLE, status.schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.replace(
            latest_row_per_key(
                batch_df.unionByName(table.read()), "station_id", value_cols
            ),
            batch=batch,
        )

    return start(status, namespace, LATEST_STATUS_TABLE, process_batch, every)


def start_new_reports(
    status: DataFrame,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    every: str | None = TEN_MINUTES,
) -> StreamingQuery:
    """Append deduplicated station reports; polls repeat a report until the station sends a new one.

    Reports more than a day older than their poll, or with a future timestamp, are ignored.
    """
    namespace = Namespace(status.sparkSession, catalog, schema)
    report_cols = ["station_id", "reported_at", BIKES_COL, DOCKS_COL]
    reports = (
        status.filter(
            clock.is_epoch_near(
                "last_reported", EXTRACTED_AT_COL, before=DAY, after=CLOCK_TOLERANCE
            )
        )
        .withColumn("reported_at", timestamp_seconds("last_reported"))
        .select(*report_cols, clock.utc_date("reported_at").alias("utc_date"))
    )
    table = AppendTable(namespace, REPORTS_TABLE, reports.schema, ["utc_date"])

    def process_batch(batch_df: DataFrame, _batch: Batch) -> None:
        # Read only stored reports from the batch's hours, and shuffle only those matching on station and report time.
        hours, dates = batch_df.agg(
            collect_set(clock.period_index("reported_at", HOUR)),
            collect_set("utc_date"),
        ).first()

        def filter_stored_reports(stored_df: DataFrame) -> DataFrame:
            stored_df = stored_df.filter(clock.in_periods("reported_at", hours, HOUR))
            if stored_df.isEmpty():
                return stored_df.limit(0)
            return lookup_join(
                stored_df,
                materialize_lookup(batch_df.select(*report_cols[:2]).distinct()),
                report_cols[:2],
            )

        table.append_missing(
            batch_df,
            report_cols,
            {"utc_date": dates},
            filter_stored_reports,
            Shuffler.fitted(batch_df, "station_id"),
        )

    return start(reports, namespace, REPORTS_TABLE, process_batch, every)


def start_region_windows(
    status: DataFrame,
    stations: StationSource,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    every: str | None = TEN_MINUTES,
) -> StreamingQuery:
    """Maintain each region's availability over one-hour windows that slide every 20 minutes.

    The table stores sums, which each micro-batch increments. Rows are pre-aggregated per 20-minute step, so only
    those partial aggregates, rather than the raw rows, are exploded into the three overlapping windows.
    """
    namespace = Namespace(status.sparkSession, catalog, schema)
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("row_count", "bikes_sum", "empty_rows", "closed_rows")
    ]

    def merge_partial_aggregates(counts: DataFrame) -> DataFrame:
        derived_cols = {
            "mean_bikes": col("bikes_sum") / col("row_count"),
            "utc_date": clock.utc_date("window_start"),
        }
        return (
            counts.groupBy("region_id", "window_start")
            .agg(*sum_aggs)
            .withColumns(derived_cols)
        )

    def aggregate_windows(df: DataFrame) -> DataFrame:
        return merge_partial_aggregates(
            df.groupBy(
                "region_id",
                clock.period_index(EXTRACTED_AT_COL, WINDOW_STEP).alias("step"),
            )
            .agg(
                count("*").alias("row_count"),
                F.sum(BIKES_COL).alias("bikes_sum"),
                count_if(col(BIKES_COL) == 0).alias("empty_rows"),
                count_if(col("is_renting") == 0).alias("closed_rows"),
            )
            .withColumn(
                "first_step",
                explode(sequence(col("step") - (STEPS_PER_WINDOW - 1), "step")),
            )
            .withColumn("window_start", clock.period_start("first_step", WINDOW_STEP))
        )

    valid_status = status.filter(col(BIKES_COL) >= 0).select(
        "station_id", EXTRACTED_AT_COL, BIKES_COL, "is_renting"
    )
    get_regions = _make_region_lookup_loader(stations)
    window_schema = aggregate_windows(
        valid_status.join(get_regions().rows, "station_id")
    ).schema
    table = ReplaceTable(namespace, REGION_WINDOWS_TABLE, window_schema, "utc_date")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            aggregate_windows(lookup_join(batch_df, get_regions(), ["station_id"]))
        ) as batch_windows:
            stored_windows = table.read_partitions(table.partitions_of(batch_windows))
            table.replace(
                merge_partial_aggregates(batch_windows.unionByName(stored_windows)),
                dates=(),
                batch=batch,
            )

    return start(valid_status, namespace, REGION_WINDOWS_TABLE, process_batch, every)


def start_status_weather_pairs(
    status: DataFrame,
    weather: DataFrame,
    stations: StationSource,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    every: str | None = TEN_MINUTES,
) -> StreamingQuery:
    """Join status rows to weather rows from the same region and scheduled run, and append every pair.

    A pair is written by the micro-batch in which its later row arrives. Both state tables are updated only after the
    batch's pairs are committed, so a replayed batch cannot create duplicates by joining against its own stored rows.
    """
    namespace = Namespace(status.sparkSession, catalog, schema)
    get_regions = _make_region_lookup_loader(stations)
    date_col = clock.utc_date(EXTRACTED_AT_COL).alias("utc_date")
    status = status.select(
        "station_id", col(EXTRACTED_AT_COL).alias("status_at"), BIKES_COL, date_col
    )
    weather = weather.select(
        "region_id",
        col(EXTRACTED_AT_COL).alias("weather_at"),
        "temp",
        "rain_1h",
        date_col,
    )
    combined_stream = union_all([status, weather])
    pair_cols = [
        "station_id",
        "region_id",
        "status_at",
        "weather_at",
        BIKES_COL,
        "temp",
        "rain_1h",
        "utc_date",
    ]

    def create_table(name: str, columns: list[str]) -> AppendTable:
        return AppendTable(
            namespace, name, combined_stream.select(*columns).schema, ["utc_date"]
        )

    pairs_table = create_table(STATUS_WEATHER_TABLE, pair_cols)
    status_state = create_table(
        f"{STATUS_WEATHER_TABLE}_seen_status", ["region_id", *status.columns]
    )
    weather_state = create_table(
        f"{STATUS_WEATHER_TABLE}_seen_weather", weather.columns
    )

    def join_weather(status_df: DataFrame, weather_df: DataFrame) -> DataFrame:
        shuffler = Shuffler.fitted(status_df, "station_id")
        join_inputs = shuffler.shorten(status_df), weather_df.drop("utc_date")
        joined = band_join(
            *join_inputs, "region_id", "status_at", "weather_at", JOIN_TOLERANCE
        )
        return shuffler.restore(joined).select(*pair_cols)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_status = batch_df.filter(col("status_at").isNotNull()).select(
            *status.columns
        )
        new_weather = batch_df.filter(col("weather_at").isNotNull()).select(
            *weather.columns
        )
        new_status = materialize(
            lookup_join(batch_status, get_regions(), ["station_id"]), "status"
        )
        stored_weather = _filter_join_candidates(
            weather_state, "weather_at", new_status, "status_at"
        )
        stored_status = _filter_join_candidates(
            status_state, "status_at", new_weather, "weather_at"
        )
        new_pairs = join_weather(
            new_status, new_weather.unionByName(stored_weather)
        ).union(join_weather(stored_status, new_weather))
        pairs_table.append(new_pairs, batch)
        state_updates = ((status_state, new_status), (weather_state, new_weather))
        run_concurrently(
            namespace.spark,
            {
                table.name: partial(table.append, df, batch)
                for table, df in state_updates
            },
        )

    return start(combined_stream, namespace, STATUS_WEATHER_TABLE, process_batch, every)


def _filter_join_candidates(
    state_table: AppendTable, state_time_col: str, new_df: DataFrame, new_time_col: str
) -> DataFrame:
    """Read the stored rows that may join with ``new_df``, using partition pruning and Parquet statistics."""
    epoch_seconds = unix_seconds(new_time_col)
    dates, min_epoch, max_epoch = new_df.agg(
        collect_set("utc_date"), F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    candidates = state_table.read_partitions(
        {
            "utc_date": sorted(
                {day + timedelta(offset) for day in dates for offset in (-1, 0, 1)}
            )
        }
    )
    if not dates:
        return candidates
    lower_bound = timestamp_seconds(lit(min_epoch - JOIN_TOLERANCE))
    upper_bound = timestamp_seconds(lit(max_epoch + 1 + JOIN_TOLERANCE))
    return candidates.filter(col(state_time_col).between(lower_bound, upper_bound))
