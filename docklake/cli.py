"""The ``docklake`` CLI, a single entry point for all scheduled jobs and predefined queries."""

import inspect
import logging
from argparse import ArgumentParser
from argparse import Namespace as Options
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from docklake import plans, session
from docklake.concurrency import run_concurrently
from docklake.feeds import ALL_FEEDS, STATIONS, STATUS, WEATHER, Feed
from docklake.functions.clock import on_utc_dates
from docklake.jobs import (
    archive,
    history,
    load,
    maintenance,
    migration,
    polling,
    silver,
)
from docklake.sinks import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    Layout,
    Namespace,
    RawTable,
    superseded_folders,
)
from docklake.sources.dataset import SITE_SCHEMA, SYSTEM_SCHEMA, Dataset
from docklake.sources.endpoints import WEATHER_KEY_NAME, WeatherService
from docklake.streaming import alerts, ingest, live, liveness, status_tables
from docklake.streaming.runner import TEN_MINUTES, read_table_stream

DECODING_COMMANDS = ("extract", "ingest", "daily", "load", "archive", "replay")

# Maps each live table to the function that starts its streaming query and the names of that function's inputs.
LIVE_TABLES = {
    status_tables.LATEST_STATUS_TABLE: (status_tables.start_latest_status, ["polls"]),
    status_tables.REPORTS_TABLE: (status_tables.start_new_reports, ["status"]),
    status_tables.REGION_WINDOWS_TABLE: (
        status_tables.start_region_windows,
        ["status", "stations"],
    ),
    status_tables.STATUS_WEATHER_TABLE: (
        status_tables.start_status_weather_pairs,
        ["status", "weather", "stations"],
    ),
    alerts.FEED_FAILURES_TABLE: (alerts.start_feed_failure_alerts, ["polls"]),
    alerts.CLOSURES_TABLE: (alerts.start_closure_sessions, ["status"]),
    alerts.EMPTY_ALERTS_TABLE: (alerts.start_empty_alerts, ["status"]),
    liveness.SILENCE_ALERTS_TABLE: (liveness.start_silence_alerts, ["status"]),
}


def _build_poller(spark: SparkSession, options: Options) -> polling.Poller:
    if options.settings:
        settings = Dataset(spark, options.settings)
        has_bike_feed = any(name != WEATHER.name for name in options.feeds)
        systems = settings.systems if has_bike_feed else None
        sites = settings.sites if WEATHER.name in options.feeds else None
    else:
        system_rows = [(int(system_id), None, url) for system_id, url in options.system]
        site_rows = [
            (region_id, float(lat), float(lon)) for region_id, lat, lon in options.site
        ]
        systems = (
            spark.createDataFrame(system_rows, SYSTEM_SCHEMA) if system_rows else None
        )
        sites = spark.createDataFrame(site_rows, SITE_SCHEMA) if site_rows else None
    service = (
        WeatherService.from_secrets(options.weather_url)
        if options.weather_url
        else None
    )
    return polling.Poller(systems, sites, service)


def _run_extract(spark: SparkSession, options: Options) -> None:
    """Poll feeds once and load the responses immediately."""
    extract = partial(
        polling.extract,
        _build_poller(spark, options),
        strict=options.strict,
        **_get_target_kwargs(options),
    )
    run_concurrently(
        spark,
        {feed.name: partial(extract, feed) for feed in _get_selected_feeds(options)},
    )


def _run_poll(spark: SparkSession, options: Options) -> None:
    """Poll feeds continuously and write the responses to landing tables for 'ingest' and 'daily'."""
    poller = _build_poller(spark, options)

    def poll_feed(feed: Feed) -> None:
        live.start_polling(
            poller, feed, every=options.every, **_get_target_kwargs(options)
        ).awaitTermination()

    run_concurrently(
        spark,
        {feed.name: partial(poll_feed, feed) for feed in _get_selected_feeds(options)},
    )


def _run_ingest(spark: SparkSession, options: Options) -> None:
    """Continuously load status and weather responses from the landing tables."""
    ingest.ten_minute_job(spark, every=options.every, **_get_target_kwargs(options))


def _run_daily(spark: SparkSession, options: Options) -> None:
    """Load the station and region responses that have landed since the last run."""
    ingest.daily_job(spark, **_get_target_kwargs(options))


def _run_load(spark: SparkSession, options: Options) -> None:
    """Load responses from a data folder."""
    polls = Dataset(spark, options.folder).polls_by_feed(_get_selected_feeds(options))
    load.load_feeds(
        polls,
        strict=options.strict,
        layout=_build_layout(options),
        **_get_target_kwargs(options),
    )


def _archive(spark: SparkSession, options: Options) -> None:
    """Archive landed responses without duplicates, partitioned by feed and UTC date."""
    namespace = Namespace(spark, **_get_target_kwargs(options))
    date_filter = (
        lit(True)
        if options.dates is None
        else on_utc_dates("fetched_at", options.dates)
    )
    polls = {
        feed: polling.get_landing_table(namespace, feed).read().filter(date_filter)
        for feed in _get_selected_feeds(options)
    }
    archive.archive_polls(polls, **_get_target_kwargs(options))


def _run_replay(spark: SparkSession, options: Options) -> None:
    """Backfill the raw tables from the archive without duplicating snapshots."""
    archive_df = archive.get_archive_table(
        Namespace(spark, **_get_target_kwargs(options))
    ).read()
    for feed in _get_selected_feeds(options):
        maintenance.backfill(
            archive.read_archived_polls(archive_df, feed, options.dates),
            feed,
            **_get_target_kwargs(options),
        )


def _run_follow(spark: SparkSession, options: Options) -> None:
    """Keep a live table up to date from the schema's landing and raw tables."""
    namespace = Namespace(spark, **_get_target_kwargs(options))
    inputs = {
        "polls": read_table_stream(polling.get_landing_table(namespace, STATUS)),
        "status": read_table_stream(RawTable(namespace, STATUS)),
        "weather": read_table_stream(RawTable(namespace, WEATHER)),
        "stations": partial(history.read_history, namespace, STATIONS),
    }
    start_query, input_names = LIVE_TABLES[options.table]
    start_query(
        *(inputs[name] for name in input_names),
        every=options.every,
        **_get_target_kwargs(options),
    ).awaitTermination()


def _run_clean(spark: SparkSession, options: Options) -> None:
    """Build the cleaned status and weather tables from the raw tables."""
    namespace = Namespace(spark, **_get_target_kwargs(options))
    silver.build_status(
        history.read_history(namespace, STATUS),
        since=options.since,
        **_get_target_kwargs(options),
    )
    silver.build_weather(
        history.read_history(namespace, WEATHER),
        since=options.since,
        **_get_target_kwargs(options),
    )


def _run_compact(spark: SparkSession, options: Options) -> None:
    """Compact raw tables into fewer, larger files, partitioned by UTC date."""
    for feed in _get_selected_feeds(options):
        history.compact_raw_table(
            spark, feed, dates=options.dates, **_get_target_kwargs(options)
        )


def _run_expire(spark: SparkSession, options: Options) -> None:
    """Move all but the most recent dates from raw tables to their archives."""
    for feed in _get_selected_feeds(options):
        history.expire(spark, feed, options.keep, **_get_target_kwargs(options))


def _create(spark: SparkSession, options: Options) -> None:
    """Create missing raw tables in the given format, optionally partitioned by date."""
    namespace = Namespace(
        spark, layout=_build_layout(options), **_get_target_kwargs(options)
    )
    for feed in _get_selected_feeds(options):
        RawTable(namespace, feed)


def _run_import(spark: SparkSession, options: Options) -> None:
    """Append raw rows from a data folder, quarantining those without an ID or extraction timestamp."""
    for feed in _get_selected_feeds(options):
        raw_df = spark.read.parquet(f"{options.folder}/{feed.table}.parquet")
        migration.import_history(
            raw_df,
            feed,
            strict=options.strict,
            layout=_build_layout(options),
            **_get_target_kwargs(options),
        )


def _run_migrate(spark: SparkSession, options: Options) -> None:
    """Copy the raw tables of another schema into new managed tables, and verify them."""
    source = Namespace(spark, options.catalog, options.source)
    for feed in _get_selected_feeds(options):
        history_df = history.read_history(source, feed)
        evolved_feed = RawTable(source, feed).feed
        migration.migrate(
            history_df,
            evolved_feed,
            _build_layout(options),
            **_get_target_kwargs(options),
        )


def _run_superseded(spark: SparkSession, options: Options) -> None:
    """List the folders of a replaced table that contain only superseded data and can be deleted."""
    for path in superseded_folders(
        Namespace(spark, **_get_target_kwargs(options)), options.table
    ):
        print(path)


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query against a data folder."""
    result = plans.get_query_registry()[options.name](spark, options.folder)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _get_selected_feeds(options: Options) -> list[Feed]:
    return [feed for feed in ALL_FEEDS if feed.name in options.feeds]


def _get_target_kwargs(options: Options) -> dict[str, str]:
    return {"catalog": options.catalog, "schema": options.schema}


def _build_layout(options: Options) -> Layout:
    return Layout(options.format, options.by_date)


def _build_parser() -> ArgumentParser:
    target, feeds, dates, strict, trigger, endpoints, layout = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    target.add_argument(
        "--catalog", default=DEFAULT_CATALOG, help="default: %(default)s"
    )
    target.add_argument(
        "--schema",
        default=DEFAULT_SCHEMA,
        help="created if missing; default: %(default)s",
    )
    feeds.add_argument("feeds", nargs="+", choices=[feed.name for feed in ALL_FEEDS])
    dates.add_argument(
        "--dates", nargs="+", type=date.fromisoformat, help="only these UTC dates"
    )
    strict.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad input and write nothing of its feed",
    )
    layout.add_argument(
        "--format",
        help="of new tables, such as parquet, orc or delta; default: that of the session",
    )
    layout.add_argument(
        "--by-date",
        action="store_true",
        help="give new raw tables a partition per UTC date",
    )
    trigger.add_argument(
        "--every",
        default=TEN_MINUTES,
        help="the trigger interval; default: %(default)s",
    )
    trigger.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="catch up, then stop",
    )
    endpoints.add_argument(
        "--settings",
        metavar="FOLDER",
        help="a data folder with bike_systems and weather_sites",
    )
    endpoints.add_argument(
        "--system", nargs=2, action="append", default=[], metavar=("ID", "BASE_URL")
    )
    endpoints.add_argument(
        "--site",
        nargs=3,
        action="append",
        default=[],
        metavar=("REGION_ID", "LAT", "LON"),
    )
    endpoints.add_argument(
        "--weather-url",
        help=f"the weather endpoint; its key is read from ${WEATHER_KEY_NAME}",
    )

    parser = ArgumentParser(
        prog="docklake", description="Bike-share and weather feeds on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Options], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("extract", _run_extract, feeds, endpoints, target, strict)
    add_command("poll", _run_poll, feeds, endpoints, target, trigger)
    add_command("ingest", _run_ingest, target, trigger)
    add_command("daily", _run_daily, target)
    add_command("load", _run_load, feeds, target, strict, layout).add_argument(
        "--folder", required=True
    )
    add_command("archive", _archive, feeds, target, dates)
    add_command("replay", _run_replay, feeds, target, dates)
    add_command("follow", _run_follow, target, trigger).add_argument(
        "table", choices=LIVE_TABLES
    )
    add_command("clean", _run_clean, target).add_argument(
        "--since", type=date.fromisoformat, help="the first UTC date to redo"
    )
    add_command("compact", _run_compact, feeds, target, dates)
    add_command("expire", _run_expire, feeds, target).add_argument(
        "--keep", type=int, default=7, help="the number of dates"
    )
    add_command("create", _create, feeds, target, layout)
    add_command("import", _run_import, feeds, target, strict, layout).add_argument(
        "--folder", required=True
    )
    add_command("migrate", _run_migrate, feeds, target, layout).add_argument(
        "--source", required=True, metavar="SCHEMA"
    )
    add_command("superseded", _run_superseded, target).add_argument("table")
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=plans.get_query_registry(),
        metavar="NAME",
        help="see 'docklake queries'",
    )
    query_parser.add_argument("folder")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, a preview is printed",
    )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in plans.get_query_registry().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("docklake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"docklake {options.command}").getOrCreate()
    session.apply_defaults(
        spark,
        (
            session.RESPONSE_DEFAULTS
            if options.command in DECODING_COMMANDS
            else session.DEFAULTS
        ),
    )
    options.run(spark, options)
