"""Poll the feeds and land their responses. Everything else is derived from what has landed, so it fetches nothing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from docklake.feeds import WEATHER, Feed
from docklake.jobs.load import LoadReport, load_into
from docklake.scratch import materialize
from docklake.sinks import DEFAULT_CATALOG, DEFAULT_SCHEMA, AppendTable, Namespace
from docklake.sources.endpoints import (
    WEATHER_PARAMS,
    WeatherService,
    build_site_requests,
    build_system_requests,
)
from docklake.sources.http import Transport, fetch, http_get


@dataclass(frozen=True)
class Poller:
    """Whom to ask, and how.

    Attributes:
        systems: ``system_id`` and ``base_url`` of each bike-share system; needed for the bike feeds.
        sites: ``region_id``, ``lat`` and ``lon`` of each weather site; needed, with ``weather_service``, for weather.
        transport: Makes one request.
        tasks: How many tasks fetch at a time, which limits the load on the services.
    """

    systems: DataFrame | None = None
    sites: DataFrame | None = None
    weather_service: WeatherService | None = None
    transport: Transport = http_get
    tasks: int | None = None

    def responses(self, feed: Feed) -> DataFrame:
        """One poll of every system or site. It is made anew by each action on the result."""
        keep = [feed.source.name]
        if feed == WEATHER:
            if self.sites is None or self.weather_service is None:
                raise ValueError(
                    "Polling the weather needs sites and a weather service"
                )
            requests = build_site_requests(self.sites, self.weather_service.url)
            params = {
                "param_columns": WEATHER_PARAMS,
                "secret_params": self.weather_service.secret_params,
            }
        else:
            if self.systems is None:
                raise ValueError(f"Polling the {feed.name} feed needs systems")
            requests = build_system_requests(self.systems, feed)
            params = {}
        fetched = fetch(requests, keep, self.transport, tasks=self.tasks, **params)
        return fetched.withColumn("poll_id", xxhash64(*keep, "fetched_at")).select(
            *feed.poll_schema.names
        )


def get_landing_table(namespace: Namespace, feed: Feed) -> AppendTable:
    """Where a feed's responses wait for the ingest jobs."""
    return AppendTable(namespace, feed.polls_table, feed.poll_schema)


def land_polls(
    polls: DataFrame,
    feed: Feed,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
) -> int:
    """Store responses, from `Poller.responses` or from anywhere else, for ingestion. Returns their number."""
    return get_landing_table(
        Namespace(polls.sparkSession, catalog, schema), feed
    ).append(polls)


def extract(
    poller: Poller,
    feed: Feed,
    catalog: str = DEFAULT_CATALOG,
    schema: str = DEFAULT_SCHEMA,
    strict: bool = False,
) -> LoadReport:
    """Poll a feed once and load the responses at once, for a scheduler that runs one task per feed."""
    responses = poller.responses(feed)
    namespace = Namespace(responses.sparkSession, catalog, schema)
    return load_into(namespace, materialize(responses, "responses"), feed, strict)
