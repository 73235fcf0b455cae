"""Build DataFrames of HTTP requests for bike-share systems and weather sites."""

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, rtrim

from docklake.feeds import Feed
from docklake.functions.geo import has_coordinates_in_range
from docklake.sources.http import TIMEOUT_SECONDS

log = logging.getLogger(__name__)

WEATHER_KEY_NAME = "WEATHER_API_KEY"
"""The name of the secret or environment variable that holds the weather API key."""

WEATHER_PARAMS = ("lat", "lon", "units")

SecretStore = Callable[[str], str | None]


class MissingApiKeyError(LookupError):
    """The weather API key was not found in the secret store or the environment."""


@dataclass(frozen=True)
class WeatherService:
    """The current-weather endpoint and its API key, which is sent as the ``appid`` query parameter."""

    url: str
    key: str = field(repr=False)

    def __post_init__(self) -> None:
        if not self.key:
            raise MissingApiKeyError(
                f"Put the weather service's key in the secret store or environment as {WEATHER_KEY_NAME}"
            )

    @classmethod
    def from_secrets(
        cls, url: str, secret_store: SecretStore | None = None
    ) -> "WeatherService":
        """Take the key from the secret store or, if that fails or has none, from the environment."""
        api_key = None
        try:
            api_key = secret_store and secret_store(WEATHER_KEY_NAME)
        except Exception as exc:
            log.warning(
                "The secret store failed with %s; trying the environment",
                type(exc).__name__,
            )
        return cls(url, api_key or os.environ.get(WEATHER_KEY_NAME, ""))

    @property
    def secret_params(self) -> dict[str, str]:
        return {"appid": self.key}


def build_system_requests(systems_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's ``url`` and a timeout to each system. GBFS file names match our table names."""
    url = concat(rtrim("base_url", lit("/")), lit(f"/{feed.table}.json"))
    return systems_df.withColumns({"url": url, "timeout_seconds": lit(TIMEOUT_SECONDS)})


def build_site_requests(sites_df: DataFrame, url: str) -> DataFrame:
    """Build a metric-unit weather request for each site with valid coordinates. The API key is never a column."""
    return sites_df.filter(has_coordinates_in_range()).withColumns(
        {
            "url": lit(url),
            "units": lit("metric"),
            "timeout_seconds": lit(TIMEOUT_SECONDS),
        }
    )
