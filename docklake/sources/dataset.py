"""Read a folder that stores each table as ``<name>.parquet``, either a single file or a folder of files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from docklake.feeds import REGIONS, STATIONS, STATUS, WEATHER, Feed

SYSTEM_SCHEMA = "system_id bigint, name string, base_url string"
SITE_SCHEMA = "region_id string, lat double, lon double"


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that includes old files. By default, Spark ignores files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


@dataclass(frozen=True)
class Dataset:
    """Reader for a data folder. Schemas are explicit, so opening a table does not trigger a Spark job."""

    spark: SparkSession
    folder: str

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")

    def _stream(self, table: str, schema: StructType) -> DataFrame:
        # The file stream source rejects a single-file path, but accepts a glob that matches only that path.
        return (
            file_stream_reader(self.spark)
            .schema(schema)
            .parquet(f"{self.folder}/{{{table}.parquet}}")
        )

    def history(self, feed: Feed) -> DataFrame:
        """Read the rows appended by previous loads."""
        return self._read(feed.table, feed.table_schema)

    def history_stream(self, feed: Feed) -> DataFrame:
        return self._stream(feed.table, feed.table_schema)

    def polls(self, feed: Feed) -> DataFrame:
        """Read the poll responses waiting to be loaded."""
        return self._read(feed.polls_table, feed.poll_schema)

    def poll_stream(self, feed: Feed) -> DataFrame:
        return self._stream(feed.polls_table, feed.poll_schema)

    def polls_by_feed(self, feeds: Sequence[Feed]) -> dict[Feed, DataFrame]:
        return {feed: self.polls(feed) for feed in feeds}

    @property
    def status(self) -> DataFrame:
        return self.history(STATUS)

    @property
    def stations(self) -> DataFrame:
        return self.history(STATIONS)

    @property
    def regions(self) -> DataFrame:
        return self.history(REGIONS)

    @property
    def weather(self) -> DataFrame:
        return self.history(WEATHER)

    @property
    def systems(self) -> DataFrame:
        """The bike-share systems to poll."""
        return self._read("bike_systems", SYSTEM_SCHEMA)

    @property
    def sites(self) -> DataFrame:
        """The sites to fetch weather for."""
        return self._read("weather_sites", SITE_SCHEMA)
