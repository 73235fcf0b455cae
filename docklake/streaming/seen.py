"""Store the rows a stream has processed, replacing each long station ID with a numeric surrogate key.

Rows arrive in poll order. The more stations there are, the less often an ID repeats within a file, until no codec can
compress it and it dominates the row size.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, pmod, row_number, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from docklake.operators.skew import LookupTable, lookup_join, materialize_lookup
from docklake.scratch import materialize_with_count
from docklake.sinks import AppendTable, Batch, Namespace

STATION_NUMBER = "station_number"

_LANES = 256
"""Number of hash buckets used to assign surrogate keys in parallel, so that no single task gets all new stations."""


class SeenRows:
    """A state table partitioned by ``utc_date``, with a stable mapping from station IDs to surrogate keys."""

    def __init__(self, namespace: Namespace, table: str, schema: StructType) -> None:
        number_field = StructField(STATION_NUMBER, LongType())
        self._stations = AppendTable(
            namespace,
            f"{table}_stations",
            StructType([number_field, schema["station_id"]]),
        )
        self._rows = AppendTable(
            namespace, table, StructType([number_field, *schema]), ["utc_date"]
        )
        self._rows.add_columns([number_field])

    def numbers_for(self, df: DataFrame) -> LookupTable:
        """Map each ``station_id`` in ``df`` to its `STATION_NUMBER`, registering new stations first. Safe to retry."""
        known_stations = self._stations.read()
        joined = (
            df.select("station_id")
            .dropna()
            .distinct()
            .join(known_stations, "station_id", "left")
        )
        stations, new_count = materialize_with_count(
            joined, "stations", isnull(STATION_NUMBER)
        )
        if new_count:
            next_number = (
                known_stations.agg(F.max(STATION_NUMBER)).first()[0] or 0
            ) + 1
            bucket = pmod(xxhash64("station_id"), lit(_LANES))
            index_in_bucket = (
                row_number()
                .over(Window.partitionBy(bucket).orderBy("station_id"))
                .cast("bigint")
                - 1
            )
            new_stations = stations.filter(isnull(STATION_NUMBER))
            self._stations.append(
                new_stations.withColumn(
                    STATION_NUMBER, next_number + index_in_bucket * _LANES + bucket
                )
            )
            stations = self._stations.read().join(stations, "station_id", "left_semi")
        return materialize_lookup(stations)

    def append(self, df: DataFrame, station_numbers: LookupTable, batch: Batch) -> None:
        """Append a batch idempotently, using the surrogate keys returned by `numbers_for`."""
        keyed_df = lookup_join(df, station_numbers, ["station_id"], "left")
        self._rows.append(
            keyed_df.withColumn("station_id", lit(None).cast("string")), batch
        )

    def read(self, dates: list[date], station_numbers: LookupTable) -> DataFrame:
        """Read the given date partitions, with `STATION_NUMBER` in place of ``station_id``.

        Legacy rows written before the table had surrogate keys still hold IDs. Their keys are looked up, so the result
        is only guaranteed to be complete for the stations in ``station_numbers``.
        """
        stored_df = self._rows.read_partitions({"utc_date": dates})
        legacy_df = lookup_join(
            stored_df.filter(isnotnull("station_id")).drop(STATION_NUMBER),
            station_numbers,
            ["station_id"],
        )
        return (
            stored_df.filter(isnotnull(STATION_NUMBER))
            .unionByName(legacy_df)
            .drop("station_id")
        )
