"""Tables of per-station time spans, which new and late-arriving rows can extend, merge or split."""

from collections.abc import Collection, Iterator
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    count_if,
    inline,
    lit,
    sequence,
    struct,
    to_csv,
)
from pyspark.sql.types import DateType, StructType

from docklake.functions import clock
from docklake.scratch import materialize_with_metric
from docklake.sinks import AppendTable, Batch, Namespace, ReplaceTable

_EXTENT = StructType().add("first_date", DateType()).add("last_date", DateType())


class SpanTable:
    """Spans partitioned by ``last_date``, with an index of the possible start dates in each partition.

    The index has one row per start and end date pair, regardless of the number of spans. It is used for partition
    pruning: the spans that overlap a late row can be found without scanning the dates in between.
    """

    def __init__(
        self, namespace: Namespace, table: str, schema: StructType, start: str
    ) -> None:
        self._spans = ReplaceTable(namespace, table, schema, "last_date")
        self._start = start
        self._listed = AppendTable(namespace, f"{table}_extents", _EXTENT)
        self._extents = set(map(tuple, self._listed.read().collect()))

    def last_date(self) -> date | None:
        return max(self._spans.dates(), default=None)

    def dates_reaching(self, dates: Collection[date]) -> list[date]:
        """Return the partition dates that may contain a span overlapping any of ``dates``."""
        return sorted(
            {
                last
                for first, last in self._extents
                if any(first <= day <= last for day in dates)
            }
        )

    def read(self, dates: list[date]) -> DataFrame:
        return self._spans.read_partitions({"last_date": dates})

    def replace(self, spans: DataFrame, dates: list[date], batch: Batch) -> None:
        """Overwrite the given date partitions. The index is written first: extra entries are safe, missing ones are not."""
        extent = struct(clock.utc_date(self._start), "last_date")
        spans, extents = materialize_with_metric(
            spans, "spans", collect_set(to_csv(extent))
        )
        if (
            new_extents := {
                tuple(map(date.fromisoformat, extent.split(","))) for extent in extents
            }
            - self._extents
        ):
            index_rows = array(
                *(
                    struct(lit(first), lit(last)).cast(_EXTENT)
                    for first, last in new_extents
                )
            )
            self._listed.append(
                spans.sparkSession.range(1, numPartitions=1).select(inline(index_rows))
            )
            self._extents |= new_extents
        self._spans.replace(spans, dates, batch)


def dates_within(df: DataFrame, timestamp_col: str, seconds: int) -> list[date]:
    """Return the sorted UTC dates within ``seconds`` of any value in ``timestamp_col``."""
    date_range = sequence(
        *(
            clock.utc_date(clock.add_seconds(timestamp_col, offset))
            for offset in (-seconds, seconds)
        )
    )
    return sorted(
        {day for dates in df.agg(collect_set(date_range)).first()[0] for day in dates}
    )


def group_consecutive_dates(dates: list[date]) -> Iterator[list[date]]:
    """Split sorted dates into groups of consecutive days."""
    group_starts = [
        i for i, day in enumerate(dates) if not i or day - dates[i - 1] > timedelta(1)
    ]
    return (
        dates[start:end] for start, end in zip(group_starts, [*group_starts[1:], None])
    )


def with_session(spans: DataFrame, start: Column, expires_at: Column) -> DataFrame:
    """Add a per-station ``session`` number, incremented when ``start`` is after every earlier span's ``expires_at``."""
    station_window = Window.partitionBy("station_id").orderBy(start, expires_at)
    max_prior_expiry = F.max(expires_at).over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "opens", ~(start <= max_prior_expiry).eqNullSafe(True)
    )
    return flagged_spans.withColumn("session", count_if("opens").over(station_window))
