"""Shuffle full history tables with dictionary-encoded ids and partitions sized by row count.

Spark sizes tasks by compressed bytes, a poor estimate of the memory needed to sort or group these rows.
A station id makes up half of a shuffled row and does not compress when mixed with thousands of other ids.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    conv,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftright,
    substr,
    when,
)

from docklake.operators.skew import is_broadcast_enabled
from docklake.scratch import materialize_with_metric

ROWS_PER_TASK = 500_000
MAX_ROWS_PER_TASK = 8_000_000

MIN_TASKS = 8
"""Inputs too small to fill this many tasks use Spark's default partitioning and skip id encoding."""

MAX_ALIAS_BYTES = 64 * 2**20
"""Maximum size of the broadcast id dictionary. Above this, ids are shuffled unencoded."""

_UNBUFFERED_TASKS = 200
"""Spark shuffles to this many partitions without buffering rows in memory, so partition size grows before the count."""

_BYTES_PER_ALIAS = 48
_NULL_BYTE = 0xFF
_UNLISTED = "="


@dataclass(frozen=True)
class Shuffler:
    """Shuffle strategy for the DataFrame passed to `fitted` and any derived from it. It never affects results.

    Attributes:
        tasks: The number of shuffle partitions. If None, Spark decides.
        long_id: The string column to dictionary-encode.
        aliases: The lookup table from ``_id`` to ``_alias``. If None, ids are not encoded.
    """

    tasks: int | None = None
    long_id: str | None = None
    aliases: DataFrame | None = None

    @classmethod
    def fitted(cls, rows: DataFrame, long_id: str | None = None) -> "Shuffler":
        """Size partitions by row count and, for large inputs, build the ``long_id`` dictionary.

        ``rows`` should be cheap to recompute.
        """
        spark, row_count = rows.sparkSession, rows.count()
        if row_count < MIN_TASKS * ROWS_PER_TASK:
            return cls()
        soft_max_tasks = max(
            _UNBUFFERED_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        tasks = max(
            min(ceil(row_count / ROWS_PER_TASK), soft_max_tasks),
            ceil(row_count / MAX_ROWS_PER_TASK),
        )
        if long_id is None or not is_broadcast_enabled(spark):
            return cls(tasks)
        ids = rows.select(col(long_id).alias("_id")).dropna().distinct()
        id_mapping = ids.withColumn(
            "_alias", conv(monotonically_increasing_id().cast("string"), 10, 36)
        )
        aliases, size_bytes = materialize_with_metric(
            id_mapping, "aliases", F.sum(octet_length("_id") + _BYTES_PER_ALIAS)
        )
        return (
            cls(tasks, long_id, aliases)
            if (size_bytes or 0) <= MAX_ALIAS_BYTES
            else cls(tasks)
        )

    def shorten(self, rows: DataFrame) -> DataFrame:
        """Encode ids as short aliases, preserving equality and nulls but not sort order.

        An id missing from the dictionary keeps its value, with a prefix that no alias uses.
        """
        if self.aliases is None:
            return rows
        return self._translate(
            rows, "_id", "_alias", concat(lit(_UNLISTED), self.long_id)
        )

    def restore(self, rows: DataFrame) -> DataFrame:
        """Decode the ids encoded by `shorten`, without a shuffle."""
        if self.aliases is None:
            return rows
        return self._translate(
            rows, "_alias", "_id", substr(self.long_id, lit(len(_UNLISTED) + 1))
        )

    def by_hash(self, rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Hash-partition by ``keys`` so a subsequent aggregation, window or join on them needs no extra shuffle."""
        return rows.repartition(self.tasks, *keys) if self.tasks else rows

    def by_range(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Range-partition ahead of an aggregation on ``keys``. If the first is a timestamp, each task covers few dates.

        Spark shuffles eight bytes per integer, so counts and flags are packed into one byte each when they all fit.
        """
        if not self.tasks:
            return rows.repartitionByRange(*keys)
        int_cols = [
            name
            for name, data_type in rows.dtypes
            if data_type == "int" and name not in keys
        ][:8]
        if len(int_cols) < 3:
            return rows.repartitionByRange(self.tasks, *keys)
        return _unpack_integers(
            _pack_integers(rows, int_cols).repartitionByRange(self.tasks, *keys),
            int_cols,
        ).select(*rows.columns)

    def _translate(
        self, rows: DataFrame, source: str, target: str, fallback: Column
    ) -> DataFrame:
        joined = rows.join(
            broadcast(self.aliases), col(self.long_id) == col(source), "left"
        )
        return joined.withColumn(self.long_id, coalesce(target, fallback)).drop(
            source, target
        )


def _pack_integers(rows: DataFrame, int_cols: Sequence[str]) -> DataFrame:
    """Pack up to eight integer columns into the bigint ``_bytes``, or the array ``_integers`` if any won't fit in a byte."""
    all_fit = reduce(
        and_, (isnull(name) | col(name).between(0, _NULL_BYTE - 1) for name in int_cols)
    )
    values = (coalesce(name, lit(_NULL_BYTE)).cast("bigint") for name in int_cols)
    packed = reduce(lambda acc, value: shiftleft(acc, 8).bitwiseOR(value), values)
    return rows.withColumns(
        {"_bytes": when(all_fit, packed), "_integers": when(~all_fit, array(*int_cols))}
    ).drop(*int_cols)


def _unpack_integers(rows: DataFrame, int_cols: Sequence[str]) -> DataFrame:
    def unpack_value(index: int) -> Column:
        byte = (
            shiftright("_bytes", 8 * (len(int_cols) - 1 - index))
            .bitwiseAND(0xFF)
            .cast("int")
        )
        return when(byte != _NULL_BYTE, byte).otherwise(get("_integers", index))

    return rows.withColumns(
        {name: unpack_value(index) for index, name in enumerate(int_cols)}
    )
