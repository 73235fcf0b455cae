"""Spark settings tuned for these tables. They affect performance and memory use, never results.

The CLI applies them to the session it creates. The library leaves a caller's session unchanged.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

DEFAULTS = {
    # Ten-minute appends produce small files, and Spark's default would pack only about thirty into each task.
    "spark.sql.files.openCostInBytes": "512k",
    # A response body can be a few hundred kB, and the reader holds a whole batch in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Spark's default timestamp type (INT96) has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

RESPONSE_DEFAULTS = DEFAULTS | {"spark.sql.files.maxPartitionBytes": "32m"}
"""Settings for decoding jobs. Repetitive bodies compress up to 40x, so a default split would expand to gigabytes."""

_conf_ref_counts: Counter[tuple[int, str]] = Counter()
_conf_lock = Lock()


def apply_defaults(spark: SparkSession, settings: Mapping[str, str] = DEFAULTS) -> None:
    """Apply any ``settings`` not already configured on the cluster or session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def temporary_default(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Apply a default for a key unset on the cluster and session, until the last overlapping block exits."""
    ref_key = id(spark), name
    with _conf_lock:
        if (
            is_temporary := ref_key in _conf_ref_counts
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _conf_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if is_temporary:
            with _conf_lock:
                _conf_ref_counts[ref_key] -= 1
                if not _conf_ref_counts[ref_key]:
                    del _conf_ref_counts[ref_key]
                    spark.conf.unset(name)


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, or the shuffle partition count for remote sessions with no SparkContext."""
    sc = getattr(spark, "sparkContext", None)
    return (
        sc.defaultParallelism
        if sc
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
