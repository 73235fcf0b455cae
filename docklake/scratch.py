"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from docklake.folders import Folder

_pending_cleanup: ContextVar[list[Folder]] = ContextVar("to_discard")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    root = spark.conf.get("spark.checkpoint.dir", None) or _get_local_checkpoint_dir(
        spark
    )
    return f"{root.rstrip('/')}/docklake/{label}-{uuid4().hex}"


def _get_local_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="docklake-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating lineage and giving joins accurate size statistics."""
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    _pending_cleanup.get([]).append(Folder(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, label: str, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute one ``aggregate`` over all of them in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, aggregate.alias("value")), label
    )
    return materialized_df, observation.get["value"]


def materialize_with_count(
    rows: DataFrame, label: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize and count ``rows``. If ``condition`` is given, count only the matching rows."""
    return materialize_with_metric(
        rows, label, count("*") if condition is None else count_if(condition)
    )


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """On exit, delete the folders `materialize` created in the block. Use when results are written to tables."""
    created_folders: list[Folder] = []
    token = _pending_cleanup.set(created_folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in created_folders:
            folder.remove()


@contextmanager
def keeping_intermediates() -> Iterator[None]:
    """Exclude results materialized in the block from cleanup by any enclosing `discarding_intermediates`."""
    token = _pending_cleanup.set([])
    try:
        yield
    finally:
        _pending_cleanup.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
