"""Helpers to deduplicate rows by key and to union and compare DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_entries, sort_array, struct
from pyspark.sql.types import MapType, StructType

from docklake.feeds import EXTRACTED_AT_COL
from docklake.operators.shuffles import Shuffler


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing ``columns`` in order with nulls lowest.

    Uses an aggregate instead of a window, so each input partition shuffles one row per key regardless of skew.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_best"))
        .select(*keys, "_best.*")
    )


def latest_row_per_key(
    history: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the extraction timestamp and ``columns`` of each key's latest row, breaking ties by the greatest values."""
    return max_row_per_key(history, [key], [EXTRACTED_AT_COL, *columns])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def comparable_columns(schema: StructType) -> list[Column]:
    """Return all columns, converting maps to key-sorted entry arrays so they can be compared, sorted and grouped."""
    return [
        (
            sort_array(map_entries(name)).alias(name)
            if isinstance(schema[name].dataType, MapType)
            else col(name)
        )
        for name in schema.names
    ]


def with_maps_as_entries(rows: DataFrame) -> DataFrame:
    return rows.select(*comparable_columns(rows.schema))


def rows_differing(left: DataFrame, right: DataFrame, id_col: str | None = None) -> int:
    """Count the rows in the multiset symmetric difference of two DataFrames, using null-safe equality.

    Pass ``id_col`` for raw history tables. Nearly all their rows are distinct, so map-side aggregation only wastes
    memory. Rows are then range-partitioned by timestamp and id first, which bounds how many each task compares.
    """
    columns = comparable_columns(left.schema)
    signed_rows = left.select(*columns, lit(1).alias("_side")).union(
        right.select(*columns, lit(-1))
    )
    if id_col:
        shuffler = Shuffler.fitted(signed_rows, id_col)
        signed_rows = shuffler.by_range(
            shuffler.shorten(signed_rows), [EXTRACTED_AT_COL, id_col]
        )
    unmatched_counts = signed_rows.groupBy(*left.columns).agg(
        F.abs(F.sum("_side")).alias("_rows")
    )
    return unmatched_counts.agg(F.sum("_rows")).first()[0] or 0
