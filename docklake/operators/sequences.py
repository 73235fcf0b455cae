"""Skew-tolerant lag, row numbering and run detection over time-ordered rows, without sorting a whole key in one task.

A plain window per key fails on hot keys such as placeholder station ids. These operators sort rows within time blocks
first. Only the rows at block boundaries, at most two per block, are then sorted per key, so the size of that second
step is bounded by the time range rather than the row count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, last, lead, lit, struct, when

from docklake.functions.clock import period_index


@dataclass(frozen=True)
class SequenceSpec:
    """Defines how rows are partitioned and ordered into sequences.

    Attributes:
        keys: The partition columns that identify a sequence. They must not be null.
        order: A timestamp column followed by any tie-breakers. Together they must be unique within a key.
        block_seconds: The block duration; affects performance only. The default splits even a daily burst of polls.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block_seconds: int = 10

    def blocked(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "_block", period_index(self.order[0], self.block_seconds)
        )

    def in_block(self) -> Window:
        return Window.partitionBy(*self.keys, "_block").orderBy(*self.order)


def with_previous(
    rows: DataFrame, spec: SequenceSpec, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null for its first row."""
    block_window = spec.in_block()
    previous = lag(struct(*columns))
    is_interior = (
        lag("_block").over(block_window).isNotNull()
        & lead("_block").over(block_window).isNotNull()
    )
    # Interior rows are already resolved and stay partitioned by block. Boundary rows share one partition per key.
    boundary_window = Window.partitionBy(*spec.keys, "_lane").orderBy(*spec.order)
    return (
        spec.blocked(rows)
        .withColumns(
            {
                "previous": previous.over(block_window),
                "_lane": when(is_interior, col("_block")),
            }
        )
        .withColumn("previous", coalesce("previous", previous.over(boundary_window)))
        .drop("_block", "_lane")
    )


def with_row_number(rows: DataFrame, spec: SequenceSpec, output_col: str) -> DataFrame:
    """Add a 1-based row number within each key. The input is read twice."""
    blocked = spec.blocked(rows)
    block_keys = [*spec.keys, "_block"]
    cumulative_window = Window.partitionBy(*spec.keys).orderBy("_block")
    offsets = (
        blocked.groupBy(*block_keys)
        .count()
        .select(
            *block_keys,
            (F.sum("count").over(cumulative_window) - col("count")).alias("_offset")
        )
    )
    row_number = col("_offset") + F.row_number().over(spec.in_block())
    return blocked.join(offsets, block_keys).select(
        *rows.columns, row_number.alias(output_col)
    )


def runs(
    rows: DataFrame,
    spec: SequenceSpec,
    columns: Sequence[str],
    continues: Callable[[Column, Column], Column],
    wanted: Callable[[Column], Column] = lambda row: lit(True),
) -> DataFrame:
    """Return one row per maximal run in which ``continues(earlier, later)`` holds for each pair of consecutive rows.

    Both callbacks receive rows as structs of the order columns and ``columns``. ``wanted`` filters runs and must return
    the same value for every row in a run. The result has the keys, ``length``, and three such structs: the run's
    ``first`` and ``last`` rows, and the ``next`` row after it, which is null at the end of the sequence.
    """
    segments = _runs_within_blocks(rows, spec, columns, continues)
    is_boundary = col("_opens_block") | col("next").isNull()
    # Interior segments are complete runs and stay partitioned by block. Boundary segments share one partition per key.
    candidates = segments.filter(is_boundary | wanted(col("first"))).withColumn(
        "_lane", when(~is_boundary, col("_block"))
    )
    boundary_window = Window.partitionBy(*spec.keys, "_lane").orderBy(
        "_block", "_place"
    )
    extends_previous = col("_opens_block") & _continues_run(
        continues, lag("last").over(boundary_window), col("first")
    )
    annotated = candidates.withColumns(
        {
            "next": coalesce("next", lead("first").over(boundary_window)),
            "_starts": ~extends_previous,
            "_count": F.sum("length").over(boundary_window),
        }
    )
    return (
        _merge_run_segments(annotated, boundary_window, continues)
        .filter(wanted(col("first")))
        .select(*spec.keys, "first", "last", "next", "length")
    )


def _runs_within_blocks(
    rows: DataFrame,
    spec: SequenceSpec,
    columns: Sequence[str],
    continues: Callable[[Column, Column], Column],
) -> DataFrame:
    block_window = spec.in_block()
    row = struct(*spec.order, *columns)
    single_row_segments = spec.blocked(rows).withColumns(
        {
            "first": row,
            "last": row,
            "length": lit(1),
            "next": lead(row).over(block_window),
            "_starts": ~_continues_run(continues, lag(row).over(block_window), row),
            "_count": F.row_number().over(block_window),
        }
    )
    return _merge_run_segments(
        single_row_segments, block_window, continues
    ).withColumns(
        {"_place": col("_count"), "_opens_block": col("length") == col("_count")}
    )


def _merge_run_segments(
    segments: DataFrame, window: Window, continues: Callable[[Column, Column], Column]
) -> DataFrame:
    """Keep the last segment of each run and extend it back to the segment flagged by ``_starts``.

    ``_count`` is the cumulative row count, so a run's length is the difference between two counts.
    """
    run_start = when(
        col("_starts"),
        struct("first", (col("_count") - col("length")).alias("rows_before")),
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        segments.withColumn(
            "_opening", last(run_start, ignorenulls=True).over(cumulative_window)
        )
        .filter(~_continues_run(continues, col("last"), col("next")))
        .withColumns(
            {
                "first": col("_opening.first"),
                "length": col("_count") - col("_opening.rows_before"),
            }
        )
    )


def _continues_run(
    continues: Callable[[Column, Column], Column], earlier: Column, later: Column
) -> Column:
    return (
        earlier.isNotNull()
        & later.isNotNull()
        & continues(earlier, later).eqNullSafe(True)
    )
