"""Exact quantiles from a histogram, so cost scales with a group's distinct values rather than its row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative count ``at_or_below`` and the group ``total`` to a histogram of ``value_col`` and ``count``."""
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    return histogram.withColumns(
        {
            "at_or_below": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate `with_cumulative_counts` output to the smallest value whose cumulative percentage reaches ``percent``."""
    return F.min(
        when(col("at_or_below") * 100 >= col("total") * percent, col(value_col))
    )


def with_median(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group's median to every row; for an even count it is the mean of the two middle values."""
    group_window = Window.partitionBy(*group_cols)
    lower = percentile(value_col, 50).over(group_window)
    upper = F.min(when(col("at_or_below") * 2 > col("total"), col(value_col))).over(
        group_window
    )
    median = (lower.cast("double") + upper) / 2
    return with_cumulative_counts(histogram, group_cols, value_col).select(
        *histogram.columns, median.alias(output_col)
    )
