"""Shared forecasting helpers: a time-based train/test split and features that avoid leaking test data.

There is one row per station and UTC ``hour`` index, so per-station windows are bounded by the length of the history.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, lit, when

from docklake.analytics import basis
from docklake.functions import clock
from docklake.functions.clock import HOUR
from docklake.scratch import materialize_with_metric

TEST_HOURS = 96

HOUR_AND_DAY_TYPE_KEYS = ("station_id", "local_hour", "weekend")
HOUR_OF_DAY_KEYS = ("station_id", "local_hour")
STATION_KEYS = ("station_id",)


def hourly_history(
    status: DataFrame, test_hours: int, *aggregates: Column
) -> tuple[DataFrame, int]:
    """Return `basis.aggregate_levels_by_hour` and the first hour of a test period ending at the last hour with data."""
    hourly, last_hour = materialize_with_metric(
        basis.aggregate_levels_by_hour(status, *aggregates), "hourly", F.max("hour")
    )
    return hourly, (last_hour or 0) - test_hours + 1


def with_calendar_features(hourly: DataFrame, timezone: str) -> DataFrame:
    """Add calendar features, and repartition by station once for all downstream window functions."""
    start = clock.period_start("hour", HOUR)
    return hourly.repartition("station_id").withColumns(
        {
            "hour_start": start,
            "local_hour": clock.local_hour(start, timezone),
            "weekend": clock.is_weekend(start, timezone),
        }
    )


def learned_mean(
    value: Column,
    peers: Sequence[str],
    lead_hours: int,
    prior: Column | float | None = None,
) -> Column:
    """Return the expanding mean of ``value`` over ``in_training`` rows at least ``lead_hours`` earlier.

    The window is partitioned by ``peers``. Training rows, like test rows, use only past data. A ``prior`` counts as one
    extra observation; without it, the mean of an empty window is null.
    """
    training_value = when(col("in_training"), value.cast("double"))
    window = (
        Window.partitionBy(*peers)
        .orderBy("hour")
        .rangeBetween(Window.unboundedPreceding, -lead_hours)
    )
    if prior is None:
        return avg(training_value).over(window)
    return (coalesce(F.sum(training_value).over(window), lit(0.0)) + prior) / (
        count(training_value).over(window) + 1
    )


def lag_hours(value: str, hours: int) -> Column:
    """Return the station's ``value`` exactly ``hours`` earlier, or null if that hour has no row."""
    return F.max(value).over(
        Window.partitionBy("station_id").orderBy("hour").rangeBetween(-hours, -hours)
    )


def fit_linear_score(
    estimator: Estimator,
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> Column:
    """Fit a linear model on the ``in_training`` rows and return its score as a native column expression, not a UDF."""
    vector = array_to_vector(array(*feature_cols)).alias("features")
    train_df = examples.filter("in_training").select(
        vector, col(label_col).cast("double").alias("label")
    )
    model = estimator.fit(train_df)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))
