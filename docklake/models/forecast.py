"""Forecast each station's bike count a few hours ahead."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, log1p, max_by, signum

from docklake.functions.clock import LOCAL_ZONE
from docklake.models import holdout
from docklake.models.holdout import lag_hours, learned_mean
from docklake.scratch import materialize_with_count

_FEATURES = [
    "weekly_swing",
    "daily_swing",
    "below_usual",
    "below_average",
    "momentum",
    "closing_drift",
]


def forecast_availability(
    status: DataFrame,
    horizon_hours: int = 3,
    test_hours: int = holdout.TEST_HOURS,
    timezone: str = LOCAL_ZONE,
) -> DataFrame:
    """Predict hourly mean bike counts for the last ``test_hours``, training only on earlier hours.

    ``baseline_bikes`` is the value ``horizon_hours`` earlier, the latest available at prediction time. A single linear
    model for all stations predicts the change from that baseline, using each station's seasonality and its recent
    level and trend. With no training data, the forecast falls back to the baseline.
    """
    hourly, test_start = holdout.hourly_history(
        status,
        test_hours,
        avg("bikes").alias("actual_bikes"),
        max_by("bikes", "slot").alias("closing_bikes"),
    )
    hourly = hourly.withColumn("in_training", col("hour") < test_start)
    examples = _build_examples(
        holdout.with_calendar_features(hourly, timezone), horizon_hours
    )
    examples, n_training_rows = materialize_with_count(
        examples, "examples", col("in_training")
    )
    regression = LinearRegression(solver="normal", regParam=0.01)
    predicted_change = (
        holdout.fit_linear_score(regression, examples, _FEATURES, "change")
        if n_training_rows
        else lit(0.0)
    )
    predicted_bikes = greatest(
        col("baseline_bikes") + predicted_change, lit(0.0)
    ).alias("predicted_bikes")
    test_df = examples.filter(~col("in_training"))
    return test_df.select(
        "station_id", "hour_start", "actual_bikes", "baseline_bikes", predicted_bikes
    )


def _damp_trend(trend: Column) -> Column:
    """Apply a signed log transform to limit extrapolation from outlier counts."""
    return signum(trend) * log1p(F.abs(trend))


def _build_examples(hourly: DataFrame, horizon: int) -> DataFrame:
    """Build the ``change`` label and its features. All features are bike count differences, so nulls are filled with 0."""
    actual = col("actual_bikes")
    baseline = col("baseline_bikes")
    change = actual - baseline
    lagged = hourly.withColumns(
        {
            "baseline_bikes": lag_hours("actual_bikes", horizon),
            "before_baseline": lag_hours("actual_bikes", horizon + 1),
            "closing_then": lag_hours("closing_bikes", horizon),
            "average": learned_mean(actual, holdout.STATION_KEYS, horizon),
        }
    )
    features = {
        "weekly_swing": learned_mean(
            change, holdout.HOUR_AND_DAY_TYPE_KEYS, horizon, prior=0.0
        ),
        "daily_swing": learned_mean(
            change, holdout.HOUR_OF_DAY_KEYS, horizon, prior=0.0
        ),
        "below_usual": learned_mean(
            baseline, holdout.HOUR_AND_DAY_TYPE_KEYS, horizon, prior=col("average")
        )
        - baseline,
        "below_average": col("average") - baseline,
        "momentum": _damp_trend(baseline - col("before_baseline")),
        "closing_drift": _damp_trend(col("closing_then") - baseline),
    }
    return (
        lagged.filter(baseline.isNotNull())
        .withColumns({"change": change, **features})
        .select(
            "station_id",
            "hour_start",
            "in_training",
            actual,
            baseline,
            "change",
            *_FEATURES
        )
        .fillna(0.0, _FEATURES)
    )
