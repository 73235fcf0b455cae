"""Predict the probability that a non-empty station runs out of bikes within the next hour."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    unix_seconds,
    when,
)

from docklake.functions.clock import HOUR, LOCAL_ZONE
from docklake.models import holdout
from docklake.models.holdout import lag_hours, learned_mean
from docklake.scratch import materialize_with_count

_FEATURES = [
    "log_bikes",
    "log_usual_dip",
    "log_station_dip",
    "cover",
    "usual_emptiness",
    "station_emptiness",
    "trend",
]


def stockout_risk(
    status: DataFrame, test_hours: int = holdout.TEST_HOURS, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Return ``risk`` and the ``ran_empty`` label per non-empty station at the start of each of the last ``test_hours``.

    A single logistic regression, trained only on earlier slots, compares the bike count with the station's typical
    drawdown for that hour and day type. If the training data lacks either class, risk simply decays with bike count.
    """
    is_hour_start = unix_seconds("slot_start") % HOUR == 0
    hourly, test_start = holdout.hourly_history(
        status,
        test_hours,
        F.max(when(is_hour_start, col("bikes"))).alias("bikes"),
        F.min(when(~is_hour_start, col("bikes"))).alias("lowest_later"),
    )
    # Labels include the first slot of the next hour, so exclude the hour before the test period to avoid leakage.
    hourly = hourly.withColumn("in_training", col("hour") < test_start - 1)
    examples, n_stockouts = materialize_with_count(
        _build_examples(holdout.with_calendar_features(hourly, timezone)),
        "cases",
        col("in_training") & col("ran_empty"),
    )

    if (
        n_stockouts
        and not examples.filter(col("in_training") & ~col("ran_empty")).isEmpty()
    ):
        regression = LogisticRegression(regParam=1e-4, tol=1e-4, maxIter=40)
        risk = 1 / (
            1
            + exp(
                -holdout.fit_linear_score(regression, examples, _FEATURES, "ran_empty")
            )
        )
    else:
        risk = F.pow(0.5, col("bikes"))
    test_df = examples.filter(col("hour") >= test_start)
    return test_df.select(
        "station_id", "hour_start", "bikes", "ran_empty", risk.alias("risk")
    )


def _build_examples(hourly: DataFrame) -> DataFrame:
    """Build features and labels for station-hours that start with bikes and have data within the next six slots."""
    bikes, min_bikes = col("bikes"), col("lowest")
    sqrt_drawdown = when(
        (bikes > 0) & min_bikes.isNotNull(), sqrt(greatest(bikes - min_bikes, lit(0)))
    )
    station_mean = partial(learned_mean, peers=holdout.STATION_KEYS, lead_hours=1)
    seasonal_mean = partial(
        learned_mean, peers=holdout.HOUR_AND_DAY_TYPE_KEYS, lead_hours=1
    )
    # Drawdowns are averaged on a square-root scale so that a single outlier count does not dominate.
    typical_drawdown = col("usual_dip") * col("usual_dip") + 0.1
    return (
        hourly.withColumns(
            {
                "lowest": least("lowest_later", lag_hours("bikes", -1)),
                "before": lag_hours("bikes", 1),
            }
        )
        .withColumns(
            {
                "station_dip": station_mean(sqrt_drawdown, prior=1),
                "station_emptiness": station_mean(min_bikes == 0, prior=0),
            }
        )
        .withColumns(
            {
                "usual_dip": seasonal_mean(sqrt_drawdown, prior=col("station_dip")),
                "usual_emptiness": seasonal_mean(
                    min_bikes == 0, prior=col("station_emptiness")
                ),
            }
        )
        .filter((bikes > 0) & min_bikes.isNotNull())
        .select(
            *(
                "station_id",
                "hour",
                "hour_start",
                "in_training",
                "bikes",
                "usual_emptiness",
                "station_emptiness",
            ),
            (min_bikes == 0).alias("ran_empty"),
            log(bikes).alias("log_bikes"),
            log(typical_drawdown).alias("log_usual_dip"),
            log("station_dip").alias("log_station_dip"),
            (typical_drawdown / (typical_drawdown + bikes)).alias("cover"),
            (log1p(bikes) - log1p(coalesce("before", bikes))).alias("trend"),
        )
    )
