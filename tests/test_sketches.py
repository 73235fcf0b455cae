"""Test that sketch estimates stay within their documented error bounds relative to exact results."""

import numpy as np
import pandas as pd
import pytest

from docklake.analytics.sketches import find_heavy_hitter_stations
from docklake.plans import quality
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(scope="module", params=["awkward", "large"])
def folder(request, awkward, data_root) -> str:
    return awkward if request.param == "awkward" else str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def status(folder) -> pd.DataFrame:
    query = """
        SELECT station_id, _extracted_at::DATE AS day, last_reported IS NOT NULL AS has_report,
               dense_rank() OVER (ORDER BY station_id, last_reported) AS report,
               floor(epoch(_extracted_at)) - last_reported::DOUBLE AS lag
        FROM station_status
    """
    return run_sql(query, folder).to_pandas(date_as_object=False)


def test_lag_quantiles_are_observed_values_within_rank_error(spark, folder, status):
    lags_by_day = {
        day.date(): lags.to_numpy()
        for day, lags in status[status.lag.between(0, 30 * 86400)].groupby("day").lag
    }
    actual = collect_sorted_rows(quality.approx_report_lag_quantiles(spark, folder))
    assert [row[:3] for row in actual] == [
        (day, percentile, len(lags_by_day[day]))
        for day in lags_by_day
        for percentile in (50, 90, 99)
    ]
    for day, percentile, _, lag in actual:
        assert lag in lags_by_day[day]
        assert (
            np.mean(lags_by_day[day] < lag) - 0.002
            <= percentile / 100
            <= np.mean(lags_by_day[day] <= lag) + 0.002
        )


def test_distinct_report_estimates_are_within_three_percent(spark, folder, status):
    reports_by_day = {
        day.date(): reports.to_numpy()
        for day, reports in status[status.has_report].groupby("day").report
    }
    actual = collect_sorted_rows(quality.approx_distinct_reports(spark, folder))
    assert [row[:2] for row in actual] == [
        (day, len(reports)) for day, reports in reports_by_day.items()
    ]
    for day, _, daily_estimate, weekly_estimate in actual:
        weekly_reports = np.concatenate(
            [
                reports
                for report_day, reports in reports_by_day.items()
                if 0 <= (day - report_day).days <= 6
            ]
        )
        assert daily_estimate == pytest.approx(
            len(np.unique(reports_by_day[day])), rel=0.03
        )
        assert weekly_estimate == pytest.approx(
            len(np.unique(weekly_reports)), rel=0.03
        )


def test_finds_all_heavy_hitters_and_excludes_infrequent_stations(
    spark, folder, status
):
    exact_counts = {
        (day.date(), station_id): count
        for (day, station_id), count in status.value_counts(
            ["day", "station_id"]
        ).items()
    }
    daily_totals = {
        day.date(): count for day, count in status.day.value_counts().items()
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(quality.approx_dominant_stations(spark, folder))
    }
    assert actual.keys() >= {
        key
        for key, count in exact_counts.items()
        if count > 0.02 * daily_totals[key[0]]
    }
    for key, (estimated_rows, total_rows) in actual.items():
        assert total_rows == daily_totals[key[0]]
        assert 0.015 * total_rows <= exact_counts[key]
        assert abs(estimated_rows - exact_counts[key]) <= 0.002 * total_rows


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    status_df = spark.range(500_000, numPartitions=16).selectExpr(
        "CASE WHEN id % 1000 < 21 THEN 'over' WHEN id % 1000 < 35 THEN 'under' ELSE string(id) END AS station_id",
        "timestamp_seconds(0) AS _extracted_at",
    )
    ((_, station_id, estimated_rows, total_rows),) = collect_sorted_rows(
        find_heavy_hitter_stations(status_df)
    )
    assert (station_id, total_rows) == ("over", 500_000)
    assert 0 <= estimated_rows - 10_500 <= 0.002 * total_rows
