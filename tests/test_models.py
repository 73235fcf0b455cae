"""Evaluate forecasts on held-out days, and check rebalancing plans and fitted models against their defining constraints."""

from itertools import permutations
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, unix_seconds, when

from docklake.analytics.basis import BIKES_COL
from docklake.feeds import EXTRACTED_AT_COL, STATIONS
from docklake.functions.geo import distance_matrix_m
from docklake.models.forecast import forecast_availability
from docklake.models.rebalancing import rebalancing_plan, solve_min_cost_flow
from docklake.models.stockout import stockout_risk
from docklake.models.trip_flows import gravity_factors, trip_flows
from docklake.models.usage_clusters import usage_clusters
from docklake.plans.sql import prepend_shared_ctes
from docklake.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    minutes_after_noon,
    create_df,
    run_sql,
    create_status_df,
    make_status_row,
)

FORECAST_CASES_SQL = """
WITH hourly AS (SELECT station_id, slot // 6 AS hour, avg(bikes) AS bikes FROM levels GROUP BY ALL)
SELECT now.station_id, to_timestamp(now.hour * 3600), now.bikes, before.bikes
FROM hourly now
JOIN hourly before ON before.station_id = now.station_id AND before.hour = now.hour - 3
WHERE now.hour > (SELECT max(hour) - 96 FROM hourly)
"""

STOCKOUT_CASES_SQL = """
SELECT now.station_id, now.slot_start, now.bikes, min(later.bikes) = 0
FROM levels now
JOIN levels later ON later.station_id = now.station_id AND (later.slot - 1) // 6 * 6 = now.slot
WHERE now.bikes > 0 AND now.slot // 6 > (SELECT max(slot) // 6 - 96 FROM levels)
GROUP BY ALL
"""

PROFILES_SQL = """
SELECT station_id, hour(local_time) AS hour, avg(bikes) / max(avg(bikes)) OVER station
FROM levels
GROUP BY station_id, hour
WINDOW station AS (PARTITION BY station_id)
QUALIFY count(*) OVER station = 24 AND max(avg(bikes)) OVER station > 0
"""

IMBALANCES_SQL = """
WITH listed AS (
    FROM station_information
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY _extracted_at DESC, capacity DESC, region_id DESC, lat DESC, lon DESC
    ) = 1
), stock AS (
    SELECT station_id, max((_extracted_at, num_bikes_available))[2] AS bikes
    FROM station_status WHERE num_bikes_available >= 0 GROUP BY ALL
)
SELECT station_id, region_id, lat, lon, bikes::BIGINT - capacity // 2 AS surplus
FROM listed JOIN stock USING (station_id)
WHERE region_id IS NOT NULL AND capacity > 0 AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
"""

ACTIVITY_SQL = """
WITH listed AS (
    FROM station_information
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY _extracted_at DESC, region_id DESC, lat DESC, lon DESC
    ) = 1
)
SELECT station_id, region_id, lat, lon,
       sum(greatest(-change, 0))::DOUBLE AS departures, sum(greatest(change, 0))::DOUBLE AS arrivals
FROM listed JOIN changes USING (station_id)
WHERE region_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
GROUP BY ALL
"""


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def generate_stations(
    seed: int, region_sizes: dict[str, int], towns: int
) -> pd.DataFrame:
    """Generate 20-dock stations in distant towns. Bikes are skewed north in each town, so optimal moves are long."""
    rng, rows = Random(seed), []
    centres = [(rng.uniform(40, 43), rng.uniform(-76, -73)) for _ in range(towns)]
    for region_id, size in region_sizes.items():
        for i in range(size):
            (lat, lon), north, east = rng.choice(centres), rng.random(), rng.random()
            location = {
                "region_id": region_id,
                "lat": lat + north / 20,
                "lon": lon + east / 20,
            }
            bikes = round(11 * north) + rng.randrange(8)
            rows.append(
                {
                    "station_id": f"{region_id}{i}",
                    **location,
                    "capacity": 20,
                    "bikes": bikes,
                    EXTRACTED_AT_COL: minutes_after_noon(0),
                }
            )
    return index_by_station(pd.DataFrame(rows))


def index_by_station(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.set_index("station_id", drop=False).rename_axis(None)


def pairwise_distances_m(
    origins: pd.DataFrame, destinations: pd.DataFrame
) -> np.ndarray:
    return distance_matrix_m(
        origins[["lat", "lon"]].to_numpy(), destinations[["lat", "lon"]].to_numpy()
    )


@pytest.fixture(params=["sample", "awkward"])
def data(request, spark) -> Dataset:
    return Dataset(spark, request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def status(spark, sample) -> DataFrame:
    return Dataset(spark, sample).status


@pytest.fixture(scope="module")
def forecast(status) -> DataFrame:
    return forecast_availability(status)


@pytest.fixture(scope="module")
def risks(status) -> DataFrame:
    return stockout_risk(status)


def test_forecast_beats_last_value_baseline_on_held_out_days(forecast, sample):
    assert_same_rows(
        forecast.drop("predicted_bikes"),
        run_sql(prepend_shared_ctes(FORECAST_CASES_SQL), sample),
    )
    pdf = to_pandas(forecast)
    error, baseline_error = (
        np.linalg.norm(pdf[column] - pdf.actual_bikes)
        for column in ("predicted_bikes", "baseline_bikes")
    )
    assert (pdf.predicted_bikes >= 0).all()
    assert error <= 0.9 * baseline_error


def test_stockout_risk_meets_auc_and_brier_thresholds_on_held_out_days(risks, sample):
    assert_same_rows(
        risks.drop("risk"), run_sql(prepend_shared_ctes(STOCKOUT_CASES_SQL), sample)
    )
    pdf = to_pandas(risks)
    positives = pdf.ran_empty.sum()
    negatives = (~pdf.ran_empty).sum()
    roc_auc = (
        pdf.risk.rank()[pdf.ran_empty].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert pdf.risk.between(0, 1).all()
    assert roc_auc >= 0.85
    assert ((pdf.risk - pdf.ran_empty) ** 2).mean() <= 0.9 * pdf.ran_empty.var(ddof=0)


def test_predictions_do_not_leak_future_data(status, forecast, risks):
    cutoff = minutes_after_noon(7 * 24 * 60)

    def perturb_status_from(offset_minutes: int) -> DataFrame:
        is_future = (
            unix_seconds(EXTRACTED_AT_COL) >= cutoff.timestamp() + 60 * offset_minutes
        )
        return status.withColumn(
            BIKES_COL,
            when(is_future & (col(BIKES_COL) >= 0), 77).otherwise(col(BIKES_COL)),
        )

    for original_df, perturbed_df, prediction_col in (
        (forecast, forecast_availability(perturb_status_from(-120)), "predicted_bikes"),
        (risks, stockout_risk(perturb_status_from(10)), "risk"),
    ):
        results_to_cutoff = [
            to_pandas(df.where(col("hour_start") <= cutoff))
            for df in (original_df, perturbed_df)
        ]
        expected, actual = (
            pdf.sort_values(["station_id", "hour_start"])[prediction_col]
            for pdf in results_to_cutoff
        )
        assert len(expected) > 0
        np.testing.assert_allclose(actual, expected, rtol=1e-6, atol=1e-9)


def test_models_score_expected_rows_on_edge_case_data(spark, awkward):
    status_df = Dataset(spark, awkward).status
    for result_df, prediction_col, expected_sql in (
        (forecast_availability(status_df), "predicted_bikes", FORECAST_CASES_SQL),
        (stockout_risk(status_df), "risk", STOCKOUT_CASES_SQL),
        (
            usage_clusters(status_df).select(
                "station_id", posexplode("profile"), "cluster_no"
            ),
            "cluster_no",
            PROFILES_SQL,
        ),
    ):
        assert_same_rows(
            result_df.drop(prediction_col),
            run_sql(prepend_shared_ctes(expected_sql), awkward),
        )
        predictions = to_pandas(result_df)[prediction_col]
        assert (
            len(predictions) > 0
            and np.isfinite(predictions).all()
            and (predictions >= 0).all()
        )


@pytest.mark.parametrize("training_hours", [24, 48])
def test_forecast_with_short_history_is_no_worse_than_baseline(status, training_hours):
    pdf = to_pandas(forecast_availability(status, test_hours=14 * 24 - training_hours))
    error, baseline_error = (
        np.linalg.norm(pdf[column] - pdf.actual_bikes)
        for column in ("predicted_bikes", "baseline_bikes")
    )
    assert error <= baseline_error


def test_models_return_valid_predictions_without_training_data(spark):
    status_df = create_status_df(
        spark, [make_status_row("new", minutes, 4) for minutes in range(0, 200, 10)]
    )
    assert_same_rows(
        forecast_availability(status_df),
        [("new", minutes_after_noon(180), 4.0, 4.0, 4.0)],
    )
    assert to_pandas(stockout_risk(status_df)).risk.between(0, 1).tolist() == [True] * 4


def test_usage_clusters_are_compact_and_converged(status, sample):
    clustered_df = usage_clusters(status)
    profiles_df = clustered_df.select("station_id", posexplode("profile"))
    assert_same_rows(profiles_df, run_sql(prepend_shared_ctes(PROFILES_SQL), sample))

    pdf = to_pandas(clustered_df)
    features, labels = np.stack(pdf.profile), pdf.cluster_no.to_numpy()
    features -= features.mean(axis=1, keepdims=True)
    assert set(labels) == {0, 1, 2, 3}
    squared_distances = np.stack(
        [
            ((features - features[labels == cluster].mean(axis=0)) ** 2).sum(axis=1)
            for cluster in range(4)
        ],
        axis=1,
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.35 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    hourly_bikes = {
        "flat": [5] * 24,
        "also flat": [9] * 24,
        "rising": range(24),
        "dead": [0] * 24,
        "short": [3] * 23,
    }
    rows = [
        make_status_row(station_id, 60 * (hour - 24), bikes)
        for station_id, counts in hourly_bikes.items()
        for hour, bikes in enumerate(counts)
    ]
    labels = dict(
        usage_clusters(create_status_df(spark, rows))
        .select("station_id", "cluster_no")
        .collect()
    )
    assert labels.keys() == {"flat", "also flat", "rising"}
    assert labels["flat"] == labels["also flat"] != labels["rising"]


def assert_balanced_gravity_model(flows: pd.DataFrame, stations: pd.DataFrame) -> None:
    """Assert that trips match the marginals and have rank one without distance decay, which uniquely determines them."""
    assert len(flows) > 0
    for region_id, region in stations.groupby("region_id"):
        origins = region[region.departures > 0].sort_index()
        destinations = region[region.arrivals > 0].sort_index()
        trips = flows[flows.region_id == region_id].pivot(
            index="origin_id", columns="destination_id", values="trips"
        )
        assert (trips.index.tolist(), trips.columns.tolist()) == (
            origins.index.tolist(),
            destinations.index.tolist(),
        )
        scale = origins.departures.sum() / destinations.arrivals.sum()
        np.testing.assert_allclose(trips.sum(axis=1), origins.departures, rtol=1e-9)
        np.testing.assert_allclose(
            trips.sum(axis=0), destinations.arrivals * scale, rtol=1e-9
        )
        product = (
            trips.to_numpy()
            * (1 + pairwise_distances_m(origins, destinations) / 1000) ** 2
        )
        np.testing.assert_allclose(
            product, np.outer(product[:, 0], product[0]) / product[0, 0], rtol=1e-9
        )


def generate_ride_data(
    spark, region_sizes: dict[str, int]
) -> tuple[pd.DataFrame, DataFrame, DataFrame]:
    """Generate stations with departure and arrival counts, plus the matching status and station DataFrames."""
    stations = generate_stations(1, region_sizes, towns=3)
    rng = Random(2)
    stations["departures"] = [rng.choice([0, 3, 40]) for _ in stations.index]
    stations["arrivals"] = [rng.choice([0, 5, 30]) for _ in stations.index]
    status_rows = [
        make_status_row(station.station_id, 10 * slot, bikes)
        for station in stations.itertuples()
        for slot, bikes in enumerate((station.departures, 0, station.arrivals))
    ]
    return (
        stations,
        create_status_df(spark, status_rows),
        create_df(spark, stations.to_dict("records"), STATIONS.table_schema),
    )


@pytest.mark.parametrize("tile_stations", [1000, 50])
def test_trip_flows_are_balanced_across_distant_towns(spark, tile_stations):
    stations, *input_dfs = generate_ride_data(spark, {"large": 70, "small": 9})
    assert_balanced_gravity_model(
        to_pandas(trip_flows(*input_dfs, tile_stations)), stations
    )


def test_gravity_factors_match_marginals_for_5000_stations(spark):
    factors = to_pandas(gravity_factors(*generate_ride_data(spark, {"city": 5000})[1:]))
    decay = (1 + pairwise_distances_m(factors, factors) / 1000) ** -2
    origin_factors = factors.origin_factor.to_numpy()
    destination_factors = factors.destination_factor.to_numpy()
    np.testing.assert_allclose(
        origin_factors * (decay @ destination_factors), factors.departures, rtol=1e-9
    )
    np.testing.assert_allclose(
        destination_factors * (origin_factors @ decay), factors.arrivals, rtol=1e-9
    )


def test_trip_flows_match_marginals_on_full_dataset(data):
    stations = index_by_station(
        run_sql(prepend_shared_ctes(ACTIVITY_SQL), data.folder).to_pandas()
    )
    assert_balanced_gravity_model(
        to_pandas(trip_flows(data.status, data.stations)), stations
    )


def test_min_cost_flow_matches_brute_force_optimum():
    rng = np.random.default_rng(3)
    for _ in range(60):
        supply = rng.multinomial(5, [1 / 3] * 3)
        capacity = rng.multinomial(rng.integers(5, 7), [1 / 4] * 4)
        cost = rng.integers(0, 9, (3, 4)).astype(float)
        flow = solve_min_cost_flow(supply, capacity, cost)
        sources, sinks = np.repeat(range(3), supply), np.repeat(range(4), capacity)
        assert (
            (flow >= 0).all()
            and (flow.sum(axis=1) == supply).all()
            and (flow.sum(axis=0) <= capacity).all()
        )
        assert (flow * cost).sum() == min(
            cost[sources, assignment].sum()
            for assignment in set(permutations(sinks, 5))
        )


def assert_valid_plan(
    moves: pd.DataFrame, stations: pd.DataFrame, max_cost_ratio: float
) -> None:
    """Assert that the plan is feasible, complete and costs at most ``max_cost_ratio`` times the optimum."""
    assert len(moves) > 0
    outflow, inflow = (
        moves.groupby(id_col).bikes.sum() for id_col in ("from_id", "to_id")
    )
    assert (moves.bikes > 0).all() and not moves.duplicated(["from_id", "to_id"]).any()
    assert (outflow <= stations.surplus[outflow.index]).all() and (
        inflow <= -stations.surplus[inflow.index]
    ).all()
    origins = stations.loc[moves.from_id]
    destinations = stations.loc[moves.to_id]
    assert (
        origins.region_id.tolist()
        == destinations.region_id.tolist()
        == moves.region_id.tolist()
    )
    np.testing.assert_allclose(
        moves.distance_m, pairwise_distances_m(origins, destinations).diagonal()
    )

    optimal_cost = 0.0
    for region_id, region in stations.groupby("region_id"):
        sides = region[region.surplus > 0], region[region.surplus < 0]
        smaller_side, larger_side = sorted(
            sides, key=lambda side: side.surplus.abs().sum()
        )
        assert (
            moves.bikes[moves.region_id == region_id].sum()
            == smaller_side.surplus.abs().sum()
        )
        cost = pairwise_distances_m(smaller_side, larger_side)
        optimal_cost += (
            solve_min_cost_flow(
                smaller_side.surplus.abs().to_numpy(),
                larger_side.surplus.abs().to_numpy(),
                cost,
            )
            * cost
        ).sum()
    assert (moves.bikes * moves.distance_m).sum() <= max_cost_ratio * optimal_cost


@pytest.mark.parametrize("towns", [1, 12])
@pytest.mark.parametrize(
    ("district_stations", "allowance"), [(1000, 1 + 1e-9), (60, 1.5), (12, 1.5)]
)
def test_rebalancing_plan_is_near_optimal_when_regions_are_partitioned(
    spark, towns, district_stations, allowance
):
    stations = generate_stations(
        4, {"large": 300, "small": 9, "alone": 1, "heap": 30}, towns
    )
    stations.loc[stations.region_id == "heap", ["lat", "lon"]] = 1.0
    stations["surplus"] = stations.bikes - 10
    status_df = create_status_df(
        spark,
        [
            make_status_row(row.station_id, 0, row.bikes)
            for row in stations.itertuples()
        ],
    )
    stations_df = create_df(spark, stations.to_dict("records"), STATIONS.table_schema)
    assert_valid_plan(
        to_pandas(rebalancing_plan(status_df, stations_df, district_stations)),
        stations,
        allowance,
    )


def test_rebalancing_plan_is_optimal_on_full_dataset(data):
    stations = index_by_station(run_sql(IMBALANCES_SQL, data.folder).to_pandas())
    assert_valid_plan(
        to_pandas(rebalancing_plan(data.status, data.stations)), stations, 1 + 1e-9
    )


def test_rebalancing_plan_is_near_known_optimum_for_large_adversarial_layouts(spark):
    rng = np.random.default_rng(5)
    layouts = {}
    optimal_costs = {}
    metres_per_degree = distance_matrix_m(np.array([[0, 0]]), np.array([[1, 0]])).item()

    # Each deficit station has a surplus station just across a grid line, and a farther one on its own side.
    corners = [
        (40.5 + row / 64, -74 + column / 64 + 1e-5)
        for row in range(20)
        for column in range(20)
    ]
    layouts["borders"] = [
        (lat + lat_offset, lon, bikes)
        for lat, lon in corners
        for lat_offset, bikes in ((1e-4, 5), (-1e-4, 15), (3e-3, 15))
    ]
    optimal_costs["borders"] = 400 * 5 * 2e-4 * metres_per_degree

    # On a meridian with equal supply and demand, the flow across each gap equals the net surplus south of it.
    surplus = rng.permutation(np.repeat([-7, -3, -1, 1, 3, 7], 500))
    lats = np.sort(rng.uniform(40, 41, 3000))
    layouts["line"] = list(zip(lats, [-70.0] * 3000, surplus + 10))
    optimal_costs["line"] = (
        np.abs(surplus.cumsum())[:-1] * np.diff(lats)
    ).sum() * metres_per_degree

    rows = [
        (f"{region_id}{i}", region_id, *row)
        for region_id, layout in layouts.items()
        for i, row in enumerate(layout)
    ]
    stations = pd.DataFrame(
        rows, columns=["station_id", "region_id", "lat", "lon", BIKES_COL]
    )
    rows = stations.assign(
        capacity=20, **{EXTRACTED_AT_COL: minutes_after_noon(0)}
    ).to_dict("records")
    moves = to_pandas(
        rebalancing_plan(
            create_status_df(spark, rows), create_df(spark, rows, STATIONS.table_schema)
        )
    )
    assert moves.groupby("region_id").bikes.sum().to_dict() == {
        "borders": 2000,
        "line": 5500,
    }
    for region_id, cost in (
        (moves.bikes * moves.distance_m).groupby(moves.region_id).sum().items()
    ):
        assert (
            0.999 * optimal_costs[region_id] <= cost <= 1.1 * optimal_costs[region_id]
        )
