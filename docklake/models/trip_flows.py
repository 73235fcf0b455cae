"""Estimate trips between the stations of a region from count changes alone, using a gravity model.

The trip count between two stations is the product of an origin factor, a destination factor and a distance decay.
The factors are fitted by iterative proportional fitting, so trips sum to each station's departures and arrivals.

Each iteration balances a region's districts exactly, then rescales its destination and origin factors. These steps
need only sums of the trip matrix, computed per tile, so only `trip_flows` produces a row per station pair.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from docklake.analytics import basis, movement
from docklake.feeds import EXTRACTED_AT_COL
from docklake.functions.geo import distance_matrix_m, haversine_m, has_valid_position
from docklake.operators.districts import with_district
from docklake.operators.rows import latest_row_per_key, union_all
from docklake.operators.skew import lookup_join, materialize_lookup, spread
from docklake.operators.spatial import OTHER_POINT_COLUMNS, POINT_COLUMNS
from docklake.scratch import materialize

TILE_STATIONS = 2_000
"""Side length of a tile, the block of a region's trip matrix that one task processes (32 MB of doubles)."""

_TOLERANCE = 1e-10
_NEWTON_STEPS_PER_PASS = 100
_TILE_KEYS = ["region_id", "tile_row", "tile_column"]
_ORIGIN = "origin_factor"
_DESTINATION = "destination_factor"


def _distance_decay(distance_m: Column | np.ndarray) -> Column | np.ndarray:
    impedance = 1 + distance_m / 1000
    return 1 / (impedance * impedance)


def gravity_factors(
    status: DataFrame, stations: DataFrame, tile_stations: int = TILE_STATIONS
) -> DataFrame:
    """Fit the gravity model and return one row of factors per station, which determine the trips for any pair.

    ``arrivals`` are scaled to the region's total departures. Each region iterates until it converges, independently
    of the others. Convergence is guaranteed because the distance decay is never zero.
    """
    factors = _initialize_factors(status, stations, tile_stations)
    converged = []
    while True:
        factors = _rescale(
            _rescale_districts(factors), _DESTINATION, _ORIGIN, "arrivals"
        )
        factors = _rescale(factors, _ORIGIN, _DESTINATION, "departures")
        unconverged = materialize_lookup(
            factors.where(F.abs(col("correction") - 1) > _TOLERANCE)
            .groupBy("region_id")
            .count()
        )
        if not unconverged.size_bytes:
            return union_all([*converged, factors]).drop("correction")
        factors = lookup_join(factors, unconverged, ["region_id"], "left")
        converged.append(factors.where("count IS NULL").drop("count"))
        factors = factors.where("count IS NOT NULL").drop("count")


def trip_flows(
    status: DataFrame, stations: DataFrame, tile_stations: int = TILE_STATIONS
) -> DataFrame:
    """Return each region's trip matrix as rows. Unlike `gravity_factors`, the output is quadratic in region size."""
    rows, columns = _replicate_to_tiles(
        gravity_factors(status, stations, tile_stations), _ORIGIN, _DESTINATION
    )
    columns = columns.withColumnsRenamed(
        {name: f"other_{name}" for name in columns.columns if name not in _TILE_KEYS}
    )
    trips = (
        col("factor")
        * col("other_factor")
        * _distance_decay(haversine_m(*POINT_COLUMNS, *OTHER_POINT_COLUMNS))
    )
    pairs = rows.join(columns.hint("merge"), _TILE_KEYS).select(
        "station_id", "other_station_id", "region_id", trips
    )
    return pairs.toDF("origin_id", "destination_id", "region_id", "trips")


def _initialize_factors(
    status: DataFrame, stations: DataFrame, tile_stations: int
) -> DataFrame:
    locations = latest_row_per_key(
        stations, "station_id", ["region_id", *POINT_COLUMNS]
    ).drop(EXTRACTED_AT_COL)
    totals = (
        basis.get_level_changes(status)
        .groupBy("station_id")
        .agg(movement.departures(), movement.arrivals())
    )
    active = totals.where(col("departures") + col("arrivals") > 0)
    active = materialize(
        active.join(locations.where(has_valid_position()).dropna(), "station_id"),
        "activity",
    )
    active = with_district(
        active, "region_id", "station_id", max(tile_stations // 2, 1)
    )
    active = materialize(
        active.withColumn("district", xxhash64("district")), "activity"
    )
    regions = active.groupBy("region_id").agg(
        try_divide(F.sum("departures"), F.sum("arrivals")).alias("scale"),
        ceil(count("*") / tile_stations).cast("int").alias("tiles"),
    )
    # Confine each district to a few tiles to limit the number of district sums that each tile emits.
    districts = active.groupBy("district").agg(
        ceil(8 * count("*") / tile_stations).alias("parts")
    )
    with_region_stats = lookup_join(
        active, materialize_lookup(regions.where(col("scale") > 0)), ["region_id"]
    )
    initial_factors = lookup_join(
        with_region_stats, materialize_lookup(districts), ["district"]
    ).select(
        *("station_id", "region_id", *POINT_COLUMNS, "district", "tiles"),
        pmod(F.hash("district", pmod(F.hash("station_id"), "parts")), "tiles").alias(
            "tile"
        ),
        "departures",
        (col("arrivals") * col("scale")).alias("arrivals"),
        col("departures").cast("double").alias(_ORIGIN),
        col("arrivals").cast("double").alias(_DESTINATION),
    )
    return materialize(initial_factors, "factors")


def _replicate_to_tiles(
    factors: DataFrame, row_factor: str, column_factor: str
) -> tuple[DataFrame, DataFrame]:
    """For each axis, replicate the stations with a positive factor to every tile in their tile row or column."""

    def replicate_axis(factor_col: str, own_axis: str, other_axis: str) -> DataFrame:
        replicated = factors.where(col(factor_col) > 0).select(
            *(
                col(name).alias(name)
                for name in ("region_id", "station_id", *POINT_COLUMNS, "district")
            ),
            col(factor_col).alias("factor"),
            col("tile").alias(own_axis),
            explode(sequence(lit(0), col("tiles") - 1)).alias(other_axis),
        )
        return spread(replicated, _TILE_KEYS)

    return replicate_axis(row_factor, "tile_row", "tile_column"), replicate_axis(
        column_factor, "tile_column", "tile_row"
    )


def _tile_trips(rows: pd.DataFrame, columns: pd.DataFrame) -> np.ndarray:
    decay = _distance_decay(
        distance_matrix_m(
            rows[POINT_COLUMNS].to_numpy(), columns[POINT_COLUMNS].to_numpy()
        )
    )
    return rows["factor"].to_numpy()[:, None] * decay * columns["factor"].to_numpy()


def _sum_trips_by_station(rows: pd.DataFrame, columns: pd.DataFrame) -> pd.DataFrame:
    return rows[["station_id"]].assign(trips=_tile_trips(rows, columns).sum(axis=1))


def _sum_trips_by_district_pair(
    key: tuple, rows: pd.DataFrame, columns: pd.DataFrame
) -> pd.DataFrame:
    """Return one row with the tile's partial sums of the district-to-district trip matrix."""
    sums = (
        pd.DataFrame(_tile_trips(rows, columns))
        .groupby(rows["district"].to_numpy())
        .sum()
    )
    sums = sums.T.groupby(columns["district"].to_numpy()).sum().T
    return pd.DataFrame(
        [
            (
                key[0],
                sums.index.to_numpy(),
                sums.columns.to_numpy(),
                sums.to_numpy().ravel(),
            )
        ]
    )


def _rescale(
    factors: DataFrame, factor_col: str, other_factor_col: str, marginal_col: str
) -> DataFrame:
    """Scale ``factor_col`` so each station's trips sum to ``marginal_col``; add the multiplier as ``correction``."""
    rows, columns = (
        side.groupBy(*_TILE_KEYS)
        for side in _replicate_to_tiles(factors, factor_col, other_factor_col)
    )
    partial_sums = rows.cogroup(columns).applyInPandas(
        _sum_trips_by_station, "station_id string, trips double"
    )
    correction = coalesce(col(marginal_col) / col("trips"), lit(1.0))
    with_totals = factors.join(
        partial_sums.groupBy("station_id").agg(F.sum("trips").alias("trips")),
        "station_id",
        "left",
    )
    corrected = with_totals.withColumns(
        {factor_col: col(factor_col) * correction, "correction": correction}
    )
    return materialize(corrected.drop("trips"), "factors")


def _rescale_districts(factors: DataFrame) -> DataFrame:
    """Scale factors to match all district totals at once. Per-station scaling takes thousands of iterations to balance towns."""
    district_keys = ["region_id", "district"]
    marginals = factors.groupBy(*district_keys).agg(
        *(F.sum(name).alias(name) for name in ("departures", "arrivals"))
    )
    rows, columns = (
        side.groupBy(*_TILE_KEYS)
        for side in _replicate_to_tiles(factors, _ORIGIN, _DESTINATION)
    )
    partial_sums = rows.cogroup(columns).applyInPandas(
        _sum_trips_by_district_pair,
        "region string, origins array<bigint>, destinations array<bigint>, trips array<double>",
    )
    regions = marginals.groupBy("region_id").cogroup(
        spread(partial_sums, ["region"]).groupBy("region")
    )
    district_scales = regions.applyInPandas(
        _balance_districts,
        "region_id string, district bigint, push double, pull double",
    )
    corrected = lookup_join(
        factors, materialize_lookup(district_scales), district_keys
    ).withColumns(
        {
            _ORIGIN: col(_ORIGIN) * col("push"),
            _DESTINATION: col(_DESTINATION) * col("pull"),
        }
    )
    return corrected.drop("push", "pull")


def _balance_districts(districts: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
    ids = pd.Index(districts["district"])
    trips = np.zeros((len(districts), len(districts)))
    for tile_sums in shares.itertuples():
        block = np.ix_(
            ids.get_indexer(tile_sums.origins), ids.get_indexer(tile_sums.destinations)
        )
        trips[block] += tile_sums.trips.reshape(
            len(tile_sums.origins), len(tile_sums.destinations)
        )
    departures = districts["departures"].to_numpy(float)
    arrivals = districts["arrivals"].to_numpy()
    has_departures = departures > 0
    has_arrivals = arrivals > 0
    row_scale, col_scale = np.zeros((2, len(districts)))
    row_scale[has_departures], col_scale[has_arrivals] = _balance_matrix(
        trips[np.ix_(has_departures, has_arrivals)],
        departures[has_departures],
        arrivals[has_arrivals],
    )
    return districts[["region_id", "district"]].assign(push=row_scale, pull=col_scale)


def _balance_matrix(
    weights: np.ndarray, departures: np.ndarray, arrivals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column scaling factors that make ``weights`` sum to the given positive marginals.

    Newton steps converge quickly where proportional fitting is slow, such as with a remote station. If they reach
    the step limit, the next outer iteration resumes from the partial result.
    """
    arrivals, col_scale = arrivals * (departures.sum() / arrivals.sum()), np.ones(
        len(arrivals)
    )
    for _ in range(_NEWTON_STEPS_PER_PASS):
        for _ in range(20):
            col_scale = arrivals / ((departures / (weights @ col_scale)) @ weights)
        trips = (departures / (weights @ col_scale))[:, None] * weights * col_scale
        col_sums = trips.sum(axis=0)
        if np.abs(col_sums / arrivals - 1).max() < _TOLERANCE / 1000:
            break
        # Scaling all factors uniformly has no effect; the last term removes that degree of freedom from the system.
        jacobian = (
            np.diag(col_sums)
            - (trips.T / departures) @ trips
            + np.outer(col_sums, col_sums) / col_sums.sum()
        )
        step = np.linalg.solve(jacobian, arrivals - col_sums)
        col_scale *= np.exp(step / max(1.0, np.abs(step).max()))
    return departures / (weights @ col_scale), col_scale
