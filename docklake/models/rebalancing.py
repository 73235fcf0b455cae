"""Plan short-distance bike moves within each region that bring stations towards half capacity.

This is a transportation problem, partitioned into districts of bounded size. The initial plan solves each district,
then matches the remaining imbalances between district centroids. That plan is suboptimal at district boundaries, so it
is refined until convergence: moves are repartitioned into districts with shifted boundaries, and each district is
re-solved for the sources and destinations of its moves. For a single-district region, the initial plan is optimal.
"""

import logging
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    stack,
    struct,
    to_json,
    when,
    xxhash64,
)

from docklake.analytics.basis import BIKES_COL, get_latest_bike_counts
from docklake.functions.geo import distance_matrix_m, haversine_m, has_valid_position
from docklake.operators.districts import with_district
from docklake.operators.rows import latest_row_per_key, union_all
from docklake.operators.skew import lookup_join, materialize_lookup, spread
from docklake.operators.spatial import POINT_COLUMNS
from docklake.scratch import materialize, materialize_with_metric

log = logging.getLogger(__name__)

MAX_DISTRICT_STATIONS = 1_000

MIN_IMPROVEMENT = 0.03
"""Optimization stops when a full pass, over all scales and both move endpoints, cuts cost by less than this fraction."""

# Each plan row is either a move or an unmatched surplus or deficit, whose other endpoint is null.
_FROM, _TO = (
    [f"{endpoint}_{name}" for name in ("id", *POINT_COLUMNS)]
    for endpoint in ("from", "to")
)
_PLAN_SCHEMA = (
    "region_id string, from_id string, from_lat double, from_lon double, to_id string, to_lat double, to_lon double, "
    "bikes bigint"
)
_IS_MOVE = "from_id IS NOT NULL AND to_id IS NOT NULL"

# Grid offsets in degrees, chosen so that their multiples never repeat an earlier grid line position.
_GRID_SHIFTS = {"lat": 0.7548776662466927, "lon": 0.5698402909980532}


def compute_imbalances(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Return stations with valid coordinates that are not half full, with their ``surplus`` (negative for a deficit)."""
    latest_stations = latest_row_per_key(
        stations, "station_id", ["capacity", "region_id", *POINT_COLUMNS]
    )
    valid_stations = latest_stations.where(
        col("region_id").isNotNull() & (col("capacity") > 0) & has_valid_position()
    )
    bike_counts = get_latest_bike_counts(status.where(col(BIKES_COL) >= 0))
    return (
        valid_stations.join(bike_counts, "station_id")
        .select(
            "station_id",
            "region_id",
            *POINT_COLUMNS,
            (col(BIKES_COL) - floor(col("capacity") / 2)).alias("surplus"),
        )
        .where(col("surplus") != 0)
    )


def rebalancing_plan(
    status: DataFrame,
    stations: DataFrame,
    max_district_size: int = MAX_DISTRICT_STATIONS,
) -> DataFrame:
    """Return moves that clear each region's total surplus or total deficit, whichever is smaller."""
    if max_district_size < 4:
        raise ValueError("A district must hold at least 4 stations")
    nodes = materialize(
        compute_imbalances(status, stations).withColumnRenamed("station_id", "id"),
        "imbalances",
    )
    plan = materialize(_build_initial_plan(nodes, max_district_size), "plan")
    large_plan, small_plan = _split_by_region_size(plan, nodes, max_district_size)
    moves = (
        small_plan
        if large_plan is None
        else small_plan.union(_optimize_plan(large_plan, max_district_size))
    ).where(_IS_MOVE)
    return moves.groupBy("from_id", "to_id", "region_id").agg(
        F.sum("bikes").cast("int").alias("bikes"),
        F.max(_move_distance_m()).alias("distance_m"),
    )


def _move_distance_m() -> Column:
    return haversine_m(*_FROM[1:], *_TO[1:])


def _split_by_region_size(
    rows: DataFrame, nodes: DataFrame, max_district_size: int
) -> tuple[DataFrame | None, DataFrame]:
    """Split ``rows`` into regions with more than ``max_district_size`` nodes (None if there are none) and the rest."""
    large_regions = materialize_lookup(
        nodes.groupBy("region_id").count().where(col("count") > max_district_size)
    )
    if not large_regions.size_bytes:
        return None, rows
    joined = lookup_join(rows, large_regions, ["region_id"], "left")
    return joined.where("count IS NOT NULL").drop("count"), joined.where(
        "count IS NULL"
    ).drop("count")


def _to_unmatched_moves(nodes: DataFrame, *extra_cols: Column | str) -> DataFrame:
    sides = ((_FROM, col("surplus") > 0), (_TO, col("surplus") < 0))
    endpoint_cols = [
        when(cond, col(name)).alias(alias)
        for aliases, cond in sides
        for name, alias in zip(("id", *POINT_COLUMNS), aliases)
    ]
    return nodes.select(
        "region_id", *endpoint_cols, F.abs("surplus").alias("bikes"), *extra_cols
    )


def _remaining_imbalances(nodes: DataFrame, moves: DataFrame) -> DataFrame:
    outflows = moves.select(
        stack(lit(2), "from_id", "bikes", "to_id", -col("bikes")).alias("id", "given")
    )
    return (
        nodes.join(
            outflows.groupBy("id").agg(F.sum("given").alias("given")), "id", "left"
        )
        .withColumn("surplus", col("surplus") - coalesce("given", lit(0)))
        .where(col("surplus") != 0)
        .drop("given")
    )


def _build_initial_plan(nodes: DataFrame, max_district_size: int) -> DataFrame:
    """Build a plan for ``nodes``, which are stations at the top level and district centroids in recursive calls."""
    large_region_nodes, small_region_nodes = _split_by_region_size(
        nodes, nodes, max_district_size
    )
    plan = _solve_districts(
        _to_unmatched_moves(small_region_nodes, col("region_id").alias("district"))
    )
    if large_region_nodes is None:
        return plan
    large_region_nodes = materialize(
        with_district(
            large_region_nodes, "region_id", "id", max_district_size, max_district_size
        ),
        "districts",
    )
    local_moves = materialize(
        _solve_districts(_to_unmatched_moves(large_region_nodes, "district")).where(
            _IS_MOVE
        ),
        "moves",
    )
    residuals = materialize(
        _remaining_imbalances(large_region_nodes, local_moves), "left-over"
    )
    centroids = residuals.groupBy("region_id", col("district").alias("id")).agg(
        *(
            (F.sum(col(axis) * col("surplus")) / F.sum("surplus")).alias(axis)
            for axis in POINT_COLUMNS
        ),
        F.sum("surplus").alias("surplus"),
    )
    cross_moves = _build_initial_plan(
        materialize(centroids, "centres"), max_district_size
    ).where(_IS_MOVE)
    cross_moves = materialize(
        _disaggregate_moves(
            _disaggregate_moves(cross_moves, residuals, _FROM, _TO),
            residuals,
            _TO,
            _FROM,
        ),
        "moves",
    )
    return union_all(
        [
            plan,
            local_moves,
            cross_moves,
            _to_unmatched_moves(_remaining_imbalances(residuals, cross_moves)),
        ]
    )


def _disaggregate_moves(
    moves: DataFrame,
    members: DataFrame,
    endpoint_cols: list[str],
    opposite_cols: list[str],
) -> DataFrame:
    """Replace the district at one endpoint of each move with its members, matching overlapping cumulative bike ranges."""
    move_bikes = col("bikes")
    member_bikes = F.abs("surplus")
    move_cumsum = (
        F.sum(move_bikes)
        .over(Window.partitionBy(endpoint_cols[0]).orderBy(opposite_cols[0]))
        .alias("move_until")
    )
    member_cumsum = (
        F.sum(member_bikes)
        .over(Window.partitionBy("district").orderBy("id"))
        .alias("member_until")
    )
    moves = moves.select(
        "region_id",
        col(endpoint_cols[0]).alias("district"),
        *opposite_cols,
        "bikes",
        move_cumsum,
    )
    members = members.select("district", "id", *POINT_COLUMNS, "surplus", member_cumsum)
    overlap = least("move_until", "member_until") - greatest(
        col("move_until") - move_bikes, col("member_until") - member_bikes
    )
    allocations = (
        moves.join(members, "district")
        .where(overlap > 0)
        .withColumnsRenamed(dict(zip(("id", *POINT_COLUMNS), endpoint_cols)))
    )
    return allocations.select("region_id", *_FROM, *_TO, overlap.alias("bikes"))


def _optimize_plan(plan: DataFrame, max_district_size: int) -> DataFrame:
    """Iteratively reduce a plan's cost in bike-metres. No step increases it or changes the number of bikes moved."""
    max_rows = plan.groupBy("region_id").count().agg(F.max("count")).first()[0]
    scales = [
        max_district_size * 16**level
        for level in range(max_rows.bit_length())
        if max_district_size * 16**level < max_rows
    ]
    cost_expr = coalesce(F.sum(col("bikes") * _move_distance_m()), lit(0.0))
    step_counter = count(1)
    cost = plan.agg(cost_expr).first()[0]
    while cost:
        prev_cost = cost
        for sample_size, endpoint in [
            *((sample_size, "from") for sample_size in scales),
            (None, "to"),
            (None, "from"),
        ]:
            plan, cost = materialize_with_metric(
                _reoptimize_districts(
                    plan, max_district_size, next(step_counter), sample_size, endpoint
                ),
                "plan",
                cost_expr,
            )
        log.info(
            "Revising shortened the plan from %.0f to %.0f bike-metres", prev_cost, cost
        )
        if cost > (1 - MIN_IMPROVEMENT) * prev_cost:
            break
    return plan


def _reoptimize_districts(
    plan: DataFrame,
    max_district_size: int,
    step: int,
    sample_size: int | None,
    endpoint: str,
) -> DataFrame:
    """Re-solve districts on a shifted grid, locating each row by its ``endpoint``, or by the other one if that is null.

    With ``sample_size``, roughly that many rows per region are sampled, with moves weighted by cost. Sampled districts
    cover a wider area, so opposing long moves can cancel out or be matched to distant spare supply or demand.
    """
    key = to_json(struct("from_id", "to_id", lit(step)))
    rows = (
        plan.groupBy("region_id", *_FROM, *_TO)
        .agg(F.sum("bikes").alias("bikes"))
        .withColumn("key", key)
    )
    is_sampled = lit(True)
    if sample_size is not None:
        rows = rows.withColumns(
            {
                "kind": expr(_IS_MOVE),
                "weight": coalesce(col("bikes") * _move_distance_m(), "bikes"),
            }
        )
        total_weights = rows.groupBy("region_id", "kind").agg(
            F.sum("weight").alias("total")
        )
        rows = lookup_join(
            rows, materialize_lookup(total_weights), ["region_id", "kind"]
        )
        is_sampled = pmod(xxhash64("key"), lit(2**32)) / 2**32 * col(
            "total"
        ) < 0.4 * sample_size * col("weight")
    shifted_coords = {
        axis: coalesce(f"{endpoint}_{axis}", f"from_{axis}", f"to_{axis}")
        + step * shift % 1
        for axis, shift in _GRID_SHIFTS.items()
    }
    rows = materialize(
        rows.withColumns(shifted_coords | {"takes_part": is_sampled}), "plan"
    )
    districts = with_district(
        rows.where("takes_part"), "region_id", "key", 1, max_district_size
    )
    return _solve_districts(districts).union(
        rows.where("NOT takes_part").select(*plan.columns)
    )


def _solve_districts(rows: DataFrame) -> DataFrame:
    return (
        spread(rows, ["district"])
        .groupBy("district")
        .applyInPandas(_solve_district_plan, _PLAN_SCHEMA)
    )


def _solve_district_plan(rows: pd.DataFrame) -> pd.DataFrame:
    """Return the minimum-cost plan for the supply and demand at the endpoints of one district's rows."""
    sources, sinks = (
        rows.groupby(endpoint_cols, as_index=False)["bikes"].sum()
        for endpoint_cols in (_FROM, _TO)
    )
    supply = sources.pop("bikes").to_numpy()
    demand = sinks.pop("bikes").to_numpy()
    distances = distance_matrix_m(
        sources[_FROM[1:]].to_numpy(), sinks[_TO[1:]].to_numpy()
    )
    flow = (
        solve_min_cost_flow(supply, demand, distances)
        if supply.sum() <= demand.sum()
        else solve_min_cost_flow(demand, supply, distances.T).T
    )
    # Add a dummy row and column for the null endpoint to hold unmatched demand and supply.
    flow = np.block(
        [[flow, (supply - flow.sum(axis=1))[:, None]], [demand - flow.sum(axis=0), 0]]
    )
    source_indices, sink_indices = np.nonzero(flow)
    endpoints = (
        nodes.reindex(indices).reset_index(drop=True)
        for nodes, indices in ((sources, source_indices), (sinks, sink_indices))
    )
    return pd.concat(endpoints, axis=1).assign(
        region_id=rows["region_id"].iloc[0], bikes=flow[source_indices, sink_indices]
    )


def solve_min_cost_flow(
    supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the min-cost flow matrix for all ``supply`` by successive shortest paths. Requires enough ``capacity``."""
    flow = np.zeros(cost.shape, dtype=np.int64)
    capacity = capacity.copy()
    potential = np.zeros(
        len(capacity)
    )  # Increases for saturated sinks, so every flow minimizes cost plus potential.
    for source, remaining in enumerate(supply):
        while remaining:
            distance = cost[source] + potential
            prev_source = np.full(len(capacity), source)
            prev_sink = {source: None}
            visited = np.zeros(len(capacity), dtype=bool)
            while not capacity[sink := np.where(visited, np.inf, distance).argmin()]:
                visited[sink] = True
                for other_source in np.flatnonzero(flow[:, sink]):
                    if other_source not in prev_sink:
                        prev_sink[other_source] = sink
                        new_distance = (
                            cost[other_source]
                            + potential
                            + (
                                distance[sink]
                                - cost[other_source, sink]
                                - potential[sink]
                            )
                        )
                        is_shorter = ~visited & (new_distance < distance)
                        distance[is_shorter], prev_source[is_shorter] = (
                            new_distance[is_shorter],
                            other_source,
                        )
            potential[visited] += distance[sink] - distance[visited]

            forward_edges, reverse_edges = [(prev_source[sink], sink)], []
            while (path_sink := prev_sink[forward_edges[-1][0]]) is not None:
                reverse_edges.append((forward_edges[-1][0], path_sink))
                forward_edges.append((prev_source[path_sink], path_sink))
            bottleneck = min(
                remaining, capacity[sink], *(flow[edge] for edge in reverse_edges)
            )
            for edge in forward_edges:
                flow[edge] += bottleneck
            for edge in reverse_edges:
                flow[edge] -= bottleneck
            capacity[sink] -= bottleneck
            remaining -= bottleneck
    return flow
