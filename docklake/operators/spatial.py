"""Exact radius and nearest-neighbour searches, implemented as equi-joins on grid cells.

Cells are cubes in 3D Cartesian space, so the poles and the date line need no special handling, and chord distance
gives the same ordering as great-circle distance. Rows with the same position share one search.

`with_nearest` and `find_neighbourhoods` count their targets in hierarchical grids, and expand a dense cell only when
its bounding box is inconclusive. This avoids enumerating all pairs in a dense area. Each search matches a bounded
number of rows per cell, which lets adaptive query execution split the searches that hit the same cell.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    collect_list,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    radians,
    row_number,
    sequence,
    shiftright,
    sin,
    sort_array,
    struct,
    when,
)

from docklake.functions.geo import EARTH_RADIUS_M, haversine_m
from docklake.operators.skew import (
    SALT,
    lookup_join,
    materialize_lookup,
    salt_hot_keys,
    spread,
)
from docklake.scratch import materialize, materialize_with_count

POINT_COLUMNS = ["lat", "lon"]
OTHER_POINT_COLUMNS = ["other_lat", "other_lon"]
CLUSTER_COLUMNS = ["other_id", "other_weight"]

LEAF_SIZE = 128
"""Maximum number of targets in a cell for a search to compare them by brute force."""

PAIRS_PER_SALT = 1_000_000

_AXES = ("x", "y", "z")
_CUBE_KEYS = [f"cube_{axis}" for axis in _AXES]
_CELL_KEYS = ["level", *_CUBE_KEYS]
_ROOT_SIDE_M = (
    2.0**24
)  # The root cube encloses the globe. Each level divides the side length by four.
_MAX_LEVEL = 14  # Side length of 6 cm.
_TOLERANCE_M = 0.001  # Keeps floating-point error from pruning a true neighbour.


def radius_self_join(locations: DataFrame, radius_m: float) -> DataFrame:
    """Join each row of ``locations`` to every row within ``radius_m``, including itself, and add ``distance_m``.

    Right-side columns are prefixed with ``other_``. Deduplicate by position first unless every pair is needed.
    Dense cubes are salted to distribute their pairs across tasks.
    """
    search_radius = radius_m + _TOLERANCE_M
    points = _with_cartesian_coordinates(locations)
    side_length = lit(2 * search_radius)
    probes = _explode_nearby_cubes(points, lit(search_radius), side_length).drop(*_AXES)
    targets = _with_cube_index(points, side_length).select(
        *_CUBE_KEYS, *_alias_as_other(locations.columns)
    )
    salt_counts = targets.groupBy(*_CUBE_KEYS).agg(
        (F.pow(count("*"), 2) / PAIRS_PER_SALT).alias("salts")
    )
    probes, targets = salt_hot_keys(probes, targets, _CUBE_KEYS, salt_counts)
    return (
        spread(probes, [*_CUBE_KEYS, SALT])
        .join(targets, [*_CUBE_KEYS, SALT])
        .drop(*_CUBE_KEYS, SALT)
        .withColumn("distance_m", haversine_m(*POINT_COLUMNS, *OTHER_POINT_COLUMNS))
        .filter(col("distance_m") <= radius_m)
    )


class Neighbourhoods(NamedTuple):
    """The neighbours within a radius of each location, including itself, as clusters instead of individual pairs.

    A cluster is one location, or several that are also within the radius of each other. It is identified by
    `CLUSTER_COLUMNS`: its minimum id and total weight. A location's clusters are disjoint.

    Attributes:
        reach: One row per location and cluster, with ``near_m`` and ``far_m`` bounding the distance to its members.
        members: One row per cluster and member position.
    """

    reach: DataFrame
    members: DataFrame


def find_neighbourhoods(
    locations: DataFrame,
    radius_m: float,
    leaf_size: int = LEAF_SIZE,
    small_nearby: bool = False,
) -> Neighbourhoods:
    """Find the clusters of neighbours within ``radius_m`` of each location.

    ``locations`` must have one row per position, with an ``id`` and a positive ``weight``. With ``small_nearby``,
    no cluster is wider than its distance from the location, which suits callers that expand the nearest clusters.
    """
    chord_m = 2 * EARTH_RADIUS_M * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2)
    search_radius = chord_m + _TOLERANCE_M
    first_level = min(
        max(math.floor(math.log(_ROOT_SIDE_M / search_radius, 4)), 0), _MAX_LEVEL
    )
    cell_members = _explode_levels(_with_cartesian_coordinates(locations), first_level)
    aggregates = (F.min("id").alias("other_id"), F.sum("weight").alias("other_weight"))
    cells = materialize(_aggregate_cells(cell_members, *aggregates), "cells")

    start_cells = _explode_nearby_cubes(
        _with_cartesian_coordinates(locations).withColumn("level", lit(first_level)),
        lit(search_radius),
        _side(),
    )
    is_cluster = (greatest("far", "diagonal") <= chord_m) & (col("size") > 1)
    if small_nearby:
        is_cluster &= col("diagonal") <= col("near")
    matched_cells = _traverse_octree(
        start_cells,
        cells,
        lambda pairs: pairs.filter(col("near") <= search_radius),
        ~is_cluster,
        leaf_size,
    )

    def chord_to_arc_length(chord_length: Column) -> Column:
        return 2 * EARTH_RADIUS_M * asin(chord_length / (2 * EARTH_RADIUS_M))

    clusters = matched_cells.filter(is_cluster).withColumns(
        {
            "near_m": chord_to_arc_length(col("near") - _TOLERANCE_M),
            "far_m": chord_to_arc_length(col("far")),
        }
    )
    singletons = (
        matched_cells.filter(~is_cluster)
        .select("id", *POINT_COLUMNS, *_CELL_KEYS)
        .join(
            cell_members.select(
                *_CELL_KEYS, *_alias_as_other(["id", "weight", *POINT_COLUMNS])
            ),
            _CELL_KEYS,
        )
        .withColumns(
            dict.fromkeys(
                ("near_m", "far_m"), haversine_m(*POINT_COLUMNS, *OTHER_POINT_COLUMNS)
            )
        )
        .filter(col("far_m") <= radius_m)
    )
    reach_columns = ("id", *POINT_COLUMNS, *CLUSTER_COLUMNS, "near_m", "far_m")
    cluster_members = (
        cell_members.join(
            clusters.select(*_CELL_KEYS, *CLUSTER_COLUMNS).distinct(), _CELL_KEYS
        )
        .select(*CLUSTER_COLUMNS, *POINT_COLUMNS)
        .distinct()
    )
    return Neighbourhoods(
        clusters.select(*reach_columns).union(singletons.select(*reach_columns)),
        cluster_members.union(locations.select("id", "weight", *POINT_COLUMNS)),
    )


def with_nearest(
    probes: DataFrame,
    targets: DataFrame,
    target_id_col: str,
    k: int,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Add ``nearest`` to every probe: its ``k`` nearest targets, at any distance, as (distance_m, id) structs.

    Ties are broken by the smaller id; the array is null if there are no targets. Each search starts at a grid level
    based on local density, which keeps both dense cities and remote outliers cheap.
    """
    is_top_k = (
        row_number().over(Window.partitionBy(*POINT_COLUMNS).orderBy(target_id_col))
        <= k
    )
    candidates = targets.select(
        col(target_id_col).alias("id"), *POINT_COLUMNS, is_top_k.alias("can_win")
    ).filter("can_win")
    cell_members = _explode_levels(_with_cartesian_coordinates(candidates))
    cells = materialize(_aggregate_cells(cell_members), "cells")

    # The smallest enclosing cell with at least k targets bounds a probe's search radius.
    bounding_cells = cells.filter((col("size") >= k) | (col("level") == 0))
    start_level = floor(log(4.0, _ROOT_SIDE_M / col("reach"))).cast("int")
    searches = (
        _with_distance_bounds(
            _explode_levels(
                _with_cartesian_coordinates(probes.select(*POINT_COLUMNS).distinct())
            ).join(bounding_cells, _CELL_KEYS)
        )
        .groupBy(*POINT_COLUMNS, *_AXES)
        .agg(F.min("far").alias("reach"))
        .withColumn("level", greatest(least(start_level, lit(_MAX_LEVEL)), lit(0)))
    )
    start_cells = _explode_nearby_cubes(searches, col("reach"), _side())
    leaf_cells = _traverse_octree(
        start_cells,
        cells,
        lambda pairs: _prune_distant_cells(pairs, k),
        lit(True),
        leaf_size,
    )

    nearest_targets = (
        leaf_cells.join(
            cell_members.select(*_CELL_KEYS, "id", *_alias_as_other(POINT_COLUMNS)),
            _CELL_KEYS,
        )
        .select(
            *POINT_COLUMNS,
            "id",
            haversine_m(*POINT_COLUMNS, *OTHER_POINT_COLUMNS).alias("distance_m"),
        )
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy(*POINT_COLUMNS).orderBy("distance_m", "id")
            ),
        )
        .filter(col("rank") <= k)
        .groupBy(*POINT_COLUMNS)
        .agg(sort_array(collect_list(struct("distance_m", "id"))).alias("nearest"))
    )
    return lookup_join(
        probes, materialize_lookup(nearest_targets), POINT_COLUMNS, "left"
    )


def _alias_as_other(columns: Sequence[str]) -> list[Column]:
    return [col(name).alias(f"other_{name}") for name in columns]


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add x, y and z in metres, measured from a corner of the root cube."""
    lat, lon = radians("lat"), radians("lon")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return df.withColumns(
        {
            axis: (component + 1) * EARTH_RADIUS_M
            for axis, component in zip(_AXES, unit_vector)
        }
    )


def _side() -> Column:
    return _ROOT_SIDE_M / F.pow(4, "level")


def _with_cube_index(points: DataFrame, side_length: Column) -> DataFrame:
    return points.withColumns(
        {f"cube_{axis}": floor(col(axis) / side_length) for axis in _AXES}
    )


def _explode_levels(points: DataFrame, first_level: int = 0) -> DataFrame:
    """Explode each point into one row per grid level, with the index of its enclosing cell."""
    levels = explode(sequence(lit(first_level), lit(_MAX_LEVEL)))
    return _with_cube_index(points.withColumn("level", levels), _side())


def _explode_nearby_cubes(
    points: DataFrame, radius: Column, side_length: Column
) -> DataFrame:
    """Explode each point into one row per cube within ``radius`` of it along all three axes."""
    for axis in _AXES:
        cube_indices = sequence(
            floor((col(axis) - radius) / side_length),
            floor((col(axis) + radius) / side_length),
        )
        points = points.withColumn(f"cube_{axis}", explode(cube_indices))
    return points


def _aggregate_cells(cell_members: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each non-empty cell with its ``size``, the bounding box of its targets, and any extra ``aggregates``."""
    bounding_box = [
        agg_fn(axis).alias(f"{prefix}_{axis}")
        for axis in _AXES
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    ]
    return cell_members.groupBy(*_CELL_KEYS).agg(
        count("*").alias("size"), *bounding_box, *aggregates
    )


def _with_distance_bounds(pairs: DataFrame) -> DataFrame:
    """Replace each point-cell pair's bounding box with its ``diagonal`` and the distance bounds ``near`` and ``far``."""

    def build_norm_sql(component_template: str) -> str:
        return (
            "sqrt("
            + " + ".join(f"pow({component_template.format(axis)}, 2)" for axis in _AXES)
            + ")"
        )

    return pairs.selectExpr(
        *(name for name in pairs.columns if not name.startswith(("min_", "max_"))),
        build_norm_sql("greatest(min_{0} - {0}, {0} - max_{0}, 0)") + " AS near",
        build_norm_sql("greatest({0} - min_{0}, max_{0} - {0})")
        + f" + {_TOLERANCE_M} AS far",
        build_norm_sql("max_{0} - min_{0}") + f" + {_TOLERANCE_M} AS diagonal",
    )


def _traverse_octree(
    start_cells: DataFrame,
    cells: DataFrame,
    prune: Callable[[DataFrame], DataFrame],
    needs_refinement: Column,
    leaf_size: int,
) -> DataFrame:
    """Join searches to their starting cells, then expand dense cells into their children while ``needs_refinement`` holds.

    At each level, ``prune`` drops the pairs that cannot affect the result.
    """
    search_columns = [name for name in start_cells.columns if name not in _CELL_KEYS]
    should_expand = (
        needs_refinement & (col("size") > leaf_size) & (col("level") < _MAX_LEVEL)
    )
    children = cells.withColumn(
        "parent", array(col("level") - 1, *(shiftright(name, 2) for name in _CUBE_KEYS))
    )
    pairs = _with_distance_bounds(start_cells.join(cells, _CELL_KEYS))
    while True:
        pairs, num_to_expand = materialize_with_count(
            prune(pairs), "search", should_expand
        )
        if not num_to_expand:
            return pairs
        parents = spread(pairs.filter(should_expand), POINT_COLUMNS).select(
            *search_columns, array(*_CELL_KEYS).alias("parent")
        )
        pairs = pairs.filter(~should_expand).unionByName(
            _with_distance_bounds(parents.join(children, "parent").drop("parent"))
        )


def _prune_distant_cells(pairs: DataFrame, k: int) -> DataFrame:
    """Drop cells whose minimum distance exceeds the upper bound on the distance to the ``k``-th nearest target."""
    point_window = Window.partitionBy(*POINT_COLUMNS)
    has_k_targets = F.sum("size").over(point_window.orderBy("far")) >= k
    return (
        pairs.withColumn("certain", when(has_k_targets, col("far")))
        .withColumn("certain", F.min("certain").over(point_window))
        .filter(col("certain").isNull() | (col("near") <= col("certain")))
        .drop("certain")
    )
