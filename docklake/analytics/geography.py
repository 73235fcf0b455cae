"""Geospatial station reports: nearest neighbours, walkable clusters and heatmaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    arrays_zip,
    avg,
    bit_get,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    expr,
    flatten,
    floor,
    get,
    inline,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    radians,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    xxhash64,
)

from docklake.analytics import basis
from docklake.analytics.basis import BIKES_COL
from docklake.functions import clock
from docklake.functions.clock import LOCAL_ZONE
from docklake.functions.geo import EARTH_RADIUS_M, haversine_m, has_coordinates_in_range
from docklake.operators.components import connected_components
from docklake.operators.skew import lookup_join, materialize_lookup, spread
from docklake.operators.slots import SLOTS_PER_CHUNK, aggregate_slot_chunks
from docklake.operators.spatial import (
    CLUSTER_COLUMNS,
    OTHER_POINT_COLUMNS,
    POINT_COLUMNS,
    find_neighbourhoods,
    radius_self_join,
    with_nearest,
)
from docklake.scratch import materialize

WALK_DISTANCE_M = 500
"""Assumed maximum walking distance to another station, in metres."""

STATIONS_PER_BLOCK = 64


def _materialize_positions(stations: DataFrame) -> DataFrame:
    return materialize(basis.get_station_positions(stations), "positions")


def _group_by_location(positions: DataFrame) -> DataFrame:
    return positions.groupBy(*POINT_COLUMNS).agg(
        F.min("station_id").alias("id"), count("*").alias("weight")
    )


def nearest_stations(stations: DataFrame, k: int = 5) -> DataFrame:
    """Find each station's ``k`` nearest neighbours, with no distance limit; ``place`` is the rank."""
    positions = _materialize_positions(stations)
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["id"] != col("station_id")),
        1,
        k,
    )
    return (
        with_nearest(positions, positions, "station_id", k + 1)
        .select("station_id", posexplode(neighbours).alias("index", "other"))
        .selectExpr(
            "station_id",
            "index + 1 AS place",
            "other.id AS neighbour_id",
            "other.distance_m",
        )
    )


def find_nearest_weather_site(stations: DataFrame, sites: DataFrame) -> DataFrame:
    """Find each station's nearest weather site, regardless of region; null only if there are no sites."""
    nearest_site = get("nearest", 0)
    return with_nearest(
        _materialize_positions(stations),
        sites.filter(has_coordinates_in_range()),
        "region_id",
        1,
    ).select(
        "station_id",
        nearest_site["id"].alias("site_region_id"),
        nearest_site["distance_m"].alias("distance_m"),
    )


def find_walkable_clusters(
    stations: DataFrame, radius_m: float = WALK_DISTANCE_M
) -> DataFrame:
    """Find connected components of stations within walking distance, each identified by its smallest ``station_id``."""
    positions = _materialize_positions(stations)
    locations = _group_by_location(positions)
    edges = find_neighbourhoods(locations, radius_m).reach
    clusters = connected_components(edges.select("id", "other_id")).withColumnRenamed(
        "node", "id"
    )
    cluster_lookup = materialize_lookup(
        locations.join(
            edges.groupBy("id").agg((F.sum("other_weight") - 1).alias("links")), "id"
        )
        .join(clusters, "id", "left")
        .select(
            *POINT_COLUMNS,
            "weight",
            "links",
            coalesce("component", "id").alias("cluster_id"),
        )
    )
    size_lookup = materialize_lookup(
        cluster_lookup.rows.groupBy("cluster_id").agg(
            F.sum("weight").alias("cluster_size")
        )
    )
    return lookup_join(
        lookup_join(positions, cluster_lookup, POINT_COLUMNS),
        size_lookup,
        ["cluster_id"],
    ).select("station_id", "cluster_id", "cluster_size", "links")


def empty_station_fallback(
    status: DataFrame, stations: DataFrame, radius_m: float = WALK_DISTANCE_M
) -> DataFrame:
    """For each slot in which a station was empty, count stations with bikes within ``radius_m`` and find the nearest.

    Levels are joined per chunk of slots, and co-located empty stations share a single lookup. Stations with bikes
    are counted per spatial cluster, and only clusters that may contain the nearest one are searched.
    """
    positions = _materialize_positions(stations)
    station_chunks = aggregate_slot_chunks(
        status.filter(col(BIKES_COL) >= 0), "station_id", col(BIKES_COL)
    ).join(positions, "station_id")
    station_chunks = materialize(station_chunks, "stretches")
    nearby_clusters, cluster_members = find_neighbourhoods(
        _group_by_location(positions), radius_m, leaf_size=32, small_nearby=True
    )
    candidates = lookup_join(
        station_chunks, materialize_lookup(cluster_members), POINT_COLUMNS
    ).withColumnsRenamed(dict(zip(POINT_COLUMNS, OTHER_POINT_COLUMNS)))
    stocked_counts_sql = ", ".join(
        f"count_if(values[{offset}] > 0)" for offset in range(SLOTS_PER_CHUNK)
    )
    stocked_counts = candidates.groupBy(*CLUSTER_COLUMNS, "stretch").agg(
        expr(f"array({stocked_counts_sql})").alias("stocked")
    )

    location_slot_keys = [*POINT_COLUMNS, "stretch", "offset"]
    empty_station_slots = station_chunks.select(
        "*", posexplode("values").alias("offset", "bikes")
    ).filter(col("bikes") == 0)
    empty_bitmasks = empty_station_slots.groupBy(*POINT_COLUMNS, "stretch").agg(
        expr("bit_or(shiftleft(1, offset))").alias("asked")
    )
    alternative_counts = (
        spread(empty_bitmasks, [*POINT_COLUMNS, "stretch"])
        .join(nearby_clusters, POINT_COLUMNS)
        .join(stocked_counts, [*CLUSTER_COLUMNS, "stretch"])
        .select("*", posexplode("stocked").alias("offset", "stations"))
        .filter((col("stations") > 0) & (bit_get("asked", "offset") == 1))
        .groupBy(*location_slot_keys)
        .agg(F.sum("stations").alias("alternatives"), F.min("far_m").alias("at_most_m"))
    )
    nearest_fallbacks = (
        alternative_counts.join(nearby_clusters, POINT_COLUMNS)
        .filter(col("near_m") <= col("at_most_m"))
        .join(candidates, [*CLUSTER_COLUMNS, "stretch"])
        .withColumns(
            {
                "bikes": get("values", "offset"),
                "distance_m": haversine_m(*POINT_COLUMNS, *OTHER_POINT_COLUMNS),
            }
        )
        .filter(col("bikes") > 0)
        .groupBy(*location_slot_keys, "alternatives")
        .agg(F.min(struct("distance_m", "station_id", "bikes")).alias("best"))
    )
    return empty_station_slots.join(
        nearest_fallbacks, location_slot_keys, "left"
    ).select(
        "station_id",
        clock.period_start(
            col("stretch") * SLOTS_PER_CHUNK + col("offset"), clock.SLOT
        ).alias("slot_start"),
        coalesce("alternatives", lit(0)).cast("int").alias("alternatives"),
        col("best.station_id").alias("fallback_id"),
        "best.distance_m",
        col("best.bikes").alias("fallback_bikes"),
    )


def compute_neighbour_correlation(
    status: DataFrame,
    stations: DataFrame,
    radius_m: float = WALK_DISTANCE_M,
    min_slots: int = 144,
) -> DataFrame:
    """Compute the Pearson correlation of levels for station pairs within ``radius_m``; null if either is constant.

    Stations are grouped into small blocks. A station's levels, stored as one row per week, are replicated once to each
    block in which it has a neighbour. Only partial aggregates are shuffled for each pair.
    """
    weekly_levels = materialize(_collect_weekly_levels(status), "weeks")
    level_counts = weekly_levels.groupBy("station_id").agg(
        F.sum("levels").alias("levels")
    )
    eligible_stations = basis.get_station_positions(stations).join(
        level_counts.filter(col("levels") >= min_slots), "station_id", "semi"
    )
    cell = xxhash64(
        *(
            floor(radians(axis) * EARTH_RADIUS_M / max(radius_m, 1))
            for axis in POINT_COLUMNS
        )
    )
    eligible_stations = materialize(
        eligible_stations.withColumn("cell", cell), "positions"
    )
    blocks_per_cell = materialize_lookup(
        eligible_stations.groupBy("cell").agg(
            ceil(count("*") / STATIONS_PER_BLOCK).alias("blocks")
        )
    )
    block = xxhash64("cell", pmod(F.hash("station_id"), "blocks")).alias("block")
    station_blocks = materialize(
        lookup_join(eligible_stations, blocks_per_cell, ["cell"]).select(
            "station_id", *POINT_COLUMNS, block
        ),
        "blocks",
    )
    block_neighbours = radius_self_join(station_blocks, radius_m).filter(
        col("station_id") < col("other_station_id")
    )
    block_neighbours = block_neighbours.select(
        col("other_station_id").alias("station_id"), *OTHER_POINT_COLUMNS, "block"
    ).distinct()

    def with_levels(block_stations: DataFrame, side: str) -> DataFrame:
        column_renames = {"station_id": f"station_{side}", "values": side}
        return spread(
            block_stations.join(
                weekly_levels.drop("levels"), "station_id"
            ).withColumnsRenamed(column_renames),
            ["block", "week"],
        )

    stddev_product = sqrt(var_pop("a") * var_pop("b"))
    return (
        with_levels(station_blocks, "a")
        .join(with_levels(block_neighbours, "b").hint("merge"), ["block", "week"])
        .withColumn("distance_m", haversine_m(*POINT_COLUMNS, *OTHER_POINT_COLUMNS))
        .filter((col("station_a") < col("station_b")) & (col("distance_m") <= radius_m))
        .select("station_a", "station_b", "distance_m", inline(arrays_zip("a", "b")))
        .dropna(subset=["a", "b"])
        .groupBy("station_a", "station_b", "distance_m")
        .agg(
            count("*").alias("common_slots"),
            try_divide(covar_pop("a", "b"), stddev_product).alias("correlation"),
        )
        .filter(col("common_slots") >= min_slots)
    )


def _collect_weekly_levels(status: DataFrame) -> DataFrame:
    """Collect all slots into a ``values`` array per station and ``week`` index; ``levels`` is the non-null count."""
    chunks_per_week = 7 * clock.DAY // (SLOTS_PER_CHUNK * clock.SLOT)
    chunks = aggregate_slot_chunks(
        status.filter(col(BIKES_COL) >= 0), "station_id", col(BIKES_COL)
    )
    weekly_chunks = chunks.groupBy(
        "station_id", floor(col("stretch") / chunks_per_week).alias("week")
    ).agg(
        map_from_entries(
            collect_list(struct(pmod("stretch", lit(chunks_per_week)), "values"))
        ).alias("filled"),
        F.sum(size(array_compact("values"))).alias("levels"),
    )
    chunk_indexes = sequence(lit(0), lit(chunks_per_week - 1))
    null_chunk = array_repeat(lit(None).cast("int"), SLOTS_PER_CHUNK)
    values = flatten(
        transform(
            chunk_indexes,
            lambda index: coalesce(col("filled")[index.cast("long")], null_chunk),
        )
    )
    return weekly_chunks.select("station_id", "week", "levels", values.alias("values"))


def build_availability_heatmap(
    status: DataFrame,
    stations: DataFrame,
    cells_per_degree: int = 128,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Aggregate bike supply and the share of slots with no bikes per grid cell and local hour of the day."""
    station_hours = (
        basis.get_slot_levels(status)
        .groupBy("station_id", clock.local_hour("slot_start", zone).alias("local_hour"))
        .agg(
            count("*").alias("levels"),
            avg("bikes").alias("mean"),
            count_if(col("bikes") == 0).alias("zeros"),
        )
    )
    cell_y, cell_x = (
        floor(col(axis) * cells_per_degree).cast("int") for axis in POINT_COLUMNS
    )
    return (
        station_hours.join(basis.get_station_positions(stations), "station_id")
        .groupBy(cell_y.alias("cell_y"), cell_x.alias("cell_x"), "local_hour")
        .agg(
            count("*").alias("stations"),
            F.sum("levels").alias("levels"),
            F.sum("mean").alias("typical_bikes"),
            (F.sum("zeros") / F.sum("levels")).alias("empty_share"),
        )
    )
