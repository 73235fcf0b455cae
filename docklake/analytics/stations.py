"""Analytics on daily station snapshots: version history, change logs, rental options and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    map_filter,
    map_keys,
    rank,
    sort_array,
    stack,
    struct,
    unix_micros,
    when,
)

from docklake.feeds import EXTRACTED_AT_COL
from docklake.functions.geo import haversine_m, has_valid_position
from docklake.operators.components import connected_components
from docklake.operators.rows import max_row_per_key
from docklake.operators.sequences import SequenceSpec, with_row_number, with_previous
from docklake.operators.skew import lookup_join, materialize_lookup
from docklake.operators.spatial import POINT_COLUMNS
from docklake.operators.temporal import validity_periods
from docklake.scratch import materialize

TRACKED_COLUMNS = ("name", "lat", "lon", "capacity", "region_id")
"""A change in any of these columns creates a new version of a station."""

TIE_BREAK_COLUMNS = ("capacity", "name", "region_id", "lat", "lon")
"""Sort columns for deduplicating a station within a snapshot; the row with the greatest values is kept."""

_SNAPSHOT_TIMELINE = SequenceSpec(["station_id"], [EXTRACTED_AT_COL])


def build_validity_periods(stations_df: DataFrame) -> DataFrame:
    """Collapse consecutive unchanged snapshots into validity periods; ``valid_to`` is null for a station's latest."""
    periods_df = validity_periods(stations_df, "station_id", TIE_BREAK_COLUMNS)
    return periods_df.select(
        "station_id", *TRACKED_COLUMNS, "valid_from", "valid_to", "snapshots"
    )


def build_station_versions(stations_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from `build_validity_periods`, numbering each station's versions from 1."""
    periods_df = materialize(build_validity_periods(stations_df), "periods")
    versions_df = with_row_number(
        periods_df, SequenceSpec(["station_id"], ["valid_from"]), "version"
    )
    return versions_df.select(
        "station_id", col("version").cast("int"), *periods_df.columns[1:]
    )


def build_change_log(stations_df: DataFrame) -> DataFrame:
    """List attribute changes between a station's consecutive snapshots, with old and new values as strings."""
    scalar_columns = (
        "name",
        "short_name",
        "region_id",
        "station_type",
        "capacity",
        "has_kiosk",
    )
    string_exprs = {name: col(name).cast("string") for name in scalar_columns}
    string_exprs["rental_methods"] = array_join(
        sort_array(array_distinct("rental_methods")), ","
    )
    snapshots_df = stations_df.groupBy("station_id", EXTRACTED_AT_COL).agg(
        *(F.max(expr).alias(name) for name, expr in string_exprs.items())
    )
    stack_args = [
        column
        for name in string_exprs
        for column in (lit(name), col("previous")[name], col(name))
    ]
    return (
        with_previous(
            snapshots_df, _SNAPSHOT_TIMELINE, [EXTRACTED_AT_COL, *string_exprs]
        )
        .filter(col("previous").isNotNull())
        .select(
            "station_id",
            col(EXTRACTED_AT_COL).alias("changed_at"),
            col("previous")[EXTRACTED_AT_COL].alias("previous_at"),
            stack(lit(len(string_exprs)), *stack_args).alias(
                "field_name", "old_value", "new_value"
            ),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "station_id",
            "field_name",
            "changed_at",
            "previous_at",
            "old_value",
            "new_value",
        )
    )


def detect_relocations(stations_df: DataFrame, min_distance_m: float = 25) -> DataFrame:
    """Detect moves of at least ``min_distance_m`` between consecutive positions, skipping invalid coordinates."""
    positions_df = max_row_per_key(
        stations_df.filter(has_valid_position()),
        ["station_id", EXTRACTED_AT_COL],
        POINT_COLUMNS,
    )
    previous_position = [
        col("previous")[axis].alias(f"old_{axis}") for axis in POINT_COLUMNS
    ]
    return (
        with_previous(positions_df, _SNAPSHOT_TIMELINE, POINT_COLUMNS)
        .select(
            "station_id",
            col(EXTRACTED_AT_COL).alias("moved_at"),
            *previous_position,
            *POINT_COLUMNS,
        )
        .withColumn("distance_m", haversine_m("old_lat", "old_lon", *POINT_COLUMNS))
        .filter(col("distance_m") >= min_distance_m)
    )


def count_rental_options(stations_df: DataFrame) -> DataFrame:
    """Count the stations per region that currently offer each payment 'method', app 'platform' and 'service'."""
    option_columns = {
        "method": col("rental_methods"),
        "service": col("eightd_station_services"),
        "platform": map_keys(map_filter("rental_uris", lambda _, uri: uri.isNotNull())),
    }
    current_df = (
        stations_df.withColumns(option_columns)
        .groupBy("station_id", "region_id", *option_columns)
        .agg(F.max(EXTRACTED_AT_COL).alias("last_seen"))
        .withColumn(
            "rank",
            rank().over(Window.partitionBy("station_id").orderBy(desc("last_seen"))),
        )
        .filter(col("rank") == 1)
    )
    region_sizes_df = current_df.groupBy("region_id").agg(
        count_distinct("station_id").alias("region_stations")
    )
    return (
        current_df.unpivot(
            ["region_id", "station_id"], list(option_columns), "kind", "options"
        )
        .withColumn("option_name", explode("options"))
        .filter(col("option_name").isNotNull())
        .groupBy("region_id", "kind", "option_name")
        .agg(count_distinct("station_id").alias("stations"))
        .join(region_sizes_df, "region_id")
        .withColumn("station_share", col("stations") / col("region_stations"))
        .drop("region_stations")
    )


def resolve_station_identities(
    stations_df: DataFrame, status_df: DataFrame
) -> DataFrame:
    """Group the station ids that refer to the same physical station, using shared external and legacy ids.

    Each id is mapped to its group's ``current_id``, which is the most recently seen member, and the group size.
    """

    def extract_aliases(df: DataFrame, column: str) -> DataFrame:
        last_seen_df = df.groupBy("station_id", column).agg(
            F.max(EXTRACTED_AT_COL).alias("last_seen")
        )
        alias = when(col(column) != "", concat(lit(f"{column}:"), column))
        return last_seen_df.select("station_id", alias.alias("alias"), "last_seen")

    aliases_df = materialize(
        extract_aliases(stations_df, "external_id").union(
            extract_aliases(status_df, "legacy_id")
        ),
        "aliases",
    )
    # Model aliases as nodes too, so an alias shared by n stations needs n edges instead of n squared.
    node = concat(lit("station_id:"), "station_id")
    components_df = connected_components(
        aliases_df.filter(col("alias").isNotNull()).select(node, "alias")
    )
    members_df = (
        aliases_df.groupBy("station_id")
        .agg(F.max("last_seen").alias("last_seen"))
        .withColumn("node", node)
        .join(components_df, "node", "left")
        .select("station_id", "last_seen", coalesce("component", "node").alias("group"))
    )
    members_df = materialize(members_df, "members")
    current_ids_df = members_df.groupBy("group").agg(
        F.min(struct(-unix_micros("last_seen"), "station_id"))["station_id"].alias(
            "current_id"
        ),
        count("*").alias("group_size"),
    )
    return lookup_join(members_df, materialize_lookup(current_ids_df), ["group"]).drop(
        "group"
    )
