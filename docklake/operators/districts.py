"""Partition large groups of points into compact districts, for solvers that start at a coarse resolution.

Districts are grid cells. Unlike equal-sized partitions, they never merge two distant towns to reach a target size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from docklake.operators.skew import lookup_join, materialize_lookup

# At level n, a cell is 2 ** -n degrees wide, ranging from the whole globe down to about ten centimetres.
_COARSEST, _FINEST = -9, 20


def with_district(
    points: DataFrame,
    group_col: str,
    key_col: str,
    max_cells: int,
    max_points: int | None = None,
) -> DataFrame:
    """Add ``district``, the point's cell in the finest grid where its group occupies at most ``max_cells`` cells.

    If ``max_points`` is set, cells with more points are subdivided. Cells still over the limit at the finest level are
    hash-partitioned into districts of about half that size. ``key_col`` identifies a point. Districts never span groups.
    """
    cell_keys = [group_col, "level", "row", "column"]
    row, column = (
        floor((col(axis) + 180) * F.pow(2, "level")) for axis in ("lat", "lon")
    )
    levels = explode(sequence(lit(_COARSEST), lit(_FINEST)))
    point_cells = (
        points.withColumn("level", levels)
        .withColumns({"row": row, "column": column})
        .select(key_col, *cell_keys)
    )
    cell_counts = point_cells.groupBy(*cell_keys).agg(count("*").alias("places"))
    base_levels = (
        cell_counts.groupBy(group_col, "level")
        .count()
        .filter(col("count") <= max_cells)
        .groupBy(group_col)
        .agg(F.max("level").alias("first_level"))
    )
    candidates = lookup_join(
        cell_counts,
        materialize_lookup(base_levels),
        [group_col],
        condition=col("level") >= col("first_level"),
    )
    if max_points is None:
        candidates = candidates.filter(col("level") == col("first_level")).withColumn(
            "parts", lit(1)
        )
    else:
        num_buckets = when(col("places") <= max_points, 1).otherwise(
            ceil(2 * col("places") / max_points)
        )
        candidates = candidates.withColumn("parts", num_buckets).filter(
            (col("parts") == 1) | (col("level") == _FINEST)
        )

    coarsest_cell = F.min(
        struct(*cell_keys, pmod(F.hash(key_col), "parts").alias("part"))
    )
    assignments = (
        lookup_join(point_cells, materialize_lookup(candidates), cell_keys)
        .groupBy(key_col)
        .agg(to_json(coarsest_cell).alias("district"))
    )
    return points.join(assignments, key_col)
