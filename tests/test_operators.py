"""Compare the reusable operators with brute-force results, using low thresholds to exercise the large-input paths."""

import math
from collections import Counter
from datetime import datetime
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from docklake.feeds import EXTRACTED_AT_COL
from docklake.functions.geo import distance_matrix_m, haversine_m
from docklake.operators import skew, spatial
from docklake.operators.components import connected_components
from docklake.operators.sequences import (
    SequenceSpec,
    runs,
    with_row_number,
    with_previous,
)
from docklake.operators.temporal import asof_join, band_join, snapshot_join
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    minutes_after_noon,
    configured,
    create_df,
    max_partition_fraction,
    get_query_plan,
    collect_sorted_rows,
)

EVENTS_SCHEMA = f"key string, {EXTRACTED_AT_COL} timestamp, value int"
PLACES_SCHEMA = "id string, lat double, lon double"


@pytest.fixture
def large_inputs(spark, monkeypatch):
    """Disable broadcast joins and lower the salting thresholds so that a few rows make a hot key."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(spatial, "PAIRS_PER_SALT", 100)
    with configured(spark, CLUSTER_LIKE_CONF):
        yield


def generate_events(
    seed: int, count: int, keys=("hot", "hot", "hot", "a", "b")
) -> list[tuple]:
    rng = Random(seed)
    return [
        (
            rng.choice(keys),
            minutes_after_noon(rng.randrange(600) * 7),
            rng.choice([0, 0, 1, None]),
        )
        for _ in range(count)
    ]


def sequences() -> dict[str, list[tuple]]:
    unique_events = sorted(
        {
            row[:2]: row
            for row in [*generate_events(1, 400), ("single", minutes_after_noon(0), 1)]
        }.values()
    )
    return {key: list(rows) for key, rows in groupby(unique_events, lambda row: row[0])}


def places() -> list[tuple]:
    """Return points covering a dense cluster in a town, duplicate coordinates, the antimeridian, a pole and outliers."""
    rng = Random(2)
    dense_points = [
        (40.7 + rng.gauss(0, 0.0004), -74 + rng.gauss(0, 0.0004)) for _ in range(120)
    ]
    town_points = [
        (40.7 + rng.gauss(0, 0.006), -74 + rng.gauss(0, 0.006)) for _ in range(150)
    ]
    edge_cases = [
        (-16.5, 179.9995),
        (-16.5, -179.9995),
        (90.0, 0.0),
        (89.999, 180.0),
        (-40.7, 106.0),
        (0.0, 0.0),
    ]
    return [
        (f"s{i}", *coords)
        for i, coords in enumerate(
            [*dense_points, *town_points, *edge_cases, *[town_points[0]] * 9]
        )
    ]


def pairwise_distances_m(origins: list[tuple], destinations: list[tuple]) -> np.ndarray:
    return distance_matrix_m(
        *(
            np.array([point[1:3] for point in points])
            for points in (origins, destinations)
        )
    )


@pytest.mark.parametrize("block_seconds", [1, 3 * 3600])
def test_previous_row_and_row_number_span_block_boundaries(spark, block_seconds):
    spec = SequenceSpec(["key"], [EXTRACTED_AT_COL], block_seconds)
    events_by_key = sequences()
    events_df = create_df(
        spark,
        [row for sequence in events_by_key.values() for row in sequence],
        EVENTS_SCHEMA,
    )
    indexed_events = [
        (key, row[1], i, sequence)
        for key, sequence in events_by_key.items()
        for i, row in enumerate(sequence)
    ]
    assert_same_rows(
        with_previous(events_df, spec, [EXTRACTED_AT_COL]).select(
            "key", EXTRACTED_AT_COL, col("previous")[EXTRACTED_AT_COL]
        ),
        [
            (key, ts, sequence[i - 1][1] if i else None)
            for key, ts, i, sequence in indexed_events
        ],
    )
    assert_same_rows(
        with_row_number(events_df, spec, "n").drop("value"),
        [(key, ts, i + 1) for key, ts, i, _ in indexed_events],
    )


@pytest.mark.parametrize("block_seconds", [1, 3 * 3600, 10**9])
def test_runs_are_merged_across_blocks(spark, block_seconds):
    events_by_key, expected = sequences(), []
    for key, sequence in events_by_key.items():
        value_runs = [list(run) for _, run in groupby(sequence, lambda row: row[2])]
        for run, next_run in zip(value_runs, [*value_runs[1:], None]):
            if run[0][2] != 1:
                expected.append(
                    (key, run[0][1], run[-1][1], next_run and next_run[0][1], len(run))
                )
    runs_df = runs(
        create_df(
            spark,
            [row for sequence in events_by_key.values() for row in sequence],
            EVENTS_SCHEMA,
        ),
        SequenceSpec(["key"], [EXTRACTED_AT_COL], block_seconds),
        ["value"],
        continues=lambda previous, current: previous["value"].eqNullSafe(
            current["value"]
        ),
        wanted=lambda row: ~row["value"].eqNullSafe(1),
    )
    assert_same_rows(
        runs_df.select(
            "key",
            *(
                col(boundary)[EXTRACTED_AT_COL]
                for boundary in ("first", "last", "next")
            ),
            "length",
        ),
        expected,
    )


def reference_asof_join(
    facts: list[tuple], history: list[tuple], max_age: float
) -> list[tuple]:
    def get_latest_value(key: str, ts: datetime) -> int | None:
        candidates = [
            row
            for row in history
            if row[0] == key and 0 <= (ts - row[1]).total_seconds() <= max_age
        ]
        return (
            max(candidates, key=lambda row: (row[1], row[2] is not None, row[2] or 0))[
                2
            ]
            if candidates
            else None
        )

    return [(*fact, get_latest_value(*fact[:2])) for fact in facts]


FACTS = generate_events(3, 900, ["hot", "hot", "hot", "a", "rare", "unknown", None])
HISTORY = [
    (*row[:2], row[2] and i)
    for i, row in enumerate(
        [*generate_events(4, 250), *generate_events(5, 3, ["rare"])]
    )
]


@pytest.mark.parametrize("max_age", [14 * 60, 30 * 3600])
def test_asof_join_keeps_all_facts_and_ignores_future_or_stale_history(
    spark, large_inputs, max_age
):
    joined_df = asof_join(
        create_df(spark, FACTS, EVENTS_SCHEMA),
        create_df(spark, HISTORY, EVENTS_SCHEMA),
        "key",
        ["value"],
        max_age,
    )
    assert_same_rows(
        joined_df.withColumn("match", col("match.value")),
        reference_asof_join(FACTS, HISTORY, max_age),
    )


@pytest.mark.parametrize("page_size", [5, 1000])
def test_snapshot_join_matches_effective_snapshot_for_any_page_size(
    spark, large_inputs, page_size
):
    snapshots_df = create_df(spark, HISTORY, EVENTS_SCHEMA).withColumnRenamed(
        "value", "listed"
    )
    joined_df = snapshot_join(
        create_df(spark, FACTS, EVENTS_SCHEMA),
        snapshots_df,
        "key",
        ["listed"],
        page_size,
    )
    assert_same_rows(joined_df, reference_asof_join(FACTS, HISTORY, math.inf))
    assert max_partition_fraction(joined_df) < 0.3


def test_band_join_has_inclusive_bounds_and_keeps_duplicates(spark):
    left_rows = generate_events(5, 200)
    right_rows = generate_events(6, 200)
    input_dfs = (
        create_df(spark, rows, f"key string, {n}_at timestamp, {n} int")
        for n, rows in (("l", left_rows), ("r", right_rows))
    )
    expected = [
        (*a, *b[1:])
        for a in left_rows
        for b in right_rows
        if a[0] == b[0] and abs((a[1] - b[1]).total_seconds()) <= 840
    ]
    assert_same_rows(band_join(*input_dfs, "key", "l_at", "r_at", 840), expected)


def test_band_join_avoids_skew_for_hot_key_with_identical_timestamps(
    spark, large_inputs
):
    left_df = create_df(
        spark,
        [("hot", minutes_after_noon(0), i) for i in range(3000)],
        "key string, l_at timestamp, l int",
    )
    joined_df = band_join(
        left_df,
        create_df(
            spark, [("hot", minutes_after_noon(1))], "key string, r_at timestamp"
        ),
        "key",
        "l_at",
        "r_at",
        300,
    )
    assert joined_df.count() == 3000 and max_partition_fraction(joined_df) < 0.3


def test_lookup_join_broadcasts_only_when_measured_size_is_within_threshold(
    spark, monkeypatch
):
    facts_df = create_df(spark, generate_events(7, 10), EVENTS_SCHEMA)
    lookup = skew.materialize_lookup(
        create_df(spark, [("a", "x" * 1000)], "key string, name string")
    )
    assert 1000 < lookup.size_bytes < 1100
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "hashpartitioning" not in get_query_plan(
            skew.lookup_join(facts_df, lookup, ["key"])
        )
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
        assert "SortMergeJoin" in get_query_plan(
            skew.lookup_join(facts_df, lookup, ["key"])
        )


def test_lookup_join_salts_hot_key_when_lookup_is_large(spark, large_inputs):
    facts = generate_events(8, 3000, ["hot"] * 8 + ["a", "unknown", None])
    names_by_key = {"hot": "H", "a": "A", "unused": "U"}
    lookup = skew.materialize_lookup(
        create_df(spark, names_by_key.items(), "key string, name string")
    )
    joined_df = skew.lookup_join(
        create_df(spark, facts, EVENTS_SCHEMA), lookup, ["key"], "left"
    )
    assert_same_rows(joined_df, [(*fact, names_by_key.get(fact[0])) for fact in facts])
    assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize("edges_per_task", [5, 10_000])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, edges_per_task
):
    rng = Random(9)
    nodes = [f"n{i}" for i in rng.sample(range(400), 400)]
    chain = nodes[:60]
    star = nodes[60:300]
    pairs = list(zip(nodes[300:350], nodes[350:]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *pairs,
        *pairs,
    ]
    components_df = connected_components(
        create_df(spark, edges, "a string, b string").repartition(6), edges_per_task
    )
    components = [chain, star, *pairs]
    assert_same_rows(
        components_df,
        [
            (node, min(component))
            for component in components
            for node in component
            if node != min(component)
        ],
    )


def test_radius_self_join_returns_all_pairs_without_skew(spark, large_inputs):
    points = places()
    distances_m = pairwise_distances_m(points, points)
    pairs_df = spatial.radius_self_join(
        create_df(spark, points, PLACES_SCHEMA), 500
    ).select("id", "other_id", "distance_m")
    assert_same_rows(
        pairs_df,
        [
            (points[a][0], points[b][0], distances_m[a, b])
            for a, b in np.argwhere(distances_m <= 500)
        ],
    )
    assert max_partition_fraction(pairs_df) < 0.25


@pytest.mark.parametrize("radius_m", [60, 500, 3_000_000])
def test_neighbourhoods_cover_all_pairs_without_enumerating_them(spark, radius_m):
    counts_by_coords = Counter(point[1:] for point in places())
    points = [
        (f"s{i}", *coords, weight)
        for i, (coords, weight) in enumerate(counts_by_coords.items())
    ]
    within_radius = pairwise_distances_m(points, points) <= radius_m
    neighbourhoods_df, members_df = spatial.find_neighbourhoods(
        create_df(spark, points, f"{PLACES_SCHEMA}, weight bigint"),
        radius_m,
        leaf_size=4,
    )
    expected_neighbours = [
        [points[i] for i in np.flatnonzero(row)] for row in within_radius
    ]
    assert_same_rows(
        neighbourhoods_df.groupBy("id").agg(F.sum("other_weight"), F.min("other_id")),
        [
            (point[0], sum(other[3] for other in neighbours), min(neighbours)[0])
            for point, neighbours in zip(points, expected_neighbours)
        ],
    )
    assert neighbourhoods_df.count() < within_radius.sum() * (
        0.9 if radius_m < 500 else 0.4
    )

    pairs_df = neighbourhoods_df.join(
        members_df.toDF(*spatial.CLUSTER_COLUMNS, *spatial.OTHER_POINT_COLUMNS),
        spatial.CLUSTER_COLUMNS,
    )
    in_bounds = haversine_m(
        *spatial.POINT_COLUMNS, *spatial.OTHER_POINT_COLUMNS
    ).between(col("near_m"), col("far_m"))
    assert_same_rows(pairs_df.groupBy(in_bounds).count(), [(True, within_radius.sum())])


@pytest.mark.parametrize(
    ("k", "every", "leaf_size"), [(5, 1, 4), (1, 40, 128), (5, 100, 128)]
)
def test_nearest_neighbours_are_exact_at_any_distance(spark, k, every, leaf_size):
    probes, targets = places(), places()[::every]
    nearest_df = spatial.with_nearest(
        create_df(spark, probes, PLACES_SCHEMA),
        create_df(spark, targets, PLACES_SCHEMA),
        "id",
        k,
        leaf_size,
    )
    top_k = (
        sorted(zip(row, (target[0] for target in targets)))[:k]
        for row in pairwise_distances_m(probes, targets)
    )
    expected = {
        probe[0]: [target_id for _, target_id in nearest]
        for probe, nearest in zip(probes, top_k)
    }
    assert (
        dict(
            collect_sorted_rows(nearest_df.select("id", col("nearest.id").alias("ids")))
        )
        == expected
    )
