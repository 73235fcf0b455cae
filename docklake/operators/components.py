"""Compute the connected components of a graph from its edge list.

Each task first contracts its local edges. If the remainder exceeds the per-task limit, components are merged with the
alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
These take about log n iterations regardless of graph diameter and never collect a node's neighbours in one task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, stack, when

from docklake.operators.skew import lookup_join, materialize_lookup
from docklake.scratch import materialize, materialize_with_count

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    ``edges`` must have two non-null columns of the same type. The smallest node of each component has no output row.
    """

    def contract_partitions(df: DataFrame) -> DataFrame:
        return df.mapInArrow(partial(_contract_in_chunks, edges_per_task), df.schema)

    contracted, edge_count = materialize_with_count(
        contract_partitions(edges.toDF("node", "component")), "links"
    )
    while edge_count > edges_per_task:
        contracted, edge_count = materialize_with_count(
            _small_star(materialize(_large_star(contracted), "links")), "links"
        )
        if _is_star_forest(contracted):
            return contracted
    return contract_partitions(
        contracted.coalesce(1)
    )  # The remaining edges fit in a single task.


def _contract_in_chunks(
    chunk_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= chunk_edges:
            yield contract_edges(pa.concat_batches(chunk))
            chunk = []
    if chunk:
        yield contract_edges(pa.concat_batches(chunk))


def contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return one edge from each non-root node to its root, the smallest node reachable within the batch."""
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    left, right = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
    )
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_roots), nodes.take(root[non_roots])], schema=edges.schema
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one component root and no root points to another."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(True), "component", lit(False)).alias(
            "end", "is_leaf"
        )
    )
    violation_flags = endpoints.groupBy("end").agg(
        (bool_or("is_leaf") & (count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter("tangled").isEmpty()


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``smallest``, the minimum lower neighbour of the node in ``endpoint_col``, or null if it has none."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("component").alias("smallest"))
        .withColumnRenamed("node", endpoint_col)
    )
    return lookup_join(
        edges, materialize_lookup(min_neighbours), [endpoint_col], "left"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its lower endpoint."""
    joined = _with_min_neighbour(edges, "component")
    return joined.select(
        "node", coalesce("smallest", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum of those neighbours."""
    source_node = when(col("component") == col("smallest"), col("node")).otherwise(
        col("component")
    )
    joined = _with_min_neighbour(edges, "node")
    return joined.select(
        source_node.alias("node"), col("smallest").alias("component")
    ).distinct()
