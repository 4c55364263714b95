"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verigrid.operators.arrow import rebatch
from verigrid.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    releasing_stages,
)

# Contracting this many edges uses about 100 MB of memory per task.
EDGES_PER_TASK = 1_000_000


@releasing_stages
def with_components(rows: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """Add `component`: the smallest node reachable from the row's `node` via the edges in `links` (bigint `a`, `b`)."""
    return with_component_labels(
        rows,
        node,
        connected_components(*materialize_with_count(links.select("a", "b"))),
    )


def connected_components(links: DataFrame, n_edges: int) -> DataFrame:
    """Map each non-root node `a` in the materialized `links` to its root `b`, the smallest node in its component.

    Each task first contracts a bounded number of edges into stars. Alternating large-star and
    small-star steps (Kiveris et al. 2014) then merge components across partitions, in a number of
    iterations that is logarithmic in the path length.
    """
    while True:
        n_tasks = n_edges // EDGES_PER_TASK + 1
        # Sort so that a retried task splits its edges into the same chunks.
        sorted_edges = (
            links.select("a", "b").coalesce(n_tasks).sortWithinPartitions("a", "b")
        )
        stars = sorted_edges.mapInArrow(_contract_to_stars, sorted_edges.schema)
        stars, n_star_edges = materialize_with_count(
            stars.distinct() if n_tasks > 1 else stars
        )
        if n_tasks == 1 or _are_disjoint_stars(stars):
            return broadcast_if_small(stars, n_star_edges)
        links, n_edges = materialize_with_count(
            _small_star(materialize(_large_star(stars)))
        )


def with_component_labels(rows: DataFrame, node: str, labels: DataFrame) -> DataFrame:
    """Add `component` from the output of `connected_components`. Unlabelled nodes default to their own id."""
    labelled = rows.join(labels.toDF(node, "component"), node, "left")
    return labelled.withColumn("component", F.coalesce("component", node))


def local_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to `n_nodes` - 1 with the smallest node reachable via the edges (`a`, `b`)."""
    labels = np.arange(n_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        a, b = labels[a], labels[b]
        a, b = a[a != b], b[a != b]
    return labels


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of edges into stars that connect each node `a` to a smaller centre `b`."""
    for chunk in rebatch(batches, EDGES_PER_TASK):
        endpoints = np.stack([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        centres = nodes[
            local_connected_components(
                len(nodes), *node_indices.reshape(endpoints.shape)
            )
        ]
        yield pa.record_batch(
            {"a": nodes[nodes != centres], "b": centres[nodes != centres]}
        )


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Check that no node has multiple centres or is both a centre and a leaf."""
    node_stats = (
        _symmetrize_edges(stars)
        .groupBy("a")
        .agg(
            F.count("*").alias("n_links"),
            F.bool_or(F.expr("b < a")).alias("has_centre"),
        )
    )
    return node_stats.where("has_centre AND n_links > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = _symmetrize_edges(links)
    edges_with_min = symmetric_edges.where("b > a").join(
        _min_neighbour(symmetric_edges), "a"
    )
    return edges_with_min.select(
        F.col("b").alias("a"), F.least("a", "smallest").alias("b")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _min_neighbour(links)
    return (
        links.join(min_neighbours, "a")
        .select("b", "smallest")
        .union(min_neighbours)
        .toDF("a", "b")
    )


def _min_neighbour(links: DataFrame) -> DataFrame:
    # Materialize, because AQE only splits a skewed join when both inputs are plain shuffles.
    return materialize(links.groupBy("a").agg(F.min("b").alias("smallest")))


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select("b", "a"))
