"""Exact nearest-neighbour joins with no distance limit, and the quality checks built on them."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verigrid.functions.geodesy import (
    chord_to_metres,
    metres_to_chord,
    segment_distance,
)
from verigrid.functions.values import clamp, round_for_comparison
from verigrid.operators import octree
from verigrid.operators.districts import District, compare_neighbours, count_and_median
from verigrid.operators.grid import Grid
from verigrid.operators.proximity import PointIndex, TieBreaker
from verigrid.operators.regions import edges
from verigrid.runtime import broadcast_if_small, materialize, materialize_with_count

# Maximum segment length for border searches, and the half-width of the plane the segments are indexed on.
_SEGMENT_DEGREES = 0.125
_PLANE_DEGREES = 256

# Distances that differ by less than this can round to the same whole metre.
_TIE_TOLERANCE = metres_to_chord(1.001)

# Side length of a square search block, in nodes, and the candidate count above which it falls back to per-node search.
_BLOCK_NODES = 4
BLOCK_CANDIDATES = 256
_BLOCK_CENTRE_OFFSET = (_BLOCK_NODES - 1) / 2
_BLOCK_COLUMNS = {"ix": "block_x", "iy": "block_y"}

_POSITION_COLUMNS = ("longitude", "latitude")

# Upper bound on how much `round_for_comparison` can increase a departure.
_ROUNDING_TOLERANCE = 1e-5


def station_neighbours(positions: DataFrame, k: int) -> DataFrame:
    """Find each station's k nearest other stations, ranked by distance in whole metres and then by id."""
    positions = materialize(positions.select("station", *_POSITION_COLUMNS))
    query_points = octree.with_unit_sphere_point(positions).select(
        F.col("station").alias("centre"), "point"
    )
    candidates = _build_station_index(positions, k + 1).search(
        query_points, ["centre"], _TIE_TOLERANCE
    )
    neighbours = _keep_k_nearest(candidates.where("centre != station"), ["centre"], k)
    return neighbours.selectExpr(
        "centre AS station", "place", "station AS neighbour", "distance_m"
    )


def node_neighbours(
    nodes: DataFrame,
    grid: Grid,
    stations: DataFrame,
    k: int,
    groups: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Find the k nearest stations, with their `distance_m`, for each grid node and station group.

    `groups` maps each grouping column to its values. Adjacent nodes have nearly the same neighbours,
    so only the centre of each small block of nodes is queried, with a search margin that covers
    the block's corners. Near dense station clusters that margin would yield too many candidates,
    so those blocks fall back to one query per node.
    """
    group_keys = list(groups)
    block_keys = list(_BLOCK_COLUMNS.values())
    nodes = octree.with_unit_sphere_point(nodes).select(
        *_BLOCK_COLUMNS,
        F.col("point").alias("node"),
        *(
            F.floor(F.col(index_column) / _BLOCK_NODES).alias(block_column)
            for index_column, block_column in _BLOCK_COLUMNS.items()
        ),
    )
    # Bounds a node's distance from its block's centre, and so also the difference in their k-th neighbour distances.
    block_radius = math.radians(math.sqrt(2) * _BLOCK_CENTRE_OFFSET * grid.spacing)
    station_index = _build_station_index(stations, k, group_keys)
    join_keys = [*block_keys, *group_keys]
    index_without_tiebreak = replace(station_index, ties=None)
    frontier = index_without_tiebreak.frontier(
        _block_centres(nodes, grid, groups),
        block_keys,
        2 * block_radius + _TIE_TOLERANCE,
    )
    dense_blocks, n_dense_blocks = materialize_with_count(
        frontier.cells.groupBy(join_keys)
        .agg(F.sum("n_points").alias("n"))
        .where(F.col("n") > BLOCK_CANDIDATES)
    )
    dense_blocks = broadcast_if_small(dense_blocks, n_dense_blocks)
    candidates = index_without_tiebreak.candidates(
        frontier._replace(
            cells=frontier.cells.join(dense_blocks, join_keys, "left_anti")
        )
    )
    search_radii = (
        _keep_k_nearest(candidates, [*block_keys, *group_keys], k)
        .groupBy(*block_keys, *group_keys)
        .agg((F.max("distance") + block_radius + _TIE_TOLERANCE).alias("reach"))
    )
    block_candidates = candidates.join(
        broadcast_if_small(*materialize_with_count(search_radii)),
        [*block_keys, *group_keys],
    )
    node_candidates = (
        octree.with_unit_sphere_point(
            block_candidates.where(F.col("distance") <= F.col("reach") + block_radius)
        )
        .join(broadcast_if_small(nodes, grid.size), block_keys)
        .withColumn("distance", octree.distance("node", "point"))
        .where("distance <= reach")
    )
    columns = ["iy", "ix", *stations.columns, "distance"]
    if n_dense_blocks:
        fallback_nodes = nodes.join(dense_blocks, block_keys).select(
            *_BLOCK_COLUMNS, *group_keys, F.col("node").alias("point")
        )
        node_candidates = node_candidates.select(columns).union(
            station_index.search(
                fallback_nodes, list(_BLOCK_COLUMNS), _TIE_TOLERANCE
            ).select(columns)
        )
    return _keep_k_nearest(node_candidates, [*_BLOCK_COLUMNS, *group_keys], k).select(
        *columns[:-1], "distance_m"
    )


def _block_centres(
    nodes: DataFrame, grid: Grid, groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the centre of each block of nodes, with one row per block and station group."""
    blocks = nodes.select(*_BLOCK_COLUMNS.values()).distinct()
    centre_indices = {
        index_column: F.col(block_column) * _BLOCK_NODES + _BLOCK_CENTRE_OFFSET
        for index_column, block_column in _BLOCK_COLUMNS.items()
    }
    centres = octree.with_unit_sphere_point(
        grid.with_coordinates(blocks.withColumns(centre_indices))
    )
    for name, values in groups.items():
        centres = centres.withColumn(name, F.explode(F.lit(list(values))))
    return centres.select(*blocks.columns, *groups, "point")


def _build_station_index(
    stations: DataFrame, k: int, group_keys: Sequence[str] = ()
) -> PointIndex:
    """Build a spatial index of the k smallest station ids per position, as no others can be among the k nearest."""
    rank = F.row_number().over(
        Window.partitionBy(*_POSITION_COLUMNS, *group_keys).orderBy("station")
    )
    candidates = stations.withColumn("place", rank).where(f"place <= {k}").drop("place")
    return PointIndex.of(
        octree.with_unit_sphere_point(candidates),
        k,
        _TIE_TOLERANCE,
        group_keys,
        TieBreaker(_chord_to_rounded_metres, "station"),
    )


def _chord_to_rounded_metres(chord: Column) -> Column:
    return F.floor(chord_to_metres(chord) + 0.5)


def _keep_k_nearest(candidates: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Keep the k nearest candidates per key. Each task applies the top-k limit before the shuffle."""
    distance_window = Window.partitionBy(*keys).orderBy(
        F.floor(F.col("distance_m") + 0.5), "station"
    )
    return (
        candidates.withColumn("distance_m", chord_to_metres("distance"))
        .withColumn("place", F.row_number().over(distance_window))
        .where(f"place <= {k}")
    )


def find_neighbour_outliers(
    days: DataFrame,
    positions: DataFrame,
    *,
    k: int,
    least_neighbours: int,
    tolerance: float,
) -> DataFrame:
    """Find station days whose maximum temperature differs from their neighbours' median by more than `tolerance`."""

    def flag_candidates(district: District) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        tmax, (count, median) = district.own["tmax"], count_and_median(
            district.nearby["tmax"]
        )
        is_candidate = (count >= least_neighbours) & (
            np.abs(tmax - median) > tolerance - _ROUNDING_TOLERANCE
        )
        return is_candidate, {
            "tmax": tmax,
            "n_neighbours": count,
            "neighbour_tmax": median,
            "departure": tmax - median,
        }

    output_schema = (
        "tmax double, n_neighbours int, neighbour_tmax double, departure double"
    )
    candidates = compare_neighbours(
        days,
        positions,
        station_neighbours(positions, k),
        ["tmax"],
        flag_candidates,
        output_schema,
    )
    return candidates.where(round_for_comparison(F.abs("departure")) > tolerance)


def find_nearest_region(positions: DataFrame, regions: DataFrame) -> DataFrame:
    """Find the region whose border is nearest to each station, with the planar distance in degrees.

    Edges are split into short segments and indexed by midpoint. The nearest edge has a midpoint at most half a
    segment farther away than the nearest midpoint, so exact distances are computed for candidates within that margin.
    """
    x, y, x1, y1, x2, y2 = map(F.col, ("longitude", "latitude", "x1", "y1", "x2", "y2"))
    n_segments = F.ceil(
        clamp(F.hypot(x2 - x1, y2 - y1), _SEGMENT_DEGREES, 1e4) / _SEGMENT_DEGREES
    )
    edge_fraction = (F.col("piece") - 0.5) / n_segments
    segments = edges(regions).withColumn(
        "piece", F.explode(F.sequence(F.lit(1), n_segments))
    )

    def with_planar_point(df: DataFrame, *coordinates: Column) -> DataFrame:
        scaled_coordinates = [coordinate / _PLANE_DEGREES for coordinate in coordinates]
        return df.withColumn(
            "point", octree.make_point([*scaled_coordinates, F.lit(-1.0)])
        )

    search_margin = (_SEGMENT_DEGREES / 2 + 1e-6) / _PLANE_DEGREES
    midpoint_index = PointIndex.of(
        with_planar_point(
            segments, x1 + (x2 - x1) * edge_fraction, y1 + (y2 - y1) * edge_fraction
        ),
        1,
        search_margin,
    )
    candidates = midpoint_index.search(
        with_planar_point(positions.select("station", x, y), x, y),
        ["station"],
        search_margin,
    )
    distance_degrees = F.round(segment_distance(x, y, x1, y1, x2, y2), 9).alias(
        "distance_degrees"
    )
    nearest = candidates.groupBy("station").agg(
        F.min(F.struct(distance_degrees, "region_id")).alias("edge")
    )
    return nearest.select("station", "edge.region_id", "edge.distance_degrees")
