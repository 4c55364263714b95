"""Single-linkage clustering of colocated stations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verigrid.functions.geodesy import metres_to_chord
from verigrid.operators import octree
from verigrid.operators.components import with_components
from verigrid.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Maximum number of pairwise distances for a brute-force comparison of two cells.
DIRECT_COMPARISONS = 1024

_BOX_PAIR_COLUMNS = ("low", "high", "other_low", "other_high")
_CELL_COLUMNS = ("cell", "n_points", "low", "high")


def group_colocated_stations(positions: DataFrame, max_distance_m: float) -> DataFrame:
    """Label each station with its group's smallest station id and size.

    Space is partitioned into cells small enough that all stations in a cell are connected. Using
    cells as graph nodes keeps the node degree bounded, regardless of station density.
    """
    reach = metres_to_chord(max_distance_m)
    if not math.sqrt(3) * 2 / 2**octree.MAX_SEARCH_LEVEL <= reach:
        raise ValueError(
            f"stations cannot be linked by as little as {max_distance_m} m"
        )
    level = math.ceil(math.log2(2 * math.sqrt(3) / reach))
    stations = materialize(
        octree.with_cells(octree.with_unit_sphere_point(positions), [level]).select(
            "station", "point", "cell"
        )
    )
    edges = _find_linked_cells(stations.select("point").distinct(), level, reach)
    members = with_components(stations, "cell", edges)
    groups = members.groupBy("component").agg(
        F.min("station").alias("group_station"), F.count("*").alias("group_size")
    )
    grouped = members.join(
        broadcast_if_small(*materialize_with_count(groups)), "component"
    )
    return grouped.select("station", "group_station", "group_size")


def _find_linked_cells(sites: DataFrame, level: int, reach: float) -> DataFrame:
    """Find cell pairs (`a`, `b`) at `level` whose closest points are within chord distance `reach`.

    Bounding boxes resolve most pairs. Unresolved dense cells are subdivided until each pair of
    child cells is definitely in range, definitely out of range, or small enough to compare directly.
    """
    cells = octree.cell_bounding_boxes(sites, [level]).select(*_CELL_COLUMNS)
    coarse_level = octree.level_for_cell_size(F.lit(reach))
    nearby_cells = octree.explode_nearby_cells(
        _with_other_prefix(cells), "other_low", "other_high", reach, coarse_level
    )
    pairs = (
        cells.withColumn("area", octree.cell_key("low", coarse_level))
        .join(nearby_cells.withColumnRenamed("cell", "area"), "area")
        .where("cell < other_cell")
        .withColumns({"a": F.col("cell"), "b": F.col("other_cell")})
    )
    all_in_range = octree.max_box_distance(*_BOX_PAIR_COLUMNS) <= reach
    edges = pairs.select("a", "b").limit(0)
    while True:
        is_small = F.expr("n_points * other_n_points") <= DIRECT_COMPARISONS
        is_small |= F.lit(level == octree.MAX_SEARCH_LEVEL)
        pairs, unresolved_counts = materialize_with_metrics(
            pairs.where(octree.min_box_distance(*_BOX_PAIR_COLUMNS) <= reach),
            small=F.count_if(~all_in_range & is_small),
            crowded=F.count_if(~all_in_range & ~is_small),
        )
        edges = edges.union(pairs.where(all_in_range).select("a", "b"))
        if unresolved_counts["small"]:
            points = octree.with_cells(sites, [level]).select("cell", "point")
            point_pairs = pairs.where(~all_in_range & is_small).join(points, "cell")
            point_pairs = point_pairs.join(_with_other_prefix(points), "other_cell")
            pairs_in_range = point_pairs.where(
                octree.distance("point", "other_point") <= reach
            )
            edges = edges.union(pairs_in_range.select("a", "b"))
        if not unresolved_counts["crowded"]:
            return edges.distinct()
        edges = materialize(edges.distinct())
        child_cells = octree.cell_bounding_boxes(sites, [level + 1]).select(
            *_CELL_COLUMNS, octree.cell_key("low", F.lit(level)).alias("parent")
        )
        pairs = (
            pairs.where(~all_in_range & ~is_small)
            .join(edges, ["a", "b"], "left_anti")
            .selectExpr("a", "b", "cell AS parent", "other_cell AS other_parent")
            .join(child_cells, "parent")
            .join(_with_other_prefix(child_cells), "other_parent")
        )
        level += 1


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))
