"""Candidate search for exact nearest-neighbour joins without a distance limit.

The smallest cell containing a query and at least k points bounds its search radius. The query is
then joined to nearby cells of about that size. Dense cells are split and pruned by bounding box, so
a query next to a dense cluster is joined only to the cluster's near edge. Within a cluster whose
distances all tie, cells are also pruned by their minimum id.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verigrid.operators import octree
from verigrid.runtime import (
    broadcast_if_small,
    materialize_with_count,
    materialize_with_metrics,
    spread,
)

# A search descends _LEVELS_PER_STEP levels at a time into cells with more than DENSE_CELL_POINTS
# points, until those cells contribute at most CROWDED_CANDIDATES candidates in total.
_LEVELS_PER_STEP = 2
DENSE_CELL_POINTS = 64
CROWDED_CANDIDATES = 1_000_000

_QUERY_CELL_BOX_COLUMNS = ("origin", "origin", "low", "high")
_CELL_STAT_COLUMNS = ("level", "n_points", "low", "high", "first_id", "kth_id")


class TieBreaker(NamedTuple):
    """Points are ranked by a `rounded` distance, and then by the column `id`."""

    rounded: Callable[[Column], Column]
    id: str


class SearchFrontier(NamedTuple):
    """One row per query and candidate cell, with the cell's `n_points`, plus the levels of those cells."""

    cells: DataFrame
    levels: Sequence[int]


@dataclass(frozen=True)
class PointIndex:
    """A k-nearest-neighbour index over rows with a `point` (see `octree`), with `by` as extra join keys.

    `n_cells` holds the cumulative number of `cells` up to each level.
    """

    points: DataFrame
    n_points: int
    cells: DataFrame
    n_cells: Sequence[int]
    deepest: int
    deepest_full: int
    k: int
    by: Sequence[str]
    ties: TieBreaker | None

    @classmethod
    def of(
        cls,
        points: DataFrame,
        k: int,
        min_tolerance: float,
        by: Sequence[str] = (),
        ties: TieBreaker | None = None,
    ) -> "PointIndex":
        """Build the index down to cells about `min_tolerance` wide; finer ones only help prune dense cells with `ties`.

        Depth is also capped at the descendants of the deepest dense cell, below which most points have their own cell.
        """

        def build_cells(max_level: int, *id_aggs: Column) -> tuple[DataFrame, dict]:
            return materialize_with_metrics(
                octree.cell_bounding_boxes(points, range(max_level + 1), by, id_aggs),
                n_cells=F.array(
                    *(
                        F.count_if(F.col("level") <= level)
                        for level in range(max_level + 1)
                    )
                ),
                full=F.zeroifnull(
                    F.max(F.when(F.col("n_points") >= k, F.col("level")))
                ),
                crowded=F.zeroifnull(
                    F.max(F.when(F.col("n_points") > DENSE_CELL_POINTS, F.col("level")))
                ),
            )

        points, n_points = materialize_with_count(points)
        max_level = min(
            octree.MAX_SEARCH_LEVEL, max(math.ceil(math.log2(2 / min_tolerance)), 0)
        )
        cells, metrics = build_cells(max_level)
        if ties := ties if metrics["crowded"] > max_level - _LEVELS_PER_STEP else None:
            max_level = min(
                octree.FINEST_LEVEL,
                build_cells(octree.FINEST_LEVEL)[1]["crowded"] + 2 * _LEVELS_PER_STEP,
            )
            cells, metrics = build_cells(
                max_level,
                F.min(ties.id).alias("first_id"),
                _kth_id_upper_bound(ties.id, k),
            )
        else:
            max_level = min(max_level, metrics["crowded"] + _LEVELS_PER_STEP)
        return cls(
            points,
            n_points,
            cells,
            metrics["n_cells"],
            max_level,
            metrics["full"],
            k,
            by,
            ties,
        )

    def search(
        self, queries: DataFrame, query_key: Sequence[str], tolerance: float
    ) -> DataFrame:
        """Join each query to a small set of candidate points that includes its k nearest neighbours.

        Without `ties`, the candidates include all points within the k-th smallest distance plus `tolerance`.
        The result has the other columns of both sides and their Euclidean `distance`.
        """
        return self.candidates(self.frontier(queries, query_key, tolerance))

    def frontier(
        self, queries: DataFrame, query_key: Sequence[str], tolerance: float
    ) -> SearchFrontier:
        """Find the cells within the search radius (`reach`) of each query's `origin`, splitting dense ones."""
        key = [*query_key, *self.by]
        max_level = (
            self.deepest
            if self.ties
            else min(self.deepest, math.ceil(math.log2(2 / tolerance)))
        )
        is_dense = (F.col("n_points") > DENSE_CELL_POINTS) & (
            F.col("level") <= max_level - _LEVELS_PER_STEP
        )
        index = self._down_to(max(max_level, 0))
        cells = index._start(
            spread(queries.withColumnRenamed("point", "origin"), *key), tolerance
        )
        while True:
            cells, metrics = materialize_with_metrics(
                cells,
                crowded=F.zeroifnull(F.sum(F.when(is_dense, F.col("n_points")))),
                levels=F.sort_array(F.collect_set("level")),
            )
            if metrics["crowded"] <= CROWDED_CANDIDATES:
                return SearchFrontier(cells, metrics["levels"])
            cells = index._descend(cells, is_dense, key, tolerance)

    def candidates(self, frontier: SearchFrontier) -> DataFrame:
        cell_points = octree.with_cells(self.points, frontier.levels).drop("level")
        return (
            frontier.cells.drop(*_CELL_STAT_COLUMNS)
            .join(
                broadcast_if_small(cell_points, self.n_points * len(frontier.levels)),
                ["cell", *self.by],
            )
            .withColumn("distance", octree.distance("origin", "point"))
            .where(self._is_in_reach(F.col("distance"), self.ties and self.ties.id))
            .drop("cell", "origin", "point", "reach", "last_rank")
        )

    def _down_to(self, level: int) -> "PointIndex":
        cells = broadcast_if_small(
            self.cells.where(F.col("level") <= level), self.n_cells[level]
        )
        return replace(
            self, cells=cells, deepest=level, deepest_full=min(self.deepest_full, level)
        )

    def _start(self, queries: DataFrame, tolerance: float) -> DataFrame:
        """Build the initial frontier from each query's enclosing cells; none below `deepest_full` has k points."""
        bounding_cells = self.cells.where(f"n_points >= {self.k} OR level = 0").drop(
            "level"
        )
        bounded_queries = (
            octree.with_cells(queries, range(self.deepest_full + 1), "origin")
            .join(bounding_cells, ["cell", *self.by])
            .groupBy(queries.columns)
            .agg(
                *(
                    F.min(bound).alias(name)
                    for name, bound in self._bounds_of_cell(tolerance).items()
                )
            )
        )
        level = F.least(octree.level_for_cell_size("reach"), F.lit(self.deepest))
        nearby_cells = octree.explode_nearby_cells(
            bounded_queries, "origin", "origin", F.col("reach"), level
        )
        return self._pruned(nearby_cells.join(self.cells, ["cell", *self.by]))

    def _descend(
        self, cells: DataFrame, is_dense: Column, key: Sequence[str], tolerance: float
    ) -> DataFrame:
        """Replace dense cells with their descendants, whose smaller bounding boxes tighten the bounds."""
        children = self.cells.where(F.col("level") >= _LEVELS_PER_STEP).withColumn(
            "parent", octree.cell_key("low", F.col("level") - _LEVELS_PER_STEP)
        )
        parents = cells.where(is_dense).drop(*_CELL_STAT_COLUMNS)
        split_cells = parents.withColumnRenamed("cell", "parent").join(
            children, ["parent", *self.by]
        )
        cells = cells.where(~is_dense).unionByName(
            self._pruned(split_cells).drop("parent")
        )
        updated_bounds = {
            name: F.least(
                name,
                F.min(F.when(F.col("n_points") >= self.k, bound)).over(
                    Window.partitionBy(*key)
                ),
            )
            for name, bound in self._bounds_of_cell(tolerance).items()
        }
        return self._pruned(cells.withColumns(updated_bounds))

    def _bounds_of_cell(self, tolerance: float) -> dict[str, Column]:
        """Return the upper bounds on search radius and rank implied by a cell with at least k points."""
        max_distance = octree.max_box_distance(*_QUERY_CELL_BOX_COLUMNS)
        bounds = {"reach": max_distance + tolerance}
        return (
            bounds | {"last_rank": self._rank(max_distance, "kth_id")}
            if self.ties
            else bounds
        )

    def _pruned(self, cells: DataFrame) -> DataFrame:
        return cells.where(
            self._is_in_reach(
                octree.min_box_distance(*_QUERY_CELL_BOX_COLUMNS), "first_id"
            )
        )

    def _is_in_reach(self, distance: Column, id_col: str | None) -> Column:
        in_radius = distance <= F.col("reach")
        return (
            in_radius & (self._rank(distance, id_col) <= F.col("last_rank"))
            if self.ties
            else in_radius
        )

    def _rank(self, distance: Column, id_col: str) -> Column:
        return F.struct(
            self.ties.rounded(distance).alias("distance"), F.col(id_col).alias("id")
        )


def _kth_id_upper_bound(name: str, k: int) -> Column:
    """Bound the k-th smallest id without sorting, using the largest minimum id across k hash buckets."""
    min_ids = (
        F.min(F.when(F.pmod(F.xxhash64(name), k) == bucket, F.col(name)))
        for bucket in range(k)
    )
    return F.array_max(
        F.array(*(F.coalesce(min_id, F.max(name)) for min_id in min_ids))
    ).alias("kth_id")
