"""Fit and evaluate damped biharmonic splines of station values (Sandwell 1987), for many surfaces at once.

A surface is the sum over stations j of w_j g(r_j), with g(r) = r^2 (ln r - 1) and r_j the projected
distance to station j. The weights minimise the squared residuals plus `damping` times the sum of
(s_j w_j)^2, where s_j is the standard deviation of g(r_j) over the stations.

Cost is roughly linear in the number of stations, and a fitted surface is a table that can be persisted and evaluated
later. An exact surface is a `station_tree` with one row per cell. Its weights come from `spline_iteration`, unless the
tree is a single leaf, which one task solves directly. Very large surfaces are approximated by `spline_tiles`.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.functions.geodesy import mercator, mercator_scale
from verigrid.operators import far_field, spline_tiles, station_tree
from verigrid.operators.arrow import (
    first,
    map_cogroups,
    map_groups,
    table_to_matrix,
    iter_records,
)
from verigrid.operators.far_field import SUMMARY_COLUMNS, kernel_sums
from verigrid.operators.grid import Grid
from verigrid.operators.spline_iteration import solve_iteratively
from verigrid.operators.spline_system import solve_spline_weights
from verigrid.operators.station_tree import CELL_KEYS, CIRCLE_COLUMNS
from verigrid.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from verigrid.settings import DAMPING

# Maximum number of stations solved as a single leaf. At this size the kernel matrix takes 32 MB.
BLOCK_STATIONS = 2000

# Default station limit for an exact fit. The iterative solver costs far more per station than tiling.
MAX_EXACT_STATIONS = 6000

# Side length, in nodes, of the grid block that one task evaluates.
_BLOCK_NODES = 64

_XY = ("x", "y")


@dataclass(frozen=True)
class Splines:
    """Fitted spline surfaces, identified by `keys`, which include `lat_ts`.

    Each row of `patches` is a cell with its summary. Leaves also have the arrays `x` and `y`, and an array of
    weights for each name in `values`. `depth` is the highest level of any root. Rows with a null `top` are tiles,
    each at one of the `tile_levels`.
    """

    patches: DataFrame
    keys: Sequence[str]
    values: Sequence[str]
    depth: int = 0
    tile_levels: Sequence[int] = ()

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        keys: Sequence[str],
        values: Sequence[str],
        *,
        most_stations: float = math.inf,
        damping: Column | float = DAMPING,
        exact_stations: float = MAX_EXACT_STATIONS,
        untiled: Callable[[], DataFrame] | None = None,
        targets: DataFrame | None = None,
    ) -> "Splines":
        """Fit splines to the `values` columns of the support points, sharing one solve across the columns.

        `most_stations` is an optional upper bound on the points per surface, which can avoid counting them.
        `damping` may be an expression over the keys. Surfaces that exceed both a single leaf and `exact_stations`
        are fitted in tiles, except those whose keys `untiled` returns. If the surfaces will only be evaluated at
        known `targets`, tiles without a target are skipped. Targets have either `x` and `y` or `longitude` and
        `latitude`, and are joined to surfaces on whichever key columns they contain.
        """
        damping = F.lit(damping).cast("double")
        keys = [*keys, "lat_ts"]
        points = points.withColumn("damping", damping)
        if most_stations <= BLOCK_STATIONS:
            return cls(_fit_single_leaf_surfaces(points, keys, values), keys, values)

        is_small = F.col("count") <= BLOCK_STATIONS
        is_exact = is_small | (F.col("count") <= exact_stations)
        surfaces = points.groupBy(keys).count()
        if untiled and most_stations > exact_stations:
            surfaces = surfaces.join(
                untiled().withColumn("untiled", F.lit(True)), keys[:-1], "left"
            )
            is_exact |= F.isnotnull("untiled")
        surfaces, sizes = materialize_with_metrics(
            surfaces.withColumn("surface", F.monotonically_increasing_id()),
            n_surfaces=F.count("*"),
            most_stations=F.zeroifnull(F.max("count")),
            most_exact=F.zeroifnull(F.max(F.when(is_exact, F.col("count")))),
        )
        surfaces = broadcast_if_small(surfaces, sizes["n_surfaces"])
        surface_points = points.join(surfaces, keys)
        depth = 0
        patches = _fit_single_leaf_surfaces(
            surface_points.where(is_small), keys, values
        )
        if sizes["most_stations"] <= BLOCK_STATIONS:
            return cls(patches, keys, values)
        if sizes["most_exact"] > BLOCK_STATIONS:
            depth = station_tree.tree_depth(sizes["most_exact"])
            leaves = solve_iteratively(
                surface_points.where(is_exact & ~is_small), values, depth
            )
            cells = broadcast_if_small(
                *materialize_with_count(
                    far_field.with_far_field_radius(leaves, ["surface"], values)
                )
            )
            trees = far_field.with_moments(leaves, cells, ["surface"], values).join(
                surfaces, "surface"
            )
            patches = patches.union(trees.select(patches.columns))
        if sizes["most_stations"] > sizes["most_exact"]:
            dampings = surfaces.withColumn("damping", damping)
            tile_targets = (
                None
                if targets is None
                else _join_targets_to_surfaces(targets, surfaces.where(~is_exact), keys)
            )
            tiles = spline_tiles.fit_tiles(
                surface_points.where(~is_exact), dampings, values, tile_targets
            )
            tiles = tiles.join(surfaces, "surface")
            patches = patches.unionByName(
                tiles.drop("surface", "count", "untiled"), allowMissingColumns=True
            )
        patches, metrics = materialize_with_metrics(patches, tile_levels=_tile_levels())
        return cls(patches, keys, values, depth, metrics["tile_levels"])

    @classmethod
    def from_patches(cls, patches: DataFrame) -> "Splines":
        """Restore fitted surfaces from previously persisted patches."""
        columns = patches.columns
        levels = patches.agg(F.zeroifnull(F.max("top")), _tile_levels()).first()
        return cls(
            patches,
            columns[: columns.index(CELL_KEYS[0])],
            columns[columns.index("y") + 1 :],
            *levels,
        )

    def at_stations(self, points: DataFrame) -> DataFrame:
        """Return the support points, fitted or held out, that match a surface, with `<value>_fit` columns added.

        The patches should already be materialized.
        """
        if not self.tile_levels:
            return self._in_trees(points)
        roots, n_roots = materialize_with_count(self._roots())
        if not n_roots:
            return self._in_tiles(points)
        tree_points = points.join(
            broadcast_if_small(roots, n_roots), list(self.keys), "left_semi"
        )
        return self._in_tiles(points).unionByName(self._in_trees(tree_points))

    def _in_tiles(self, points: DataFrame) -> DataFrame:
        """Evaluate tiled surfaces, using the tile that contains each point."""
        tile_keys = [*self.keys, *CELL_KEYS]
        values = self.values
        fit_columns = [f"{name}_fit" for name in self.values]

        def evaluate_tile(stations: pa.Table, cells: pa.Table) -> dict[str, np.ndarray]:
            predictions = kernel_sums(cells, values, table_to_matrix(stations, _XY))[
                :, 0
            ]
            return {"point": stations["point"], **dict(zip(fit_columns, predictions.T))}

        tiles = self._tiles()
        targets = points.select(*self.keys, *_XY, F.struct("*").alias("point"))
        tile_ids = broadcast_if_small(tiles.select(tile_keys), tiles.count())
        tile_targets = spline_tiles.with_cells(targets, self.tile_levels).join(
            tile_ids, tile_keys, "left_semi"
        )
        schema = ", ".join(
            [
                targets.select("point").schema.toDDL(),
                *(f"{name} double" for name in fit_columns),
            ]
        )
        return map_cogroups(
            tile_targets, tiles, tile_keys, evaluate_tile, schema
        ).select("point.*", *fit_columns)

    def _in_trees(self, points: DataFrame) -> DataFrame:
        """Evaluate exact surfaces, batching points into blocks of neighbours along the Hilbert curve."""
        keys = list(self.keys)
        values = self.values
        fit_columns = [f"{name}_fit" for name in self.values]

        def evaluate_block(
            stations: pa.Table, cells: pa.Table
        ) -> dict[str, np.ndarray]:
            predictions = kernel_sums(cells, values, table_to_matrix(stations, _XY))[
                :, 0
            ]
            return {"place": stations["place"], **dict(zip(fit_columns, predictions.T))}

        roots = broadcast_if_small(self._roots(), self.patches.count())
        targets = points.select(*keys, *_XY, "station", F.struct("*").alias("point"))
        indexed = materialize(
            station_tree.with_hilbert_order(targets, keys, ["station"])
            .drop("top")
            .join(roots, keys)
        )
        blocks = station_tree.pack_into_arrays(indexed, [*keys, "leaf", "top"], _XY)
        block_cells = self._with_cells(
            blocks, station_tree.distance_to_points(), ["leaf"]
        )
        schema = ", ".join(["place long", *(f"{name} double" for name in fit_columns)])
        predictions = map_cogroups(
            indexed.drop("point"), block_cells, [*keys, "leaf"], evaluate_block, schema
        )
        return indexed.join(predictions, [*keys, "leaf", "place"]).select(
            "point.*", *fit_columns
        )

    def on_grid(
        self,
        grid: Grid,
        nodes: DataFrame,
        layers: Mapping[str, Sequence[str]],
        n_nodes: int | None = None,
    ) -> DataFrame:
        """Evaluate the surfaces at the given grid `nodes`, returning one row per case, `iy` and `ix`.

        `layers` maps each `variable` to one output column per fitted value. Variables without a
        surface are null. Work is partitioned by case and block of nodes, and station-node terms are
        never materialized as rows. If `nodes` has its own key columns, each case is evaluated only at
        its matching nodes, and `n_nodes` must be the total across all cases.
        """
        case_keys = [key for key in self.keys if key not in ("variable", "lat_ts")]
        output_columns = [name for layer in layers.values() for name in layer]
        values = self.values

        def evaluate_block(cells: pa.Table) -> dict[str, np.ndarray]:
            block = next(iter_records(cells))
            row, column = np.divmod(block["offsets"], _BLOCK_NODES)
            targets = np.column_stack([block["node_x"][column], block["node_y"][row]])
            variables, layer_index = np.unique(
                cells["variable"].to_pylist(), return_inverse=True
            )
            predictions = kernel_sums(
                cells.select([*SUMMARY_COLUMNS, *_XY, *values]),
                values,
                targets,
                layer_index,
            )
            fit_columns = [name for variable in variables for name in layers[variable]]
            return {
                "iy": row + block["block_y"] * _BLOCK_NODES,
                "ix": column + block["block_x"] * _BLOCK_NODES,
                **{
                    name: pa.nulls(len(targets), pa.float64())
                    for name in output_columns
                },
                **dict(zip(fit_columns, predictions.reshape(len(targets), -1).T)),
            }

        schema = ", ".join(
            ["iy int", "ix int", *(f"{name} double" for name in output_columns)]
        )
        blocks = self.cells_by_block(grid, nodes, n_nodes)
        return map_groups(
            blocks, [*case_keys, "block_y", "block_x"], evaluate_block, schema
        ).drop("block_y", "block_x")

    def cells_by_block(
        self, grid: Grid, nodes: DataFrame, n_nodes: int | None = None
    ) -> DataFrame:
        """Return the inputs for each block of nodes: near-field stations and far-field cell summaries, or tiles."""
        node_keys = [key for key in self.keys if key in nodes.columns]
        packed = _pack_blocks(
            nodes, node_keys, grid.size if n_nodes is None else n_nodes
        )
        block_keys = [*node_keys, "block_y", "block_x"]
        tile_keys = [*self.keys, *CELL_KEYS]
        blocks = _explode_grid_blocks(
            self._roots() if self.depth else self.patches.where("top = 0"), grid
        )
        cells = blocks.join(packed, block_keys)
        if self.depth:
            block_columns = ["block_y", "block_x", "node_y", "node_x", "offsets"]
            cells = self._with_cells(
                cells, station_tree.distance_to_nodes(), block_columns
            )
        if not self.tile_levels:
            return cells
        overlaps = _explode_grid_blocks(
            self._tiles().select(*tile_keys, *CIRCLE_COLUMNS), grid
        )
        overlaps = overlaps.where(
            spline_tiles.meets_axis("x") & spline_tiles.meets_axis("y")
        ).drop(*CIRCLE_COLUMNS)
        return cells.union(
            overlaps.join(self._tiles().hint("merge"), tile_keys)
            .join(packed, block_keys)
            .select(cells.columns)
        )

    def _tiles(self) -> DataFrame:
        return self.patches.where(F.isnull("top"))

    def _roots(self) -> DataFrame:
        return self.patches.where("level = top").select(*self.keys, "top")

    def _with_cells(
        self, blocks: DataFrame, distance: Column, kept: Sequence[str]
    ) -> DataFrame:
        join_keys = [*self.keys, *CELL_KEYS]
        circles = broadcast_if_small(
            self.patches.select(*join_keys, *CIRCLE_COLUMNS, "reach"),
            self.patches.count(),
        )
        pairs = station_tree.traverse_tree(
            blocks, circles, self.keys, self.depth, distance
        ).select(*join_keys, *kept, "near")
        block_cells = pairs.join(self.patches.hint("merge"), join_keys)
        return block_cells.select(
            *self.keys,
            *kept,
            *SUMMARY_COLUMNS,
            *far_field.near_field_columns(*self.values),
        )


def _fit_single_leaf_surfaces(
    points: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Fit each surface as a single patch. Every target is in its near field, so no moments are needed."""

    def fit_leaf(stations: pa.Table) -> dict[str, list]:
        stations = stations.sort_by([(name, "ascending") for name in (*_XY, *values)])
        positions = table_to_matrix(stations, _XY)
        weights = solve_spline_weights(
            positions, table_to_matrix(stations, values), first(stations, "damping")
        )
        return {
            name: [array]
            for name, array in zip((*_XY, *values), np.hstack([positions, weights]).T)
        }

    schema = ", ".join(f"{name} array<double>" for name in (*_XY, *values))
    return map_groups(
        points.select(*keys, *_XY, *values, "damping"), keys, fit_leaf, schema
    ).selectExpr(
        *keys,
        "0 AS level",
        "0L AS cell",
        "0 AS top",
        *(f"0D AS {name}" for name in CIRCLE_COLUMNS),
        "double('inf') AS reach",
        "CAST(NULL AS array<double>) AS moments",
        *_XY,
        *values,
    )


def _tile_levels() -> Column:
    return F.sort_array(F.collect_set(F.when(F.isnull("top"), F.col("level"))))


def _join_targets_to_surfaces(
    targets: DataFrame, surfaces: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join targets to surfaces on their shared keys, returning the `surface` ID and projected `x` and `y`."""
    joined = targets.join(
        surfaces, [key for key in keys if key in targets.columns] or None
    )
    if "x" not in targets.columns:
        joined = joined.withColumns(
            dict(zip(_XY, mercator("longitude", "latitude", mercator_scale("lat_ts"))))
        )
    return joined.select("surface", *_XY)


def _explode_grid_blocks(surfaces: DataFrame, grid: Grid) -> DataFrame:
    """Explode each row into one row per grid block, adding the block's projected axis coordinates."""
    scale = mercator_scale("lat_ts")
    for axis_index, (name, axis) in enumerate((("x", grid.x), ("y", grid.y))):
        origin = F.col(f"block_{name}") * _BLOCK_NODES
        degrees = F.transform(
            F.sequence(origin, origin + _BLOCK_NODES - 1), axis.coordinate
        )
        blocks = F.explode(F.sequence(F.lit(0), F.lit((axis.size - 1) // _BLOCK_NODES)))
        surfaces = surfaces.withColumn(f"block_{name}", blocks)
        surfaces = surfaces.withColumn(
            f"node_{name}", _project_mercator(degrees, scale, axis_index)
        )
    return surfaces


def _project_mercator(degrees: Column, scale: Column, part: int) -> Column:
    """Project longitudes to Mercator x (`part=0`) or latitudes to y (`part=1`). The axes are independent."""
    return F.transform(degrees, lambda angle: mercator(angle, angle, scale)[part])


def _pack_blocks(nodes: DataFrame, node_keys: Sequence[str], n_nodes: int) -> DataFrame:
    """Group nodes into one row per block, with a sorted array of their `offsets` within the block."""
    offset = F.col("iy") % _BLOCK_NODES * _BLOCK_NODES + F.col("ix") % _BLOCK_NODES
    blocks = nodes.groupBy(
        *node_keys,
        _block_index(F.col("iy")).alias("block_y"),
        _block_index(F.col("ix")).alias("block_x"),
    ).agg(F.sort_array(F.collect_list(offset)).alias("offsets"))
    # For the broadcast size estimate, eight offsets are equivalent to one narrow row.
    return broadcast_if_small(blocks, n_nodes // 8)


def _block_index(index: Column) -> Column:
    return F.floor(index / _BLOCK_NODES).cast("int")
