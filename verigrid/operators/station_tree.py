"""A balanced spatial index over the stations of each surface: a packed Hilbert R-tree (Kamel and Faloutsos 1993).

Stations are sorted along a Hilbert curve. Every `LEAF_STATIONS` consecutive stations form a leaf (a level-0 cell),
and every `BRANCHING_FACTOR` consecutive cells form a parent on the next level. A single sort therefore builds the
tree, and neither dense clusters nor co-located stations can increase the leaf size or tree depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.functions.geodesy import mercator, mercator_scale
from verigrid.functions.values import clamp
from verigrid.operators.ranking import with_row_index

# Both are powers of two.
LEAF_STATIONS = 256
BRANCHING_FACTOR = 8

CELL_KEYS = ("level", "cell")
CIRCLE_COLUMNS = ("centre_x", "centre_y", "radius")

# The Hilbert curve has one-metre resolution and covers the Mercator plane up to 89 degrees of latitude.
_HILBERT_BITS = 26
_MAX_LEVELS = 16


def tree_depth(n_stations: int) -> int:
    """Return the root level of a tree with `n_stations` stations."""
    return sum(size < n_stations for size in _cell_sizes())


def with_hilbert_order(
    points: DataFrame, keys: Sequence[str], ties: Sequence[str]
) -> DataFrame:
    """Index the points of each surface in Hilbert order, using the `ties` columns as tiebreakers.

    Adds the row index `place`, the surface's point count `n_places`, the `leaf` index and the root level `top`.
    """
    indexed = with_row_index(
        points.withColumn("curve", _hilbert_index()), ["curve", *ties], keys
    )
    root_level = F.size(
        F.filter(F.lit(_cell_sizes()), lambda size: size < F.col("n_places"))
    )
    return indexed.withColumns(
        {"leaf": F.expr(f"place div {LEAF_STATIONS}"), "top": root_level}
    ).drop("curve")


def with_geographic_hilbert_order(
    points: DataFrame, keys: Sequence[str], ties: Sequence[str]
) -> DataFrame:
    """Apply `with_hilbert_order` to points with `longitude` and `latitude` instead of projected coordinates."""
    x, y = mercator("longitude", clamp("latitude", -89, 89), mercator_scale(F.lit(0.0)))
    return with_hilbert_order(points.withColumns({"x": x, "y": y}), keys, ties).drop(
        "x", "y"
    )


def pack_into_arrays(
    indexed: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collect `columns` into arrays ordered by `place`, with one row per bounded-size group, such as a leaf."""
    rows = F.sort_array(F.collect_list(F.struct("place", *columns))).alias("rows")
    return (
        indexed.groupBy(*by)
        .agg(rows)
        .select(*by, *(F.col("rows")[name].alias(name) for name in columns))
    )


def explode_ancestor_cells(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per tree level, with the `cell` that contains its `leaf` at that level."""
    levels = rows.withColumn("level", F.explode(F.sequence(F.lit(0), "top")))
    return levels.withColumn(
        "cell", F.expr(f"leaf div bigint(pow({BRANCHING_FACTOR}, level))")
    )


def compute_bounding_circles(
    leaves: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute each cell's bounding circle (`CIRCLE_COLUMNS`) and any extra `aggregates` over its leaves."""
    low, high = (
        [agg(array_agg(axis)) for axis in "xy"]
        for agg, array_agg in ((F.min, F.array_min), (F.max, F.array_max))
    )
    return (
        explode_ancestor_cells(leaves)
        .groupBy(*keys, *CELL_KEYS)
        .agg(
            ((low[0] + high[0]) / 2).alias("centre_x"),
            ((low[1] + high[1]) / 2).alias("centre_y"),
            F.greatest(
                F.hypot(high[0] - low[0], high[1] - low[1]) / 2, F.lit(1.0)
            ).alias("radius"),
            *aggregates,
        )
    )


def traverse_tree(
    blocks: DataFrame,
    cells: DataFrame,
    keys: Sequence[str],
    depth: int,
    distance: Column,
) -> DataFrame:
    """Pair each block of targets with a set of cells that covers every station of its surface exactly once.

    Traversal starts at the root, at level `top`. A cell is expanded into its children if the `distance` from its
    centre to the nearest target is below its `reach`. Leaves that meet this condition are flagged as `near`. A target
    is near only a few cells per level, so the number of cells per block is bounded regardless of station density.
    """
    columns = blocks.columns
    is_near = distance < F.col("reach")
    pairs = blocks.select(
        "*", F.col("top").alias("level"), F.lit(0).cast("long").alias("cell")
    )
    for level in range(depth, 0, -1):
        first_child = F.col("cell") * BRANCHING_FACTOR
        flagged = pairs.join(cells, [*keys, *CELL_KEYS]).withColumn(
            "opens", (F.col("level") == level) & is_near
        )
        next_cells = F.when(
            F.col("opens"), F.sequence(first_child, first_child + BRANCHING_FACTOR - 1)
        ).otherwise(F.array("cell"))
        pairs = flagged.select(
            *columns,
            F.expr("level - int(opens) AS level"),
            F.explode(next_cells).alias("cell"),
        )
    return pairs.join(cells, [*keys, *CELL_KEYS]).select(
        *columns, *CELL_KEYS, ((F.col("level") == 0) & is_near).alias("near")
    )


def distance_to_points() -> Column:
    """Return the `traverse_tree` distance for blocks whose targets are stored in the arrays `x` and `y`."""
    return F.array_min(
        F.zip_with(
            "x", "y", lambda x, y: F.hypot(x - F.col("centre_x"), y - F.col("centre_y"))
        )
    )


def distance_to_nodes() -> Column:
    """Return the `traverse_tree` distance for targets on the Cartesian product of the arrays `node_x` and `node_y`."""
    return F.hypot(
        *(
            F.expr(f"array_min(transform(node_{axis}, at -> abs(at - centre_{axis})))")
            for axis in "xy"
        )
    )


def _cell_sizes() -> list[int]:
    return [LEAF_STATIONS * BRANCHING_FACTOR**level for level in range(_MAX_LEVELS)]


def _hilbert_index() -> Column:
    """Return the Hilbert index of (`x`, `y`). Each step picks a quadrant and maps it to the canonical orientation."""

    def step(state: Column, bit_mask: Column) -> Column:
        x, y = state["x"], state["y"]
        is_east = x.bitwiseAND(bit_mask) != 0
        is_north = y.bitwiseAND(bit_mask) != 0
        quadrant = F.when(is_east, 3 - is_north.cast("int")).otherwise(
            is_north.cast("int")
        )
        return F.struct(
            F.when(is_north, x).when(is_east, F.bitwise_not(y)).otherwise(y).alias("x"),
            F.when(is_north, y).when(is_east, F.bitwise_not(x)).otherwise(x).alias("y"),
            (state["index"] * 4 + quadrant).alias("index"),
        )

    half_extent = 2 ** (_HILBERT_BITS - 1)
    coords = (
        F.expr(
            f"bigint(least(greatest({axis} + {half_extent}, 0), {2 * half_extent - 1})) AS {axis}"
        )
        for axis in "xy"
    )
    bit_masks = F.lit([half_extent >> level for level in range(_HILBERT_BITS)])
    return F.aggregate(
        bit_masks, F.struct(*coords, F.lit(0).cast("long").alias("index")), step
    )["index"]
