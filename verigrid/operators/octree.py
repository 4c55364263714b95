"""An octree over points in [-1, 1]^3, used to turn distance searches into equi-joins.

Level 0 is the whole cube and each level halves the cell size. A cell's key is a 64-bit hash. Points
have a `point` column and cells have a bounding box from `low` to `high`, all structs of x, y and z.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.functions.geodesy import unit_vector
from verigrid.functions.values import ColumnOrName, column, square

# On the globe, a cell at the deepest level normally searched is 6 m wide. The finest level, used for
# dense clusters, is close to the precision limit of a double.
MAX_SEARCH_LEVEL = 21
FINEST_LEVEL = 50

_AXES = ("x", "y", "z")


def make_point(coords: Iterable[Column]) -> Column:
    """Build a point struct from its three coordinates."""
    return F.struct(
        *(coord.alias(axis) for coord, axis in zip(coords, _AXES, strict=True))
    )


def with_unit_sphere_point(positions: DataFrame) -> DataFrame:
    """Add the `point` on the unit sphere to rows with a longitude and latitude."""
    return positions.withColumn(
        "point", make_point(unit_vector("longitude", "latitude"))
    )


def distance(left_col: str, right_col: str) -> Column:
    """Return the Euclidean distance between two point columns."""
    return _euclidean_norm(
        a - b for a, b in zip(_coordinates(left_col), _coordinates(right_col))
    )


def min_box_distance(low: str, high: str, other_low: str, other_high: str) -> Column:
    """Return the minimum distance between two bounding boxes; a point is a box with equal corners."""
    axis_bounds = zip(*map(_coordinates, (low, high, other_low, other_high)))
    return _euclidean_norm(
        F.greatest(lo1 - hi2, lo2 - hi1, F.lit(0.0))
        for lo1, hi1, lo2, hi2 in axis_bounds
    )


def max_box_distance(low: str, high: str, other_low: str, other_high: str) -> Column:
    """Return the distance between the farthest corners of two bounding boxes."""
    axis_bounds = zip(*map(_coordinates, (low, high, other_low, other_high)))
    return _euclidean_norm(
        F.greatest(hi2 - lo1, hi1 - lo2) for lo1, hi1, lo2, hi2 in axis_bounds
    )


def cell_key(point_col: str, level: Column) -> Column:
    """Return the key of the cell that contains a point at the given level."""
    return _hash_cell_indices(
        (_index(coord, level) for coord in _coordinates(point_col)), level
    )


def level_for_cell_size(cell_size: ColumnOrName) -> Column:
    """Return the deepest level whose cells are at least `cell_size` wide."""
    level = F.floor(
        F.log2(2 / F.greatest(column(cell_size), F.lit(2 / 2**MAX_SEARCH_LEVEL)))
    )
    return F.greatest(level, F.lit(0)).cast("int")


def with_cells(
    points: DataFrame, levels: Iterable[int], point_col: str = "point"
) -> DataFrame:
    """Explode each point into one row per `level`, with the key of its `cell`."""
    exploded = points.withColumn(
        "level", F.explode(F.lit(list(levels)).cast("array<int>"))
    )
    return exploded.withColumn("cell", cell_key(point_col, F.col("level")))


def cell_bounding_boxes(
    points: DataFrame,
    levels: Iterable[int],
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return each non-empty cell with its `n_points`, minimum bounding box and any `extra_aggs`."""
    return (
        with_cells(points, levels)
        .groupBy(*by, "level", "cell")
        .agg(
            F.count("*").alias("n_points"),
            make_point(map(F.min, _coordinates("point"))).alias("low"),
            make_point(map(F.max, _coordinates("point"))).alias("high"),
            *extra_aggs,
        )
    )


def explode_nearby_cells(
    df: DataFrame, low: str, high: str, radius: Column | float, level: Column
) -> DataFrame:
    """Explode each row into one row per `cell` at `level` within `radius` of its bounding box."""
    input_cols = df.columns
    index_cols = [f"index_{axis}" for axis in _AXES]
    df = df.withColumn("cell_level", level)
    level = F.col("cell_level")
    for name, start, stop in zip(index_cols, _coordinates(low), _coordinates(high)):
        indices = F.sequence(
            _index(start - radius, level), _index(stop + radius, level)
        )
        df = df.withColumn(name, F.explode(indices))
    return df.select(
        *input_cols, _hash_cell_indices(map(F.col, index_cols), level).alias("cell")
    )


def _coordinates(name: str) -> list[Column]:
    return [F.col(f"{name}.{axis}") for axis in _AXES]


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(reduce(add, map(square, components)))


def _index(coordinate: Column, level: Column) -> Column:
    """Return the cell index along one axis. Points outside the cube are clamped to its outermost cells."""
    scaled = F.least(
        F.greatest((coordinate + 1) * 2 ** (FINEST_LEVEL - 1), F.lit(0)),
        F.lit(2**FINEST_LEVEL - 1),
    )
    return F.call_function("shiftright", scaled.cast("long"), FINEST_LEVEL - level)


def _hash_cell_indices(indices: Iterable[Column], level: Column) -> Column:
    return F.xxhash64(level.cast("int"), *indices)
