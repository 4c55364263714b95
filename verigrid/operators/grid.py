"""The regular verification grid and functions for clipping it to country boundaries."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.functions.geodesy import CRS
from verigrid.functions.values import ColumnOrName, column
from verigrid.operators.regions import join_regions
from verigrid.runtime import spread


@dataclass(frozen=True)
class GridAxis:
    """Evenly spaced coordinates from `first` up to and including `last`."""

    first: float
    last: float
    spacing: float

    def __post_init__(self) -> None:
        if self.spacing <= 0 or self.last < self.first:
            raise ValueError(f"{self} has no nodes")

    @property
    def size(self) -> int:
        return (_to_fraction(self.last) - _to_fraction(self.first)) // _to_fraction(
            self.spacing
        ) + 1

    def coordinate(self, index: ColumnOrName) -> Column:
        """Convert an index to a coordinate with one division of integers, so a node at 29.3 compares equal to 29.3."""
        first = _to_fraction(self.first)
        spacing = _to_fraction(self.spacing)
        denominator = math.lcm(first.denominator, spacing.denominator)
        return (
            column(index) * float(spacing * denominator) + float(first * denominator)
        ) / denominator

    def index_from(self, coordinate: Column) -> Column:
        """Return the first index at or beyond `coordinate`, clamped between 0 and `size`."""
        index = F.ceil((coordinate - self.first) / self.spacing)
        return F.least(F.greatest(index, F.lit(0)), F.lit(self.size)).cast("int")


@dataclass(frozen=True)
class Grid:
    """A longitude-latitude grid with inclusive bounds. Nodes are keyed by row `iy` and column `ix`."""

    west: float = -124.8
    east: float = -80.4
    south: float = 29.2
    north: float = 50.0
    spacing: float = 0.1

    @classmethod
    def covering(cls, bounds: DataFrame, spacing: float = 0.1) -> "Grid":
        """Build a grid on multiples of `spacing` covering bounding boxes (e.g. `country_bounds`), excluding poles."""
        step = _to_fraction(spacing)
        extent = bounds.agg(
            F.min("west"), F.max("east"), F.min("south"), F.max("north")
        ).first()
        max_x_steps = 360 // step
        max_y_steps = math.ceil(90 / step) - 1

        def snap_bound(
            bound: float | None, max_steps: int, round_fn: Callable[[float], int]
        ) -> float:
            return float(
                round_fn(min(max((bound or 0) / spacing, -max_steps), max_steps)) * step
            )

        return cls(
            *map(
                snap_bound,
                extent,
                (max_x_steps, max_x_steps, max_y_steps, max_y_steps),
                (math.floor, math.ceil) * 2,
            ),
            spacing,
        )

    @property
    def x(self) -> GridAxis:
        return GridAxis(self.west, self.east, self.spacing)

    @property
    def y(self) -> GridAxis:
        return GridAxis(self.south, self.north, self.spacing)

    @property
    def size(self) -> int:
        return self.x.size * self.y.size

    def nodes(self, spark: SparkSession, stride: int = 1) -> DataFrame:
        """Return the nodes in every `stride`-th row and column, keeping their full-grid indices."""
        width, height = (math.ceil(axis.size / stride) for axis in (self.x, self.y))
        indices = spark.range(width * height).select(
            (F.floor(F.col("id") / width) * stride).cast("int").alias("iy"),
            (F.col("id") % width * stride).cast("int").alias("ix"),
        )
        return self.with_coordinates(indices)

    def with_coordinates(self, nodes: DataFrame) -> DataFrame:
        """Add `latitude` and `longitude` to rows that have `iy` and `ix`."""
        return nodes.select(
            "*",
            self.y.coordinate("iy").alias("latitude", metadata={"crs": CRS}),
            self.x.coordinate("ix").alias("longitude", metadata={"crs": CRS}),
        )


def clip(nodes: DataFrame, states: DataFrame) -> DataFrame:
    """Keep nodes within a state, with the smallest matching `region_id`. Border nodes are included to avoid gaps."""
    node_regions = join_regions(nodes, states, keep_borders=True)
    return node_regions.groupBy(*nodes.columns).agg(
        F.min("region_id").alias("region_id")
    )


def nodes_by_country(grid: Grid, regions: DataFrame) -> DataFrame:
    """Return the nodes within the regions of each `admin_name`. Only each ring's bounding box is searched."""
    nodes = regions.select(F.explode("polygons").alias("rings")).select(
        F.explode("rings").alias("ring")
    )
    for index_column, coordinate_field, axis in (
        ("iy", "lat", grid.y),
        ("ix", "lon", grid.x),
    ):
        coordinates = F.filter(
            f"ring.{coordinate_field}", lambda value: F.abs(value) < math.inf
        )
        bounds = (
            axis.index_from(F.array_min(coordinates) - axis.spacing),
            axis.index_from(F.array_max(coordinates)),
        )
        nodes = nodes.withColumn(
            index_column,
            F.sequence(*(F.least(bound, F.lit(axis.size - 1)) for bound in bounds)),
        )
    nodes = (
        nodes.select(F.explode("iy").alias("iy"), "ix")
        .withColumn("ix", F.explode("ix"))
        .distinct()
    )
    node_regions = join_regions(
        grid.with_coordinates(spread(nodes, "iy", "ix")), regions, keep_borders=True
    )
    countries = regions.select("region_id", "admin_name")
    return (
        node_regions.join(countries, "region_id")
        .select("admin_name", "iy", "ix")
        .distinct()
    )


def _to_fraction(number: float) -> Fraction:
    return Fraction(str(number))
