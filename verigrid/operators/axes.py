"""The axes of forecast runs: their distinct dates, latitudes and longitudes.

Forecasts are kept in a sparse, long-format table. Operations that need the shape of a run's cube
(nearest nodes, grid indices, missing cells) join to these axes. Axes are also stored as rows,
because a run of scattered nodes has as many latitudes as nodes.
"""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verigrid.functions.dates import date_literal
from verigrid.functions.values import ColumnOrName, clamp
from verigrid.operators.ranking import with_row_index
from verigrid.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    spread,
)
from verigrid.settings import FIELD_KEY, RUN_KEY

AXES = ("forecast_date", "latitude", "longitude")
AXIS_VALUE_KEYS = (*RUN_KEY, "axis", "value")

# Up to this many coordinates in total, each axis is indexed in one window partition; above it, in sorted ranges.
VALUES_PER_TASK = 1_000_000


def distinct_axis_values(forecasts: DataFrame) -> DataFrame:
    """Return each run's distinct `value`s per `axis`, using a single scan with map-side deduplication.

    Dates are encoded as days since the Unix epoch. An extra single-valued `run` axis is used to count runs.
    """
    values = F.array(
        F.unix_date("forecast_date").cast("double"), "latitude", "longitude", F.lit(0.0)
    )
    distinct_values = forecasts.select(
        *RUN_KEY, F.posexplode(values).alias("axis", "value")
    ).distinct()
    return distinct_values.where(F.isnotnull("value")).withColumn(
        "axis", F.lit([*AXES, "run"])[F.col("axis")]
    )


def axis_date() -> Column:
    """Decode the date in a `distinct_axis_values` row, or return null for the other axes."""
    return F.when(
        F.col("axis") == "forecast_date",
        F.date_from_unix_date(F.col("value").cast("int")),
    )


@dataclass(frozen=True)
class AxisExtent:
    """Statistics for one coordinate across all runs: its range, mean axis `size` per run and total value count."""

    low: float
    high: float
    size: int
    n_values: int

    def bucket(self, coordinate: ColumnOrName) -> Column:
        """Assign a coordinate to one of `size` + 1 equal-width buckets; the outer buckets are unbounded."""
        bucket_width = (self.high - self.low) / self.size or 1.0
        return F.floor(
            (clamp(coordinate, self.low, self.high) - self.low) / bucket_width
        )


@dataclass(frozen=True)
class RunAxes:
    """Materialized `distinct_axis_values` for a set of runs, with size statistics."""

    frame: DataFrame
    n_runs: int
    n_fields: int
    first_date: date | None
    last_date: date | None
    latitude: AxisExtent
    longitude: AxisExtent

    @classmethod
    def of(cls, forecasts: DataFrame) -> "RunAxes":
        """Compute the axes of all runs in `forecasts`."""
        return cls.measure(distinct_axis_values(forecasts))

    @classmethod
    def measure(cls, axis_values: DataFrame) -> "RunAxes":
        """Materialize the output of `distinct_axis_values` and collect its statistics in the same pass."""
        df, metrics = materialize_with_metrics(
            axis_values,
            n_runs=F.count_if(F.col("axis") == "run"),
            n_fields=F.count(axis_date()),
            first_date=F.min(axis_date()),
            last_date=F.max(axis_date()),
            latitude=_axis_extent("latitude"),
            longitude=_axis_extent("longitude"),
        )
        extents = {
            axis: AxisExtent(*metrics[axis]) for axis in ("latitude", "longitude")
        }
        return cls(df, **(metrics | extents))

    @property
    def dates(self) -> tuple[date, date]:
        """The first and last forecast dates, or an empty range if there are no runs."""
        return self.first_date or date(1970, 1, 2), self.last_date or date(1970, 1, 1)

    def covers(self, date_column: str) -> Column:
        """Return a predicate that checks `date_column` is within `dates` and can be pushed down to a scan."""
        return F.col(date_column).between(*map(date_literal, self.dates))

    def runs(self) -> DataFrame:
        """Return one row per model and run."""
        return broadcast_if_small(
            self.frame.where("axis = 'run'").select(*RUN_KEY), self.n_runs
        )

    def shapes(self) -> DataFrame:
        """Return each run's grid height `ny` and width `nx`."""
        size_exprs = (
            "int(count_if(axis = 'latitude')) AS ny",
            "int(count_if(axis = 'longitude')) AS nx",
        )
        return broadcast_if_small(
            self.frame.groupBy(*RUN_KEY).agg(*map(F.expr, size_exprs)), self.n_runs
        )

    def fields(self) -> DataFrame:
        """Return one row per model, run and forecast date."""
        return self.frame.where("axis = 'forecast_date'").select(
            *RUN_KEY, axis_date().alias("forecast_date")
        )

    def values(self, axis: str) -> DataFrame:
        """Return one row per run and value of `axis` (latitude or longitude)."""
        return self.frame.where(F.col("axis") == axis).select(
            *RUN_KEY, F.col("value").alias(axis)
        )

    def with_indices(self, cells: DataFrame) -> DataFrame:
        """Add the grid row `iy` and column `ix` to cells of these runs."""
        for axis, index in (("latitude", "iy"), ("longitude", "ix")):
            cells = cells.join(self._lookup(axis, index), [*RUN_KEY, axis])
        return cells

    def with_coordinates(self, cells: DataFrame) -> DataFrame:
        """Add `latitude` and `longitude` to cells that have `iy` and `ix`."""
        for axis, index in (("latitude", "iy"), ("longitude", "ix")):
            cells = cells.join(self._lookup(axis, index), [*RUN_KEY, index])
        return cells

    def with_fields(self, rows: DataFrame) -> DataFrame:
        """Join each row to every matching field, on whichever run and date key columns `rows` has."""
        join_keys = [name for name in FIELD_KEY if name in rows.columns]
        return rows.join(broadcast_if_small(self.fields(), self.n_fields), join_keys)

    def bracket(self, points: DataFrame, axis: str) -> DataFrame:
        """Add the run's axis values that bracket each point: `below` <= coordinate < `above`.

        One bound is null beyond the ends of the axis. Points without run key columns are replicated
        for every run. This is an equi-join on buckets about one grid step wide, so each point matches
        only a few candidate intervals per run, regardless of grid resolution.
        """
        extent = getattr(self, axis)
        intervals_sql = "array(struct(below, value AS above), struct(value AS below, double(NULL) AS above))"
        bounds = F.inline(
            F.expr(f"slice({intervals_sql}, 1, IF(place + 1 < n_places, 1, 2))")
        )
        buckets = F.sequence(
            extent.bucket("below"),
            extent.bucket(F.coalesce("above", F.lit(extent.high))),
        )
        intervals = self._placed.where(F.col("axis") == axis).select(*RUN_KEY, bounds)
        intervals = intervals.withColumn("bucket", F.explode(buckets))
        intervals = broadcast_if_small(
            intervals, extent.n_values + self.n_runs * (extent.size + 1)
        )
        join_keys = [name for name in RUN_KEY if name in points.columns]
        return (
            points.withColumn("bucket", extent.bucket(axis))
            .join(intervals, [*join_keys, "bucket"])
            .where(
                f"(below IS NULL OR below <= {axis}) AND (above IS NULL OR {axis} < above)"
            )
            .drop("bucket")
        )

    def snap(self, points: DataFrame, axis: str) -> DataFrame:
        """Add the run's nearest axis value as `node_<axis>`, breaking ties toward the larger value."""
        coordinate = F.col(axis)
        below = F.col("below")
        above = F.col("above")
        nearest = F.when(coordinate - below < above - coordinate, below).otherwise(
            F.coalesce(above, below)
        )
        return (
            self.bracket(points, axis)
            .withColumn(f"node_{axis}", nearest)
            .drop("below", "above")
        )

    def cube(self) -> DataFrame:
        """Return the Cartesian product of each run's dates, latitudes and longitudes."""
        longitudes = broadcast_if_small(
            self.values("longitude"), self.longitude.n_values
        )
        return spread(
            self.with_fields(self.values("latitude")), "forecast_date", "latitude"
        ).join(longitudes, list(RUN_KEY))

    def _lookup(self, axis: str, index: str) -> DataFrame:
        lookup = self._placed.where(F.col("axis") == axis).selectExpr(
            *RUN_KEY, f"value {axis}", f"int(place) {index}"
        )
        return broadcast_if_small(lookup, getattr(self, axis).n_values)

    @cached_property
    def _placed(self) -> DataFrame:
        """Coordinates with their index (`place`), axis length (`n_places`) and previous value (`below`)."""
        coordinates = self.frame.where("axis IN ('latitude', 'longitude')")
        axis_keys = [*RUN_KEY, "axis"]
        if self.latitude.n_values + self.longitude.n_values <= VALUES_PER_TASK:
            axis_window = Window.partitionBy(axis_keys)
            ordered_window = Window.partitionBy(axis_keys).orderBy("value")
            index = F.row_number().over(ordered_window) - 1
            previous_value = F.lag("value").over(ordered_window)
            return coordinates.withColumns(
                {
                    "place": index,
                    "below": previous_value,
                    "n_places": F.count("*").over(axis_window),
                }
            )
        indexed = materialize(with_row_index(coordinates, ["value"], axis_keys))
        lagged = indexed.selectExpr(*axis_keys, "place + 1 AS place", "value AS below")
        return materialize(
            indexed.join(lagged.hint("merge"), [*axis_keys, "place"], "left")
        )


def _axis_extent(axis: str) -> Column:
    value = F.when(F.col("axis") == axis, F.col("value"))
    n_runs = F.count_if(F.col("axis") == "run")
    mean_size = F.greatest(F.ceil(F.try_divide(F.count(value), n_runs)), F.lit(1))
    return F.struct(
        clamp(F.min(value), -360, 360),
        clamp(F.max(value), -360, 360),
        mean_size,
        F.count(value),
    )
