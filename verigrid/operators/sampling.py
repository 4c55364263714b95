"""Sample gridded forecasts at station locations by nearest-neighbor lookup or bilinear interpolation.

Stations are mapped to each run's grid axes first, so the forecasts only ever need equi-joins.
Pairs and interpolated samples stay packed as arrays (see `series`) and are exploded by date after the last shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verigrid.functions.dates import forecast_day
from verigrid.functions.values import kelvin_to_celsius
from verigrid.operators.axes import RunAxes
from verigrid.operators.forecasts import NODE_KEYS, SAMPLED_NODE_KEYS, look_up_cells
from verigrid.operators.series import (
    SERIES_KEYS,
    has_forecast,
    build_node_series,
    explode_forecast_dates,
    explode_run_series,
)
from verigrid.runtime import (
    broadcast_if_small,
    fits_broadcast,
    materialize_with_count,
    spread,
)
from verigrid.settings import PAIR_KEY, RUN_KEY

# Pairs are partitioned by station and this column, so grouping by both avoids another shuffle.
RUN_MONTH = "run_month"

# Corner lookups are partitioned into square blocks with this many grid boxes per side.
_BOXES_PER_BLOCK_SIDE = 16

_NODE_HASH_COLUMNS = ("latitude_hash", "longitude_hash")
_INTERPOLATED_MEASURES = ("temperature_maximum", "precipitation")


def sample_nearest(
    stations: DataFrame, forecasts: DataFrame, axes: RunAxes
) -> DataFrame:
    """Return the forecast at each station's nearest grid node for every run and date.

    Latitude and longitude are snapped independently, with no distance limit. A missing cell yields
    nulls and never falls back to another node.
    """
    snapped_stations = _snap_to_grid(spread(stations, "station"), axes)
    return _with_forecast_values(axes.with_fields(snapped_stations), forecasts)


def pair_with_forecasts(
    daily_obs: DataFrame,
    stations: DataFrame,
    n_stations: int,
    forecasts: DataFrame,
    axes: RunAxes,
) -> DataFrame:
    """Join each daily observation to the nearest-node forecast of every run that covers its date.

    Stations are joined to each run's node series on the same exact hash keys as in `look_up_cells`. The result
    is then joined to the observations on station and run month, which bounds the number of rows per join key.
    """

    def hash_node_keys(df: DataFrame, node_keys: tuple[str, str]) -> DataFrame:
        return df.withColumns(
            dict(zip(_NODE_HASH_COLUMNS, map(F.xxhash64, node_keys)))
        ).drop(*node_keys)

    run_month = F.trunc(F.col("run_datetime").cast("date"), "month")
    slot = F.datediff("forecast_date", "first_date")
    node_series = build_node_series(
        hash_node_keys(
            prune_cells_to_stations(forecasts, axes, stations, n_stations), NODE_KEYS
        ),
        *_NODE_HASH_COLUMNS,
    )
    snapped_stations = hash_node_keys(
        _snap_to_grid(spread(stations.select("station", *NODE_KEYS), "station"), axes),
        SAMPLED_NODE_KEYS,
    ).drop(*NODE_KEYS)
    station_series = explode_run_series(snapped_stations, axes).join(
        node_series.hint("merge"), [*_NODE_HASH_COLUMNS, *SERIES_KEYS], "left"
    )
    run_months = (
        axes.fields().select("forecast_date", run_month.alias(RUN_MONTH)).distinct()
    )
    observations = (
        daily_obs.withColumnRenamed("obs_date", "forecast_date")
        .join(broadcast_if_small(stations, n_stations), "station")
        .join(broadcast_if_small(run_months, axes.n_fields), "forecast_date")
    )
    station_series = station_series.withColumnRenamed(
        "precipitation", "rain"
    ).withColumn(RUN_MONTH, run_month)
    pairs = station_series.join(observations.hint("merge"), ["station", RUN_MONTH])
    return pairs.where(has_forecast(slot)).select(
        *RUN_KEY,
        *observations.columns,
        forecast_day().alias("forecast_day"),
        kelvin_to_celsius(F.get("temperature_maximum", slot)).alias("model_tmax"),
        kelvin_to_celsius(F.get("temperature_minimum", slot)).alias("model_tmin"),
        F.get("rain", slot).alias("model_precipitation"),
    )


def sample_bilinear(
    stations: DataFrame, forecasts: DataFrame, axes: RunAxes
) -> DataFrame:
    """Return the bilinearly interpolated forecast at each station for every run and date.

    A value is null if it is missing at any node with nonzero weight. Stations outside the grid are clamped to its edge.
    """
    located_stations = spread(stations, "station")
    for axis in NODE_KEYS:
        weight = F.expr(f"coalesce(({axis} - below) / (above - below), 0)")
        sw_corner_columns = {
            axis: F.coalesce("below", "above"),
            f"{axis}_share": weight,
        }
        located_stations = (
            axes.bracket(located_stations, axis)
            .withColumns(sw_corner_columns)
            .drop("below", "above")
        )

    def interpolate_measure(name: str) -> Column:
        corners = [F.get(f"{name}_{i}", "slot") for i in range(4)]
        longitude_weight = F.col("longitude_share")
        south, north = (
            _interpolate_linear(corners[west], corners[west + 1], longitude_weight)
            for west in (0, 2)
        )
        return _interpolate_linear(south, north, F.col("latitude_share"))

    boxes = explode_run_series(
        axes.with_indices(located_stations).drop(*NODE_KEYS), axes
    )
    return explode_forecast_dates(_with_corner_series(boxes, forecasts, axes)).select(
        *PAIR_KEY,
        kelvin_to_celsius(interpolate_measure("temperature_maximum")).alias(
            "model_tmax"
        ),
        interpolate_measure("precipitation").alias("model_precipitation"),
    )


def prune_cells_to_stations(
    forecasts: DataFrame, axes: RunAxes, stations: DataFrame, n_stations: int
) -> DataFrame:
    """Filter forecasts to the cells nearest to a station before the shuffle.

    On a fine or global grid this drops almost every cell. Pruning is skipped if the stations cover
    much of the grid or their nodes exceed the broadcast limit.
    """
    if 4 * n_stations > axes.latitude.size * axes.longitude.size:
        return forecasts
    station_nodes = (
        _snap_to_grid(stations.select(*NODE_KEYS), axes)
        .select(*SAMPLED_NODE_KEYS)
        .toDF(*NODE_KEYS)
    )
    nodes, n_nodes = materialize_with_count(station_nodes.distinct())
    if not fits_broadcast(n_nodes):
        return forecasts
    return forecasts.join(F.broadcast(nodes), list(NODE_KEYS), "left_semi")


def _snap_to_grid(points: DataFrame, axes: RunAxes) -> DataFrame:
    return axes.snap(axes.snap(points, "latitude"), "longitude")


def _with_forecast_values(samples: DataFrame, forecasts: DataFrame) -> DataFrame:
    return look_up_cells(samples, forecasts).withColumn("forecast_day", forecast_day())


def _with_corner_series(
    boxes: DataFrame, forecasts: DataFrame, axes: RunAxes
) -> DataFrame:
    """Add the SW, SE, NW and NE corner series (`<measure>_0` to `_3`) to grid boxes keyed by their SW node.

    Nodes and boxes are partitioned by block. Each node is replicated to its four boxes only after that shuffle.
    """

    def get_box_indices(corner: Column) -> dict[str, Column]:
        return {
            "iy": F.col("iy") - F.shiftright(corner, 1),
            "ix": F.col("ix") - corner % 2,
        }

    def get_block_key(corner: Column) -> Column:
        return F.xxhash64(
            *SERIES_KEYS,
            *(
                F.floor(index / _BOXES_PER_BLOCK_SIDE)
                for index in get_box_indices(corner).values()
            ),
        )

    corner = F.col("corner")
    is_node = F.isnull("slots")
    nodes = build_node_series(axes.with_indices(forecasts), "iy", "ix").select(
        *SERIES_KEYS, "iy", "ix", *_INTERPOLATED_MEASURES
    )
    nodes = nodes.withColumn(
        "block",
        F.explode(
            F.array_distinct(F.array(*(get_block_key(F.lit(i)) for i in range(4))))
        ),
    )
    boxes_and_nodes = boxes.withColumn("block", get_block_key(F.lit(0))).unionByName(
        nodes, allowMissingColumns=True
    )
    box_window = Window.partitionBy("block", "iy", "ix", *SERIES_KEYS)
    corner_columns = {
        f"{name}_{i}": F.first(F.when(corner == i, F.col(name)), ignorenulls=True).over(
            box_window
        )
        for name in _INTERPOLATED_MEASURES
        for i in range(4)
    }
    return (
        spread(boxes_and_nodes, "block", n_rows=forecasts.count())
        .withColumn(
            "corner",
            F.explode(F.when(is_node, F.lit([0, 1, 2, 3])).otherwise(F.lit([0]))),
        )
        .where(get_block_key(corner) == F.col("block"))
        .withColumns(get_box_indices(corner))
        .withColumns(corner_columns)
        .where(~is_node)
    )


def _interpolate_linear(low: Column, high: Column, weight: Column) -> Column:
    return F.when(weight == 0, low).otherwise(low + (high - low) * weight)
