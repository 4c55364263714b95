"""Connected areas of heavy rain in forecast fields."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.functions.values import round_for_comparison
from verigrid.operators.arrow import map_groups, table_to_matrix
from verigrid.operators.axes import RunAxes
from verigrid.operators.components import local_connected_components, with_components
from verigrid.operators.forecasts import NODE_KEYS, deduplicate_cells
from verigrid.runtime import materialize_with_metrics
from verigrid.settings import FIELD_KEY

_WET_CELL_SCHEMA = "iy int, ix int, latitude double, longitude double, precipitation double, label bigint"


def find_rain_areas(
    forecasts: DataFrame, axes: RunAxes, threshold_mm: float, tile_cells: int = 512
) -> DataFrame:
    """Return the size, peak and centroid of each connected area of cells with at least `threshold_mm`.

    Connected components are labelled within square tiles, giving one row per fragment of an area.
    Fragments that touch across a tile boundary are then merged, so an area can have any size and shape.
    """
    wet_cells = deduplicate_cells(
        forecasts.where(round_for_comparison("precipitation") >= threshold_mm)
    )
    tile_keys = [*FIELD_KEY, "tile_y", "tile_x"]
    tiled = axes.with_indices(
        wet_cells.select(*FIELD_KEY, *NODE_KEYS, "precipitation")
    ).withColumns(
        {
            "tile_y": F.floor(F.col("iy") / tile_cells),
            "tile_x": F.floor(F.col("ix") / tile_cells),
        }
    )
    fragments = (
        map_groups(tiled, tile_keys, _label_tile, _WET_CELL_SCHEMA)
        .groupBy(*tile_keys, "label")
        .agg(
            F.min(F.struct(*NODE_KEYS)).alias("corner"),
            F.count("*").alias("n_cells"),
            F.max("precipitation").alias("precipitation"),
            *(F.sum(axis).alias(axis) for axis in NODE_KEYS),
            F.flatten(F.collect_list(_tile_boundary_keys(tile_cells))).alias("seams"),
        )
        .withColumn("piece", F.monotonically_increasing_id())
    )
    fragments, metrics = materialize_with_metrics(
        fragments, seams=F.count_if(F.size("seams") > 0)
    )
    if metrics["seams"]:
        boundary_groups = fragments.withColumn("seam", F.explode("seams")).groupBy(
            *FIELD_KEY, "seam"
        )
        edges = boundary_groups.agg(
            F.max("piece").alias("a"), F.min("piece").alias("b")
        )
        fragments = with_components(fragments, "piece", edges)
    else:
        fragments = fragments.withColumn("component", F.col("piece"))
    areas = fragments.groupBy(*FIELD_KEY, "component").agg(
        *(F.min("corner")[axis].alias(f"first_{axis}") for axis in NODE_KEYS),
        F.sum("n_cells").alias("n_cells"),
        F.max("precipitation").alias("max_precipitation"),
        *(
            (F.sum(axis) / F.sum("n_cells")).alias(f"centre_{axis}")
            for axis in NODE_KEYS
        ),
    )
    return areas.drop("component")


def _label_tile(cells: pa.Table) -> dict:
    """Assign each cell the `label` of its 4-connected component within the tile."""
    indices = table_to_matrix(cells, ["iy", "ix"])
    row, column = (indices - indices.min(axis=0)).T
    cell_ids = np.arange(len(row))
    id_grid = np.full((row.max() + 2, column.max() + 2), -1)
    id_grid[row, column] = cell_ids
    src = np.tile(cell_ids, 2)
    dst = np.concatenate([id_grid[row + 1, column], id_grid[row, column + 1]])
    passthrough_cols = {
        name: cells[name] for name in ("iy", "ix", *NODE_KEYS, "precipitation")
    }
    return {
        **passthrough_cols,
        "label": local_connected_components(
            len(cell_ids), src[dst >= 0], dst[dst >= 0]
        ),
    }


def _tile_boundary_keys(tile_cells: int) -> Column:
    """Return the midpoints of a cell's sides that lie between tiles, or null if there are none."""
    iy, ix = F.col("iy"), F.col("ix")
    sides = [(iy, -0.5, 0.0), (iy + 1, 0.5, 0.0), (ix, 0.0, -0.5), (ix + 1, 0.0, 0.5)]
    midpoints = [
        F.when(
            (grid_line > 0) & (grid_line % tile_cells == 0), F.array(iy + dy, ix + dx)
        )
        for grid_line, dy, dx in sides
    ]
    return F.when(
        F.coalesce(*midpoints).isNotNull(), F.array_compact(F.array(*midpoints))
    )
