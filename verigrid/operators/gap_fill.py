"""Iterative gap filling for forecast temperature fields, working inward from the edges of each gap."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.operators.arrow import map_groups, table_to_matrix
from verigrid.operators.axes import RunAxes
from verigrid.operators.forecasts import deduplicate_cells
from verigrid.runtime import (
    broadcast_if_small,
    materialize_with_count,
    materialize_with_metrics,
)
from verigrid.settings import CELL_KEY, FIELD_KEY

_VALUE_COLUMN = "temperature_maximum"
_TILE_KEYS = [*FIELD_KEY, "tile_y", "tile_x"]
_DIMENSIONS = (("tile_y", "iy", "ny"), ("tile_x", "ix", "nx"))


def fill_gaps(
    forecasts: DataFrame, axes: RunAxes, tile_cells: int = 512, halo: int = 64
) -> DataFrame:
    """Return one row per missing cell with its filled temperature and the `fill_round` in which it was filled.

    Each step fills missing cells with the mean of their known neighbours, if any. Values propagate one
    cell per step, so a tile padded by `halo` cells can run `halo` steps independently. Only tiles
    with larger gaps need another pass. A field with no known values stays null.
    """
    known_cells = axes.with_indices(
        deduplicate_cells(forecasts.where(F.isnotnull(_VALUE_COLUMN)))
    )
    known_cells = known_cells.select(*FIELD_KEY, "iy", "ix", _VALUE_COLUMN)
    tiles = axes.with_fields(axes.shapes())
    for tile_column, _, size_column in _DIMENSIONS:
        last_tile = _tile_index(F.col(size_column) - 1, tile_cells)
        tiles = tiles.withColumn(
            tile_column, F.explode(F.sequence(F.lit(0), last_tile))
        )

    cells_by_tile = _explode_to_tiles(known_cells, tile_cells, halo)
    steps_done = 0
    filled_by_pass = []
    while True:
        fill_tile = partial(
            _fill_tile, tile_cells=tile_cells, halo=halo, steps_done=steps_done
        )
        rows = cells_by_tile.unionByName(tiles, allowMissingColumns=True)
        gaps, metrics = materialize_with_metrics(
            map_groups(
                rows,
                _TILE_KEYS,
                fill_tile,
                f"iy int, ix int, {_VALUE_COLUMN} double, fill_round int",
            ),
            last_step=F.max("fill_round"),
            n_open=F.count_if(F.isnull("fill_round")),
        )
        steps_done += halo
        if metrics["last_step"] != steps_done or not metrics["n_open"]:
            break
        filled_by_pass.append(gaps.where(F.isnotnull("fill_round")))
        known_cells = known_cells.unionByName(
            filled_by_pass[-1].select(known_cells.columns)
        )
        unfilled_cells = gaps.where(F.isnull("fill_round"))
        tiles, n_tiles = materialize_with_count(
            tiles.join(unfilled_cells.select(_TILE_KEYS).distinct(), _TILE_KEYS)
        )
        halo = min(2 * halo, tile_cells)
        cells_by_tile = _explode_to_tiles(known_cells, tile_cells, halo).join(
            broadcast_if_small(tiles, n_tiles), _TILE_KEYS, "left_semi"
        )
    for filled_cells in filled_by_pass:
        gaps = gaps.unionByName(filled_cells)
    return axes.with_coordinates(gaps).select(*CELL_KEY, _VALUE_COLUMN, "fill_round")


def _tile_index(cell_index: Column, tile_cells: int) -> Column:
    return F.floor(F.greatest(cell_index, F.lit(0)) / tile_cells).cast("int")


def _explode_to_tiles(cells: DataFrame, tile_cells: int, halo: int) -> DataFrame:
    """Replicate each cell to every tile whose interior or halo contains it."""
    for tile_column, index_column, _ in _DIMENSIONS:
        tile_bounds = (
            _tile_index(F.col(index_column) + offset, tile_cells)
            for offset in (-halo, halo)
        )
        cells = cells.withColumn(tile_column, F.explode(F.sequence(*tile_bounds)))
    return cells


def _fill_tile(rows: pa.Table, *, tile_cells: int, halo: int, steps_done: int) -> dict:
    """Run up to `halo` fill steps on a tile. `rows` holds the known cells and one header row with the field's shape."""
    is_header = rows["ny"].is_valid().to_numpy()
    if not is_header.any():
        return dict.fromkeys(("iy", "ix", _VALUE_COLUMN, "fill_round"), [])
    header = rows.filter(is_header)
    cells = rows.filter(~is_header)
    tile_origin = table_to_matrix(header, ["tile_y", "tile_x"])[0] * tile_cells
    start = np.maximum(tile_origin - halo, 0)
    stop = np.minimum(
        tile_origin + tile_cells + halo, table_to_matrix(header, ["ny", "nx"])[0]
    )

    # Pad with a one-cell NaN border so that every cell has four neighbours.
    field = np.full(stop - start + 2, np.nan)
    field[tuple((table_to_matrix(cells, ["iy", "ix"]) - start + 1).T)] = cells[
        _VALUE_COLUMN
    ].to_numpy()
    missing = np.argwhere(np.isnan(field[1:-1, 1:-1])) + 1
    fill_rounds = np.zeros(len(missing), np.int32)
    pending = np.arange(len(missing))
    for step in range(1, halo + 1):
        y, x = missing[pending].T
        neighbour_values = np.stack(
            [field[y - 1, x], field[y + 1, x], field[y, x - 1], field[y, x + 1]]
        )
        can_fill = ~np.isnan(neighbour_values).all(axis=0)
        if not can_fill.any():
            break
        field[y[can_fill], x[can_fill]] = np.nanmean(
            neighbour_values[:, can_fill], axis=0
        )
        fill_rounds[pending[can_fill]], pending = steps_done + step, pending[~can_fill]

    indices = missing - 1 + start
    in_tile = ((tile_origin <= indices) & (indices < tile_origin + tile_cells)).all(
        axis=1
    )
    return {
        "iy": indices[in_tile, 0],
        "ix": indices[in_tile, 1],
        _VALUE_COLUMN: pa.array(
            field[tuple(missing[in_tile].T)], mask=fill_rounds[in_tile] == 0
        ),
        "fill_round": pa.array(fill_rounds[in_tile], mask=fill_rounds[in_tile] == 0),
    }
