import json
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import samples
from verigrid.functions.bands import symmetric_band_index
from verigrid.plans.verification import country_grid_mask, map_contour_polygons


def make_peak_grid(height):
    return np.pad([[height + 5.0]], 1, constant_values=5.0)


def signed_area(ring):
    x, y = ring.T
    return (x[:-1] * y[1:] - x[1:] * y[:-1]).sum() / 2


def ring_contains(ring, x, y):
    (x1, y1), (x2, y2) = ring[:-1].T[..., None], ring[1:].T[..., None]
    with np.errstate(all="ignore"):
        crossings = ((y1 > y) != (y2 > y)) & (x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))
    return crossings.sum(axis=0) % 2 == 1


def complete_cell_mask(node_mask):
    return (
        node_mask[:-1, :-1]
        & node_mask[1:, :-1]
        & node_mask[:-1, 1:]
        & node_mask[1:, 1:]
    )


def test_contours_cover_country_for_every_product(spark, odd_data):
    mask_pdf = country_grid_mask(spark, odd_data, grid=samples.GRID).toPandas()
    node_mask = np.zeros((samples.GRID.y.size, samples.GRID.x.size), bool)
    node_mask[mask_pdf.iy, mask_pdf.ix] = True
    polygons_pdf = map_contour_polygons(
        spark, odd_data, horizons=[1, 5], grid=samples.GRID
    ).toPandas()
    areas = polygons_pdf.groupby(
        ["model", "horizon", "variable", "panel"]
    ).square_degrees.sum()
    assert len(areas) == 24
    np.testing.assert_allclose(
        areas, complete_cell_mask(node_mask).sum() * samples.GRID.spacing**2
    )
