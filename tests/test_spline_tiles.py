import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force, samples
from tests.compare import rows
from verigrid.operators import spline_system, splines
from verigrid.operators.grid import Grid
from verigrid.operators.splines import Splines
from verigrid.plans import surfaces, verification
from verigrid.settings import COUNTRY
from verigrid.sources import schemas

XY_COLUMNS = ["x", "y"]
FOUR_NODE_GRID = Grid(west=-99, east=-98.75, south=38, north=38.25, spacing=0.25)


@pytest.fixture
def without_iteration(monkeypatch):
    monkeypatch.setattr(
        splines,
        "solve_iteratively",
        lambda *_: pytest.fail("the fit should take one pass"),
    )


def generate_station_network(n_stations):
    """Generate stations with noisy values: 10% colocated, 25% in a dense cluster and the rest uniformly distributed."""
    rng = np.random.default_rng(4)
    coords = rng.uniform([-101, 33], [-91, 41], (n_stations, 2))
    coords[::4] = rng.normal([-96, 36], 0.05, coords[::4].shape)
    coords[1::10] = coords[1]
    points = pd.DataFrame(
        brute_force.project_mercator(*coords.T, 37.0), columns=XY_COLUMNS
    ).assign(lat_ts=37.0)
    values = 3 * np.sin(coords[:, 0]) + coords[:, 1] + rng.normal(0, 2, n_stations)
    return points.assign(
        value=values,
        station=points.index.astype(str),
        east=coords[:, 0],
        north=coords[:, 1],
    )


def normalized_rmse(points, targets, fitted, damping=1e-9):
    """Return the RMSE against the exact spline, normalized by the standard deviation of the station values."""
    weights = spline_system.solve_spline_weights(
        points[XY_COLUMNS].values, points[["value"]].values, damping
    )
    exact = spline_system.evaluate_spline(points[XY_COLUMNS].values, weights, targets)[
        :, 0
    ]
    return np.sqrt(np.mean((np.asarray(fitted) - exact) ** 2)) / points.value.std()


def evaluate_on_grid(spark, fitted, variables):
    nodes = samples.GRID.nodes(spark)
    values = (
        fitted.on_grid(samples.GRID, nodes, {name: [name] for name in variables})
        .join(nodes, ["iy", "ix"])
        .toPandas()
    )
    assert len(values) == samples.GRID.size
    return values, brute_force.project_mercator(values.longitude, values.latitude, 37.0)


def test_count_weighted_knots_match_colocated_stations():
    rng = np.random.default_rng(2)
    (coords, targets), counts = rng.uniform(0, 1e6, (2, 40, 2)), rng.integers(1, 6, 40)
    values = rng.normal(size=counts.sum())
    means = np.add.reduceat(values, counts.cumsum() - counts) / counts
    fitted = spline_system.evaluate_spline(
        coords,
        spline_system.solve_spline_weights(coords, np.c_[means], 1e-4, counts),
        targets,
    )
    expected = brute_force.fit_spline_svd(
        coords.repeat(counts, axis=0), values, targets, 1e-4
    )
    np.testing.assert_allclose(fitted[:, 0], expected, atol=1e-7)


def test_tiled_fit_predicts_held_out_stations_across_dampings(spark, without_iteration):
    points = generate_station_network(3000)
    dampings = F.explode(F.lit([1e-9, 1e-3, 1.0]))
    train_df, holdout_df = (
        spark.createDataFrame(split).withColumn("own", dampings)
        for split in (points[500:], points[:500])
    )
    fitted = Splines.fit(
        train_df, ["own"], ["value"], damping=F.col("own"), exact_stations=0
    )
    predicted = fitted.at_stations(holdout_df).toPandas()
    assert len(predicted) == 1500
    for damping, group in predicted.groupby("own"):
        assert (
            normalized_rmse(
                points[500:], group[XY_COLUMNS].values, group.value_fit, damping
            )
            < 0.05
        )


def test_backfill_does_not_use_iterative_solver(spark, tmp_path, without_iteration):
    """The backfill fits in a single pass, provided the stations cover the grid nodes."""
    points = generate_station_network(2100)
    day = samples.RUN_DATETIME.date()
    for schema, records in [
        (schemas.STATIONS_SCHEMA, list(zip(points.station, points.east, points.north))),
        (
            schemas.REPORTS_SCHEMA,
            [
                samples.make_report(n, day, str(n), rain=mm / 25.4)
                for n, mm in enumerate(points.value)
            ],
        ),
        (schemas.GFS, [(samples.RUN_DATETIME, day, 35, -97, 1, None, None)]),
        (schemas.ECMWF, []),
        (
            schemas.REGIONS_SCHEMA,
            [
                (
                    1,
                    COUNTRY.name,
                    None,
                    None,
                    [[samples.make_box_ring(-102, 32, -90, 42)]],
                )
            ],
        ),
    ]:
        samples.append_rows(tmp_path, schema, records)
    nodes = surfaces.backfill_error_surfaces(
        spark, str(tmp_path), grid=samples.GRID, stride=2
    )
    nodes = samples.GRID.with_coordinates(nodes).toPandas()
    lat_ts = points.north.mean()
    assert set(nodes.n_stations) == {2100}
    points[XY_COLUMNS] = brute_force.project_mercator(points.east, points.north, lat_ts)
    targets = brute_force.project_mercator(nodes.longitude, nodes.latitude, lat_ts)
    assert (
        normalized_rmse(
            points.assign(value=1 - points.value), targets, nodes.gridded_error
        )
        < 0.05
    )


def test_stronger_damping_uses_fewer_tiles_and_knots(spark, without_iteration):
    points = spark.createDataFrame(generate_station_network(3000)).withColumn(
        "own", F.explode(F.lit([1e-9, 1.0]))
    )
    patches = Splines.fit(
        points, ["own"], ["value"], damping=F.col("own"), exact_stations=0
    ).patches
    weak, strong = rows(patches.groupBy("own").agg(F.count("*"), F.sum(F.size("x"))))
    assert strong[1] < weak[1] and 4 * strong[2] < weak[2]


@pytest.fixture
def solved_tiles(tmp_path, monkeypatch, without_iteration):
    """Write a synthetic network large enough to be tiled and return a list that records the tiles of each fit."""
    points = generate_station_network(6100)
    day = samples.RUN_DATETIME.date()
    for schema, records in [
        (schemas.STATIONS_SCHEMA, list(zip(points.station, points.east, points.north))),
        (
            schemas.REPORTS_SCHEMA,
            [
                samples.make_report(n, day, str(n), rain=mm / 25.4)
                for n, mm in enumerate(points.value)
            ],
        ),
        (schemas.GFS, [(samples.RUN_DATETIME, day, 35, -97, 1, None, None)]),
        (schemas.ECMWF, []),
        (
            schemas.REGIONS_SCHEMA,
            [
                (
                    1,
                    COUNTRY.name,
                    None,
                    None,
                    [[samples.make_box_ring(-102, 32, -90, 42)]],
                )
            ],
        ),
    ]:
        samples.append_rows(tmp_path, schema, records)
    original_on_grid, tiles = Splines.on_grid, []

    def on_grid_spy(fitted, *args):
        tiles.extend(rows(fitted.patches, "level", "cell"))
        return original_on_grid(fitted, *args)

    monkeypatch.setattr(Splines, "on_grid", on_grid_spy)
    return tiles


def test_state_errors_solve_only_tiles_covering_grid(spark, tmp_path, solved_tiles):
    scores = verification.state_surface_errors(
        spark, str(tmp_path), horizons=[1], grid=FOUR_NODE_GRID
    )
    ((n_nodes, bias),) = rows(scores, "n_nodes", "precipitation_bias")
    assert n_nodes == 4 and bias == pytest.approx(1 - 3 * np.sin(-98.9) - 38.1, abs=3)
    assert 1 <= len(solved_tiles) <= 4


def test_contours_solve_only_tiles_covering_grid_and_fill_cell(
    spark, tmp_path, solved_tiles
):
    polygons = verification.map_contour_polygons(
        spark, str(tmp_path), horizons=[1], grid=FOUR_NODE_GRID
    )
    areas = [area for _, area in rows(polygons.groupBy("panel").sum("square_degrees"))]
    assert areas == pytest.approx([0.25**2] * 3)
    assert 1 <= len(solved_tiles) <= 4


def test_backfill_solves_only_tiles_covering_grid(spark, tmp_path, solved_tiles):
    assert (
        surfaces.backfill_error_surfaces(
            spark, str(tmp_path), grid=FOUR_NODE_GRID, stride=2
        ).count()
        == 1
    )
    assert len(solved_tiles) == 1
