import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force, samples
from tests.compare import run_sql_definition, rows
from verigrid.operators import (
    far_field,
    spline_iteration,
    spline_system,
    splines,
    station_tree,
)
from verigrid.operators.grid import Grid
from verigrid.operators.spline_outline import Outline
from verigrid.operators.splines import Splines
from verigrid.plans import surfaces
from verigrid.plans.verification import grid_lead_window
from verigrid.runtime import materialize
from verigrid.settings import COUNTRY
from verigrid.sources import schemas
from verigrid.sources.locations import read_table

XY_COLUMNS = ["x", "y"]


@settings(deadline=None, database=None, max_examples=40, derandomize=True)
@given(st.integers(1, 300), st.integers(0, 30), st.sampled_from([1e-9, 1e-3, 1.0]))
def test_solver_matches_full_svd(n_locations, n_duplicates, damping):
    rng = np.random.default_rng(n_locations)
    knots = rng.uniform(-1.2e7, -0.8e7, (n_locations, 2))
    knots[: n_locations // 3] = knots[-1] + rng.normal(0, 5e3, (n_locations // 3, 2))
    knots = np.vstack([knots, np.repeat(knots[:1], n_duplicates, axis=0)])
    values = rng.normal(20, 10, len(knots))
    targets = rng.uniform(-1.2e7, -0.8e7, (50, 2))
    weights = spline_system.solve_spline_weights(knots, values[:, None], damping)
    expected = brute_force.fit_spline_svd(knots, values, targets, damping)
    np.testing.assert_allclose(
        spline_system.evaluate_spline(knots, weights, targets)[:, 0],
        expected,
        atol=1e-4,
    )


def test_merged_outline_matches_colocated_stations():
    rng = np.random.default_rng(8)
    coords = rng.uniform(0, 1e6, (40, 2))
    counts = np.r_[np.ones(10, int), rng.integers(1, 6, 30)]
    knots = coords.repeat(counts, axis=0)
    targets = rng.uniform(0, 1e6, (20, 2))
    values = rng.normal(size=10)
    penalty = 1e-2 * spline_system.kernel_matrix(knots, knots).std(axis=0)
    zeros = np.zeros((4, len(knots)))
    outline = Outline(
        np.arange(len(knots)), np.ones(len(knots), int), *knots.T, *zeros, penalty
    )
    weights, _ = outline.merged(counts.cumsum() - counts).corrections(
        0, np.array([[values], [0 * values]])
    )
    expected = brute_force.fit_spline_svd(
        knots, np.pad(values, (0, len(knots) - 10)), targets, 1e-4
    )
    fitted = spline_system.evaluate_spline(coords, np.c_[weights * counts], targets)[
        :, 0
    ]
    np.testing.assert_allclose(fitted, expected, atol=1e-7)


def generate_clustered_points(n_stations, n_clustered):
    """Generate stations: 25% colocated, `n_clustered` in a dense cluster, 100 along a line and the rest uniform."""
    rng = np.random.default_rng(9)
    n_colocated = n_stations // 4
    coords = rng.uniform([-101, 33], [-91, 41], (n_stations, 2))
    coords[-200:-100] = coords[-1] + np.outer(np.arange(100), [0.01, 0])
    coords[:n_colocated] = coords[0]
    coords[n_colocated : n_colocated + n_clustered] = rng.normal(
        [-96, 36], 0.05, (n_clustered, 2)
    )
    points = pd.DataFrame(
        brute_force.project_mercator(*coords.T, 37.0), columns=XY_COLUMNS
    ).assign(lat_ts=37.0)
    values = 3 * np.sin(coords[:, 0]) + coords[:, 1] + rng.normal(0, 2, len(coords))
    return points.assign(value=values, station=points.index.astype(str))


def test_iterative_solver_converges_quickly_on_clustered_stations(spark, monkeypatch):
    monkeypatch.setattr(splines, "BLOCK_STATIONS", 100)
    monkeypatch.setattr(station_tree, "LEAF_STATIONS", 128)
    monkeypatch.setattr(spline_iteration, "MOST_PASSES", 9)
    networks = {f"town_{n}": generate_clustered_points(1800, n) for n in (0, 350, 1250)}
    networks["few"] = networks["town_0"][-100:]
    df = spark.createDataFrame(
        pd.concat(network.assign(variable=name) for name, network in networks.items())
    )
    fitted = Splines.from_patches(
        materialize(Splines.fit(df, ["variable"], ["value"]).patches)
    )
    assert fitted.depth == 2 and fitted.patches.where("variable = 'few'").count() == 1
    assert fitted.patches.agg(F.max(F.size("x"))).first()[0] == 128

    nodes = samples.GRID.nodes(spark)
    gridded = fitted.on_grid(
        samples.GRID, nodes, {name: [name] for name in (*networks, "none")}
    )
    gridded = gridded.join(nodes, ["iy", "ix"]).toPandas()
    assert len(gridded) == samples.GRID.size and gridded["none"].isna().all()
    targets = brute_force.project_mercator(gridded.longitude, gridded.latitude, 37.0)
    station_predictions = fitted.at_stations(df).toPandas()
    assert len(station_predictions) == df.count()
    for variable, group in station_predictions.groupby("variable"):
        exact = brute_force.fit_spline_qr(
            group[XY_COLUMNS].values,
            group.value,
            np.vstack([targets, group[XY_COLUMNS]]),
            1e-9,
        )
        np.testing.assert_allclose(
            np.concatenate([gridded[variable], group.value_fit]), exact, atol=1e-3
        )


def test_near_stations_and_far_field_summaries_per_block_match_direct_sum(
    spark, monkeypatch
):
    monkeypatch.setattr(station_tree, "LEAF_STATIONS", 32)
    # Worst case: these weights are larger and cancel less than those of any real fit.
    points = generate_clustered_points(12_000, 4000).assign(
        variable="v", value=np.random.default_rng(3).normal(0, 1e-7, 12_000)
    )
    keys = ["variable", "lat_ts"]
    grid = Grid(-101, -91, 33, 41, 0.025)
    ordered_df = station_tree.with_hilbert_order(
        spark.createDataFrame(points), keys, ["station"]
    )
    leaves = materialize(
        station_tree.pack_into_arrays(
            ordered_df, [*keys, "leaf", "top", "n_places"], [*XY_COLUMNS, "value"]
        )
    )
    cells = far_field.with_moments(
        leaves,
        far_field.with_far_field_radius(leaves, keys, ["value"]),
        keys,
        ["value"],
    )
    tree = Splines(materialize(cells), keys, ["value"], station_tree.tree_depth(12_000))
    nodes = grid.nodes(spark, 5)

    per_block = tree.cells_by_block(grid, nodes).groupBy("block_y", "block_x")
    per_block = per_block.agg(
        F.sum(F.size("x")).alias("n_stations"),
        F.count_if(F.isnull("x")).alias("n_summaries"),
    ).toPandas()
    assert (
        per_block.n_stations.median() < 12_000 / 15
        and per_block.n_summaries.max() < 200
    )
    gridded = (
        tree.on_grid(grid, nodes, {"v": ["v"]}).join(nodes, ["iy", "ix"]).toPandas()
    )
    targets = brute_force.project_mercator(gridded.longitude, gridded.latitude, 37.0)
    direct_sum = spline_system.evaluate_spline(
        points[XY_COLUMNS].values, points[["value"]].values, targets
    )[:, 0]
    np.testing.assert_allclose(gridded.v, direct_sum, rtol=0, atol=far_field.TOLERANCE)


def test_fit_raises_when_solver_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(splines, "BLOCK_STATIONS", 100)
    monkeypatch.setattr(spline_iteration, "MOST_PASSES", 1)
    with pytest.raises(ArithmeticError, match="after 1 passes"):
        Splines.fit(
            spark.createDataFrame(generate_clustered_points(900, 0)), [], ["value"]
        )


@pytest.mark.parametrize("damping", [1e-9, 1.0])
def test_grid_from_5001_stations_matches_exact_spline(spark, tmp_path, damping):
    rng = np.random.default_rng(10)
    coords = rng.uniform([-101, 33], [-91, 41], (5001, 2))
    rain_inches = rng.uniform(0, 2, 5001)
    coords[::3] = rng.normal([-96, 36], 0.05, (1667, 2))
    day = samples.RUN_DATETIME.date()
    for schema, records in [
        (schemas.STATIONS_SCHEMA, [(str(n), *coord) for n, coord in enumerate(coords)]),
        (
            schemas.REPORTS_SCHEMA,
            [
                samples.make_report(n, day, str(n), rain=rain)
                for n, rain in enumerate(rain_inches)
            ],
        ),
        (schemas.GFS, [(samples.RUN_DATETIME, day, 35, -97, 1, None, None)]),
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
    nodes = grid_lead_window(
        spark, str(tmp_path), grid=samples.GRID, damping=damping
    ).toPandas()
    knots, targets = (
        brute_force.project_mercator(*lon_lat.T, coords[:, 1].mean())
        for lon_lat in (coords, nodes[["longitude", "latitude"]].values)
    )
    assert set(nodes.n_stations) == {5001}
    exact = brute_force.fit_spline_qr(knots, rain_inches * 25.4, targets, damping)
    np.testing.assert_allclose(nodes.precipitation, exact, atol=1e-3)


def test_fits_surfaces_with_different_depths_and_dampings_together(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(splines, "BLOCK_STATIONS", 100)
    monkeypatch.setattr(station_tree, "LEAF_STATIONS", 32)
    rng = np.random.default_rng(11)
    knots, targets = rng.uniform(-1.2e7, -0.8e7, (2, 350, 2))
    points = pd.DataFrame(knots, columns=XY_COLUMNS).assign(
        value=rng.normal(20, 10, len(knots)), dry=0.0, lat_ts=37.0
    )
    networks = {
        1e-9: points,
        1.0: points[:101],
        1e-3: points[:50],
        1e-6: points[:120].assign(value=0.0),
    }
    networks[1e-8] = points[:110].assign(x=1e6, y=2e6)
    df = spark.createDataFrame(
        pd.concat(network.assign(own=damping) for damping, network in networks.items())
    )
    leaves = (
        Splines.fit(df, ["own"], ["value", "dry"], damping=F.col("own"))
        .patches.where("level = 0")
        .toPandas()
    )
    for damping, network in networks.items():
        x, y, weights, dry_weights = (
            np.concatenate(list(leaves[leaves.own == damping][c]))
            for c in (*XY_COLUMNS, "value", "dry")
        )
        assert len(x) == len(network) and not dry_weights.any()
        fitted = spline_system.evaluate_spline(np.c_[x, y], np.c_[weights], targets)[
            :, 0
        ]
        np.testing.assert_allclose(
            fitted,
            brute_force.fit_spline_svd(
                network[XY_COLUMNS].values, network.value, targets, damping
            ),
            atol=1e-4,
        )


@pytest.fixture(scope="module")
def run_points(odd_data):
    points = run_sql_definition("mercator_support_points", odd_data).to_pandas()
    return points[points.run_datetime == samples.RUN_DATETIME]
