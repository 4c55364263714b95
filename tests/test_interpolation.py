import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.compare import rows
from tests.samples import GRID, RUN_DATETIME
from verigrid.operators import interpolation, variogram
from verigrid.operators.neighbours import node_neighbours
from verigrid.operators.variogram import empirical_variogram, fit_variogram
from verigrid.plans.surfaces import surface_uncertainty


@pytest.fixture(scope="module")
def random_field(spark):
    """Simulate errors (nugget 1, sill 4, range 80 km) at 700 stations and at all grid nodes, which are held out."""
    rng = np.random.default_rng(12)
    nodes_pdf = GRID.nodes(spark).toPandas()
    station_coords = rng.uniform([-101, 33], [-94, 41], (700, 2))
    station_coords[:20] = station_coords[20:40]
    coords = np.vstack([station_coords, nodes_pdf[["longitude", "latitude"]]])
    covariance = 4 * np.exp(
        -brute_force.haversine_distances(coords, coords) / 80_000
    ) + np.eye(len(coords))
    errors = 1.5 + np.linalg.cholesky(covariance) @ rng.normal(size=len(coords))
    stations_pdf = pd.DataFrame(station_coords, columns=["longitude", "latitude"])
    stations_pdf = stations_pdf.assign(
        model="GFS", station=stations_pdf.index.astype(str), error=errors[:700]
    )
    return stations_pdf, nodes_pdf.assign(truth=errors[700:])


def test_variogram_bins_match_brute_force(spark, random_field):
    stations_pdf = random_field[0].assign(longitude=random_field[0].longitude + 7)
    stations_pdf.loc[40:240, ["longitude", "latitude"]] = np.random.default_rng(
        0
    ).normal([-90, 36], 0.01, (201, 2))
    pair_indices = np.triu_indices(len(stations_pdf), 1)
    errors = stations_pdf.error.to_numpy()
    coords = stations_pdf[["longitude", "latitude"]].to_numpy()
    distances = brute_force.haversine_distances(coords, coords)[pair_indices]
    squared_diffs = (errors[:, None] - errors)[pair_indices] ** 2
    bins = empirical_variogram(spark.createDataFrame(stations_pdf), ["model"]).collect()
    assert sum(lag_bin.n_pairs for lag_bin in bins) == len(distances)
    for lag_bin in bins:
        in_bin = (lag_bin.from_m <= distances) & (distances < lag_bin.until_m)
        assert (
            lag_bin.n_pairs == in_bin.sum()
            and lag_bin.semivariance == pytest.approx(squared_diffs[in_bin].mean() / 2)
        )
        assert lag_bin.distance_m == pytest.approx(
            np.sqrt((distances[in_bin] ** 2).mean()), rel=1e-3
        )


def test_blocked_variogram_counts_pairs_once_and_gives_colocated_stations_zero_distance(
    spark, monkeypatch
):
    monkeypatch.setattr(variogram, "BLOCK_STATIONS", (300, 300))
    rng = np.random.default_rng(5)
    coords = rng.uniform([-180, -90], [180, 90], (800, 2)).repeat(
        [400] + [1] * 749 + [2] * 50, axis=0
    )
    errors = rng.normal(size=len(coords))
    pair_indices = np.triu_indices(len(coords), 1)
    stations_pdf = pd.DataFrame(coords, columns=["longitude", "latitude"]).assign(
        error=errors, model="GFS"
    )
    distances = brute_force.haversine_distances(coords, coords)[pair_indices]
    squared_diffs = (errors[:, None] - errors)[pair_indices] ** 2
    bins = empirical_variogram(spark.createDataFrame(stations_pdf), ["model"]).collect()
    assert (
        sum(lag_bin.n_pairs for lag_bin in bins) == len(distances)
        and min(lag_bin.distance_m for lag_bin in bins) == 0
    )
    for lag_bin in bins:
        in_bin = (lag_bin.from_m <= distances) & (distances < lag_bin.until_m)
        assert (
            lag_bin.n_pairs == in_bin.sum()
            and lag_bin.semivariance == pytest.approx(squared_diffs[in_bin].mean() / 2)
        )


def test_standard_errors_are_calibrated_at_held_out_nodes(spark, random_field):
    stations_df = spark.createDataFrame(random_field[0])
    nodes_pdf = random_field[1]
    bins_df = empirical_variogram(stations_df, ["model"])
    variogram_df = fit_variogram(bins_df, ["model"])
    ((_, nugget, sill, range_m),) = rows(variogram_df)
    assert 0.5 < nugget < 2 and 2.5 < sill < 6 and 40_000 <= range_m <= 160_000

    neighbours_df = node_neighbours(
        GRID.nodes(spark), GRID, stations_df, 8, {"model": ["GFS"]}
    )
    kriged_pdf = (
        interpolation.krige(neighbours_df, ["model", "iy", "ix"], variogram_df)
        .toPandas()
        .merge(nodes_pdf)
    )
    kriged_pdf["z"] = (
        kriged_pdf.truth - kriged_pdf.kriged_error
    ) / kriged_pdf.standard_error
    near_pdf = kriged_pdf[kriged_pdf.nearest_m < 20_000]
    far_pdf = kriged_pdf[kriged_pdf.nearest_m > 100_000]
    assert (
        0.85 < np.sqrt((near_pdf.z**2).mean()) < 1.15
        and 0.6 < np.sqrt((far_pdf.z**2).mean()) < 1.4
    )
    assert near_pdf.confidence.min() > far_pdf.confidence.max()


def test_constant_errors_have_zero_standard_error(spark):
    station_rows = [("GFS", str(n), -97.0 + n // 2, 35.0, 2.0) for n in range(3)]
    stations_df = spark.createDataFrame(
        station_rows, ["model", "station", "longitude", "latitude", "error"]
    )
    bins_df = empirical_variogram(stations_df, ["model"])
    neighbours_df = node_neighbours(
        GRID.nodes(spark, 16), GRID, stations_df, 8, {"model": ["GFS"]}
    )
    kriged_df = interpolation.krige(
        neighbours_df, ["model", "iy", "ix"], fit_variogram(bins_df, ["model"])
    )
    np.testing.assert_allclose(
        rows(kriged_df, "kriged_error", "standard_error"), [(2, 0)] * 9
    )


def test_uncertainty_covers_every_model_variable_and_node(spark, odd_data):
    uncertainty_pdf = surface_uncertainty(spark, odd_data, grid=GRID).toPandas()
    assert (
        set(uncertainty_pdf.groupby(["iy", "ix"]).size()) == {4}
        and not uncertainty_pdf.isna().any().any()
    )
    assert (
        uncertainty_pdf.confidence.between(0, 1).all()
        and (uncertainty_pdf.standard_error > 0).all()
    )
