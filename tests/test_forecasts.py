from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests import brute_force, samples
from tests.compare import assert_tables_equal, rows
from tests.samples import RUN_DATETIME
from verigrid.operators import axes as run_axes
from verigrid.operators import sampling
from verigrid.operators.axes import RunAxes
from verigrid.operators.forecasts import normalize_units
from verigrid.operators.gap_fill import fill_gaps
from verigrid.operators.rain_areas import find_rain_areas
from verigrid.plans import forecasts as jobs
from verigrid.sources import schemas

RUN_DATE = RUN_DATETIME.date()


def cell(latitude, longitude, value=1.0, forecast_date=RUN_DATE, run=RUN_DATETIME):
    return run, forecast_date, float(latitude), float(longitude), value, value, value


def frame(spark, cells):
    raw_df = spark.createDataFrame(
        samples.make_arrow_table(schemas.GFS, cells), schemas.GFS.ddl
    )
    return normalize_units(raw_df, "GFS")


def test_sampling_rounds_ties_up_clamps_to_edges_and_keeps_missing_cells_null(spark):
    next_day = RUN_DATE + timedelta(days=1)
    grid_df = frame(
        spark, [cell(0, x, x) for x in (0, 1, 2, 2)] + [cell(-0.0, -0.0, 7.0, next_day)]
    )
    station_rows = [
        ("a", 0.5, 0.0),
        ("b", 1.5, 80.0),
        ("c", -9.0, 0.0),
        ("d", 9.0, -80.0),
    ]
    stations_df = spark.createDataFrame(station_rows, schemas.STATIONS_SCHEMA.ddl)
    sampled_df = sampling.sample_nearest(stations_df, grid_df, RunAxes.of(grid_df))
    actual = [
        row[-1]
        for row in rows(sampled_df, "forecast_date", "station", "model_precipitation")
    ]
    assert actual == [1, 2, 0, 2, None, None, 7, None]


@pytest.mark.parametrize("values_per_task", [run_axes.VALUES_PER_TASK, 50])
def test_sampling_scattered_nodes_matches_brute_force(
    spark, monkeypatch, nothing_is_small, values_per_task
):
    monkeypatch.setattr(run_axes, "VALUES_PER_TASK", values_per_task)
    rng = np.random.default_rng(4)
    nodes = rng.uniform([-100, 30], [-90, 40], (600, 2))
    nodes[::3] = rng.normal([-95, 35], 0.01, (200, 2))
    positions = np.vstack(
        [nodes[::7] + 1e-9, rng.uniform([-102, 28], [-88, 42], (60, 2))]
    )
    grid_df = frame(spark, [cell(y, x, float(n)) for n, (x, y) in enumerate(nodes)])
    stations_df = spark.createDataFrame(
        [(f"{n:03}", *coords) for n, coords in enumerate(positions.tolist())],
        schemas.STATIONS_SCHEMA.ddl,
    )
    axes = RunAxes.of(grid_df)
    assert not any("array" in dtype for _, dtype in axes.frame.dtypes)

    nearest_x, nearest_y = np.abs(positions[:, None] - nodes).argmin(axis=1).T
    expected = [
        (nodes[x, 0], nodes[y, 1], x if x == y else None)
        for x, y in zip(nearest_x, nearest_y)
    ]
    sampled_df = sampling.sample_nearest(stations_df, grid_df, axes)
    actual = rows(
        sampled_df, "station", "node_longitude", "node_latitude", "model_precipitation"
    )
    assert [row[1:] for row in actual] == expected
    ranks = nodes.argsort(axis=0).argsort(axis=0)
    assert rows(axes.with_indices(grid_df), "precipitation", "ix", "iy") == [
        (n, *indices) for n, indices in enumerate(ranks)
    ]


def test_pruning_grid_to_station_nodes_preserves_samples(spark):
    grid_df = frame(
        spark, [cell(y / 8, x / 8, y * 100.0 + x) for y in range(30) for x in range(40)]
    )
    stations_df = spark.createDataFrame(
        [("a", 1.01, 2.3), ("b", 99.0, 0.0625)], schemas.STATIONS_SCHEMA.ddl
    )
    axes = RunAxes.of(grid_df)
    pruned_df = sampling.prune_cells_to_stations(
        grid_df, axes, stations_df, n_stations=2
    )
    assert pruned_df.count() == 2
    assert_tables_equal(
        *(
            sampling.sample_nearest(stations_df, cells_df, axes)
            for cells_df in (pruned_df, grid_df)
        )
    )


@pytest.mark.parametrize("other_value", [2.0, None])
def test_conflicting_rows_fail_only_their_own_run(spark, tmp_path, other_value):
    next_run = RUN_DATETIME + timedelta(hours=12)
    samples.append_rows(
        tmp_path,
        schemas.GFS,
        [cell(0, 0), cell(0, 0, other_value), cell(0, 0, run=next_run)],
    )
    with pytest.raises(PySparkException, match="conflicting rows"):
        jobs.load_gfs_run(spark, str(tmp_path)).count()
    assert jobs.load_gfs_run(spark, str(tmp_path), run=next_run).count() == 1
    assert (
        jobs.load_gfs_run(
            spark, str(tmp_path), run=RUN_DATETIME - timedelta(days=1)
        ).count()
        == 0
    )


def test_reloading_run_overwrites_only_its_partition(spark, tmp_path):
    next_run = RUN_DATETIME + timedelta(hours=12)
    output = str(tmp_path / "out")
    samples.append_rows(
        tmp_path / "first",
        schemas.GFS,
        [cell(0, 0), cell(0, 1), cell(0, 0, run=next_run)],
    )
    samples.append_rows(
        tmp_path / "second",
        schemas.GFS,
        [cell(0, 0, 5.0), cell(0, 0, 5.0, run=next_run)],
    )
    jobs.forecast_archive(spark, str(tmp_path / "first"), models=["GFS"], output=output)
    archive_df = jobs.forecast_archive(
        spark,
        str(tmp_path / "second"),
        models=["GFS"],
        runs=[RUN_DATETIME],
        output=output,
    )
    assert rows(archive_df, "run_datetime", "precipitation") == [
        (RUN_DATETIME, 5.0),
        (next_run, 1.0),
    ]
    assert (
        len(list((tmp_path / "out").glob("forecast_archive/model=GFS/run_datetime=*")))
        == 2
    )


def around(node):
    y, x = node
    return (y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)


@pytest.mark.parametrize("tile_cells", [512, 3])
def test_rain_areas_match_flood_fill(spark, tile_cells):
    rng = np.random.default_rng(6)
    rain = rng.choice([0, 9.9999994, 9.9999996, 12, 30, np.nan], (2, 17, 22))
    cells = [
        cell(y * y / 4, x, rain[d, y, x], RUN_DATE + timedelta(days=d))
        for d, y, x in np.ndindex(rain.shape)
    ]
    grid_df = frame(spark, cells + cells[::3])
    expected = []
    for d, field in enumerate(rain):
        for area in brute_force.find_connected_components(
            map(tuple, np.argwhere(field.round(6) >= 10)), around
        ):
            y, x = np.array(sorted(area)).T
            peak = field[y, x].max()
            expected.append(
                (d, y[0] ** 2 / 4, x[0], len(y), peak, (y * y / 4).mean(), x.mean())
            )
    actual = rows(find_rain_areas(grid_df, RunAxes.of(grid_df), 10, tile_cells))
    np.testing.assert_allclose(
        [((row[2] - RUN_DATE).days, *row[3:]) for row in actual], sorted(expected)
    )


@pytest.mark.parametrize("tile_cells, halo", [(512, 64), (4, 2)])
def test_gap_fill_matches_untiled_reference(spark, tile_cells, halo):
    rng = np.random.default_rng(7)
    fields = rng.normal(300, 5, (3, 9, 14))
    fields[0][rng.random((9, 14)) < 0.4] = np.nan
    fields[1, 3:], fields[1, :, 4:], fields[2] = np.nan, np.nan, np.nan
    cells = [
        cell(y, x * x / 2, fields[d, y, x], RUN_DATE + timedelta(days=d))
        for d, y, x in np.ndindex(fields.shape)
        if d != 1 or not np.isnan(fields[d, y, x])
    ]
    expected = []
    for d, field in enumerate(fields):
        known = {
            node: field[node]
            for node in np.ndindex(field.shape)
            if not np.isnan(field[node])
        }
        missing, step = set(np.ndindex(field.shape)) - set(known), 0
        while frontier := [node for node in missing if set(around(node)) & set(known)]:
            step += 1
            known |= {
                node: np.mean([known[n] for n in around(node) if n in known])
                for node in frontier
            }
            missing -= set(frontier)
            expected += [(d, y, x * x / 2, known[y, x], step) for y, x in frontier]
        expected += [(d, y, x * x / 2, np.nan, np.nan) for y, x in missing]
    grid_df = frame(spark, cells + cells[::5])
    filled_rows = rows(fill_gaps(grid_df, RunAxes.of(grid_df), tile_cells, halo))
    actual = np.array(
        [((row[2] - RUN_DATE).days, *row[3:]) for row in filled_rows], float
    )
    np.testing.assert_allclose(actual, sorted(expected), rtol=1e-12)
