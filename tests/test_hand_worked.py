"""Test jobs against hand-computed results on small tables, including ties, nulls and edge cases."""

from datetime import UTC, date, datetime, timedelta
from math import cos, nan, pi, sqrt

import pytest

from tests import samples
from tests.compare import rows
from verigrid.cli import discover_jobs
from verigrid.operators import imputation
from verigrid.operators.grid import Grid
from verigrid.settings import COUNTRY
from verigrid.sources import schemas

A, B, C, BORDER, NORTH, LOST, QUIET, STRANGER = (
    f"{number:011}" for number in range(1, 9)
)
D1, D2, D3, D5, D7, D8 = (date(2024, 6, day) for day in (1, 2, 3, 5, 7, 8))
R1, R2, R3, R8 = (datetime(2024, 6, day) for day in (1, 2, 3, 8))
NOON = datetime(2024, 6, 3, 12)

# The two states overlap. A is in the western state; B and C are co-located in the overlap.
STATES = [
    (1, COUNTRY.name, "West", "West", [[samples.make_box_ring(-100, 0, -98, 61)]]),
    (2, COUNTRY.name, "East", None, [[samples.make_box_ring(-99, 0, -96, 61)]]),
]
PLACES = [
    (A, -99.5, 30),
    (B, -98.5, 30),
    ("3", -98.5, 30),
    (BORDER, -100, 30),
    (NORTH, -98.5, 63),
]
PLACES += [(LOST, None, 30), (QUIET, -97, 30)]


def report(station, obs_date, tmax_c, mm=0, tmin_f=None):
    return samples.make_report(
        0, obs_date, station, tmax_c * 1.8 + 32, tmin_f, mm / 25.4
    )


def cell(run, forecast_date, tmax_c, mm, latitude=0, longitude=-100):
    return run, forecast_date, latitude, longitude, mm, 284.15, tmax_c + 273.15


def write_dataset(data_dir, reports=(), gfs=(), ecmwf=(), places=PLACES, replica=()):
    ecmwf_in_metres = [(*row[:4], row[4] / 1000, None, row[6], 1000) for row in ecmwf]
    tables = [reports, gfs, ecmwf_in_metres, places, STATES, replica]
    table_schemas = [
        schemas.REPORTS_SCHEMA,
        schemas.GFS,
        schemas.ECMWF,
        schemas.STATIONS_SCHEMA,
        schemas.REGIONS_SCHEMA,
        schemas.REPLICA_SCHEMA,
    ]
    for schema, table in zip(table_schemas, tables):
        samples.append_rows(data_dir, schema, table)
    return str(data_dir)


def assert_rows(df, condition, expected):
    """Assert that the trailing columns of the filtered, sorted rows match the expected values."""
    actual = rows(df.where(condition))
    assert len(actual) == len(expected)
    for row, values in zip(actual, expected):
        expected_values = [
            pytest.approx(value, abs=1e-9) if type(value) in (int, float) else value
            for value in values
        ]
        assert list(row[-len(values) :]) == expected_values


@pytest.fixture(scope="module")
def paired(tmp_path_factory):
    """Dataset with GFS day-0 tmax errors of +3, -1 and -3 on D1 and, at A, +4 on D2 and 0 on D8. The day-1 error is -2."""
    reports = [
        report(A, date(2023, 6, 2), 17),
        report(A, date(2023, 6, 3), 23),
        report("1", date(2024, 5, 29), 18),
    ]
    reports += [
        report(A, D1, 20, 5, 50),
        report(A, D2, 22),
        report(A, D8, 25),
        samples.make_report(0, D5, A, 9999.9),
    ]
    reports += [report(B, D1, 24), report(C, D1, 26, 30), report(STRANGER, D1, 0)]
    gfs = [
        cell(R1, D1, 23, 5),
        cell(R1, D2, 20, 10),
        cell(R2, D2, 26, None),
        cell(R8, D8, 25, 0),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("paired"), reports, gfs, [cell(R1, D1, 25, 0)]
    )


GFS_DAY_0_FILTER = "model = 'GFS' AND forecast_day = 0"
STATION_CASES = {
    "scores_by_lead": (
        GFS_DAY_0_FILTER,
        [
            ("precipitation", 0, 4, -5, 7.5, sqrt(162.5)),
            ("tmax", 0, 5, 0.6, 2.2, sqrt(7)),
            ("tmin", 0, 1, 1, 1, 1),
        ],
    ),
    "site_weighted_scores": (
        f"{GFS_DAY_0_FILTER} AND variable = 'tmax'",
        [(5, 4, 1.25, 2.25, sqrt(7.5))],
    ),
    "lagged_ensemble_scores": (
        GFS_DAY_0_FILTER,
        [(5, 2.2, 1.7, sqrt(7), 2, sqrt(1.8))],
    ),
    "state_scorecard": (
        "model = 'GFS' AND horizon = 1",
        [(1, "West", 3, 5, 0.1, 1.7, -2, 8), (2, None, 2, 2, -2, 2, -10, 15)],
    ),
    "rolling_score_trend": (
        GFS_DAY_0_FILTER,
        [
            (D1, 3, 7 / 3, 3, -1 / 3, 7 / 3),
            (D2, 1, 4, 4, 0.75, 2.75),
            (D8, 1, 0, 2, 2, 2),
        ],
    ),
    "skill_against_climatology": (
        "model = 'GFS'",
        [(0, 2, 12.5, 5, -1.5, 1), (1, 1, 4, 1, -3, None)],
    ),
    "skill_against_persistence": (
        "model = 'GFS'",
        [(0, 3, 7 / 3, 7 / 3, 0, 10 / 3), (1, 1, 2, 4, 0.5, 3)],
    ),
    "precipitation_contingency": (
        f"{GFS_DAY_0_FILTER} AND threshold_mm IN (5, 30, 40)",
        [
            (5, 2, 0, 1, 1, 1, 1 / 3, 2 / 3),
            (30, 0, 1, 0, 3, 0, None, 0),
            (40, 0, 0, 0, 4, None, None, None),
        ],
    ),
    "rain_fractions_skill": (
        GFS_DAY_0_FILTER,
        [(1, 3, 12 / 13), (2, 2, 12 / 13), (4, 2, 12 / 13)],
    ),
    "model_head_to_head": (
        "true",
        [
            ("precipitation", 0, 3, 10, 35 / 3, 2, 1, 0),
            ("tmax", 0, 3, 7 / 3, 7 / 3, 1, 1, 1),
        ],
    ),
    "model_gap_bootstrap": ("true", [(0, 1, 0, 0, 0, 0)]),
    "station_error_bands": (
        "model = 'GFS' AND day(run_datetime) = 1 AND horizon = 1",
        [
            (0, 20, None, 1),
            (3, 20, 0, 1),
            (4, 20, 10, 1),
            (8, 10, -3, 1),
            (10, 10, -1, 1),
            (11, 10, 0, 1),
        ],
    ),
    "state_daily_anomalies": (
        "obs_date = '2024-06-01'",
        [(1, D1, 3, 70 / 3, 0.5, 35 / 3), (2, D1, 2, 25, 0, 15)],
    ),
    "station_reporting_gaps": (
        "true",
        [
            (date(2023, 6, 4), date(2024, 5, 28), 360),
            (date(2024, 5, 30), date(2024, 5, 31), 2),
            (A, D3, D7, 5),
        ],
    ),
    "station_exclusion_report": (
        "true",
        [
            (A, "usable", 7, 6),
            (B, "usable", 1, 1),
            (C, "usable", 1, 1),
            ("outside", 0, 0),
            ("outside", 0, 0),
        ]
        + [
            (LOST, "no_position", 0, 0),
            (QUIET, "no_observations", 0, 0),
            (STRANGER, "unregistered", 1, 1),
        ],
    ),
    "nearest_state_for_outside_stations": ("true", [(BORDER, 1, 0), (NORTH, 1, 2)]),
}


@pytest.mark.parametrize("name", STATION_CASES)
def test_station_jobs_return_expected_rows(spark, paired, name):
    assert_rows(discover_jobs()[name](spark, paired), *STATION_CASES[name])


def test_worst_stations_breaks_ties_by_id(spark, paired):
    worst_df = discover_jobs()["worst_stations"](
        spark, paired, n_places=2, least_pairs=1
    )
    assert_rows(
        worst_df,
        "model = 'ECMWF' AND variable = 'tmax'",
        [(1, A, 1, 5, 5), (2, B, 1, 1, 1)],
    )


def test_variogram_of_three_stations(spark, paired):
    bins_df = discover_jobs()["error_variogram"](spark, paired, run=R1).drop(
        "distance_m"
    )
    assert_rows(
        bins_df,
        "model = 'GFS' AND variable = 'tmax'",
        [(0, 1000, 1, 2), (64_000, 128_000, 2, 3.625)],
    )


def test_scores_can_be_computed_from_saved_pairs(spark, paired, tmp_path):
    discover_jobs()["forecast_obs_pairs"](spark, paired).write.parquet(
        f"{tmp_path}/pairs"
    )
    assert_rows(
        discover_jobs()["scores_by_lead"](spark, {}, pairs=f"{tmp_path}/pairs"),
        *STATION_CASES["scores_by_lead"],
    )


@pytest.fixture(scope="module")
def gridded(tmp_path_factory):
    """Dataset with a 2x2 grid run containing a duplicate row, a missing run, and two single-node runs."""
    corners = [cell(R1, D1, 10, 5), cell(R1, D1, 20, 0, 0, -98)]
    corners += [cell(R1, D1, 40, 20, 60), cell(R1, D1, 36, nan, 60, -98)]
    gfs = [
        *corners,
        corners[0],
        cell(R1, D3, 20, 5),
        cell(R3, D3, 24, None),
        cell(NOON, D3, 30, 1),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("gridded"),
        gfs=gfs,
        ecmwf=[cell(R1, D1, 1, 1, -10), cell(R1, D1, 4, 2, 10)],
    )


GRID_CASES = {
    "bilinear_sample_at_stations": (
        f"model = 'GFS' AND station IN ('{A}', '{QUIET}') AND day(run_datetime) = 1",
        [
            (D1, A, 25.75, None),
            (D1, QUIET, 28, None),
            (D3, A, None, None),
            (D3, QUIET, None, None),
        ],
    ),
    "forecast_run_audit": (
        "model = 'GFS'",
        [
            (R1, 6, 2, 2, 2, 5, 1, 3, 1),
            (R2, *[0] * 8),
            (R3, 1, 1, 1, 1, 1, 0, 0, 1),
            (NOON, 1, 1, 1, 1, 1, 0, 0, 0),
        ],
    ),
    "forecast_window_bands": (
        "latitude = 0 AND longitude = -100 AND horizon <= 2",
        [
            (1, 10, 5, 0, 2),
            (2, 15, 10, 1, 3),
            (1, 24, None, 4, None),
            (1, 24, None, 4, None),
        ],
    ),
    "run_to_run_change": (
        "true",
        [(R3, D3, R1, 1, 4, None), (NOON, D3, R3, 1, 6, None)],
    ),
    "lagged_ensemble": (
        "forecast_date = '2024-06-03'",
        [(1, 20, 0, 5), (2, 22, 2, 5), (2, 27, 3, 1)],
    ),
    "model_difference_grid": (
        "true",
        [(0, -100, 6, 3), (0, -98, 16, -2), (60, -100, 36, 18), (60, -98, 32, None)],
    ),
    "state_forecast_means": (
        "model = 'GFS' AND forecast_date = '2024-06-01'",
        [(1, 2, 20, 10, 20), (2, 2, 38 / 1.5, 0, 0)],
    ),
    "forecast_rain_areas": ("true", [("GFS", R1, D1, 60, -100, 1, 20, 60, -100)]),
    "forecast_gap_fill": (
        "true",
        [(D3, 0, -98, 293.15, 1), (D3, 60, -100, 293.15, 1), (D3, 60, -98, 293.15, 2)],
    ),
    "profile_distinct_approx": (
        "table_name = 'gfs_forecast' AND column_name IN ('latitude', 'precipitation')",
        [("latitude", 8, 2), ("precipitation", 6, 4)],
    ),
}


@pytest.mark.parametrize("name", GRID_CASES)
def test_grid_jobs_return_expected_rows(spark, gridded, name):
    assert_rows(discover_jobs()[name](spark, gridded), *GRID_CASES[name])


def test_outlier_requires_three_neighbours_and_deviation_over_ten_degrees(
    spark, tmp_path
):
    reports = [report(str(n), D1, tmax_c) for n, tmax_c in enumerate((12, 13, 0, 1, 3))]
    reports += [report(str(n), D2, tmax_c) for n, tmax_c in enumerate((40, 0, 0))]
    data_dir = write_dataset(
        tmp_path, reports, places=[(str(n), -99, 30 + n) for n in range(5)]
    )
    assert_rows(
        discover_jobs()["neighbour_check"](spark, data_dir),
        "true",
        [(A, D1, 13, 4, 2, 11)],
    )


def test_harmonic_climatology_and_climate_clusters(spark, tmp_path):
    cycle = [
        (date(2023, 1, 1) + timedelta(day), -8 * cos(2 * pi * day / 365.25))
        for day in range(365)
    ]
    means = {A: 0, B: 20, C: 21, QUIET: 22}
    data_dir = write_dataset(
        tmp_path,
        [
            report(station, day, mean + offset)
            for station, mean in means.items()
            for day, offset in cycle
        ],
    )
    expected_curves = [
        (station, 365, mean, -8, 0, 0, 0) for station, mean in means.items()
    ]
    assert_rows(
        discover_jobs()["harmonic_climatology"](spark, data_dir).drop("rmse"),
        "true",
        expected_curves,
    )
    clusters_df = discover_jobs()["station_climate_clusters"](
        spark, data_dir, n_zones=2
    ).select("station", "zone", "distance")
    assert_rows(
        clusters_df,
        "true",
        [(A, 0, 0), (B, 1, sqrt(12)), (C, 1, 0), (QUIET, 1, sqrt(12))],
    )


def test_detects_missing_duplicate_and_late_rows(spark, tmp_path):
    undated = samples.make_report(1, None, tmax=nan, delivery="a")
    first = samples.make_report(2, D2, delivery="a")
    late_reports = [
        samples.make_report(3, D2, "1", delivery="b"),
        samples.make_report(4, D1, A, delivery="b"),
    ]
    reports = [
        undated,
        first,
        *late_reports,
        samples.make_report(5, D3, delivery="b"),
        samples.make_report(6, D3, delivery=None),
    ]
    replica = [
        (*row, datetime(2024, 6, 5, tzinfo=UTC)) for row in (undated, first, first)
    ]
    data_dir = write_dataset(tmp_path, reports, replica=replica)
    expected_by_date = [
        (None, 1, 1, 0, 0, True),
        (D1, 1, 0, 1, 0, False),
        (D2, 2, 2, 1, 1, False),
        (D3, 2, 0, 2, 0, False),
    ]
    assert_rows(
        discover_jobs()["replica_reconcile"](spark, data_dir), "true", expected_by_date
    )
    expected_by_delivery = [
        ("a", date(1970, 1, 1), 2, 1, 0, 1, 0),
        ("b", D2, 3, 0, 2, 1, 1),
    ]
    assert_rows(
        discover_jobs()["late_delivery_report"](spark, data_dir),
        "true",
        expected_by_delivery,
    )


def test_climatology_groups_by_day_of_year_and_allows_missing_precipitation(
    spark, tmp_path
):
    reports = [
        report(A, date(2023, 3, 1), 10),
        report("1", date(2023, 3, 1), 14),
        report(A, date(2024, 3, 1), 30),
    ]
    reports += [
        report(A, date(2024, 2, 29), 20, mm=nan),
        report(A, date(2020, 12, 31), 5),
        report(B, D1, nan),
    ]
    expected = [
        (A, 60, date(2023, 3, 1), 17, 2),
        (A, 61, date(2023, 3, 2), 30, 1),
        (A, 366, date(2024, 1, 1), 5, 1),
    ]
    assert_rows(
        discover_jobs()["station_climatology"](spark, write_dataset(tmp_path, reports)),
        "true",
        expected,
    )


def test_imputation_uses_offset_adjusted_donors_and_excludes_estimates(
    spark, tmp_path, monkeypatch
):
    """A is 2 degrees warmer than B and 4 colder than C. NORTH shares only one date with A, so it is not a donor."""
    monkeypatch.setattr(imputation, "TAKERS_PER_TASK", 2)
    reports = [
        report(A, D1, 20),
        report(A, D7, 22),
        report(NORTH, D1, 0),
        report(NORTH, D5, 0),
    ]
    reports += [
        report(B, D1, 19),
        report(B, D7, 19),
        report(B, D2, 10, 1),
        report(B, D3, 11, 8),
        report(B, D8, 9),
    ]
    reports += [report(C, D1, 24), report(C, D7, 26), report(C, D2, 19, 4)]
    imputed_df = discover_jobs()["fill_observation_gaps"](
        spark,
        write_dataset(tmp_path, reports),
        least_shared=2,
        output=f"{tmp_path}/out",
    )
    assert_rows(
        imputed_df,
        "true",
        [(A, D2, 2, 13.5, 2.5), (A, D3, 1, 13, 8), (C, D3, 1, 18, 8)],
    )
    history_df = spark.read.parquet(f"{tmp_path}/out/completed_daily")
    assert rows(history_df.groupBy("estimated", "n_reports").count()) == [
        (False, 1, len(reports)),
        (True, 0, 3),
    ]


def test_idw_weights_by_inverse_squared_distance(spark, tmp_path):
    """Stations at 30N and 33N on one meridian have errors of +10 and 0. At 31N their weights are 4:1."""
    stations = [(A, -97, 30), (B, -97, 33)]
    reports = [report(A, D1, 10), report(B, D1, 20)]
    data_dir = write_dataset(tmp_path, reports, [cell(R1, D1, 20, 0)], places=stations)
    grid = Grid(-97, -97, 30, 34, 1)
    errors_df = discover_jobs()["inverse_distance_error_grid"](
        spark, data_dir, run=R1, grid=grid
    ).drop("nearest_m")
    assert_rows(errors_df, "variable = 'tmax'", [(10,), (8,), (2,), (0,), (10 / 17,)])
