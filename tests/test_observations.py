from datetime import date, timedelta
from math import nan

import numpy as np
import pytest

from tests import samples
from tests.compare import assert_tables_equal, run_sql_definition, rows
from tests.samples import make_report
from verigrid.operators import observations, seasons
from verigrid.plans import observations as jobs
from verigrid.sources import schemas
from verigrid.sources.folders import KeyedTable
from verigrid.sources.locations import read_table

OBS_DATE = date(2023, 5, 1)


def test_daily_observations_match_hand_computed_values(spark):
    valid_reports = [
        make_report(1, OBS_DATE),
        make_report(2, OBS_DATE, "1", 77.0, 41.0),
        make_report(3, OBS_DATE, "2", tmin=9999.9),
    ]
    invalid_reports = [
        make_report(4, OBS_DATE, tmax=9999.9),
        make_report(5, OBS_DATE, tmax=nan),
        make_report(6, None),
    ]
    invalid_reports += [
        make_report(7, OBS_DATE, tmax=100.0, rain=rain) for rain in (99.9, None)
    ]
    reports_df = spark.createDataFrame(
        valid_reports + invalid_reports, schemas.REPORTS_SCHEMA.ddl
    )
    assert rows(observations.daily_observations(reports_df)) == [
        ("00000000001", OBS_DATE, 30, 5, 25.4, 2),
        ("00000000002", OBS_DATE, 30, None, 12.7, 1),
    ]


def test_climatology_skips_sentinels_but_keeps_reports_with_null_precipitation(spark):
    history = [
        make_report(1, OBS_DATE.replace(year=2021), tmax=50.0, rain=None),
        make_report(2, OBS_DATE.replace(year=2022), tmax=9999.9),
        make_report(3, OBS_DATE, tmax=68.0),
    ]
    daily_df = observations.daily_with_climatology(
        spark.createDataFrame(history, schemas.REPORTS_SCHEMA.ddl)
    )
    assert rows(daily_df, "obs_date", "tmax", "clim_tmax") == [(OBS_DATE, 20, 15)]


def test_every_report_is_either_valid_or_quarantined(spark, odd_data, tmp_path):
    jobs.validate_observations(spark, odd_data, output=str(tmp_path))
    valid_df, rejected_df = (
        read_table(spark, f"{tmp_path}/{status}_reports")
        for status in ("usable", "refused")
    )
    source = samples.make_arrow_table(schemas.REPORTS_SCHEMA, samples.reports())
    assert_tables_equal(valid_df.unionByName(rejected_df.drop("reason")), source)


def test_daily_table_update_is_idempotent_and_writes_only_affected_days(
    spark, odd_data, tmp_path
):
    for cutoff in ("2023-06-01", "2024-06-11", "2024-06-11", None, None):
        daily_df = jobs.update_daily_table(
            spark, odd_data, output=str(tmp_path), through=cutoff
        )
    assert_tables_equal(
        daily_df.drop("change"), run_sql_definition("obs_daily", odd_data)
    )
    changes_df = KeyedTable(
        spark, f"{tmp_path}/daily_observations", [], {}
    ).last_changes()
    assert (
        0
        < changes_df.count()
        == daily_df.where("change != 'unchanged'").count()
        < daily_df.count() / 5
    )


def test_history_merge_quarantines_rows_with_raw_date_strings(
    spark, odd_data, tmp_path
):
    jobs.legacy_history_merge(spark, odd_data, output=str(tmp_path))
    rejected_df = read_table(spark, f"{tmp_path}/refused_history")
    raw_dates = rows(
        rejected_df.where("origin = 'legacy' AND reason = 'no_date'"), "written_date"
    )
    assert {text for (text,) in raw_dates} == {
        "2021-02-29",
        "2020-1-5",
        "2020-01-05 ",
        "20200105",
        "",
        None,
    }


@pytest.fixture(scope="module")
def seasonal_days(spark):
    """Two years of noisy tmax for 60 stations, plus two stations covering 300 and 299 distinct days of the year."""
    rng = np.random.default_rng(3)
    offsets_by_station = {f"s{i}": range(731) for i in range(60)}
    offsets_by_station |= {
        "enough": range(300),
        "short": [*range(299), *range(366, 665)],
    }
    daily_rows = []
    for station, offsets in offsets_by_station.items():
        mean = rng.uniform(10, 20)
        amplitude = rng.uniform(-15, 15)
        for offset in offsets:
            tmax = mean + amplitude * np.cos(offset / 58.1) + rng.normal()
            daily_rows.append(
                (station, date(2020, 1, 1) + timedelta(days=offset), float(tmax))
            )
    return spark.createDataFrame(
        daily_rows, "station string, obs_date date, tmax double"
    )


def test_harmonic_curves_are_least_squares_fits(seasonal_days):
    curves_pdf = (
        seasons.fit_harmonic_curves(seasonal_days, least_doys=300)
        .toPandas()
        .set_index("station")
    )
    assert len(curves_pdf) == 61 and "short" not in curves_pdf.index
    for station, daily_pdf in (
        seasonal_days.where("station != 'short'").toPandas().groupby("station")
    ):
        t = np.array(
            [
                2 * np.pi * (day.timetuple().tm_yday - 1) / 365.25
                for day in daily_pdf.obs_date
            ]
        )
        design_matrix = np.column_stack(
            [t * 0 + 1, np.cos(t), np.sin(t), np.cos(2 * t), np.sin(2 * t)]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, daily_pdf.tmax)
        expected = [len(t), *coefficients, np.sqrt(rss / len(t))]
        np.testing.assert_allclose(curves_pdf.loc[station], expected, atol=1e-8)


@pytest.mark.parametrize("n_zones", [8, 100])
def test_climate_clusters_converge_and_are_no_worse_than_annual_mean_buckets(
    seasonal_days, n_zones
):
    clusters_df = seasons.cluster_climate_zones(
        seasons.monthly_profiles(seasonal_days), n_zones
    )
    stations_pdf = clusters_df.toPandas().sort_values(["annual_tmax", "station"])
    profiles = np.stack(stations_pdf.profile)
    zones = stations_pdf.zone.to_numpy()
    assert len(stations_pdf) == 60 and 0 <= zones.min() and zones.max() < n_zones
    centroids = {
        zone: profiles[zones == zone].mean(axis=0) for zone in np.unique(zones)
    }
    assigned_distances = np.linalg.norm(
        profiles - [centroids[zone] for zone in zones], axis=1
    )
    min_distances = np.min(
        [
            np.linalg.norm(profiles - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    np.testing.assert_allclose(stations_pdf.distance, assigned_distances, atol=1e-8)
    np.testing.assert_allclose(assigned_distances, min_distances)
    buckets = [bucket for bucket in np.array_split(profiles, n_zones) if len(bucket)]
    assert (assigned_distances**2).sum() <= sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in buckets
    )
    actual_profile_values = [
        row[-1] for row in rows(seasons.zone_profiles(clusters_df))
    ]
    np.testing.assert_allclose(
        actual_profile_values, np.ravel(list(centroids.values()))
    )
