from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from verigrid.operators.imputation import estimate_missing_days
from verigrid.operators.neighbours import find_neighbour_outliers, station_neighbours

STATION_DAY_KEYS = ["station", "obs_date"]


@pytest.fixture(scope="module")
def network(spark):
    """Build a multi-district station network with twelve days of incomplete observations, joined by neighbour."""
    rng = np.random.default_rng(6)
    stations = pd.DataFrame(
        rng.uniform([-101, 33], [-91, 41], (600, 2)), columns=["longitude", "latitude"]
    )
    stations["station"] = stations.index.astype(str)
    dates = pd.DataFrame(
        {"obs_date": [date(2024, 5, 1) + timedelta(day) for day in range(12)]}
    )
    obs = stations[["station"]].merge(dates, "cross").sample(frac=0.7, random_state=1)
    obs = obs.assign(
        tmax=rng.normal(20, 8, len(obs)), precipitation=rng.uniform(0, 9, len(obs))
    )
    stations_df = spark.createDataFrame(stations)
    neighbours = station_neighbours(stations_df, 5).toPandas()
    neighbour_obs = neighbours.merge(obs.rename(columns={"station": "neighbour"}))
    return (
        obs,
        stations_df,
        neighbours,
        neighbour_obs.merge(obs, "left", STATION_DAY_KEYS, suffixes=("", "_own")),
    )


def test_outlier_detection_partitions_by_district_without_broadcast(
    spark, network, nothing_is_small, capsys
):
    obs, stations_df, _, pairs = network
    actual = find_neighbour_outliers(
        spark.createDataFrame(obs), stations_df, k=5, least_neighbours=3, tolerance=10
    )
    actual.explain()
    assert "hashpartitioning(district" in capsys.readouterr().out
    expected = pairs.groupby(STATION_DAY_KEYS).agg(
        own=("tmax_own", "max"), n=("tmax", "size"), median=("tmax", "median")
    )
    expected = expected.eval("departure = own - median").query(
        "n >= 3 and abs(departure) > 10"
    )
    actual = actual.toPandas().set_index(STATION_DAY_KEYS).sort_index()
    assert len(actual) and list(actual.index) == list(expected.index)
    np.testing.assert_allclose(actual, expected)


def test_imputes_missing_days_across_districts(spark, network):
    obs, stations_df, neighbours, pairs = network
    imputed = estimate_missing_days(
        spark.createDataFrame(obs), stations_df, spark.createDataFrame(neighbours), 6
    )
    offsets = (pairs.tmax_own - pairs.tmax).groupby([pairs.station, pairs.neighbour])
    by_station = obs.groupby("station")
    in_date_range = pairs.obs_date.between(
        *(pairs.station.map(by_station.obs_date.agg(bound)) for bound in ("min", "max"))
    )
    is_donor = in_date_range & pairs.tmax_own.isna() & (offsets.transform("count") >= 6)
    donors = pairs.assign(tmax=pairs.tmax + offsets.transform("mean"))[
        is_donor
    ].groupby(STATION_DAY_KEYS)
    expected = donors.agg(
        n=("tmax", "size"), tmax=("tmax", "median"), rain=("precipitation", "median")
    )
    imputed = imputed.toPandas().set_index(STATION_DAY_KEYS).sort_index()
    assert len(imputed) and list(imputed.index) == list(expected.index)
    np.testing.assert_allclose(imputed, expected)
