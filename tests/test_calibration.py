from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, run_sql_definition, rows
from verigrid.operators import calibration as models
from verigrid.plans import calibration, study
from verigrid.settings import PAIR_KEY
from verigrid.sources.locations import get_table_location

PAIRS_SCHEMA = (
    "model string, run_datetime timestamp_ntz, forecast_date date, station string,"
    " forecast_day int, tmax double, model_tmax double"
)


@pytest.mark.parametrize(
    "weight", [0.1, 0.99], ids=["slow", "so fast that sums restart"]
)
def test_decaying_bias_matches_recurrence(spark, weight):
    rng, pairs = np.random.default_rng(14), []
    for run_index in np.flatnonzero(rng.random(400) < 0.8):
        run = datetime(2024, 1, 1) + timedelta(hours=12 * int(run_index))
        for days in (0, 1, 3):
            forecast = None if rng.random() < 0.1 else float(rng.normal(22, 3))
            day = run.date() + timedelta(days=days)
            pairs.append(("GFS", run, day, "a", days - (run.hour > 0), 20.0, forecast))
    valid_pairs = [pair for pair in pairs if pair[6] is not None and pair[4] >= 0]
    expected = []
    for model, run, day, station, lead, _, forecast in valid_pairs:
        past_errors = [
            p[6] - p[5] for p in valid_pairs if p[4] == lead and p[2] < run.date()
        ]
        bias = 0.0
        for error in past_errors:
            bias = (1 - weight) * bias + weight * error
        values = pytest.approx(bias, abs=1e-9), pytest.approx(forecast - bias)
        expected.append((model, run, day, station, len(past_errors), *values))
    assert (
        rows(
            models.correct_with_decaying_bias(
                spark.createDataFrame(pairs, PAIRS_SCHEMA), weight
            )
        )
        == expected
    )


def test_unseen_stations_and_lead_days_get_finite_predictions(spark):
    schema = (
        "model string, station string, forecast_day int, tmax double, model_tmax double,"
        " precipitation double, model_precipitation double"
    )
    train_df = spark.createDataFrame(
        [("GFS", "a", 0, 20.0, 22.0, 6.0, 7.0)] * 2, schema
    )
    test_cases = [
        ("GFS", "a", 0, -0.1),
        ("GFS", "a", 9, 7.0),
        ("GFS", "b", 0, 500.0),
        ("ECMWF", "a", 0, 7.0),
    ]
    test_df = spark.createDataFrame(
        [(*key, None, 30.0, None, rain) for *key, rain in test_cases], schema
    )
    bias = models.fit_station_bias(train_df)
    corrected_df = models.correct_tmax(
        test_df, bias, models.fit_lead_slopes(train_df, bias)
    )
    scored_df = models.predict_rain_probability(
        corrected_df, models.fit_rain_probability(train_df)
    )
    assert [row[-2:] for row in rows(scored_df)] == [
        (30, 0.5),
        (28, 0.5),
        (28, 0.5),
        (30, 0.75),
    ]


@pytest.fixture(scope="module")
def trained(spark, small_data, tmp_path_factory):
    models_dir = str(tmp_path_factory.mktemp("models"))
    tmax_df = calibration.tmax_correction_model(spark, small_data, output=models_dir)
    return (
        tmax_df,
        calibration.rain_probability_model(spark, small_data, output=models_dir),
        models_dir,
    )


def split(data, forecast_col, result_df):
    """Split the pairs into train and test sets, joining the last column of `result_df` to the test set."""
    pairs = (
        run_sql_definition("forecast_obs_pairs", data)
        .to_pandas()
        .dropna(subset=forecast_col)
    )
    is_test = pairs.forecast_date >= study.TEST_FROM
    test_pairs = pairs[is_test].merge(
        result_df.select(*PAIR_KEY, result_df.columns[-1]).toArrow().to_pandas()
    )
    assert len(test_pairs) == is_test.sum() == result_df.count()
    return pairs[~is_test], test_pairs


def test_holdout_observations_do_not_leak_into_predictions(
    spark, small_data, trained, tmp_path
):
    is_test = F.col("obs_date") >= study.TEST_FROM
    reports_df = spark.read.parquet(get_table_location(small_data, "obs_raw"))
    for name, upper_bound in (("temperature_maximum", 900), ("precipitation", 90)):
        value = F.col(name)
        reports_df = reports_df.withColumn(
            name, F.when(is_test & (value < upper_bound), value + 5).otherwise(value)
        )
    reports_df.write.parquet(f"{tmp_path}/altered")
    other_tables = ("stations", "regions", "gfs_forecast", "ecmwf_forecast")
    data = {
        "obs_raw": f"{tmp_path}/altered",
        **{name: get_table_location(small_data, name) for name in other_tables},
    }
    assert_tables_equal(
        calibration.tmax_correction_model(spark, data).drop("tmax"),
        trained[0].drop("tmax"),
    )
    probabilities_df = calibration.rain_probability_model(spark, data)
    assert_tables_equal(
        probabilities_df.drop("observed_wet"), trained[1].drop("observed_wet")
    )


def test_saved_models_calibrate_run_without_retraining(spark, small_data, trained):
    tmax_df, rain_df, models_dir = trained
    actual_df = calibration.calibrate_run(
        spark, small_data, run=datetime(2024, 6, 10), models_folder=models_dir
    )
    expected_df = (
        tmax_df.join(rain_df, list(PAIR_KEY))
        .where("run_datetime = '2024-06-10'")
        .select(actual_df.columns)
    )
    assert expected_df.count() > 0
    assert_tables_equal(
        actual_df.join(expected_df, list(PAIR_KEY), "left_semi"), expected_df
    )
