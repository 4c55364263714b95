from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from tests.compare import assert_tables_equal, rows
from verigrid.operators import comparison

MATCHED_SCHEMA = (
    "forecast_day int, forecast_date date, observed double, gfs double, ecmwf double"
)
START_DATE = date(2024, 6, 1)


def test_bootstrap_matches_exhaustive_resampling_and_is_deterministic(spark):
    mae_diffs = [0.3, -1.2, 2.5, 0.1, 0.9, -0.4]
    matched_rows = [
        (0, START_DATE + timedelta(days=offset), 20.0, 25.0 + mae_diff, 15.0)
        for offset, mae_diff in enumerate(mae_diffs)
        for _ in range(offset + 1)
    ]
    matched_df = spark.createDataFrame(
        [*matched_rows, (1, START_DATE, 20.0, 21.0, 23.0)], MATCHED_SCHEMA
    )
    result_df = comparison.bootstrap_mae_difference(matched_df, 4000)
    (_, n_dates, mean_diff, standard_error, ci_lower, ci_upper), single_day_row = rows(
        result_df
    )
    resample_means = np.mean(list(product(mae_diffs, repeat=6)), axis=1)
    assert (n_dates, mean_diff) == (6, pytest.approx(np.mean(mae_diffs)))
    assert standard_error == pytest.approx(resample_means.std(), rel=0.05)
    assert (
        np.quantile(resample_means, 0.01)
        <= ci_lower
        <= np.quantile(resample_means, 0.05)
    )
    assert (
        np.quantile(resample_means, 0.95)
        <= ci_upper
        <= np.quantile(resample_means, 0.99)
    )
    assert single_day_row == (1, 1, -2, 0, -2, -2)
    assert_tables_equal(
        result_df, comparison.bootstrap_mae_difference(matched_df.repartition(3), 4000)
    )


def test_blend_matches_ridge_regression_on_training_days(spark):
    rng = np.random.default_rng(13)
    observed = rng.normal(25, 5, 40)
    forecasts = observed[:, None] + rng.normal([1, -2], [3, 1], (40, 2))
    matched_rows = [
        (2, START_DATE + timedelta(days=n), *map(float, (observed[n], *forecasts[n])))
        for n in range(40)
    ]
    (actual,) = rows(
        comparison.evaluate_ridge_blend(
            spark.createDataFrame(matched_rows, MATCHED_SCHEMA),
            START_DATE + timedelta(days=30),
        )
    )
    design_matrix = np.column_stack([np.ones(40), forecasts])
    weights = np.linalg.lstsq(
        np.vstack([design_matrix[:30], np.eye(3)[1:]]), [*observed[:30], 0, 0]
    )[0]
    holdout_errors = (
        np.column_stack([design_matrix @ weights, forecasts])[30:] - observed[30:, None]
    )
    np.testing.assert_allclose(
        actual, [2, 30, 10, *weights, *np.sqrt((holdout_errors**2).mean(axis=0))]
    )
