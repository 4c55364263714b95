from bisect import bisect_right
from datetime import UTC, date, datetime, timedelta, timezone
from math import inf, nan, nextafter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from verigrid.functions import bands, dates, geodesy, values
from verigrid.functions.identifiers import pad_station_id
from verigrid.settings import PRECIPITATION_LEVELS, TMAX_LEVELS


@pytest.fixture
def apply(spark):
    def evaluate(expression, dtype, inputs):
        df = spark.createDataFrame([(value,) for value in inputs], f"v {dtype}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_padding_restores_zeros_and_never_truncates(apply):
    cases = {
        "123": "00000000123",
        "-12": "-0000000012",
        "+": "+0000000000",
        "": "00000000000",
        "a1 ": "00000000a1 ",
        "123456789012": "123456789012",
        None: None,
    }
    assert apply(pad_station_id("v"), "string", cases) == list(cases.values())
    assert apply(pad_station_id("v"), "bigint", [123]) == ["00000000123"]


def test_unit_conversions(apply):
    assert apply(values.fahrenheit_to_celsius("v"), "double", [86.0, -40.0, None]) == [
        30,
        -40,
        None,
    ]
    assert apply(values.kelvin_to_celsius("v"), "double", [273.15]) == [0]
    assert apply(values.inches_to_mm("v"), "double", [0.5]) == [12.7]
    assert apply(values.finite_or_null("v"), "double", [1.0, nan, inf, -inf]) == [
        1.0,
        None,
        None,
        None,
    ]


def test_forecast_day_rounds_down_across_dst_transition(apply):
    run_times = [
        datetime(2024, 3, 11) - timedelta(hours=hours)
        for hours in (-12, 0, 12, 21.5, 24, 36)
    ]
    lead = dates.forecast_day("v", F.lit(date(2024, 3, 11)))
    assert apply(lead, "timestamp_ntz", run_times) == [-1, 0, 0, 0, 1, 1]


def test_calendar_helpers(apply):
    assert apply(dates.date_of_doy("v"), "int", [60, 366]) == [
        date(2023, 3, 1),
        date(2024, 1, 1),
    ]
    assert dates.days_of_year(date(2024, 12, 30), date(2025, 1, 2)) == [1, 2, 365, 366]
    assert dates.days_ago(3, today=date(2024, 3, 2)) == date(2024, 2, 28)
    tokyo_time = datetime(2024, 5, 27, 9, tzinfo=timezone(timedelta(hours=9)))
    assert (
        dates.run_start(tokyo_time)
        == dates.run_start(date(2024, 5, 27))
        == datetime(2024, 5, 27)
    )
    epoch_seconds = F.unix_seconds(dates.utc_literal(datetime(2024, 6, 15)))
    assert apply(epoch_seconds, "int", [0]) == [
        datetime(2024, 6, 15, tzinfo=UTC).timestamp()
    ]


@pytest.mark.parametrize(
    "levels", [TMAX_LEVELS, PRECIPITATION_LEVELS, (-7.5, 0.25), (0,)]
)
def test_band_index_counts_levels_at_or_below_value(apply, levels):
    inputs = [
        nextafter(level, toward) for level in levels for toward in (-inf, level, inf)
    ]
    inputs = [value for value in inputs if value == 0 or abs(value) > 1e-300] + [
        -1e-20,
        -inf,
        inf,
    ]
    expected = [bisect_right(levels, value) for value in inputs]
    assert apply(bands.band_index("v", levels), "double", [*inputs, None]) == [
        *expected,
        None,
    ]


def test_band_index_accepts_arbitrary_levels(apply):
    inputs = [0.0, nextafter(0.1, 0), 0.1, 0.3, 1e9, None]
    assert apply(bands.band_index("v", [0.1, 0.3, 1e9]), "double", inputs) == [
        0,
        0,
        1,
        2,
        3,
        None,
    ]


def test_symmetric_band_index_and_error_limit(apply):
    inputs = [
        -1e300,
        -20.000001,
        -20.0,
        -1e-17,
        0.0,
        nextafter(20, 0),
        20.0,
        1e300,
        None,
    ]
    assert apply(bands.symmetric_band_index("v", 20, 10), "double", inputs) == [
        0,
        0,
        1,
        2,
        3,
        4,
        5,
        5,
        None,
    ]
    assert apply(bands.error_limit("v"), "double", [0.0, 25.0, 35.0, 80.0]) == [
        10,
        20,
        40,
        80,
    ]


def test_mercator_matches_logarithmic_form(apply):
    latitudes = [0.0, 35.0, -60.0, 85.0]
    x, y = geodesy.mercator(F.lit(-75.0), "v", geodesy.mercator_scale(F.lit(38.0)))
    expected = brute_force.project_mercator([-75.0] * 4, latitudes, 38.0)
    np.testing.assert_allclose(
        apply(F.array(x, y), "double", latitudes), expected, atol=1e-6
    )
