"""Calibration of station forecasts from their historical errors.

Fitted models are ordinary tables with a row per station or class, so they are trained by
aggregation, stored like any other table and applied by a join.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verigrid.functions.bands import band_index
from verigrid.functions.values import clamp, round_for_comparison
from verigrid.operators.scores import LEAD_KEYS, is_wet
from verigrid.runtime import spread
from verigrid.settings import PAIR_KEY, WET_DAY_MM

# Bin edges for forecast rain classes, in millimetres. The wet-day threshold is one of the edges.
RAIN_CLASS_EDGES = (0.25, 1, 2.5, WET_DAY_MM, 10, 20)

# Prior strengths, in pairs, for shrinking a rain class toward its parent group and a slope toward zero.
_PRIOR_PAIRS = 100
_SLOPE_PRIOR_PAIRS = 1000


def correct_with_decaying_bias(
    pairs: DataFrame, weight: float, max_pairs: int = 0
) -> DataFrame:
    """Correct each temperature forecast by an exponential moving average of the errors known before its run.

    Per model, station and lead day, each error updates the bias with smoothing factor `weight`.
    The recurrence is unrolled into running sums over a timeline with two events per pair:
    a bias lookup on the run date, and a bias update at the end of the forecast date.
    `max_pairs`, if known, is used to size the tasks that sort the timeline.
    """
    series_keys = ["station", "forecast_day", "model"]
    valid_pairs = pairs.where("model_tmax IS NOT NULL AND forecast_day >= 0")
    timeline = (
        spread(
            valid_pairs.select(*PAIR_KEY, "forecast_day", "tmax", "model_tmax"),
            *series_keys,
            n_rows=2 * max_pairs
        )
        .withColumn("teaches", F.explode(F.lit([False, True])))
        .withColumn("day", F.expr("IF(teaches, forecast_date, to_date(run_datetime))"))
    )
    running_window = Window.orderBy("day", "teaches", "run_datetime").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = timeline.withColumn(
        "n_history", F.count_if("teaches").over(running_window.partitionBy(series_keys))
    )

    # Restart the sums in blocks so the scale factors cannot overflow. Only the previous block is carried over;
    # older terms have decayed by e^-400, far below double precision.
    block_size = math.floor(-400 / math.log1p(-weight))
    block = F.floor((F.col("n_history") - 1) / block_size)
    decay = F.pow(F.lit(1 - weight), F.col("n_history") - block * block_size)
    scaled_error = F.when(
        F.col("teaches"), weight * F.expr("model_tmax - tmax") / decay
    ).otherwise(0.0)
    timeline = timeline.withColumn(
        "own",
        decay
        * F.sum(scaled_error).over(running_window.partitionBy(*series_keys, block)),
    )
    block_end_bias = F.when(F.col("n_history") % block_size == 0, F.col("own"))
    carryover_bias = F.last(block_end_bias, ignorenulls=True).over(
        running_window.partitionBy(series_keys)
    )
    return (
        timeline.withColumn("bias", F.col("own") + decay * F.zeroifnull(carryover_bias))
        .where("NOT teaches")
        .select(
            *PAIR_KEY,
            "n_history",
            "bias",
            F.expr("model_tmax - bias").alias("corrected_tmax")
        )
    )


def fit_station_bias(pairs: DataFrame) -> DataFrame:
    """Compute the mean temperature error (`bias`) and mean forecast (`usual_forecast`) per model and station."""
    return pairs.groupBy("model", "station").agg(
        F.expr("avg(model_tmax - tmax)").alias("bias"),
        F.avg("model_tmax").alias("usual_forecast"),
    )


def fit_lead_slopes(pairs: DataFrame, station_bias: DataFrame) -> DataFrame:
    """Fit the slope of bias-corrected error against forecast anomaly, per model and lead day.

    Anomalies (departures from `usual_forecast`) are less reliable at longer lead times. Slopes
    estimated from few pairs are shrunk toward zero.
    """
    slope = F.expr("regr_slope(model_tmax - tmax - bias, model_tmax - usual_forecast)")
    shrinkage_factor = F.count("*") / (F.count("*") + _SLOPE_PRIOR_PAIRS)
    by_lead = pairs.join(station_bias, ["model", "station"]).groupBy(*LEAD_KEYS)
    return by_lead.agg((clamp(slope, 0, 1) * shrinkage_factor).alias("slope"))


def correct_tmax(
    samples: DataFrame, station_bias: DataFrame, lead_slopes: DataFrame
) -> DataFrame:
    """Add `corrected_tmax` to station forecasts. Correction terms default to zero for keys unseen in training."""
    expected_error = F.expr(
        "coalesce(bias, 0) + coalesce(slope * (model_tmax - usual_forecast), 0)"
    )
    return (
        samples.join(station_bias, ["model", "station"], "left")
        .join(lead_slopes, list(LEAD_KEYS), "left")
        .withColumn("corrected_tmax", F.col("model_tmax") - expected_error)
        .select(*samples.columns, "corrected_tmax")
    )


def fit_rain_probability(pairs: DataFrame) -> DataFrame:
    """Estimate the wet-day probability for each model, lead day and forecast rain class.

    The observed frequency in each class is shrunk toward the frequency among all forecasts on
    the same side of the wet-day threshold, which stabilizes classes with few samples.
    """
    class_counts = pairs.groupBy(*LEAD_KEYS, _rain_class().alias("seen_class")).agg(
        F.count("*").alias("n_pairs"),
        F.count_if(is_wet("precipitation")).alias("n_wet"),
    )
    first_wet_class = RAIN_CLASS_EDGES.index(WET_DAY_MM) + 1
    is_same_class = F.col("seen_class") == F.col("rain_class")
    is_same_side = (F.col("seen_class") >= first_wet_class) == (
        F.col("rain_class") >= first_wet_class
    )
    n_class_wet, n_class_pairs, n_side_wet, n_side_pairs = (
        F.sum(F.col(count_column) * condition.cast("int"))
        for condition in (is_same_class, is_same_side)
        for count_column in ("n_wet", "n_pairs")
    )
    prior = (n_side_wet + 1) / (n_side_pairs + 2)
    return (
        class_counts.withColumn(
            "rain_class", F.explode(F.lit(list(range(len(RAIN_CLASS_EDGES) + 1))))
        )
        .groupBy(*LEAD_KEYS, "rain_class")
        .agg(
            n_class_pairs.alias("n_pairs"),
            (
                (n_class_wet + _PRIOR_PAIRS * prior) / (n_class_pairs + _PRIOR_PAIRS)
            ).alias("probability"),
        )
    )


def predict_rain_probability(
    samples: DataFrame, class_probabilities: DataFrame
) -> DataFrame:
    """Add the wet-day `probability`, defaulting to 0.5 for lead days unseen in training."""
    binned = samples.withColumn("rain_class", _rain_class())
    probability = F.coalesce("probability", F.lit(0.5)).alias("probability")
    return binned.join(class_probabilities, [*LEAD_KEYS, "rain_class"], "left").select(
        *samples.columns, probability
    )


def _rain_class() -> Column:
    return band_index(round_for_comparison("model_precipitation"), RAIN_CLASS_EDGES)
