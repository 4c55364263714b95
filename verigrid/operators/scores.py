"""Verification scores for forecast-observation pairs.

All scores are built from sums and moments that are partially aggregated before the shuffle, so the
low cardinality of model and lead day does not concentrate the pairs in a few tasks.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verigrid.functions.bands import band_index
from verigrid.functions.dates import date_literal
from verigrid.functions.geodesy import area_weight
from verigrid.functions.values import (
    ColumnOrName,
    square,
    round_for_comparison,
    weighted_mean,
)
from verigrid.operators.forecasts import recent_runs_window
from verigrid.operators.summaries import unpivot_variables
from verigrid.settings import FIELD_KEY, MAPPED_VARIABLES, SCORED_VARIABLES, WET_DAY_MM

LEAD_KEYS = ("model", "forecast_day")

# Variances and mean squared errors below this threshold are treated as zero.
_EPSILON = 1e-12


def root_mean_square(error: ColumnOrName) -> Column:
    return F.sqrt(F.avg(square(error)))


def is_wet(precipitation: ColumnOrName) -> Column:
    return round_for_comparison(precipitation) >= WET_DAY_MM


def lead_scores(pairs: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE by model, variable and lead day."""
    grouped_errors = unpivot_variables(pairs, SCORED_VARIABLES).groupBy(
        "model", "variable", "forecast_day"
    )
    return grouped_errors.agg(
        *_count_bias_mae(), root_mean_square("error").alias("rmse")
    )


def site_scores(pairs: DataFrame, site_groups: DataFrame) -> DataFrame:
    """Compute the `lead_scores` metrics, weighting each station by 1 / the number of stations at its site."""
    weight = 1 / F.col("group_size")
    errors = unpivot_variables(pairs.join(site_groups, "station"), SCORED_VARIABLES)
    return errors.groupBy("model", "variable", "forecast_day").agg(
        F.count("*").alias("n_pairs"),
        F.sum(weight).alias("total_weight"),
        weighted_mean("error", weight).alias("bias"),
        weighted_mean(F.abs("error"), weight).alias("mae"),
        F.sqrt(weighted_mean(square("error"), weight)).alias("rmse"),
    )


def ensemble_scores(pairs: DataFrame, lag_hours: int) -> DataFrame:
    """Compute temperature scores for single runs and for time-lagged ensembles going back `lag_hours`.

    `crps`, the continuous ranked probability score (Hersbach 2000), is comparable to `run_mae`. A
    `spread` well below `ensemble_rmse` indicates an underdispersed ensemble.
    """
    ensemble_window = recent_runs_window(
        ["station", "forecast_date", "model"], lag_hours
    )
    ensembles = unpivot_variables(pairs, ["tmax"]).select(
        *LEAD_KEYS,
        "error",
        F.avg("error").over(ensemble_window).alias("mean_error"),
        F.var_pop("error").over(ensemble_window).alias("variance"),
        F.sort_array(F.collect_list("error").over(ensemble_window)).alias("errors"),
    )
    # Members are sorted ascending, so their mean pairwise distance can be computed without enumerating pairs.
    n_members = F.size("errors")
    crps_terms = F.transform(
        "errors",
        lambda error, rank: F.abs(error)
        - error * (2 * rank + 1 - n_members) / n_members,
    )
    return ensembles.groupBy(*LEAD_KEYS).agg(
        F.count("*").alias("n_pairs"),
        F.avg(F.abs("error")).alias("run_mae"),
        F.avg(
            F.aggregate(crps_terms, F.lit(0.0), lambda acc, x: acc + x) / n_members
        ).alias("crps"),
        root_mean_square("error").alias("run_rmse"),
        root_mean_square("mean_error").alias("ensemble_rmse"),
        F.sqrt(F.avg("variance")).alias("spread"),
    )


def error_quantiles(pairs: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Approximate the 5th, 50th and 95th error percentiles, with ranks accurate to `relative_error`."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    percentiles = F.percentile_approx(
        "error", list(probabilities.values()), round(1 / relative_error)
    )
    grouped_errors = unpivot_variables(pairs, SCORED_VARIABLES).groupBy(
        "model", "variable", "forecast_day"
    )
    percentile_columns = (
        percentiles[i].alias(name) for i, name in enumerate(probabilities)
    )
    return grouped_errors.agg(F.count("*").alias("n_pairs"), *percentile_columns)


def worst_stations(pairs: DataFrame, top_n: int, min_pairs: int) -> DataFrame:
    """Return the `top_n` stations with the highest MAE for each model and variable.

    Spark pushes the rank limit on `place` down into each task before the shuffle.
    """
    rank_window = Window.partitionBy("model", "variable").orderBy(
        round_for_comparison("mae").desc(), "station"
    )
    return (
        unpivot_variables(pairs, MAPPED_VARIABLES)
        .groupBy("model", "variable", "station")
        .agg(*_count_bias_mae())
        .where(F.col("n_pairs") >= min_pairs)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("model", "variable", "place", "station", "n_pairs", "bias", "mae")
    )


def rolling_trend(pairs: DataFrame) -> DataFrame:
    """Compute temperature errors for each date and over a trailing window of seven calendar days."""
    daily_scores = (
        unpivot_variables(pairs, ["tmax"])
        .groupBy(*LEAD_KEYS, "forecast_date")
        .agg(*_count_bias_mae())
        .withColumn("day_number", F.unix_date("forecast_date"))
    )
    window_7d = (
        Window.partitionBy(*LEAD_KEYS)
        .orderBy("day_number")
        .rangeBetween(-6, Window.currentRow)
    )
    n_pairs_7d = F.sum("n_pairs").over(window_7d)
    rolling_columns = (
        (F.sum(F.col(name) * F.col("n_pairs")).over(window_7d) / n_pairs_7d).alias(
            f"{name}_7d"
        )
        for name in ("bias", "mae")
    )
    daily_columns = ("forecast_date", "n_pairs", "mae")
    return daily_scores.select(
        *LEAD_KEYS, *daily_columns, n_pairs_7d.alias("n_pairs_7d"), *rolling_columns
    )


def state_scores(summary: DataFrame, station_states: DataFrame) -> DataFrame:
    """Average the window errors by model, horizon and state. A station in two states counts in both."""
    score_columns = (
        F.avg(error_fn(f"{name}_error")).alias(f"{name}_{score}")
        for name in MAPPED_VARIABLES
        for score, error_fn in (("bias", F.col), ("mae", F.abs))
    )
    return (
        summary.join(station_states.select("station", "region_id", "state"), "station")
        .groupBy("model", "horizon", "region_id", "state")
        .agg(
            F.count_distinct("station").alias("n_stations"),
            F.count("*").alias("n_summaries"),
            *score_columns,
        )
    )


def area_scores(surfaces: DataFrame, mask: DataFrame) -> DataFrame:
    """Compute area-weighted bias and MAE of the gridded errors for each state."""
    score_columns = (
        weighted_mean(error_fn(f"{name}_error"), area_weight()).alias(f"{name}_{score}")
        for name in MAPPED_VARIABLES
        for score, error_fn in (("bias", F.col), ("mae", F.abs))
    )
    return (
        surfaces.join(mask.select("iy", "ix", "region_id"), ["iy", "ix"])
        .groupBy("model", "horizon", "region_id")
        .agg(F.count("*").alias("n_nodes"), *score_columns)
    )


def climatology_skill(
    pairs: DataFrame, daily_obs: DataFrame, first_date: date
) -> DataFrame:
    """Compute temperature skill against a day-of-year climatology built from prior years only."""
    prior_years_window = (
        Window.partitionBy("station", F.dayofyear("obs_date"))
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baselines = daily_obs.select(
        "station",
        F.col("obs_date").alias("forecast_date"),
        F.avg("tmax").over(prior_years_window).alias("baseline"),
    ).where(
        F.isnotnull("baseline") & (F.col("forecast_date") >= date_literal(first_date))
    )
    forecast_anomaly = F.expr("forecast - baseline")
    observed_anomaly = F.expr("observed - baseline")
    model_mse = F.avg(square("error"))
    baseline_mse = F.avg(square(observed_anomaly))
    variances = F.var_pop(forecast_anomaly), F.var_pop(observed_anomaly)
    correlation = F.try_divide(
        F.covar_pop(forecast_anomaly, observed_anomaly),
        F.sqrt(variances[0] * variances[1]),
    )
    skill = 1 - F.try_divide(model_mse, baseline_mse)
    return (
        unpivot_variables(pairs, ["tmax"])
        .join(baselines, ["station", "forecast_date"])
        .groupBy(*LEAD_KEYS)
        .agg(
            F.count("*").alias("n_pairs"),
            model_mse.alias("model_mse"),
            baseline_mse.alias("baseline_mse"),
            F.when(baseline_mse >= _EPSILON, skill).alias("skill"),
            F.when(F.least(*variances) >= _EPSILON, correlation).alias(
                "anomaly_correlation"
            ),
        )
    )


def persistence_skill(
    pairs: DataFrame, tmax_obs: DataFrame, first_run_date: date, last_run_date: date
) -> DataFrame:
    """Compute temperature skill against a persistence baseline, the latest observation before the run date.

    The as-of join is implemented as an equi-join: each observation is exploded to the run dates for which
    it is the latest, and all history before the first run is aggregated to one row per station before the
    shuffle. If `tmax_obs` has several values for a station and date, the highest is used.
    """
    usable_from = F.greatest(F.date_add("obs_date", 1), F.lit(first_run_date)).alias(
        "usable_from"
    )
    next_usable_from = F.lead("usable_from").over(
        Window.partitionBy("station").orderBy("usable_from")
    )
    latest_obs = F.max(F.struct("obs_date", "tmax"))
    baselines = (
        tmax_obs.where(F.col("obs_date") < last_run_date)
        .groupBy("station", usable_from)
        .agg(latest_obs.obs_date.alias("obs_date"), latest_obs.tmax.alias("baseline"))
        .withColumn(
            "usable_to",
            F.coalesce(F.date_sub(next_usable_from, 1), F.lit(last_run_date)),
        )
        .withColumn("run_date", F.explode(F.sequence("usable_from", "usable_to")))
    )
    model_mae = F.avg(F.abs("error"))
    baseline_mae = F.avg(F.abs(F.expr("baseline - observed")))
    return (
        unpivot_variables(pairs.where("forecast_day >= 0"), ["tmax"])
        .withColumn("run_date", F.to_date("run_datetime"))
        .join(baselines, ["station", "run_date"])
        .groupBy(*LEAD_KEYS)
        .agg(
            F.count("*").alias("n_pairs"),
            model_mae.alias("model_mae"),
            baseline_mae.alias("baseline_mae"),
            (1 - F.try_divide(model_mae, baseline_mae)).alias("skill"),
            F.avg(F.datediff("run_date", "obs_date")).alias("mean_age_days"),
        )
    )


def rain_contingency(pairs: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Build a daily precipitation contingency table for each of the ascending `thresholds`.

    Pairs are pre-aggregated by forecast and observed band, so only the counts are exploded per threshold.
    """
    band_columns = (
        band_index(round_for_comparison(name), thresholds).alias(name)
        for name in ("forecast", "observed")
    )
    band_counts = (
        unpivot_variables(pairs, ["precipitation"])
        .groupBy(*LEAD_KEYS, *band_columns)
        .count()
    )
    forecast_event = F.expr("forecast > place")
    observed_event = F.expr("observed > place")
    outcomes = {
        "hits": forecast_event & observed_event,
        "misses": ~forecast_event & observed_event,
        "false_alarms": forecast_event & ~observed_event,
        "correct_negatives": ~forecast_event & ~observed_event,
    }
    contingency_table = (
        band_counts.select(
            "*", F.posexplode(F.lit(list(thresholds))).alias("place", "threshold_mm")
        )
        .groupBy(*LEAD_KEYS, "threshold_mm")
        .agg(
            *(
                F.sum(F.col("count") * condition.cast("int")).alias(name)
                for name, condition in outcomes.items()
            )
        )
    )
    hits = F.col("hits")
    misses = F.col("misses")
    false_alarms = F.col("false_alarms")
    return contingency_table.withColumns(
        {
            "detection_rate": F.try_divide(hits, hits + misses),
            "false_alarm_ratio": F.try_divide(false_alarms, hits + false_alarms),
            "threat_score": F.try_divide(hits, hits + misses + false_alarms),
        }
    )


def fractions_skill(pairs: DataFrame, box_degrees: Sequence[int]) -> DataFrame:
    """Compute the wet-day fractions skill score (Roberts and Lean 2008) for box sizes in whole degrees.

    Pairs are aggregated once into one-degree boxes, which are then rolled up into the larger sizes.
    """
    axes = ("longitude", "latitude")
    one_degree_counts = (
        unpivot_variables(pairs, ["precipitation"])
        .groupBy(
            *FIELD_KEY, "forecast_day", *(F.floor(axis).alias(axis) for axis in axes)
        )
        .agg(
            F.count("*").alias("n_pairs"),
            *(
                F.count_if(is_wet(name)).alias(name)
                for name in ("forecast", "observed")
            ),
        )
    )
    box_keys = (F.floor(F.col(axis) / F.col("box_degrees")) for axis in axes)
    wet_fractions = (
        one_degree_counts.withColumn("box_degrees", F.explode(F.lit(list(box_degrees))))
        .groupBy(*FIELD_KEY, "forecast_day", "box_degrees", *box_keys)
        .agg(
            *(
                (F.sum(name) / F.sum("n_pairs")).alias(name)
                for name in ("forecast", "observed")
            )
        )
    )
    squared_error_sum = F.sum(square(F.expr("forecast - observed")))
    reference_error_sum = F.sum(square("forecast") + square("observed"))
    return wet_fractions.groupBy(*LEAD_KEYS, "box_degrees").agg(
        F.count("*").alias("n_boxes"),
        (1 - F.try_divide(squared_error_sum, reference_error_sum)).alias("fss"),
    )


def _count_bias_mae() -> tuple[Column, Column, Column]:
    return (
        F.count("*").alias("n_pairs"),
        F.avg("error").alias("bias"),
        F.avg(F.abs("error")).alias("mae"),
    )
