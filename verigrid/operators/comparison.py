"""Comparison of GFS and ECMWF, restricted to the runs, stations and days that both models forecast."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verigrid.functions.values import square, round_for_comparison
from verigrid.operators.scores import root_mean_square
from verigrid.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    spread,
)
from verigrid.settings import MODELS


def match_model_pairs(pairs: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return one row per run, date, station and `variable` with non-null `observed`, `gfs` and `ecmwf` values."""
    variable_structs = [
        F.struct(
            F.lit(name).alias("variable"),
            F.max(name).alias("observed"),
            *(
                F.max(F.when(F.col("model") == model, F.col(f"model_{name}"))).alias(
                    model.lower()
                )
                for model in MODELS
            ),
        )
        for name in variables
    ]
    keys = ("run_datetime", "forecast_date", "forecast_day", "station")
    pivoted = pairs.groupBy(*keys).agg(F.array(*variable_structs).alias("sides"))
    return pivoted.select(*keys, F.inline("sides")).dropna()


def compare_models(matched: DataFrame) -> DataFrame:
    """Compute mean absolute errors, wins and ties by variable and lead day."""
    gfs_error = F.expr("abs(gfs - observed)")
    ecmwf_error = F.expr("abs(ecmwf - observed)")
    return matched.groupBy("variable", "forecast_day").agg(
        F.count("*").alias("n_matches"),
        F.avg(gfs_error).alias("gfs_mae"),
        F.avg(ecmwf_error).alias("ecmwf_mae"),
        F.count_if(
            round_for_comparison(gfs_error) < round_for_comparison(ecmwf_error)
        ).alias("gfs_wins"),
        F.count_if(
            round_for_comparison(gfs_error) > round_for_comparison(ecmwf_error)
        ).alias("ecmwf_wins"),
        F.count_if(
            round_for_comparison(gfs_error) == round_for_comparison(ecmwf_error)
        ).alias("n_ties"),
    )


def bootstrap_mae_difference(
    matched: DataFrame, n_resamples: int, seed: int = 0
) -> DataFrame:
    """Compute the mean daily MAE difference (GFS minus ECMWF) with its bootstrap standard error and 95% interval.

    Whole days are resampled because stations are correlated within a day. Each draw is a hash of
    the seed, lead day, row index and resample number, so reruns and task retries are deterministic.
    """
    lead_window = Window.partitionBy("forecast_day")
    daily_diffs, n_diffs = materialize_with_count(
        matched.groupBy("forecast_day", "forecast_date")
        .agg(F.expr("avg(abs(gfs - observed) - abs(ecmwf - observed))").alias("gap"))
        .select(
            "forecast_day",
            "gap",
            (F.row_number().over(lead_window.orderBy("forecast_date")) - 1).alias(
                "place"
            ),
            F.count("*").over(lead_window).alias("n_dates"),
            F.avg("gap").over(lead_window).alias("mean_gap"),
        )
    )
    keys = ("forecast_day", "n_dates", "mean_gap")
    sampled_index = F.pmod(
        F.xxhash64(F.lit(seed), "forecast_day", "place", "resample"), F.col("n_dates")
    )
    resample_means = (
        spread(daily_diffs.drop("gap"), "forecast_day", "place")
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(n_resamples))))
        .withColumn("place", sampled_index.cast("int"))
        .join(
            broadcast_if_small(
                daily_diffs.select("forecast_day", "place", "gap"), n_diffs
            ),
            ["forecast_day", "place"],
        )
        .groupBy(*keys, "resample")
        .agg(F.avg("gap").alias("gap"))
    )
    ci_bounds = F.percentile("gap", [0.025, 0.975])
    return resample_means.groupBy(*keys).agg(
        F.stddev_pop("gap").alias("standard_error"),
        ci_bounds[0].alias("gap_low"),
        ci_bounds[1].alias("gap_high"),
    )


def evaluate_ridge_blend(
    matched: DataFrame, test_start_date: date, l2_penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of observations on both models per lead day, and score it on later, held-out dates.

    The intercept is unpenalized, so the two weights have a closed-form solution from the training covariances.
    """
    matched = materialize(
        matched.select("forecast_day", "forecast_date", "observed", "gfs", "ecmwf")
    )
    is_test = F.col("forecast_date") >= test_start_date
    n_train = F.count("*")
    gfs_scatter, ecmwf_scatter = (
        F.var_pop(name) * n_train + l2_penalty for name in ("gfs", "ecmwf")
    )
    gfs_obs_scatter, ecmwf_obs_scatter = (
        F.covar_pop(name, "observed") * n_train for name in ("gfs", "ecmwf")
    )
    cross_scatter = F.covar_pop("gfs", "ecmwf") * n_train
    determinant = gfs_scatter * ecmwf_scatter - square(cross_scatter)
    gfs_weight = (
        gfs_obs_scatter * ecmwf_scatter - ecmwf_obs_scatter * cross_scatter
    ) / determinant
    ecmwf_weight = (
        ecmwf_obs_scatter * gfs_scatter - gfs_obs_scatter * cross_scatter
    ) / determinant
    intercept = (
        F.avg("observed") - gfs_weight * F.avg("gfs") - ecmwf_weight * F.avg("ecmwf")
    )
    weights, n_leads = materialize_with_count(
        matched.where(~is_test)
        .groupBy("forecast_day")
        .agg(
            n_train.alias("n_train"),
            intercept.alias("intercept"),
            gfs_weight.alias("gfs_weight"),
            ecmwf_weight.alias("ecmwf_weight"),
        )
    )
    rmse_exprs = {
        f"{name}_rmse": root_mean_square(F.col(name) - F.col("observed"))
        for name in ("blend", "gfs", "ecmwf")
    }
    scores = (
        matched.where(is_test)
        .join(broadcast_if_small(weights, n_leads), "forecast_day")
        .withColumn(
            "blend", F.expr("intercept + gfs_weight * gfs + ecmwf_weight * ecmwf")
        )
        .groupBy("forecast_day")
        .agg(
            F.count("*").alias("n_test"),
            *(rmse.alias(name) for name, rmse in rmse_exprs.items()),
        )
    )
    return weights.join(scores, "forecast_day", "left").select(
        "forecast_day",
        "n_train",
        F.zeroifnull("n_test").alias("n_test"),
        "intercept",
        "gfs_weight",
        "ecmwf_weight",
        *rmse_exprs,
    )
