"""Jobs that score the models over the whole archive.

Jobs that only need forecast-observation pairs accept `pairs`, the location of a saved `forecast_obs_pairs` result.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.functions.dates import days_of_year
from verigrid.operators import comparison, scores
from verigrid.operators.colocation import group_colocated_stations
from verigrid.operators.observations import get_usable_maxima
from verigrid.plans import study
from verigrid.plans.pairing import Pairing
from verigrid.plans.pairs import forecast_obs_pairs
from verigrid.plans.workspace import Inputs
from verigrid.runtime import (
    broadcast_if_small,
    materialize_with_count,
    releasing_stages,
    run_concurrently,
)
from verigrid.settings import PRECIPITATION_LEVELS, SCORED_VARIABLES
from verigrid.sources.locations import DataSource, Location, read_table


def scores_by_lead(
    spark: SparkSession, data: DataSource, *, pairs: Location | None = None
) -> DataFrame:
    """Compute each model's bias, MAE and RMSE by lead day."""
    return scores.lead_scores(_load_or_build_pairs(spark, data, pairs))


@releasing_stages
def site_weighted_scores(
    spark: SparkSession, data: DataSource, *, metres: float = 2000.0
) -> DataFrame:
    """Score each model by lead day, weighting each group of co-located stations as a single site."""
    inputs = Inputs(spark, data)
    pairing, station_groups = run_concurrently(
        spark,
        lambda: Pairing.of(inputs),
        lambda: group_colocated_stations(inputs.positions, metres),
    )
    return scores.site_scores(
        pairing.pairs(), broadcast_if_small(*materialize_with_count(station_groups))
    )


def lagged_ensemble_scores(
    spark: SparkSession,
    data: DataSource,
    *,
    lag_hours: int = 48,
    pairs: Location | None = None,
) -> DataFrame:
    """Compare the lagged ensemble with the latest run at the stations and check its spread calibration."""
    return scores.ensemble_scores(_load_or_build_pairs(spark, data, pairs), lag_hours)


def error_quantiles_approx(
    spark: SparkSession, data: DataSource, *, pairs: Location | None = None
) -> DataFrame:
    """Compute approximate median and tail quantiles of the errors by model and lead day."""
    return scores.error_quantiles(_load_or_build_pairs(spark, data, pairs))


def state_scorecard(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score each model by state and horizon."""
    inputs = Inputs(spark, data)
    return scores.state_scores(Pairing.of(inputs).summary(), inputs.station_states())


def worst_stations(
    spark: SparkSession,
    data: DataSource,
    *,
    n_places: int = 20,
    horizon: int = study.HORIZON,
    least_pairs: int = 10,
) -> DataFrame:
    """Return the stations with the largest errors for each model over lead days 0 to `horizon`."""
    pairs = Pairing.of(Inputs(spark, data)).pairs(leads=(0, horizon))
    return scores.worst_stations(pairs, n_places, least_pairs)


def rolling_score_trend(
    spark: SparkSession, data: DataSource, *, pairs: Location | None = None
) -> DataFrame:
    """Track each model's temperature error daily and over a rolling 7-day window to detect degradation."""
    return scores.rolling_trend(_load_or_build_pairs(spark, data, pairs))


def skill_against_climatology(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each model's skill by lead day against station climatology from prior years."""
    inputs = Inputs(spark, data)
    pairing = Pairing.of(inputs)
    first_date, last_date = pairing.axes.dates
    seasonal_obs = inputs.days.where(
        F.dayofyear("obs_date").isin(days_of_year(first_date, last_date))
    )
    return scores.climatology_skill(pairing.pairs(), seasonal_obs, first_date)


def skill_against_persistence(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each model's skill against a persistence baseline, the last observation before the run."""
    inputs = Inputs(spark, data)
    pairing = Pairing.of(inputs)
    run_date = F.to_date("run_datetime")
    first_run, last_run = pairing.axes.frame.agg(
        F.min(run_date), F.max(run_date)
    ).first()
    return scores.persistence_skill(
        pairing.pairs(), get_usable_maxima(inputs.reports), first_run, last_run
    )


def precipitation_contingency(
    spark: SparkSession,
    data: DataSource,
    *,
    thresholds: Sequence[int] = PRECIPITATION_LEVELS[1:],
    pairs: Location | None = None,
) -> DataFrame:
    """Count hits, misses and false alarms of daily precipitation per threshold (default: the map levels)."""
    return scores.rain_contingency(
        _load_or_build_pairs(spark, data, pairs), sorted(thresholds)
    )


def rain_fractions_skill(
    spark: SparkSession,
    data: DataSource,
    *,
    box_degrees: Sequence[int] = (1, 2, 4),
    pairs: Location | None = None,
) -> DataFrame:
    """Compute the fractions skill score of rain forecasts by spatial scale, tolerating small displacements."""
    return scores.fractions_skill(_load_or_build_pairs(spark, data, pairs), box_degrees)


def model_head_to_head(
    spark: SparkSession, data: DataSource, *, pairs: Location | None = None
) -> DataFrame:
    """Compare the two models on a matched sample of runs, stations and days."""
    matched = comparison.match_model_pairs(
        _load_or_build_pairs(spark, data, pairs), SCORED_VARIABLES
    )
    return comparison.compare_models(matched)


def model_gap_bootstrap(
    spark: SparkSession,
    data: DataSource,
    *,
    n_resamples: int = 4000,
    pairs: Location | None = None,
) -> DataFrame:
    """Bootstrap the difference in the models' temperature MAE to test its statistical significance."""
    matched = comparison.match_model_pairs(
        _load_or_build_pairs(spark, data, pairs), ["tmax"]
    )
    return comparison.bootstrap_mae_difference(matched, n_resamples)


def tmax_model_blend(
    spark: SparkSession,
    data: DataSource,
    *,
    test_from: date = study.TEST_FROM,
    pairs: Location | None = None,
) -> DataFrame:
    """Fit blend weights for the two models per lead day and evaluate them on a later test period."""
    return comparison.evaluate_ridge_blend(
        comparison.match_model_pairs(
            _load_or_build_pairs(spark, data, pairs), ["tmax"]
        ),
        test_from,
    )


def _load_or_build_pairs(
    spark: SparkSession, data: DataSource, stored: Location | None
) -> DataFrame:
    return read_table(spark, stored) if stored else forecast_obs_pairs(spark, data)
