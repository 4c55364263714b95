"""Jobs that fit calibration models to historical errors and apply them to later forecasts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.operators import calibration
from verigrid.operators.scores import is_wet
from verigrid.plans import study
from verigrid.plans.pairing import Pairing
from verigrid.plans.pairs import forecast_obs_pairs
from verigrid.plans.workspace import Inputs, OutputTables
from verigrid.runtime import materialize
from verigrid.settings import PAIR_KEY
from verigrid.sources.locations import DataSource


def adaptive_bias_correction(
    spark: SparkSession, data: DataSource, *, weight: float = 0.1
) -> DataFrame:
    """Correct each temperature forecast by a decaying average of the errors known before its run."""
    pairing = Pairing.of(Inputs(spark, data))
    return calibration.correct_with_decaying_bias(
        pairing.pairs(), weight, pairing.n_stations * pairing.axes.n_fields
    )


def tmax_correction_model(
    spark: SparkSession,
    data: DataSource,
    *,
    test_from: date = study.TEST_FROM,
    output: str | None = None,
) -> DataFrame:
    """Fit per-station temperature bias on pairs before `test_from` and correct those on or after it.

    The fitted model is written to `tmax_station_bias` and `tmax_lead_slopes`.
    """
    train_df, test_df = _train_test_split(
        forecast_obs_pairs(spark, data), "tmax", test_from
    )
    outputs = OutputTables(spark, output)
    (bias_df,) = outputs.publish(
        tmax_station_bias=calibration.fit_station_bias(train_df)
    )
    (slopes_df,) = outputs.publish(
        tmax_lead_slopes=calibration.fit_lead_slopes(train_df, bias_df)
    )
    return calibration.correct_tmax(test_df, bias_df, slopes_df).drop("forecast_day")


def rain_probability_model(
    spark: SparkSession,
    data: DataSource,
    *,
    test_from: date = study.TEST_FROM,
    output: str | None = None,
) -> DataFrame:
    """Fit wet-day probability from forecast rain on pairs before `test_from` and score those on or after it.

    The fitted model is written to the `rain_probability` table.
    """
    train_df, test_df = _train_test_split(
        forecast_obs_pairs(spark, data), "precipitation", test_from
    )
    fitted_df = calibration.fit_rain_probability(train_df)
    (probabilities_df,) = OutputTables(spark, output).publish(
        rain_probability=fitted_df
    )
    scored_df = calibration.predict_rain_probability(test_df, probabilities_df)
    return scored_df.select(
        *PAIR_KEY, is_wet("precipitation").alias("observed_wet"), "probability"
    )


def calibrate_run(
    spark: SparkSession, data: DataSource, *, run: datetime, models_folder: str
) -> DataFrame:
    """Predict corrected temperatures and rain probabilities for a new run using the two saved models.

    Requires no observations or training.
    """
    inputs = Inputs(spark, data)
    model_tables = OutputTables(spark, models_folder)
    samples_df = Pairing.of(inputs, inputs.runs(runs=[run])).samples()
    bias_df, slopes_df, probabilities_df = (
        model_tables.table(name).read()
        for name in ("tmax_station_bias", "tmax_lead_slopes", "rain_probability")
    )
    scored_df = calibration.predict_rain_probability(
        calibration.correct_tmax(samples_df, bias_df, slopes_df), probabilities_df
    )
    probability = F.when(F.isnotnull("model_precipitation"), F.col("probability"))
    return scored_df.select(
        *PAIR_KEY, "corrected_tmax", probability.alias("probability")
    )


def _train_test_split(
    pairs: DataFrame, variable: str, test_from: date
) -> tuple[DataFrame, DataFrame]:
    """Split pairs with a forecast for `variable` into train (before `test_from`) and test (on or after) sets."""
    forecast_column = f"model_{variable}"
    valid_df = materialize(
        pairs.select(*PAIR_KEY, "forecast_day", variable, forecast_column).dropna(
            subset=forecast_column
        )
    )
    is_test = F.col("forecast_date") >= test_from
    return valid_df.where(~is_test), valid_df.where(is_test)
