"""Jobs that produce station-level forecast samples, forecast-observation pairs and lead-window summaries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.functions.dates import starts_at_midnight
from verigrid.operators import products, sampling
from verigrid.operators.forecasts import MODEL_VALUES, SAMPLED_NODE_KEYS
from verigrid.operators.summaries import Support, unpivot_variables
from verigrid.plans import study
from verigrid.plans.pairing import Pairing, end_date_summary
from verigrid.plans.workspace import Inputs
from verigrid.settings import COUNTRY, HORIZONS, MAPPED_VARIABLES, PAIR_KEY
from verigrid.sources.locations import DataSource


def sample_models_at_stations(spark: SparkSession, data: DataSource) -> DataFrame:
    """Sample every run of both models at the grid node nearest to each located station."""
    samples_df = Pairing.of(Inputs(spark, data)).samples()
    return samples_df.select(
        *PAIR_KEY, "forecast_day", *SAMPLED_NODE_KEYS, *MODEL_VALUES
    )


def bilinear_sample_at_stations(spark: SparkSession, data: DataSource) -> DataFrame:
    """Sample the models at stations by bilinear interpolation of the surrounding grid nodes."""
    pairing = Pairing.of(Inputs(spark, data))
    return sampling.sample_bilinear(pairing.stations, pairing.forecasts, pairing.axes)


def forecast_obs_pairs(spark: SparkSession, data: DataSource) -> DataFrame:
    """Join each station forecast to that day's observation to build the base table for all scores."""
    return Pairing.of(Inputs(spark, data)).pairs()


def station_window_summary(
    spark: SparkSession, data: DataSource, *, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute temperature and precipitation errors by run, station and lead window."""
    return Pairing.of(Inputs(spark, data)).summary(horizons)


def fixed_end_station_summary(
    spark: SparkSession,
    data: DataSource,
    *,
    analysis_date: date = study.ANALYSIS_DATE,
    horizons: Sequence[int] = HORIZONS,
    station_files: str | None = None,
) -> DataFrame:
    """Compare forecasts with different horizons that end on `analysis_date`, at the stations in the CSV export.

    Each horizon uses the run that started that many days before the analysis date.
    """
    return end_date_summary(Inputs(spark, data), analysis_date, horizons, station_files)


def mercator_support_points(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the station support points for each surface, with their values and projected coordinates."""
    return Support.of(station_window_summary(spark, data)).points.drop("error")


def station_error_bands(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count each run's station errors by map band, with the precipitation scale derived from the data."""
    return products.station_band_counts(station_window_summary(spark, data))


def product_catalog(spark: SparkSession, data: DataSource) -> DataFrame:
    """List every product available from the archive's 00:00 runs, with its name, title and stations."""
    inputs = Inputs(spark, data)
    points_df = unpivot_variables(
        Pairing.of(inputs, inputs.runs().where(starts_at_midnight())).summary(),
        MAPPED_VARIABLES,
    )
    return products.catalog(points_df, F.to_date("run_datetime"), F.lit(COUNTRY.code))
