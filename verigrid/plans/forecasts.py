"""Jobs that process forecast grids without observations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.functions.dates import run_literal
from verigrid.operators import forecasts
from verigrid.operators.archive import ForecastArchive, compute_run_checksums
from verigrid.operators.gap_fill import fill_gaps
from verigrid.operators.rain_areas import find_rain_areas
from verigrid.plans import study
from verigrid.plans.workspace import ARCHIVE_TABLE, Inputs, OutputTables
from verigrid.runtime import broadcast_if_small, materialize, releasing_stages
from verigrid.settings import HORIZONS, MODELS, RUN_KEY
from verigrid.sources.locations import DataSource


def load_gfs_run(
    spark: SparkSession, data: DataSource, *, run: datetime = study.RUN_DATETIME
) -> DataFrame:
    """Load one GFS run as a dense cube. Conflicting rows for a cell fail the job."""
    return forecasts.densify_runs(Inputs(spark, data).forecasts(["GFS"], [run])).drop(
        "model"
    )


def load_ecmwf_run(
    spark: SparkSession, data: DataSource, *, run: datetime = study.RUN_DATETIME
) -> DataFrame:
    """Load one ECMWF run as a dense cube with precipitation in mm. Conflicting rows for a cell fail the job."""
    return forecasts.densify_runs(Inputs(spark, data).forecasts(["ECMWF"], [run])).drop(
        "model"
    )


@releasing_stages
def forecast_archive(
    spark: SparkSession,
    data: DataSource,
    *,
    models: Sequence[str] = MODELS,
    runs: Sequence[datetime] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the given runs (default: all) into `forecast_archive` and return the full archive.

    The archive has normalized units and one row per cell, and is partitioned by model and run. Reloading a run
    overwrites only its partition. Other jobs read the archive and its stored axes if it is listed in their inputs.
    """
    archive = ForecastArchive(spark, OutputTables(spark, output).path(ARCHIVE_TABLE))
    archive.load(Inputs(spark, data).delivered(models, runs).cells)
    return archive.cells()


@releasing_stages
def refresh_forecast_archive(
    spark: SparkSession,
    data: DataSource,
    *,
    models: Sequence[str] = MODELS,
    first_run: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally refresh `forecast_archive` and return `n_rows` and `status` for each source run.

    Only runs that are `new`, or `changed` by late-arriving or corrected rows, are shuffled and written. The
    rest are `current`. Runs before `first_run` are not read, and runs deleted from the sources stay archived.
    """
    archive = ForecastArchive(spark, OutputTables(spark, output).path(ARCHIVE_TABLE))
    run_datetime = F.col("run_datetime")
    source_runs = Inputs(spark, data).delivered(models)
    if first_run:
        source_runs = source_runs.where(run_datetime >= run_literal(first_run))
    status_df = materialize(
        archive.with_status(compute_run_checksums(source_runs.cells)).drop("checksum")
    )
    pending_df = status_df.where("status <> 'current'").select(*RUN_KEY)
    n_pending, earliest_run = pending_df.agg(F.count("*"), F.min(run_datetime)).first()
    if n_pending:
        archive.load(
            source_runs.where(run_datetime >= run_literal(earliest_run))
            .among(broadcast_if_small(pending_df, n_pending))
            .cells
        )
    return status_df


def forecast_run_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Check for missing daily model runs and report the completeness of each cube."""
    return forecasts.audit_runs(Inputs(spark, data).delivered().cells)


def forecast_window_bands(
    spark: SparkSession, data: DataSource, *, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Bin mean maximum temperature and total precipitation into map bands on each model's native grid."""
    return forecasts.window_bands(Inputs(spark, data).forecasts(), horizons)


def run_to_run_change(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the change in each model's forecast for a date between consecutive runs."""
    return forecasts.run_to_run_changes(Inputs(spark, data).forecasts())


def lagged_ensemble(
    spark: SparkSession, data: DataSource, *, lag_hours: int = 48
) -> DataFrame:
    """Combine each run with the preceding runs into a time-lagged ensemble forecast and spread."""
    return forecasts.lagged_ensemble(Inputs(spark, data).forecasts(), lag_hours)


def model_difference_grid(spark: SparkSession, data: DataSource) -> DataFrame:
    """Regrid ECMWF to the GFS grid and compute GFS minus ECMWF."""
    inputs = Inputs(spark, data)
    return forecasts.model_differences(
        inputs.forecasts(["GFS"]), inputs.forecasts(["ECMWF"])
    )


def state_forecast_means(spark: SparkSession, data: DataSource) -> DataFrame:
    """Average every forecast field over each state's area."""
    inputs = Inputs(spark, data)
    return forecasts.state_means(inputs.forecasts(), inputs.states)


@releasing_stages
def forecast_rain_areas(
    spark: SparkSession, data: DataSource, *, threshold_mm: float = 10.0
) -> DataFrame:
    """Find connected areas of heavy rain in every forecast field, with their size, peak and centre."""
    runs = Inputs(spark, data).runs()
    return find_rain_areas(runs.cells, runs.axes(), threshold_mm)


def forecast_gap_fill(spark: SparkSession, data: DataSource) -> DataFrame:
    """Fill gaps in forecast temperature fields so that station samples have no missing values."""
    runs = Inputs(spark, data).runs()
    return fill_gaps(runs.cells, runs.axes())
