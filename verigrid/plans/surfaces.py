"""Jobs that fit, validate and backfill spline surfaces, plus alternative interpolation methods."""

from collections.abc import Sequence
from dataclasses import astuple, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verigrid.functions.dates import run_literal
from verigrid.operators import interpolation, variogram
from verigrid.operators.grid import Grid
from verigrid.operators.neighbours import node_neighbours
from verigrid.operators.splines import Splines
from verigrid.operators.summaries import POSITION_COLUMNS, Support, unpivot_variables
from verigrid.operators.surfaces import (
    damping_scores,
    fit_surfaces,
    grid_errors,
    grid_fitted,
)
from verigrid.plans import study
from verigrid.plans.pairing import Pairing, run_support, prepare_with_grid_mask
from verigrid.plans.workspace import Inputs, OutputTables
from verigrid.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    releasing_stages,
)
from verigrid.settings import HORIZONS, MAPPED_VARIABLES, MODELS, RUN_KEY
from verigrid.sources import files
from verigrid.sources.folders import BY_RUN_MONTH
from verigrid.sources.locations import DataSource

_ERROR_KEY_VALUES = {"model": MODELS, "variable": MAPPED_VARIABLES}
_ERROR_KEY = tuple(_ERROR_KEY_VALUES)
_ERROR_SURFACE_SCHEMA = (
    "model string, run_datetime timestamp_ntz, variable string, iy int, ix int, "
    "n_stations bigint, gridded_error double, horizon int, grid string"
)


@releasing_stages
def spline_station_fit(
    spark: SparkSession,
    data: DataSource,
    *,
    run: datetime = study.RUN_DATETIME,
    horizons: Sequence[int] = HORIZONS,
    output: str | None = None,
) -> DataFrame:
    """Fit a run's surfaces and return the actual and fitted values at each station.

    The surfaces are written to `spline_patches` for later evaluation by `grid_stored_surfaces`.
    """
    support = run_support(Inputs(spark, data), run, horizons)
    (patches,) = OutputTables(spark, output).publish(
        spline_patches=fit_surfaces(support).patches
    )
    fitted = Splines.from_patches(patches).at_stations(
        support.points.drop("longitude", "latitude", "error")
    )
    value_columns = ("observed", "forecast", "observed_fit", "forecast_fit")
    return fitted.select("model", "horizon", "variable", "station", *value_columns)


def grid_stored_surfaces(
    spark: SparkSession, data: DataSource, *, fitted_folder: str, grid: Grid = Grid()
) -> DataFrame:
    """Evaluate the surfaces saved by `spline_station_fit` on any grid without refitting."""
    splines = Splines.from_patches(
        OutputTables(spark, fitted_folder).table("spline_patches").read()
    )
    return grid_fitted(splines, grid, Inputs(spark, data).mask(grid))


@releasing_stages
def spline_damping_validation(
    spark: SparkSession,
    data: DataSource,
    *,
    model: str = "GFS",
    run: datetime = study.RUN_DATETIME,
    horizon: int = study.HORIZON,
    exponents: Sequence[int] = (-9, -6, -3, 0),
    n_folds: int = 5,
) -> DataFrame:
    """Tune the damping (a power of ten) by cross-validating observed surfaces on held-out stations."""
    support = run_support(Inputs(spark, data), run, [horizon], [model])
    return damping_scores(support, exponents, n_folds)


@releasing_stages
def backfill_error_surfaces(
    spark: SparkSession,
    data: DataSource,
    *,
    first_run: datetime | None = None,
    last_run: datetime | None = None,
    horizon: int = study.HORIZON,
    grid: Grid = Grid(),
    stride: int = 5,
    runs_per_step: int = 100,
    output: str | None = None,
) -> DataFrame:
    """Backfill gridded errors for a range of runs (default: all) on every `stride`-th node.

    Runs are processed in batches and written to `error_surfaces`, partitioned by horizon, grid, model and run.
    After each batch, runs that produced surfaces are upserted into `finished_runs` with the count and checksum
    of their station errors. Later calls fit only runs that are new or whose errors have changed.
    """
    inputs = Inputs(spark, data)
    outputs = OutputTables(spark, output)
    config_columns = {
        "horizon": F.lit(horizon),
        "grid": F.lit("_".join(str(float(n)) for n in (*astuple(grid), stride))),
    }
    path = outputs.path("error_surfaces")
    key_columns = [*config_columns, *RUN_KEY]
    finished_runs = outputs.keyed("finished_runs", key_columns, BY_RUN_MONTH)
    in_range = F.col("run_datetime").between(
        run_literal(first_run or datetime.min), run_literal(last_run or datetime.max)
    )
    forecasts = inputs.runs().where(in_range)

    @releasing_stages
    def backfill_batch(batch_runs: DataFrame) -> DataFrame:
        """Fit a batch's new or changed runs and return the keys of all its runs that have surfaces."""
        run_bounds = batch_runs.agg(
            F.min("run_datetime"), F.max("run_datetime")
        ).first()
        batch_forecasts = forecasts.where(
            F.col("run_datetime").between(*map(run_literal, run_bounds))
        ).among(broadcast_if_small(batch_runs, runs_per_step * len(MODELS)))
        support = Support.of(Pairing.of(inputs, batch_forecasts).summary([horizon]))
        checksum = F.bit_xor(
            F.xxhash64("variable", *POSITION_COLUMNS, F.round("error", 6))
        ).alias("checksum")
        run_checksums = (
            support.points.withColumns(config_columns)
            .groupBy(key_columns)
            .agg(F.count("*").alias("n_points"), checksum)
        )
        run_checksums, n_pending = materialize_with_count(run_checksums)
        pending_runs = run_checksums
        if finished_runs.exists():
            pending_runs, n_pending = materialize_with_count(
                run_checksums.join(
                    finished_runs.read(run_checksums),
                    run_checksums.columns,
                    "left_anti",
                )
            )
        if n_pending:
            points = support.points.join(
                broadcast_if_small(pending_runs, n_pending), list(RUN_KEY), "left_semi"
            )
            surfaces = grid_errors(
                replace(support, points=points),
                grid,
                materialize(inputs.mask(grid, stride)),
            )
            files.overwrite_partitions(
                surfaces.withColumns(config_columns).hint("rebalance", *RUN_KEY),
                path,
                key_columns,
            )
            finished_runs.merge(pending_runs)
        return run_checksums.select(*RUN_KEY)

    run_number = F.row_number().over(
        Window.partitionBy("model").orderBy("run_datetime")
    )
    batches, metrics = materialize_with_metrics(
        forecasts.cells.select(*RUN_KEY)
        .distinct()
        .withColumn("step", F.ceil(run_number / runs_per_step)),
        n_steps=F.zeroifnull(F.max("step")),
        n_runs=F.count("*"),
    )
    batch_results = [
        backfill_batch(batches.where(F.col("step") == step + 1).select(*RUN_KEY))
        for step in range(metrics["n_steps"])
    ]
    surfaces = spark.createDataFrame([], _ERROR_SURFACE_SCHEMA)
    if batch_results and finished_runs.exists():
        fitted_runs = broadcast_if_small(
            reduce(DataFrame.union, batch_results), metrics["n_runs"]
        )
        matches_config = (F.col("horizon") == horizon) & (
            F.col("grid") == config_columns["grid"]
        )
        surfaces = (
            files.read_with_schema_of(surfaces, path)
            .where(in_range & matches_config)
            .join(fitted_runs, list(RUN_KEY), "left_semi")
        )
    return surfaces.drop(*config_columns)


@releasing_stages
def inverse_distance_error_grid(
    spark: SparkSession,
    data: DataSource,
    *,
    run: datetime = study.RUN_DATETIME,
    horizon: int = study.HORIZON,
    k: int = 8,
    grid: Grid = Grid(),
) -> DataFrame:
    """Grid errors by inverse distance weighting of the nearest stations; unlike a spline, it never overshoots."""
    inputs = Inputs(spark, data)
    errors, mask = prepare_with_grid_mask(
        inputs, grid, partial(_station_errors, inputs, run, horizon)
    )
    neighbours = node_neighbours(mask, grid, errors, k, _ERROR_KEY_VALUES)
    return interpolation.inverse_distance_weighting(
        neighbours, [*_ERROR_KEY, "iy", "ix"]
    )


@releasing_stages
def error_variogram(
    spark: SparkSession,
    data: DataSource,
    *,
    run: datetime = study.RUN_DATETIME,
    horizon: int = study.HORIZON,
) -> DataFrame:
    """Compute the empirical variogram of forecast errors over all station pairs."""
    errors = _station_errors(Inputs(spark, data), run, horizon)
    return variogram.empirical_variogram(errors, _ERROR_KEY)


@releasing_stages
def surface_uncertainty(
    spark: SparkSession,
    data: DataSource,
    *,
    run: datetime = study.RUN_DATETIME,
    horizon: int = study.HORIZON,
    k: int = 8,
    grid: Grid = Grid(),
    output: str | None = None,
) -> DataFrame:
    """Estimate the uncertainty at each node of a gridded error field by kriging.

    A variogram is fitted per model and variable and written to `variograms`.
    """
    inputs = Inputs(spark, data)
    errors, mask = prepare_with_grid_mask(
        inputs, grid, partial(_station_errors, inputs, run, horizon)
    )
    distance_bins = variogram.empirical_variogram(errors, _ERROR_KEY)
    (variograms,) = OutputTables(spark, output).publish(
        variograms=variogram.fit_variogram(distance_bins, _ERROR_KEY)
    )
    neighbours = node_neighbours(mask, grid, errors, k, _ERROR_KEY_VALUES)
    kriged = interpolation.krige(neighbours, [*_ERROR_KEY, "iy", "ix"], variograms)
    return grid.with_coordinates(kriged)


def _station_errors(inputs: Inputs, run: datetime, horizon: int) -> DataFrame:
    summary = Pairing.of(inputs, inputs.runs(runs=[run])).summary([horizon])
    return materialize(
        unpivot_variables(summary, MAPPED_VARIABLES).select(
            *_ERROR_KEY, *POSITION_COLUMNS, "error"
        )
    )
