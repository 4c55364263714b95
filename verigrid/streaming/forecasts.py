"""Streaming jobs that ingest forecast model runs and pair them with station reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.operators.axes import (
    AXIS_VALUE_KEYS,
    RunAxes,
    axis_date,
    distinct_axis_values,
)
from verigrid.operators.forecasts import MEASURES, TARGET_KEYS, normalize_units
from verigrid.operators.observations import STATION_DAY_KEYS
from verigrid.operators.sampling import pair_with_forecasts
from verigrid.operators.summaries import with_errors
from verigrid.plans.workspace import Inputs, OutputTables
from verigrid.runtime import materialize_with_count, run_concurrently
from verigrid.settings import CELL_KEY, PAIR_KEY, RUN_KEY
from verigrid.sources import schemas
from verigrid.sources.folders import (
    BY_FORECAST_DATE,
    BY_OBSERVED_MONTH,
    BY_RUN_DATE,
    BY_RUN_MONTH,
)
from verigrid.sources.locations import DataSource
from verigrid.streaming.arrivals import (
    FILES_PER_BATCH,
    commit_batch_once,
    for_each_batch,
    merge_batch_once,
    read_input_stream,
)
from verigrid.streaming.observations import merge_daily_observations


def stream_latest_forecast(
    spark: SparkSession,
    data: DataSource,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the `latest_forecast` table with the latest run's row for each model, date and grid node."""
    latest_table = OutputTables(spark, output).keyed(
        "latest_forecast", TARGET_KEYS, BY_FORECAST_DATE
    )

    def get_latest_forecasts(cells_df: DataFrame) -> DataFrame:
        return cells_df.groupBy(*TARGET_KEYS).agg(
            F.max("run_datetime").alias("run_datetime"),
            *(F.max_by(name, "run_datetime").alias(name) for name in MEASURES),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_once(
            latest_table, batch_id, get_latest_forecasts(batch_df), get_latest_forecasts
        )

    return for_each_batch(
        _read_forecast_stream(spark, data, files_per_batch), process_batch, latest_table
    )


def stream_forecast_pairing(
    spark: SparkSession,
    data: DataSource,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the `pair_errors` table, pairing forecast runs and observations as either arrives.

    New data for a run can change the nearest grid node, so all pairs for that run are recomputed. A
    new report updates the pairs for its station and date. Other pairs are unchanged.
    """
    state = _PairingState(OutputTables(spark, output), Inputs(spark, data).located())
    stream_df = read_input_stream(
        spark, data, schemas.REPORTS_SCHEMA, files_per_batch
    ).unionByName(
        _read_forecast_stream(spark, data, files_per_batch), allowMissingColumns=True
    )
    return for_each_batch(stream_df, state.apply, state.errors)


class _PairingState:
    """Persisted forecast errors and the daily observations, grid cells and run axes they are derived from."""

    def __init__(self, outputs: OutputTables, stations: DataFrame):
        self.stations, self.n_stations = materialize_with_count(stations)
        self.days = outputs.keyed(
            "paired_days", STATION_DAY_KEYS, BY_OBSERVED_MONTH, bulk=True
        )
        self.cells = outputs.keyed(
            "paired_cells", CELL_KEY, BY_RUN_DATE, bulk=True, keeps_changes=False
        )
        self.axes = outputs.keyed("paired_axes", AXIS_VALUE_KEYS, BY_RUN_MONTH)
        self.errors = outputs.keyed(
            "pair_errors", PAIR_KEY, BY_FORECAST_DATE, bulk=True, keeps_changes=False
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of forecasts (non-null `model`) and reports (null `model`)."""
        reports_df = batch_df.where(F.isnull("model"))
        forecasts_df = batch_df.where(F.isnotnull("model"))

        def merge_runs() -> DataFrame:
            commit_batch_once(
                self.cells, batch_id, lambda: forecasts_df.select(*CELL_KEY, *MEASURES)
            )
            return self.axes.matching(
                commit_batch_once(
                    self.axes, batch_id, lambda: distinct_axis_values(forecasts_df)
                ),
                RUN_KEY,
            )

        changed_days_df, changed_runs_df = run_concurrently(
            batch_df.sparkSession,
            lambda: merge_daily_observations(self.days, reports_df, batch_id),
            merge_runs,
        )
        commit_batch_once(
            self.errors,
            batch_id,
            lambda: self._revise(changed_days_df, changed_runs_df),
        )

    def _revise(
        self, changed_days_df: DataFrame, changed_runs_df: DataFrame
    ) -> DataFrame:
        """Recompute all pairs for changed runs, plus the other runs' pairs for changed station-days."""
        forecast_dates_df = changed_runs_df.select(
            axis_date().alias("obs_date")
        ).dropna()
        updated_pairs_df = self._pair(
            self.days.read(forecast_dates_df), changed_runs_df
        )
        if not self.errors.exists():
            return updated_pairs_df
        (dates_json,) = changed_days_df.agg(
            F.to_json(F.collect_set("obs_date"))
        ).first()
        is_needed = F.coalesce(
            F.array_contains(
                F.from_json(F.lit(dates_json), "array<date>"), axis_date()
            ),
            F.lit(True),
        )
        other_runs_df = (
            self.axes.read()
            .join(changed_runs_df.where("axis = 'run'"), list(RUN_KEY), "left_anti")
            .where(is_needed)
        )
        other_runs_df = other_runs_df.join(
            other_runs_df.where(axis_date().isNotNull()).select(*RUN_KEY),
            list(RUN_KEY),
            "left_semi",
        )
        return updated_pairs_df.unionByName(self._pair(changed_days_df, other_runs_df))

    def _pair(self, days: DataFrame, runs: DataFrame) -> DataFrame:
        axes = RunAxes.measure(runs)
        days = days.where(axes.covers("obs_date"))
        cells_df = self.cells.read(axes.runs()).where(axes.covers("forecast_date"))
        cells_df = cells_df.join(axes.runs(), list(RUN_KEY), "left_semi")
        pairs_df = pair_with_forecasts(
            days, self.stations, self.n_stations, cells_df, axes
        )
        return with_errors(pairs_df).select(
            *PAIR_KEY, "forecast_day", "tmax_error", "precipitation_error"
        )


def _read_forecast_stream(
    spark: SparkSession, data: DataSource, files_per_batch: int
) -> DataFrame:
    streams = (
        normalize_units(
            read_input_stream(spark, data, table_schema, files_per_batch), model
        )
        for model, table_schema in schemas.FORECAST_SCHEMAS.items()
    )
    return reduce(DataFrame.unionByName, streams)
