"""Shared verification steps that build forecast-observation pairs and support points from the input tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.functions.dates import days_of_year, forecast_day, run_start
from verigrid.operators import sampling
from verigrid.operators.archive import Runs
from verigrid.operators.axes import RunAxes
from verigrid.operators.forecasts import MODEL_VALUES
from verigrid.operators.grid import Grid
from verigrid.operators.observations import daily_with_climatology
from verigrid.operators.registry import station_positions
from verigrid.operators.summaries import Support, summarize_windows, build_sweep_groups
from verigrid.plans.workspace import Inputs
from verigrid.runtime import materialize_with_count, run_concurrently
from verigrid.settings import HORIZONS, MODELS, PAIR_KEY
from verigrid.sources import station_csv

T = TypeVar("T")


@dataclass(frozen=True)
class Pairing:
    """Forecasts and located stations prepared for joining; the basis of all verification scores.

    Setup computes the run axes and the station count. Their sizes determine what is broadcast,
    and the forecast dates are used to filter the reports scan.
    """

    inputs: Inputs
    forecasts: DataFrame
    axes: RunAxes
    stations: DataFrame
    n_stations: int

    @classmethod
    def of(
        cls,
        inputs: Inputs,
        runs: Runs | None = None,
        positions_df: DataFrame | None = None,
    ) -> "Pairing":
        """Create a pairing for the given runs and stations, defaulting to all runs and the station registry."""

        def load_cells_and_axes() -> tuple[DataFrame, RunAxes]:
            selected_runs = runs or inputs.runs()
            return selected_runs.cells, selected_runs.axes()

        (forecasts_df, axes), (stations_df, n_stations) = run_concurrently(
            inputs.spark,
            load_cells_and_axes,
            lambda: materialize_with_count(inputs.located(positions_df)),
        )
        return cls(inputs, forecasts_df, axes, stations_df, n_stations)

    def until(self, end_date: date) -> "Pairing":
        """Return a copy that only pairs dates through `end_date`, to avoid reading later reports."""
        return replace(
            self, axes=replace(self.axes, last_date=min(self.axes.dates[1], end_date))
        )

    def samples(self) -> DataFrame:
        """Sample the forecasts at each station, including dates without observations."""
        cells_df = sampling.prune_cells_to_stations(
            self.forecasts, self.axes, self.stations, self.n_stations
        )
        return sampling.sample_nearest(self.stations, cells_df, self.axes)

    def pairs(
        self, leads: tuple[int, int | Column] | None = None, *extra_columns: str
    ) -> DataFrame:
        """Join each station forecast to the observation for the same date.

        `leads` is an inclusive range of forecast days; cells outside it are filtered out before the shuffle.
        `extra_columns` may include `n_reports`.
        """
        lead_filter = F.lit(True) if leads is None else forecast_day().between(*leads)
        daily_df = self._observed_days(lead_filter)
        cells_df = self.forecasts.where(lead_filter)
        pairs_df = sampling.pair_with_forecasts(
            daily_df, self.stations, self.n_stations, cells_df, self.axes
        )
        return pairs_df.where(lead_filter).select(
            *PAIR_KEY,
            "forecast_day",
            "longitude",
            "latitude",
            "tmax",
            "tmin",
            "precipitation",
            "clim_tmax",
            *MODEL_VALUES,
            *extra_columns,
        )

    def summary(
        self,
        horizons: Sequence[int] | Column = HORIZONS,
        first_day: int = 0,
        *sum_columns: str,
    ) -> DataFrame:
        """Aggregate each station's pairs over lead windows. `horizons` may be an array column derived from the run.

        `sum_columns` are additional columns of `pairs` to sum over each window.
        """
        horizons = horizons if isinstance(horizons, Column) else F.lit(list(horizons))
        pairs_df = self.pairs(
            (first_day, F.array_max(horizons)), *sum_columns, sampling.RUN_MONTH
        )
        return summarize_windows(
            pairs_df, horizons, first_day, sum_columns, [sampling.RUN_MONTH]
        )

    def _observed_days(self, lead_filter: Column) -> DataFrame:
        """Load the daily observations and climatology needed for the selected forecast fields."""
        if warehouse := self.inputs.warehouse:
            # Safe to collect: there is at most one value per calendar day.
            (dates,) = (
                self.axes.fields()
                .where(lead_filter)
                .agg(F.collect_set("forecast_date"))
                .first()
            )
            return warehouse.days_with_climatology(dates)
        first_date, last_date = self.axes.dates
        daily_df = daily_with_climatology(
            self.inputs.reports,
            days_of_year(first_date, last_date),
            last_date.year,
            "n_reports",
        )
        return daily_df.where(self.axes.covers("obs_date"))


def run_support(
    inputs: Inputs,
    run: date | datetime,
    horizons: Sequence[int],
    models: Sequence[str] = MODELS,
    first_day: int = 0,
) -> Support:
    """Build the support points for one run's surfaces."""
    # Day 0 of a run that starts after midnight is the following date.
    last_date = run_start(run).date() + timedelta(days=max(horizons, default=0) + 1)
    pairing = Pairing.of(inputs, inputs.runs(models, [run])).until(last_date)
    return Support.of(
        pairing.summary(horizons, first_day), build_sweep_groups(models, horizons)
    )


def end_date_summary(
    inputs: Inputs,
    analysis_date: date,
    horizons: Sequence[int],
    station_files: str | None,
) -> DataFrame:
    """For each horizon, summarize the run that many days before `analysis_date` at the stations in the CSV export."""
    runs = [analysis_date - timedelta(days=horizon) for horizon in horizons]
    stations_df, _ = station_csv.parse_lines(inputs.station_lines(station_files))
    pairing = Pairing.of(
        inputs, inputs.runs(runs=runs), station_positions(stations_df)
    ).until(analysis_date)
    return pairing.summary(F.array(F.datediff(F.lit(analysis_date), "run_datetime")))


def prepare_with_grid_mask(
    inputs: Inputs, grid: Grid, prepare: Callable[[], T], required: bool = False
) -> tuple[T, DataFrame]:
    """Prepare station values while concurrently materializing the grid mask shared by all of their surfaces."""
    prepared, (mask_df, n_nodes) = run_concurrently(
        inputs.spark, prepare, lambda: materialize_with_count(inputs.mask(grid))
    )
    if required and not n_nodes:
        raise ValueError(f"no node of {grid} lies in {inputs.country.name}")
    return prepared, mask_df
