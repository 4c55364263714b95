"""Verification jobs that build and publish gridded, banded maps from reports and model runs."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.functions.dates import days_ago
from verigrid.functions.labels import product_name
from verigrid.operators import products
from verigrid.operators.contours import contour_polygons
from verigrid.operators.grid import Grid
from verigrid.operators.scores import area_scores
from verigrid.operators.summaries import POSITION_COLUMNS, Support, build_sweep_groups
from verigrid.operators.surfaces import grid_surfaces
from verigrid.plans import study
from verigrid.plans.pairing import end_date_summary, run_support, prepare_with_grid_mask
from verigrid.plans.workspace import Inputs, OutputTables
from verigrid.runtime import broadcast_if_small, materialize, releasing_stages
from verigrid.settings import (
    CASE_KEY,
    COUNTRY,
    DAMPING,
    HORIZONS,
    MODELS,
    SETTLING_DAYS,
    Country,
)
from verigrid.sources.locations import DataSource


@releasing_stages
def publish_fixed_run(
    spark: SparkSession,
    data: DataSource,
    *,
    run_date: date | None = None,
    horizons: Sequence[int] = HORIZONS,
    country: Country = COUNTRY,
    grid: Grid = Grid(),
    damping: float = DAMPING,
    output: str | None = None,
) -> DataFrame:
    """Verify one run of both models (default: three days ago) and publish its maps.

    Writes forecast, observed and error products per model, variable and horizon to the `fields`,
    `stations` and `catalog` tables, which atomically replace this run's release in `products`.
    Returns the grid for every model and horizon. Fails if any of them has no stations, or if no
    grid node is inside the country.
    """
    inputs = Inputs(spark, data, country)
    run_date = run_date or days_ago(SETTLING_DAYS)
    support, mask = prepare_with_grid_mask(
        inputs, grid, partial(run_support, inputs, run_date, horizons), required=True
    )
    maps = _SurfaceMaps(support.require(MODELS, horizons), grid, mask, damping)
    _ProductRelease(country.code, "fixed_run", run_date).publish(
        OutputTables(spark, output), **maps.tables(run_date, country)
    )
    return maps.banded


@releasing_stages
def publish_fixed_end_date(
    spark: SparkSession,
    data: DataSource,
    *,
    analysis_date: date | None = None,
    horizons: Sequence[int] = HORIZONS,
    station_files: str | None = None,
    country: Country = COUNTRY,
    grid: Grid = Grid(),
    damping: float = DAMPING,
    output: str | None = None,
) -> DataFrame:
    """Verify forecasts with different horizons that end on the same date (default: three days ago).

    Stations are read from the CSV export. Products are published as in `publish_fixed_run`, but are
    labelled with the analysis date and replace only that date's release.
    """
    inputs = Inputs(spark, data, country)
    analysis_date = analysis_date or days_ago(SETTLING_DAYS)
    summarize = partial(
        end_date_summary, inputs, analysis_date, horizons, station_files
    )
    support, mask = prepare_with_grid_mask(
        inputs,
        grid,
        lambda: Support.of(summarize(), build_sweep_groups(MODELS, horizons)),
        required=True,
    )
    maps = _SurfaceMaps(support.require(MODELS, horizons), grid, mask, damping)
    release = _ProductRelease(country.code, "fixed_end_date", analysis_date)
    release.publish(OutputTables(spark, output), **maps.tables(analysis_date, country))
    return maps.banded


@releasing_stages
def product_legends(
    spark: SparkSession,
    data: DataSource,
    *,
    run_date: date = study.RUN_DATETIME.date(),
    horizons: Sequence[int] = HORIZONS,
    country: Country = COUNTRY,
    grid: Grid = Grid(),
    output: str | None = None,
) -> DataFrame:
    """Publish a run's maps with legends listing each band's bounds, unit and node count.

    The `legends` table is written alongside the tables of `publish_fixed_run`, and a rerun replaces
    only this run's release. No products are generated for a model and horizon without stations.
    """
    inputs = Inputs(spark, data, country)
    support, mask = prepare_with_grid_mask(
        inputs, grid, partial(run_support, inputs, run_date, horizons)
    )
    tables = _SurfaceMaps(support, grid, mask).tables(run_date, country)
    legends = materialize(products.legends(tables["catalog"], tables["fields"]))
    _ProductRelease(country.code, "fixed_run", run_date).publish(
        OutputTables(spark, output), **tables, legends=legends
    )
    return legends


def verify_fixed_run(spark: SparkSession, data: DataSource) -> DataFrame:
    """Verify and publish the study period's run."""
    return publish_fixed_run(spark, data, run_date=study.RUN_DATETIME.date())


def verify_fixed_end_date(spark: SparkSession, data: DataSource) -> DataFrame:
    """Verify and publish the forecasts that end on the study period's analysis date."""
    return publish_fixed_end_date(spark, data, analysis_date=study.ANALYSIS_DATE)


@releasing_stages
def grid_lead_window(
    spark: SparkSession,
    data: DataSource,
    *,
    model: str = "GFS",
    run: datetime = study.RUN_DATETIME,
    first_day: int = 0,
    last_day: int = study.HORIZON,
    country: Country = COUNTRY,
    grid: Grid = Grid(),
    damping: float = DAMPING,
    output: str | None = None,
) -> DataFrame:
    """Grid the observed and forecast surfaces for one model, run and lead window, clipped to the country.

    Writes each variable's stations to `support_stations`. Fails if the window has no pairs.
    """
    inputs = Inputs(spark, data, country)
    build_support = partial(run_support, inputs, run, [last_day], [model], first_day)
    support, mask = prepare_with_grid_mask(inputs, grid, build_support, required=True)
    stations = support.require([model], [last_day]).points.select(
        "variable", *POSITION_COLUMNS
    )
    OutputTables(spark, output).publish(support_stations=stations)
    surfaces = grid_surfaces(support, grid, mask, damping)
    return surfaces.drop(*CASE_KEY, "tmax_error", "precipitation_error")


def country_grid_mask(
    spark: SparkSession, data: DataSource, *, grid: Grid = Grid()
) -> DataFrame:
    """Return the verification grid nodes inside the country, each with its state."""
    return Inputs(spark, data).mask(grid)


@releasing_stages
def state_surface_errors(
    spark: SparkSession,
    data: DataSource,
    *,
    run: datetime = study.RUN_DATETIME,
    horizons: Sequence[int] = HORIZONS,
    grid: Grid = Grid(),
) -> DataFrame:
    """Average a run's gridded errors over each state's area, so dense station clusters do not dominate."""
    inputs = Inputs(spark, data)
    support, mask = prepare_with_grid_mask(
        inputs, grid, partial(run_support, inputs, run, horizons)
    )
    surfaces = grid_surfaces(support, grid, mask)
    return area_scores(surfaces, broadcast_if_small(mask, grid.size))


@releasing_stages
def map_contour_polygons(
    spark: SparkSession,
    data: DataSource,
    *,
    run: datetime = study.RUN_DATETIME,
    horizons: Sequence[int] = HORIZONS,
    grid: Grid = Grid(),
) -> DataFrame:
    """Convert a run's verification surfaces to filled contour polygons in GeoJSON."""
    inputs = Inputs(spark, data)
    support, mask = prepare_with_grid_mask(
        inputs, grid, partial(run_support, inputs, run, horizons)
    )
    polygons = contour_polygons(_SurfaceMaps(support, grid, mask).banded)
    return polygons.select(
        product_name(F.to_date("run_datetime"), F.lit(COUNTRY.code)).alias(
            "product_name"
        ),
        "*",
    )


class _ProductRelease(NamedTuple):
    """A product release, keyed by country, sweep and date."""

    country: str
    sweep: str
    product_date: date

    def publish(self, outputs: OutputTables, **tables: DataFrame) -> None:
        key_columns = {name: F.lit(value) for name, value in self._asdict().items()}
        release_tables = {
            name: df.withColumns(key_columns) for name, df in tables.items()
        }
        outputs.editions("products").publish(self._fields, **release_tables)


class _SurfaceMaps:
    """Gridded and banded surfaces for a set of support points, computed once and reused."""

    def __init__(
        self, support: Support, grid: Grid, mask: DataFrame, damping: float = DAMPING
    ):
        self.surfaces = products.store_surfaces(
            grid_surfaces(support, grid, mask, damping), support.cases
        )
        self.points, self.banded = support.points, products.with_bands(self.surfaces)
        self.origin = {
            name: F.lit(float(value))
            for name, value in {"damping": damping, **asdict(grid)}.items()
        }

    def tables(self, day: date, country: Country) -> dict[str, DataFrame]:
        """Build the tables to publish, using the date and country in the product names."""
        catalog = products.catalog(self.points, F.lit(day), F.lit(country.code))
        return {
            "fields": products.product_fields(self.banded),
            "stations": products.product_stations(self.points),
            "catalog": products.with_scales(catalog, self.surfaces).withColumns(
                self.origin
            ),
        }
