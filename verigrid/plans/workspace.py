"""Access to a job's input and output tables."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.operators.archive import ForecastArchive, Runs
from verigrid.operators.forecasts import normalize_units
from verigrid.operators.grid import Grid, clip
from verigrid.operators.observations import daily_observations
from verigrid.operators.regions import join_regions, filter_regions_by_country
from verigrid.operators.registry import station_positions
from verigrid.operators.summaries import POSITION_COLUMNS
from verigrid.operators.warehouse import Warehouse
from verigrid.runtime import new_temp_path, run_concurrently
from verigrid.settings import COUNTRY, MODELS, Country
from verigrid.sources import files, schemas, station_csv
from verigrid.sources.editions import ReleaseStore
from verigrid.sources.folders import FolderTable, KeyedTable
from verigrid.sources.jdbc import JdbcTable
from verigrid.sources.locations import (
    DataSource,
    get_table_location,
    open_table,
    read_layout,
    read_table,
)
from verigrid.sources.periods import Periods

# Table name of the `ForecastArchive`, used for both job inputs and outputs.
ARCHIVE_TABLE = "forecast_archive"


class Inputs:
    """A job's input tables, loaded lazily and validated against their declared schemas."""

    def __init__(
        self, spark: SparkSession, data: DataSource, country: Country = COUNTRY
    ):
        self.spark = spark
        self.data = data
        self.country = country

    def having(self, **overrides: DataFrame) -> "Inputs":
        """Return new inputs on the same source with `reports`, `positions` or `states` overridden."""
        inputs = Inputs(self.spark, self.data, self.country)
        vars(inputs).update(
            overrides, **({"warehouse": None} if "reports" in overrides else {})
        )
        return inputs

    def stored(self, name: str) -> DataFrame:
        """Read a table as stored, without enforcing a schema."""
        return read_table(self.spark, get_table_location(self.data, name))

    def read(
        self, layout: schemas.TableSchema, periods: Periods | None = None
    ) -> DataFrame:
        """Read a table with its declared schema. Fails if a column is missing or has an incompatible type."""
        return read_layout(
            self.spark, get_table_location(self.data, layout.name), layout, periods
        )

    @cached_property
    def reports(self) -> DataFrame:
        return self.read(schemas.REPORTS_SCHEMA)

    @cached_property
    def warehouse(self) -> Warehouse | None:
        """The database containing the reports, if any. Report aggregation is pushed down to it."""
        table = open_table(
            self.spark, get_table_location(self.data, schemas.REPORTS_SCHEMA.name)
        )
        return Warehouse(table) if isinstance(table, JdbcTable) else None

    @cached_property
    def days(self) -> DataFrame:
        """Daily observations for the full history."""
        return (
            self.warehouse.days()
            if self.warehouse
            else daily_observations(self.reports)
        )

    @cached_property
    def positions(self) -> DataFrame:
        """One valid position per registered station."""
        return station_positions(self.read(schemas.STATIONS_SCHEMA))

    @cached_property
    def states(self) -> DataFrame:
        return filter_regions_by_country(
            self.read(schemas.REGIONS_SCHEMA), self.country.name
        )

    def station_lines(self, station_files: str | None = None) -> DataFrame:
        """Read the registry's CSV export from `station_files` if given, otherwise from the raw lines table."""
        if station_files:
            return station_csv.read_lines(self.spark, station_files)
        return self.read(schemas.STATION_LINES_SCHEMA)

    def station_states(self, positions: DataFrame | None = None) -> DataFrame:
        """Return one row per station and containing state. Defaults to the registered stations."""
        positions = self.positions if positions is None else positions
        state_names = self.states.select(
            "region_id", "region_name", F.col("name_en").alias("state")
        )
        station_regions = join_regions(
            positions.select(*POSITION_COLUMNS), self.states, keep_borders=False
        )
        return station_regions.join(state_names, "region_id", "left")

    def located(self, positions: DataFrame | None = None) -> DataFrame:
        """Return the distinct stations located inside a state."""
        return self.station_states(positions).select(*POSITION_COLUMNS).distinct()

    def mask(self, grid: Grid, stride: int = 1) -> DataFrame:
        """Return the grid nodes inside the country."""
        return clip(grid.nodes(self.spark, stride), self.states)

    def forecasts(
        self,
        models: Sequence[str] = MODELS,
        runs: Iterable[date | datetime] | None = None,
    ) -> DataFrame:
        """Return forecast rows for the given models and runs in normalized units. May contain duplicates."""
        return self.runs(models, runs).cells

    def runs(
        self,
        models: Sequence[str] = MODELS,
        runs: Iterable[date | datetime] | None = None,
    ) -> Runs:
        """Read the given models and runs from the archive if configured, otherwise fall back to `delivered`."""
        if not (isinstance(self.data, Mapping) and ARCHIVE_TABLE in self.data):
            return self.delivered(models, runs)
        archived = (
            ForecastArchive(self.spark, self.data[ARCHIVE_TABLE])
            .runs()
            .where(F.col("model").isin(_validate_models(models)))
        )
        return (
            archived
            if runs is None
            else archived.where(Periods.instants("run_datetime", runs).condition())
        )

    def delivered(
        self,
        models: Sequence[str] = MODELS,
        runs: Iterable[date | datetime] | None = None,
    ) -> Runs:
        """Read the given runs from each model's source table and normalize their units."""
        run_periods = None if runs is None else Periods.instants("run_datetime", runs)
        model_forecasts = (
            normalize_units(
                self.read(schemas.FORECAST_SCHEMAS[model], run_periods), model
            )
            for model in _validate_models(models)
        )
        return Runs(reduce(DataFrame.unionByName, model_forecasts))


class OutputTables:
    """A job's output directory, with one subdirectory per table."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_temp_path(spark, "output")
        )
        logging.getLogger(__name__).info("tables are kept in %s", self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> FolderTable:
        """Return a handle to a table in this directory. The table may not exist yet."""
        return FolderTable(self.spark, self.path(name))

    def keyed(
        self,
        name: str,
        key_columns: Sequence[str],
        partitions: Mapping[str, str],
        **options: bool,
    ) -> KeyedTable:
        """Return a handle to a table in this directory that is updated by key. The table may not exist yet."""
        return KeyedTable(
            self.spark, self.path(name), key_columns, partitions, **options
        )

    def editions(self, name: str) -> ReleaseStore:
        """Return a release store in this directory, for groups of tables that are replaced together."""
        return ReleaseStore(self.spark, self.path(name))

    def publish(self, **tables: DataFrame) -> list[DataFrame]:
        """Write reproducible results concurrently and return DataFrames that read the published tables.

        All tables are staged before any is replaced, so a failed write leaves the existing tables unchanged. On
        success, the previous versions are retained in `_replaced`.
        """
        spark = self.spark
        with files.scratch_folder(spark, self.folder) as staging_dir:
            run_concurrently(
                spark,
                *(
                    partial(df.write.parquet, f"{staging_dir}/{name}")
                    for name, df in tables.items()
                ),
            )
            files.swap_subfolders(spark, list(tables), staging_dir, self.folder)
        return [
            files.read_with_schema_of(df, self.path(name))
            for name, df in tables.items()
        ]


def _validate_models(models: Sequence[str]) -> list[str]:
    for model in models:
        if model not in schemas.FORECAST_SCHEMAS:
            raise ValueError(f"unknown model {model}; choose from {', '.join(MODELS)}")
    return list(models)
