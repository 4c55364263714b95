"""Parquet archive of model runs that stores each run's axes alongside its cells.

    ARCHIVE/model=GFS/run_datetime=START/*.parquet          forecast cells
    ARCHIVE/model=GFS/run_datetime=START/_axes/*.parquet    `distinct_axis_values`, plus source row count and checksum

Spark ignores paths that start with an underscore, so a plain read returns only the cells. Jobs that read the archive
get each run's shape without scanning its cells. Each run partition is staged and then swapped in by a rename, so its
axes are always consistent with its cells. Concurrent writers are not supported.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.operators.axes import AXIS_VALUE_KEYS, RunAxes, distinct_axis_values
from verigrid.operators.forecasts import MEASURES, deduplicate_cells
from verigrid.runtime import broadcast_if_small, materialize_with_count
from verigrid.settings import CELL_KEY, RUN_KEY
from verigrid.sources import files

_RUN_SCHEMA = "model string, run_datetime timestamp_ntz"
_CELL_SCHEMA = ", ".join(
    [
        _RUN_SCHEMA,
        "forecast_date date",
        *(f"{name} double" for name in ("latitude", "longitude", *MEASURES)),
    ]
)
_AXIS_SCHEMA = (
    f"{_RUN_SCHEMA}, axis string, value double, n_rows long, checksum decimal(30)"
)
_RUN_PARTITION_GLOB = "model=*/run_datetime=*"


@dataclass(frozen=True)
class Runs:
    """A set of complete model runs: their `cells` and, if stored, their `distinct_axis_values`."""

    cells: DataFrame
    stored_axes: DataFrame | None = None

    def where(self, condition: Column) -> "Runs":
        """Filter runs by a condition on model and run start time."""
        return Runs(*(df.where(condition) for df in self._frames()))

    def among(self, run_keys: DataFrame) -> "Runs":
        """Keep only the runs listed in `run_keys`."""
        return Runs(
            *(df.join(run_keys, list(RUN_KEY), "left_semi") for df in self._frames())
        )

    def axes(self) -> RunAxes:
        return (
            RunAxes.of(self.cells)
            if self.stored_axes is None
            else RunAxes.measure(self.stored_axes)
        )

    def _frames(self) -> list[DataFrame]:
        return [df for df in (self.cells, self.stored_axes) if df is not None]


def compute_run_checksums(forecasts: DataFrame) -> DataFrame:
    """Compute `n_rows` and an order-independent `checksum` for each run, without shuffling cells."""
    # xxhash64 skips nulls, so the null flags are needed to detect a value moving between measure columns.
    row_hash = F.xxhash64(*CELL_KEY, *MEASURES, *map(F.isnull, MEASURES)).cast(
        "decimal(20)"
    )
    return forecasts.groupBy(*RUN_KEY).agg(
        F.count("*").alias("n_rows"), F.sum(row_hash).alias("checksum")
    )


class ForecastArchive:
    """Archive of runs in normalized units, one row per cell. Replaced runs are kept in the `_replaced` subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def cells(self) -> DataFrame:
        return self._cells_in(self.path)

    def runs(self) -> Runs:
        """Return all runs. If any run has no stored axes, the axes are derived from the cells instead."""
        cells, axes = self.cells(), self._axes()
        cell_partitions, axis_partitions = (
            {file.rsplit("/", depth)[0] for file in df.inputFiles()}
            for depth, df in ((1, cells), (2, axes))
        )
        return Runs(
            cells,
            (
                axes.select(*AXIS_VALUE_KEYS)
                if cell_partitions == axis_partitions
                else None
            ),
        )

    def with_status(self, checksums: DataFrame) -> DataFrame:
        """Compare `compute_run_checksums` output with the archive and add `status`: `new`, `changed` or `current`."""
        stored_checksums = (
            self._axes()
            .where("axis = 'run'")
            .select(*RUN_KEY, F.struct("n_rows", "checksum").alias("loaded"))
        )
        is_unchanged = F.expr("n_rows = loaded.n_rows AND checksum = loaded.checksum")
        status = (
            F.when(F.isnull("loaded"), "new")
            .when(is_unchanged, "current")
            .otherwise("changed")
        )
        return (
            checksums.join(stored_checksums, list(RUN_KEY), "left")
            .withColumn("status", status)
            .drop("loaded")
        )

    def load(self, forecasts: DataFrame) -> None:
        """Upsert the runs in `forecasts`, leaving other runs untouched. On failure, no run is replaced."""
        spark = self.spark
        # Compute checksums first, so rows that reach the source mid-load are detected as a change on the next load.
        checksums = broadcast_if_small(
            *materialize_with_count(compute_run_checksums(forecasts))
        )
        with files.scratch_folder(spark, self.path) as staging_path:
            cells_path = f"{staging_path}/cells"
            axes_path = f"{staging_path}/axes"
            _write_by_run(deduplicate_cells(forecasts), cells_path)
            _write_by_run(
                distinct_axis_values(self._cells_in(cells_path)).join(
                    checksums, list(RUN_KEY), "left"
                ),
                axes_path,
            )
            partitions = [
                "/".join(folder.split("/")[-2:])
                for folder in files.matching(
                    spark, f"{cells_path}/{_RUN_PARTITION_GLOB}"
                )
            ]
            for partition in partitions:
                files.rename(
                    spark, f"{axes_path}/{partition}", f"{cells_path}/{partition}/_axes"
                )
            files.swap_subfolders(spark, partitions, cells_path, self.path)

    def _cells_in(self, path: str) -> DataFrame:
        return (
            files.strict_reader(self.spark)
            .schema(_CELL_SCHEMA)
            .parquet(path)
            .select(*CELL_KEY, *MEASURES)
        )

    def _axes(self) -> DataFrame:
        pattern = f"{self.path}/{_RUN_PARTITION_GLOB}/_axes/*.parquet"
        if not files.matching(self.spark, pattern):
            return self.spark.createDataFrame([], _AXIS_SCHEMA)
        return (
            files.strict_reader(self.spark)
            .schema(_AXIS_SCHEMA)
            .option("basePath", self.path)
            .parquet(pattern)
        )


def _write_by_run(df: DataFrame, path: str) -> None:
    df.hint("rebalance", *RUN_KEY).write.parquet(path, partitionBy=list(RUN_KEY))
