"""Jobs that profile raw input tables."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from verigrid.operators import profiling
from verigrid.plans.workspace import Inputs, OutputTables
from verigrid.runtime import run_concurrently
from verigrid.sources.locations import DataSource

_LARGE_TABLES = ("obs_raw", "gfs_forecast", "ecmwf_forecast")
_FLAT_TABLES = ("obs_raw", "obs_replica", "stations", "gfs_forecast", "ecmwf_forecast")


def profile_tables(
    spark: SparkSession,
    data: DataSource,
    *,
    tables: Sequence[str] = _FLAT_TABLES,
    order_by: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Profile the columns, types and missing values of the given source tables.

    Each table's first 5 and last 10 rows, sorted by `order_by` and then by its other columns, are written to
    `<table>_ends`. A `table.column` entry applies to that table; an unqualified column applies to every table that has it.
    """
    inputs = Inputs(spark, data)
    table_dfs = {name: inputs.stored(name) for name in tables}
    column_lookups = {
        name: {
            prefix + column: column
            for column in df.columns
            for prefix in ("", f"{name}.")
        }
        for name, df in table_dfs.items()
    }
    if unknown_columns := set(order_by).difference(*column_lookups.values()):
        raise ValueError(f"no table has the columns {sorted(unknown_columns)}")
    sort_columns = {
        name: [lookup[entry] for entry in order_by if entry in lookup]
        for name, lookup in column_lookups.items()
    }
    profile_tasks = (
        partial(profiling.profile, df, name, 5, 10, sort_columns[name])
        for name, df in table_dfs.items()
    )
    profiles = run_concurrently(spark, *profile_tasks)
    OutputTables(spark, output).publish(
        **{f"{name}_ends": profile.ends for name, profile in zip(table_dfs, profiles)}
    )
    return reduce(DataFrame.unionByName, (profile.columns for profile in profiles))


def profile_distinct_approx(
    spark: SparkSession, data: DataSource, *, tables: Sequence[str] = _LARGE_TABLES
) -> DataFrame:
    """Compute the value count and approximate distinct count of each column."""
    inputs = Inputs(spark, data)
    profiles = (
        profiling.profile_distinct_counts(inputs.stored(name), name) for name in tables
    )
    return reduce(DataFrame.unionByName, profiles)


def preview_observations(
    spark: SparkSession, data: DataSource, *, n_head: int = 20, n_tail: int = 10
) -> DataFrame:
    """Return the first and last raw reports in a deterministic order."""
    return profiling.head_and_tail(Inputs(spark, data).reports, n_head, n_tail)
