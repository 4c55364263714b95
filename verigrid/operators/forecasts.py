"""Unit normalization, deduplication and observation-independent diagnostics for gridded model output."""

import warnings
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from verigrid.functions.bands import band_index
from verigrid.functions.dates import epoch_microseconds, forecast_day
from verigrid.functions.geodesy import area_weight
from verigrid.functions.values import (
    finite_or_null,
    kelvin_to_celsius,
    round_for_comparison,
    weighted_mean,
)
from verigrid.operators.axes import AXES, RunAxes
from verigrid.operators.regions import join_regions
from verigrid.runtime import broadcast_if_small, materialize_with_count, spread
from verigrid.settings import (
    CELL_KEY,
    FIELD_KEY,
    PRECIPITATION_LEVELS,
    RUN_KEY,
    TMAX_LEVELS,
)
from verigrid.sources.schemas import FORECAST_SCHEMAS, MULTIPLIER_COLUMN

MEASURES = ("precipitation", "temperature_minimum", "temperature_maximum")
MODEL_VALUES = ("model_tmax", "model_tmin", "model_precipitation")
NODE_KEYS = ("latitude", "longitude")
SAMPLED_NODE_KEYS = ("node_latitude", "node_longitude")

# Identifies a forecast target across successive runs. A target has at most one row per run that covers its date.
TARGET_KEYS = ("model", "forecast_date", *NODE_KEYS)

_HASH_COLUMNS = ("cell_hash", "latitude_hash", "longitude_hash")


def normalize_units(model_output: DataFrame, model: str) -> DataFrame:
    """Add the model name, replace non-finite measures with null and convert precipitation to millimetres.

    Some models provide a per-row multiplier for the precipitation conversion.
    """
    measures = {name: finite_or_null(name) for name in MEASURES}
    if MULTIPLIER_COLUMN in model_output.columns:
        measures["precipitation"] *= finite_or_null(MULTIPLIER_COLUMN)
    elif MULTIPLIER_COLUMN in FORECAST_SCHEMAS[model].columns:
        warnings.warn(
            f"{model} has no {MULTIPLIER_COLUMN}; precipitation is taken as mm",
            stacklevel=2,
        )
    return model_output.withColumns({"model": F.lit(model), **measures}).select(
        *CELL_KEY, *MEASURES
    )


def deduplicate_cells(forecasts: DataFrame) -> DataFrame:
    """Return one row per cell, assuming duplicates are identical. Partial aggregation drops them before the shuffle."""
    return forecasts.groupBy(*CELL_KEY).agg(*_measure_aggregates())


def look_up_cells(samples: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add the `MODEL_VALUES` of each sample's field and node, in Celsius and mm; null if absent.

    Spark normalizes floating-point join keys, which would shuffle the forecasts a second time after
    deduplication. To avoid this, coordinates are joined on their 64-bit hashes. The join is still
    exact because the hash is one-to-one on a single double. A hash of the whole cell key comes first
    in the join key, so it resolves nearly every sort comparison.
    """

    def with_hash_keys(df: DataFrame, node_keys: Sequence[str]) -> DataFrame:
        hashes = (F.xxhash64(*FIELD_KEY, *node_keys), *map(F.xxhash64, node_keys))
        return df.withColumns(dict(zip(_HASH_COLUMNS, hashes)))

    join_keys = [*_HASH_COLUMNS, *FIELD_KEY]
    model_values = (
        with_hash_keys(forecasts, NODE_KEYS)
        .groupBy(join_keys)
        .agg(
            kelvin_to_celsius(F.max("temperature_maximum")).alias("model_tmax"),
            kelvin_to_celsius(F.max("temperature_minimum")).alias("model_tmin"),
            F.max("precipitation").alias("model_precipitation"),
        )
    )
    # Force a sort-merge join: grids compress so well that Spark could broadcast millions of rows based on file size.
    return (
        with_hash_keys(samples, SAMPLED_NODE_KEYS)
        .join(model_values.hint("merge"), join_keys, "left")
        .drop(*_HASH_COLUMNS)
    )


def deduplicate_cells_strict(forecasts: DataFrame) -> DataFrame:
    """Like `deduplicate_cells`, but fail the job if a cell has conflicting rows."""
    consistency_checks = (
        F.min(name).eqNullSafe(F.max(name)) & F.count(name).isin(0, F.count("*"))
        for name in MEASURES
    )
    cells = forecasts.groupBy(*CELL_KEY).agg(
        *_measure_aggregates(), reduce(and_, consistency_checks).alias("agree")
    )
    message = F.concat(
        F.lit("conflicting rows for the forecast cell "), F.to_json(F.struct(*CELL_KEY))
    )
    return cells.where(F.assert_true("agree", message).isNull()).drop("agree")


def densify_runs(forecasts: DataFrame) -> DataFrame:
    """Expand each run to the Cartesian product of its axes, with null measures for missing cells."""
    cube = RunAxes.of(forecasts).cube()
    return cube.join(
        deduplicate_cells_strict(forecasts), list(CELL_KEY), "left"
    ).select(*CELL_KEY, *MEASURES)


def audit_runs(forecasts: DataFrame) -> DataFrame:
    """Return row, axis and cell counts for every run, with zeros for missing daily runs."""
    has_null_measure = reduce(or_, map(F.isnull, MEASURES))
    cells = (
        _repartition_by_node(forecasts)
        .groupBy(*CELL_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.bool_or(has_null_measure).alias("incomplete"),
        )
    )
    size_column_to_axis = dict(zip(("n_dates", "n_latitudes", "n_longitudes"), AXES))
    run_counts = cells.groupBy(*RUN_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            F.count_distinct(axis).alias(name)
            for name, axis in size_column_to_axis.items()
        ),
        F.count("*").alias("n_cells"),
        F.count_if("incomplete").alias("n_incomplete"),
    )
    count_columns = {
        **{name: F.col(name) for name in ("n_rows", *size_column_to_axis, "n_cells")},
        "n_repeated": F.expr("n_rows - n_cells"),
        "n_absent": F.expr("n_dates * n_latitudes * n_longitudes - n_cells"),
        "n_incomplete": F.col("n_incomplete"),
    }
    # Generate a row for each missing daily run: every midnight strictly between a run and the next one.
    run = F.col("run_datetime")
    next_run = F.col("next_run")
    midnights = F.sequence(run.cast("date"), next_run.cast("date")).cast(
        "array<timestamp_ntz>"
    )
    missing_runs = F.filter(
        midnights, lambda midnight: (run < midnight) & (midnight < next_run)
    )
    expected_runs = run_counts.withColumn(
        "next_run",
        F.coalesce(F.lead(run).over(Window.partitionBy("model").orderBy(run)), run),
    ).withColumn("due", F.explode(F.array_append(missing_runs, run)))
    has_arrived = F.col("due") == run
    return expected_runs.select(
        "model",
        F.col("due").alias("run_datetime"),
        *(
            F.when(has_arrived, count).otherwise(0).alias(name)
            for name, count in count_columns.items()
        ),
    )


def window_bands(forecasts: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Bin each node's mean maximum temperature and total precipitation over each lead-time window into bands.

    All windows are computed in a single aggregation, so cells are not duplicated per horizon.
    """

    def aggregate_window(horizon: int) -> Column:
        in_window = F.col("forecast_day") <= horizon
        tmax = F.avg(F.when(in_window, F.col("temperature_maximum")))
        return F.struct(
            F.lit(horizon).alias("horizon"),
            F.count_if(in_window).alias("n_days"),
            kelvin_to_celsius(tmax).alias("model_tmax"),
            F.sum(F.when(in_window, F.col("precipitation"))).alias(
                "model_precipitation"
            ),
        )

    windows = (
        deduplicate_cells(_repartition_by_node(forecasts))
        .withColumn("forecast_day", forecast_day())
        .where(F.col("forecast_day").between(0, max(horizons)))
        .groupBy(*RUN_KEY, *NODE_KEYS)
        .agg(F.array(*map(aggregate_window, horizons)).alias("windows"))
        .select(*RUN_KEY, *NODE_KEYS, F.inline("windows"))
    )
    return windows.where("n_days > 0").select(
        *RUN_KEY,
        "horizon",
        *NODE_KEYS,
        "n_days",
        "model_tmax",
        "model_precipitation",
        band_index(round_for_comparison("model_tmax"), TMAX_LEVELS).alias("tmax_band"),
        band_index(
            round_for_comparison("model_precipitation"), PRECIPITATION_LEVELS
        ).alias("precipitation_band"),
    )


def run_to_run_changes(forecasts: DataFrame) -> DataFrame:
    """Compute each field's mean absolute change from the model's previous run, over the cells present in both."""
    target_window = Window.partitionBy(*reversed(TARGET_KEYS)).orderBy("run_datetime")
    cell_changes = deduplicate_cells(forecasts).select(
        *FIELD_KEY,
        F.lag("run_datetime").over(target_window).alias("previous_run"),
        *(
            F.abs(F.col(name) - F.lag(name).over(target_window)).alias(name)
            for name in ("temperature_maximum", "precipitation")
        ),
    )
    field_changes = cell_changes.groupBy(*FIELD_KEY, "previous_run").agg(
        F.count("*").alias("n_cells"),
        F.avg("temperature_maximum").alias("tmax_change"),
        F.avg("precipitation").alias("precipitation_change"),
    )
    # Keep only consecutive runs: for a cell missing from the previous run, `lag` returns an older run.
    previous_run = F.lag("run_datetime").over(
        Window.partitionBy("model").orderBy("run_datetime")
    )
    consecutive_runs = (
        forecasts.select(*RUN_KEY).distinct().withColumn("previous_run", previous_run)
    )
    return field_changes.join(
        consecutive_runs, consecutive_runs.columns, "left_semi"
    ).select(field_changes.columns)


def recent_runs_window(target_keys: Sequence[str], lag_hours: int) -> WindowSpec:
    """Return a window, partitioned by `target_keys`, over the current run and runs up to `lag_hours` earlier."""
    target_window = Window.partitionBy(*target_keys).orderBy(
        epoch_microseconds("run_datetime")
    )
    return target_window.rangeBetween(-lag_hours * 3_600_000_000, Window.currentRow)


def lagged_ensemble(forecasts: DataFrame, lag_hours: int) -> DataFrame:
    """Compute each cell's ensemble mean and spread over its own run and runs up to `lag_hours` earlier."""
    ensemble_window = recent_runs_window(TARGET_KEYS[::-1], lag_hours)
    return deduplicate_cells(forecasts).select(
        *CELL_KEY,
        F.count("*").over(ensemble_window).alias("n_members"),
        kelvin_to_celsius(F.avg("temperature_maximum").over(ensemble_window)).alias(
            "tmax_mean"
        ),
        F.stddev_pop("temperature_maximum").over(ensemble_window).alias("tmax_spread"),
        F.avg("precipitation").over(ensemble_window).alias("precipitation_mean"),
    )


def model_differences(forecasts: DataFrame, other_forecasts: DataFrame) -> DataFrame:
    """Subtract `other_forecasts` from `forecasts` on the first model's grid, using the other's nearest node.

    Nearest coordinates are matched per axis, so the cells themselves need only equi-joins.
    """
    axes = RunAxes.of(forecasts)
    other_axes = RunAxes.of(other_forecasts)
    cells = other_axes.with_fields(deduplicate_cells(forecasts).drop("model"))
    for axis in NODE_KEYS:
        nearest = other_axes.snap(axes.values(axis).select("run_datetime", axis), axis)
        cells = cells.join(
            broadcast_if_small(nearest, getattr(axes, axis).n_values), [*RUN_KEY, axis]
        )
    return look_up_cells(cells, other_forecasts).select(
        "run_datetime",
        "forecast_date",
        *NODE_KEYS,
        (kelvin_to_celsius("temperature_maximum") - F.col("model_tmax")).alias(
            "tmax_difference"
        ),
        F.expr("precipitation - model_precipitation").alias("precipitation_difference"),
    )


def state_means(forecasts: DataFrame, states: DataFrame) -> DataFrame:
    """Compute area-weighted means of every field by state. The spatial join runs once per distinct node."""
    node_regions = join_regions(
        forecasts.select(*NODE_KEYS).distinct(), states, keep_borders=True
    )
    nodes = broadcast_if_small(
        *materialize_with_count(node_regions.withColumn("area", area_weight()))
    )
    area = F.col("area")
    return (
        deduplicate_cells(forecasts)
        .join(nodes, list(NODE_KEYS))
        .groupBy(*FIELD_KEY, "region_id")
        .agg(
            F.count("*").alias("n_cells"),
            kelvin_to_celsius(weighted_mean("temperature_maximum", area)).alias(
                "model_tmax"
            ),
            weighted_mean("precipitation", area).alias("model_precipitation"),
            F.max("precipitation").alias("max_precipitation"),
        )
    )


def _repartition_by_node(forecasts: DataFrame) -> DataFrame:
    """Repartition by run and node to bound the number of rows per task.

    Grids compress so well that one scan task would otherwise hold tens of millions of cells to find a few duplicates.
    """
    return spread(forecasts, *RUN_KEY, *NODE_KEYS, n_rows=forecasts.count())


def _measure_aggregates() -> list[Column]:
    return [F.max(name).alias(name) for name in MEASURES]
