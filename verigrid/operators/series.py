"""Pack a run's forecasts at a grid node into one row, with a date-indexed array per measure.

Key columns make up most of a cell's row, so packing cells into a series greatly reduces shuffle size. A run longer
than `SERIES_DAYS` is split into several series identified by `part`. A date's `slot` is its index in the arrays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.operators.axes import RunAxes
from verigrid.operators.forecasts import MEASURES
from verigrid.runtime import broadcast_if_small
from verigrid.settings import RUN_KEY

SERIES_DAYS = 16

SERIES_KEYS = (*RUN_KEY, "part")


def build_node_series(forecasts: DataFrame, *node_keys: str) -> DataFrame:
    """Aggregate to one row per node and `SERIES_KEYS`, deduplicating cells and leaving missing ones null."""
    measure_arrays = (
        F.expr(
            f"array({', '.join(f'max(IF(slot = {n}, {name}, NULL))' for n in range(SERIES_DAYS))}) AS {name}"
        )
        for name in MEASURES
    )
    return _with_slots(forecasts).groupBy(*node_keys, *SERIES_KEYS).agg(*measure_arrays)


def explode_run_series(df: DataFrame, axes: RunAxes) -> DataFrame:
    """Expand each row to one per series in its run, adding `first_date` and a `slots` bitmask of forecast dates."""
    series_metadata = (
        _with_slots(axes.fields())
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min(F.date_sub("forecast_date", "slot")).alias("first_date"),
            F.expr("bit_or(shiftleft(1, slot)) AS slots"),
        )
    )
    return df.join(broadcast_if_small(series_metadata, axes.n_fields), list(RUN_KEY))


def has_forecast(slot: Column) -> Column:
    """Check whether the run has a forecast field at `slot`, using the bitmask from `explode_run_series`."""
    return F.when(
        slot.between(0, SERIES_DAYS - 1), F.getbit("slots", slot) == 1
    ).otherwise(False)


def explode_forecast_dates(df: DataFrame) -> DataFrame:
    """Explode the output of `explode_run_series` to one row per `forecast_date`, adding its `slot`."""
    exploded = df.withColumn("slot", F.explode(F.lit(list(range(SERIES_DAYS))))).where(
        has_forecast(F.col("slot"))
    )
    return exploded.withColumn("forecast_date", F.date_add("first_date", "slot"))


def _with_slots(df: DataFrame) -> DataFrame:
    day_offset = F.datediff("forecast_date", F.col("run_datetime").cast("date"))
    return df.withColumns(
        {
            "part": F.floor(day_offset / SERIES_DAYS).cast("int"),
            "slot": F.pmod(day_offset, SERIES_DAYS),
        }
    )
