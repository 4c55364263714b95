"""Per-station summaries over lead-time windows, and the support points derived from them for each surface."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.functions.geodesy import mercator, mercator_scale
from verigrid.operators.totals import GroupSpec, GroupTotals
from verigrid.settings import CASE_KEY, MAPPED_VARIABLES, RUN_KEY

POSITION_COLUMNS = ("station", "longitude", "latitude")


def unpivot_variables(pairs: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Unpivot to one row per `variable`, dropping rows where `observed` or `forecast` is null.

    Reads the columns `<variable>` and `model_<variable>`; `error` is forecast minus observed.
    """
    variable_structs = [
        F.struct(
            F.lit(name).alias("variable"),
            F.col(name).alias("observed"),
            F.col(f"model_{name}").alias("forecast"),
        )
        for name in variables
    ]
    unpivoted = pairs.select("*", F.inline(F.array(*variable_structs)))
    return unpivoted.withColumn("error", F.expr("forecast - observed")).where(
        F.isnotnull("error")
    )


def summarize_windows(
    pairs: DataFrame,
    horizons: Column,
    first_day: int = 0,
    sum_columns: Sequence[str] = (),
    partition_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute total precipitation and mean maximum temperature per station from `first_day` to each horizon.

    `horizons` is an array, either constant or derived from each pair's run. Window bounds are inclusive, nulls are
    ignored per column, and all-null precipitation sums to 0. Any `sum_columns` are also summed. `partition_keys` are
    columns, determined by run and station, that `pairs` is already partitioned by. Grouping on them avoids a shuffle.
    """
    day = F.col("forecast_day")
    windows = pairs.where(day >= first_day).withColumn(
        "horizon", F.explode(F.array_distinct(horizons))
    )
    summary = (
        windows.where(day <= F.col("horizon"))
        .groupBy(*CASE_KEY, *POSITION_COLUMNS, *partition_keys)
        .agg(
            F.count("*").alias("n_days"),
            F.zeroifnull(F.sum("precipitation")).alias("precipitation"),
            F.zeroifnull(F.sum("model_precipitation")).alias("model_precipitation"),
            *(F.avg(name).alias(name) for name in ("tmax", "clim_tmax", "model_tmax")),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
    )
    return with_errors(summary.drop(*partition_keys))


def with_errors(df: DataFrame) -> DataFrame:
    """Add `tmax_error` and `precipitation_error`, computed as model minus observed."""
    return df.withColumns(
        {
            f"{name}_error": F.col(f"model_{name}") - F.col(name)
            for name in MAPPED_VARIABLES
        }
    )


def build_sweep_groups(models: Sequence[str], horizons: Sequence[int]) -> GroupSpec:
    """Build the case grouping for the given models and horizons, assuming one run per horizon."""
    return GroupSpec(CASE_KEY, {"model": models, "horizon": horizons})


@dataclass(frozen=True)
class Support:
    """The projected station values used to fit each surface.

    Each group in `cases` is usually a model, run and horizon, and has one surface per variable. `totals` holds
    each case's `n_stations` and `lat_ts`, the mean latitude, which is its projection's latitude of true scale.
    """

    points: DataFrame
    cases: GroupSpec
    totals: GroupTotals

    @classmethod
    def of(
        cls, summary: DataFrame, cases: GroupSpec = GroupSpec(CASE_KEY)
    ) -> "Support":
        """Materialize window summaries, compute per-case aggregates and project the station coordinates."""
        value_columns = [
            prefix + name for name in MAPPED_VARIABLES for prefix in ("", "model_")
        ]
        totals = cases.store(
            summary.select(*cases.keys, *POSITION_COLUMNS, *value_columns),
            lat_ts=(F.avg, F.col("latitude")),
            n_stations=(F.count, F.lit(1)),
        )
        x, y = mercator("longitude", "latitude", mercator_scale("lat_ts"))
        points = unpivot_variables(
            totals.attach(totals.rows).withColumns({"x": x, "y": y}), MAPPED_VARIABLES
        ).select(
            *cases.keys,
            "variable",
            *POSITION_COLUMNS,
            "lat_ts",
            "x",
            "y",
            "observed",
            "forecast",
            "error",
        )
        return cls(points, cases, totals)

    @property
    def most_stations(self) -> int:
        return self.totals.largest["n_stations"] or 0

    def require(self, models: Sequence[str], horizons: Sequence[int]) -> "Support":
        """Raise `ValueError` unless every model has stations at every horizon. Assumes one run per horizon."""
        expected = {(model, horizon) for model in models for horizon in horizons}
        if self.totals.n_groups < len(expected):
            actual = {
                tuple(case)
                for case in self.totals.rows.select("model", "horizon")
                .distinct()
                .collect()
            }
            raise ValueError(
                f"no station has a pair for (model, horizon) {sorted(expected - actual)}"
            )
        return self
