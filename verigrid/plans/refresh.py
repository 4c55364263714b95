"""Jobs that incrementally refresh station summaries as reports arrive and detect stale maps."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verigrid.functions.dates import forecast_day
from verigrid.operators.archive import Runs
from verigrid.operators.daily_table import (
    get_new_deliveries,
    is_delivered_by,
    is_latest_update,
)
from verigrid.operators.summaries import with_errors
from verigrid.plans import study
from verigrid.plans.pairing import Pairing
from verigrid.plans.workspace import Inputs, OutputTables
from verigrid.runtime import (
    broadcast_if_small,
    materialize_with_count,
    releasing_stages,
    spread,
)
from verigrid.settings import CASE_KEY, HORIZONS, MAPPED_VARIABLES, RUN_KEY
from verigrid.sources import files
from verigrid.sources.folders import BY_RUN_DATE, KeyedTable
from verigrid.sources.locations import DataSource

# Values that differ by at most this amount are treated as unchanged.
TOLERANCE = 1e-6

_SUMMARY_KEY = (*CASE_KEY, "station")
_VALUE_COLUMNS = [side + name for name in MAPPED_VARIABLES for side in ("", "model_")]
_ERROR_COLUMNS = [f"{name}_error" for name in MAPPED_VARIABLES]


@releasing_stages
def update_summaries(
    spark: SparkSession,
    data: DataSource,
    *,
    output: str,
    through: str | None = None,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Incrementally update `station_summaries` and return the latest update's changes for each case.

    Only runs that forecast a date with new reports are recomputed. Cases that are `new` or `stale` are
    written to the `stale_cases` partition for the update's last delivery before the summaries are committed,
    so none are lost on restart. Deliveries after `through` are deferred.
    """
    inputs = Inputs(spark, data)
    outputs = OutputTables(spark, output)
    table = _summary_table(outputs)
    horizons = sorted(set(horizons))
    if (stored_horizons := table.notes().get("horizons", horizons)) != horizons:
        raise ValueError(f"{table.path} is kept for the horizons {stored_horizons}")
    new_reports_df, latest_delivery = get_new_deliveries(table, inputs.reports, through)
    if latest_delivery is not None or not table.exists():
        update_no = table.notes().get("update_no", 0) + 1
        snapshot_inputs = inputs.having(
            reports=inputs.reports.where(is_delivered_by(latest_delivery))
        )
        affected_runs_df = (
            _find_affected_runs(inputs.runs(), new_reports_df, max(horizons))
            if table.exists()
            else None
        )
        forecasts = (
            None if affected_runs_df is None else inputs.runs().among(affected_runs_df)
        )
        summaries = (
            Pairing.of(snapshot_inputs, forecasts).summary(horizons).drop("clim_tmax")
        )
        updates_df = _add_change_columns(summaries, table, affected_runs_df).withColumn(
            "update_no", F.lit(update_no)
        )

        def write_stale_cases(written_df: DataFrame) -> None:
            cases_df = _summarize_case_changes(
                written_df, F.col("update_no") == update_no
            ).where("status <> 'current'")
            stale_df = cases_df.select(
                *CASE_KEY,
                "status",
                F.lit(latest_delivery).cast("string").alias("delivery"),
            )
            files.overwrite_partitions(
                stale_df, outputs.path("stale_cases"), ["delivery"]
            )

        table.merge(
            updates_df,
            affected_runs_df,
            write_stale_cases,
            last_delivery=latest_delivery,
            update_no=update_no,
            horizons=horizons,
        )
    return _summarize_case_changes(table.read(), is_latest_update(table))


def refresh_verification(
    spark: SparkSession,
    data: DataSource,
    *,
    bootstrap_through: str = study.BOOTSTRAP_DELIVERY,
    output: str | None = None,
) -> DataFrame:
    """Bootstrap the summaries up to `bootstrap_through` if needed, then merge later deliveries and report the changes.

    The initial load does not count as a change, so without later deliveries every case is `current`.
    """
    outputs = OutputTables(spark, output)
    for through in (bootstrap_through, None):
        update_summaries(spark, data, output=outputs.folder, through=through)
    table = _summary_table(outputs)
    return _summarize_case_changes(
        table.read(), is_latest_update(table, bootstrap_through)
    )


def _summary_table(outputs: OutputTables) -> KeyedTable:
    return outputs.keyed(
        "station_summaries", _SUMMARY_KEY, BY_RUN_DATE, bulk=True, keeps_changes=False
    )


def _find_affected_runs(runs: Runs, reports: DataFrame, last_day: int) -> DataFrame:
    """Return the keys of runs whose forecast days 0 to `last_day` include any date in `reports`."""
    dates_with_count = materialize_with_count(
        reports.select(F.col("obs_date").alias("forecast_date")).distinct()
    )
    affected_cells_df = runs.cells.where(forecast_day().between(0, last_day)).join(
        broadcast_if_small(*dates_with_count), "forecast_date"
    )
    return broadcast_if_small(
        *materialize_with_count(affected_cells_df.select(*RUN_KEY).distinct())
    )


def _add_change_columns(
    summaries: DataFrame, table: KeyedTable, runs: DataFrame | None
) -> DataFrame:
    """Compare summaries with the stored rows for `runs`, adding `added` and `changed` flags and absolute error deltas."""
    tracked_values = F.struct(*_VALUE_COLUMNS, *_ERROR_COLUMNS)
    if runs is None:
        comparison_df = summaries.withColumn(
            "old", F.when(F.lit(False), tracked_values)
        )
    else:
        existing_df = (
            table.read(runs)
            .join(runs, list(RUN_KEY), "left_semi")
            .select(*_SUMMARY_KEY, *_VALUE_COLUMNS)
        )
        union_df = (
            summaries.drop(*_ERROR_COLUMNS)
            .withColumn("is_new", F.lit(True))
            .unionByName(existing_df, allowMissingColumns=True)
        )
        # Rows for the same station share many values, so co-locating them improves shuffle compression.
        union_df = with_errors(
            spread(union_df, "station", n_rows=2 * existing_df.count())
        )
        version_window = Window.partitionBy("station", *CASE_KEY).orderBy("is_new")
        comparison_df = union_df.withColumn(
            "old", F.lag(tracked_values).over(version_window)
        ).where("is_new")
    change_conditions = (
        F.coalesce(
            F.abs(F.col(name) - F.col(f"old.{name}")) > TOLERANCE, F.isnotnull(name)
        )
        for name in _VALUE_COLUMNS
    )
    return comparison_df.select(
        *summaries.columns,
        F.isnull("old").alias("added"),
        (F.isnotnull("old") & reduce(or_, change_conditions)).alias("changed"),
        *(
            F.expr(f"abs({name}_error - old.{name}_error) AS {name}_shift")
            for name in MAPPED_VARIABLES
        ),
    )


def _summarize_case_changes(summaries: DataFrame, is_updated: Column) -> DataFrame:
    """Aggregate one update's changes by case. Rows from earlier updates count as unchanged."""
    error_deltas = {
        f"{name}_shift": F.when(is_updated, F.col(f"{name}_shift")).when(
            F.isnotnull(f"{name}_error"), 0.0
        )
        for name in MAPPED_VARIABLES
    }
    n_added, n_changed = (
        F.count_if(is_updated & F.col(flag)) for flag in ("added", "changed")
    )
    status = (
        F.when(n_added == F.count("*"), "new")
        .when(n_added + n_changed == 0, "current")
        .otherwise("stale")
    )
    return summaries.groupBy(*CASE_KEY).agg(
        status.alias("status"),
        F.count("*").alias("n_stations"),
        n_added.alias("n_added"),
        n_changed.alias("n_changed"),
        *(F.round(F.max(delta), 9).alias(name) for name, delta in error_deltas.items()),
    )
