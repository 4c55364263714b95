"""Jobs that process station reports: cleaning, daily aggregation, climatology and history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.operators import observations, seasons
from verigrid.operators.daily_table import merge_deliveries, with_last_changes
from verigrid.operators.history import merge_history
from verigrid.operators.imputation import (
    union_observed_and_estimated,
    estimate_missing_days,
)
from verigrid.operators.neighbours import station_neighbours
from verigrid.operators.observations import STATION_DAY_KEYS
from verigrid.plans import study
from verigrid.plans.workspace import Inputs, OutputTables
from verigrid.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    releasing_stages,
    run_concurrently,
)
from verigrid.sources import schemas
from verigrid.sources.folders import KeyedTable, get_observation_partitioning
from verigrid.sources.locations import DataSource


def obs_daily(spark: SparkSession, data: DataSource) -> DataFrame:
    """Clean raw reports and aggregate them by station and day in metric units, using pushdown for database sources."""
    return Inputs(spark, data).days


def validate_observations(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Split raw reports into the tables `usable_reports` and `refused_reports`.

    Returns the rejected reports with their rejection reasons.
    """
    reports_df = Inputs(spark, data).reports
    _, rejected_df = OutputTables(spark, output).publish(
        usable_reports=reports_df.where(observations.is_usable()),
        refused_reports=observations.get_rejected_reports(reports_df),
    )
    return rejected_df.select("id", "station", "obs_date", "partition_key", "reason")


def station_climatology(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the mean daily maximum temperature by station and day of the year."""
    return observations.climatology(
        observations.daily_maxima(Inputs(spark, data).reports)
    )


def prepare_station_observations(
    spark: SparkSession,
    data: DataSource,
    *,
    start: date = study.OBSERVATIONS_FROM,
    output: str | None = None,
) -> DataFrame:
    """Prepare station observations for verification.

    Returns the daily observations on or after `start` with their climatology, ordered by station and
    date, and writes the stations with their states to `located_stations`.
    """
    inputs = Inputs(spark, data)
    (station_states_df,) = OutputTables(spark, output).publish(
        located_stations=inputs.station_states()
    )
    is_recent = F.col("obs_date") >= start
    (doys,) = (
        inputs.reports.where(is_recent)
        .agg(F.collect_set(F.dayofyear("obs_date")))
        .first()
    )
    daily_df = observations.daily_with_climatology(
        inputs.reports, doys, start.year
    ).where(is_recent)
    located_df = station_states_df.select(
        "station", F.lit(True).alias("located")
    ).distinct()
    return (
        daily_df.join(located_df, "station", "left")
        .fillna({"located": False})
        .orderBy(*STATION_DAY_KEYS)
    )


@releasing_stages
def update_daily_table(
    spark: SparkSession,
    data: DataSource,
    *,
    output: str,
    through: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Merge the deliveries that the table `daily_observations` lacks into it, and return it whole.

    No delivery is ever counted twice. `through` holds back later deliveries, and `change` tells
    what the latest update did to each day. A new table gets a partition for each `period`: a day, a week or a month.
    """
    table = _daily_observations_table(spark, output, period)
    merge_deliveries(table, Inputs(spark, data).reports, through)
    return with_last_changes(table)


@releasing_stages
def refresh_daily_table(
    spark: SparkSession,
    data: DataSource,
    *,
    bootstrap_through: str = study.BOOTSTRAP_DELIVERY,
    output: str | None = None,
) -> DataFrame:
    """Bootstrap the daily table up to `bootstrap_through` if needed, then merge all later deliveries.

    The initial load does not count as a change, so without later deliveries every row is `unchanged`.
    """
    table = _daily_observations_table(spark, output)
    reports_df = Inputs(spark, data).reports
    merge_deliveries(table, reports_df, bootstrap_through)
    merge_deliveries(table, reports_df)
    return with_last_changes(table, bootstrap_through)


@releasing_stages
def legacy_history_merge(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Backfill the reports from the legacy table, using only one source per station and day.

    Writes the result to `history`, and rows without a valid station or date to `refused_history`.
    """
    inputs = Inputs(spark, data)
    merged_df, rejected_df = merge_history(
        inputs.reports, inputs.read(schemas.LEGACY_REPORTS_SCHEMA)
    )
    return OutputTables(spark, output).publish(
        history=merged_df, refused_history=rejected_df
    )[0]


def station_reporting_gaps(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the date ranges in which a station has no valid observations."""
    return observations.find_reporting_gaps(Inputs(spark, data).days)


@releasing_stages
def fill_observation_gaps(
    spark: SparkSession,
    data: DataSource,
    *,
    k: int = 5,
    least_shared: int = 30,
    output: str | None = None,
) -> DataFrame:
    """Impute a station's missing days from its `k` nearest neighbours, requiring `least_shared` overlapping dates each.

    Writes `completed_daily`, containing the unchanged observed rows and the imputed rows flagged as `estimated`.
    """
    inputs = Inputs(spark, data)
    daily_df, neighbours_df = run_concurrently(
        spark,
        lambda: materialize(inputs.days),
        lambda: materialize(station_neighbours(inputs.positions, k)),
    )
    history_df = union_observed_and_estimated(
        daily_df,
        estimate_missing_days(daily_df, inputs.positions, neighbours_df, least_shared),
    )
    (history_df,) = OutputTables(spark, output).publish(completed_daily=history_df)
    return history_df.where("estimated").select(
        *STATION_DAY_KEYS, "n_donors", "tmax", "precipitation"
    )


def state_daily_anomalies(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute daily temperature, temperature anomaly and precipitation for each state."""
    inputs = Inputs(spark, data)
    states_with_count = materialize_with_count(
        inputs.station_states().select("station", "region_id")
    )
    daily_df = observations.daily_with_climatology(inputs.reports)
    return observations.state_anomalies(
        daily_df, broadcast_if_small(*states_with_count)
    )


def harmonic_climatology(
    spark: SparkSession, data: DataSource, *, least_doys: int = 300
) -> DataFrame:
    """Fit a harmonic annual temperature curve per station, which is less noisy than day-of-year means."""
    return seasons.fit_harmonic_curves(Inputs(spark, data).days, least_doys)


@releasing_stages
def station_climate_clusters(
    spark: SparkSession,
    data: DataSource,
    *,
    n_zones: int = 8,
    output: str | None = None,
) -> DataFrame:
    """Cluster stations into climate zones by their annual temperature cycle.

    Writes each zone's monthly means to `zone_profiles`.
    """
    profiles_df = materialize(seasons.monthly_profiles(Inputs(spark, data).days))
    clustered_df = seasons.cluster_climate_zones(profiles_df, n_zones)
    OutputTables(spark, output).publish(
        zone_profiles=seasons.zone_profiles(clustered_df)
    )
    return clustered_df.drop("profile")


def _daily_observations_table(
    spark: SparkSession, output: str | None, period: str = "month"
) -> KeyedTable:
    return OutputTables(spark, output).keyed(
        "daily_observations", STATION_DAY_KEYS, get_observation_partitioning(period)
    )
