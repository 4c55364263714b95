"""Streaming jobs that replicate and aggregate station reports."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.operators import observations
from verigrid.operators.observations import STATION_DAY_KEYS
from verigrid.operators.replication import INITIAL_HIGH_WATER_MARK
from verigrid.plans.workspace import Inputs, OutputTables
from verigrid.runtime import spread
from verigrid.sources import schemas
from verigrid.sources.folders import KeyedTable, get_observation_partitioning
from verigrid.sources.locations import DataSource, Location, Table, open_table
from verigrid.streaming.arrivals import (
    FILES_PER_BATCH,
    commit_batch_once,
    run_available_now,
    for_each_batch,
    merge_batch_once,
    read_input_stream,
)

# Keeps all years of data for a given day of year in the same partition.
_BY_FORTNIGHT = {"fortnight": "int(doy div 14)"}


def replicate_observations_stream(
    spark: SparkSession,
    data: DataSource,
    *,
    output: str | None = None,
    target: Location | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append incoming reports, including late-arriving ones, to a replica with their batch timestamp.

    The replica is the `obs_replica` directory, or another `target` such as a database table, and is
    created if missing. Writes are exactly-once across restarts; for a database target, this requires
    timestamps stored with millisecond precision.
    """
    if target and not output:
        raise ValueError(
            "a target needs an output folder, in which the stream keeps its progress"
        )
    path = OutputTables(spark, output).path("obs_replica")
    reports_df = read_input_stream(spark, data, schemas.REPORTS_SCHEMA, files_per_batch)
    timestamped_df = reports_df.where(
        F.col("obs_date") > INITIAL_HIGH_WATER_MARK
    ).withColumn("imported_at", F.current_timestamp())
    replica = open_table(spark, target or path)
    batch_counter = count()
    replica.recover()

    def append_batch(batch_df: DataFrame, _: int) -> None:
        # Only the first batch after startup can be a replay.
        is_replay = next(batch_counter) == 0 and _has_batch_timestamp(replica, batch_df)
        if not is_replay:
            replica.append(batch_df)

    run_available_now(
        timestamped_df.writeStream.foreachBatch(append_batch), f"{path}_checkpoint"
    )
    if not replica.exists():
        replica.append(spark.createDataFrame([], schemas.REPLICA_SCHEMA.ddl))
    return schemas.REPLICA_SCHEMA.conform(replica.read())


def _has_batch_timestamp(replica: Table, batch_df: DataFrame) -> bool:
    """Return whether the replica contains the batch timestamp, which Spark preserves on replay."""
    row = replica.exists() and batch_df.select(F.unix_micros("imported_at")).first()
    return (
        bool(row)
        and not replica.read()
        .where(F.col("imported_at") == F.timestamp_micros(F.lit(row[0])))
        .isEmpty()
    )


def stream_obs_daily(
    spark: SparkSession,
    data: DataSource,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    period: str = "month",
) -> DataFrame:
    """Maintain the `obs_daily` table, merging in late-arriving reports regardless of age.

    A new table is partitioned by `period`: day, week or month.
    """
    daily_table = OutputTables(spark, output).keyed(
        "obs_daily", STATION_DAY_KEYS, get_observation_partitioning(period)
    )
    reports_df = read_input_stream(spark, data, schemas.REPORTS_SCHEMA, files_per_batch)
    return for_each_batch(
        reports_df,
        lambda batch_df, batch_id: merge_daily_observations(
            daily_table, batch_df, batch_id
        ),
        daily_table,
    )


def merge_daily_observations(
    days: KeyedTable, reports: DataFrame, batch_id: int
) -> DataFrame:
    """Aggregate a batch of reports, merge it into the daily table and return the changed rows."""
    daily_df = observations.daily_observations(reports)
    return merge_batch_once(days, batch_id, daily_df, observations.combine_days)


def stream_climatology(
    spark: SparkSession,
    data: DataSource,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the `climatology` table incrementally, without recomputing the full history.

    The `daily_maxima` table stores each date's maximum, so a later report can increase it
    without double-counting the date.
    """
    outputs = OutputTables(spark, output)
    maxima_table = outputs.keyed(
        "daily_maxima", (*STATION_DAY_KEYS, "doy"), _BY_FORTNIGHT
    )
    climatology_table = outputs.keyed("climatology", ("station", "doy"), _BY_FORTNIGHT)

    def combine_maxima(partial_agg_df: DataFrame) -> DataFrame:
        return partial_agg_df.groupBy(maxima_table.key).agg(F.max("tmax").alias("tmax"))

    def recompute_means(changed_df: DataFrame) -> DataFrame:
        all_years_df = (
            maxima_table.matching(changed_df, climatology_table.key)
            if climatology_table.exists()
            else changed_df
        )
        repartitioned_df = spread(
            all_years_df.drop("doy"),
            "station",
            n_rows=maxima_table.read(changed_df).count(),
        )
        return observations.climatology(repartitioned_df).drop("clim_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = observations.daily_maxima(batch_df, batch_df.count()).withColumn(
            "doy", F.dayofyear("obs_date")
        )
        changed_df = merge_batch_once(
            maxima_table, batch_id, incoming_df, combine_maxima
        )
        commit_batch_once(
            climatology_table, batch_id, lambda: recompute_means(changed_df)
        )

    reports_df = read_input_stream(spark, data, schemas.REPORTS_SCHEMA, files_per_batch)
    return for_each_batch(reports_df, process_batch, climatology_table)


def stream_silent_stations(
    spark: SparkSession,
    data: DataSource,
    *,
    tolerated_days: int = 3,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the `station_status` table, which flags registered stations that have stopped reporting.

    Inactivity is measured against the latest observation date across all stations, not wall-clock time.
    """
    outputs = OutputTables(spark, output)
    registered_df = Inputs(spark, data).positions.select("station")
    last_dates_table = outputs.keyed("last_dates", ["station"], {})
    status_table = outputs.table("station_status")

    def get_latest_dates(dates_df: DataFrame) -> DataFrame:
        return dates_df.groupBy("station").agg(F.max("last_date").alias("last_date"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_reports_df = observations.get_usable_maxima(batch_df).withColumnRenamed(
            "obs_date", "last_date"
        )
        merge_batch_once(
            last_dates_table,
            batch_id,
            get_latest_dates(valid_reports_df),
            get_latest_dates,
        )
        (latest_date,) = last_dates_table.read().agg(F.max("last_date")).first()
        days_silent = F.datediff(F.lit(latest_date), "last_date")
        is_silent = F.coalesce(days_silent > tolerated_days, F.lit(True))
        stations_df = registered_df.join(last_dates_table.read(), "station", "left")
        status_table.replace(
            stations_df.withColumns({"days_silent": days_silent, "silent": is_silent})
        )

    reports_df = read_input_stream(spark, data, schemas.REPORTS_SCHEMA, files_per_batch)
    return for_each_batch(reports_df, process_batch, status_table)
