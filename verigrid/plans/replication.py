"""Jobs that maintain a replica of the reports and reconcile it with its source.

`load_replica` is the scheduled load. The others default to a working copy of the input table
`obs_replica`, so that their changes can be previewed; pass a `target` to modify it in place.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from verigrid.operators import replication
from verigrid.plans import study
from verigrid.plans.workspace import Inputs
from verigrid.runtime import materialize, new_temp_path, releasing_stages
from verigrid.sources import schemas
from verigrid.sources.folders import FolderTable
from verigrid.sources.locations import (
    DataSource,
    Location,
    get_table_location,
    open_table,
    read_layout,
)


@releasing_stages
def load_replica(
    spark: SparkSession,
    *,
    source: Location,
    target: Location,
    load_time: datetime | None = None,
    lookback_days: int | None = None,
    key: str = "id",
) -> DataFrame:
    """Append reports newer than the target's watermark (its latest date) and return the full target table.

    Source and target may each be a directory, catalog table or database table; the target is created if missing.
    Rows are stamped with `load_time` (default: now). A failed load can be retried without losing or duplicating
    rows. Setting `lookback_days` also recovers late-arriving rows whose `key` is not in the target.
    """
    replica = open_table(spark, target)
    read_reports = partial(read_layout, spark, source, schemas.REPORTS_SCHEMA)
    replication.append_incremental(read_reports, replica, load_time, lookback_days, key)
    return schemas.REPLICA_SCHEMA.conform(replica.read())


def replicate_observations(
    spark: SparkSession,
    data: DataSource,
    *,
    target: Location | None = None,
    load_time: datetime = study.LOAD_TIME,
) -> DataFrame:
    """Incrementally load reports dated after the replica's watermark."""
    source = get_table_location(data, schemas.REPORTS_SCHEMA.name)
    target = target or _create_working_replica(spark, data)
    return load_replica(spark, source=source, target=target, load_time=load_time)


def replicate_with_lookback(
    spark: SparkSession,
    data: DataSource,
    *,
    target: Location | None = None,
    load_time: datetime = study.LOAD_TIME,
    lookback_days: int = 11,
    key: str = "id",
) -> DataFrame:
    """Load new reports, and recover late-arriving rows and rows missed by an interrupted load."""
    source = get_table_location(data, schemas.REPORTS_SCHEMA.name)
    target = target or _create_working_replica(spark, data)
    return load_replica(
        spark,
        source=source,
        target=target,
        load_time=load_time,
        lookback_days=lookback_days,
        key=key,
    )


def replica_upsert(
    spark: SparkSession,
    data: DataSource,
    *,
    target: str | None = None,
    load_time: datetime = study.LOAD_TIME,
) -> DataFrame:
    """Upsert the reports into a replica directory by ID, so that corrections replace stale values.

    The result is staged next to the target and renamed into place, so an interrupted merge leaves the target unchanged.
    """
    replica, existing_df = _resolve_replica_target(spark, data, target)
    merged_df = materialize(
        replication.upsert(Inputs(spark, data).reports, existing_df, load_time)
    )
    replica.replace(merged_df.drop("change"))
    return merged_df


def replica_deduplicate(
    spark: SparkSession, data: DataSource, *, target: str | None = None
) -> DataFrame:
    """Remove duplicate rows left in a replica directory by repeated loads."""
    replica, existing_df = _resolve_replica_target(spark, data, target)
    deduplicated_df = materialize(replication.deduplicate(existing_df))
    replica.replace(deduplicated_df.drop("n_copies"))
    return deduplicated_df


def replica_reconcile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Reconcile source and replica by date to find missing, duplicate and stale rows."""
    inputs = Inputs(spark, data)
    return replication.reconcile(inputs.reports, inputs.read(schemas.REPLICA_SCHEMA))


@releasing_stages
def late_delivery_report(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the late-arriving rows in each delivery that a watermark-based load would miss."""
    return replication.count_late_arrivals(Inputs(spark, data).reports)


def _create_working_replica(spark: SparkSession, data: DataSource) -> str:
    replica, existing_df = _resolve_replica_target(spark, data, None)
    existing_df.write.parquet(replica.path)
    return replica.path


def _resolve_replica_target(
    spark: SparkSession, data: DataSource, target: str | None
) -> tuple[FolderTable, DataFrame]:
    """Return the target table and the existing replica rows."""
    replica = FolderTable(spark, target or new_temp_path(spark, "replica"))
    existing_df = (
        replica.read()
        if target
        else Inputs(spark, data).stored(schemas.REPLICA_SCHEMA.name)
    )
    return replica, schemas.REPLICA_SCHEMA.conform(existing_df)
