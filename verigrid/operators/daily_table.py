"""A persisted table of daily observations, updated incrementally as deliveries arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.operators.observations import combine_days, daily_observations
from verigrid.runtime import materialize
from verigrid.sources.folders import KeyedTable


def merge_deliveries(
    table: KeyedTable, reports: DataFrame, max_delivery: str | None = None
) -> None:
    """Aggregate and upsert the deliveries after the table's `last_delivery`, up to and including `max_delivery`.

    Only affected partitions are written, regardless of age, and they are committed together with
    the `last_delivery` watermark. Reports with a null delivery key are included only in the initial load.
    """
    metadata, (new_reports, latest_delivery) = table.notes(), get_new_deliveries(
        table, reports, max_delivery
    )
    if metadata and latest_delivery is None:
        return
    daily_obs = daily_observations(new_reports)
    daily_obs = (
        _merge_with_stored_days(table, daily_obs)
        if metadata
        else daily_obs.withColumn("change", F.lit("inserted"))
    )
    update_no = metadata.get("update_no", 0) + 1
    table.merge(
        daily_obs.withColumn("update_no", F.lit(update_no)),
        last_delivery=latest_delivery,
        update_no=update_no,
    )


def get_new_deliveries(
    table: KeyedTable, reports: DataFrame, max_delivery: str | None
) -> tuple[DataFrame, str | None]:
    """Return the reports after the table's `last_delivery` and up to `max_delivery`, and their latest delivery key."""
    delivery = F.col("partition_key")
    metadata = table.notes()
    if max_delivery is not None:
        reports = reports.where(is_delivered_by(max_delivery))
    if metadata:
        watermark = metadata["last_delivery"]
        reports = reports.where(
            delivery.isNotNull() if watermark is None else delivery > watermark
        )
    (latest_delivery,) = reports.agg(F.max(delivery)).first()
    # Apply an upper bound, because a database source may receive more deliveries after the query above.
    return reports.where(is_delivered_by(latest_delivery)), latest_delivery


def is_delivered_by(last_delivery: str | None) -> Column:
    """Check whether a report's delivery key is null or no later than `last_delivery`."""
    return F.isnull("partition_key") | (F.col("partition_key") <= F.lit(last_delivery))


def is_latest_update(table: KeyedTable, after: str | None = None) -> Column:
    """Check whether a row was written by the latest update and that update loaded a delivery later than `after`."""
    metadata = table.notes()
    has_new_deliveries = after is None or (metadata["last_delivery"] or "") > after
    return (F.col("update_no") == metadata["update_no"]) & F.lit(has_new_deliveries)


def with_last_changes(table: KeyedTable, after: str | None = None) -> DataFrame:
    """Read the full table, setting `change` to `unchanged` for rows that do not match `is_latest_update`."""
    change = F.when(is_latest_update(table, after), F.col("change")).otherwise(
        "unchanged"
    )
    return table.read().withColumn("change", change).drop("update_no")


def _merge_with_stored_days(table: KeyedTable, daily_obs: DataFrame) -> DataFrame:
    daily_obs = materialize(daily_obs)
    partial_aggregates = daily_obs.unionByName(
        table.matching(daily_obs).select(daily_obs.columns)
    )
    return combine_days(
        partial_aggregates,
        F.when(F.count("*") == 1, "inserted").otherwise("updated").alias("change"),
    )
