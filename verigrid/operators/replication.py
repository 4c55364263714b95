"""Report replication: incremental loads, upserts, deduplication and reconciliation.

Rows are copied and compared exactly as they are: null equals null, NaN equals NaN, and nothing is
padded or cleaned.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.functions.dates import utc_literal
from verigrid.functions.identifiers import pad_station_id
from verigrid.operators.ranking import with_preceding_max
from verigrid.runtime import broadcast_if_small, fits_broadcast, materialize_with_count
from verigrid.sources.locations import Table
from verigrid.sources.periods import Periods
from verigrid.sources.schemas import REPORTS_SCHEMA

# The high-water mark of a replica with no dated rows.
INITIAL_HIGH_WATER_MARK = date(1970, 1, 1)

SHARED_COLUMNS = list(REPORTS_SCHEMA.columns)


def get_high_water_mark(target: Table) -> date:
    """Return the target's latest `obs_date`, after recovering any interrupted load.

    Read errors propagate, because they must not trigger a full reload from 1970.
    """
    target.recover()
    return (
        target.latest("obs_date") if target.exists() else None
    ) or INITIAL_HIGH_WATER_MARK


def load_timestamp(load_time: datetime | None) -> Column:
    """Return the `imported_at` literal for a whole load: `load_time`, or the current time by default."""
    return utc_literal(load_time or datetime.now(UTC))


def append_incremental(
    source: DataFrame | Callable[[Periods], DataFrame],
    target: Table,
    load_time: datetime | None = None,
    lookback_days: int | None = None,
    key: str = "id",
) -> None:
    """Append the source rows dated after the target's high-water mark, in a single write.

    With `lookback_days`, rows dated up to that many days earlier are included too, and rows whose `key`
    already exists in the target are skipped. A callable `source` reads only the required date range.
    """
    date_range = Periods.after(
        "obs_date", get_high_water_mark(target) - timedelta(days=lookback_days or 0)
    )
    incoming = (
        source.where(date_range.condition())
        if isinstance(source, DataFrame)
        else source(date_range)
    )
    if lookback_days is not None and target.exists():
        incoming = _filter_new_keys(incoming, target.read(), key)
    target.append(incoming.withColumn("imported_at", load_timestamp(load_time)))


def _filter_new_keys(incoming: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in the target, using a null-safe anti join.

    A typical load has few keys, so they are broadcast to filter the target without shuffling it.
    """
    incoming_keys, n_incoming_keys = materialize_with_count(
        incoming.select(key).distinct()
    )
    target_keys = target.select(F.col(key).alias("known_key"))
    join_condition = F.col(key).eqNullSafe(F.col("known_key"))
    if fits_broadcast(n_incoming_keys):
        matched_keys = target_keys.join(
            F.broadcast(incoming_keys), join_condition, "left_semi"
        ).distinct()
    else:
        matched_keys = target_keys.distinct().join(
            incoming_keys.hint("merge"), join_condition, "left_semi"
        )
    return incoming.join(
        broadcast_if_small(*materialize_with_count(matched_keys)),
        join_condition,
        "left_anti",
    )


def upsert(
    source: DataFrame, target: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Merge each id's latest source record into the target, returning one row per id with its `change` type."""
    sort_cols = [
        "partition_key",
        *(name for name in SHARED_COLUMNS if name not in ("id", "partition_key")),
    ]
    incoming = source.groupBy("id").agg(F.max(F.struct(*sort_cols)).alias("incoming"))
    latest_stored = F.max(F.struct(F.struct(*sort_cols).alias("stored"), "imported_at"))
    existing = (
        target.groupBy("id").agg(latest_stored.alias("kept")).select("id", "kept.*")
    )
    change_type = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("incoming"), "target_only")
        .when(F.col("incoming") == F.col("stored"), "unchanged")
        .otherwise("updated")
    )
    is_changed = change_type.isin("inserted", "updated")
    merged = incoming.join(existing, "id", "full").select(
        "id",
        *(F.coalesce("incoming", "stored")[name].alias(name) for name in sort_cols),
        F.when(is_changed, load_timestamp(load_time))
        .otherwise(F.col("imported_at"))
        .alias("imported_at"),
        change_type.alias("change"),
    )
    return merged.select(*SHARED_COLUMNS, "imported_at", "change")


def deduplicate(replica: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its earliest `imported_at` and occurrence count (`n_copies`)."""
    return replica.groupBy(SHARED_COLUMNS).agg(
        F.min("imported_at").alias("imported_at"), F.count("*").alias("n_copies")
    )


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count the target's missing and surplus rows per date, including duplicates.

    For dates absent from the target, source rows are only counted, not shuffled individually.
    """
    target_dates = target.selectExpr(
        "obs_date AS target_date", "true AS comparable"
    ).distinct()
    target_dates = broadcast_if_small(*materialize_with_count(target_dates))
    masked_cols = {
        name: F.when(F.col("comparable"), F.col(name))
        for name in SHARED_COLUMNS
        if name != "obs_date"
    }
    source = source.join(
        target_dates, F.expr("obs_date <=> target_date"), "left"
    ).withColumns(masked_cols)
    combined = source.select(
        *SHARED_COLUMNS, F.lit(True).alias("in_source")
    ).unionByName(target.select(*SHARED_COLUMNS, F.lit(False).alias("in_source")))
    row_counts = combined.groupBy(SHARED_COLUMNS).agg(
        F.count_if("in_source").alias("source_rows"),
        F.count_if(~F.col("in_source")).alias("target_rows"),
    )
    count_diff = F.col("source_rows") - F.col("target_rows")
    return row_counts.groupBy("obs_date").agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum("target_rows").alias("target_rows"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_rows"),
        F.bool_and(count_diff == 0).alias("in_sync"),
    )


def count_late_arrivals(reports: DataFrame) -> DataFrame:
    """Return, per batch, the high-water mark set by earlier batches and the number of late rows it would exclude."""
    batched_reports = reports.where(F.isnotnull("partition_key"))
    batch_stats = batched_reports.groupBy("partition_key").agg(
        F.max("obs_date").alias("last_date"),
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("obs_date")).alias("n_undated"),
    )
    stats_with_mark = with_preceding_max(
        batch_stats, ["partition_key"], "last_date", "mark"
    )
    high_water_mark = F.greatest("mark", F.lit(INITIAL_HIGH_WATER_MARK)).alias("mark")
    batches, n_batches = materialize_with_count(
        stats_with_mark.select("partition_key", high_water_mark, "n_rows", "n_undated")
    )
    late_counts = (
        batched_reports.join(broadcast_if_small(batches, n_batches), "partition_key")
        .where("obs_date <= mark")
        .groupBy("partition_key")
        .agg(
            F.count("*").alias("n_late"),
            F.count_distinct(pad_station_id("station")).alias("n_late_stations"),
        )
    )
    n_new = F.expr("n_rows - n_undated - n_late").alias("n_new")
    summary = batches.join(late_counts, "partition_key", "left").fillna(0)
    return summary.select(*batches.columns, "n_late", n_new, "n_late_stations")
