"""The station registry: one id and one position for each station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verigrid.functions.geodesy import CRS, is_valid_position
from verigrid.functions.identifiers import pad_station_id


def station_positions(entries: DataFrame) -> DataFrame:
    """Deduplicate entries to one valid position per padded id, with a count of its distinct positions.

    Conflicts resolve to the southernmost, then westernmost position, regardless of row order.
    """
    valid_entries = entries.where(
        F.isnotnull("station") & is_valid_position("longitude", "latitude")
    )
    positions = valid_entries.select(
        pad_station_id("station").alias("station"), "latitude", "longitude"
    )
    deduplicated = (
        positions.distinct()
        .groupBy("station")
        .agg(
            F.min(F.struct("latitude", "longitude")).alias("position"),
            F.count("*").alias("n_positions"),
        )
    )
    return deduplicated.select(
        "station",
        F.col("position.longitude").alias("longitude", metadata={"crs": CRS}),
        F.col("position.latitude").alias("latitude", metadata={"crs": CRS}),
        "n_positions",
    )


def merge_registries(registry: DataFrame, export: DataFrame) -> DataFrame:
    """Upsert positions from an export and record each station's `change` type. No station is deleted."""
    old_positions = registry.select(
        "station",
        F.col("longitude").alias("old_longitude"),
        F.col("latitude").alias("old_latitude"),
    )
    change_type = (
        F.when(F.isnull("old_latitude"), "added")
        .when(F.isnull("latitude"), "registry_only")
        .when(
            F.expr("latitude = old_latitude AND longitude = old_longitude"), "unchanged"
        )
        .otherwise("moved")
    )
    return old_positions.join(export, "station", "full").select(
        "station",
        F.coalesce("longitude", "old_longitude").alias("longitude"),
        F.coalesce("latitude", "old_latitude").alias("latitude"),
        "old_longitude",
        "old_latitude",
        change_type.alias("change"),
    )


def exclusion_report(
    entries: DataFrame,
    positions: DataFrame,
    located_stations: DataFrame,
    report_counts: DataFrame,
) -> DataFrame:
    """Return the first step, if any, that excludes each registered or reporting station."""
    registered = entries.select(pad_station_id("station").alias("station")).dropna()
    combined = report_counts
    for step, stations in enumerate((registered, positions, located_stations), start=1):
        passed = stations.select("station", F.lit(step).alias("step"))
        combined = combined.unionByName(passed, allowMissingColumns=True)
    summary = combined.groupBy("station").agg(
        *(
            F.zeroifnull(F.max(name)).alias(name)
            for name in ("step", "n_reports", "n_days")
        )
    )
    status = (
        F.when(F.col("step") == 0, "unregistered")
        .when(F.col("step") == 1, "no_position")
        .when(F.col("step") == 2, "outside")
        .when(F.col("n_days") == 0, "no_observations")
        .otherwise("usable")
    )
    return summary.select("station", status.alias("status"), "n_reports", "n_days")
