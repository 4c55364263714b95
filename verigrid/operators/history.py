"""Merge reports in the current and legacy schemas into a single observation history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verigrid.functions.dates import parse_iso_date
from verigrid.functions.identifiers import pad_station_id
from verigrid.operators.observations import STATION_DAY_KEYS, has_station_and_date
from verigrid.runtime import broadcast_if_small, materialize_with_count

READINGS = ("precipitation", "temperature_maximum", "temperature_minimum")

# Maps legacy column names to their current names.
LEGACY_COLUMN_MAPPING = {
    "station_id": "station",
    "maxtemp": "temperature_maximum",
    "mintemp": "temperature_minimum",
    "prcipitation": "precipitation",
}


def merge_history(
    reports: DataFrame, legacy_reports: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the merged history and the rows from either source rejected for lacking a valid station or date.

    Current reports take precedence over legacy reports for the same station day, even if their readings are missing.
    """
    current = _to_common_schema(reports, "current")
    legacy = _to_common_schema(
        legacy_reports.withColumnsRenamed(LEGACY_COLUMN_MAPPING), "legacy"
    )
    legacy = legacy.withColumn("obs_date", parse_iso_date("written_date"))
    rejection_reason = F.when(F.isnull("station"), "no_station").otherwise("no_date")
    rejected = (
        current.unionByName(legacy)
        .where(~has_station_and_date())
        .withColumn("reason", rejection_reason)
    )

    current = current.where(has_station_and_date())
    legacy = legacy.where(has_station_and_date())
    # Filter current keys to the legacy dates so that only the overlap is shuffled.
    legacy_dates = broadcast_if_small(
        *materialize_with_count(legacy.select("obs_date").distinct())
    )
    overlap = (
        current.join(legacy_dates, "obs_date", "left_semi")
        .select(*STATION_DAY_KEYS)
        .distinct()
    )
    existing_keys = broadcast_if_small(*materialize_with_count(overlap))
    merged = current.unionByName(
        legacy.join(existing_keys, list(STATION_DAY_KEYS), "left_anti")
    )
    return merged.drop("written_date"), rejected


def _to_common_schema(reports: DataFrame, origin: str) -> DataFrame:
    return reports.select(
        pad_station_id("station").alias("station"),
        "obs_date",
        *READINGS,
        F.lit(origin).alias("origin"),
        F.col("obs_date").cast("string").alias("written_date"),
    )
