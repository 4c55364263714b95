"""Raw station reports: validation, daily aggregation and the day-of-year climatology.

Every aggregation starts with a partial aggregate by station and date, which limits data skew. A
station that sends a third of all reports reaches the shuffle as a few rows per day, and after the
shuffle each station has at most one row per day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from verigrid.functions.dates import date_of_doy, matches_days_of_year
from verigrid.functions.identifiers import pad_station_id
from verigrid.functions.values import (
    fahrenheit_to_celsius,
    finite_or_null,
    inches_to_mm,
    is_finite,
)
from verigrid.runtime import spread
from verigrid.settings import PRECIPITATION_SENTINEL, TEMPERATURE_SENTINEL

STATION_DAY_KEYS = ("station", "obs_date")


def has_station_and_date() -> Column:
    """Return whether a report has a non-null station and observation date."""
    return F.isnotnull("station") & F.isnotnull("obs_date")


def has_valid_maximum() -> Column:
    """Return whether a report is valid for the climatology, which ignores precipitation."""
    return has_station_and_date() & _is_valid_reading(
        "temperature_maximum", TEMPERATURE_SENTINEL
    )


def is_usable() -> Column:
    """Return whether a report is valid for the daily table. The minimum temperature is optional."""
    return has_valid_maximum() & _has_valid_precipitation()


def get_rejected_reports(reports: DataFrame) -> DataFrame:
    """Return the unusable reports with all their columns and the first matching rejection `reason`."""
    reason = (
        F.when(F.isnull("station"), "no_station")
        .when(F.isnull("obs_date"), "no_date")
        .when(finite_or_null("temperature_maximum").isNull(), "tmax_missing")
        .when(F.col("temperature_maximum") == TEMPERATURE_SENTINEL, "tmax_sentinel")
        .when(finite_or_null("precipitation").isNull(), "precipitation_missing")
        .when(
            F.col("precipitation") == PRECIPITATION_SENTINEL, "precipitation_sentinel"
        )
    )
    return reports.withColumn("reason", reason).where(F.isnotnull("reason"))


def get_usable_maxima(reports: DataFrame) -> DataFrame:
    """Return each usable report's station, date and `tmax`, for jobs that need no daily aggregation."""
    tmax = fahrenheit_to_celsius("temperature_maximum").alias("tmax")
    return reports.where(is_usable()).select(
        pad_station_id("station").alias("station"), "obs_date", tmax
    )


def daily_observations(reports: DataFrame) -> DataFrame:
    """Aggregate usable reports by station and day, in Celsius and mm. Reports are not deduplicated."""
    return _group_by_station_day(reports.where(is_usable())).agg(
        fahrenheit_to_celsius(F.max("temperature_maximum")).alias("tmax"),
        fahrenheit_to_celsius(F.min(_valid_minimum())).alias("tmin"),
        inches_to_mm(F.sum("precipitation")).alias("precipitation"),
        F.count("*").alias("n_reports"),
    )


def combine_days(days: DataFrame, *further: Column) -> DataFrame:
    """Merge daily aggregates that were computed from disjoint sets of reports."""
    return days.groupBy(*STATION_DAY_KEYS).agg(
        F.max("tmax").alias("tmax"),
        F.min("tmin").alias("tmin"),
        F.sum("precipitation").alias("precipitation"),
        F.sum("n_reports").alias("n_reports"),
        *further,
    )


def daily_maxima(reports: DataFrame, n_reports: int | None = None) -> DataFrame:
    """Return the maximum temperature per station and day, as `tmax` in Celsius.

    If `n_reports` is given, repartition into bounded-size partitions first, so scan tasks hold no aggregation state.
    """
    station = pad_station_id("station").alias("station")
    readings = reports.where(has_valid_maximum()).select(
        station, "obs_date", "temperature_maximum"
    )
    if n_reports is not None:
        readings = spread(readings, *STATION_DAY_KEYS, n_rows=n_reports)
    return readings.groupBy(*STATION_DAY_KEYS).agg(
        fahrenheit_to_celsius(F.max("temperature_maximum")).alias("tmax")
    )


def climatology(maxima: DataFrame) -> DataFrame:
    """Compute the mean daily maximum by station and day of year, without leap-year alignment."""
    means = maxima.groupBy("station", F.dayofyear("obs_date").alias("doy")).agg(
        F.avg("tmax").alias("clim_tmax"), F.count("*").alias("n_years")
    )
    clim_date = date_of_doy("doy").alias("clim_date")
    return means.select("station", "doy", clim_date, "clim_tmax", "n_years")


def daily_with_climatology(
    reports: DataFrame,
    doys: Sequence[int] | None = None,
    last_year: int | None = None,
    *further: str
) -> DataFrame:
    """Compute daily observations with `doy` and `clim_tmax` in one pass; `further` may include `n_reports`.

    With `doys`, the scan skips other days in the years up to `last_year` (default: the current year). If
    `clim_tmax` is unused, Catalyst prunes the window and pushes a later `obs_date` filter down to the scan.
    """
    reports = reports.where(has_valid_maximum())
    if doys is not None:
        reports = reports.where(
            matches_days_of_year("obs_date", doys, last_year or date.today().year)
        )
    usable = _has_valid_precipitation()
    days = _group_by_station_day(reports).agg(
        F.max("temperature_maximum").alias("maximum"),
        fahrenheit_to_celsius(
            F.max(F.when(usable, F.col("temperature_maximum")))
        ).alias("tmax"),
        fahrenheit_to_celsius(F.min(F.when(usable, _valid_minimum()))).alias("tmin"),
        inches_to_mm(F.sum(F.when(usable, F.col("precipitation")))).alias(
            "precipitation"
        ),
        F.count_if(usable).alias("n_reports"),
    )
    climatology_window = Window.partitionBy("station", "doy")
    return (
        days.withColumn("doy", F.dayofyear("obs_date"))
        .withColumn(
            "clim_tmax",
            fahrenheit_to_celsius(F.avg("maximum").over(climatology_window)),
        )
        .where(F.isnotnull("tmax"))
        .select(
            *STATION_DAY_KEYS,
            "doy",
            "tmax",
            "tmin",
            "precipitation",
            "clim_tmax",
            *further,
        )
    )


def count_reports(reports: DataFrame) -> DataFrame:
    """Count each station's total reports (`n_reports`) and days with a usable report (`n_days`)."""
    daily_counts = _group_by_station_day(reports.where(F.isnotnull("station"))).agg(
        F.count("*").alias("n_reports"), F.bool_or(is_usable()).alias("usable")
    )
    return daily_counts.groupBy("station").agg(
        F.sum("n_reports").alias("n_reports"), F.count_if("usable").alias("n_days")
    )


def find_reporting_gaps(days: DataFrame) -> DataFrame:
    """Return the ranges of missing dates between each station's consecutive observations."""
    next_obs_date = F.lead("obs_date").over(
        Window.partitionBy("station").orderBy("obs_date")
    )
    return days.select(
        "station",
        F.date_add("obs_date", 1).alias("gap_start"),
        F.date_sub(next_obs_date, 1).alias("gap_end"),
        (F.datediff(next_obs_date, "obs_date") - 1).alias("n_days"),
    ).where("n_days > 0")


def state_anomalies(days: DataFrame, station_states: DataFrame) -> DataFrame:
    """Average station observations and their `tmax` anomalies from climatology by state and day."""
    return (
        days.join(station_states.select("station", "region_id"), "station")
        .groupBy("region_id", "obs_date")
        .agg(
            F.count("*").alias("n_stations"),
            F.avg("tmax").alias("tmax"),
            F.avg(F.col("tmax") - F.col("clim_tmax")).alias("tmax_anomaly"),
            F.avg("precipitation").alias("precipitation"),
        )
    )


def _group_by_station_day(reports: DataFrame) -> GroupedData:
    return reports.groupBy(pad_station_id("station").alias("station"), "obs_date")


def _is_valid_reading(col_name: str, sentinel: float) -> Column:
    return is_finite(col_name) & (F.col(col_name) != sentinel)


def _has_valid_precipitation() -> Column:
    return _is_valid_reading("precipitation", PRECIPITATION_SENTINEL)


def _valid_minimum() -> Column:
    col_name = "temperature_minimum"
    return F.when(_is_valid_reading(col_name, TEMPERATURE_SENTINEL), F.col(col_name))
