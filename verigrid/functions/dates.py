"""Date and timestamp helpers, all independent of the session time zone."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from verigrid.functions.values import ColumnOrName, column

# Reference year used to represent climatology days as dates.
CLIMATOLOGY_YEAR = 2023


def days_ago(days: int, today: date | None = None) -> date:
    """Return the date `days` days before `today`, which defaults to the current UTC date."""
    return (today or datetime.now(UTC).date()) - timedelta(days=days)


def run_start(run: date | datetime) -> datetime:
    """Return the run's start time as a naive UTC datetime. A date is treated as its 00:00 run."""
    if not isinstance(run, datetime):
        return datetime.combine(run, time())
    return run.astimezone(UTC).replace(tzinfo=None) if run.tzinfo else run


def run_literal(run: date | datetime) -> Column:
    """Return the run's start time as a literal comparable with `run_datetime`."""
    return F.lit(run_start(run).isoformat()).cast("timestamp_ntz")


def starts_at_midnight(run: ColumnOrName = "run_datetime") -> Column:
    return column(run) == column(run).cast("date").cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a literal for a date read from the data. Casts a string because `F.lit` rejects years before 1000."""
    return F.lit(day.isoformat()).cast("date")


def utc_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def matches_days_of_year(
    day: str, doys: Sequence[int], last_year: int, n_years: int = 30
) -> Column:
    """Return whether the day of year of `day` is in `doys`, for dates in any year.

    That predicate cannot be pushed down to the scan, so it is combined with a range predicate that can.
    The ranges exclude the longest gap between `doys` in each of the `n_years` up to `last_year`.
    """
    doy_filter = F.dayofyear(day).isin(list(doys))
    sorted_doys = sorted(doys)
    if not sorted_doys:
        return doy_filter
    gap_start, gap_end = max(
        zip(sorted_doys, [*sorted_doys[1:], sorted_doys[0] + 365]),
        key=lambda gap: gap[1] - gap[0],
    )
    last_year = min(last_year, date.max.year - 2)
    years = range(max(last_year - n_years, 1), last_year + 1)
    gaps = [
        [date(year, 1, 1) + timedelta(doy - 1) for doy in (gap_start, gap_end)]
        for year in years
    ]
    inner_ranges = [
        f"{day} BETWEEN DATE '{gap[1]}' AND DATE '{next_gap[0]}'"
        for gap, next_gap in pairwise(gaps)
    ]
    outer_ranges = [f"{day} <= DATE '{gaps[0][0]}'", f"{day} >= DATE '{gaps[-1][1]}'"]
    return doy_filter & F.expr(" OR ".join([*reversed(inner_ranges), *outer_ranges]))


def forecast_day(
    run: ColumnOrName = "run_datetime", day: ColumnOrName = "forecast_date"
) -> Column:
    """Return the lead time in days from the run's start to 00:00 on `day`, floored (-12 hours gives -1)."""
    run_date = column(run).cast("date")
    starts_after_midnight = column(run) > run_date.cast("timestamp_ntz")
    return F.datediff(day, run_date) - starts_after_midnight.cast("int")


def epoch_microseconds(timestamp: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the epoch, for use in window range frames."""
    elapsed = column(timestamp) - run_literal(date(1970, 1, 1))
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("long")


def date_of_doy(doy: ColumnOrName, year: int = CLIMATOLOGY_YEAR) -> Column:
    """Convert a day of year to a date. Day 366 of a non-leap year rolls over to 1 January."""
    return F.date_add(F.lit(date(year, 1, 1)), column(doy) - 1)


def days_of_year(start_date: date, end_date: date) -> list[int]:
    """Return the sorted, distinct days of year (1 to 366) in an inclusive date range."""
    dates = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return sorted({day.timetuple().tm_yday for day in dates})


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null for malformed or invalid dates."""
    text = column(text)
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))
