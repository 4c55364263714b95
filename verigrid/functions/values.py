"""Column helpers for missing values, unit conversions and basic arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def verbatim(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots, spaces and backticks are literal."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite. NaN gives false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def fahrenheit_to_celsius(fahrenheit: ColumnOrName) -> Column:
    return (column(fahrenheit) - 32.0) * 5.0 / 9.0


def kelvin_to_celsius(kelvin: ColumnOrName) -> Column:
    return column(kelvin) - 273.15


def inches_to_mm(inches: ColumnOrName) -> Column:
    return column(inches) * 25.4


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to six decimal places so that summation order does not affect threshold comparisons."""
    return F.rint(column(value) * 1e6) / 1e6


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to [`low`, `high`]. Null becomes `low`."""
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))


def square(value: ColumnOrName) -> Column:
    return column(value) * column(value)


def weighted_mean(value: ColumnOrName, weight: Column) -> Column:
    """Return a weighted mean aggregate that ignores null values and their weights."""
    value = column(value)
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))
