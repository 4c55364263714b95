"""Map band binning. A value's band index is the number of levels at or below it, so 0 is below the range."""

import math
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from verigrid.functions.values import ColumnOrName, clamp, column
from verigrid.settings import PRECIPITATION_ERROR_STEP


def band_index(value: ColumnOrName, levels: Sequence[float]) -> Column:
    """Return the band index of `value` for ascending `levels`, or null for null input.

    Typical levels (small multiples of 0.25) need a single table lookup. Several comparison chains per row
    would push Spark's generated code past the JVM's method size limit for compilation.
    """
    if any(level % 0.25 or abs(level) > 1000 for level in levels):
        levels_reached = F.filter(
            F.lit(list(map(float, levels))), lambda level: level <= column(value)
        )
        return F.when(column(value).isNotNull(), F.size(levels_reached))
    step = math.gcd(*(int(level * 4) for level in levels)) / 4 or 1.0
    steps = range(int(levels[0] / step) - 1, int(levels[-1] / step) + 1)
    lookup_table = ", ".join(str(bisect_right(levels, i * step)) for i in steps)
    lookup_index = (
        F.floor(clamp(value, levels[0] - step, levels[-1]) / step).cast("int")
        - steps.start
    )
    return F.when(
        column(value).isNotNull(), F.get(F.expr(f"array({lookup_table})"), lookup_index)
    )


def symmetric_band_index(
    value: ColumnOrName, limit: Column | float, step: Column | float
) -> Column:
    """Return the band index for levels -limit, -limit + step, ..., limit. `limit` must be a multiple of `step`."""
    value, limit = column(value), F.lit(limit)
    clamped = F.least(F.greatest(value, -limit - step), limit)
    return F.when(
        value.isNotNull(), F.floor(clamped / step) + limit / step + 1
    ).try_cast("int")


def error_limit(max_error: ColumnOrName) -> Column:
    """Return the precipitation error scale limit: `max_error` rounded half-even to the nearest 10, minimum 10."""
    return F.greatest(F.bround(max_error, -1), F.lit(float(PRECIPITATION_ERROR_STEP)))
