"""Time range filters that can be rendered as a Spark condition or a SQL predicate."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time
from functools import reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from verigrid.functions.dates import date_literal, run_literal, run_start


class Periods(NamedTuple):
    """A filter for rows whose `column` is in any of the inclusive `ranges` of dates or naive timestamps."""

    column: str
    ranges: Sequence[tuple[date, date]]

    @classmethod
    def after(cls, column: str, high_water_mark: date) -> "Periods":
        return cls(
            column,
            (
                [(date.fromordinal(high_water_mark.toordinal() + 1), date.max)]
                if high_water_mark < date.max
                else []
            ),
        )

    @classmethod
    def days(cls, column: str, dates: Iterable[date]) -> "Periods":
        """Build a filter for the given dates, merging consecutive dates into ranges."""
        date_groups = groupby(
            enumerate(sorted(set(dates))),
            lambda indexed: indexed[1].toordinal() - indexed[0],
        )
        date_groups = ([day for _, day in group] for _, group in date_groups)
        return cls(column, [(group[0], group[-1]) for group in date_groups])

    @classmethod
    def instants(cls, column: str, timestamps: Iterable[date | datetime]) -> "Periods":
        """Build a filter for the given naive timestamps, treating dates as midnight."""
        return cls(
            column, [(timestamp, timestamp) for timestamp in map(run_start, timestamps)]
        )

    def condition(self) -> Column:
        def to_literal(value: date) -> Column:
            return (
                run_literal(value)
                if isinstance(value, datetime)
                else date_literal(value)
            )

        column = F.col(self.column)
        point_filter = column.isin(
            [to_literal(start) for start, end in self.ranges if start == end]
        )
        range_filters = [
            (
                column >= to_literal(start)
                if end == date.max
                else column.between(to_literal(start), to_literal(end))
            )
            for start, end in self.ranges
            if start != end
        ]
        return (
            reduce(or_, range_filters)
            if range_filters and len(range_filters) == len(self.ranges)
            else reduce(or_, range_filters, point_filter)
        )

    def sql(self, quoted_column: str, stored_type: str) -> str:
        """Return the predicate to push down to a database. Filtering of times stored as text is left to Spark."""
        if stored_type not in ("date", "timestamp", "timestamp_ntz"):
            return "1 = 1"

        def format_bound(value: date, default_time: time) -> str:
            timestamp = (
                value
                if isinstance(value, datetime)
                else datetime.combine(value, default_time)
            )
            return sql_literal(timestamp.date() if stored_type == "date" else timestamp)

        predicates = [
            f"{quoted_column} BETWEEN {format_bound(start, time.min)} AND {format_bound(end, time.max)}"
            for start, end in self.ranges
        ]
        return f"({' OR '.join(predicates or ['1 = 0'])})"


def sql_literal(value: int | date) -> str:
    """Format an integer, date or timestamp as a portable SQL literal, using JDBC escape syntax."""
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ')}'}}"
    return (
        f"{{d '{value.isoformat()}'}}" if isinstance(value, date) else str(int(value))
    )
