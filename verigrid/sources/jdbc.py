"""Database tables over JDBC. The caller supplies the URL and credentials."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cached_property
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from verigrid.sources.database import Database
from verigrid.sources.part_loads import PartitionLoader
from verigrid.sources.periods import Periods, sql_literal

# Some databases represent integers as decimals.
_SPLITTABLE_TYPES = ("int", "bigint", "date", "decimal(38,0)")

# Limits for estimating partition bounds: candidate bounds per count query, and the number of count queries.
_MAX_BOUNDS_PER_QUERY = 128
_MAX_COUNT_QUERIES = 12


class JdbcTable:
    """A database table with parallel reads and appends over `n_splits` connections.

    Reads are range-partitioned on `split_column`, which defaults to the first integer or date column.
    See `Database` for `options`, and `PartitionLoader` for recovery from an interrupted append.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str,
        table: str,
        options: Mapping[str, str] | None = None,
        split_column: str | None = None,
        n_splits: int = 16,
    ):
        self.database = Database(spark, url, options)
        self.schema = schema
        self.table = table
        self.split_column = split_column
        self.n_splits = n_splits
        self._loads = PartitionLoader(self.database, schema, table, n_splits)

    @cached_property
    def name(self) -> str:
        return self.database.name(self.schema, self.table)

    @cached_property
    def columns(self) -> dict[str, str]:
        """The Spark type of each column."""
        return dict(self.database.read(self.name).dtypes)

    def recover(self) -> None:
        self._loads.finish()

    def exists(self) -> bool:
        return self.database.has_table(self.schema, self.table)

    def read(self, periods: Periods | None = None, **options: str) -> DataFrame:
        """Read all rows, or only those in `periods`. Spark pushes down further filters and projections.

        Partitions are balanced over the filtered rows. The latest day of a long history is therefore read over
        all connections, even though its IDs are clustered at the end of the table's range.
        """
        row_filter = self.condition(periods)
        return self.database.read(
            self.name,
            [f"{row_filter} AND {predicate}" for predicate in self._splits(row_filter)],
            **options,
        )

    def condition(self, periods: Periods | None) -> str:
        return (
            periods.sql(
                self.database.name(periods.column), self.columns[periods.column]
            )
            if periods
            else "1 = 1"
        )

    def latest(self, column: str) -> Any:
        """Return a column's maximum, computed in the database, or None if it has no values."""
        return self.database.ask(
            f"SELECT MAX({self.database.name(column)}) AS highest FROM {self.name}"
        )[0][0]

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the schema and table if they do not exist."""
        if not self.exists():
            if not self.database.has_schema(self.schema):
                self.database.execute(
                    f"CREATE SCHEMA {self.database.name(self.schema)}"
                )
            self.database.write(df.limit(0), self.name)
        self._loads.append(df)

    def even_splits(self, expression: str, row_filter: str) -> list[str]:
        """Return disjoint range predicates on an integer or date expression that roughly balance the filtered rows."""
        from_clause = f"FROM {self.name} WHERE {row_filter}"
        ((min_value, max_value, n_rows),) = self.database.ask(
            f"SELECT MIN({expression}) a, MAX({expression}) b, COUNT({expression}) c {from_clause}"
        )
        if not n_rows:
            return ["1 = 1"]
        to_int, from_int = (
            (date.toordinal, date.fromordinal)
            if isinstance(min_value, date)
            else (int, int)
        )

        def count_below(bounds: Sequence[int]) -> Sequence[int]:
            predicates = (
                f"{expression} < {sql_literal(from_int(bound))}" for bound in bounds
            )
            count_exprs = ", ".join(
                f"COUNT(CASE WHEN {predicate} THEN 1 END) c{i}"
                for i, predicate in enumerate(predicates)
            )
            return list(
                map(int, self.database.ask(f"SELECT {count_exprs} {from_clause}")[0])
            )

        bounds = estimate_partition_bounds(
            to_int(min_value),
            to_int(max_value),
            int(n_rows),
            self.n_splits,
            count_below,
        )
        bounds = [sql_literal(from_int(bound)) for bound in bounds]
        if not bounds:
            return ["1 = 1"]
        inner_predicates = [
            f"{expression} >= {lower} AND {expression} < {upper}"
            for lower, upper in pairwise(bounds)
        ]
        return [
            f"({expression} < {bounds[0]} OR {expression} IS NULL)",
            *inner_predicates,
            f"{expression} >= {bounds[-1]}",
        ]

    def _splits(self, row_filter: str) -> list[str]:
        column = self.split_column or next(
            (
                name
                for name, data_type in self.columns.items()
                if data_type in _SPLITTABLE_TYPES
            ),
            None,
        )
        return (
            self.even_splits(self.database.name(column), row_filter)
            if column and self.n_splits > 1
            else ["1 = 1"]
        )


def estimate_partition_bounds(
    min_value: int,
    max_value: int,
    n_rows: int,
    n_splits: int,
    count_below: Callable[[Sequence[int]], Sequence[int]],
) -> list[int]:
    """Approximate the quantiles between `min_value` and `max_value` using only cumulative counts from `count_below`.

    Ranges holding more than a quarter of a partition's target size are subdivided and recounted, so neither
    outliers nor skew put most rows in a single partition.
    """
    rows_below = {min_value: 0, max_value + 1: n_rows}
    for _ in range(_MAX_COUNT_QUERIES):
        ranges = pairwise(sorted(rows_below))
        dense_ranges = [
            (a, b)
            for a, b in ranges
            if b - a > 1 and 4 * n_splits * (rows_below[b] - rows_below[a]) > n_rows
        ]
        dense_ranges = [
            (a, b) for a, b in dense_ranges if rows_below[b] - rows_below[a] > 1
        ][:_MAX_BOUNDS_PER_QUERY]
        if not dense_ranges:
            break
        n_steps = _MAX_BOUNDS_PER_QUERY // len(dense_ranges) + 1
        candidates = sorted(
            {
                a + (b - a) * step // n_steps
                for a, b in dense_ranges
                for step in range(n_steps)
            }
            - rows_below.keys()
        )
        rows_below.update(zip(candidates, count_below(candidates)))
    bounds = {
        min(
            rows_below,
            key=lambda bound: abs(rows_below[bound] * n_splits - split * n_rows),
        )
        for split in range(1, n_splits)
    }
    return sorted(bound for bound in bounds if 0 < rows_below[bound] < n_rows)
