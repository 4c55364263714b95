"""Table profiling: column metadata, missing and distinct counts, and first and last rows."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampNTZType,
    VariantType,
)

from verigrid.functions.values import verbatim
from verigrid.runtime import materialize_with_metrics

# 2^15 registers give distinct counts a standard error of 0.6%.
_SKETCH_BITS = 15

# Types that sort the same in files and databases as in Spark, and round-trip through a string cast.
_SIMPLE_SORT_TYPES = (IntegralType, DateType, TimestampNTZType)


class TableProfile(NamedTuple):
    """The results of `profile_columns` and `head_and_tail` for a table."""

    columns: DataFrame
    ends: DataFrame


def profile(
    table: DataFrame, name: str, n_head: int, n_tail: int, order: Sequence[str] = ()
) -> TableProfile:
    """Return a table's column profile and its head and tail rows.

    If the first sort key is an integer, date or timestamp_ntz, one full scan is enough. It assigns rows
    round-robin to max(n_head, n_tail) buckets. Every bucket has a row at or below the largest bucket minimum,
    so that value bounds the head; likewise, the smallest bucket maximum bounds the tail. Filtering on these
    bounds lets the head and tail queries skip the files and pages between them.
    """
    key_schema = table.select(_sort_keys(table, order)[:1]).schema
    if not key_schema or not isinstance(key_schema[0].dataType, _SIMPLE_SORT_TYPES):
        return TableProfile(
            profile_columns(table, name), head_and_tail(table, n_head, n_tail, order)
        )
    key = verbatim(key_schema[0].name)
    n_buckets = max(n_head, n_tail, 1)
    # Use a name longer than any existing column name to avoid a collision.
    bucket_col = "_" * (1 + max(map(len, table.columns)))

    def compute_bound(
        agg_fn: Callable[[Column], Column], merge_fn: Callable[[Column], Column]
    ) -> Column:
        extremes = F.array_compact(
            F.array(
                *(agg_fn(F.when(F.col(bucket_col) == n, key)) for n in range(n_buckets))
            )
        )
        return F.when(F.size(extremes) == n_buckets, merge_fn(extremes)).cast("string")

    summary = table.withColumn(
        bucket_col, F.monotonically_increasing_id() % n_buckets
    ).agg(
        _column_metadata(table, name),
        compute_bound(F.min, F.array_max).alias("low"),
        compute_bound(F.max, F.array_min).alias("high"),
    )
    summary, bounds = materialize_with_metrics(
        summary, low=F.max("low"), high=F.max("high")
    )
    low, high = (
        F.lit(bounds[bound_name]).cast(key_schema[0].dataType)
        for bound_name in ("low", "high")
    )
    candidates = (
        table
        if bounds["low"] is None
        else table.where(key.isNull() | (key <= low) | (key >= high))
    )
    return TableProfile(
        summary.select(F.inline("columns")),
        head_and_tail(candidates, n_head, n_tail, order),
    )


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """Return one row per column with its position, type and count of nulls and NaNs, in one scan."""
    return table.agg(_column_metadata(table, name)).select(F.inline("columns"))


def profile_distinct_counts(table: DataFrame, name: str) -> DataFrame:
    """Return one row per column with its non-missing count and a HyperLogLog distinct count estimate."""

    def count_values(field: StructField) -> Column:
        hashed = F.when(~_is_missing(field), F.xxhash64(verbatim(field.name)))
        return F.struct(
            F.lit(name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.count_if(~_is_missing(field)).alias("n_present"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS)).alias(
                "n_distinct"
            ),
        )

    column_stats = F.array(*map(count_values, table.schema))
    return table.agg(column_stats.alias("columns")).select(F.inline("columns"))


def head_and_tail(
    table: DataFrame, n_head: int, n_tail: int, order: Sequence[str] = ()
) -> DataFrame:
    """Return the first and last rows by `order`, then by the other atomic columns, with `side` and `row_no`.

    Each task keeps only its own top and bottom N rows, which avoids a global sort.
    """
    keys = _sort_keys(table, order)
    entry = F.struct(
        F.struct(*keys).alias("key"),
        F.struct(*map(verbatim, table.columns)).alias("row"),
    )
    sorted_entries = F.array_sort(
        F.collect_list(entry),
        lambda a, b: (a.key > b.key).cast("int") - (a.key < b.key).cast("int"),
    )

    def with_row_numbers(df: DataFrame, side: str) -> DataFrame:
        indexed = df.agg(sorted_entries.alias("entries")).select(
            F.posexplode("entries.row")
        )
        return indexed.select(
            F.lit(side).alias("side"), (F.col("pos") + 1).alias("row_no"), "col.*"
        )

    head = table.orderBy(keys).limit(n_head)
    tail = table.orderBy([key.desc() for key in keys]).limit(n_tail)
    return with_row_numbers(head, "head").unionByName(with_row_numbers(tail, "tail"))


def _sort_keys(table: DataFrame, order: Sequence[str]) -> list[Column]:
    tie_breakers = [
        field.name
        for field in table.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return [verbatim(name) for name in dict.fromkeys([*order, *tie_breakers])]


def _column_metadata(table: DataFrame, name: str) -> Column:
    column_stats = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count_if(_is_missing(field)).alias("n_missing"),
        )
        for position, field in enumerate(table.schema, start=1)
    ]
    return F.array(*column_stats).alias("columns")


def _is_missing(field: StructField) -> Column:
    value = verbatim(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return value.isNull() | value.isNaN()
    return value.isNull()
