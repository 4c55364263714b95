"""Arrow helpers for passing bounded-size groups between Spark and NumPy."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from verigrid.runtime import spread

Record = dict[str, Any]

_BLOCKS_PER_BATCH = 256


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Mapping[str, Any]],
    result_ddl: str,
    n_rows: int = 0,
) -> DataFrame:
    """Apply `func` to each group and return the group keys plus the columns declared in `result_ddl`.

    Each group must fit in one task's memory, so callers group by bounded-size tiles. `n_rows` is passed to `spread`.
    """
    prepend_keys, schema = _make_keyed_output(df, keys, result_ddl)
    groups = spread(df, *keys, n_rows=n_rows).groupBy(*keys)
    return groups.applyInArrow(lambda group: prepend_keys(group, func(group)), schema)


def map_groups_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[Mapping[str, Any]]],
    result_ddl: str,
) -> DataFrame:
    """Like `map_groups`, but stream each chunk that `func` yields. Use when the output can far exceed the group size."""
    prepend_keys, schema = _make_keyed_output(df, keys, result_ddl)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        for chunk in func(group):
            yield from prepend_keys(group, chunk).to_batches()

    return spread(df, *keys).groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Mapping[str, Any]],
    result_ddl: str,
    n_rows: int = 0,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames that have the same groups. `n_rows` is passed to `spread`."""
    prepend_keys, schema = _make_keyed_output(left_df, keys, result_ddl)
    # Re-alias the columns to avoid an ambiguous self-join error when both sides share lineage.
    right_df = right_df.select(*(F.col(name).alias(name) for name in right_df.columns))
    left, right = (
        spread(df, *keys, n_rows=n_rows).groupBy(*keys) for df in (left_df, right_df)
    )
    return left.cogroup(right).applyInArrow(
        lambda left_group, right_group: prepend_keys(
            left_group, func(left_group, right_group)
        ),
        schema,
    )


def with_array_column(
    df: DataFrame, column: str, func: Callable[[Record], np.ndarray]
) -> DataFrame:
    """Apply `func` to each row and add the result as a flat array of doubles. Intended for one data block per row."""

    def append_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCKS_PER_BATCH):
                chunk = batch.slice(start, _BLOCKS_PER_BATCH)
                yield chunk.append_column(
                    column, pa.array([func(row).ravel() for row in iter_records(chunk)])
                )

    return df.mapInArrow(
        append_column,
        StructType([*df.schema, *StructType.fromDDL(f"{column} array<double>")]),
    )


def sum_arrays_by_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Sum each group's arrays element-wise. Partial aggregation allows groups of any size."""
    elements = df.select(*keys, F.posexplode(column).alias("place", "element"))
    sums = elements.groupBy(*keys, "place").agg(F.sum("element").alias("total"))
    return sums.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("place", "total")))["total"].alias(column)
    )


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Buffer whole batches, yielding a table whenever the buffer reaches `n_rows`, then any remainder."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def table_to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack numeric columns into a matrix, converting nulls to NaN."""
    return np.column_stack([table[name].to_numpy() for name in columns])


def iter_records(table: pa.Table | pa.RecordBatch) -> Iterator[Record]:
    """Iterate over rows as dicts keyed by column name, converting list values to NumPy arrays."""

    def convert_scalar(scalar: pa.Scalar) -> Any:
        return (
            scalar.values.to_numpy()
            if scalar.is_valid and isinstance(scalar, pa.ListScalar)
            else scalar.as_py()
        )

    return (
        dict(zip(table.column_names, map(convert_scalar, row)))
        for row in zip(*table.columns)
    )


def stack_record_arrays(record: Record, columns: Sequence[str]) -> np.ndarray:
    """Stack a record's equal-length arrays as the columns of a matrix."""
    return np.column_stack([record[name] for name in columns])


def first(table: pa.Table, column: str) -> Any:
    """Return the first value of a column that is assumed constant within the group."""
    return table[column][0].as_py()


def _make_keyed_output(
    df: DataFrame, keys: Sequence[str], result_ddl: str
) -> tuple[Callable[[pa.Table, Mapping[str, Any]], pa.Table], StructType]:
    """Return a function that prepends a group's keys to its result columns, and the combined output schema."""
    keys, result_schema = list(keys), StructType.fromDDL(result_ddl)
    output_schema = StructType([*df.select(keys).schema, *result_schema])
    arrow_result_schema = to_arrow_schema(result_schema)
    arrow_output_schema = to_arrow_schema(output_schema)

    def prepend_keys(group: pa.Table, values: Mapping[str, Any]) -> pa.Table:
        result = pa.table(values, schema=arrow_result_schema)
        repeated_keys = (
            group.select(keys).slice(0, 1).take(np.zeros(result.num_rows, np.int32))
        )
        return pa.table(
            repeated_keys.columns + result.columns, schema=arrow_output_schema
        )

    return prepend_keys, output_schema
