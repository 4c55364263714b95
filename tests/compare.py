"""Helpers for comparing Spark results with SQL definitions and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from verigrid import definitions


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition against a directory of Parquet tables."""
    return run_duckdb_query(definitions.build_sql_statement(name), data_dir)


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples, nulls first."""
    collected_rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected_rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats use a tolerance because summation order can vary."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-7, err_msg=name
            )
        else:
            assert actual_col == expected_col, name


def _normalize_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc = pa.timestamp("us", "UTC")
    table = table.cast(
        pa.schema(
            (f.name, utc if getattr(f.type, "tz", None) else f.type)
            for f in table.schema
        )
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
