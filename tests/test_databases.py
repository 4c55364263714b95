"""Tests for reading from and loading into a database embedded in the Spark session's process."""

from datetime import date, timedelta
from math import isfinite

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_tables_equal, run_sql_definition, rows
from tests.samples import RUN_DATETIME, make_report
from verigrid.operators.warehouse import Dialect, Warehouse
from verigrid.plans.replication import load_replica
from verigrid.plans.warehouse import verify_from_warehouse
from verigrid.sources import part_loads, schemas
from verigrid.sources.editions import ReleaseStore
from verigrid.sources.jdbc import estimate_partition_bounds
from verigrid.sources.locations import (
    get_table_location,
    open_table,
    read_layout,
    read_table,
)
from verigrid.sources.part_loads import PartitionLoader
from verigrid.sources.periods import Periods

FIRST_DAY = date(2024, 1, 1)


@pytest.fixture
def location(tmp_path):
    return lambda table: {
        "url": f"jdbc:derby:memory:{tmp_path.name};create=true",
        "schema": "APP",
        "table": table,
        "n_splits": 4,
    }


def stored(spark, location, schema, records):
    """Write records to the database with upper-case column names and return the table location."""
    df = spark.createDataFrame(samples.make_arrow_table(schema, records), schema.ddl)
    target = open_table(spark, location)
    target.database.write(df.toDF(*map(str.upper, df.columns)), target.name)
    return location


def test_latest_day_of_long_history_is_balanced_across_partitions(spark, location):
    history = [make_report(n, FIRST_DAY + timedelta(n // 200)) for n in range(4000)]
    outliers = [
        make_report(n, FIRST_DAY + timedelta(19)) for n in (None, -(10**15), 10**15)
    ]
    source = stored(
        spark, location("reports"), schemas.REPORTS_SCHEMA, history + outliers
    )
    latest_df = read_layout(
        spark,
        source,
        schemas.REPORTS_SCHEMA,
        Periods.after("obs_date", FIRST_DAY + timedelta(18)),
    )
    assert rows(latest_df, "id") == [
        (n,) for n in (None, -(10**15), *range(3800, 4000), 10**15)
    ]
    partition_sizes = [
        size for _, size in rows(latest_df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) <= 64
    by_date_df = read_table(spark, {**source, "split_column": "OBS_DATE"})
    assert [
        size for _, size in rows(by_date_df.groupBy(F.spark_partition_id()).count())
    ] == [1000, 1000, 1000, 1003]


def test_skewed_key_leaves_other_partitions_balanced():
    values = np.sort(
        np.r_[
            np.random.default_rng(0).lognormal(15, 3, 20_000), np.full(10_000, 5e6)
        ].astype(int)
    )
    bounds = estimate_partition_bounds(
        int(values[0]),
        int(values[-1]),
        len(values),
        16,
        lambda bounds: np.searchsorted(values, bounds),
    )
    *other_sizes, max_size = sorted(
        np.diff([0, *np.searchsorted(values, bounds), len(values)])
    )
    assert max(other_sizes) < 1.3 * len(values) / 16 and max_size < 11_000


def test_interrupted_load_resumes_without_losing_or_duplicating_rows(
    spark, tmp_path, location, monkeypatch
):
    original_copy = PartitionLoader._copy
    target = location("replica")
    copied_parts = []

    def copy_twice_or_fail(loader, columns, staging, part, attempt):
        if part == 5:
            raise OSError("stopped for the test")
        for _ in range(2):
            original_copy(loader, columns, staging, part, attempt)
        copied_parts.append(part)

    monkeypatch.setattr(part_loads, "PART_ROWS", 50)
    reports = sorted(
        [make_report(n, FIRST_DAY + timedelta(n % 3)) for n in range(200)] * 2
    )
    source = str(samples.append_rows(tmp_path, schemas.REPORTS_SCHEMA, reports))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(PartitionLoader, "_copy", copy_twice_or_fail)
        load_replica(spark, source=source, target=target)
    # The copied partitions have already advanced the target's high-water mark past the missing rows.
    assert open_table(spark, target).latest("obs_date") == FIRST_DAY + timedelta(2)
    assert (
        30 * len(copied_parts)
        < read_table(spark, target).count()
        < min(70 * len(copied_parts), 400)
    )
    for _ in range(2):
        assert (
            rows(load_replica(spark, source=source, target=target).drop("imported_at"))
            == reports
        )
    tables = open_table(spark, target).database.ask(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert sorted(tables) == [("replica",), ("replica_due_parts",)]


def make_warehouse_tables():
    """Yield database-compatible edge-case tables, adding station IDs that differ only in padding, case or spaces."""
    station_ids = [
        "1",
        "00000000001",
        "1 ",
        "a0000000001",
        "A0000000001",
        "A0000000001 ",
        "-5",
        "-0000000005",
        "",
        "+",
    ]
    extra_reports = [
        make_report(n, date(year, 5, 28), station, 60.0 + n)
        for year in (2023, 2024)
        for n, station in enumerate(station_ids)
    ]
    for schema, records in samples.tables():
        if schema is schemas.REPORTS_SCHEMA:
            records = [
                row
                for row in records + extra_reports
                if not row[1] or row[1].year > 1600
            ]
        yield schema, [
            tuple(None if type(v) is float and not isfinite(v) else v for v in row)
            for row in records
        ]


def test_default_dialect_gives_same_climatology(spark, tmp_path, location):
    reports = next(
        records
        for schema, records in make_warehouse_tables()
        if schema is schemas.REPORTS_SCHEMA
    )
    file = samples.append_rows(tmp_path, schemas.REPORTS_SCHEMA, reports)
    warehouse = Warehouse(
        open_table(
            spark, stored(spark, location("reports"), schemas.REPORTS_SCHEMA, reports)
        )
    )
    expected = run_sql_definition("station_climatology", tmp_path).select(
        ["station", "doy", "clim_tmax"]
    )
    assert_tables_equal(warehouse.climatology(range(1, 367)), expected)
    warehouse.dialect = Dialect()
    with duckdb.connect() as conn:
        conn.execute(f"CREATE SCHEMA APP; CREATE VIEW APP.reports AS FROM '{file}'")
        means = conn.sql(warehouse.climatology_sql(range(1, 367)))
        means = means.select(
            "padded[:-2] AS station, day_no::INT AS doy, (mean_highest - 32) / 1.8 AS clim_tmax"
        )
        assert_tables_equal(pa.table(means), expected)


def test_publishes_scores_per_run_and_nothing_on_read_error(spark, odd_data, tmp_path):
    data = {
        schema.name: get_table_location(odd_data, schema.name)
        for schema, _ in samples.tables()
    }
    unreachable_source = {
        "url": "jdbc:derby:memory:absent",
        "schema": "s",
        "table": "t",
    }
    with pytest.raises((PySparkException, Py4JJavaError)):
        verify_from_warehouse(
            spark, data | {"obs_raw": unreachable_source}, output=str(tmp_path)
        )
    assert not list(tmp_path.iterdir())
    noon_run = RUN_DATETIME + timedelta(hours=12)
    for runs, horizons in (([RUN_DATETIME, noon_run], [1]), ([RUN_DATETIME], [2])):
        verify_from_warehouse(
            spark, data, runs=runs, horizons=horizons, output=str(tmp_path)
        )
    for name in ("summaries", "scores"):
        keys = rows(
            ReleaseStore(spark, f"{tmp_path}/run_scores").read(name),
            "model",
            "run_datetime",
            "horizon",
        )
        assert set(keys) == {
            ("GFS", RUN_DATETIME, 2),
            ("ECMWF", RUN_DATETIME, 2),
            ("GFS", noon_run, 1),
        }
