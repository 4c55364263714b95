"""Test the read, shuffle and storage volumes of jobs that process all runs and stations."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_tables_equal, run_sql_definition, rows
from verigrid import runtime
from verigrid.cli import discover_jobs
from verigrid.operators import octree
from verigrid.operators.proximity import PointIndex
from verigrid.plans import pairing
from verigrid.plans.workspace import Inputs
from verigrid.sources import schemas
from verigrid.sources.editions import ReleaseStore
from verigrid.sources.folders import KeyedTable


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", get_executed_plan(df))


def get_last_write_plan(spark):
    """Return the physical plan of the session's most recent write."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(n).physicalPlanDescription()
        for n in reversed(range(executions.size()))
    )
    return next(plan for plan in plans if "WriteFiles" in plan)


@pytest.fixture(scope="module")
def long_runs(tmp_path_factory):
    """Write synthetic forecast runs on either side of a month boundary and return the data directory.

    Forecast dates range from before the runs start to five weeks after.
    """
    data_dir = tmp_path_factory.mktemp("long")
    runs = [datetime(2024, 5, 31, 12), datetime(2024, 6, 1)]
    days = [runs[0].date() + timedelta(n) for n in range(-2, 36)]
    cells = [
        (run, day, y, x, n + y + run.hour, 280.0, 400.0 + n + x)
        for run in runs
        for n, day in enumerate(days)
        for y in (34.0, 38.0)
        for x in (-101 + column / 4 for column in range(20))
        if n % 7 != run.month - 2 and (n, y, x) != (20, 34.0, -97.0)
    ]
    for schema, records in [
        (
            schemas.STATIONS_SCHEMA,
            [("1", -97.1, 34.5), ("2", -96.6, 37.5), ("3", -95.0, 35.0)],
        ),
        (
            schemas.REPORTS_SCHEMA,
            [
                samples.make_report(n, day, station, 60.0 + n)
                for n, day in enumerate(days)
                for station in "123"
            ],
        ),
        (schemas.GFS, cells + cells[::9]),
        (schemas.ECMWF, []),
        (schemas.REGIONS_SCHEMA, samples.make_regions()),
    ]:
        samples.append_rows(data_dir, schema, records)
    return str(data_dir)


def test_fixed_end_date_pushes_down_report_date_filter(spark, odd_data, capsys):
    discover_jobs()["fixed_end_station_summary"](spark, odd_data).drop(
        "clim_tmax"
    ).explain("formatted")
    assert "LessThanOrEqual(obs_date,2024-06-11)" in capsys.readouterr().out


def test_lead_window_pushes_down_report_date_filter(
    spark, odd_data, monkeypatch, capsys
):
    monkeypatch.setattr(
        pairing.Support,
        "of",
        lambda summary, _: summary.drop("clim_tmax").explain("formatted"),
    )
    pairing.run_support(Inputs(spark, odd_data), samples.RUN_DATETIME, [1])
    assert "LessThanOrEqual(obs_date,2024-05-29)" in capsys.readouterr().out


def test_publishing_many_releases_avoids_sort(spark, tmp_path):
    store = ReleaseStore(spark, str(tmp_path))
    store.publish(
        ["day"], numbers=spark.range(0, 120, 1, 1).withColumn("day", F.col("id") % 60)
    )
    assert "Sort" not in get_last_write_plan(spark)
    assert (
        len(list(tmp_path.glob("edition=*"))) == 60
        and store.read("numbers").count() == 120
    )
    assert spark.conf.get(runtime._MAX_WRITERS_CONF, None) is None


def test_merge_replaces_groups_in_one_write_and_runs_callback_before_commit(
    spark, tmp_path
):
    def create_df(*records):
        return spark.createDataFrame(
            list(records), "run int, station int, value string"
        )

    def capture_snapshots(staged_df):
        snapshots.extend(
            rows(df, "run", "station", "value") for df in (table.read(), staged_df)
        )

    partition_by = {"tens": "run div 10"}
    snapshots = []
    table = KeyedTable(
        spark,
        f"{tmp_path}/table",
        ["run", "station"],
        partition_by,
        bulk=True,
        keeps_changes=False,
    )
    old_rows = [(1, 1, "old"), (1, 2, "old"), (2, 1, "old"), (11, 1, "old")]
    table.merge(create_df(*old_rows))
    table.merge(
        create_df((1, 1, "new")),
        create_df(old_rows[0]).select("run"),
        capture_snapshots,
    )
    assert "hashpartitioning" not in get_last_write_plan(spark)
    assert snapshots == [old_rows, [(1, 1, "new"), old_rows[2]]] and rows(
        table.read()
    ) == [(1, 1, "new"), *old_rows[2:]]
    assert not list(tmp_path.glob("*_staging/changes"))


def test_point_index_skips_levels_with_one_point_per_cell(spark):
    points = spark.range(3000).withColumns(
        {"longitude": F.rand(1) * 10, "latitude": F.rand(2) * 10}
    )
    index = PointIndex.of(octree.with_unit_sphere_point(points), 8, 1e-7)
    assert index.cells.where(F.col("level") <= index.deepest).count() < 3000


def test_max_and_mean_shuffle_partitions_scale_with_report_count(
    spark, long_runs, monkeypatch
):
    original_merge = KeyedTable.merge
    partition_counts = []

    def merge_spy(table, changes, **kwargs):
        partition_counts.extend(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(.*, (\d+)\)", get_executed_plan(changes)
                ),
            )
        )
        return original_merge(table, changes, **kwargs)

    monkeypatch.setattr(KeyedTable, "merge", merge_spy)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10)
    assert_tables_equal(
        discover_jobs()["stream_climatology"](spark, long_runs),
        run_sql_definition("stream_climatology", long_runs),
    )
    assert partition_counts == [12, 12]
