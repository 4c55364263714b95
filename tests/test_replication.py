from datetime import UTC, date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_tables_equal, rows
from tests.samples import make_report
from verigrid.operators.observations import daily_observations
from verigrid.operators.replication import append_incremental, get_high_water_mark
from verigrid.plans import replication
from verigrid.plans.observations import obs_daily
from verigrid.sources import schemas
from verigrid.sources.locations import open_table, read_table
from verigrid.sources.part_loads import PartitionLoader
from verigrid.streaming.observations import replicate_observations_stream

TENTH = date(2024, 1, 10)
ELEVENTH = date(2024, 1, 11)


@pytest.fixture(params=["folder", "catalog", "database"])
def target(request, tmp_path):
    """Return a target location that does not exist yet. The database is embedded in the Spark session's JVM."""
    return {
        "folder": f"{tmp_path}/replica",
        "catalog": {"table": f"{tmp_path.name}.replica"},
        "database": {
            "url": f"jdbc:derby:memory:{tmp_path.name};create=true",
            "schema": "Mixed Case",
            "table": "replica_1",
            "split_column": "id",
            "n_splits": 3,
        },
    }[request.param]


def test_load_creates_target_and_appends_only_after_high_water_mark(
    spark, tmp_path, target
):
    def run_load(**options):
        source = f"{tmp_path}/obs_raw.parquet"
        replica_df = replication.load_replica(
            spark, source=source, target=target, **options
        )
        return rows(replica_df.select("id", F.unix_seconds("imported_at")))

    first_load_time, second_load_time = (
        datetime.fromtimestamp(seconds, UTC) for seconds in (1000, 2000)
    )
    assert get_high_water_mark(open_table(spark, target)) == date(1970, 1, 1)
    excluded_reports = [make_report(2, None), make_report(3, date(1970, 1, 1))]
    samples.append_rows(
        tmp_path, schemas.REPORTS_SCHEMA, [make_report(1, TENTH), *excluded_reports]
    )
    assert run_load(load_time=first_load_time) == [(1, 1000)]
    samples.append_rows(
        tmp_path,
        schemas.REPORTS_SCHEMA,
        [make_report(4, TENTH), make_report(5, ELEVENTH), make_report(5, ELEVENTH)],
    )
    assert (
        run_load(load_time=second_load_time)
        == run_load()
        == [(1, 1000), (5, 2000), (5, 2000)]
    )
    rows_after_backfill = run_load(load_time=second_load_time, lookback_days=2)
    assert (
        rows_after_backfill
        == run_load(lookback_days=2)
        == [(1, 1000), (4, 2000), (5, 2000), (5, 2000)]
    )
    assert rows(obs_daily(spark, {"obs_raw": target}), "obs_date", "n_reports") == [
        (TENTH, 2),
        (ELEVENTH, 2),
    ]


def test_failed_load_leaves_no_partial_writes(spark, tmp_path, target):
    for report_id, obs_date in enumerate((ELEVENTH, ELEVENTH, TENTH)):
        samples.append_rows(
            tmp_path, schemas.REPORTS_SCHEMA, [make_report(report_id, obs_date)]
        )
    source_df = spark.read.parquet(f"{tmp_path}/obs_raw.parquet")
    replica = open_table(spark, target)
    append_incremental(source_df.limit(0), replica)
    failing_df = source_df.withColumn(
        "station", F.expr("IF(id = 2, raise_error('lost'), station)")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        append_incremental(failing_df, replica)
    assert replica.read().count() == 0
    append_incremental(source_df, replica)
    assert rows(replica.read(), "id") == [(0,), (1,), (2,)]


@pytest.mark.parametrize("target", ["database"], indirect=True)
def test_duplicate_jdbc_task_commits_insert_rows_once(spark, target, monkeypatch):
    original_fill = PartitionLoader._fill
    monkeypatch.setattr(
        PartitionLoader,
        "_fill",
        lambda self, table, df: original_fill(self, table, df.union(df)),
    )
    reports = [
        make_report(1, TENTH),
        make_report(1, TENTH),
        make_report(2, TENTH, None, delivery="Çañon "),
    ]
    replica = open_table(spark, target)
    append_incremental(
        spark.createDataFrame(reports, schemas.REPORTS_SCHEMA.ddl), replica
    )
    assert rows(replica.read().drop("imported_at")) == reports


@pytest.mark.parametrize("target", ["database"], indirect=True)
def test_jdbc_read_is_partitioned_without_explicit_split_column(spark, target):
    replica = open_table(spark, {**target, "split_column": None})
    append_incremental(
        spark.createDataFrame(
            [make_report(n, TENTH) for n in range(9)], schemas.REPORTS_SCHEMA.ddl
        ),
        replica,
    )
    assert replica.read().select(F.spark_partition_id()).distinct().count() == 3


@pytest.mark.parametrize("target", ["database"], indirect=True)
def test_database_daily_aggregation_matches_spark(spark, target):
    reports = [
        make_report(1, TENTH),
        make_report(2, TENTH, "1", 95.0, 9999.9),
        make_report(3, TENTH, rain=99.9),
        make_report(4, None),
    ]
    reports += [
        make_report(5, ELEVENTH, tmin=None),
        make_report(6, ELEVENTH, tmax=9999.9),
    ]
    source = open_table(
        spark, {**target, "options": {"createTableColumnTypes": "station VARCHAR(11)"}}
    )
    source.append(spark.createDataFrame(reports, schemas.REPORTS_SCHEMA.ddl))
    daily_df = obs_daily(spark, {"obs_raw": target})
    assert rows(daily_df, "obs_date", "n_reports") == [(TENTH, 2), (ELEVENTH, 1)]
    assert_tables_equal(daily_df, daily_observations(source.read()))


def test_stream_restart_after_append_does_not_duplicate_rows(
    spark, tmp_path, target, monkeypatch
):
    def run_stream():
        return replicate_observations_stream(
            spark, str(tmp_path), output=f"{tmp_path}/out", target=target
        )

    table_cls = type(open_table(spark, target))
    original_append = table_cls.append

    def append_then_fail(table, df):
        original_append(table, df)
        raise OSError("stopped for the test")

    samples.append_rows(
        tmp_path,
        schemas.REPORTS_SCHEMA,
        [make_report(1, ELEVENTH), make_report(2, None)],
    )
    assert rows(run_stream(), "id") == [(1,)]
    samples.append_rows(
        tmp_path, schemas.REPORTS_SCHEMA, [make_report(3, TENTH), make_report(3, TENTH)]
    )
    monkeypatch.setattr(table_cls, "append", append_then_fail)
    with pytest.raises(PySparkException, match="stopped for the test"):
        run_stream()
    monkeypatch.undo()
    assert rows(run_stream(), "id") == [(1,), (3,), (3,)]


def test_unreadable_target_raises_instead_of_resetting_high_water_mark(spark, tmp_path):
    # Deliberately corrupt synthetic file.
    (tmp_path / "part-0.parquet").write_text("not Parquet")
    unreachable_db = {"url": "jdbc:derby:memory:absent", "schema": "s", "table": "t"}
    for location in (str(tmp_path), unreachable_db):
        with pytest.raises((PySparkException, Py4JJavaError)):
            get_high_water_mark(open_table(spark, location))


@pytest.fixture
def replica_folder(tmp_path):
    return str(
        samples.append_rows(
            tmp_path, schemas.REPLICA_SCHEMA, samples.make_replica_rows()
        ).parent
    )


def test_upsert_is_idempotent(spark, odd_data, replica_folder):
    first_df = replication.replica_upsert(spark, odd_data, target=replica_folder)
    assert_tables_equal(read_table(spark, replica_folder), first_df.drop("change"))
    second_df = replication.replica_upsert(
        spark, odd_data, target=replica_folder, load_time=datetime.now(UTC)
    )
    assert set(rows(second_df, "change")) == {("unchanged",), ("target_only",)}
    assert_tables_equal(second_df.drop("change"), first_df.drop("change"))


def test_deduplication_is_idempotent(spark, replica_folder):
    first_df = replication.replica_deduplicate(spark, {}, target=replica_folder)
    assert (
        first_df.agg(F.sum("n_copies")).first()[0]
        == len(samples.make_replica_rows())
        > first_df.count()
    )
    second_df = replication.replica_deduplicate(spark, {}, target=replica_folder)
    assert set(rows(second_df, "n_copies")) == {(1,)}
    assert_tables_equal(read_table(spark, replica_folder), first_df.drop("n_copies"))
