"""Tests that tables are stored as plain Parquet and that the next job completes an interrupted write."""

from contextlib import contextmanager
from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_tables_equal, rows
from verigrid.plans import observations, replication
from verigrid.plans.workspace import OutputTables
from verigrid.sources import files, footers, schemas
from verigrid.sources.folders import BY_FORECAST_DATE, FolderTable, KeyedTable
from verigrid.streaming.observations import replicate_observations_stream


def test_plain_parquet_read_matches_job_results(spark, odd_data, tmp_path):
    target = str(
        samples.append_rows(
            tmp_path, schemas.REPLICA_SCHEMA, samples.make_replica_rows()
        ).parent
    )
    output = f"{tmp_path}/out"
    assert_tables_equal(
        replication.replicate_observations(spark, odd_data, target=target),
        spark.read.parquet(target),
    )
    assert_tables_equal(
        replication.replica_deduplicate(spark, {}, target=target).drop("n_copies"),
        spark.read.parquet(target),
    )
    for _ in range(2):
        rejected_df = observations.validate_observations(spark, odd_data, output=output)
    assert_tables_equal(
        spark.read.parquet(f"{output}/refused_reports").select(rejected_df.columns),
        rejected_df,
    )

    n_streamed = replicate_observations_stream(spark, odd_data, output=output).count()
    source = samples.append_rows(
        tmp_path, schemas.REPORTS_SCHEMA, [samples.make_report(1, date(2999, 1, 1))]
    )
    replication.load_replica(spark, source=str(source), target=f"{output}/obs_replica")
    assert spark.read.parquet(f"{output}/obs_replica").count() == n_streamed + 1


def create_numbers_df(spark, *ids):
    return spark.createDataFrame(
        [(n, n % 2) for n in ids], "id long, parity int"
    ).coalesce(1)


@contextmanager
def dying_after(monkeypatch, n_renames):
    """Simulate a crash mid-commit: allow staging and `n_renames` further renames, then fail every later rename."""
    original_rename = files.rename
    call_counter = count()

    def rename_or_fail(spark, source, target):
        if next(call_counter) > n_renames:
            raise OSError("stopped for the test")
        original_rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(files, "rename", rename_or_fail)
        yield


@pytest.mark.parametrize("n_renames", [0, 1])
def test_append_recovers_from_interrupted_commit(
    spark, tmp_path, monkeypatch, n_renames
):
    path = f"{tmp_path}/table"
    create_numbers_df(spark, 0).write.parquet(path, partitionBy="parity")
    (first_file,) = tmp_path.glob("table/*/*.parquet")
    contents = first_file.read_bytes()
    # Deliberately corrupt the file so that the append or recovery fails if it opens it.
    first_file.write_text("not Parquet")
    with dying_after(monkeypatch, n_renames):
        FolderTable(spark, path).append(create_numbers_df(spark, 0, 1, 2, 3, 3))
    FolderTable(spark, path).recover()
    first_file.write_bytes(contents)
    expected = rows(create_numbers_df(spark, 0, 0, 1, 2, 3, 3))
    assert (
        rows(FolderTable(spark, path).read())
        == rows(spark.read.parquet(path))
        == expected
    )


def create_versioned_df(spark, version, *ids):
    return create_numbers_df(spark, *ids).select("id", F.lit(version).alias("version"))


@pytest.mark.parametrize("n_renames", range(7))
def test_merge_recovers_from_failure_at_any_rename(
    spark, tmp_path, monkeypatch, n_renames
):
    table = KeyedTable(spark, f"{tmp_path}/table", ["id"], {"tens": "id div 10"})
    table.merge(create_versioned_df(spark, "old", 1, 2, 11, 12, 31), step=1)
    with dying_after(monkeypatch, n_renames):
        table.merge(create_versioned_df(spark, "new", 2, 11, 21), step=2)
    assert table.notes()["step"] == 2
    assert rows(table.last_changes()) == [(2, "new"), (11, "new"), (21, "new")]
    expected = [
        (1, "old"),
        (2, "new"),
        (11, "new"),
        (12, "old"),
        (21, "new"),
        (31, "old"),
    ]
    assert (
        rows(table.read())
        == rows(spark.read.parquet(table.path), "id", "version")
        == expected
    )


@pytest.mark.parametrize("partitions", [{}, {"tens": "id div 10"}])
def test_task_failure_during_merge_preserves_existing_rows(
    spark, tmp_path, monkeypatch, partitions
):
    table = KeyedTable(spark, f"{tmp_path}/table", ["id"], partitions)
    original_read = KeyedTable.read
    table.merge(create_versioned_df(spark, "old", 1, 2), step=1)
    failing_expr = F.expr("IF(id = 1, raise_error('stopped for the test'), version)")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(
            KeyedTable,
            "read",
            lambda *args: original_read(*args).withColumn("version", failing_expr),
        )
        table.merge(create_versioned_df(spark, "new", 2), step=2)
    assert rows(spark.read.parquet(table.path), "id", "version") == [
        (1, "old"),
        (2, "old"),
    ]
    assert table.notes()["step"] == 1 and table.last_changes().count() == 2
    assert files.entries(spark, f"{table.path}_staging") == ["changes", "note.json"]


def test_merge_handles_nested_partitions_with_null_or_escaped_values(spark, tmp_path):
    partitions = {"tens": "nullif(id div 10, 0)", "label": "'a:b/c%' || id % 2"}
    table = KeyedTable(spark, f"{tmp_path}/table", ["id"], partitions)
    for version, ids in (
        ("none", ()),
        ("old", (1, 3, 12, 14)),
        ("none", ()),
        ("new", (3, 14, 25)),
    ):
        table.merge(create_versioned_df(spark, version, *ids))
    assert rows(table.read()) == [
        (1, "old"),
        (3, "new"),
        (12, "old"),
        (14, "new"),
        (25, "new"),
    ]


def test_late_report_overwrites_only_its_daily_partition(spark, tmp_path):
    reports = [
        samples.make_report(day, date(2024, 6, day), delivery="2024-06-05")
        for day in (1, 2, 3)
    ]
    samples.append_rows(
        tmp_path,
        schemas.REPORTS_SCHEMA,
        [*reports, samples.make_report(4, date(2024, 6, 2), delivery="2024-06-06")],
    )
    output = f"{tmp_path}/out"
    observations.update_daily_table(
        spark, str(tmp_path), output=output, through="2024-06-05", period="day"
    )
    daily_df = observations.update_daily_table(spark, str(tmp_path), output=output)
    changes = [
        (day.day, *rest)
        for day, *rest in rows(daily_df, "obs_date", "n_reports", "change")
    ]
    assert changes == [(1, 1, "unchanged"), (2, 2, "updated"), (3, 1, "unchanged")]
    assert [folder.name for folder in tmp_path.glob("out/*_replaced/*/*=*")] == [
        "obs_date=2024-06-02"
    ]
    with pytest.raises(ValueError, match="unknown period"):
        observations.update_daily_table(
            spark, str(tmp_path), output=output, period="year"
        )


@pytest.mark.parametrize(
    "job", [replication.replica_upsert, replication.replica_deduplicate]
)
def test_task_failure_during_final_write_leaves_replica_readable(
    spark, odd_data, tmp_path, monkeypatch, job
):
    target = str(
        samples.append_rows(
            tmp_path, schemas.REPLICA_SCHEMA, samples.make_replica_rows()
        ).parent
    )
    original_replace = FolderTable.replace
    snapshot = spark.read.parquet(target).toArrow()
    failing_expr = F.expr("IF(id % 7 = 3, raise_error('stopped for the test'), id)")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(
            FolderTable,
            "replace",
            lambda table, df: original_replace(
                table, df.withColumn("id", failing_expr)
            ),
        )
        job(spark, odd_data, target=target)
    assert_tables_equal(spark.read.parquet(target), snapshot)
    result_df = job(spark, odd_data, target=target)
    assert_tables_equal(
        spark.read.parquet(target), result_df.select(snapshot.column_names)
    )
    assert_tables_equal(spark.read.parquet(f"{target}_replaced/*"), snapshot)


@pytest.mark.parametrize("can_undo", [True, False])
def test_replace_recovers_from_failure_between_renames(
    spark, tmp_path, monkeypatch, can_undo
):
    def rename_or_fail(spark, source, target):
        if target == path and ("_staging" in source or not can_undo):
            raise OSError("stopped for the test")
        original_rename(spark, source, target)

    path = f"{tmp_path}/table"
    original_rename = files.rename
    create_numbers_df(spark, 0).write.parquet(path, partitionBy="parity")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(files, "rename", rename_or_fail)
        FolderTable(spark, path).replace(create_numbers_df(spark, 1, 2, 3, 3))
    assert rows(spark.read.parquet(path if can_undo else f"{path}_replaced/*")) == [
        (0, 0)
    ]
    assert (
        rows(FolderTable(spark, path).read())
        == rows(spark.read.parquet(path))
        == rows(create_numbers_df(spark, 1, 2, 3, 3))
    )
    assert (tmp_path / "table" / "parity=1").is_dir()


@pytest.mark.parametrize("failing_step", ["task", "rename"])
def test_multi_table_publish_is_all_or_nothing(
    spark, tmp_path, monkeypatch, failing_step
):
    def rename_or_fail(spark, source, target):
        if "_attempt" in source and source.endswith("refused"):
            raise OSError("stopped for the test")
        original_rename(spark, source, target)

    def read_ids(*names):
        return [rows(spark.read.parquet(f"{tmp_path}/{name}"), "id") for name in names]

    outputs = OutputTables(spark, tmp_path)
    original_rename = files.rename
    rejected_df = create_numbers_df(spark, 4)
    valid_df, _ = outputs.publish(
        kept=create_numbers_df(spark, 1), refused=create_numbers_df(spark, 2)
    )
    if failing_step == "task":
        rejected_df = rejected_df.where(
            "raise_error('stopped for the test ' || id) IS NULL"
        )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(
            files,
            "rename",
            rename_or_fail if failing_step == "rename" else original_rename,
        )
        outputs.publish(
            kept=create_numbers_df(spark, 3),
            further=create_numbers_df(spark, 5),
            refused=rejected_df,
        )
    assert read_ids("kept", "refused") == [[(1,)], [(2,)]]
    assert {folder.name for folder in tmp_path.iterdir()} <= {
        "kept",
        "refused",
        "_replaced",
    }

    outputs.publish(
        kept=valid_df.union(create_numbers_df(spark, 3)),
        refused=create_numbers_df(spark, 4),
    )
    assert read_ids("kept", "refused", "_replaced/*/kept") == [
        [(1,), (3,)],
        [(4,)],
        [(1,)],
    ]


def test_latest_date_uses_parquet_footer_statistics(spark, tmp_path, capsys):
    for days in ([date(2024, 1, 9), None], [date(2024, 1, 2)]):
        file = samples.append_rows(
            tmp_path,
            schemas.REPORTS_SCHEMA,
            [samples.make_report(1, day) for day in days],
        )
        contents = file.read_bytes()
        n_data_bytes = len(contents) - 12 - int.from_bytes(contents[-8:-4], "little")
        # Deliberately zero out the row data so that only the footer is readable.
        file.write_bytes(
            contents[:4] + bytes(n_data_bytes) + contents[4 + n_data_bytes :]
        )
    FolderTable(spark, file.parent).append(
        spark.createDataFrame([], schemas.REPORTS_SCHEMA.ddl)
    )
    assert FolderTable(spark, file.parent).latest("obs_date") == date(2024, 1, 9)
    footers.build_max_query(spark, str(file.parent), "obs_date").explain()
    assert "PushedAggregation: [MAX(obs_date)]" in capsys.readouterr().out
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_latest_date_ignores_files_with_only_null_dates(spark, tmp_path):
    table = FolderTable(
        spark,
        samples.append_rows(
            tmp_path, schemas.REPORTS_SCHEMA, [samples.make_report(1, None)]
        ).parent,
    )
    assert table.latest("obs_date") is None
    samples.append_rows(
        tmp_path, schemas.REPORTS_SCHEMA, [samples.make_report(2, date(1969, 12, 31))]
    )
    assert table.latest("obs_date") == date(1969, 12, 31)


def test_successive_merges_read_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, f"{tmp_path}/table", ["forecast_date", "id"], BY_FORECAST_DATE
    )
    days = [date(2024, 1, 1) + timedelta(n) for n in range(31)]
    backups = {}
    for batch in range(30):
        day = F.date_add(F.lit(days[batch]), (F.col("id") > 0).cast("int")).alias(
            "forecast_date"
        )
        table.merge(
            spark.range(3, numPartitions=1).select(
                day, F.expr("id % 2 AS id"), F.lit(batch).alias("batch")
            )
        )
        for file in tmp_path.glob(f"table/forecast_date={days[batch]}/*.parquet"):
            backups[file] = file.read_bytes()
            # Deliberately corrupt the file so that any later batch that opens it fails.
            file.write_text("not Parquet")
    for file, contents in backups.items():
        file.write_bytes(contents)
    expected = [
        (day, n, min(day_index - n, 29))
        for day_index, day in enumerate(days)
        for n in (0, 1)
        if day_index >= n
    ]
    assert len(backups) == 30 and rows(table.read()) == expected
