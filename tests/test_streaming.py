"""Test that streaming results match batch results regardless of arrival order or restarts."""

import os
import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.compare import assert_tables_equal
from verigrid.sources import files, schemas
from verigrid.sources.folders import KeyedTable
from verigrid.streaming import forecasts, observations
from verigrid.streaming.arrivals import commit_batch_once

STREAMED_TABLES = (schemas.REPORTS_SCHEMA, schemas.GFS, schemas.ECMWF)


def write_input_batch(data_dir, batch_index):
    """Write the on-time (batch 0) or late (batch 1) rows in random order. Batch 0 is missing a latitude."""
    for schema, rows in samples.tables():
        if schema not in STREAMED_TABLES:
            rows = rows if batch_index == 0 else []
        else:
            random.Random(0).shuffle(rows)
            is_late = (
                is_late_report if schema is schemas.REPORTS_SCHEMA else is_late_cell
            )
            rows = [row for i, row in enumerate(rows) if is_late(i, row) == batch_index]
        samples.append_rows(data_dir, schema, rows)


def is_late_report(place, _):
    return place % 3 == 0


def is_late_cell(place, cell):
    return cell[0].month == 5 and (cell[2] in (36, 37) or place % 4 == 0)


def test_stream_starts_with_empty_source(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    (tmp_path / "obs_raw.parquet").mkdir()
    assert (
        observations.stream_obs_daily(spark, data_dir, output=output_dir).count() == 0
    )
    assert (
        observations.replicate_observations_stream(
            spark, data_dir, output=output_dir
        ).count()
        == 0
    )
    samples.append_rows(
        data_dir, schemas.REPORTS_SCHEMA, [samples.make_report(1, date(2024, 1, 1))]
    )
    assert (
        observations.stream_obs_daily(spark, data_dir, output=output_dir).count() == 1
    )


def test_commit_raises_when_table_is_ahead_of_checkpoint(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/table", ["id"], {})
    commit_batch_once(table, 5, lambda: spark.range(1))
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        commit_batch_once(table, 0, lambda: spark.range(1))


def test_replica_resumes_and_ingests_late_rows_and_old_files(spark, tmp_path):
    def run_replication():
        return observations.replicate_observations_stream(
            spark, str(tmp_path), output=str(tmp_path / "out"), files_per_batch=1
        )

    reports = samples.reports()[::-1]
    samples.append_rows(tmp_path, schemas.REPORTS_SCHEMA, reports[:1000])
    run_replication()
    samples.append_rows(tmp_path, schemas.REPORTS_SCHEMA, reports[1000:2000])
    os.utime(
        samples.append_rows(tmp_path, schemas.REPORTS_SCHEMA, reports[2000:]),
        (1e9, 1e9),
    )
    run_replication()
    replica = run_replication()
    dated_reports = [row for row in reports if row[1] and row[1] > date(1970, 1, 1)]
    assert_tables_equal(
        replica.drop("imported_at"),
        samples.make_arrow_table(schemas.REPORTS_SCHEMA, dated_reports),
    )
    assert replica.select("imported_at").dropna().distinct().count() == 3


def test_replica_recovers_from_partially_written_batch(spark, tmp_path, monkeypatch):
    def move_one_file_and_fail(session, staging_dir, target_dir, backup_dir, depth):
        name = files.entries(session, staging_dir)[0]
        files.rename(session, f"{staging_dir}/{name}", f"{target_dir}/{name}")
        raise OSError("stopped for the test")

    reports = [samples.make_report(i // 2, date(2024, 1, 1)) for i in range(4)]
    samples.append_rows(tmp_path, schemas.REPORTS_SCHEMA, reports[:1])
    samples.append_rows(tmp_path, schemas.REPORTS_SCHEMA, reports[1:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(files, "swap_entries", move_one_file_and_fail)
        observations.replicate_observations_stream(
            spark, str(tmp_path), output=f"{tmp_path}/out"
        )
    assert 0 < spark.read.parquet(f"{tmp_path}/out/obs_replica").count() < len(reports)
    replica = observations.replicate_observations_stream(
        spark, str(tmp_path), output=f"{tmp_path}/out"
    )
    assert_tables_equal(
        replica.drop("imported_at"),
        samples.make_arrow_table(schemas.REPORTS_SCHEMA, reports),
    )
