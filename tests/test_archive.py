"""Test that the forecast archive keeps axes in sync with cells, loads incrementally and can replace its sources."""

from datetime import timedelta

import pytest

from tests import samples
from tests.compare import assert_tables_equal, rows
from tests.samples import RUN_DATETIME
from verigrid.cli import discover_jobs
from verigrid.operators.archive import ForecastArchive
from verigrid.operators.axes import distinct_axis_values
from verigrid.plans.forecasts import forecast_archive, refresh_forecast_archive
from verigrid.plans.workspace import ARCHIVE_TABLE, Inputs
from verigrid.sources import files, schemas
from verigrid.sources.locations import get_table_location

RUN_DATETIMES = [RUN_DATETIME + timedelta(hours=12 * n) for n in range(5)]


def cell(run, longitude=0.0, measures=(1.0, 280.0, 290.0)):
    return RUN_DATETIMES[run], RUN_DATETIME.date(), 40.0, longitude, *measures


def write_source_data(data_dir, cells):
    samples.append_rows(data_dir, schemas.GFS, cells)
    return str(data_dir)


def assert_axes_match_cells(archive):
    runs = archive.runs()
    assert_tables_equal(runs.stored_axes, distinct_axis_values(runs.cells))


@pytest.fixture(scope="module")
def archived_data(spark, odd_data, tmp_path_factory):
    """Return the edge-case table locations, with an archive replacing the per-model forecast tables."""
    output_dir = tmp_path_factory.mktemp("archive")
    forecast_archive(spark, odd_data, output=output_dir)
    other_locations = {
        name: get_table_location(odd_data, name)
        for name in ("obs_raw", "stations", "regions")
    }
    return {ARCHIVE_TABLE: f"{output_dir}/{ARCHIVE_TABLE}", **other_locations}


def test_reading_one_archived_run_prunes_partitions(
    spark, odd_data, archived_data, capsys
):
    selected_run = Inputs(spark, archived_data).runs(["ECMWF"], [RUN_DATETIME])
    assert_tables_equal(
        selected_run.stored_axes,
        distinct_axis_values(
            Inputs(spark, odd_data).forecasts(["ECMWF"], [RUN_DATETIME])
        ),
    )
    for df in (selected_run.cells, selected_run.stored_axes):
        df.explain("formatted")
        (partition_filters,) = (
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("PartitionFilters")
        )
        assert "ECMWF" in partition_filters and "run_datetime" in partition_filters


def test_refresh_writes_only_new_or_changed_runs(spark, tmp_path):
    def refresh(data_dir, **options):
        report_df = refresh_forecast_archive(
            spark, data_dir, models=["GFS"], output=tmp_path, **options
        )
        return {
            RUN_DATETIMES.index(run_datetime): status
            for run_datetime, status in rows(report_df, "run_datetime", "status")
        }

    archive = ForecastArchive(spark, tmp_path / ARCHIVE_TABLE)
    initial_cells = [
        cell(0),
        cell(1),
        cell(1, 1.0),
        cell(2),
        cell(3, measures=(1.0, 280.0, None)),
    ]
    assert refresh(
        write_source_data(tmp_path / "first", initial_cells)
    ) == dict.fromkeys(range(4), "new")
    initial_files = set(archive.cells().inputFiles())

    # Run 0 is removed from the source, run 1 is reordered, run 2 has a late-arriving grid node,
    # and run 3 has a value moved to another column.
    updated_cells = [
        cell(1, 1.0),
        cell(1),
        cell(2),
        cell(2, 1.0),
        cell(3, measures=(1.0, None, 280.0)),
        cell(4),
    ]
    data_dir = write_source_data(tmp_path / "second", updated_cells)
    assert refresh(data_dir) == {1: "current", 2: "changed", 3: "changed", 4: "new"}
    assert len(initial_files & set(archive.cells().inputFiles())) == 2
    assert set(rows(archive.cells().drop("model"))) == {cell(0), *updated_cells}
    assert spark.read.parquet(archive.path).count() == 7
    assert_axes_match_cells(archive)
    assert refresh(data_dir, first_run=RUN_DATETIMES[2]) == dict.fromkeys(
        (2, 3, 4), "current"
    )


def test_load_rolls_back_all_runs_when_last_run_fails(spark, tmp_path, monkeypatch):
    def swap_or_fail(*args):
        if not swap_outcomes.pop():
            raise OSError("stopped for the test")
        original_swap_in(*args)

    original_swap_in = files.swap_in
    swap_outcomes = [False, True, True]
    options = {"models": ["GFS"], "output": tmp_path}
    initial_cells = forecast_archive(
        spark, write_source_data(tmp_path / "first", [cell(0), cell(2)]), **options
    ).toArrow()
    monkeypatch.setattr(files, "swap_in", swap_or_fail)
    with pytest.raises(OSError, match="stopped for the test"):
        forecast_archive(
            spark,
            write_source_data(
                tmp_path / "second", [cell(run, 5.0) for run in range(3)]
            ),
            **options,
        )
    archive = ForecastArchive(spark, tmp_path / ARCHIVE_TABLE)
    assert_tables_equal(archive.cells(), initial_cells)
    assert_axes_match_cells(archive)


def test_externally_appended_run_without_stored_axes_is_included(spark, tmp_path):
    options = {"models": ["GFS"], "output": tmp_path}
    archive = ForecastArchive(spark, tmp_path / ARCHIVE_TABLE)
    assert forecast_archive(
        spark, write_source_data(tmp_path / "source", []), **options
    ).isEmpty()
    assert archive.runs().axes().n_runs == 0

    forecast_archive(
        spark, write_source_data(tmp_path / "source", [cell(0)]), **options
    )
    external_run_df = Inputs(
        spark, write_source_data(tmp_path / "other", [cell(1, 3.0)])
    ).forecasts(["GFS"])
    external_run_df.write.parquet(archive.path, "append", ["model", "run_datetime"])
    assert rows(archive.runs().axes().values("longitude")) == [
        ("GFS", RUN_DATETIMES[0], 0.0),
        ("GFS", RUN_DATETIMES[1], 3.0),
    ]
