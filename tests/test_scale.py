"""Tests for the query plan and runtime properties that jobs need to scale to large datasets."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests import samples
from verigrid import runtime
from verigrid.cli import discover_jobs


@pytest.fixture
def plan_of(spark, odd_data, capsys):
    def explain(job_name):
        discover_jobs()[job_name](spark, odd_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scores_push_down_date_filters_and_prune_columns(plan_of):
    plan = plan_of("rolling_score_trend")
    assert (
        "GreaterThanOrEqual(obs_date,2024-05-27), LessThanOrEqual(obs_date,2024-06-16)"
        in plan
    )
    assert "temperature_minimum" not in plan and "partition_key" not in plan


@pytest.mark.parametrize(
    "name", ["station_window_summary", "prepare_station_observations"]
)
def test_climatology_pushes_down_seasonal_date_filters_for_prior_years(plan_of, name):
    assert re.search(
        r"And\(GreaterThanOrEqual\(obs_date,2023-05-..\),LessThanOrEqual\(obs_date,2023-06",
        plan_of(name),
    )


def test_daily_aggregation_shuffles_once_after_partial_aggregate(plan_of):
    plan = plan_of("obs_daily")
    assert plan.count("hashpartitioning") == 1 and "partial_max" in plan


@pytest.mark.parametrize(
    "name",
    [
        "sample_models_at_stations",
        "station_window_summary",
        "country_grid_mask",
        "load_gfs_run",
    ],
)
def test_spatial_joins_are_equi_joins_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not any(
        operator in plan
        for operator in ("Cartesian", "NestedLoop", "Python", "InArrow")
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df, n_rows = runtime.materialize_with_count(spark.range(10))
    assert n_rows == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_job_deletes_only_its_own_unreferenced_intermediate_tables(spark):
    @runtime.releasing_stages
    def run_job(input_df):
        runtime.release(input_df)
        left_df, right_df = runtime.run_concurrently(
            spark, *[lambda: runtime.materialize(input_df)] * 2
        )
        return runtime.materialize(left_df.union(right_df))

    input_df = runtime.materialize(spark.range(3))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert run_job(input_df).count() == 6
    assert (
        paths_before < set(checkpoint_dir.iterdir())
        and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "name",
    [
        "forecast_window_bands",
        "adaptive_bias_correction",
        "forecast_run_audit",
    ],
)
def test_partition_count_scales_with_row_count(plan_of, monkeypatch, name):
    def get_max_partitions(rows_per_task):
        monkeypatch.setattr(runtime, "ROWS_PER_TASK", rows_per_task)
        return max(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(.*, (\d+)\), REPARTITION", plan_of(name)
                ),
            )
        )

    assert get_max_partitions(10) > 5 * get_max_partitions(100)
