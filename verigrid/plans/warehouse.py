"""Verification with observation queries pushed down to the source warehouse."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.operators.scores import root_mean_square
from verigrid.plans.pairing import Pairing
from verigrid.plans.workspace import Inputs, OutputTables
from verigrid.runtime import materialize, releasing_stages
from verigrid.settings import CASE_KEY, HORIZONS, RUN_KEY
from verigrid.sources.locations import DataSource


@releasing_stages
def verify_from_warehouse(
    spark: SparkSession,
    data: DataSource,
    *,
    runs: Sequence[datetime] = (),
    horizons: Sequence[int] = HORIZONS,
    output: str | None = None,
) -> DataFrame:
    """Score the given runs (default: all) over each lead window and publish the scores and station summaries.

    Each source may be files or a database table. For a database, filters and aggregations are pushed down: Spark
    reads no raw reports, only these runs' forecasts and the daily values and climatology for their forecast dates.
    All reads finish before any output is written. Each model run is a release in `run_scores` containing the
    `summaries` and `scores` tables, and a rerun replaces only the runs it verifies.
    """
    inputs = Inputs(spark, data)
    summaries = Pairing.of(inputs, inputs.runs(runs=runs or None)).summary(
        horizons, 0, "n_reports"
    )
    summaries = materialize(summaries.hint("rebalance", *RUN_KEY))
    scores = summaries.groupBy(*CASE_KEY).agg(
        F.count("*").alias("n_stations"),
        F.sum("n_days").alias("n_pairs"),
        F.sum("n_reports").alias("n_reports"),
        *(F.avg(name).alias(name) for name in ("tmax", "clim_tmax", "model_tmax")),
        root_mean_square(F.col("tmax_error")).alias("tmax_rmse"),
        *(F.avg(name).alias(name) for name in ("precipitation", "model_precipitation")),
        root_mean_square(F.col("precipitation_error")).alias("precipitation_rmse"),
    )
    scores = materialize(scores)
    OutputTables(spark, output).editions("run_scores").publish(
        RUN_KEY, summaries=summaries, scores=scores
    )
    return scores
