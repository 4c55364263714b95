"""Spark session setup, shared temporary storage and common execution helpers."""

import atexit
import shutil
import tempfile
import threading
import uuid
import warnings
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, NamedTuple, ParamSpec, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from verigrid.sources import files

# Broadcast threshold: a narrow lookup table of this size takes tens of megabytes as a hash table.
BROADCAST_ROWS = 500_000

# Sorting or aggregating this many narrow rows takes about 100-200 MB.
ROWS_PER_TASK = 1_000_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# A task keeps up to this many partition files open, then falls back to sorting the remaining rows.
_MAX_CONCURRENT_WRITERS = 48


class _Stage(NamedTuple):
    path: str
    stored: DataFrame


_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")
_settings_lock = threading.Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_tracked_stages: ContextVar[list[_Stage] | None] = ContextVar(
    "stages_made", default=None
)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive execution and skew handling enabled; `conf` overrides defaults."""
    builder = SparkSession.builder.appName("verigrid")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset. It then gets a temporary folder that goes
    away with the process.
    """
    sc = spark.sparkContext
    with _settings_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            if checkpoint_dir.startswith("file:") and not sc.master.startswith("local"):
                warnings.warn(
                    f"{checkpoint_dir} must be mounted on every machine of the cluster",
                    stacklevel=1,
                )
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="verigrid-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/verigrid-{purpose}-{uuid.uuid4().hex}"


def write_stage(frame: DataFrame, path: str) -> None:
    """Write a DataFrame to a new Parquet directory and clean up its shuffle files."""
    with _temporary_conf_default(frame.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        frame.write.parquet(path)


def write_partitioned(frame: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write a new partitioned Parquet directory, using concurrent writers to avoid sorting and spilling."""
    with _temporary_conf_default(
        frame.sparkSession, _MAX_WRITERS_CONF, str(_MAX_CONCURRENT_WRITERS)
    ):
        frame.write.parquet(path, partitionBy=list(by))


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = frame.sparkSession
    path = new_temp_path(spark, "stage")
    write_stage(frame, path)
    materialized = spark.read.schema(frame.schema).parquet(path)
    _track_stage(_Stage(path, materialized))
    return materialized


def releasing_stages(
    job: Callable[_Arguments, _Result],
) -> Callable[_Arguments, _Result]:
    """Decorate a job to delete, on return, any data it materialized that its result does not depend on."""

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Result:
        stages: list[_Stage] = []
        token = _tracked_stages.set(stages)
        try:
            result = job(*args, **kwargs)
        finally:
            _tracked_stages.reset(token)
        input_files = (
            result.inputFiles() if stages and isinstance(result, DataFrame) else ()
        )
        referenced_dirs = {file.split("/")[-2] for file in input_files}
        for stage in stages:
            if stage.path.split("/")[-1] in referenced_dirs:
                _track_stage(stage)
            else:
                _delete_stage(stage)
        return result

    return wrapper


def release(materialized: DataFrame) -> None:
    """Immediately delete the files of a DataFrame materialized by the current job. No-op for other DataFrames."""
    stages = _tracked_stages.get() or []
    for stage in stages:
        if stage.stored is materialized:
            _delete_stage(stage)
    stages[:] = [stage for stage in stages if stage.stored is not materialized]


def materialize_with_metrics(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute scalar aggregates over it in the same pass."""
    observation = Observation()
    metric_columns = [expr.alias(name) for name, expr in measures.items()]
    return materialize(frame.observe(observation, *metric_columns)), observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    materialized, metrics = materialize_with_metrics(frame, n_rows=F.count("*"))
    return materialized, metrics["n_rows"]


def fits_broadcast(n_rows: int) -> bool:
    return n_rows <= BROADCAST_ROWS


def broadcast_if_small(frame: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` is within the threshold, otherwise a sort-merge join hint."""
    return F.broadcast(frame) if fits_broadcast(n_rows) else frame.hint("merge")


def spread(frame: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """Hash-partition a DataFrame across all cores before work that is compute-heavy for its data size.

    The explicit partition count prevents adaptive execution from coalescing the partitions. It scales with
    `n_rows`, an estimated row count, to bound the amount of data each task sorts or aggregates.
    """
    spark = frame.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = max(
        n_cores,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-n_rows // ROWS_PER_TASK),
    )
    return frame.repartition(n_partitions, *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _track_stage(stage: _Stage) -> None:
    if (stages := _tracked_stages.get()) is not None:
        stages.append(stage)


def _delete_stage(stage: _Stage) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(stage.stored.sparkSession, stage.path)
    fs.delete(hadoop_path, True)


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, name: str, value: str
) -> Iterator[None]:
    """Set a Spark config value for the duration of a write, unless the session already defines it.

    The config is session-wide, so it is reference-counted and unset only after the last write using it finishes.
    """
    ref_key = (spark, name)
    with _settings_lock:
        is_managed = ref_key in _conf_ref_counts or spark.conf.get(name, None) is None
        if is_managed:
            spark.conf.set(name, value)
            _conf_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            if is_managed and _conf_ref_counts[ref_key] > 1:
                _conf_ref_counts[ref_key] -= 1
            elif is_managed:
                del _conf_ref_counts[ref_key]
                spark.conf.unset(name)
