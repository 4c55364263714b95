"""Checkpoint tables for corpus pipeline stages, used to resume an interrupted run."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.runtime import releasing_stages, write_stage
from verigrid.sources import files


def register_inputs(
    spark: SparkSession, checkpoint_dir: str, *inputs: DataFrame
) -> None:
    """Record a fingerprint of the input files. Raise if the directory holds checkpoints for different inputs."""
    marker_path = f"{checkpoint_dir}/_inputs"
    fingerprint = " ".join(map(_fingerprint_table, inputs))
    if not files.is_file(spark, marker_path):
        files.write_marker(spark, marker_path, fingerprint)
    elif files.read_marker(spark, marker_path) != fingerprint:
        raise ValueError(
            f"{checkpoint_dir} holds a run over other input files; name a new folder"
        )


@releasing_stages
def stored_once(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the Parquet table at `path`, computing and writing it first if it does not exist.

    The table is written to a temporary path and renamed on success, so a partial write is never read as a result.
    """
    fs, target_path = files.resolve_hadoop_path(spark, path)
    if not fs.exists(target_path):
        temp_path = target_path.getParent().suffix(f"/_attempt-{uuid.uuid4().hex}")
        try:
            write_stage(compute(), temp_path.toString())
            if not fs.rename(temp_path, target_path):
                raise OSError(f"could not give the finished table its name, {path}")
        finally:
            fs.delete(temp_path, True)
    checkpoint = files.strict_reader(spark).parquet(path)
    logging.getLogger(__name__).info("%s has %d rows", path, checkpoint.count())
    return checkpoint


def _fingerprint_table(table: DataFrame) -> str:
    """Hash the paths, sizes and modification times of a table's files."""
    file_hash = F.xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )
    return str(
        table.select(file_hash.alias("file"))
        .distinct()
        .agg(F.bit_xor("file"))
        .first()[0]
    )
