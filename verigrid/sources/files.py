"""Utilities for Parquet folders and small marker files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Jobs must fail on unreadable files, regardless of the session configuration.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def strict_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that fails on corrupt or missing files."""
    return spark.read.options(**STRICT_READ_OPTIONS)


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write `df` partitioned by the `by` columns, overwriting only the partitions it contains.

    All partitions are staged first. The replaced ones are backed up in `TABLE_replaced`.
    """
    spark = df.sparkSession
    with scratch_folder(spark, f"{path}_staging") as staging_dir:
        df.write.parquet(staging_dir, partitionBy=list(by))
        swap_entries(
            spark,
            staging_dir,
            path,
            f"{path}_replaced/{unique_timestamp_id()}",
            len(by),
        )


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read a Parquet folder using the schema of `df`, including partition columns."""
    return (
        strict_reader(df.sparkSession)
        .schema(df.schema)
        .parquet(path)
        .select(df.columns)
    )


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = resolve_hadoop_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)]


def entries(spark: SparkSession, folder: str, depth: int = 1) -> list[str]:
    """List the relative paths of the partitions or data files `depth` levels below `folder`."""
    names = sorted(
        name
        for name in list_file_names(spark, folder)
        if not name.startswith(("_", "."))
    )
    if depth == 1:
        return names
    return [
        f"{name}/{subpath}"
        for name in names
        for subpath in entries(spark, f"{folder}/{name}", depth - 1)
    ]


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not already exist."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def swap_in(spark: SparkSession, fresh: str, target: str, aside: str) -> None:
    """Replace `target` with the staged folder `fresh`, keeping a backup at `aside`. No data is copied or deleted.

    On failure, the backup is restored. If the process dies midway, calling this again completes the swap.
    """
    if exists(spark, target):
        rename(spark, target, aside)
    try:
        rename(spark, fresh, target)
    except BaseException:
        if exists(spark, aside) and not exists(spark, target):
            rename(spark, aside, target)
        raise


def swap_entries(
    spark: SparkSession, fresh: str, target: str, aside: str, depth: int
) -> None:
    """Swap the entries `depth` levels below `fresh` into `target`, leaving its other entries untouched.

    Depth 0 swaps the whole folder. A folder missing from `target` is moved with a single rename, regardless of
    its contents. Calling this again resumes an interrupted swap.
    """
    if depth == 0 or not exists(spark, target):
        swap_in(spark, fresh, target, aside)
        return
    for name in entries(spark, fresh):
        swap_entries(
            spark, f"{fresh}/{name}", f"{target}/{name}", f"{aside}/{name}", depth - 1
        )


def swap_subfolders(
    spark: SparkSession, names: Sequence[str], fresh: str, target: str
) -> None:
    """Swap the named subfolders of `fresh` into `target`, backing up the previous ones in `target/_replaced`.

    If any swap fails, the completed swaps are rolled back.
    """
    backup_dir = f"{target}/_replaced/{unique_timestamp_id()}"
    swapped = []
    try:
        for name in names:
            swap_in(
                spark, f"{fresh}/{name}", f"{target}/{name}", f"{backup_dir}/{name}"
            )
            swapped.append(name)
    except BaseException:
        for name in reversed(swapped):
            rename(spark, f"{target}/{name}", f"{fresh}/{name}")
            if exists(spark, f"{backup_dir}/{name}"):
                rename(spark, f"{backup_dir}/{name}", f"{target}/{name}")
        raise


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder for staging output before a rename. Anything left in it is deleted on exit."""
    temp_dir = f"{parent}/_attempt-{uuid.uuid4().hex}"
    try:
        yield temp_dir
    finally:
        fs, path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(path, True)


def unique_timestamp_id() -> str:
    """Return a unique ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file atomically."""
    fs, path = resolve_hadoop_path(spark, location)
    temp_path = fs.makeQualified(path.suffix(".pending"))
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        temp_path.toUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(temp_path, fs.makeQualified(path), rename_options)


def read_marker(spark: SparkSession, location: str) -> str:
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
