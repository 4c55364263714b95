"""Mutable tables stored as plain Parquet folders, written with Spark's built-in writers and readable by any tool.

Those writers are not atomic, so each change is written once to a staging folder, in the table's layout, and recorded
as a pending commit in a metadata file. Its files or partitions are then renamed into place. A job that finds a
pending commit completes the renames first. Replaced data is backed up in `TABLE_replaced`. Concurrent writers to
the same folder are not supported.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verigrid.runtime import broadcast_if_small, write_partitioned, write_stage
from verigrid.sources import files, footers

# Partitioning schemes, each mapping a partition column to the SQL expression that derives it.
BY_OBSERVED_MONTH = {"obs_month": "trunc(obs_date, 'month')"}
BY_OBSERVED_WEEK = {"obs_week": "trunc(obs_date, 'week')"}
BY_OBSERVED_DAY = {"obs_date": "obs_date"}
BY_FORECAST_DATE = {"forecast_date": "forecast_date"}
BY_RUN_DATE = {"run_date": "date(run_datetime)"}
BY_RUN_MONTH = {"run_month": "trunc(run_datetime, 'month')"}

# Spark's placeholder for a null value in a partition path.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_observation_partitioning(period: str) -> Mapping[str, str]:
    """Return the partitioning scheme for `day`, `week` or `month`.

    A late-arriving report rewrites its whole partition, so large station networks should partition by day.
    """
    schemes = {
        "day": BY_OBSERVED_DAY,
        "week": BY_OBSERVED_WEEK,
        "month": BY_OBSERVED_MONTH,
    }
    if period not in schemes:
        raise ValueError(f"unknown period {period}; choose from {', '.join(schemes)}")
    return schemes[period]


class _StagingArea:
    """A table's staging folder, with a metadata file that tracks the pending commit and job progress."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark = spark
        self.table_path = table_path
        self.folder = f"{table_path}_staging"
        self.changes_path, self.note_path = (
            f"{self.folder}/changes",
            f"{self.folder}/note.json",
        )

    def settled_note(self) -> dict[str, Any]:
        """Complete any pending commit and return the metadata, or an empty dict if there is no metadata file."""
        spark = self.spark
        if not files.is_file(spark, self.note_path):
            return {}
        metadata = json.loads(files.read_marker(spark, self.note_path))
        if pending := metadata.pop("due", None):
            staging_dir = f"{self.folder}/{pending['stamp']}"
            backup_dir = f"{self.table_path}_replaced/{pending['stamp']}"
            if files.exists(spark, f"{staging_dir}/table"):
                files.swap_entries(
                    spark,
                    f"{staging_dir}/table",
                    self.table_path,
                    backup_dir,
                    pending["depth"],
                )
            if files.exists(spark, f"{staging_dir}/changes"):
                files.swap_in(
                    spark,
                    f"{staging_dir}/changes",
                    self.changes_path,
                    f"{backup_dir}/_changes",
                )
            files.write_marker(spark, self.note_path, json.dumps(metadata))
        return metadata

    @contextmanager
    def change(self, depth: int, metadata: Mapping[str, Any]) -> Iterator[str]:
        """Yield a staging folder, then commit the entries `depth` levels below its `table` subfolder to the table.

        Its `changes` subfolder, if any, replaces `changes_path`. If the block raises, nothing is committed.
        """
        spark = self.spark
        commit_id = files.unique_timestamp_id()
        with files.scratch_folder(spark, self.folder) as temp_dir:
            yield temp_dir
            files.rename(spark, temp_dir, f"{self.folder}/{commit_id}")
        files.write_marker(
            spark,
            self.note_path,
            json.dumps({**metadata, "due": {"stamp": commit_id, "depth": depth}}),
        )
        self.settled_note()
        fs, staging_path = files.resolve_hadoop_path(
            spark, f"{self.folder}/{commit_id}"
        )
        fs.delete(staging_path, True)


class FolderTable:
    """A Parquet table that supports append and full overwrite, preserving any existing partitioning."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._staging = _StagingArea(spark, self.path)

    def recover(self) -> None:
        """Complete any pending commit left by an interrupted job."""
        self._staging.settled_note()

    def exists(self) -> bool:
        self.recover()
        return bool(files.matching(self.spark, f"{self.path}/[^_.]*"))

    def read(self) -> DataFrame:
        self.recover()
        return files.strict_reader(self.spark).parquet(self.path)

    def latest(self, column: str) -> Any:
        """Return a column's maximum from the Parquet statistics, or None if it has no values."""
        self.recover()
        return footers.read_column_max(self.spark, self.path, column)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. Neither the append nor its recovery opens existing data files."""
        partition_columns = self._partition_columns()
        with self._staging.change(len(partition_columns) + 1, {}) as staging_dir:
            df.write.parquet(f"{staging_dir}/table", partitionBy=partition_columns)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, which may itself read from this table, and return the stored result.

        Readers see the previous rows until all new rows are written, even on failure. The previous files are then
        backed up in `TABLE_replaced`, so a bad overwrite can be rolled back.
        """
        partition_columns = self._partition_columns()
        with self._staging.change(0, {}) as staging_dir:
            df.write.parquet(f"{staging_dir}/table", partitionBy=partition_columns)
        return files.read_with_schema_of(df, self.path)

    def _partition_columns(self) -> list[str]:
        self.recover()
        current_dir, columns = self.path, []
        while partition_dirs := files.matching(self.spark, f"{current_dir}/[^_.]*=*"):
            current_dir = partition_dirs[0]
            columns.append(current_dir.rpartition("/")[2].partition("=")[0])
        return columns


class KeyedTable:
    """A Parquet table that supports upserts by `key`.

    The `partitions` must be derived from the key and are fixed by the first write. An upsert lists, reads and
    rewrites only the affected partitions.

    Set `bulk` for large upserts: tasks write directly to the partitions without a shuffle, at the cost of more
    files. Disable `keeps_changes` to avoid an extra copy of the data if `last_changes` is never needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partitions: Mapping[str, str],
        *,
        bulk: bool = False,
        keeps_changes: bool = True,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.key = list(key)
        self.bulk = bulk
        self.keeps_changes = keeps_changes
        self._first_partitions, self._staging = dict(partitions), _StagingArea(
            spark, self.path
        )

    def notes(self) -> dict[str, Any]:
        """Return the last commit's metadata, including job progress. Empty before the first commit."""
        return self._staging.settled_note()

    def exists(self) -> bool:
        return bool(self.notes())

    def read(self, pruning_df: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that the rows of `pruning_df` map to."""
        metadata = self.notes()
        if not metadata:
            raise FileNotFoundError(f"no table at {self.path}")
        is_full_scan = pruning_df is None or not metadata["partitions"]
        paths = (
            [self.path]
            if is_full_scan
            else self._folders_of(pruning_df, metadata["partitions"])
        )
        reader = (
            files.strict_reader(self.spark)
            .schema(metadata["schema"])
            .option("basePath", self.path)
        )
        return reader.parquet(*paths).select(metadata["columns"])

    def matching(self, changes_df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Semi-join the table with the materialized `changes_df`. The join key `on` defaults to the table key."""
        on = list(on or self.key)
        return self.read(changes_df).join(
            broadcast_if_small(changes_df.select(on), changes_df.count()),
            on,
            "left_semi",
        )

    def merge(
        self,
        changes_df: DataFrame,
        replaced_keys_df: DataFrame | None = None,
        before_commit: Callable[[DataFrame], None] | None = None,
        **metadata: Any,
    ) -> DataFrame | None:
        """Upsert `changes_df`, record `metadata` in the same commit, and return `last_changes`.

        Readers see the previous rows until all affected partitions are written, even on failure. To replace whole
        groups of rows, pass a materialized `replaced_keys_df` that identifies them by a subset of the key columns.
        That subset must determine the partitions. `before_commit` receives the staged partitions before the commit.
        """
        previous_metadata = self.notes()
        partitions = previous_metadata.get("partitions", self._first_partitions)
        partition_columns = {
            name: F.expr(expression) for name, expression in partitions.items()
        }
        schema = changes_df.withColumns(partition_columns).schema.toNullable().toDDL()
        layout = {
            "schema": schema,
            "columns": changes_df.columns,
            "partitions": partitions,
        }
        with self._staging.change(
            len(partition_columns), metadata | layout
        ) as staging_dir:
            df = changes_df
            if self.keeps_changes or (previous_metadata and replaced_keys_df is None):
                write_stage(changes_df, f"{staging_dir}/changes")
                df = files.read_with_schema_of(changes_df, f"{staging_dir}/changes")
            if previous_metadata:
                keys_df = (
                    df.select(self.key)
                    if replaced_keys_df is None
                    else replaced_keys_df
                )
                existing_df = self.read(
                    df if replaced_keys_df is None else replaced_keys_df
                )
                df = df.unionByName(
                    existing_df.join(
                        broadcast_if_small(keys_df, keys_df.count()),
                        keys_df.columns,
                        "left_anti",
                    )
                )
            df = df.withColumns(partition_columns)
            write_partitioned(
                df if self.bulk else df.hint("rebalance", *partition_columns),
                f"{staging_dir}/table",
                list(partition_columns),
            )
            if before_commit:
                before_commit(files.read_with_schema_of(df, f"{staging_dir}/table"))
        return self.last_changes()

    def last_changes(self) -> DataFrame | None:
        """Return the stored input rows of the last `merge`, or None if `keeps_changes` is disabled."""
        if not self.keeps_changes:
            return None
        metadata = self.notes()
        changes_df = (
            files.strict_reader(self.spark)
            .schema(metadata["schema"])
            .parquet(self._staging.changes_path)
        )
        return changes_df.select(metadata["columns"])

    def _folders_of(self, df: DataFrame, partitions: Mapping[str, str]) -> list[str]:
        """Return the paths of the existing partitions that the rows of `df` map to.

        Partitions are date-based, which bounds the number collected to the driver.
        """
        path_segments = [
            F.expr(f"'{name}=' || nvl(string({expression}), '{_NULL_PARTITION}')")
            for name, expression in partitions.items()
        ]
        affected_partitions = set(
            df.agg(F.collect_set(F.concat_ws("/", *path_segments))).first()[0]
        )
        existing_partitions = files.entries(self.spark, self.path, len(path_segments))
        return [
            f"{self.path}/{name}"
            for name in existing_partitions
            if unquote(name) in affected_partitions
        ]
