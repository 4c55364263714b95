"""Helpers for streaming input files and applying each micro-batch to a table exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from verigrid.runtime import materialize, releasing_stages
from verigrid.sources import files
from verigrid.sources.folders import FolderTable, KeyedTable
from verigrid.sources.locations import DataSource, get_table_location
from verigrid.sources.schemas import TableSchema

FILES_PER_BATCH = 10_000


def read_input_stream(
    spark: SparkSession,
    data: DataSource,
    table_schema: TableSchema,
    files_per_batch: int,
) -> DataFrame:
    """Read an input table's Parquet files as a stream conforming to the declared schema."""
    path = get_table_location(data, table_schema.name)
    if isinstance(path, Mapping):
        raise ValueError(
            f"{table_schema.name} must be Parquet files to be read as a stream"
        )
    is_file = files.is_file(spark, path)
    has_data = is_file or files.matching(spark, f"{path}/[^_.]*")
    # As in a batch read, infer the source schema so it can be validated against the declared one.
    source_schema = (
        files.strict_reader(spark).parquet(path).schema
        if has_data
        else table_schema.ddl
    )
    if is_file:
        # The file source monitors directories and globs, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(source_schema).options(**files.STRICT_READ_OPTIONS)
    # The default maxFileAge would skip files more than a week older than the newest one.
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    return table_schema.conform(reader.parquet(path))


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Run a stream from its checkpoint until all available data is written, propagating any errors."""
    writer = writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    )
    writer.start().awaitTermination()


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    target: FolderTable | KeyedTable,
) -> DataFrame:
    """Run `process_batch` on all available micro-batches, then read `target`, the last table it writes."""
    run_available_now(
        stream_df.writeStream.foreachBatch(releasing_stages(process_batch)),
        f"{target.path}_checkpoint",
    )
    if not target.exists():
        process_batch(target.spark.createDataFrame([], stream_df.schema), -1)
    return target.read()


def commit_batch_once(
    table: KeyedTable, batch_id: int, compute_changes: Callable[[], DataFrame]
) -> DataFrame | None:
    """Upsert a batch's changes unless already committed, and return the table's `last_changes`.

    On restart, Spark replays the interrupted batch. The batch id is committed together with its
    rows, so a replay can detect which tables were already updated.
    """
    committed_batch_id = table.notes().get("batch_id")
    if committed_batch_id == batch_id:
        return table.last_changes()
    if committed_batch_id is not None and committed_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of its stream; was the checkpoint lost?"
        )
    return table.merge(compute_changes(), batch_id=batch_id)


def merge_batch_once(
    table: KeyedTable,
    batch_id: int,
    partial_agg_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Idempotently upsert a batch's partial aggregates, using `combine` to merge them with existing rows by key."""

    def merge_with_existing() -> DataFrame:
        if not table.exists():
            return partial_agg_df
        incoming_df = materialize(partial_agg_df)
        existing_df = table.matching(incoming_df)
        return combine(incoming_df.unionByName(existing_df.select(incoming_df.columns)))

    return commit_batch_once(table, batch_id, merge_with_existing)
