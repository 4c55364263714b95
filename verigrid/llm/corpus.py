"""Shared DataFrame helpers for reading tables, assigning unique row keys and sizing partitions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from verigrid.runtime import materialize, releasing_stages
from verigrid.sources.locations import DataSource, get_table_location, read_table

# Maximum tasks per stage. With more groups than this, a task processes several groups sequentially.
_MAX_STAGE_TASKS = 100_000


def table(spark: SparkSession, source: DataSource, name: str) -> DataFrame:
    return read_table(spark, get_table_location(source, name))


@releasing_stages
def keyed(
    rows: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Add a unique bigint `key` column that orders rows by ID, with null IDs last.

    Rows with duplicate IDs are kept and ordered by a hash of `content`. If all IDs are unique and
    non-null, they are used as the keys. Otherwise surrogate keys are generated and materialized
    so that they stay stable across later passes and task retries.
    """
    id_counts = rows.groupBy(id_column).agg(F.count("*").alias("n_rows"))
    if not id_counts.where(F.isnull(id_column) | F.expr("n_rows > 1")).count():
        return rows.withColumn("key", F.col(id_column).cast("long"))
    materialized_rows = materialize(
        rows.withColumn("key", F.monotonically_increasing_id())
    )
    sorted_rows = materialized_rows.orderBy(
        F.asc_nulls_last(id_column), F.xxhash64(content), "key"
    )
    return materialize(sorted_rows.withColumn("key", F.monotonically_increasing_id()))


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except `doc_id` and `text` to avoid name collisions with intermediate columns."""
    return docs.toDF(*_get_passthrough_aliases(docs))


def restore_columns(
    rows: DataFrame, docs: DataFrame, overrides: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the schema of `docs` on rows derived from `alias_passthrough_columns(docs)`, applying any `overrides`."""
    columns = (
        (overrides or {})
        .get(field.name.lower(), F.col(name))
        .cast(field.dataType)
        .alias(field.name)
        for field, name in zip(docs.schema.toNullable(), _get_passthrough_aliases(docs))
    )
    return rows.select(*columns)


def restore_with_updated_text(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Apply `restore_columns` to rows with updated `text`, recomputing `n_chars` if that column exists."""
    return restore_columns(rows, docs, {"n_chars": F.length("text")})


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name. Null becomes empty bytes."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b"")).alias(
        column
    )


def compute_num_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions (minimum 1) needed for an average size of at most `partition_size`."""
    return max(1, -(-(total_size or 0) // partition_size))


def evenly_grouped(rows: DataFrame, part: str, count: int) -> GroupedData:
    """Group by `part`, an int column in [0, `count`), spreading groups evenly over at most `_MAX_STAGE_TASKS` tasks."""
    return rows.repartitionById(min(count, _MAX_STAGE_TASKS), part).groupBy(part)


def _get_passthrough_aliases(docs: DataFrame) -> list[str]:
    names = (name.lower() for name in docs.columns)
    return [
        name if name in ("doc_id", "text") else f"carried_{i}"
        for i, name in enumerate(names)
    ]
