"""Parquet storage for a tokenised corpus, optimised for selective reads.

    PATH/documents   shard, doc_id, shard_start, n_tokens, token_ids array<int>
    PATH/shards      shard, first_token, n_tokens, n_documents, longest

Each shard is a single file covering one id range, sorted by `doc_id`. Token ids are dictionary-encoded
and monotonically increasing columns are delta-encoded. Row group and page sizes are set explicitly, and
page indexes let filters on `doc_id` or `shard_start` skip non-matching pages. Queries that select only
metadata columns read no token data.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verigrid.llm import arrays
from verigrid.llm.corpus import to_utf8_bytes
from verigrid.llm.tokens import TokenEncoder, append_end_ids
from verigrid.runtime import broadcast_if_small
from verigrid.sources.files import strict_reader

_DOCUMENT_SCHEMA = (
    "shard int, doc_id long, shard_start long, n_tokens long, token_ids array<int>"
)


class StorageLayout(NamedTuple):
    """Parquet row group and page sizes, which determine the granularity of data skipping."""

    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "8",
            # Parquet v2 delta-encodes integers when dictionary encoding is disabled.
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": "true",
            "parquet.column.statistics.enabled#token_ids.list.element": "false",
            "parquet.size.statistics.enabled": "false",
            "parquet.dictionary.page.size": str(4 << 20),
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    end_id: int,
    vocabulary: str | None = None,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenise each text without truncation, append `end_id`, and write the ids to the new directory `path`.

    Null or empty text produces only the end id. Null document ids sort last; rows with duplicate ids are
    all written, ordered by text hash. The `shards` table is written last, so its presence marks the store
    as complete. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    encoder = TokenEncoder(docs.sparkSession, vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        token_offset = 0
        for batch, *tokens in encoder.encoded(batches):
            ids, offsets = append_end_ids(*tokens, end_id)
            yield pa.record_batch(
                {
                    "shard": np.full(len(batch), shard, np.int32),
                    "doc_id": batch["doc_id"],
                    "shard_start": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": arrays.to_list_array(ids, offsets),
                }
            )
            token_offset += len(ids)

    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), to_utf8_bytes())
    encoded = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, _DOCUMENT_SCHEMA)
    )
    encoded.write.options(**layout.writer_options()).parquet(f"{path}/documents")

    aggs = (
        F.sum("n_tokens").alias("n_tokens"),
        F.count("*").alias("n_documents"),
        F.max("n_tokens").alias("longest"),
    )
    shards = _read_documents(spark, path).groupBy("shard").agg(*aggs)
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.select(
        "shard", first_token.alias("first_token"), *shards.columns[1:]
    ).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    Supports predicate pushdown on `doc_id` and column pruning.
    """
    return _with_global_offsets(_read_documents(spark, path), _read_shards(spark, path))


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the global token range [`start`, `end`) as document slices with the same schema as `read_tokens`."""
    first_token = F.col("first_token")
    shards = _read_shards(spark, path).where(
        (first_token < end) & (first_token + F.col("n_tokens") > start)
    )
    # Only the first and last shards in the range need a filter on `shard_start`.
    lower = F.min_by(start - first_token - F.col("longest"), "shard")
    upper = F.max_by(end - first_token, "shard")
    first, last, lower, upper = map(
        F.lit, shards.agg(F.min("shard"), F.max("shard"), lower, upper).first()
    )
    shard = F.col("shard")
    offset = F.col("shard_start")
    predicate = (
        shard.between(first, last)
        & ((shard > first) | (offset > lower))
        & ((shard < last) | (offset < upper))
    )
    documents = _with_global_offsets(
        _read_documents(spark, path).where(predicate), shards
    )
    slice_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
    ids = F.slice(
        "token_ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
    )
    slices = documents.where(length > 0).select("doc_id", slice_start, length, ids)
    return slices.toDF(*documents.columns)


def _with_global_offsets(documents: DataFrame, shards: DataFrame) -> DataFrame:
    joined = documents.join(
        broadcast_if_small(shards.select("shard", "first_token"), shards.count()),
        "shard",
    )
    start = F.col("first_token") + F.col("shard_start")
    return joined.select("doc_id", start.alias("start"), "n_tokens", "token_ids")


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return strict_reader(spark).schema(_DOCUMENT_SCHEMA).parquet(f"{path}/documents")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return strict_reader(spark).parquet(f"{path}/shards")
