"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005)."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.llm.corpus import keyed, to_utf8_bytes
from verigrid.operators.ranking import with_row_index
from verigrid.runtime import materialize, releasing_stages


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the index of the highest-scoring shard for `key`. Shard i gets keys in proportion to `weights[i]`.

    A score depends only on the key, the shard index and the shard weight. Adding a shard or increasing
    its weight therefore moves keys only into that shard, and a weight of 0 drains a shard without
    moving any other keys. All null keys map to the same shard.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_shard(shard: int, weight: float) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (F.log(uniform) / weight).alias("bid"), F.lit(shard).alias("shard")
        )

    return F.array_max(
        F.array(*(score_shard(*shard) for shard in enumerate(weights) if shard[1]))
    )["shard"]


@releasing_stages
def shard_manifest(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and `slot` (contiguous 0-based index in the shard).

    The size is the text's UTF-8 byte length plus one separator byte; null text is treated as empty.
    Slots are ordered by `doc_id` with nulls last, and duplicate rows each get their own slot. Text is
    never shuffled, and no single task indexes an entire shard. Empty input returns no rows.
    """
    size = F.octet_length(to_utf8_bytes()).cast("long") + 1
    records = materialize(
        docs.select(
            "doc_id", size.alias("size"), F.crc32(to_utf8_bytes()).alias("text_crc32")
        )
    )
    sharded = keyed(records, content="text_crc32").withColumn(
        "shard", document_shard(weights)
    )
    indexed = with_row_index(sharded, ["key"], by=["shard"])
    return indexed.select(
        "doc_id", "size", "text_crc32", "shard", F.col("place").alias("slot")
    )


def write_shards(docs: DataFrame, weights: Sequence[float], path: str) -> None:
    """Write rows to a new Parquet directory partitioned by `shard`, replacing any existing `shard` column.

    A large shard spans multiple files, with rows sorted by `doc_id`.
    """
    sharded = docs.withColumn("shard", document_shard(weights))
    sort_keys = ("shard", F.asc_nulls_last("doc_id"), F.crc32(to_utf8_bytes()))
    sharded.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    ).write.partitionBy("shard").parquet(path)


def document_shard(weights: Sequence[float]) -> Column:
    """Return the shard for a row's `doc_id`, independent of the column's integer width."""
    return rendezvous_shard(F.col("doc_id").cast("long"), weights)
