"""Count fingerprints across a corpus to find which of each document's fingerprints are duplicated.

A corpus has one fingerprint every few bytes, and most are unique. One row per posting would be many
times larger than the text, so postings are packed for the shuffle: each row holds a task's postings
for one bucket. Whether a fingerprint is duplicated is always determined exactly.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from verigrid.llm import arrays
from verigrid.llm.corpus import evenly_grouped, compute_num_partitions
from verigrid.operators.arrow import rebatch

BUCKET_POSTINGS = 1 << 20

# Estimated count at which a fingerprint becomes a hot key and its postings are salted across all buckets.
CROWD = 1 << 15
_HOT_KEY_SAMPLE_HITS = 32
_MAX_HOT_FINGERPRINTS = 1 << 21

# Takes a binary column and returns fingerprints with their source row indices.
FingerprintExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def cogroup_shared_postings(
    rows: DataFrame,
    texts: DataFrame,
    extract: FingerprintExtractor,
    n_postings: int,
    n_blocks: int,
) -> PandasCogroupedOps:
    """Cogroup blocks of `rows` with the postings for their keys, keeping only fingerprints that occur more than once.

    Postings are extracted from `texts` (`key`, binary `text`). Use `unpack_postings` to decode a block's postings
    into fingerprints, keys and counts. All postings of a fingerprint carry the same count, which is exact except
    for hot fingerprints. `n_postings` is an estimated total that determines the number of buckets.
    """
    n_buckets = compute_num_partitions(n_postings, BUCKET_POSTINGS)
    broadcast_hot_counts = texts.sparkSession.sparkContext.broadcast(
        _estimate_hot_fingerprints(texts, extract)
    )

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(_extract_postings(batches, extract), BUCKET_POSTINGS // 2):
            fingerprints = chunk["fingerprint"].to_numpy()
            keys = chunk["key"].to_numpy()
            hashes = arrays.mix64(fingerprints)
            is_hot = _lookup_hot_counts(fingerprints, *broadcast_hot_counts.value) > 0
            hashes[is_hot] += arrays.mix64(keys[is_hot])
            yield _packed(
                "bucket",
                (hashes >> 32) * n_buckets >> 32,
                fingerprints=fingerprints,
                keys=keys,
            )

    def find_shared_postings(bucket: pa.Table) -> pa.Table:
        arrays.release_memory()
        fingerprints = arrays.flat(bucket["fingerprints"], np.int64)[0]
        counts = _count_fingerprints(fingerprints, *broadcast_hot_counts.value)
        # Preserve the input order of the postings, in which their keys compress well.
        is_shared = counts > 1
        fingerprints = fingerprints[is_shared]
        counts = counts[is_shared]
        keys = arrays.flat(bucket["keys"], np.int64)[0][is_shared]
        columns = {"fingerprints": fingerprints, "keys": keys, "counts": counts}
        return pa.table(_packed("block", _assign_block(keys, n_blocks), **columns))

    bucketed = texts.select("key", "text").mapInArrow(
        partition_postings, "bucket int, fingerprints binary, keys binary"
    )
    packed_schema = "block int, fingerprints binary, keys binary, counts binary"
    shared_postings = evenly_grouped(bucketed, "bucket", n_buckets).applyInArrow(
        find_shared_postings, packed_schema
    )
    blocks = rows.withColumn("block", _assign_block(F.col("key"), n_blocks).cast("int"))
    return evenly_grouped(blocks, "block", n_blocks).cogroup(
        evenly_grouped(shared_postings, "block", n_blocks)
    )


def unpack_postings(block: pa.Table) -> tuple[np.ndarray, ...]:
    """Unpack a block's postings into arrays of fingerprints, keys and counts."""
    arrays.release_memory()
    return tuple(
        arrays.flat(block[name], np.int64)[0]
        for name in ("fingerprints", "keys", "counts")
    )


def _assign_block(key: Column | np.ndarray, n_blocks: int) -> Column | np.ndarray:
    """Hash keys to blocks with one step of a Lehmer generator, giving identical results in Spark and NumPy."""
    prime = 2**31 - 1
    return (key % prime + prime) * 950_706_376 % prime % n_blocks


def _extract_postings(
    batches: Iterator[pa.RecordBatch], extract: FingerprintExtractor
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        fingerprints, row_indices = extract(batch["text"])
        yield pa.record_batch(
            {"fingerprint": fingerprints, "key": batch["key"].to_numpy()[row_indices]}
        )


def _estimate_hot_fingerprints(
    texts: DataFrame, extract: FingerprintExtractor
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent fingerprints, sorted by value, and their estimated counts (at most 32 MB).

    Counts are estimated from a sample of the texts. This only mitigates skew: a hot fingerprint missed
    by the sample is still counted exactly.
    """
    stride = max(1, CROWD // _HOT_KEY_SAMPLE_HITS)
    hot_counts = (
        texts.select("key", "text")
        .where(F.pmod(F.xxhash64("key"), stride) == 0)
        .mapInArrow(
            lambda batches: _extract_postings(batches, extract),
            "fingerprint long, key long",
        )
        .groupBy("fingerprint")
        .agg((F.count("*") * stride).alias("estimate"))
        .where(F.col("estimate") >= CROWD)
    )
    top_counts = (
        hot_counts.orderBy(F.desc("estimate"), "fingerprint")
        .limit(_MAX_HOT_FINGERPRINTS)
        .toArrow()
        .sort_by("fingerprint")
    )
    return top_counts["fingerprint"].to_numpy(), top_counts["estimate"].to_numpy()


def _count_fingerprints(
    fingerprints: np.ndarray, crowded: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    """Return each posting's fingerprint count in this bucket, or the global estimate for hot fingerprints."""
    order = np.argsort(fingerprints).astype(np.int32)
    run_lengths = np.diff(arrays.run_offsets(fingerprints[order]).astype(np.int32))
    local_counts = np.empty(len(order), np.int32)
    local_counts[order] = np.repeat(run_lengths, run_lengths)
    counts = _lookup_hot_counts(fingerprints, crowded, estimates)
    np.copyto(counts, local_counts, where=counts == 0)
    return counts


def _lookup_hot_counts(
    fingerprints: np.ndarray, crowded: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    """Return the estimated count for hot fingerprints (those in `crowded`) and 0 for all others."""
    if not len(crowded):
        return np.zeros(len(fingerprints), np.int64)
    indices = np.searchsorted(crowded, fingerprints).clip(max=len(crowded) - 1)
    return np.where(crowded[indices] == fingerprints, estimates[indices], 0)


def _packed(
    name: str, partition_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per partition id, with its values from each column packed as bytes."""
    partition_ids = partition_ids.astype(
        np.min_scalar_type(int(partition_ids.max(initial=0)))
    )
    order = np.argsort(partition_ids, kind="stable")
    partition_ids = partition_ids[order]
    offsets = arrays.run_offsets(partition_ids)
    packed = {
        column: arrays.to_binary_array(values[order], offsets)
        for column, values in columns.items()
    }
    return pa.record_batch(
        {name: partition_ids[offsets[:-1]].astype(np.int32), **packed}
    )
