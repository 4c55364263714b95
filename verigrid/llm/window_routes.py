"""Routing of texts to candidate shards of a large benchmark, using hashes of word windows (n-grams).

A Bloom filter of the benchmark's windows discards nearly all corpus windows during the scan. The remaining
windows are joined with the benchmark's. Neither step has false negatives, and a false positive only routes
a text to an extra shard.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verigrid.llm import arrays
from verigrid.runtime import materialize, materialize_with_metrics

# The filter uses one 64-bit block per few windows, capped at 32 MB. Past the cap, only the false positive rate rises.
MAX_BLOOM_FILTER_BLOCKS = 1 << 22
_WINDOWS_PER_BLOCK = 3

# Each shift selects a 6-bit slice of a window's hash, which picks a bit to set in its block.
_BIT_SHIFTS = (40, 46, 52, 58)

Splitter = Callable[[pa.Array], arrays.TokenizedTexts]


def route_texts_to_shards(
    texts: DataFrame, items: DataFrame, window_size: int, tokenize: Splitter
) -> DataFrame:
    """Return the distinct (`key`, `shard`) pairs where a text shares a window with an item in that shard."""

    def hash_item_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            words = tokenize(batch["text"])
            lengths = np.diff(words.offsets).clip(max=window_size)
            for length, rows, hashes in _window_hashes(words, set(lengths.tolist())):
                mask = lengths[rows] == length
                shards = batch["shard"].take(rows[mask])
                yield pa.record_batch(
                    {
                        "hash": hashes[mask],
                        "shard": shards,
                        "length": lengths[rows[mask]],
                    }
                )

    item_windows, metrics = materialize_with_metrics(
        items.mapInArrow(
            hash_item_windows, "hash long, shard int, length long"
        ).distinct(),
        n_windows=F.count("*"),
        lengths=F.collect_set("length"),
    )
    lengths = set(metrics["lengths"])
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, metrics["n_windows"])
    )

    def find_candidate_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            for _, rows, hashes in _window_hashes(tokenize(batch["text"]), lengths):
                blocks = bloom_filter.value[hashes & len(bloom_filter.value) - 1]
                is_candidate = np.logical_and.reduce(
                    [blocks >> (hashes >> shift & 63) & 1 for shift in _BIT_SHIFTS]
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(rows[is_candidate]),
                        "hash": hashes[is_candidate],
                    }
                )

    # Materialize so that adaptive query execution can split join partitions skewed by very common passages.
    candidates = materialize(
        texts.select("key", "text").mapInArrow(
            find_candidate_windows, "key long, hash long"
        )
    )
    return materialize(
        candidates.join(item_windows.hint("merge"), "hash").select("key", "shard")
    ).distinct()


def _window_hashes(
    words: arrays.TokenizedTexts, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length in `lengths` with the row indices and hashes of all windows of that many words."""
    encoded = words.values.dictionary_encode()
    rows = arrays.offsets_to_row_indices(words.offsets)
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()]
    hashes = np.zeros(len(rows) + 1, np.uint64)
    for length in range(1, min(max(lengths, default=0), len(rows)) + 1):
        hashes = arrays.mix64(hashes[:-1] + word_hashes[length - 1 :])
        if length in lengths:
            valid_starts = np.flatnonzero(rows[: len(hashes)] == rows[length - 1 :])
            yield length, rows[valid_starts], hashes[valid_starts].view(np.int64)


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    blocks = np.zeros(
        min(
            1 << (n_windows // _WINDOWS_PER_BLOCK).bit_length(), MAX_BLOOM_FILTER_BLOCKS
        ),
        np.int64,
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    block_masks = (
        windows.groupBy(F.col("hash").bitwiseAND(len(blocks) - 1))
        .agg(F.bit_or(F.expr(mask_expr)))
        .toArrow()
    )
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return blocks
