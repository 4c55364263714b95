"""Exact substring deduplication (Lee et al. 2022) using a sparse suffix array.

A window is a substring of `min_length` bytes. Its anchor is its minimizer (Roberts et al. 2004): the
substring, one third of the window long, with the smallest hash. The anchor depends only on the window's
content, so equal windows have equal anchors at equal offsets, and sorting only the suffixes that start
at anchors finds every duplicate.

1. Count anchors across the corpus and drop those that occur once.
2. Hash-partition the remaining anchors into buckets, each with its context: the windows that selected it.
3. In each bucket, sort the suffixes that start at the anchors and the reversed prefixes that end there.
   Two windows are equal if they fall into the same common-prefix run in both sorted arrays.

Hot anchors (flagged `crowded`) could skew a bucket, so they are handled separately: identical contexts are
deduplicated, keeping the earliest, and the remaining contexts are split into windows and bucketed by window hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verigrid.llm import arrays, postings
from verigrid.llm.corpus import (
    evenly_grouped,
    keyed,
    compute_num_partitions,
    to_utf8_bytes,
)
from verigrid.llm.suffix_sort import sort_suffixes
from verigrid.operators.arrow import rebatch
from verigrid.runtime import materialize, materialize_with_metrics, releasing_stages

MIN_REPEAT_LENGTH = 100
BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 4 << 20

# A shuffle creates one block per pair of map and reduce tasks. With one task per bucket, a large corpus would be
# fetched as millions of shuffle blocks of a few kilobytes each.
BUCKETS_PER_TASK = 8

_CHUNK_BYTES = 1 << 16
_CONTEXT_SCHEMA = "fingerprint long, key long, start long, end long, anchor long, context binary, crowded boolean"
_SPAN_SCHEMA = "key long, start long, end long"


class _Anchors(NamedTuple):
    """Anchors in a flattened text buffer, each selected by the windows starting at `first` through `last`."""

    fingerprint: np.ndarray
    row: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "_Anchors":
        return _Anchors(*(column[selection] for column in self))


@releasing_stages
def remove_repeats(docs: DataFrame, min_length: int = MIN_REPEAT_LENGTH) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` UTF-8 bytes that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Occurrences
    may overlap, never cross documents, and are matched against the original input. For each row, returns
    `doc_id`, `n_bytes`, the maximal removed `spans`, and the remaining bytes as `kept`, which is binary
    because a span may end inside a multi-byte character.

    Null text is treated as empty. Null ids sort last, and one of any duplicate rows counts as the earliest.
    Empty input returns no rows.
    """
    if not 2 <= min_length <= _CHUNK_BYTES // 2:
        raise ValueError(f"min_length must be from 2 to {_CHUNK_BYTES // 2}")
    texts = keyed(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), to_utf8_bytes())
    )
    spans = _find_repeated_spans(texts, min_length).groupBy("key")
    spans = materialize(
        spans.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    output_schema = "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
    return texts.join(spans.hint("merge"), "key", "left").mapInArrow(
        _remove_spans, output_schema
    )


def _find_repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return possibly overlapping spans that together cover all repeated windows."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = compute_num_partitions(n_bytes, BLOCK_BYTES)

    def hash_anchors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _select_anchors(*arrays.flat(column), width)[:2]

    def extract_block_contexts(block: pa.Table, shared: pa.Table) -> pa.Table:
        return _extract_contexts(block, shared, width)

    def find_repeats(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_repeats(bucket, width)

    blocks = postings.cogroup_shared_postings(
        texts.drop("doc_id"), texts, hash_anchors, 3 * n_bytes // width, n_blocks
    )
    contexts, metrics = materialize_with_metrics(
        blocks.applyInArrow(extract_block_contexts, _CONTEXT_SCHEMA),
        n_bytes=F.sum(F.octet_length("context")),
    )
    n_buckets = compute_num_partitions(metrics["n_bytes"], BUCKET_BYTES)
    bucket = F.pmod(F.xxhash64("fingerprint"), n_buckets).cast("int")
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        compute_num_partitions(n_buckets, BUCKETS_PER_TASK),
        min(n_buckets, 2 * parallelism),
    )
    buckets = evenly_grouped(
        contexts.where(F.isnotnull("context")).withColumn("bucket", bucket),
        "bucket",
        n_tasks,
    )
    resolved_spans = contexts.where(F.isnull("context")).select("key", "start", "end")
    return buckets.applyInArrow(find_repeats, _SPAN_SCHEMA).union(resolved_spans)


def _select_anchors(data: np.ndarray, offsets: np.ndarray, width: int) -> _Anchors:
    """Select the anchor of every window that lies within a single text, breaking hash ties by leftmost position."""
    anchor_size = max(1, width // 3)
    step = _CHUNK_BYTES - width
    chunk_positions = np.arange(_CHUNK_BYTES, dtype=np.uint64)
    candidates = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(data) - width + 1, step):
        hashes = _substring_hashes(data[start : start + step + width - 1], anchor_size)
        packed_hashes = (
            hashes & ~np.uint64(_CHUNK_BYTES - 1) | chunk_positions[: len(hashes)]
        )
        for shift in _doubling_shifts(1, width - anchor_size + 1):
            packed_hashes = np.minimum(packed_hashes[:-shift], packed_hashes[shift:])
        first = arrays.run_starts(packed_hashes)
        positions = (packed_hashes[first] % _CHUNK_BYTES).astype(np.int64)
        candidates.append(
            np.stack(
                [hashes[positions].view(np.int64), start + positions, start + first]
            )
        )
    candidates = np.concatenate(candidates, axis=1)
    fingerprint, positions, first = candidates[:, arrays.run_starts(candidates[1])]
    row = np.searchsorted(offsets, positions, "right") - 1
    last = np.minimum(np.append(first, len(data))[1:] - 1, offsets[row + 1] - width)
    first = np.maximum(first, offsets[row])
    return _Anchors(fingerprint, row, positions, first, last).take(first <= last)


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the substring of `size` bytes starting at each position."""
    word_size = min(8, 1 << size.bit_length() - 1)
    hashes = arrays.mix64(
        np.ndarray(
            len(data) - word_size + 1, f"<u{word_size}", data.copy(), strides=(1,)
        )
    )
    for shift in _doubling_shifts(word_size, size):
        hashes = arrays.mix64(hashes[:-shift] * 3 + hashes[shift:])
    return hashes


def _doubling_shifts(current_width: int, target_width: int) -> Iterator[int]:
    while current_width < target_width:
        shift = min(current_width, target_width - current_width)
        current_width += shift
        yield shift


def _extract_contexts(block: pa.Table, shared: pa.Table, width: int) -> pa.Table:
    """Extract the contexts of a block's shared anchors.

    Duplicate contexts of a hot anchor within the block are returned as spans with a null context.
    """
    fingerprints, _, counts = postings.unpack_postings(shared)
    shared_hashes = np.unique(fingerprints)
    hot_hashes = np.unique(fingerprints[counts >= postings.CROWD])
    tables = [
        _build_context_table(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        )
    ]
    for batch in arrays.slice_batches(
        block.sort_by("key").to_batches() if len(shared_hashes) else ()
    ):
        data, offsets = arrays.flat(batch["text"])
        anchors = _select_anchors(data, offsets, width)
        lookup_indices = np.searchsorted(shared_hashes, anchors.fingerprint).clip(
            max=len(shared_hashes) - 1
        )
        anchors = anchors.take(shared_hashes[lookup_indices] == anchors.fingerprint)
        for start, end in arrays.split_by_weight(
            anchors.last - anchors.first + width, arrays.SLICE_BYTES
        ):
            chunk = anchors.take(slice(start, end))
            keys, is_hot = batch["key"].to_numpy()[chunk.row], np.isin(
                chunk.fingerprint, hot_hashes
            )
            tables.append(
                _deduplicate_hot_contexts(
                    _rows_of(chunk, keys, data, offsets[chunk.row], width, is_hot)
                )
            )
    contexts = _deduplicate_hot_contexts(pa.concat_tables(tables))
    is_hot = contexts["crowded"].to_numpy()
    windows = (
        _deduplicate_hot_contexts(_split_hot_contexts(hot_batch, width))
        for hot_batch in contexts.filter(is_hot).to_batches(256)
    )
    return (
        _deduplicate_hot_contexts(
            pa.concat_tables([contexts.filter(~is_hot), *windows])
        )
        if is_hot.any()
        else contexts
    )


def _split_hot_contexts(contexts: pa.RecordBatch, width: int) -> pa.Table:
    """Split the contexts of hot anchors into windows, to be bucketed by a hash of the full window."""
    data, offsets = arrays.flat(contexts["context"])
    n_windows = np.diff(offsets) - width + 1
    starts = arrays.ranges(offsets[:-1], n_windows)
    row = arrays.offsets_to_row_indices(arrays.lengths_to_offsets(n_windows))
    windows = _Anchors(
        _substring_hashes(data, width)[starts].view(np.int64),
        row,
        starts,
        starts,
        starts,
    )
    doc_offsets = offsets[row] - contexts["start"].to_numpy()[row]
    return _rows_of(
        windows,
        contexts["key"].to_numpy()[row],
        data,
        doc_offsets,
        width,
        np.ones(len(starts), bool),
    )


def _rows_of(
    anchors: _Anchors,
    keys: np.ndarray,
    data: np.ndarray,
    doc_offsets: np.ndarray,
    width: int,
    crowded: np.ndarray,
) -> pa.Table:
    lengths = anchors.last - anchors.first + width
    contexts = arrays.to_binary_array(
        data[arrays.ranges(anchors.first, lengths)], arrays.lengths_to_offsets(lengths)
    )
    starts = anchors.first - doc_offsets
    anchor_offsets = anchors.at - anchors.first
    return _build_context_table(
        keys,
        starts,
        starts + lengths,
        anchors.fingerprint,
        anchor_offsets,
        contexts,
        crowded,
    )


def _build_context_table(
    keys, starts, ends, fingerprints=None, anchors=None, contexts=None, crowded=None
) -> pa.Table:
    """Build a table with `_CONTEXT_SCHEMA`. Rows without a context are confirmed duplicate spans."""
    if contexts is None:
        fingerprints = anchors = pa.nulls(len(keys), pa.int64())
        contexts = pa.nulls(len(keys), pa.binary())
        crowded = np.zeros(len(keys), bool)
    columns = [fingerprints, keys, starts, ends, anchors, contexts, crowded]
    return pa.table(
        columns, ["fingerprint", "key", "start", "end", "anchor", "context", "crowded"]
    )


def _deduplicate_hot_contexts(rows: pa.Table) -> pa.Table:
    """Sort rows, keep the first occurrence of each hot context, and replace its duplicates with merged spans."""
    rows = rows.sort_by([("key", "ascending"), ("start", "ascending")])
    codes = (
        rows["context"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_first = codes > np.maximum.accumulate(np.append(-1, codes))[:-1]
    keep_mask = np.where(rows["crowded"].to_numpy(), is_first, codes >= 0)
    duplicate_spans = (
        rows[name].to_numpy()[~keep_mask] for name in ("key", "start", "end")
    )
    return pa.concat_tables(
        [
            rows.filter(keep_mask),
            _build_context_table(*arrays.merge_spans(*duplicate_spans)),
        ]
    )


def _find_bucket_repeats(
    bucket: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of a bucket's repeated windows.

    Hot contexts are deduplicated incrementally, so their duplicates never accumulate in memory.
    """
    buffered = []
    for chunk in rebatch(bucket, 2 * BUCKET_BYTES // width):
        rows = _deduplicate_hot_contexts(
            pa.concat_tables([*buffered, chunk.drop_columns("bucket")])
        )
        yield from rows.filter(rows["context"].is_null()).select(
            ["key", "start", "end"]
        ).to_batches()
        buffered = [rows.filter(rows["context"].is_valid())]
    contexts = buffered[0].sort_by("fingerprint")
    sizes = np.diff(arrays.run_offsets(contexts["fingerprint"].to_numpy()))
    if (sizes > 1).any():
        contexts = contexts.filter(np.repeat(sizes > 1, sizes))
        row, first, last = _find_repeated_windows(
            contexts, arrays.lengths_to_offsets(sizes[sizes > 1]), width
        )
        keys = contexts["key"].to_numpy()[row]
        starts = contexts["start"].to_numpy()[row]
        yield pa.record_batch(
            {"key": keys, "start": starts + first, "end": starts + last + width}
        )


def _find_repeated_windows(
    contexts: pa.Table, group_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Find runs of windows that also occur in an earlier context of the same group.

    Returns the row index and the first and last window start of each run.
    """
    data, offsets = arrays.flat(contexts["context"])
    anchor_offsets = contexts["anchor"].to_numpy()
    min_prefix_len = anchor_offsets - (np.diff(offsets) - width)
    max_prefix_len = max(1, anchor_offsets.max())
    positions = offsets[:-1] + anchor_offsets + width
    padded = np.pad(data, width)
    suffixes = sliding_window_view(padded, width)[positions]
    prefixes = sliding_window_view(padded, max_prefix_len)[
        positions - max_prefix_len, ::-1
    ]
    suffixes = suffixes * (np.arange(width) < (width - min_prefix_len)[:, None])
    prefixes = prefixes * (np.arange(max_prefix_len) < anchor_offsets[:, None])
    sort_results = [
        sort_suffixes(matrix, group_offsets) for matrix in (prefixes, suffixes)
    ]
    (left_rank, left_lcp), (right_rank, right_lcp) = (
        (np.argsort(order), lcp) for order, lcp in sort_results
    )

    # `prefix_len` is the number of bytes in a window before its anchor.
    is_repeated = np.zeros((len(anchor_offsets), max_prefix_len + 3), bool)
    for prefix_len in range(max_prefix_len + 1):
        rows = np.flatnonzero(
            (min_prefix_len <= prefix_len) & (prefix_len <= anchor_offsets)
        )
        left_run = np.cumsum(left_lcp < prefix_len)[left_rank[rows]]
        right_run = np.cumsum(right_lcp < width - prefix_len)[right_rank[rows]]
        _, first_indices = np.unique(right_run << 32 | left_run, return_index=True)
        is_repeated[np.delete(rows, first_indices), prefix_len + 1] = True
    row, boundaries = np.nonzero(np.diff(is_repeated, axis=1))
    row = row[::2]
    return (
        row,
        anchor_offsets[row] - boundaries[1::2] + 1,
        anchor_offsets[row] - boundaries[::2],
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        data, offsets = arrays.flat(batch["text"])
        rows = arrays.offsets_to_row_indices(
            arrays.lengths_to_offsets(
                batch["spans"].value_lengths().fill_null(0).to_numpy()
            )
        )
        rows, starts, ends = arrays.merge_spans(
            rows, *map(np.asarray, batch["spans"].flatten().flatten())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": arrays.to_span_list_array(
                    starts, ends, np.searchsorted(rows, np.arange(len(offsets)))
                ),
                "kept": arrays.remove_spans(
                    data, offsets, offsets[rows] + starts, offsets[rows] + ends
                ),
            }
        )
