"""Shared executor-side helpers for processing Arrow batches as flat NumPy arrays."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of about 1 MiB to keep temporary arrays small.
SLICE_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """Tokens for a batch of texts. The tokens of text i are `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `n_bytes` of data in `column`."""
    for batch in batches:
        release_memory()
        for start, end in split_by_weight(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), n_bytes
        ):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Release unused Arrow and NumPy memory to the OS, since neither allocator can reuse the other's."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into spans whose total weight, excluding the last element, is at most `limit`."""
    starts = run_starts((np.cumsum(weights) - weights) // limit).tolist()
    return zip(starts, [*starts[1:], len(weights)])


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `column` so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = run_starts(batch[column].to_numpy())[-1]
        if last_group_start or (pending and pending[0][column][0] != batch[column][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def flat(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a binary column into a single `dtype` array and return it with its row offsets."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and row offsets. Inverse of `flat`."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize).cast(
        pa.int32()
    )
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def to_span_list_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build a column of type `array<struct<start long, end long>>`."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int64), ends.astype(np.int64)], ["start", "end"]
    )
    return to_list_array(spans, offsets)


def split_words(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> TokenizedTexts:
    """Tokenize flattened texts on runs of `separators`, lowercasing ASCII letters."""
    raw = data.tobytes()
    is_token_byte = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = is_token_byte[1:] & is_token_byte[:-1]
    continues_token[offsets] = False
    starts = np.flatnonzero(is_token_byte & ~continues_token[:-1])
    ends = np.flatnonzero(is_token_byte & ~continues_token[1:]) + 1
    token_bytes = np.frombuffer(
        raw.translate(bytes(range(256)).lower(), separators), np.uint8
    )
    return TokenizedTexts(
        to_binary_array(token_bytes, lengths_to_offsets(ends - starts)),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across equal-length arrays."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return `run_starts` followed by the end offset of the last run."""
    return np.append(run_starts(*columns), len(columns[0]))


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. Return rows, starts and ends, sorted by row and start."""
    order = np.lexsort((starts, rows))
    rows = rows[order]
    starts = starts[order]
    ends = ends[order]
    row_shift = offsets_to_row_indices(run_offsets(rows)) * (
        ends.max(initial=0) + np.int64(1)
    )
    running_max_end = np.maximum.accumulate(ends + row_shift)
    is_new_span = np.ones(len(rows), bool)
    is_new_span[1:] = (starts + row_shift)[1:] > running_max_end[:-1]
    return (
        rows[is_new_span],
        starts[is_new_span],
        (running_max_end - row_shift)[np.roll(is_new_span, -1)],
    )


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove spans from flattened texts. Spans must be sorted, disjoint, non-empty and each within one text."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return to_binary_array(
        data[keep_mask],
        offsets - lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
