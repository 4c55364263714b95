"""A bidirectional FM-index (Lam et al. 2009) over one shard's word ids, with vectorized extension of all intervals.

The text is a series of segments, each terminated by `SENTINEL`. A pattern is a pair of equal-length intervals: the
sorted suffixes that start with it, and the sorted suffixes of the reversed segments that start with its reverse.
"""

from typing import NamedTuple

import numpy as np

from verigrid.llm import arrays

SENTINEL = 0
LEFT, RIGHT = 0, 1


class Transform(NamedTuple):
    """A Burrows-Wheeler transform and its row indices sorted by symbol (the inverse LF mapping)."""

    symbols: np.ndarray
    by_symbol: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> "Transform":
        symbols = text[build_suffix_array(text) - 1]
        return cls(symbols, _stable_argsort(symbols))


class Patterns(NamedTuple):
    """Distinct patterns of equal length, each with a row of `words`, interval `starts` in both transforms, and a count."""

    words: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


class FmIndex(NamedTuple):
    """The forward and reverse transforms, which give the word to the left and right of each match respectively."""

    left: Transform
    right: Transform

    @classmethod
    def of(cls, text: np.ndarray) -> "FmIndex":
        return cls(Transform.of(text), Transform.of(np.roll(text[::-1], -1)))

    def empty_pattern(self) -> Patterns:
        return Patterns(
            np.zeros((1, 0), np.int32),
            np.zeros((2, 1), np.int32),
            np.array([len(self.left.symbols)]),
        )

    def extended(self, patterns: Patterns, side: int) -> Patterns:
        """Return every one-word extension of `patterns` on the given side that occurs in the text.

        The LF mapping maps the rows of an interval that share a symbol to a new interval. In the other
        transform, the new intervals partition the old one in symbol order.
        """
        transform = self[side]
        pattern_ids = np.full(len(transform.symbols), -1, np.int32)
        pattern_ids[arrays.ranges(patterns.starts[side], patterns.counts)] = (
            arrays.offsets_to_row_indices(arrays.lengths_to_offsets(patterns.counts))
        )
        pattern_ids = pattern_ids[transform.by_symbol]
        symbols = transform.symbols[transform.by_symbol]
        run_offsets = arrays.run_offsets(symbols, pattern_ids).astype(np.int32)
        order = _stable_argsort(pattern_ids[run_offsets[:-1]])[
            np.count_nonzero(pattern_ids[run_offsets[:-1]] < 0) :
        ]
        run_starts = run_offsets[order]
        counts = np.diff(run_offsets)[order]
        parent_ids = pattern_ids[run_starts]
        new_words = symbols[run_starts]

        starts = np.empty((2, len(run_starts)), np.int32)
        shifts = (
            patterns.starts[1 - side] - arrays.lengths_to_offsets(patterns.counts)[:-1]
        )
        starts[side], starts[1 - side] = (
            run_starts,
            arrays.lengths_to_offsets(counts)[:-1] + shifts[parent_ids],
        )
        is_valid = new_words != SENTINEL
        words = [new_words[is_valid], patterns.words[parent_ids[is_valid]]]
        return Patterns(
            np.column_stack(words if side == LEFT else words[::-1]),
            starts[:, is_valid],
            counts[is_valid],
        )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes by prefix doubling (Larsson and Sadakane 2007). Each `SENTINEL` sorts before all later ones."""
    order, step = _stable_argsort(text), 1
    rows = np.arange(len(text))
    rank = np.empty(len(text), np.int64)
    keys = np.where(text[order] == SENTINEL, rows - len(text), text[order])
    while True:
        run_offsets = arrays.run_offsets(keys)
        run_lengths = np.diff(run_offsets)
        rank[order[rows]] = np.repeat(rows[run_offsets[:-1]], run_lengths)
        rows = rows[np.repeat(run_lengths > 1, run_lengths)]
        if not len(rows):
            return order
        tied_suffixes = order[rows]
        keys = rank[tied_suffixes] << 32 | rank[tied_suffixes + step]
        key_order = np.argsort(keys)
        order[rows], keys, step = tied_suffixes[key_order], keys[key_order], 2 * step


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit integers. Sorting packed (value, index) pairs is several times faster."""
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))).astype(
        np.int32
    )
