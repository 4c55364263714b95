"""Suffix mergesort using prefix hashes for comparisons (Karp and Rabin 1987), verified against collisions."""

from itertools import count

import numpy as np

from verigrid.llm import arrays

MODULUS = 2**32 - 5


def sort_suffixes(
    suffixes: np.ndarray, group_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix within each group delimited by `group_offsets`.

    Returns the sort order and the longest common prefix (LCP) array: the prefix length each sorted row
    shares with the previous one, or 0 at the start of a group. Both are verified against the bytes. If a
    hash collision corrupts either, the sort is retried with another base, so the result is always exact.

    Equal rows in a group are deduplicated for sorting and keep their input order, so duplicates add no comparisons.
    """
    rows = arrays.to_binary_array(
        suffixes.ravel(), np.arange(len(suffixes) + 1) * suffixes.shape[1]
    )
    keys = (
        arrays.offsets_to_row_indices(group_offsets) << 32
        | rows.dictionary_encode().indices.to_numpy()
    )
    keys, unique_indices, inverse = np.unique(
        keys, return_index=True, return_inverse=True
    )
    unique_order, unique_lcp = _sort_distinct_suffixes(
        suffixes[unique_indices],
        np.searchsorted(keys >> 32, np.arange(len(group_offsets))),
    )
    rank = np.argsort(unique_order)[inverse]
    order = np.argsort(rank, kind="stable")
    lcp = np.full(len(suffixes), suffixes.shape[1])
    lcp[arrays.run_starts(rank[order])] = unique_lcp
    return order, lcp


def _sort_distinct_suffixes(
    suffixes: np.ndarray, group_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    has_predecessor = np.ones(len(suffixes), bool)
    has_predecessor[group_offsets[:-1]] = False
    positions = np.flatnonzero(has_predecessor)
    for attempt in count():
        hashes = _prefix_hashes(
            suffixes, int(np.random.default_rng(attempt).integers(2, MODULUS))
        )
        order = _mergesort(suffixes, hashes, group_offsets)
        lcp = np.zeros(len(suffixes), np.int64)
        lcp[positions] = _common_extension(
            hashes, order[positions - 1], order[positions]
        )
        if _verify_sort_order(
            suffixes[order[positions - 1]], suffixes[order[positions]], lcp[positions]
        ):
            return order, lcp


def _prefix_hashes(suffixes: np.ndarray, base: int) -> np.ndarray:
    """Compute the polynomial hash of every prefix of each row, starting with the empty prefix."""
    hashes = np.zeros((suffixes.shape[1] + 1, len(suffixes)), np.uint32)
    running_hash = np.zeros(len(suffixes), np.uint64)
    for length, column in enumerate(suffixes.T, 1):
        running_hash = running_hash * base + column
        running_hash -= running_hash // MODULUS * MODULUS
        hashes[length] = running_hash
    return np.ascontiguousarray(hashes.T)


def _common_extension(hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the LCP length of rows `a` and `b` by binary search over their prefix hashes."""
    width = hashes.shape[1] - 1
    flat_hashes = hashes.ravel()
    a, b = a * (width + 1), b * (width + 1)
    length = np.zeros(len(a), np.int64)
    for bit in reversed(range(width.bit_length())):
        candidate = np.minimum(length + (1 << bit), width)
        length = np.where(
            flat_hashes.take(a + candidate) == flat_hashes.take(b + candidate),
            candidate,
            length,
        )
    return length


def _mergesort(
    suffixes: np.ndarray, hashes: np.ndarray, group_offsets: np.ndarray
) -> np.ndarray:
    """Run a bottom-up mergesort on all groups at once, placing right-run rows by binary search in the left run."""
    order = np.arange(len(suffixes))
    index_in_group = order - group_offsets[arrays.offsets_to_row_indices(group_offsets)]
    for level in range(int(index_in_group.max(initial=0)).bit_length()):
        run_length = 1 << level
        in_right = index_in_group & run_length > 0
        right = np.flatnonzero(in_right)
        rank = index_in_group[right] % run_length
        right_row = order[right]
        left_start = right - rank - run_length
        n_before = np.zeros(len(right), np.int64)
        for bit in reversed(range(level + 1)):
            candidate = np.minimum(n_before + (1 << bit), run_length)
            left_row = order[left_start + candidate - 1]
            pos = np.minimum(
                _common_extension(hashes, left_row, right_row), suffixes.shape[1] - 1
            )
            n_before = np.where(
                suffixes[left_row, pos] <= suffixes[right_row, pos], candidate, n_before
            )
        # The running maximum keeps the result a permutation even when hashes collide.
        from_right = np.zeros(len(order), bool)
        from_right[np.maximum.accumulate(left_start + n_before) + rank] = True
        order[~from_right], order[from_right] = order[~in_right], right_row
    return order


def _verify_sort_order(
    before: np.ndarray, after: np.ndarray, shared: np.ndarray
) -> bool:
    """Check that adjacent rows are in ascending order and have the LCP lengths given in `shared`."""
    differs = before != after
    first_diff = differs.argmax(axis=1)
    rows = np.arange(len(shared))
    actual_lcp = np.where(differs[rows, first_diff], first_diff, before.shape[1])
    return np.array_equal(actual_lcp, shared) and bool(
        np.all(before[rows, first_diff] <= after[rows, first_diff])
    )
