"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for angular distance (Andoni et al. 2015).

Each hash function rotates a vector with three rounds of random sign flips and a fast Hadamard transform, then returns
the nearest signed axis. A table combines several such hashes into a bucket key. In addition to its primary bucket,
a vector probes the buckets of the next-nearest axes, since its near-duplicates may have hashed there.
"""

import math
from typing import NamedTuple

import numpy as np

from verigrid.llm import arrays
from verigrid.llm.vectors import row_norms

MAX_PROBES = 8
SKETCH_BITS = 128

# Tables are sized for at most this many vectors per primary bucket, assuming a uniform distribution.
TARGET_BUCKET_SIZE = 64

# Probe a bucket if a near-duplicate at the similarity threshold can reach it within this many standard deviations.
_PROBE_RADIUS = 1.3
_N_CANDIDATE_AXES = 4
_MIN_WIDTH = 64
_N_CALIBRATION_PAIRS = 2000
_SKETCH_FALSE_NEGATIVE_RATE = 1e-6


def padded_width(n_dims: int) -> int:
    """Return the power-of-two width to which vectors with `n_dims` dimensions are zero-padded."""
    return max(1 << (n_dims - 1).bit_length(), _MIN_WIDTH)


def max_sketch_distance(threshold: float) -> int:
    """Return the sketch Hamming distance cutoff for cosine similarity `threshold` (false negative rate <= 1e-6)."""
    flip_prob = math.acos(threshold) / math.pi
    cumulative_prob = 0.0
    for n_bits in range(SKETCH_BITS):
        cumulative_prob += (
            math.comb(SKETCH_BITS, n_bits)
            * flip_prob**n_bits
            * (1 - flip_prob) ** (SKETCH_BITS - n_bits)
        )
        if cumulative_prob >= 1 - _SKETCH_FALSE_NEGATIVE_RATE:
            return n_bits
    return SKETCH_BITS


class Tables(NamedTuple):
    """LSH tables for vectors of a given padded width. Hashing is fully determined by these fields."""

    width: int
    n_functions: int
    n_tables: int
    threshold: float

    @classmethod
    def planned(
        cls, width: int, n_vectors: int, threshold: float, recall: float
    ) -> "Tables":
        """Configure enough tables to reach `recall` for pairs exactly at `threshold`; closer pairs have higher recall.

        Hashing is rotation-invariant, so the per-table collision probability is estimated on random pairs at that angle.
        """
        n_functions = max(
            math.ceil(math.log(n_vectors / TARGET_BUCKET_SIZE, 2 * width)), 1
        )
        single_table = cls(width, n_functions, 1, threshold)
        collisions = []
        rng = np.random.default_rng(0)
        for n_pairs in map(
            len,
            np.array_split(
                range(_N_CALIBRATION_PAIRS), min(-(-width // 512), _N_CALIBRATION_PAIRS)
            ),
        ):
            vectors, noise = rng.standard_normal((2, n_pairs, width))
            vectors /= row_norms(vectors)[:, None]
            noise -= vectors * (vectors * noise).sum(axis=1, keepdims=True)
            near_duplicates = (
                threshold * vectors
                + math.sqrt(1 - threshold**2) * noise / row_norms(noise)[:, None]
            )
            collisions.append(
                (
                    single_table.probes(vectors)[:, 0]
                    == single_table.probes(near_duplicates)[:, 0, :1]
                ).any(axis=1)
            )
        hit_rate = np.concatenate(collisions).mean()
        hit_rate = np.clip(
            hit_rate - 2 * math.sqrt(hit_rate * (1 - hit_rate) / _N_CALIBRATION_PAIRS),
            1 / _N_CALIBRATION_PAIRS,
            0.99,
        )
        return single_table._replace(
            n_tables=math.ceil(math.log(1 - recall, 1 - hit_rate))
        )

    def probes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return `MAX_PROBES` buckets per vector and table, most likely first, padded with the primary bucket."""
        columns = self._padded(unit_vectors)
        row_indices = np.arange(len(unit_vectors))[:, None]
        variance = 2 * (1 / self.threshold**2 - 1) / self.width
        probe_buckets = np.empty(
            (len(unit_vectors), self.n_tables, MAX_PROBES), np.uint64
        )
        for table_index in range(self.n_tables):
            buckets = np.full((len(unit_vectors), MAX_PROBES), table_index, np.uint64)
            costs = np.where(np.arange(MAX_PROBES), np.float32(np.inf), 0)[None]
            for function_index in range(self.n_functions):
                axes, gaps = _find_nearest_axes(
                    _apply_random_rotation(columns, table_index + 1, function_index)
                )
                costs = (costs[:, :, None] + gaps[:, None] ** 2 / variance).reshape(
                    len(unit_vectors), -1
                )
                best = np.argsort(costs, kind="stable")[:, :MAX_PROBES]
                buckets = (
                    arrays.mix64(buckets[row_indices, best // _N_CANDIDATE_AXES] + 1)
                    + axes[row_indices, best % _N_CANDIDATE_AXES]
                )
                costs = costs[row_indices, best]
            probe_buckets[:, table_index] = np.where(
                costs <= _PROBE_RADIUS**2, buckets, buckets[:, :1]
            )
        return probe_buckets

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Pack the sign bits of each vector's first `SKETCH_BITS` rotated coordinates into a row of bytes."""
        columns = self._padded(unit_vectors)
        rotated = np.hstack(
            [
                _apply_random_rotation(columns, 0, i)
                for i in range(-(-SKETCH_BITS // self.width))
            ]
        )
        return np.packbits(rotated[:, :SKETCH_BITS] > 0, axis=1)

    def _padded(self, unit_vectors: np.ndarray) -> np.ndarray:
        columns = np.zeros((self.width, len(unit_vectors)), np.float32)
        columns[: unit_vectors.shape[1]] = unit_vectors.T
        return columns


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column, using log2(width) butterfly passes."""
    width, n_columns = columns.shape
    source, target = columns / math.sqrt(width), np.empty(columns.shape, columns.dtype)
    for level in range(width.bit_length() - 1):
        halves, combined = (
            array.reshape(-1, 2, n_columns << level) for array in (source, target)
        )
        np.add(halves[:, 0], halves[:, 1], out=combined[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=combined[:, 1])
        source, target = target, halves.reshape(columns.shape)
    return source


def _apply_random_rotation(columns: np.ndarray, *seeds: int) -> np.ndarray:
    """Apply a seeded pseudo-random rotation to each column and return the results as rows."""
    random_bits = np.arange(3 * len(columns))
    for seed in seeds:
        random_bits = arrays.mix64(arrays.mix64(random_bits + 1) + seed)
    for signs in np.where(random_bits & 1, np.float32(1), np.float32(-1)).reshape(
        3, -1, 1
    ):
        columns = hadamard_transform(columns * signs)
    return np.ascontiguousarray(columns.T)


def _find_nearest_axes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's nearest signed axes and their magnitude gaps to the nearest one."""
    magnitudes = np.abs(rotated)
    row_indices = np.arange(len(rotated))
    axes = np.empty((len(rotated), _N_CANDIDATE_AXES), np.int64)
    for rank in range(_N_CANDIDATE_AXES):
        axes[:, rank] = magnitudes.argmax(axis=1)
        magnitudes[row_indices, axes[:, rank]] = -1
    values = rotated[row_indices[:, None], axes]
    return (2 * axes + (values < 0)).astype(np.uint64), np.abs(values[:, :1]) - np.abs(
        values
    )
