"""Biharmonic spline kernel and a direct solver for systems small enough to fit in one task.

The solver uses the normal equations, which cost a third as much as a QR factorisation. Without preconditioning they
would lose all precision, since a few dominant modes exceed the damping by a factor of 1e15. Those modes are estimated
by randomised SVD (Halko, Martinsson and Tropp 2011) and shrunk by a change of variables that preserves the solution.
"""

import math
from collections.abc import Iterator

import numpy as np

_KERNEL_CHUNK_TERMS = 32_768
_N_DOMINANT_MODES = 32


def solve_spline_weights(
    positions: np.ndarray,
    values: np.ndarray,
    damping: float,
    counts: np.ndarray | None = None,
    shared_knots: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Solve for the spline weights of each column of `values`.

    A position may represent `counts` stations, in which case `values` holds their means. The positions are used as
    knots, unless `shared_knots` provides separate knot positions and the number of stations per knot.
    """
    counts = np.ones(len(positions)) if counts is None else counts
    knots, knot_counts = shared_knots or (positions, counts)
    design = kernel_matrix(positions, knots)
    row_weights = np.sqrt(counts)[:, None]
    mean = counts @ design / counts.sum()
    design *= row_weights
    variance = np.einsum("ij,ij->j", design, design) / counts.sum() - mean**2
    scale = np.sqrt(np.where(variance > 0, variance, 1.0) / knot_counts)
    design /= scale

    modes, shrinkage = _find_dominant_modes(design, damping)
    correction = modes.T * (shrinkage - 1)
    _add_product_in_place(design, design @ correction, modes)
    normal_matrix = design.T @ design
    _add_product_in_place(
        normal_matrix, modes.T * (damping * (shrinkage**2 - 1)), modes
    )
    normal_matrix[np.diag_indices_from(normal_matrix)] += damping
    solution = np.linalg.solve(normal_matrix, design.T @ (values * row_weights))
    return (solution + correction @ (modes @ solution)) / scale[:, None]


def evaluate_spline(
    knots: np.ndarray, weights: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Evaluate one spline per column of `weights` at the targets."""
    predictions = np.empty((len(targets), weights.shape[1]))
    for rows, terms in _iter_kernel_chunks(targets, knots):
        predictions[rows] = terms @ weights
    return predictions


def kernel_matrix(targets: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Return the unweighted kernel matrix, with one row per target and one column per knot."""
    matrix = np.empty((len(targets), len(knots)))
    for rows, terms in _iter_kernel_chunks(targets, knots):
        matrix[rows] = terms
    return matrix


def _find_dominant_modes(
    design: np.ndarray, damping: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dominant orthonormal modes and the factors that scale each down to match the weakest of them."""
    test_matrix = np.random.default_rng(0).standard_normal(
        (design.shape[1], _N_DOMINANT_MODES)
    )
    _, singular_values, modes = np.linalg.svd(
        np.linalg.qr(design @ test_matrix).Q.T @ design, full_matrices=False
    )
    return modes, np.sqrt(
        (singular_values[-1] ** 2 + damping) / (singular_values**2 + damping)
    )


def _iter_kernel_chunks(
    targets: np.ndarray, knots: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the kernel g(r) / (e^2 / 2) between targets and knots, in row chunks that fit in the CPU cache.

    With q = (r / e)^2 this reduces to q ln q, and the weights absorb the constant factor. One matrix product
    computes every q in a chunk. The buffer is reused, so each chunk overwrites the previous one.
    """
    origin = knots[len(knots) // 2]
    targets = (targets - origin) / math.e
    knots = (knots - origin) / math.e
    left = np.column_stack([targets, (targets**2).sum(axis=1), np.ones(len(targets))])
    right = np.vstack([-2 * knots.T, np.ones(len(knots)), (knots**2).sum(axis=1)])
    chunk_size = max(_KERNEL_CHUNK_TERMS // len(knots), 1)
    buffers = np.empty((2, chunk_size, len(knots)))
    for start in range(0, len(targets), chunk_size):
        rows = slice(start, start + chunk_size)
        sq_distances, terms = buffers[:, : len(targets) - start]
        np.matmul(left[rows], right, out=sq_distances)
        sq_distances[sq_distances <= 0] = 1
        yield rows, np.multiply(
            np.log(sq_distances, out=terms), sq_distances, out=terms
        )


def _add_product_in_place(
    target: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    """Compute `target += left @ right` in chunks to avoid a full-size temporary matrix."""
    chunk_size = max(_KERNEL_CHUNK_TERMS // target.shape[1], 1)
    for start in range(0, len(target), chunk_size):
        target[start : start + chunk_size] += left[start : start + chunk_size] @ right
