"""Spline kernel summation over many stations using a tree code (Barnes and Hut 1986; Beatson and Newsam 1992).

For each target, near-field stations are summed directly, and each far-field cell of the `station_tree` is approximated
by a series expansion in its `moments`. With positions as complex numbers relative to the cell's centre, a station at
t, a target at z, s = t / z and q = |z / e|^2, the kernel of `spline_system` is

    q Re[(1 - conj s) (ln q - (ln q + 2) s + sum over k >= 2 of 2 s^k / (k (k - 1)))]

If |s| <= u <= 1/2, dropping the terms from p on gives an error below radius^2 u^(p - 2) / (p (p - 1)) per unit weight.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.operators.arrow import (
    Record,
    iter_records,
    stack_record_arrays,
    sum_arrays_by_key,
    with_array_column,
)
from verigrid.operators.spline_system import evaluate_spline, kernel_matrix
from verigrid.operators.spline_tiles import holds
from verigrid.operators.station_tree import (
    CELL_KEYS,
    CIRCLE_COLUMNS,
    compute_bounding_circles,
    explode_ancestor_cells,
)

N_SERIES_TERMS = 32

# Minimum distance from a cell's centre, in cell radii, at which the series expansion is used.
SEPARATION_RATIO = 2.0

# Maximum absolute error of a surface value compared with direct summation over all its stations.
TOLERANCE = 1e-4

SUMMARY_COLUMNS = (*CIRCLE_COLUMNS, "reach", "moments")

# A sum of squares has no cancellation, so a few terms are enough for a relative error of 1e-7.
_N_SQUARE_TERMS = 12


def with_far_field_radius(
    leaves: DataFrame, keys: Sequence[str], weight_columns: Sequence[str]
) -> DataFrame:
    """Return a fitted tree's cells with `reach`, beyond which the series error is within its share of `TOLERANCE`."""
    mass = sum(
        F.aggregate(name, F.lit(0.0), lambda acc, weight: acc + F.abs(weight))
        for name in weight_columns
    )
    scaled_mass = F.sum(mass) / F.sum(F.size("x") / F.col("n_places"))
    error_ratio = F.expr("mass * radius * radius") / (
        N_SERIES_TERMS * (N_SERIES_TERMS - 1) * TOLERANCE
    )
    far_field_radius = F.col("radius") * F.greatest(
        F.pow(error_ratio, 1 / (N_SERIES_TERMS - 2)), F.lit(SEPARATION_RATIO)
    )
    return (
        compute_bounding_circles(leaves, keys, scaled_mass.alias("mass"))
        .withColumn("reach", far_field_radius)
        .drop("mass")
    )


def with_moments(
    leaves: DataFrame,
    cells: DataFrame,
    keys: Sequence[str],
    weight_columns: Sequence[str],
) -> DataFrame:
    """Compute each cell's `SUMMARY_COLUMNS` from the weight arrays. Leaves also keep their weights, `x` and `y`."""

    def compute_moments(leaf: Record) -> np.ndarray:
        return stack_record_arrays(leaf, weight_columns).T @ _moment_basis(
            leaf, N_SERIES_TERMS
        )

    return _aggregate_moments(leaves, cells, keys, weight_columns, compute_moments)


def with_square_moments(
    leaves: DataFrame, cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `with_moments`, but compute the Gram matrix of the moment basis, as required by `kernel_deviation`."""

    def compute_moments(leaf: Record) -> np.ndarray:
        basis = _moment_basis(leaf, _N_SQUARE_TERMS)
        return basis.T @ basis

    return _aggregate_moments(leaves, cells, keys, (), compute_moments)


def near_field_columns(*array_columns: str) -> list[Column]:
    """Select a linked cell's station arrays, or null where the far-field expansion covers every target."""
    return [
        F.when(F.col("near"), F.col(name)).alias(name)
        for name in ("x", "y", *array_columns)
    ]


def kernel_sums(
    cells: pa.Table,
    weight_columns: Sequence[str],
    targets: np.ndarray,
    layers: Sequence[int] = (),
) -> np.ndarray:
    """Sum the kernel contributions of a block's cells into an array indexed by target, layer and weight.

    When cells come from several surfaces, `layers` gives the layer of each cell. A cell with a null `reach` comes
    from `spline_tiles`: it supplies the full surface value for targets inside the tile and zero for the rest.
    """
    layers = list(layers) or [0] * len(cells)
    sums = np.zeros((len(targets), max(layers) + 1, len(weight_columns)))
    near_field_leaves = []
    for layer, cell in zip(layers, iter_records(cells)):
        if cell["reach"] is None:
            in_tile = holds(cell, targets)
            sums[in_tile, layer] += evaluate_spline(
                stack_record_arrays(cell, "xy"),
                stack_record_arrays(cell, weight_columns),
                targets[in_tile],
            )
            continue
        offsets, is_near = _offsets_and_near_mask(cell, targets)
        if is_near.all():
            near_field_leaves.append((layer, cell))
            continue
        sums[~is_near, layer] += (
            cell["moments"].reshape(len(weight_columns), -1)
            @ _series_coefficients(cell, offsets[~is_near], N_SERIES_TERMS)
        ).T
        if is_near.any():
            sums[is_near, layer] += evaluate_spline(
                stack_record_arrays(cell, "xy"),
                stack_record_arrays(cell, weight_columns),
                targets[is_near],
            )
    if near_field_leaves:
        sums += evaluate_spline(
            *_align_to_common_knots(near_field_leaves, weight_columns, sums.shape[1]),
            targets
        ).reshape(sums.shape)
    return sums


def kernel_deviation(cells: pa.Table, targets: np.ndarray) -> np.ndarray:
    """Compute the kernel's standard deviation over all stations at each target, from `with_square_moments` output."""
    n_stations = 0.0
    sums = np.zeros(len(targets))
    sums_of_squares = np.zeros(len(targets))
    for cell in iter_records(cells):
        gram_matrix = cell["moments"].reshape(4 * _N_SQUARE_TERMS, -1)
        if cell["x"] is None:
            coefficients = _series_coefficients(
                cell, _offsets_and_near_mask(cell, targets)[0], _N_SQUARE_TERMS
            )
            sums = sums + gram_matrix[0] @ coefficients
            sums_of_squares = sums_of_squares + (
                gram_matrix @ coefficients * coefficients
            ).sum(axis=0)
        else:
            kernel_values = kernel_matrix(targets, stack_record_arrays(cell, "xy"))
            sums = sums + kernel_values.sum(axis=1)
            sums_of_squares = sums_of_squares + (kernel_values**2).sum(axis=1)
        n_stations += gram_matrix[0, 0]
    return np.sqrt((sums_of_squares / n_stations - (sums / n_stations) ** 2).clip(0))


def _aggregate_moments(
    leaves: DataFrame,
    cells: DataFrame,
    keys: Sequence[str],
    weight_columns: Sequence[str],
    compute_moments: Callable[[Record], np.ndarray],
) -> DataFrame:
    """Compute each leaf's moments about every cell that contains it, so one aggregation sums all tree levels."""
    leaf_cell_pairs = explode_ancestor_cells(
        leaves.select(*keys, "leaf", "top", "x", "y", *weight_columns)
    ).join(cells, [*keys, *CELL_KEYS])
    leaf_moments, ancestor_moments = (
        with_array_column(
            leaf_cell_pairs.where(level_filter), "moments", compute_moments
        )
        for level_filter in ("level = 0", "level > 0")
    )
    ancestor_moments = sum_arrays_by_key(
        ancestor_moments,
        [*keys, *CELL_KEYS, "top", *CIRCLE_COLUMNS, "reach"],
        "moments",
    )
    return ancestor_moments.unionByName(
        leaf_moments.drop("leaf"), allowMissingColumns=True
    )


def _offsets_and_near_mask(
    cell: Record, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the targets' complex offsets from the cell's centre and a mask of those that need direct summation."""
    offsets = targets[:, 0] - cell["centre_x"] + 1j * (targets[:, 1] - cell["centre_y"])
    return offsets, (np.abs(offsets) < cell["reach"]) & (cell["x"] is not None)


def _moment_basis(leaf: Record, n_terms: int) -> np.ndarray:
    """Return the real, then imaginary, parts of t^k and conj(t) t^k for each station offset t, in cell radii."""
    scaled_offsets = (
        leaf["x"] - leaf["centre_x"] + 1j * (leaf["y"] - leaf["centre_y"])
    ) / leaf["radius"]
    powers = np.vander(scaled_offsets, n_terms, increasing=True)
    powers = np.hstack([powers, powers * scaled_offsets.conj()[:, None]])
    return np.hstack([powers.real, powers.imag])


def _series_coefficients(cell: Record, offsets: np.ndarray, n_terms: int) -> np.ndarray:
    """Return the coefficients of the `_moment_basis` terms, with one column per target."""
    inverse = cell["radius"] / offsets.conj()
    q = np.abs(offsets / math.e) ** 2
    series = np.empty((2, n_terms, len(offsets)), complex)
    series[0, 0], series[0, 1], series[0, 2] = (
        q * np.log(q),
        -q * (np.log(q) + 2) * inverse,
        q * inverse**2,
    )
    for k in range(3, n_terms):
        np.multiply(series[0, k - 1], inverse * ((k - 2) / k), out=series[0, k])
    np.multiply(series[0], -inverse.conj(), out=series[1])
    return np.concatenate([series.real, series.imag]).reshape(4 * n_terms, -1)


def _align_to_common_knots(
    leaves: Sequence[tuple[int, Record]], weight_columns: Sequence[str], n_layers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the leaves' knots and align every layer's weights to them, so the kernel is evaluated once."""
    knots_by_leaf = [leaf["x"] + 1j * leaf["y"] for _, leaf in leaves]
    unique_knots = np.unique(np.concatenate(knots_by_leaf))
    aligned_weights = np.zeros((len(unique_knots), n_layers, len(weight_columns)))
    for leaf_knots, (layer, leaf) in zip(knots_by_leaf, leaves):
        np.add.at(
            aligned_weights[:, layer],
            np.searchsorted(unique_knots, leaf_knots),
            stack_record_arrays(leaf, weight_columns),
        )
    return np.column_stack(
        [unique_knots.real, unique_knots.imag]
    ), aligned_weights.reshape(len(unique_knots), -1)
