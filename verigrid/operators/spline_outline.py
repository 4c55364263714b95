"""Per-leaf coarse approximation of a spline system: nearby stations stay separate, distant ones merge into segments.

Segments get longer with distance, so an outline's size is logarithmic in the number of stations. It is only a
preconditioner for `spline_iteration`, so its coarseness affects the iteration count but not the solution.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verigrid.operators import station_tree
from verigrid.operators.arrow import Record

# Maximum ratio of a segment's radius to its distance from the leaf. Relaxed if it yields over MAX_RUNS segments.
COARSENESS = 0.2
MAX_RUNS = 1500

# Stations within this distance, in metres, are treated as colocated.
_COLOCATION_TOLERANCE = 1e-3


def build_cell_outlines(stations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each cell into up to `LEAF_STATIONS` segments, flattened into `parts` for `Outline.from_flat`."""
    segment_id = F.expr(
        f"place div bigint(pow({station_tree.BRANCHING_FACTOR}, level))"
    )
    max_offsets = (
        F.greatest(F.max(axis) - F.avg(axis), F.avg(axis) - F.min(axis))
        for axis in "xy"
    )
    spatial_stats = (
        F.avg("x"),
        F.avg("y"),
        F.var_pop("x"),
        F.var_pop("y"),
        F.covar_pop("x", "y"),
        F.hypot(*max_offsets),
    )
    cell_keys = [*keys, *station_tree.CELL_KEYS]
    segments = (
        station_tree.explode_ancestor_cells(stations)
        .groupBy(*cell_keys, segment_id)
        .agg(
            F.array(F.min("place"), F.count("*"), *spatial_stats, F.lit(0.0)).alias(
                "part"
            )
        )
    )
    return segments.groupBy(cell_keys).agg(
        F.flatten(F.collect_list("part")).alias("parts")
    )


class Outline(NamedTuple):
    """Segments (runs) of consecutive stations, each with its `first` index, `count`, centroid and covariances."""

    first: np.ndarray
    count: np.ndarray
    x: np.ndarray
    y: np.ndarray
    xx: np.ndarray
    yy: np.ndarray
    xy: np.ndarray
    radius: np.ndarray
    penalty: np.ndarray

    @classmethod
    def from_flat(cls, values: np.ndarray) -> "Outline":
        segments = values.reshape(-1, len(cls._fields))
        first, count, *rest = segments[np.argsort(segments[:, 0])].T
        return cls(first.astype(np.int64), count.astype(np.int64), *rest)

    @classmethod
    def around(cls, leaf: Record, cells: pa.Table) -> "Outline":
        """Build a leaf's outline by merging the `parts` of its linked cells, more coarsely with distance."""
        parts = cls.from_flat(pc.list_flatten(cells["parts"]).to_numpy())
        coarseness = COARSENESS
        while len(starts := parts._run_starts(leaf, coarseness)) > MAX_RUNS:
            coarseness *= 1.2
        outline = parts.merged(starts)
        kernel = outline.mean_kernel()
        weights = outline.count / outline.count.sum()
        variance = weights @ kernel**2 - (weights @ kernel) ** 2
        penalty = np.sqrt(leaf["damping"] * np.where(variance > 0, variance, 1.0))
        penalty[outline._is_in(leaf)] = leaf["penalty"]
        return outline._replace(penalty=penalty)

    def flattened(self) -> np.ndarray:
        return np.column_stack(self).ravel()

    def merged(self, starts: np.ndarray) -> "Outline":
        """Merge consecutive segments, beginning a new group at each index in `starts`."""
        count = np.add.reduceat(self.count, starts)
        group_ids = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(self.count))
        )

        def weighted_mean(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values * self.count, starts) / count

        x, y = (
            axis[starts] + weighted_mean(axis - axis[starts][group_ids])
            for axis in (self.x, self.y)
        )
        dx = self.x - x[group_ids]
        dy = self.y - y[group_ids]
        covariances = (
            weighted_mean(self.xx + dx**2),
            weighted_mean(self.yy + dy**2),
            weighted_mean(self.xy + dx * dy),
        )
        radius = np.maximum.reduceat(np.hypot(dx, dy) + self.radius, starts)
        return Outline(
            self.first[starts], count, x, y, *covariances, radius, self.penalty[starts]
        )

    def mean_kernel(self) -> np.ndarray:
        """Approximate the mean kernel q ln q between each pair of segments from the mean and variance of q."""
        dx, dy = (np.subtract.outer(axis, axis) / math.e for axis in (self.x, self.y))
        xx, yy, xy = (
            np.add.outer(covariance, covariance) / math.e**2
            for covariance in (self.xx, self.yy, self.xy)
        )
        half_variance = (
            2 * (dx**2 * xx + dy**2 * yy + 2 * dx * dy * xy) + (xx + yy) ** 2 / 2
        )
        q = dx**2 + dy**2 + xx + yy
        q[q <= 0] = 1
        return q * np.log(q) + half_variance / q

    def corrections(self, leaf_start: int, residuals: np.ndarray) -> np.ndarray:
        """Solve for the per-station correction to each segment's unknowns that cancels a single leaf's residuals.

        `residuals` is indexed by equation, value and station. The result has one row per equation and value.
        """
        n_segments = len(self.count)
        kernel = self.mean_kernel()
        leaf_indices = np.searchsorted(self.first, leaf_start) + np.arange(
            residuals.shape[-1]
        )
        # Scale by the mean penalty so that misfits and weights have similar magnitudes and the equations are balanced.
        scale = self.penalty[leaf_indices].mean()
        system = np.block(
            [
                [kernel, np.diag(scale / self.count)],
                [np.diag(-self.penalty**2 / scale / self.count), kernel],
            ]
        )
        rhs = np.zeros((2, n_segments, residuals.shape[1]))
        rhs[0, leaf_indices], rhs[1, leaf_indices] = (
            residuals[0].T,
            (residuals[1] * self.penalty[leaf_indices] / scale).T,
        )
        weights, misfits = np.linalg.solve(
            system, rhs.reshape(2 * n_segments, -1)
        ).reshape(rhs.shape)
        return np.vstack([weights.T, misfits.T * scale]) / self.count

    def _is_in(self, leaf: Record) -> np.ndarray:
        return (leaf["first"] <= self.first) & (
            self.first < leaf["first"] + len(leaf["x"])
        )

    def _run_starts(self, leaf: Record, coarseness: float) -> np.ndarray:
        """Find segment starts by bisecting the Hilbert curve while segments are too wide or overlap the leaf."""
        starts, pending = [], np.arange(len(self.count))
        for shift in reversed(range(1, int(self.first[-1]).bit_length())):
            parts = Outline(*(values[pending] for values in self))
            _, group_starts, group_ids = np.unique(
                parts.first >> shift, return_index=True, return_inverse=True
            )
            segments = parts.merged(group_starts)
            squared_distances = (
                np.subtract.outer(segments.x, leaf["x"]) ** 2
                + np.subtract.outer(segments.y, leaf["y"]) ** 2
            )
            is_within_limit = (
                segments.radius
                <= coarseness * np.sqrt(squared_distances.min(axis=1))
                + _COLOCATION_TOLERANCE
            )
            is_accepted = is_within_limit & ~np.logical_or.reduceat(
                parts._is_in(leaf), group_starts
            )
            starts.append(pending[group_starts[is_accepted]])
            pending = pending[~is_accepted[group_ids]]
        return np.sort(np.concatenate([*starts, pending]))
