"""Compute the empirical variogram of station errors and fit an exponential model to it."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verigrid.functions.geodesy import EARTH_RADIUS_M, chord_to_metres
from verigrid.functions.values import clamp, weighted_mean
from verigrid.operators import octree, station_tree
from verigrid.operators.arrow import map_groups, iter_records, stack_record_arrays

# Upper edge of distance bin 0. Each subsequent edge is twice the previous one.
FIRST_BIN_EDGE_M = 1000.0

# Candidate variogram ranges: 10 km to 2,560 km in steps of about 19%.
_CANDIDATE_RANGES_M = [10_000 * 2 ** (step / 4) for step in range(33)]

# Target number of blocks, subject to the (minimum, maximum) number of stations per block.
_N_BLOCKS = 16
BLOCK_STATIONS = (1024, 262_144)

# Chunk sizes within a task: stations per leaf, and stations compared against a leaf at a time.
_LEAF_STATIONS, _MET_STATIONS = 256, 256

# When sums of squares cancel, results up to this fraction of them are rounding error and are treated as zero.
_ROUNDING_TOLERANCE = 1e-14

_SUM_COLUMNS = ("n_pairs", "squared_chords", "squared_differences")


def empirical_variogram(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the semivariance (half the mean squared difference) of `error` per great-circle distance bin.

    Every station pair is counted in its exact bin, from `from_m` up to `until_m`; `distance_m` is the bin's
    root-mean-square distance. Nearby stations are grouped into blocks, and each pair of blocks is processed in a task
    that returns only per-bin sums, so station pairs are never materialized as rows. Stations that fall in the same bin
    for an entire leaf are aggregated from their moments (Gray and Moore 2001). Pairwise distances are computed only
    for stations near a bin edge.
    """

    def sum_pairs(blocks: pa.Table) -> dict[str, np.ndarray]:
        first_block, *other_blocks = (
            stack_record_arrays(block, values)
            for block in iter_records(blocks.sort_by("block"))
        )
        sums = _sum_pairs_by_bin(
            first_block, other_blocks[0] if other_blocks else first_block, edges
        )
        if not other_blocks:
            sums[0, 0] -= len(first_block)
            sums /= 2
        return {
            "distance_class": np.arange(len(sums)),
            **dict(zip(_SUM_COLUMNS, sums.T)),
        }

    edges = _squared_bin_edges()
    values = [*"xyz", "error"]
    input_columns = ["longitude", "latitude", "error"]
    indexed = octree.with_unit_sphere_point(
        station_tree.with_geographic_hilbert_order(
            points.select(*by, *input_columns), by, input_columns
        )
    )
    block_size = clamp(F.ceil(F.col("n_places") / _N_BLOCKS), *BLOCK_STATIONS)
    block_ids = {
        "block": F.floor(F.col("place") / block_size),
        "last_block": F.floor((F.col("n_places") - 1) / block_size),
    }
    blocks = station_tree.pack_into_arrays(
        indexed.select("*", "point.*").withColumns(block_ids), [*by, *block_ids], values
    )
    block_pairs = blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), "last_block"))
    )
    block_pairs = block_pairs.withColumns(
        {"a": F.least("block", "other"), "b": F.greatest("block", "other")}
    )
    schema = "distance_class int, n_pairs long, squared_chords double, squared_differences double"
    bins = map_groups(block_pairs, [*by, "a", "b"], sum_pairs, schema).groupBy(
        *by, "distance_class"
    )
    until_m = FIRST_BIN_EDGE_M * F.pow(F.lit(2), "distance_class")
    return (
        bins.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .where("n_pairs > 0")
        .select(
            *by,
            "distance_class",
            F.when(F.col("distance_class") > 0, until_m / 2)
            .otherwise(0.0)
            .alias("from_m"),
            until_m.alias("until_m"),
            "n_pairs",
            chord_to_metres(F.expr("sqrt(squared_chords / n_pairs)")).alias(
                "distance_m"
            ),
            F.expr("squared_differences / n_pairs / 2").alias("semivariance"),
        )
    )


def fit_variogram(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit the `nugget`, `sill` and `range_m` of the exponential model nugget + sill (1 - exp(-distance / range)).

    For each candidate range, the nugget and sill are solved by non-negative least squares. Bins with few
    pairs are downweighted, as are those beyond a few hundred kilometres, which have little effect on kriging.
    """
    basis = 1 - F.exp(-F.col("distance_m") / F.col("range_m"))
    semivariance = F.col("semivariance")
    weight = F.expr("n_pairs / (n_pairs + 100) / (1 + until_m / 256000)")
    moments = {
        "x": basis,
        "y": semivariance,
        "xx": basis * basis,
        "xy": basis * semivariance,
    }
    candidates = (
        bins.withColumn("range_m", F.explode(F.lit(_CANDIDATE_RANGES_M)))
        .groupBy(*by, "range_m")
        .agg(
            *(weighted_mean(term, weight).alias(name) for name, term in moments.items())
        )
        .withColumn(
            "slope", F.expr("greatest(try_divide(xy - x * y, xx - x * x + 1e-9), 0)")
        )
        .withColumn("sill", F.expr("IF(slope * x > y, xy / xx, slope)"))
        .withColumn("nugget", F.expr("greatest(y - slope * x, 0)"))
    )
    loss = F.expr(
        "nugget * (nugget + 2 * sill * x - 2 * y) + sill * (sill * xx - 2 * xy)"
    )
    best_fit = F.min(F.struct(loss.cast("float"), "range_m", "nugget", "sill"))
    return candidates.groupBy(*by).agg(
        *(best_fit[name].alias(name) for name in ("nugget", "sill", "range_m"))
    )


def _squared_bin_edges() -> np.ndarray:
    """Return each bin's upper edge as a squared chord length. The last bin is unbounded."""
    angles = FIRST_BIN_EDGE_M / EARTH_RADIUS_M * 2.0 ** np.arange(64)
    return np.append((2 * np.sin(angles[angles < np.pi] / 2)) ** 2, np.inf)


def _sum_pairs_by_bin(
    block: np.ndarray, others: np.ndarray, edges: np.ndarray
) -> np.ndarray:
    """Compute `_SUM_COLUMNS` per bin over all pairs between `block` and `others`, whose rows are (x, y, z, error)."""
    sums = np.zeros((len(edges), 5))
    for start in range(0, len(block), _LEAF_STATIONS):
        leaf = block[start : start + _LEAF_STATIONS]
        centre = np.append(
            (leaf.min(axis=0) + leaf.max(axis=0))[:3] / 2, np.median(leaf[:, 3])
        )
        sums += _sum_leaf_pairs_by_bin(leaf - centre, others - centre, edges)
    n_pairs, sq_dx, sq_dy, sq_dz, sq_differences = sums.T
    return np.column_stack([n_pairs, sq_dx + sq_dy + sq_dz, sq_differences])


def _sum_leaf_pairs_by_bin(
    leaf: np.ndarray, others: np.ndarray, edges: np.ndarray
) -> np.ndarray:
    """Return the pair count and each column's sum of squared differences per bin.

    Sums are computed cumulatively up to each bin edge, then differenced to give per-bin values.
    """
    leaf_sq_norms, sq_norms = (
        np.einsum("ij,ij->i", points[:, :3], points[:, :3]) for points in (leaf, others)
    )
    radius = np.sqrt(leaf_sq_norms.max())
    distance = np.sqrt(sq_norms)
    min_bin, max_bin = (
        np.searchsorted(edges, (distance + offset).clip(0) ** 2, "right")
        for offset in (-radius, radius)
    )
    moments = np.column_stack([np.ones(len(others)), others, others**2])
    sums = np.zeros((len(edges), 5))
    cumulative_moments = np.column_stack(
        [np.bincount(max_bin, moment, len(edges)) for moment in moments.T]
    ).cumsum(axis=0)
    left = np.c_[-2 * leaf[:, :3], leaf_sq_norms, np.ones(len(leaf))]
    right = np.c_[others[:, :3], moments[:, 0], sq_norms]
    tolerance = np.zeros_like(sums)
    for bin_index, edge in enumerate(edges):
        moment_sums = np.tile(cumulative_moments[bin_index], (len(leaf), 1))
        boundary_indices = np.flatnonzero(
            (min_bin <= bin_index) & (bin_index < max_bin)
        )
        for start in range(0, len(boundary_indices), _MET_STATIONS):
            chunk = boundary_indices[start : start + _MET_STATIONS]
            is_within_edge = left @ right[chunk].T < edge
            if bin_index:
                moment_sums += is_within_edge.astype(float) @ moments[chunk]
            else:
                # Sum directly, since moments suffer catastrophic cancellation for co-located stations.
                leaf_rows, chunk_rows = np.nonzero(is_within_edge)
                sums[bin_index] += [
                    len(leaf_rows),
                    *((leaf[leaf_rows] - others[chunk[chunk_rows]]) ** 2).sum(axis=0),
                ]
        sum_of_squares = (moment_sums[:, :1] * leaf**2 + moment_sums[:, 5:]).sum(axis=0)
        sums[bin_index] += [
            moment_sums[:, 0].sum(),
            *(sum_of_squares - 2 * (moment_sums[:, 1:5] * leaf).sum(axis=0)),
        ]
        tolerance[bin_index, 1:] = _ROUNDING_TOLERANCE * sum_of_squares
    sums = np.diff(sums, axis=0, prepend=0)
    return np.where(sums <= tolerance, 0, sums)
