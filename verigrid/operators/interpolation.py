"""Interpolation of errors from each grid node's nearest stations, by inverse distance weighting or kriging."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verigrid.functions.geodesy import EARTH_RADIUS_M
from verigrid.functions.values import square, weighted_mean
from verigrid.operators import octree


def inverse_distance_weighting(neighbours: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean `error` of each node's neighbours, weighted by inverse squared distance."""
    weight = 1 / square(F.greatest("distance_m", F.lit(1.0)))
    return neighbours.groupBy(*keys).agg(
        weighted_mean("error", weight).alias("gridded_error"),
        F.min("distance_m").alias("nearest_m"),
    )


def krige(
    neighbours: DataFrame, keys: Sequence[str], variograms: DataFrame
) -> DataFrame:
    """Estimate `error` at each node from its neighbours by ordinary kriging.

    `standard_error` is the prediction standard error of `kriged_error` for a new station at the node.
    `confidence` is the fraction of the error variance explained by the neighbours, from 0 to 1.
    """
    join_keys = [name for name in variograms.columns if name in keys]
    neighbour_struct = F.struct("point.x", "point.y", "point.z", "distance_m", "error")
    nodes = (
        octree.with_unit_sphere_point(neighbours)
        .groupBy(*keys)
        .agg(
            F.collect_list(neighbour_struct).alias("members"),
            F.min("distance_m").alias("nearest_m"),
        )
    )
    kriging_udf = F.arrow_udf(_solve_kriging_systems, "value double, variance double")
    explained_fraction = 1 - F.try_divide(
        "estimate.variance", F.col("nugget") + F.col("sill")
    )
    return (
        nodes.join(variograms, join_keys, "left")
        .withColumn("estimate", kriging_udf("members", "nugget", "sill", "range_m"))
        .select(
            *keys,
            F.col("estimate.value").alias("kriged_error"),
            F.sqrt("estimate.variance").alias("standard_error"),
            F.greatest(explained_fraction, F.lit(0.0)).alias("confidence"),
            "nearest_m",
            "range_m",
        )
    )


def _solve_kriging_systems(members: pa.Array, *variogram: pa.Array) -> pa.Array:
    """Solve the small per-node kriging systems as a batch, with covariances normalized by the total variance."""
    nugget, sill, range_m = (
        parameter.to_numpy(zero_copy_only=False) for parameter in variogram
    )
    total_variance = nugget + sill
    sill_ratio = np.divide(
        sill, total_variance, np.zeros(len(total_variance)), where=total_variance > 0
    ).clip(max=1 - 1e-9)
    range_m = np.nan_to_num(range_m, nan=1.0)
    system_sizes = members.value_lengths().to_numpy()
    neighbour_matrix = np.column_stack(
        [field.to_numpy() for field in members.flatten().flatten()]
    )
    value = np.empty(len(system_sizes))
    variance = np.empty(len(system_sizes))
    for size in np.unique(system_sizes):
        size_mask = system_sizes == size
        stations = neighbour_matrix[np.repeat(size_mask, system_sizes)].reshape(
            -1, size, neighbour_matrix.shape[1]
        )
        points = stations[..., :3]
        distances = stations[..., 3]
        errors = stations[..., 4]
        cosines = (points @ points.transpose(0, 2, 1)).clip(-1, 1)
        amplitude = sill_ratio[size_mask, None]
        decay = -1 / range_m[size_mask, None]
        station_cov = amplitude[..., None] * np.exp(
            np.arccos(cosines) * EARTH_RADIUS_M * decay[..., None]
        )
        station_cov[:, range(size), range(size)] = 1
        target_cov = amplitude * np.exp(distances * decay)
        solution = np.linalg.solve(
            station_cov, np.stack([target_cov, np.ones_like(target_cov)], axis=2)
        )
        lagrange_multiplier = (1 - solution[..., 0].sum(axis=1)) / solution[..., 1].sum(
            axis=1
        )
        weights = solution[..., 0] + lagrange_multiplier[:, None] * solution[..., 1]
        value[size_mask] = (weights * errors).sum(axis=1)
        variance[size_mask] = (
            1 - (weights * target_cov).sum(axis=1) + lagrange_multiplier
        ).clip(0) * total_variance[size_mask]
    result_arrays = [pa.array(value), pa.array(variance, from_pandas=True)]
    return pa.StructArray.from_arrays(result_arrays, ["value", "variance"])
