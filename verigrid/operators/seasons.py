"""Harmonic regression and climate zone clustering of each station's annual temperature cycle."""

import json
import math
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.functions.values import square
from verigrid.operators.ranking import with_row_index
from verigrid.runtime import materialize

HARMONIC_COEFFICIENTS = ("a0", "a1", "b1", "a2", "b2")
MONTHS = range(1, 13)

_DAYS_PER_YEAR = 365.25


def fit_harmonic_curves(daily_obs: DataFrame, least_doys: int) -> DataFrame:
    """Fit annual and semiannual harmonics to each station's daily maximum temperatures by least squares.

    The normal equations are built from partial sums, so a station's history is never collected in one task.
    Stations with fewer than `least_doys` distinct days of the year are excluded.
    """
    doy = F.dayofyear("obs_date")
    angle = (doy - 1) * (2 * math.pi / _DAYS_PER_YEAR)
    basis_columns = (
        F.lit(1.0),
        F.cos(angle),
        F.sin(angle),
        F.cos(2 * angle),
        F.sin(2 * angle),
    )
    terms = [*HARMONIC_COEFFICIENTS, "tmax"]
    products = [
        F.sum(F.col(a) * F.col(b)) for a, b in combinations_with_replacement(terms, 2)
    ]
    # Track distinct days of the year in a 366-bit bitmap stored as six 64-bit words.
    doy_bit = F.call_function("shiftleft", F.lit(1).cast("long"), doy % 64)
    bitmap_words = (
        F.bit_or(F.when(F.shiftright(doy, 6) == i, doy_bit).otherwise(0))
        for i in range(6)
    )
    station_stats = (
        daily_obs.withColumns(dict(zip(HARMONIC_COEFFICIENTS, basis_columns)))
        .groupBy("station")
        .agg(
            F.count("*").alias("n_days"),
            reduce(add, map(F.bit_count, bitmap_words)).alias("n_doys"),
            F.array(*products).alias("products"),
        )
        .where(F.col("n_doys") >= max(least_doys, len(HARMONIC_COEFFICIENTS)))
    )
    fit = F.arrow_udf(_solve_least_squares, "array<double>")("products")
    fit_columns = (
        F.col("fit")[i].alias(name)
        for i, name in enumerate([*HARMONIC_COEFFICIENTS, "rmse"])
    )
    return station_stats.withColumn("fit", fit).select(
        "station", "n_days", *fit_columns
    )


def _solve_least_squares(products: pa.Array) -> pa.Array:
    """Return coefficients and RMSE from the upper triangle of each Gram matrix, whose last column is the target."""
    size = len(HARMONIC_COEFFICIENTS) + 1
    rows, columns = np.triu_indices(size)
    gram = np.empty((len(products), size, size))
    gram[:, rows, columns] = gram[:, columns, rows] = _arrays_to_matrix(
        products, len(rows)
    )
    moments = gram[:, :-1, -1]
    coefficients = np.linalg.solve(gram[:, :-1, :-1], moments[..., None])[..., 0]
    residual_sum_squares = np.maximum(
        gram[:, -1, -1] - (coefficients * moments).sum(axis=1), 0
    )
    fits = np.column_stack(
        [coefficients, np.sqrt(residual_sum_squares / gram[:, 0, 0])]
    )
    return pa.ListArray.from_arrays(np.arange(0, fits.size + 1, size), fits.ravel())


def monthly_profiles(daily_obs: DataFrame) -> DataFrame:
    """Compute the monthly means of `tmax` and their average for stations with data in all twelve months."""
    monthly_means = [
        F.avg(F.when(F.month("obs_date") == month, F.col("tmax"))) for month in MONTHS
    ]
    profiles = daily_obs.groupBy("station").agg(
        (reduce(add, monthly_means) / len(MONTHS)).alias("annual_tmax"),
        F.array(*monthly_means).alias("profile"),
    )
    return profiles.where(F.isnotnull("annual_tmax"))


def cluster_climate_zones(profiles: DataFrame, n_zones: int) -> DataFrame:
    """Cluster stations with k-means, adding the assigned `zone` and the `distance` to its centroid.

    Lloyd's algorithm is initialized with equal-sized buckets by annual mean, so the result is deterministic and
    never worse than that bucketing. It iterates until the assignments stop changing. Each iteration runs one
    aggregation and collects only the centroids to the driver.
    """
    ranked = with_row_index(profiles, ["annual_tmax", "station"])
    bucket_size = F.floor(F.col("n_places") / n_zones)
    remainder = F.col("n_places") % n_zones
    row_index = F.col("place")
    initial_zone = F.floor(
        F.greatest(
            row_index / (bucket_size + 1),
            F.try_divide(row_index - remainder, bucket_size),
        )
    )
    stations = materialize(
        ranked.select(*profiles.columns, initial_zone.cast("int").alias("zone"))
    )

    zone, centroid_history = F.col("zone"), [{}]
    while (
        centroids := _compute_zone_centroids(stations, zone)
    ) not in centroid_history:
        centroid_history.append(centroids)
        zone = _nearest_zone(centroids)
    centroid_lookup = F.lit(
        [centroids.get(zone_id, []) for zone_id in range(n_zones)]
    ).cast("array<array<double>>")
    distance = F.sqrt(_squared_distance(centroid_lookup[F.col("zone")]))
    return stations.withColumn("zone", zone).withColumn("distance", distance)


def zone_profiles(clustered_stations: DataFrame) -> DataFrame:
    """Compute the station count and mean maximum temperature by zone and month."""
    monthly_tmax = clustered_stations.select("zone", F.posexplode("profile"))
    return monthly_tmax.groupBy("zone", (F.col("pos") + 1).alias("month")).agg(
        F.count("*").alias("n_stations"), F.avg("col").alias("tmax")
    )


def _compute_zone_centroids(
    stations: DataFrame, zone: Column
) -> dict[int, list[float]]:
    centroid = F.array(
        *(F.round(F.avg(F.col("profile")[month - 1]), 10) for month in MONTHS)
    )
    return dict(sorted(stations.groupBy(zone).agg(centroid).collect()))


def _nearest_zone(centroids: dict[int, list[float]]) -> Column:
    zones = json.dumps(
        [{"zone": zone_id, "mean": centroid} for zone_id, centroid in centroids.items()]
    )
    zones = F.from_json(F.lit(zones), "array<struct<zone int, mean array<double>>>")
    distances = F.transform(
        zones,
        lambda zone: F.struct(
            _squared_distance(zone["mean"]), zone["zone"].alias("zone")
        ),
    )
    return F.array_min(distances)["zone"]


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: square(x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _arrays_to_matrix(arrays: pa.Array, n_columns: int) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(-1, n_columns)
