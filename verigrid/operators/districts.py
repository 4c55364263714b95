"""Comparison of neighbouring stations' daily histories, partitioned into districts of nearby stations.

A station's history is shuffled once per district that needs it (usually just its own), rather than once per station
that has it as a neighbour. A district is a contiguous range of stations along a Hilbert curve, so its size is bounded
regardless of station density, and each station has at most one row per calendar day.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verigrid.operators import station_tree
from verigrid.operators.arrow import map_cogroups
from verigrid.runtime import broadcast_if_small, materialize, materialize_with_count

DISTRICT_STATIONS = 256

# History length, in days, used to size tasks. Longer histories only cause a task's sort to spill.
_TYPICAL_DAY_COUNT = 500


class District(NamedTuple):
    """Arrays per value column: `own` is [station, date], `nearby` is [neighbour, station, date]. NaN means missing."""

    own: dict[str, np.ndarray]
    nearby: dict[str, np.ndarray]


def compare_neighbours(
    daily_obs: DataFrame,
    positions: DataFrame,
    neighbours: DataFrame,
    value_columns: Sequence[str],
    compare: Callable[[District], tuple[np.ndarray, Mapping[str, np.ndarray]]],
    result_ddl: str,
    n_stations: int = DISTRICT_STATIONS,
) -> DataFrame:
    """Return `station`, `obs_date` and the `result_ddl` columns for the station-days selected by `compare`.

    `compare` returns a mask and the result columns, all indexed by [station, date]. Dates are ascending and limited
    to those present in the district or its neighbours. `neighbours` ranks each station's `neighbour`s by a 1-based
    `place`. Each district holds up to `n_stations` stations, excluding outside neighbours.
    """

    def compare_district(
        edges: pa.Table, history: pa.Table
    ) -> dict[str, pa.Array | np.ndarray]:
        stations = edges["station"].unique()
        dates = history["obs_date"].unique().sort()
        obs_stations = history["station"]
        members = pa.chunked_array([stations, *edges["neighbour"].chunks]).unique()
        neighbour_indices = np.full(
            (pc.max(edges["place"]).as_py(), len(stations)), len(members)
        )
        neighbour_indices[
            edges["place"].to_numpy() - 1, _indices_in(edges["station"], members)
        ] = _indices_in(edges["neighbour"], members)
        district = District({}, {})
        obs_indices = (
            _indices_in(obs_stations, members),
            _indices_in(history["obs_date"], dates),
        )
        for name in value_columns:
            matrix = np.full((len(members) + 1, len(dates)), np.nan)
            matrix[obs_indices] = history[name].to_numpy()
            district.own[name], district.nearby[name] = (
                matrix[: len(stations)],
                matrix[neighbour_indices],
            )
        mask, result_columns = compare(district)
        station_indices, date_indices = np.nonzero(mask)
        return {
            "station": stations.take(station_indices),
            "obs_date": dates.take(date_indices),
        } | {name: column[mask] for name, column in result_columns.items()}

    station_districts = station_tree.with_geographic_hilbert_order(
        positions.select("station", "longitude", "latitude"), (), ["station"]
    )
    station_districts = station_districts.selectExpr(
        "station", f"place div {n_stations} AS district"
    )
    edges = materialize(
        neighbours.join(station_districts, "station").select(
            "district", "station", "place", "neighbour"
        )
    )
    members = edges.select(
        "district", F.explode(F.array("station", "neighbour")).alias("station")
    ).distinct()
    members, n_members = materialize_with_count(members)
    history = daily_obs.select("station", "obs_date", *value_columns).join(
        broadcast_if_small(members, n_members), "station"
    )
    output_ddl = f"station string, obs_date date, {result_ddl}"
    result = map_cogroups(
        edges,
        history,
        ["district"],
        compare_district,
        output_ddl,
        n_members * _TYPICAL_DAY_COUNT,
    )
    return result.drop("district")


def count_and_median(neighbour_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and median of non-NaN neighbour values. The median is NaN if there are none."""
    count = np.count_nonzero(~np.isnan(neighbour_values), axis=0)
    sorted_values = np.sort(neighbour_values, axis=0)
    return count, np.take_along_axis(
        sorted_values, np.stack([(count - 1) // 2, count // 2]), axis=0
    ).mean(axis=0)


def _indices_in(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).to_numpy()
