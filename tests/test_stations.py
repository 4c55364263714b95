import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force, samples
from tests.compare import rows
from tests.samples import make_box_ring
from verigrid.operators import colocation, neighbours, proximity
from verigrid.operators.grid import Grid, clip
from verigrid.operators.regions import join_regions
from verigrid.plans import stations as jobs
from verigrid.runtime import materialize
from verigrid.sources import schemas


def create_regions_df(spark, *geometries):
    records = [
        (region_id, "Land", None, None, geometry)
        for region_id, geometry in enumerate(geometries)
    ]
    return spark.createDataFrame(records, schemas.REGIONS_SCHEMA.ddl)


def test_join_regions_excludes_holes_and_borders_and_includes_islands(spark):
    regions_df = create_regions_df(
        spark,
        [
            [make_box_ring(0.0, 0.0, 4.0, 4.0), make_box_ring(1.0, 1.0, 2.0, 2.0)],
            [make_box_ring(8.0, 0.0, 9.0, 1.0)],
        ],
    )
    coords = {
        "inside": (3.0, 3.0),
        "level with a corner": (0.5, 1.0),
        "island": (8.5, 0.5),
        "edge": (0.0, 2.0),
        "corner": (4.0, 4.0),
        "lake": (1.5, 1.5),
        "shore": (1.5, 2.0),
        "sea": (5.0, 0.5),
    }
    points = spark.createDataFrame(
        [(name, *coord) for name, coord in coords.items()], schemas.STATIONS_SCHEMA.ddl
    )
    matched = rows(join_regions(points, regions_df, keep_borders=False), "station")
    assert matched == [("inside",), ("island",), ("level with a corner",)]


def test_diagonal_shared_border_assigns_each_node_to_one_region(spark):
    southwest, northeast = (0.1, 0.1), (1.0, 0.7)
    regions_df = create_regions_df(
        spark,
        [[[southwest, (1.0, 0.1), northeast]]],
        [[[southwest, northeast, (0.1, 0.7)]]],
    )
    nodes = Grid(0, 2, 0, 2, 0.1).nodes(spark)
    expected = [(iy, ix) for iy in range(1, 7) for ix in range(1, 10)]
    assert (
        rows(join_regions(nodes, regions_df, keep_borders=True), "iy", "ix") == expected
    )
    assert rows(clip(nodes, regions_df), "iy", "ix") == expected


def test_default_grid_includes_its_edges(spark):
    extent = (
        Grid()
        .nodes(spark)
        .agg(F.count("*"), F.max("longitude"), F.max("latitude"))
        .first()
    )
    assert tuple(extent) == (445 * 209, -80.4, 50.0)


def test_coordinate_columns_have_crs_metadata(spark, odd_data):
    schema = jobs.load_station_registry(spark, odd_data).schema
    assert (
        schema["longitude"].metadata
        == schema["latitude"].metadata
        == {"crs": "EPSG:4326"}
    )


def test_station_registry_merge_is_idempotent(spark, odd_data, tmp_path):
    first, second = (
        materialize(jobs.station_registry_merge(spark, odd_data, output=str(tmp_path)))
        for _ in "12"
    )
    assert {("added",), ("moved",)} < set(rows(first, "change"))
    assert set(rows(second, "change")) == {("registry_only",), ("unchanged",)}
    assert rows(first, *schemas.STATIONS_SCHEMA.columns) == rows(
        second, *schemas.STATIONS_SCHEMA.columns
    )


@pytest.fixture(scope="module")
def crowded(spark):
    """Return a spatially skewed stations DataFrame and its coordinates.

    A third of the stations are colocated. The rest include two clusters about 2 km apart,
    a line of stations, and edge cases at the North Pole and the antimeridian.
    """
    rng = np.random.default_rng(4)
    coords = np.vstack(
        [
            np.tile([-97.0, 35.0], (300, 1)),
            rng.uniform(-0.002, 0.002, (150, 2)) + [-96.0, 36.0],
            rng.uniform(-0.002, 0.002, (150, 2)) + [-95.9805, 36.0162],
            np.column_stack([np.linspace(-100, -98, 100), np.full(100, 38.0)]),
            rng.uniform([-100, 34], [-92, 40], (120, 2)),
            rng.uniform([-180, -90], [180, 90], (60, 2)),
            [
                [179.995, 10],
                [-179.995, 10],
                [180, 10],
                [0, 90],
                [120, 90],
                [-60, 89.99],
            ],
        ]
    )
    coords = rng.permutation(coords)
    stations = [(f"{i:04d}", *map(float, coord)) for i, coord in enumerate(coords)]
    return spark.createDataFrame(stations, schemas.STATIONS_SCHEMA.ddl), coords


@pytest.mark.parametrize("crowded_candidates", [10**9, 0], ids=["direct", "descending"])
def test_station_neighbours_match_brute_force(crowded, monkeypatch, crowded_candidates):
    monkeypatch.setattr(proximity, "CROWDED_CANDIDATES", crowded_candidates)
    stations, coords = crowded
    distance_matrix = brute_force.haversine_distances(coords, coords)
    np.fill_diagonal(distance_matrix, np.inf)
    expected = np.argsort(distance_matrix.round(), axis=1, kind="stable")[:, :5]
    actual = rows(neighbours.station_neighbours(stations, 5))
    assert [int(row[2]) for row in actual] == expected.ravel().tolist()
    expected_distances = np.take_along_axis(distance_matrix, expected, axis=1).ravel()
    np.testing.assert_allclose(
        [row[3] for row in actual], expected_distances, atol=1e-6
    )


def test_candidate_count_scales_linearly_in_dense_cluster(spark, monkeypatch):
    original_candidates = proximity.PointIndex.candidates
    candidate_counts = []

    def candidates_spy(index, frontier):
        assert frontier.cells.agg(F.sum("n_points")).first()[0] < 500 * index.n_points
        candidate_counts.append(original_candidates(index, frontier).count())
        return original_candidates(index, frontier)

    monkeypatch.setattr(proximity.PointIndex, "candidates", candidates_spy)
    for n_stations in (2000, 8000):
        coords = np.random.default_rng(5).uniform(0, 4e-5, (n_stations, 2)) + [-97, 35]
        stations = [(f"{i:04d}", *map(float, coord)) for i, coord in enumerate(coords)]
        actual = rows(
            neighbours.station_neighbours(
                spark.createDataFrame(stations, schemas.STATIONS_SCHEMA.ddl), 5
            )
        )
        distance_matrix = brute_force.haversine_distances(coords[::20], coords)
        distance_matrix[range(len(distance_matrix)), range(0, n_stations, 20)] = np.inf
        nearest = np.reshape([int(row[2]) for row in actual], (n_stations, 5))[::20]
        assert (
            nearest.tolist()
            == np.argsort(distance_matrix.round(), axis=1, kind="stable")[
                :, :5
            ].tolist()
        )
    assert candidate_counts[1] < 6 * candidate_counts[0]


def test_node_neighbours_match_brute_force(spark, crowded):
    stations, coords = crowded
    nodes = samples.GRID.nodes(spark)
    neighbours_df = neighbours.node_neighbours(nodes, samples.GRID, stations, 8, {})
    node_rows = np.array(rows(nodes, "iy", "ix", "longitude", "latitude"))
    order = np.argsort(
        brute_force.haversine_distances(node_rows[:, 2:], coords).round(),
        axis=1,
        kind="stable",
    )
    expected = np.sort(order[:, :8]).ravel().tolist()
    assert [
        int(row[2]) for row in rows(neighbours_df, "iy", "ix", "station")
    ] == expected


def test_handles_fewer_stations_than_requested_neighbours(spark):
    antipodes = spark.createDataFrame(
        [("a", 0.0, 0.0), ("b", 180.0, 0.0)], schemas.STATIONS_SCHEMA.ddl
    )
    half_circumference = pytest.approx(np.pi * 6371000)
    expected = [("a", 1, "b", half_circumference), ("b", 1, "a", half_circumference)]
    assert rows(neighbours.station_neighbours(antipodes, 5)) == expected


@pytest.mark.parametrize(
    "direct_comparisons", [10**9, 16], ids=["direct", "descending"]
)
def test_colocated_groups_match_connected_components(
    crowded, monkeypatch, direct_comparisons
):
    monkeypatch.setattr(colocation, "DIRECT_COMPARISONS", direct_comparisons)
    stations, coords = crowded
    adjacency = brute_force.haversine_distances(coords, coords) <= 2000
    groups = brute_force.find_connected_components(
        range(len(coords)), lambda i: np.flatnonzero(adjacency[i])
    )
    expected = [
        (f"{i:04d}", f"{min(group):04d}", len(group)) for group in groups for i in group
    ]
    assert rows(colocation.group_colocated_stations(stations, 2000)) == sorted(expected)
