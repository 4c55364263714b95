from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.samples import create_documents_df
from verigrid.llm import multi_index, queries

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k=5):
    """Return the exact top-k (query id, rank, neighbour id, cosine similarity), using row indices as ids."""
    norms = np.linalg.norm(vectors, axis=1)
    results = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        nearest = [
            row for row in np.argsort(-scores, kind="stable") if row != query_id
        ][:k]
        results += [
            (query_id, rank, row, pytest.approx(scores[row], abs=1e-14))
            for rank, row in enumerate(nearest, 1)
        ]
    return results


def test_recall_against_brute_force(spark, small_data):
    vectors = np.array(
        [row[1] for row in rows(spark.read.parquet(f"{small_data}/embeddings.parquet"))]
    )
    expected = {
        (query_id, row): score
        for query_id, _, row, score in brute_force_neighbours(
            vectors, range(0, len(vectors), 50)
        )
    }
    actual = rows(queries.nearest_embeddings(spark, small_data))
    assert len(actual) == len(expected)
    assert sum(
        expected.get((query_id, row)) == score for query_id, _, row, score in actual
    ) >= 0.9 * len(expected)


def test_clustered_data_needs_low_search_depth_and_full_depth_is_exact(
    spark, monkeypatch
):
    monkeypatch.setattr(multi_index, "BLOCK_ENTRIES", 200)
    monkeypatch.setattr(multi_index, "BLOCK_QUERIES", 60)
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(30, 9))[rng.integers(30, size=1500)]
        + rng.normal(size=(1500, 9)) * 0.1
    )
    vectors[::3] = vectors[0]
    index = multi_index.build_indexes(
        create_documents_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    )[9]
    query_filter = F.col("vec_id") % 10 == 0
    assert index.cells.sizes.sum() == 1500 and index.depth < 300
    assert multi_index.measure_recall(index, query_filter) >= 0.9
    assert rows(
        multi_index.search(index._replace(depth=1500), query_filter)
    ) == brute_force_neighbours(vectors, range(0, 1500, 10))


def test_search_skips_invalid_vectors_and_keeps_null_or_duplicate_ids(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [nan, 1.0], [-inf, 1.0], [None, 1.0]]
    valid_rows = [
        (0, [1e300, 0.0]),
        (None, [2.0, 0.0]),
        (7, [1e-300, 0.0]),
        (7, [0.0, 1.0]),
        (8, [-1.0, 0.0]),
    ]
    index = multi_index.build_indexes(
        create_documents_df(
            spark,
            valid_rows + [(50, vector) for vector in invalid_vectors],
            VECTORS_SCHEMA,
        )
    )[2]
    actual = rows(multi_index.search(index, F.col("vec_id") % 50 == 0))
    assert actual == [
        (0, 1, 7, 1.0),
        (0, 2, None, 1.0),
        (0, 3, 7, 0.0),
        (0, 4, 8, -1.0),
    ]
    external_queries_df = create_documents_df(
        spark, [(0, [3.0, 0.0]), (1, None)], VECTORS_SCHEMA
    )
    assert rows(multi_index.search(index, external_queries_df, k=1)) == [(0, 1, 0, 1.0)]


def test_search_only_compares_vectors_of_same_dimension(spark):
    vector_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [2.0, 0.0]),
        (50, [0.0, 0.0, 1.0]),
        (51, [0.0, 3.0, 4.0]),
    ]
    neighbours_df = multi_index.find_nearest_neighbours(
        create_documents_df(spark, vector_rows, VECTORS_SCHEMA),
        F.col("vec_id") % 50 == 0,
    )
    assert rows(neighbours_df) == [(0, 1, 2, 1.0), (0, 2, 1, 0.0), (50, 1, 51, 0.8)]


@pytest.mark.parametrize("table", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, table):
    assert (
        rows(
            multi_index.find_nearest_neighbours(
                create_documents_df(spark, table, VECTORS_SCHEMA), F.lit(True)
            )
        )
        == []
    )


def test_cells_are_traversed_by_ascending_total_distance():
    distances_a, distances_b = np.random.default_rng(1).random((2, 7))
    sorted_cells = sorted(
        np.ndindex(7, 7), key=lambda cell: distances_a[cell[0]] + distances_b[cell[1]]
    )
    assert (
        multi_index.traverse_cells(distances_a, distances_b, [[2] * 7] * 7, 41)
        == sorted_cells[:21]
    )
