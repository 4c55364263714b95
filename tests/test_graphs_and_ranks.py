import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.compare import rows
from verigrid.operators.components import local_connected_components, with_components
from verigrid.operators.ranking import with_row_index


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_connected_components_match_flood_fill(edges):
    def get_neighbours(node):
        return [endpoint for edge in edges if node in edge for endpoint in edge]

    labels = local_connected_components(30, *np.array(edges, int).reshape(-1, 2).T)
    for component in brute_force.find_connected_components(range(30), get_neighbours):
        assert set(labels[list(component)]) == {min(component)}


def test_chain_and_star_components_merge_across_partitions(spark):
    chain = np.random.default_rng(5).permutation(300).tolist()
    edges = list(zip(chain, chain[1:])) + [(450, node) for node in range(300, 460)]
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    try:
        actual = rows(with_components(spark.range(461), "id", edges_df))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [component for _, component in actual] == [0] * 300 + [300] * 160 + [460]


def test_row_index_is_contiguous_per_group_across_range_partitions(spark):
    df = spark.range(900).selectExpr("id % 3 = 0 AS kind", "-id AS value")
    for kind, value, row_index, group_size in rows(
        with_row_index(df, ["value"], ["kind"])
    ):
        group = [
            -number for number in reversed(range(900)) if (number % 3 == 0) == kind
        ]
        assert (row_index, group_size) == (group.index(value), len(group))
