import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from verigrid.operators.totals import GroupSpec

GROUP_KEYS = ("model", "horizon")
GROUP_VARIANTS = [
    GroupSpec(GROUP_KEYS),
    GroupSpec(GROUP_KEYS, {"model": ["A", "B", "C"], "horizon": [5, 1, 5]}),
]


def stored(spark, group_spec, records):
    df = spark.createDataFrame(records, "model string, horizon int, value double")
    return group_spec.store(df, mean=(F.avg, F.col("value")), n=(F.count, F.lit(1)))


@pytest.mark.parametrize("groups", GROUP_VARIANTS)
def test_attach_adds_group_aggregates_to_each_row(spark, groups):
    records = [("A", 1, 1.0), ("A", 1, 2.0), ("A", 5, None), ("B", 1, -4.0)]
    totals = stored(spark, groups, records)
    assert (rows(totals.rows), totals.n_groups, totals.largest) == (
        records,
        3,
        {"mean": 1.5, "n": 2},
    )
    result_df = totals.attach(totals.rows.select(*GROUP_KEYS).distinct())
    assert rows(result_df) == [("A", 1, 1.5, 2), ("A", 5, None, 1), ("B", 1, -4.0, 1)]


@pytest.mark.parametrize("groups", GROUP_VARIANTS)
def test_empty_input_preserves_aggregate_types(spark, groups):
    totals = stored(spark, groups, [])
    assert (totals.n_groups, totals.largest) == (0, {"mean": None, "n": None})
    assert totals.attach(totals.rows).dtypes[-2:] == [
        ("mean", "double"),
        ("n", "bigint"),
    ]
