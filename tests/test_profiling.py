from math import inf, nan

import pyarrow.parquet as pq
import pytest

from tests.compare import rows
from verigrid.operators import profiling
from verigrid.plans.profiling import profile_tables
from verigrid.sources.locations import read_table


@pytest.fixture
def table(spark):
    values = [
        (1.0, "", {1: 1}),
        (None, " ", None),
        (nan, None, {}),
        (inf, "a", {}),
        (1.0, "", {1: 1}),
    ]
    return spark.createDataFrame(
        values, "`a.b` double, `odd ``name` string, extras map<int,int>"
    )


def test_only_null_and_nan_count_as_missing(table):
    assert rows(profiling.profile_columns(table, "t")) == [
        ("t", "a.b", 1, "double", 5, 2),
        ("t", "extras", 3, "map<int,int>", 5, 1),
        ("t", "odd `name", 2, "string", 5, 1),
    ]
    assert (
        rows(profiling.profile_columns(table.limit(0), "t"), "n_rows", "n_missing")
        == [(0, 0)] * 3
    )


def test_head_and_tail_follow_sort_order_and_may_overlap(table):
    head_tail_rows = (
        profiling.head_and_tail(table, 4, 2, ["odd `name"])
        .orderBy("side", "row_no")
        .collect()
    )
    assert [(row.side, row.row_no, row["odd `name"]) for row in head_tail_rows] == [
        ("head", 1, None),
        ("head", 2, ""),
        ("head", 3, ""),
        ("head", 4, " "),
        ("tail", 1, " "),
        ("tail", 2, "a"),
    ]


@pytest.mark.parametrize(
    ("key", "n_rows"),
    [
        ("hash(id)", 3000),
        ("IF(id % 1000 = 7, NULL, date_add(DATE '9999-12-01', int(id % 97)))", 3000),
        (
            "TIMESTAMP_NTZ '2024-03-10 02:30:00' + make_dt_interval(0, 0, 0, id / 1e6)",
            3000,
        ),
        ("IF(id < 6, id, NULL)", 3000),
        ("id", 0),
    ],
)
def test_profile_scan_bounds_preserve_head_and_tail_rows(spark, key, n_rows):
    df = spark.range(n_rows).selectExpr("id", f"{key} AS `the.key`")
    profile = profiling.profile(df, "t", 5, 10, ["the.key"])
    select_exprs = ("side", "row_no", "id", "string(`the.key`)")
    expected_df = profiling.head_and_tail(df, 5, 10, ["the.key"])
    assert rows(profile.ends.selectExpr(*select_exprs)) == rows(
        expected_df.selectExpr(*select_exprs)
    )
    assert rows(profile.columns) == rows(profiling.profile_columns(df, "t"))


def test_head_and_tail_bounds_are_pushed_down_to_scan(spark, tiny_data, capsys):
    profiling.profile(
        read_table(spark, f"{tiny_data}/obs_raw.parquet"), "t", 5, 10
    ).ends.explain("formatted")
    assert (
        capsys.readouterr().out.count(
            "PushedFilters: [Or(Or(IsNull(id),LessThanOrEqual(id,"
        )
        == 2
    )


def test_approximate_distinct_counts(spark):
    df = spark.range(300_000).selectExpr(
        "id",
        "IF(id % 2 = 0, '', ' ') AS blanks",
        "double(array('0.0', '-0.0', 'NaN')[id % 3]) AS zeros",
        "date(NULL) AS nothing",
    )
    assert rows(profiling.profile_distinct_counts(df, "t").drop("table_name")) == [
        ("blanks", 300_000, 2),
        ("id", 300_000, pytest.approx(300_000, rel=0.03)),
        ("nothing", 0, 0),
        ("zeros", 200_000, 1),
    ]


def test_profile_tables_returns_counts_and_writes_head_and_tail(
    spark, tiny_data, tmp_path
):
    tables = ["obs_replica", "stations"]
    profile_df = profile_tables(
        spark, tiny_data, tables=tables, order_by=["station"], output=str(tmp_path)
    )
    expected = []
    for name in tables:
        source_pdf = pq.read_table(f"{tiny_data}/{name}.parquet").to_pandas()
        expected += [
            (name, column, len(source_pdf), n)
            for column, n in source_pdf.isna().sum().items()
        ]
        stations = source_pdf.station.sort_values(na_position="first").tolist()
        head_tail_rows = rows(
            read_table(spark, f"{tmp_path}/{name}_ends"), "side", "row_no", "station"
        )
        assert [row[2] for row in head_tail_rows] == stations[:5] + stations[-10:]
    assert rows(
        profile_df, "table_name", "column_name", "n_rows", "n_missing"
    ) == sorted(expected)


def test_profile_tables_supports_per_table_sort_order(spark, tiny_data, tmp_path):
    tables = ["obs_replica", "stations"]
    order_by = ["obs_date", "stations.latitude"]
    profile_tables(
        spark, tiny_data, tables=tables, order_by=order_by, output=str(tmp_path)
    )
    for name, column in zip(tables, ("obs_date", "latitude")):
        head_df = read_table(spark, f"{tmp_path}/{name}_ends").where("side = 'head'")
        source_df = read_table(spark, f"{tiny_data}/{name}.parquet")
        assert rows(head_df, column) == rows(source_df.sort(column).limit(5), column)
    with pytest.raises(ValueError, match="stations.id"):
        profile_tables(spark, tiny_data, tables=tables, order_by=["stations.id"])
