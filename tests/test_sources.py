from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.compare import assert_tables_equal, run_sql_definition, rows
from verigrid.operators.observations import daily_observations
from verigrid.plans.forecasts import load_ecmwf_run
from verigrid.plans.replication import late_delivery_report
from verigrid.plans.stations import load_region_features, load_station_csv
from verigrid.sources import geojson, schemas
from verigrid.sources.locations import read_table
from verigrid.streaming.observations import stream_obs_daily


def test_schema_ignores_case_and_extra_columns_and_preserves_float_sentinels(spark):
    raw_df = spark.sql(
        "SELECT 1 ID, DATE '2024-05-01' `DATE`, 'd' Partition_Key, float(rain) PRECIPITATION,"
        " 123 STATION, 86.0 TEMPERATURE_MAXIMUM, 50 TEMPERATURE_MINIMUM, 'x' `a.note`"
        " FROM VALUES (99.9), (0.5) AS t(rain)"
    )
    reports_df = schemas.REPORTS_SCHEMA.conform(raw_df)
    assert dict(reports_df.dtypes) == schemas.REPORTS_SCHEMA.columns
    assert rows(daily_observations(reports_df)) == [
        ("00000000123", date(2024, 5, 1), 30, 10, 12.7, 1)
    ]


def test_schema_rejects_missing_columns_and_wrong_types(spark):
    with pytest.raises(schemas.SchemaError, match="lacks the column latitude"):
        schemas.STATIONS_SCHEMA.conform(spark.sql("SELECT '1' station, 1D longitude"))
    with pytest.raises(schemas.SchemaError, match="latitude is string"):
        schemas.STATIONS_SCHEMA.conform(
            spark.sql("SELECT '1' station, 1D longitude, '1' latitude")
        )


def test_partitioned_input_matches_unpartitioned_in_batch_and_streaming(
    spark, odd_data, tmp_path
):
    for name, column in (
        ("obs_raw", "partition_key"),
        ("ecmwf_forecast", "run_datetime"),
    ):
        df = spark.read.parquet(f"{odd_data}/{name}.parquet").repartition(column)
        df.write.partitionBy(column).parquet(f"{tmp_path}/{name}.parquet")
    for job in (load_ecmwf_run, late_delivery_report, stream_obs_daily):
        assert_tables_equal(
            job(spark, str(tmp_path)), run_sql_definition(job.__name__, odd_data)
        )


def test_multiplier_column_is_optional_and_accepts_space_in_name(spark, tmp_path):
    cells = [
        (
            samples.RUN_DATETIME,
            samples.RUN_DATETIME.date(),
            0.0,
            longitude,
            0.002,
            280.0,
            290.0,
            multiplier,
        )
        for longitude, multiplier in ((0.0, 1000.0), (1.0, None))
    ]
    table = samples.make_arrow_table(schemas.ECMWF, cells)
    path = tmp_path / "ecmwf_forecast.parquet"
    pq.write_table(
        table.rename_columns(
            {schemas.MULTIPLIER_COLUMN: "precipitation_unit multiplier"}
        ),
        path,
    )
    assert rows(load_ecmwf_run(spark, str(tmp_path)), "precipitation") == [
        (None,),
        (2.0,),
    ]
    pq.write_table(table.drop_columns(schemas.MULTIPLIER_COLUMN), path)
    with pytest.warns(UserWarning, match="precipitation is taken as mm"):
        assert rows(load_ecmwf_run(spark, str(tmp_path)), "precipitation") == [
            (0.002,),
            (0.002,),
        ]


def test_csv_files_and_raw_lines_table_yield_same_stations(spark, odd_data, tmp_path):
    lines = [line for _, line in samples.station_lines()]
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "export.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    csv_stations_df = load_station_csv(
        spark, {}, station_files=str(export_dir), output=str(tmp_path)
    )
    assert_tables_equal(csv_stations_df, load_station_csv(spark, odd_data))
    assert ("00000000900", "Çañon", 36.5, -97.0, None) in rows(
        csv_stations_df.drop("file_name")
    )
    rejected_counts_df = (
        read_table(spark, f"{tmp_path}/refused_lines").groupBy("reason").count()
    )
    assert dict(rows(rejected_counts_df)) == {
        "broken_quoting": 3,
        "field_count": 2,
        "no_station": 1,
        "bad_position": 4,
    }


def test_valid_features_become_regions_and_invalid_features_are_quarantined(
    spark, odd_data, tmp_path
):
    load_region_features(spark, odd_data, output=str(tmp_path))
    regions_df = read_table(spark, f"{tmp_path}/regions")
    assert dict(regions_df.dtypes) == schemas.REGIONS_SCHEMA.columns
    assert rows(regions_df, "region_id", "region_name") == [(0, "Çañon ʻA"), (1, None)]
    rejected_df = read_table(spark, f"{tmp_path}/refused_features")
    assert (
        rows(rejected_df, "feature_id", "feature_json")
        == samples.make_region_features()[2:]
    )


def test_coordinates_must_be_json_numbers(spark):
    template = (
        '{"geometry": {"type": "Polygon", "coordinates": [[[0,0],[%s,0],[1,1],[0,0]]]}}'
    )
    json_strings = [template % value for value in ("1e0", '"1"', "true", "null", "NaN")]
    features_df = spark.createDataFrame(
        list(enumerate(json_strings)), schemas.REGION_FEATURES_SCHEMA.ddl
    )
    reasons = [
        reason
        for _, reason in rows(
            geojson.parse_features(features_df), "feature_id", "reason"
        )
    ]
    assert reasons == [None, "bad_ring", "bad_ring", "bad_ring", "not_json"]
