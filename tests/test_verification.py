from datetime import date

import numpy as np
import pytest

from tests import brute_force, samples
from tests.compare import assert_tables_equal, run_sql_definition, rows
from tests.samples import GRID, RUN_DATETIME
from verigrid.plans import surfaces, verification
from verigrid.settings import PRECIPITATION_LEVELS, TMAX_LEVELS
from verigrid.sources import schemas

CASE_KEYS = ["model", "run_datetime", "horizon"]


def assert_surfaces_match_splines(nodes, stations):
    """Assert that the four surfaces of a case match reference splines fitted to its station summaries."""
    assert set(nodes.n_stations) == {len(stations)}
    lat_ts = stations.latitude.mean()
    targets = brute_force.project_mercator(nodes.longitude, nodes.latitude, lat_ts)
    for variable in ("tmax", "precipitation"):
        valid_stations = stations.dropna(subset=[variable, f"model_{variable}"])
        knots = brute_force.project_mercator(
            valid_stations.longitude, valid_stations.latitude, lat_ts
        )
        for name in (variable, f"model_{variable}"):
            expected = brute_force.fit_spline_svd(knots, valid_stations[name], targets)
            np.testing.assert_allclose(nodes[name], expected, atol=1e-3)


def assert_valid_verification(result, summary, n_nodes):
    """Assert that every case has all nodes, the expected surfaces, and errors and bands consistent with them."""
    cases = result.toArrow().to_pandas().groupby(CASE_KEYS)
    stations = summary.groupby(CASE_KEYS)
    assert set(cases.groups) == set(stations.groups) and set(cases.size()) == {n_nodes}
    for case, nodes in cases:
        assert_surfaces_match_splines(nodes, stations.get_group(case))
        limit = max(round(nodes.precipitation_error.abs().max(), -1), 10)
        assert set(nodes.error_limit) == {limit}
        for name, levels, error_levels in (
            ("tmax", TMAX_LEVELS, np.arange(-10, 11)),
            ("precipitation", PRECIPITATION_LEVELS, np.arange(-limit, limit + 1, 10)),
        ):
            assert (
                nodes[f"{name}_error"] == nodes[f"model_{name}"] - nodes[name]
            ).all()
            for column, band_edges in (
                (name, levels),
                (f"model_{name}", levels),
                (f"{name}_error", error_levels),
            ):
                assert (
                    nodes[f"{column}_band"]
                    == np.searchsorted(band_edges, nodes[column], "right")
                ).all()


def test_fixed_end_date_labels_products_with_analysis_date(spark, odd_data, tmp_path):
    result = verification.publish_fixed_end_date(
        spark,
        odd_data,
        analysis_date=date(2024, 6, 11),
        grid=GRID,
        output=str(tmp_path),
    )
    n_nodes = verification.country_grid_mask(spark, odd_data, grid=GRID).count()
    assert_valid_verification(
        result,
        run_sql_definition("fixed_end_station_summary", odd_data).to_pandas(),
        n_nodes,
    )

    product_keys = ["model", "horizon", "variable", "panel"]
    catalog, fields, stations = (
        spark.read.parquet(f"{tmp_path}/products/edition=*/{name}")
        for name in ("catalog", "fields", "stations")
    )
    assert (
        catalog.where("product_name LIKE '%_2024-06-11_USA_%'").count()
        == catalog.count()
        == 72
    )
    assert rows(stations.groupBy(product_keys).count()) == rows(
        catalog, *product_keys, "n_stations"
    )
    assert fields.count() == 72 * n_nodes
    node_keys = ["model", "horizon", "iy", "ix"]
    assert rows(
        fields.where("variable = 'tmax' AND panel = 'forecast'"),
        *node_keys,
        "value",
        "band",
    ) == rows(result, *node_keys, "model_tmax", "model_tmax_band")


def test_rerun_overwrites_only_products_of_same_run_date(spark, odd_data, tmp_path):
    other_date = date(2024, 6, 1)
    for run_date, horizons in (
        (RUN_DATETIME.date(), [1, 2]),
        (other_date, [1]),
        (RUN_DATETIME.date(), [5]),
    ):
        verification.publish_fixed_run(
            spark,
            odd_data,
            run_date=run_date,
            horizons=horizons,
            grid=GRID,
            output=str(tmp_path),
        )
    for name in ("catalog", "fields", "stations"):
        stored_df = spark.read.parquet(f"{tmp_path}/products/edition=*/{name}")
        assert set(rows(stored_df, "product_date", "horizon")) == {
            (RUN_DATETIME.date(), 5),
            (other_date, 1),
        }


def test_state_errors_are_area_weighted(spark, odd_data):
    grid = verification.publish_fixed_run(
        spark, odd_data, run_date=RUN_DATETIME.date(), horizons=[2], grid=GRID
    )
    mask = verification.country_grid_mask(spark, odd_data, grid=GRID).select(
        "iy", "ix", "region_id"
    )
    expected = []
    for key, group in (
        grid.join(mask, ["iy", "ix"])
        .toPandas()
        .groupby(["model", "horizon", "region_id"])
    ):
        errors = (group.tmax_error, group.precipitation_error)
        fields = [
            transform(error) for error in errors for transform in (np.positive, np.abs)
        ]
        means = np.average(fields, axis=1, weights=np.cos(np.radians(group.latitude)))
        expected.append(
            (*key, len(group), *(pytest.approx(mean, abs=1e-4) for mean in means))
        )
    assert (
        rows(
            verification.state_surface_errors(spark, odd_data, horizons=[2], grid=GRID)
        )
        == expected
    )


def test_backfill_reprocesses_runs_with_late_reports_and_isolates_settings(
    spark, odd_data, tmp_path
):
    def backfill(data_dir, output_dir=None, horizon=5):
        return surfaces.backfill_error_surfaces(
            spark, data_dir, grid=GRID, horizon=horizon, output=output_dir
        )

    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/out"
    late_rows = [
        row for row in samples.reports() if row[1] and row[1] > date(2024, 5, 29)
    ]
    for schema, records in samples.tables():
        initial_rows = [
            row
            for row in records
            if schema is not schemas.REPORTS_SCHEMA
            or not row[1]
            or row[1] <= date(2024, 5, 29)
        ]
        samples.append_rows(data_dir, schema, initial_rows)
    backfill(data_dir, output_dir)
    samples.append_rows(data_dir, schemas.REPORTS_SCHEMA, late_rows)
    for horizon in (5, 1):
        assert_tables_equal(
            backfill(data_dir, output_dir, horizon), backfill(odd_data, None, horizon)
        )


def test_legends_match_stored_fields(spark, odd_data, tmp_path):
    legends = verification.product_legends(
        spark, odd_data, horizons=[5], grid=GRID, output=str(tmp_path)
    )
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/products/edition=*/legends").select(
            legends.columns
        ),
        legends,
    )
    product_keys = ["model", "variable", "panel"]
    fields = (
        spark.read.parquet(f"{tmp_path}/products/edition=*/fields")
        .toPandas()
        .groupby(product_keys)
    )
    catalog = (
        spark.read.parquet(f"{tmp_path}/products/edition=*/catalog")
        .toPandas()
        .set_index(product_keys)
    )
    assert (
        set(zip(catalog.damping, catalog.west)) == {(1e-9, -101)} and len(catalog) == 12
    )
    for key, bands in legends.toPandas().sort_values("band").groupby(product_keys):
        values = fields.get_group(key).value
        entry = catalog.loc[key]
        is_tmax = key[1] == "tmax"
        limit = 10 if is_tmax else max(round(values.abs().max(), -1), 10)
        error_levels = np.arange(-limit, limit + 1, 1 if is_tmax else 10)
        levels = list(
            error_levels
            if key[2] == "error"
            else TMAX_LEVELS if is_tmax else PRECIPITATION_LEVELS
        )
        assert (
            list(entry.levels)
            == list(bands.lower_level[1:])
            == list(bands.upper_level[:-1])
            == levels
        )
        assert list(bands.n_nodes) == list(
            np.histogram(values, [-np.inf, *levels, np.inf])[0]
        )
        assert set(bands.error_limit.fillna(0)) == {limit if key[2] == "error" else 0}
        unit_and_label = (
            ("C", "Temperature [C]") if is_tmax else ("mm", "Precipitation [mm]")
        )
        assert set(zip(bands.product_name, bands.unit, bands.legend_label)) == {
            (entry.product_name, *unit_and_label)
        }
