import json

import pytest

from tests.compare import rows
from verigrid import cli
from verigrid.sources.locations import get_table_location


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, conf: spark)


def test_every_job_prints_help(capsys):
    for args in [[], *([name] for name in cli.discover_jobs())]:
        with pytest.raises(SystemExit) as exc_info:
            cli.main([*args, "--help"])
        assert exc_info.value.code == 0 and "usage: verigrid" in capsys.readouterr().out


def test_options_are_passed_to_job_as_typed_values(spark, odd_data, tmp_path):
    options = "--run-date 2024-06-01 --horizons 1 3 --grid=-101,-91,33,41,0.5 --damping 1e-6".split()
    options += ["--country", "USA,US"]
    path_options = [
        "--data",
        odd_data,
        "--output",
        f"{tmp_path}/maps",
        "--save",
        f"{tmp_path}/grid",
    ]
    cli.main(["publish_fixed_run", *options, *path_options])
    assert set(rows(spark.read.parquet(f"{tmp_path}/grid"), "horizon")) == {(1,), (3,)}
    names = rows(
        spark.read.parquet(f"{tmp_path}/maps/products/edition=*/catalog"),
        "product_name",
    )
    assert len(names) == 24 and ("ISD_2024-06-01_US_tmax_0-3",) in names


def test_reads_table_locations_from_json_file(odd_data, tmp_path, capsys):
    sources_path = tmp_path / "sources.json"
    sources_path.write_text(
        json.dumps({"regions": get_table_location(odd_data, "regions")})
    )
    cli.main(["region_bounds", "--data", str(sources_path)])
    assert "Farland" in capsys.readouterr().out
