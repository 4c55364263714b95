"""Small sample tables covering edge cases. All stations, locations and readings are synthetic."""

import json
import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from verigrid.operators.grid import Grid
from verigrid.settings import COUNTRY
from verigrid.sources import schemas

RUN_DATETIME = datetime(2024, 5, 27)
GRID = Grid(west=-101, east=-91, south=33, north=41, spacing=0.25)

_VERTEX_TYPE = pa.struct([("lon", pa.float64()), ("lat", pa.float64())])
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.REGIONS_SCHEMA.columns["polygons"]: pa.list_(
        pa.list_(pa.list_(_VERTEX_TYPE))
    ),
}


def make_arrow_table(
    table_schema: schemas.TableSchema, rows: Sequence[tuple]
) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in table_schema.columns.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def append_rows(
    data_dir: Path | str, table_schema: schemas.TableSchema, rows: Sequence[tuple]
) -> Path:
    """Write rows to a new Parquet part file in the table's directory and return its path."""
    table_dir = Path(data_dir) / f"{table_schema.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table_schema, rows), part_file)
    return part_file


def make_report(
    report_id, day, station="00000000001", tmax=86.0, tmin=50.0, rain=0.5, delivery="d"
) -> tuple:
    return report_id, day, delivery, rain, station, tmax, tmin


def make_box_ring(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def make_regions() -> list[tuple]:
    multipolygon_with_hole = [
        [make_box_ring(-100, 34, -96, 38), make_box_ring(-99, 35, -98, 36)],
        [make_box_ring(-100, 39, -99, 40)],
    ]
    open_clockwise_ring = [
        (-96, 34),
        None,
        (-96, 38),
        (nan, 1),
        (-92, 38),
        (None, 2),
        (-94, 34),
    ]
    return [
        (1, COUNTRY.name, "Westmark", "Westmark", multipolygon_with_hole),
        (2, COUNTRY.name, "Østmark", None, [[open_clockwise_ring], None, [None, []]]),
        (3, COUNTRY.name, "Overlap", "Westmark", [[make_box_ring(-97, 37, -95, 39)]]),
        (4, COUNTRY.name, "Shapeless", "Shapeless", None),
        (5, "USA", "Misspelt", "Misspelt", [[make_box_ring(-98, 34, -90, 37)]]),
        (6, None, "Nowhere", "Nowhere", [[make_box_ring(0, 0, 1, 1)]]),
        (
            7,
            "Farland",
            "Dateline",
            "Dateline",
            [[make_box_ring(179, 50, 180, 51)], [make_box_ring(-180, 50, -179, 51)]],
        ),
        (8, "Emptyland", "Empty", "Empty", []),
    ]


def stations() -> list[tuple]:
    rng = random.Random(1)
    random_stations = [
        (f"{i:011d}", round(rng.uniform(-100, -93), 4), round(rng.uniform(34, 38), 4))
        for i in range(1, 21)
    ]
    colocated_stations = [(f"A000000000{i}", -97.3, 34.6) for i in range(9)]
    collinear_stations = [(f"B000000000{i}", -95.5, 35 + i / 64) for i in range(6)]
    edge_cases = [
        ("101", -96.0, 35.5),
        ("102", -98.5, 35.5),
        ("103", -99.5, 39.5),
        ("104", -96.5, 37.5),
        ("105", -99.0, 37.0),
        ("106", -93.0, 36.0),
        ("-107", -97.5, 36.5),
        ("108", -97.0, 36.0),
        ("00000000108", -97.25, 36.0),
        ("108", -97.0, 36.0),
        ("109", 0.0, 0.0),
        ("110", -0.0, 0.0),
        ("111", nan, 35.0),
        ("112", None, None),
        ("113", 263.0, 35.0),
        ("114", 179.999, 50.5),
        ("115", -179.999, 50.5),
        ("116", 10.0, 90.0),
        ("117", -170.0, 89.999),
        ("123456789012", -94.5, 36.25),
        ("", -94.25, 37.25),
        (None, -97.0, 35.0),
    ]
    return random_stations + colocated_stations + collinear_stations + edge_cases


def station_lines() -> list[tuple]:
    relocated = [
        f'{station_id},"Site, ""{station_id}""", {lat} ,{lon + 0.01},1e2'
        for station_id, lon, lat in stations()[:8]
    ]
    unchanged = [
        f"{station_id},,{lat},{lon},NULL" for station_id, lon, lat in stations()[8:24]
    ]
    # Synthetic CSV lines, deliberately corrupted for the tests.
    edge_cases = [
        "STATION,NAME,LATITUDE,LONGITUDE,ELEVATION",
        '"STATION","NAME","LATITUDE","LONGITUDE","ELEVATION"',
        "",
        '"900","Çañon",+.365e2,-97.,',
        "900,Twice,36.25,-97,5",
        '901,"Cut off',
        '902,In"side,36,-97,1',
        '903,"Trailing" text,36,-97,1',
        "904,Too few,36,-97",
        "905,Too,many,36,-97,1",
        ",No id,36,-97,1",
        "906,Compass,36N,97W,1",
        "907,Too far,90.5,-97,1",
        "908,Not a number,NaN,-97,1",
        "909,Suffix,36d,-97f,1",
    ]
    return [("export.csv", line) for line in edge_cases + relocated + unchanged]


def reports() -> list[tuple]:
    rng = random.Random(2)
    station_ids = [
        station_id for station_id, _, _ in stations() if station_id != "00000000020"
    ] + ["1", "777", "00000000002 "]
    days = [
        date(year, 5, 24) + timedelta(days=n)
        for year in (2022, 2023, 2024)
        for n in range(21)
    ]
    days += [
        None,
        date(1970, 1, 1),
        date(1969, 12, 31),
        date(2020, 12, 31),
        date(2024, 2, 29),
    ]

    def maybe_corrupt(value: float, sentinel: float) -> float | None:
        return (
            value
            if rng.random() > 0.06
            else rng.choice([None, nan, inf, -inf, sentinel])
        )

    rows = []
    for day in days:
        for station_id in station_ids:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                delay = timedelta(days=rng.choice([1] * 12 + [4, 40]))
                delivery = (
                    None
                    if rng.random() < 0.02
                    else str((day or RUN_DATETIME.date()) + delay)
                )
                tmax = maybe_corrupt(round(rng.gauss(80, 9), 1), 9999.9)
                rain = maybe_corrupt(
                    rng.choice([0.0, -0.01, round(rng.expovariate(3), 2)]), 99.9
                )
                tmin = maybe_corrupt(round(rng.gauss(60, 5), 1), 9999.9)
                rows.append(
                    make_report(len(rows), day, station_id, tmax, tmin, rain, delivery)
                )
    corrections = [(*row[:2], "2024-06-12", 1.25, *row[4:]) for row in rows[::50]]
    mistyped_year_rows = [
        make_report(-year, date(year, 6, 1), delivery="2024-06-12")
        for year in (24, 224, 1024)
    ]
    return rows + rows[::40] + corrections + mistyped_year_rows


def make_replica_rows() -> list[tuple]:
    loaded_rows = [
        row for row in reports()[:-30:2] if row[1] is None or row[1] <= date(2024, 6, 4)
    ]
    loaded_rows.append(make_report(10**9, date(2024, 6, 1)))
    loaded_at = datetime(2024, 6, 5, 3, tzinfo=UTC)
    reloaded_rows = [(*row, loaded_at + timedelta(hours=1)) for row in loaded_rows[::7]]
    return [(*row, loaded_at) for row in loaded_rows] + reloaded_rows


def make_legacy_reports() -> list[tuple]:
    dates = [
        "2020-12-31",
        "2020-02-29",
        "2021-02-29",
        "2020-1-5",
        "2020-01-05 ",
        "20200105",
        "",
        None,
    ]
    return [
        (station_id, day, nan, 9999.9, 0.1)
        for station_id in ("1", "2", "3", "3", "555", None)
        for day in dates
    ]


def forecasts(model: str) -> list[tuple]:
    rng = random.Random(model)
    run_datetimes = [
        datetime(2024, 6, 11) - timedelta(days=age)
        for age in (1, 2, 3, 5, 7, 10, 14, 15)
    ]
    latitudes = [34.5, 36, 38, 39]
    longitudes = [-100, -98, -97, -96, -94.5]
    if model == "GFS":
        run_datetimes.append(RUN_DATETIME + timedelta(hours=12))
    else:
        latitudes = [35, 37, 39]
        longitudes = [-99, -97, -95, -93]

    def maybe_corrupt(value: float) -> float | None:
        return round(value, 2) if rng.random() > 0.08 else rng.choice([None, nan, inf])

    rows = []
    for run_datetime in run_datetimes:
        for lead_days in range(7):
            for latitude in latitudes[:: 2 if run_datetime.day == 8 else 1]:
                for longitude in longitudes:
                    cell_key = (
                        run_datetime,
                        run_datetime.date() + timedelta(days=lead_days),
                        latitude,
                        longitude,
                    )
                    values = (
                        rng.uniform(-0.1, 18),
                        rng.gauss(288, 3),
                        rng.gauss(300, 4),
                    )
                    unit = (
                        []
                        if model == "GFS"
                        else [rng.choice([1.0] * 8 + [2.0, None, nan])]
                    )
                    if rng.random() > 0.1:
                        rows.append((*cell_key, *map(maybe_corrupt, values), *unit))
    return rows + rows[::30]


def make_region_features() -> list[tuple]:
    def make_feature(geometry_type: str, coordinates: list, **properties: str) -> str:
        geometry = {"coordinates": coordinates, "type": geometry_type}
        return json.dumps(
            {"geometry": geometry, "properties": properties, "type": "Feature"}
        )

    ring = make_box_ring(0, 0, 1.5, 1e-7)
    geojson_strings = [
        make_feature(
            "Polygon", [ring], admin="Farland", name="Çañon ʻA", name_en="Canyon"
        ),
        make_feature(
            "MultiPolygon",
            [[make_box_ring(-180, -90, 180, 90), ring], [[(*p, 12) for p in ring]]],
        ),
        make_feature("Polygon", [ring[:-1]]),
        make_feature("Polygon", [[ring[0], ring[1], ring[0]]]),
        make_feature("Polygon", [make_box_ring(0, 0, 181, 1)]),
        make_feature("MultiPolygon", [[ring], []]),
        make_feature("MultiPolygon", [ring]),
        make_feature("Polygon", []),
        make_feature("Point", [1, 2]),
        make_feature("Polygon", [[(0, 0), (1,), (1, 1), (0, 0)]]),
        make_feature("Polygon", [ring])[:-9],
        make_feature("Polygon", [ring]) + " trailing",
        '{"type": "Feature", "geometry": null}',
        None,
    ]
    return list(enumerate(geojson_strings))


def tables() -> list[tuple[schemas.TableSchema, list[tuple]]]:
    return [
        (schemas.REPORTS_SCHEMA, reports()),
        (schemas.REPLICA_SCHEMA, make_replica_rows()),
        (schemas.LEGACY_REPORTS_SCHEMA, make_legacy_reports()),
        (schemas.STATIONS_SCHEMA, stations()),
        (schemas.STATION_LINES_SCHEMA, station_lines()),
        (schemas.GFS, forecasts("GFS")),
        (schemas.ECMWF, forecasts("ECMWF")),
        (schemas.REGIONS_SCHEMA, make_regions()),
        (schemas.REGION_FEATURES_SCHEMA, make_region_features()),
    ]
