"""Jobs that process the station registry and region boundaries."""

from pyspark.sql import DataFrame, SparkSession

from verigrid.operators import neighbours, regions, registry
from verigrid.operators.colocation import group_colocated_stations
from verigrid.operators.observations import count_reports
from verigrid.plans.workspace import Inputs, OutputTables
from verigrid.runtime import materialize, releasing_stages, spread
from verigrid.sources import geojson, schemas, station_csv
from verigrid.sources.locations import DataSource


def load_station_registry(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return one padded ID and one valid position, labelled EPSG:4326, per registered station."""
    return Inputs(spark, data).positions


def load_station_csv(
    spark: SparkSession,
    data: DataSource,
    *,
    station_files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the registry's CSV export into the `station_export` and `refused_lines` tables."""
    accepted, rejected = station_csv.parse_lines(
        Inputs(spark, data).station_lines(station_files)
    )
    return OutputTables(spark, output).publish(
        station_export=accepted, refused_lines=rejected
    )[0]


def station_registry_merge(
    spark: SparkSession,
    data: DataSource,
    *,
    station_files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge the CSV export into the `registry` table and report new and moved stations.

    The first merge is seeded from the station table. Invalid lines are written to `refused_lines`.
    """
    inputs = Inputs(spark, data)
    outputs = OutputTables(spark, output)
    accepted, rejected = station_csv.parse_lines(inputs.station_lines(station_files))
    registry_table = outputs.table("registry")
    existing = registry_table.read() if registry_table.exists() else inputs.positions
    merged = registry.merge_registries(existing, registry.station_positions(accepted))
    outputs.publish(refused_lines=rejected)
    return registry_table.replace(merged)


def load_region_features(
    spark: SparkSession, data: DataSource, *, output: str | None = None
) -> DataFrame:
    """Validate incoming GeoJSON boundaries and write the `regions` and `refused_features` tables.

    Returns the vertices of the accepted features.
    """
    features = spread(
        Inputs(spark, data).read(schemas.REGION_FEATURES_SCHEMA), "feature_id"
    )
    parsed = materialize(geojson.parse_features(features))
    accepted, _ = OutputTables(spark, output).publish(
        regions=geojson.accepted_regions(parsed),
        refused_features=geojson.rejected_features(parsed),
    )
    vertices = regions.explode_vertices(
        accepted.withColumnRenamed("region_id", "feature_id")
    )
    return vertices.select(
        *vertices.drop(*geojson.REGION_PROPERTIES).columns, *geojson.REGION_PROPERTIES
    )


def region_bounds(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each country's bounding box, used as its map extent."""
    return regions.country_bounds(Inputs(spark, data).read(schemas.REGIONS_SCHEMA))


def stations_in_states(spark: SparkSession, data: DataSource) -> DataFrame:
    """Join registered stations to their containing states. A station on a border matches neither state."""
    station_states = Inputs(spark, data).station_states()
    return station_states.select(
        "station", "region_id", "longitude", "latitude", "region_name", "state"
    )


@releasing_stages
def nearest_state_for_outside_stations(
    spark: SparkSession, data: DataSource
) -> DataFrame:
    """Find the nearest state for stations outside all states, to recover coastal and border stations."""
    inputs = Inputs(spark, data)
    unmatched_stations = inputs.positions.join(inputs.located(), "station", "left_anti")
    return neighbours.find_nearest_region(unmatched_stations, inputs.states)


def station_exclusion_report(spark: SparkSession, data: DataSource) -> DataFrame:
    """Report why each known station is included in or excluded from verification."""
    inputs = Inputs(spark, data)
    raw_stations = inputs.read(schemas.STATIONS_SCHEMA)
    report_counts = count_reports(inputs.reports)
    return registry.exclusion_report(
        raw_stations, inputs.positions, inputs.located(), report_counts
    )


@releasing_stages
def nearest_stations(spark: SparkSession, data: DataSource, *, k: int = 5) -> DataFrame:
    """Find each station's `k` nearest neighbours by great-circle distance."""
    return neighbours.station_neighbours(Inputs(spark, data).positions, k)


@releasing_stages
def neighbour_check(
    spark: SparkSession,
    data: DataSource,
    *,
    k: int = 5,
    least_neighbours: int = 3,
    tolerance: float = 10.0,
) -> DataFrame:
    """Flag daily maxima that are outliers relative to nearby stations and would distort the surfaces."""
    inputs = Inputs(spark, data)
    return neighbours.find_neighbour_outliers(
        inputs.days,
        inputs.positions,
        k=k,
        least_neighbours=least_neighbours,
        tolerance=tolerance,
    )


@releasing_stages
def colocated_station_groups(
    spark: SparkSession, data: DataSource, *, metres: float = 2000.0
) -> DataFrame:
    """Group co-located station IDs, which overweight their site in scores and surfaces."""
    return group_colocated_stations(Inputs(spark, data).positions, metres)
