"""Parse and validate region boundaries from GeoJSON features (RFC 7946), one feature per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.functions.geodesy import is_valid_position

# Maps each region column to its source feature property.
REGION_PROPERTIES = {"admin_name": "admin", "region_name": "name", "name_en": "name_en"}

_RINGS_TYPE = "array<array<array<variant>>>"


def parse_features(features_df: DataFrame) -> DataFrame:
    """Add the region columns, `polygons` and a rejection `reason` that is null for accepted features.

    One invalid ring rejects the whole feature, because an incomplete boundary would silently leave
    stations unassigned to any state.
    """
    # The parser stops after the first value. Wrap the text in an array with a sentinel to detect trailing content.
    wrapped_json = F.try_parse_json(F.concat(F.lit("["), "feature_json", F.lit(",0]")))
    parsed_df = features_df.withColumn(
        "parts", wrapped_json.try_cast("array<variant>")
    ).withColumn("feature", F.when(F.size("parts") == 2, F.get("parts", 0)))
    geometry_type = _get_feature_field("geometry.type", "string")
    coordinates = F.when(
        geometry_type == "Polygon",
        F.array(_get_feature_field("geometry.coordinates", _RINGS_TYPE)),
    ).when(
        geometry_type == "MultiPolygon",
        _get_feature_field("geometry.coordinates", f"array<{_RINGS_TYPE}>"),
    )
    polygons = F.transform(
        coordinates,
        lambda rings: F.transform(rings, lambda ring: F.transform(ring, _parse_vertex)),
    )
    regions_df = parsed_df.select(
        *features_df.columns,
        *(
            _get_feature_field(f"properties.{key}", "string").alias(name)
            for name, key in REGION_PROPERTIES.items()
        ),
        polygons.alias("polygons"),
        F.isnull("feature").alias("unreadable"),
    )
    has_rings = (F.size("polygons") > 0) & F.forall(
        "polygons", lambda rings: F.size(rings) > 0
    )
    rejection_reason = (
        F.when(F.col("unreadable"), "not_json")
        .when(~F.coalesce(has_rings, F.lit(False)), "no_polygon")
        .when(F.forall(F.flatten("polygons"), _is_valid_ring), None)
        .otherwise("bad_ring")
    )
    return regions_df.withColumn("reason", rejection_reason).drop("unreadable")


def accepted_regions(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted features in the region table's schema."""
    accepted_df = parsed_df.where(F.isnull("reason"))
    return accepted_df.select(
        F.col("feature_id").alias("region_id"), *REGION_PROPERTIES, "polygons"
    )


def rejected_features(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected features with their raw JSON and rejection `reason`."""
    return parsed_df.where(F.isnotnull("reason")).select(
        "feature_id", "feature_json", "reason"
    )


def _get_feature_field(path: str, data_type: str) -> Column:
    return F.try_variant_get("feature", f"$.{path}", data_type)


def _parse_vertex(position: Column) -> Column:
    lon = _parse_number(F.get(position, 0))
    lat = _parse_number(F.get(position, 1))
    return F.struct(lon.alias("lon"), lat.alias("lat"))


def _parse_number(value: Column) -> Column:
    """Cast a JSON number to double and anything else to null. A plain cast would also accept strings and booleans."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def _is_valid_ring(ring: Column) -> Column:
    is_closed = F.get(ring, 0) == F.get(ring, F.size(ring) - 1)
    in_range = F.forall(ring, lambda vertex: is_valid_position(vertex.lon, vertex.lat))
    return (F.size(ring) >= 4) & is_closed & in_range
