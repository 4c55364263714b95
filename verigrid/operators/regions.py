"""Region polygons: their vertices, edges and bounds, and the point-in-polygon join.

Longitude and latitude are treated as planar coordinates, with no wrapping at the antimeridian.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verigrid.functions.values import ColumnOrName, clamp

# The point-in-polygon index splits regions into latitude strips, and strips into cells.
_STRIP_DEGREES = 0.25
_CELL_DEGREES = 4.0

# Orientation test against a northward edge e. The cross product is positive west of e and zero if collinear.
_CROSS_PRODUCT_SQL = (
    "(e.x2 - e.x1) * (latitude - e.y1) - (longitude - e.x1) * (e.y2 - e.y1)"
)
_CROSSES_EDGE_SQL = f"e.y1 <= latitude AND latitude < e.y2 AND {_CROSS_PRODUCT_SQL} > 0"
_ON_EDGE_SQL = (
    f"e.y1 <= latitude AND latitude <= e.y2 AND {_CROSS_PRODUCT_SQL} = 0"
    " AND least(e.x1, e.x2) <= longitude AND longitude <= greatest(e.x1, e.x2)"
)


def filter_regions_by_country(regions: DataFrame, country: str) -> DataFrame:
    """Return the regions whose country name matches `country` exactly."""
    return regions.where(F.col("admin_name") == country)


def explode_vertices(regions: DataFrame) -> DataFrame:
    """Return one row per vertex, with zero-based polygon, ring and vertex indices."""
    passthrough_cols = [name for name in regions.columns if name != "polygons"]
    return (
        regions.select(
            *passthrough_cols, F.posexplode("polygons").alias("polygon_no", "rings")
        )
        .select("*", F.posexplode("rings").alias("ring_no", "ring"))
        .select("*", F.posexplode("ring").alias("vertex_no", "vertex"))
        .select(
            *passthrough_cols,
            "polygon_no",
            "ring_no",
            "vertex_no",
            "vertex.lon",
            "vertex.lat",
        )
    )


def country_bounds(regions: DataFrame) -> DataFrame:
    """Return each country's region count and bounding box. The box is null if there are no vertices."""
    rings = F.flatten(F.array_compact("polygons"))
    vertices = regions.where(F.isnotnull("admin_name")).select(
        "admin_name",
        F.posexplode_outer(F.flatten(F.array_compact(rings))).alias("place", "vertex"),
    )
    lon, lat = (
        F.nanvl(F.col(name), F.lit(None)) for name in ("vertex.lon", "vertex.lat")
    )
    return vertices.groupBy("admin_name").agg(
        F.count_if(F.zeroifnull("place") == 0).alias("n_regions"),
        F.min(lon).alias("west"),
        F.min(lat).alias("south"),
        F.max(lon).alias("east"),
        F.max(lat).alias("north"),
    )


def edges(regions: DataFrame) -> DataFrame:
    """Return the edges of every ring, treated as closed, oriented northward from (x1, y1) to (x2, y2).

    Vertices without two finite coordinates are skipped. The consistent orientation ensures that
    adjacent regions use identical floating-point arithmetic on their shared border.
    """
    return (
        regions.selectExpr("region_id", "explode(polygons) AS rings")
        .selectExpr("region_id", "explode(rings) AS ring")
        .selectExpr(
            "region_id",
            "filter(ring, v -> abs(v.lon) + abs(v.lat) < double('inf')) AS a",
        )
        .selectExpr(
            "region_id", "a", "concat(slice(a, 2, size(a)), slice(a, 1, 1)) AS b"
        )
        .selectExpr("region_id", "inline(arrays_zip(a, b))")
        .selectExpr(
            "region_id",
            "IF(a.lat <= b.lat, a, b) AS a",
            "IF(a.lat <= b.lat, b, a) AS b",
        )
        .selectExpr(
            "region_id", "a.lon AS x1", "a.lat AS y1", "b.lon AS x2", "b.lat AS y2"
        )
    )


def join_regions(
    points: DataFrame, regions: DataFrame, *, keep_borders: bool
) -> DataFrame:
    """Join each point to every region that contains it, adding `region_id`.

    Uses ray casting: a point is inside if an eastward ray crosses an odd number of edges, which handles
    holes and islands. Without `keep_borders`, a point on an edge is outside. With it, the point is treated
    as if shifted east and slightly north, so it is assigned to exactly one of two adjacent regions.

    This is an equi-join on a small grid cell; a point is tested only against the edges that cross
    its latitude strip in the regions that overlap its cell.
    """
    is_inside = f"longitude BETWEEN west AND east AND size(filter(edges, e -> {_CROSSES_EDGE_SQL})) % 2 = 1"
    if not keep_borders:
        is_inside += f" AND NOT exists(edges, e -> {_ON_EDGE_SQL})"
    keyed_points = points.withColumns(
        {"strip": _latitude_strip("latitude"), "cell": _longitude_cell("longitude")}
    )
    matches = keyed_points.join(_build_strip_index(regions), ["strip", "cell"]).where(
        is_inside
    )
    return matches.select(*points.columns, "region_id")


def _build_strip_index(regions: DataFrame) -> DataFrame:
    """Group each region's edges by strip, with one row for every cell that the strip spans.

    Each edge list is a subset of one region's boundary, so its size is bounded by that of the source row.
    """
    return (
        edges(regions)
        .withColumn(
            "strip", F.explode(F.sequence(_latitude_strip("y1"), _latitude_strip("y2")))
        )
        .groupBy("region_id", "strip")
        .agg(
            F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
            F.min(F.least("x1", "x2")).alias("west"),
            F.max(F.greatest("x1", "x2")).alias("east"),
        )
        .withColumn(
            "cell",
            F.explode(F.sequence(_longitude_cell("west"), _longitude_cell("east"))),
        )
    )


def _latitude_strip(latitude: ColumnOrName) -> Column:
    return F.floor(clamp(latitude, -90, 90) / _STRIP_DEGREES).cast("int")


def _longitude_cell(longitude: ColumnOrName) -> Column:
    return F.floor(clamp(longitude, -180, 180) / _CELL_DEGREES).cast("int")
