"""Projection and distances for WGS 84 longitudes and latitudes, given in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from verigrid.functions.values import ColumnOrName, clamp, column, square

CRS = "EPSG:4326"

# WGS 84 ellipsoid parameters.
SEMI_MAJOR_AXIS_M = 6378137.0
FLATTENING = 1 / 298.257223563
ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))

# Spherical Earth radius used for distances between stations.
EARTH_RADIUS_M = 6371000.0


def is_valid_position(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Return whether both coordinates are in range (false for NaN)."""
    return column(longitude).between(-180, 180) & column(latitude).between(-90, 90)


def mercator_scale(lat_ts: ColumnOrName) -> Column:
    """Return the Mercator scale factor for the latitude of true scale `lat_ts`."""
    lat_rad = F.radians(lat_ts)
    return F.cos(lat_rad) / F.sqrt(1 - square(ECCENTRICITY * F.sin(lat_rad)))


def mercator(
    longitude: ColumnOrName, latitude: ColumnOrName, scale: Column | float = 1.0
) -> tuple[Column, Column]:
    """Project to ellipsoidal Mercator x and y in metres (Snyder 1987, Map Projections: A Working Manual)."""
    lat_rad = F.radians(latitude)
    isometric_lat = F.asinh(F.tan(lat_rad)) - ECCENTRICITY * F.atanh(
        ECCENTRICITY * F.sin(lat_rad)
    )
    radius = scale * SEMI_MAJOR_AXIS_M
    return F.radians(longitude) * radius, isometric_lat * radius


def unit_vector(
    longitude: ColumnOrName, latitude: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Convert a position to a 3D unit vector, which avoids special cases at the poles and the antimeridian."""
    lon_rad = F.radians(longitude)
    lat_rad = F.radians(latitude)
    return (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )


def chord_to_metres(chord: ColumnOrName) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in metres."""
    return F.asin(F.least(column(chord) / 2, F.lit(1.0))) * (2 * EARTH_RADIUS_M)


def metres_to_chord(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(min(metres / (2 * EARTH_RADIUS_M), math.pi / 2))


def area_weight(latitude: ColumnOrName = "latitude") -> Column:
    """Return the relative area of a cell in a regular longitude-latitude grid."""
    return F.cos(F.radians(latitude))


def segment_distance(
    x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column
) -> Column:
    """Return the Euclidean distance from (x, y) to a line segment, which may have zero length."""
    dx, dy = x2 - x1, y2 - y1
    fraction = clamp(
        F.try_divide((x - x1) * dx + (y - y1) * dy, dx * dx + dy * dy), 0, 1
    )
    return F.sqrt(square(x - x1 - fraction * dx) + square(y - y1 - fraction * dy))
