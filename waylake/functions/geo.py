"""Geospatial expressions for positions, grid cells and great-circle distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asin,
    asinh,
    atan2,
    coalesce,
    col,
    cos,
    floor,
    get,
    least,
    lit,
    nanvl,
    pmod,
    radians,
    sin,
    sqrt,
    struct,
    substring_index,
    tan,
    when,
)

from waylake.functions.columns import ColumnOrName, column

EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_KM * 1000)

# Cells per degree: weather and dashboard areas are about 11 km wide, street cells about 1.1 km.
AREA_GRID = 10
STREET_GRID = 100

CELL_KEYS = ("cell_lat", "cell_lon")

# Direction labels used in events, in clockwise order.
COMPASS_DIRECTIONS = [
    "North",
    "North-East",
    "East",
    "South-East",
    "South",
    "South-West",
    "West",
    "North-West",
]

_SPACE = r"[ \t\r\n]*+"
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_PAIR = _SPACE.join([r"\A", r"\[", _NUMBER, ",", _NUMBER, r"\]", r"\z"])


def position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    return struct(
        column(latitude).alias("latitude"), column(longitude).alias("longitude")
    )


def is_valid_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return true if latitude is in [-90, 90] and longitude in [-180, 180]. Never returns null."""
    return coalesce((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), lit(False))


def is_position_array(coords: ColumnOrName) -> Column:
    """Return true if the array is exactly one valid ``[latitude, longitude]`` pair."""
    return is_valid_position(get(coords, 0), get(coords, 1)) & (array_size(coords) == 2)


def parse_position(text: ColumnOrName) -> Column:
    """Read JSON text like ``[36.55,-81.8]``; null unless it is an array of two numbers."""
    latitude = substring_index(substring_index(text, ",", 1), "[", -1)
    longitude = substring_index(substring_index(text, ",", -1), "]", 1)
    pair = position(latitude.try_cast("double"), longitude.try_cast("double"))
    return when(column(text).rlike(_PAIR), pair)


def cell_index(degrees: ColumnOrName, cells_per_degree: float) -> Column:
    return floor(column(degrees) * cells_per_degree).cast("int")


def cell_columns(
    cells_per_degree: float,
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
) -> list[Column]:
    """Return a position's ``cell_lat`` and ``cell_lon`` at the given grid resolution."""
    return [
        cell_index(latitude, cells_per_degree).alias("cell_lat"),
        cell_index(longitude, cells_per_degree).alias("cell_lon"),
    ]


def distance_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the great-circle distance between two ``(latitude, longitude)`` structs."""
    start, end = column(start), column(end)

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(end[axis] - start[axis]) / 2), 2)

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_angle = asin(
        sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    )
    # For antipodal points, rounding error can push the sine above 1, making asin return NaN.
    return nanvl(half_angle, lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def bearing(start: Column, end: Column) -> Column:
    """Return the initial bearing from ``start`` to ``end``, in degrees clockwise from north."""
    start_lat = radians(start["latitude"])
    end_lat = radians(end["latitude"])
    delta_lon = radians(end["longitude"] - start["longitude"])
    east = cos(end_lat) * sin(delta_lon)
    north = cos(start_lat) * sin(end_lat) - sin(start_lat) * cos(end_lat) * cos(
        delta_lon
    )
    return pmod(F.degrees(atan2(east, north)), lit(360))


def compass_direction(degrees: ColumnOrName) -> Column:
    """Map a bearing to the nearest of the eight compass directions."""
    sector = floor(column(degrees) * len(COMPASS_DIRECTIONS) / 360 + 0.5) % len(
        COMPASS_DIRECTIONS
    )
    return get(lit(COMPASS_DIRECTIONS), sector.cast("int"))


def mercator_tile(zoom: int) -> list[Column]:
    """Return ``tile_x`` and ``tile_y`` of the Web Mercator tile containing a row's position."""
    tiles_per_axis = 2**zoom
    x = floor((col("longitude") + 180) * tiles_per_axis / 360)
    y = floor((1 - asinh(tan(radians("latitude"))) / math.pi) * tiles_per_axis / 2)
    return [
        least(x, lit(tiles_per_axis - 1)).cast("int").alias("tile_x"),
        y.cast("int").alias("tile_y"),
    ]
