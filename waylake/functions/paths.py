"""Expressions for coordinate paths encoded as whitespace-separated ``lon,lat,alt`` triples."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    forall,
    lit,
    regexp_extract_all,
    substring_index,
    transform,
    when,
    zip_with,
)

from waylake.functions import geo
from waylake.functions.columns import ColumnOrName, column

# Possessive quantifiers keep matching linear and avoid stack overflows on long paths.
_NUMBER = r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d{1,2}+)?+"
_PATH = rf"\A\s*+(?:{_NUMBER},{_NUMBER},{_NUMBER}(?:\s++|\z))*+\z"


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null, empty or only whitespace."""
    return column(text).isNull() | ~column(text).rlike(r"\S")


def is_triples(text: ColumnOrName) -> Column:
    """Return true if the entire text consists of zero or more numeric triples."""
    return column(text).rlike(_PATH)


def split_triples(text: ColumnOrName) -> Column:
    """Split a path on whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def triple_position(triple: Column) -> Column:
    """Parse one triple into a position struct, dropping the altitude."""
    longitude = substring_index(triple, ",", 1)
    latitude = substring_index(substring_index(triple, ",", 2), ",", -1)
    return geo.position(latitude.try_cast("double"), longitude.try_cast("double"))


def parse_points(text: ColumnOrName) -> Column:
    """Parse a path into an array of unrounded positions: empty if blank, null if malformed."""
    return when(is_triples(text), transform(split_triples(text), triple_position))


def is_drawable(points: ColumnOrName) -> Column:
    """Return true for a non-empty array of valid positions. Never returns null."""
    all_valid = forall(
        points,
        lambda point: geo.is_valid_position(point["latitude"], point["longitude"]),
    )
    return coalesce((array_size(points) > 0) & all_valid, lit(False))


def map_consecutive_pairs(
    items: ColumnOrName, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each pair of consecutive items in a non-empty array."""
    num_pairs = array_size(items) - 1
    return zip_with(F.slice(items, 1, num_pairs), F.slice(items, 2, num_pairs), func)


def length_km(points: ColumnOrName) -> Column:
    return aggregate(
        map_consecutive_pairs(points, geo.distance_km),
        lit(0.0),
        lambda total, km: total + km,
    )
