"""Helpers for postal regions, route keys and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Two-digit codes cap region cardinality at 100, regardless of data volume.
REGION_DIGITS = 2


def region_of(prefix: Column) -> Column:
    """Extract the region code from a zero-padded postal prefix."""
    return F.substring(prefix, 1, REGION_DIGITS)


def route_key(origin: Column, destination: Column) -> Column:
    """Build a route key, such as ``04_31``."""
    return F.concat(origin, F.lit("_"), destination)


def is_route_key(key: Column) -> Column:
    return key.rlike(rf"^[0-9]{{{REGION_DIGITS}}}_[0-9]{{{REGION_DIGITS}}}\z")


def origin_of(key: Column) -> Column:
    """Return the part of a route key before the first underscore, or the whole key if it has none."""
    return F.substring_index(key, "_", 1)


def destination_of(key: Column) -> Column:
    """Return the part of a route key after the last underscore, or the whole key if it has none."""
    return F.substring_index(key, "_", -1)


def haversine_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two ``(lat, lng)`` structs in degrees, or null if either is null."""

    def haversine(field: str) -> Column:
        return F.pow(F.sin(F.radians(end[field] - start[field]) / 2), 2)

    hav_angle = haversine("lat") + F.cos(F.radians(start["lat"])) * F.cos(
        F.radians(end["lat"])
    ) * haversine("lng")
    # Clamp to [0, 1], since rounding error can push the value outside the domain of sqrt or asin.
    angle = 2 * F.asin(F.sqrt(F.greatest(F.least(hav_angle, F.lit(1.0)), F.lit(0.0))))
    return F.when(start.isNotNull() & end.isNotNull(), EARTH_RADIUS_KM * angle)
