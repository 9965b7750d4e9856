"""Positions and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def position_km(lat: Column | str, lon: Column | str) -> Column:
    """Convert to a geocentric (x, y, z) struct, continuous across the poles and antimeridian."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_KM
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )


def chord_km(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two positions (monotonic in great-circle distance)."""
    x, y, z = ((a[axis] - b[axis]) ** 2 for axis in AXES)
    return F.sqrt(x + y + z)


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two positions."""
    diameter = 2 * EARTH_RADIUS_KM
    return F.asin(F.least(chord_km(a, b) / diameter, F.lit(1.0))) * diameter


def bounding_box(position: Column) -> Column:
    """Aggregate positions into an axis-aligned bounding box with corners `low` and `high`."""
    low, high = (
        F.struct(*(agg(position[a]).alias(a) for a in AXES)) for agg in (F.min, F.max)
    )
    return F.struct(low.alias("low"), high.alias("high"))


def box_distance_km(a: Column, b: Column) -> Column:
    """Return the distance between two boxes, a lower bound on the distance between their points."""
    x, y, z = (
        F.greatest(a["low"][i] - b["high"][i], b["low"][i] - a["high"][i], F.lit(0.0))
        ** 2
        for i in AXES
    )
    return F.sqrt(x + y + z)


def z_order(lat: str, lon: str, bits: int = 16) -> Column:
    """Return a location's Z-order (Morton) code. Close codes usually mean nearby locations."""
    row, column = (F.floor(F.pmod(name, 360) / 360 * 2**bits) for name in (lat, lon))

    def interleave_bits(acc: Column, bit: Column) -> Column:
        return acc * 4 + F.bit_get(row, bit) * 2 + F.bit_get(column, bit)

    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), F.lit(0).cast("long"), interleave_bits
    )
