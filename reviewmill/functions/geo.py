"""Distance and coordinate expressions for a spherical Earth model.

Spatial searches use points on the unit sphere, where Euclidean distance increases monotonically with great-circle
distance and neither the poles nor the antimeridian need special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, expr, least, lit, sqrt

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Allows for floating-point error when pruning candidates by Euclidean distance. Well under a millimetre.
TOLERANCE = 1e-12


def has_valid_coordinates() -> Column:
    """Check whether `latitude` is in [-90, 90] and `longitude` is in [-180, 180]."""
    return expr("abs(latitude) <= 90 AND abs(longitude) <= 180")


def distance_km(
    from_latitude: str, from_longitude: str, to_latitude: str, to_longitude: str
) -> Column:
    """Compute the great-circle (haversine) distance from four coordinate columns. Assumes valid coordinates."""
    haversine = expr(
        f"pow(sin(radians({to_latitude} - {from_latitude}) / 2), 2)"
        f" + cos(radians({from_latitude})) * cos(radians({to_latitude}))"
        f" * pow(sin(radians({to_longitude} - {from_longitude}) / 2), 2)"
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def unit_vector() -> dict[str, Column]:
    """Convert `latitude` and `longitude` to Cartesian coordinates on the unit sphere, keyed by axis."""
    return {
        "x": expr("cos(radians(latitude)) * cos(radians(longitude))"),
        "y": expr("cos(radians(latitude)) * sin(radians(longitude))"),
        "z": expr("sin(radians(latitude))"),
    }


def chord_length(km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def vector_length(component_template: str) -> Column:
    """Compute a vector's Euclidean norm from a SQL template for one component, with an `{axis}` placeholder."""
    squares = (
        f"({component_template}) * ({component_template})".format(axis=axis)
        for axis in AXES
    )
    return expr(f"sqrt({' + '.join(squares)})")


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group's points: `min_x`, `max_x` and so on."""
    return [
        expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in AXES
        for bound in ("min", "max")
    ]
