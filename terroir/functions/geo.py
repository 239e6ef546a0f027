"""Great-circle distance and Web Mercator pixel coordinates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from terroir.functions.numeric import col

EARTH_RADIUS_KM = 6371.0


def distance_km(lat1, lon1, lat2, lon2) -> Column:
    """Distance over the sphere, from the straight line between the two points' unit vectors."""

    def unit(lat, lon) -> tuple[Column, ...]:
        up, east = F.radians(col(lat)), F.radians(col(lon))
        return F.cos(up) * F.cos(east), F.cos(up) * F.sin(east), F.sin(up)

    chord = F.sqrt(sum((a - b) * (a - b) for a, b in zip(unit(lat1, lon1), unit(lat2, lon2))))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), chord / 2))


def mercator_x(lon, zoom: int) -> Column:
    scale = 256.0 * (2 ** zoom)
    return (col(lon) + 180.0) / 360.0 * scale


def mercator_y(lat, zoom: int) -> Column:
    scale = 256.0 * (2 ** zoom)
    phi = F.radians(col(lat))
    return (F.lit(0.5) - F.ln(F.tan(F.lit(math.pi / 4) + phi / 2)) / F.lit(2 * math.pi)) * scale


def mercator_x_value(lon: float, zoom: int) -> float:
    return (lon + 180.0) / 360.0 * 256.0 * (2 ** zoom)


def mercator_y_value(lat: float, zoom: int) -> float:
    phi = math.radians(lat)
    return (0.5 - math.log(math.tan(math.pi / 4 + phi / 2)) / (2 * math.pi)) * 256.0 * (2 ** zoom)
