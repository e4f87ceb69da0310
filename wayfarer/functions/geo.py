"""Great-circle geometry as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for every distance.
EARTH_RADIUS_KM = 6371.0
# Longest possible great-circle distance, half the circumference.
MAX_DISTANCE_KM = math.pi * EARTH_RADIUS_KM


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_point(lat: str | Column = "lat", lon: str | Column = "lon") -> Column:
    """True when both coordinates are present, not NaN and within range.

    Latitude must lie in [-90, 90] and longitude in [-180, 180]. The result is
    never NULL, so it can be used directly in filters and CASE branches.
    """
    la, lo = _col(lat), _col(lon)
    ok = (
        la.isNotNull()
        & lo.isNotNull()
        & ~F.isnan(la)
        & ~F.isnan(lo)
        & la.between(-90.0, 90.0)
        & lo.between(-180.0, 180.0)
    )
    return F.coalesce(ok, F.lit(False))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km on a sphere of radius 6371.

    Degrees are converted to radians before differences are taken. The
    haversine term is clamped at 1 with ``when`` (not ``least``, which would
    turn a NULL term into 1) so rounding near antipodes cannot push ``asin``
    out of its domain.
    """
    p1, l1 = F.radians(_col(lat1)), F.radians(_col(lon1))
    p2, l2 = F.radians(_col(lat2)), F.radians(_col(lon2))
    s_lat, s_lon = F.sin((p2 - p1) / 2), F.sin((l2 - l1) / 2)
    a = s_lat * s_lat + F.cos(p1) * F.cos(p2) * (s_lon * s_lon)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.asin(F.sqrt(a)) * (2 * EARTH_RADIUS_KM)
