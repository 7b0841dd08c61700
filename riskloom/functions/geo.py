"""Distances on the WGS-84 ellipsoid as native Spark expressions.

Both points are turned into Earth-centred Cartesian coordinates on the
ellipsoid; the chord between them is converted to an arc on a sphere of the
mean Earth radius.  For the few-kilometre distances the features test this
agrees with an iterative ellipsoidal geodesic to well under a millimetre, and
unlike haversine it does not drift by metres at 3 km, so no per-row Python
library is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84 semi-major axis (m) and flattening; mean Earth radius (m).
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
MEAN_RADIUS = 6371008.8
_E2 = WGS84_F * (2 - WGS84_F)


def valid_position(lat: Column, lon: Column) -> Column:
    """Known coordinates: present, not the 0 placeholder, and in range."""
    return (lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0)
            & lat.between(-90, 90) & lon.between(-180, 180))


def _ecef(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    phi = F.radians(lat)
    lam = F.radians(lon)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(_E2) * F.pow(F.sin(phi), 2))
    x = n * F.cos(phi) * F.cos(lam)
    y = n * F.cos(phi) * F.sin(lam)
    z = n * F.lit(1 - _E2) * F.sin(phi)
    return x, y, z


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in metres between two positions in degrees."""
    x1, y1, z1 = _ecef(lat1, lon1)
    x2, y2, z2 = _ecef(lat2, lon2)
    chord = F.sqrt(F.pow(x1 - x2, 2) + F.pow(y1 - y2, 2) + F.pow(z1 - z2, 2))
    half = F.least(F.lit(1.0), chord / F.lit(2 * MEAN_RADIUS))
    return F.lit(2 * MEAN_RADIUS) * F.asin(half)


def distance_m_py(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """The same formula in plain Python, for checks."""
    def ecef(lat, lon):
        phi, lam = math.radians(lat), math.radians(lon)
        n = WGS84_A / math.sqrt(1 - _E2 * math.sin(phi) ** 2)
        return (n * math.cos(phi) * math.cos(lam), n * math.cos(phi) * math.sin(lam),
                n * (1 - _E2) * math.sin(phi))
    a, b = ecef(lat1, lon1), ecef(lat2, lon2)
    chord = math.dist(a, b)
    return 2 * MEAN_RADIUS * math.asin(min(1.0, chord / (2 * MEAN_RADIUS)))
