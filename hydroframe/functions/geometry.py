"""Planar geometry on outline rings, as array expressions evaluated in the JVM.

Outlines are ``rings array<array<struct<x double, y double>>>``: x is longitude
and y latitude in degrees, every ring closed (first vertex repeated last),
outer rings counter-clockwise and holes clockwise. Work stays inside one row,
so an outline is never exploded to compute its area or centroid.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SEGMENT_TYPE = "array<struct<x1:double,y1:double,x2:double,y2:double>>"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ring_segments(ring: Column) -> Column:
    """Consecutive vertex pairs of a ring: n stored vertices give n - 1 segments."""
    n = F.size(ring)
    pairs = F.zip_with(
        F.slice(ring, 1, n - 1),
        F.slice(ring, 2, n - 1),
        lambda p, q: F.struct(p["x"].alias("x1"), p["y"].alias("y1"),
                              q["x"].alias("x2"), q["y"].alias("y2")),
    )
    return F.when(n >= 2, pairs).otherwise(F.array().cast(SEGMENT_TYPE))


def _cross(s: Column) -> Column:
    return s["x1"] * s["y2"] - s["x2"] * s["y1"]


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area: positive for counter-clockwise rings, negative for holes."""
    twice = F.aggregate(ring_segments(ring), F.lit(0.0), lambda acc, s: acc + _cross(s))
    return twice / 2.0


def polygon_moments(rings: Column | str) -> Column:
    """``struct(area, centroid_x, centroid_y)`` of all rings as one planar shape.

    Signed ring areas add up, so holes subtract and separate pieces add. The
    centroid is the area-weighted mean of ring centroids; NULL for zero area.
    """
    segs = F.flatten(F.transform(_c(rings), ring_segments))
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))
    sums = F.aggregate(
        segs,
        zero,
        lambda acc, s: F.struct(
            (acc["a2"] + _cross(s)).alias("a2"),
            (acc["sx"] + (s["x1"] + s["x2"]) * _cross(s)).alias("sx"),
            (acc["sy"] + (s["y1"] + s["y2"]) * _cross(s)).alias("sy"),
        ),
    )
    area = sums["a2"] / 2.0
    return F.struct(
        area.alias("area"),
        F.try_divide(sums["sx"], sums["a2"] * 3.0).alias("centroid_x"),
        F.try_divide(sums["sy"], sums["a2"] * 3.0).alias("centroid_y"),
    )


@dataclass(frozen=True)
class AlbersEqualArea:
    """Albers equal-area conic projection on an ellipsoid (Snyder 1987, ch. 14).

    The defaults are the North America equal-area frame: GRS80 ellipsoid,
    standard parallels 20°N and 60°N, origin 40°N 96°W, no false origin.
    """

    a: float = 6378137.0
    inv_f: float = 298.257222101
    lat1: float = 20.0
    lat2: float = 60.0
    lat0: float = 40.0
    lon0: float = -96.0
    name: str = "ESRI:102008"

    @property
    def e2(self) -> float:
        f = 1.0 / self.inv_f
        return 2 * f - f * f

    def _m(self, phi: float) -> float:
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - self.e2 * s * s)

    def _q(self, phi: float) -> float:
        e = math.sqrt(self.e2)
        s = math.sin(phi)
        return (1 - self.e2) * (s / (1 - self.e2 * s * s)
                                - 1 / (2 * e) * math.log((1 - e * s) / (1 + e * s)))

    @property
    def constants(self) -> tuple[float, float, float]:
        """(n, C, rho0) of the projection."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        q1, q2, q0 = self._q(p1), self._q(p2), self._q(p0)
        n = (m1 * m1 - m2 * m2) / (q2 - q1)
        c = m1 * m1 + n * q1
        rho0 = self.a * math.sqrt(c - n * q0) / n
        return n, c, rho0

    def project_point(self, lon: Column, lat: Column) -> Column:
        """``struct(x, y)`` in metres for longitude and latitude in degrees."""
        n, c, rho0 = self.constants
        e = math.sqrt(self.e2)
        s = F.sin(F.radians(lat))
        q = (1 - self.e2) * (s / (1 - self.e2 * s * s)
                             - (1 / (2 * e)) * F.log((1 - e * s) / (1 + e * s)))
        rho = self.a * F.sqrt(c - n * q) / n
        away = lon - self.lon0
        theta = n * F.radians(away - 360 * F.round(away / 360))  # within half a turn of the central meridian
        return F.struct((rho * F.sin(theta)).alias("x"), (rho0 - rho * F.cos(theta)).alias("y"))

    def project_point_py(self, lon: float, lat: float) -> tuple[float, float]:
        """The same projection for one point, in Python (for checks and small inputs)."""
        n, c, rho0 = self.constants
        e = math.sqrt(self.e2)
        s = math.sin(math.radians(lat))
        q = (1 - self.e2) * (s / (1 - self.e2 * s * s) - 1 / (2 * e) * math.log((1 - e * s) / (1 + e * s)))
        rho = self.a * math.sqrt(c - n * q) / n
        theta = n * math.radians(math.remainder(lon - self.lon0, 360))
        return rho * math.sin(theta), rho0 - rho * math.cos(theta)

    def project_rings(self, rings: Column | str) -> Column:
        """Every vertex of every ring projected, order kept."""
        return F.transform(_c(rings), lambda ring: F.transform(
            ring, lambda p: self.project_point(p["x"], p["y"])))


NORTH_AMERICA_EQUAL_AREA = AlbersEqualArea()
