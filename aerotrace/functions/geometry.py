"""Planar point-in-polygon tests as built-in Spark expressions.

A region is ``array<array<array<array<double>>>>``: parts, each a list of
rings (outer ring first, then holes), each a closed list of
``[longitude, latitude]`` points.  The tests use the even-odd rule with a
half-open crossing test, written with cross products so no division occurs,
and treat a point on any ring as outside.  They are higher-order functions
(``aggregate``, ``exists``, ``forall``) evaluated in the JVM, not Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_point(lon: Column | str, lat: Column | str) -> Column:
    """A planar point ``struct<x: longitude, y: latitude>``."""
    x = F.col(lon) if isinstance(lon, str) else lon
    y = F.col(lat) if isinstance(lat, str) else lat
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def point_xy(point: Column | str) -> tuple[Column, Column]:
    """The coordinates of a point made by ``make_point``."""
    p = F.col(point) if isinstance(point, str) else point
    return p.getField("x"), p.getField("y")


def _edge_starts(ring: Column) -> Column:
    """Indexes 0 .. n-2 of a ring's points; empty for fewer than 2 points."""
    last = F.size(ring) - 2
    return F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: i <= last)


def _edge(ring: Column, i: Column):
    p, q = F.get(ring, i), F.get(ring, i + 1)
    return F.get(p, 0), F.get(p, 1), F.get(q, 0), F.get(q, 1)


def ring_crossings(ring: Column, x: Column, y: Column) -> Column:
    """Number of ring edges crossed by the ray from (x, y) towards +x."""

    def step(acc: Column, i: Column) -> Column:
        x1, y1, x2, y2 = _edge(ring, i)
        straddles = (y1 > y) != (y2 > y)
        lhs = (x2 - x1) * (y - y1)
        rhs = (x - x1) * (y2 - y1)
        right_of_point = F.when(y2 > y1, lhs > rhs).otherwise(lhs < rhs)
        return acc + F.when(straddles & right_of_point, F.lit(1)).otherwise(F.lit(0))

    return F.aggregate(_edge_starts(ring), F.lit(0), step)


def on_ring(ring: Column, x: Column, y: Column) -> Column:
    """True when (x, y) lies on an edge of the ring, vertices included."""

    def touches(i: Column) -> Column:
        x1, y1, x2, y2 = _edge(ring, i)
        collinear = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) == 0
        within = (
            (x >= F.least(x1, x2)) & (x <= F.greatest(x1, x2))
            & (y >= F.least(y1, y2)) & (y <= F.greatest(y1, y2))
        )
        return collinear & within

    return F.exists(_edge_starts(ring), touches)


def strictly_inside_ring(ring: Column, x: Column, y: Column) -> Column:
    return (F.pmod(ring_crossings(ring, x, y), F.lit(2)) == 1) & ~on_ring(ring, x, y)


def in_polygon(part: Column, x: Column, y: Column) -> Column:
    """Strictly inside the outer ring and neither inside nor on any hole."""
    holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
    return strictly_inside_ring(F.get(part, 0), x, y) & F.forall(
        holes,
        lambda h: (F.pmod(ring_crossings(h, x, y), F.lit(2)) == 0) & ~on_ring(h, x, y),
    )


def region_contains(polygons: Column, x: Column, y: Column) -> Column:
    """True when (x, y) is strictly inside some part of the region."""
    return F.exists(polygons, lambda part: in_polygon(part, x, y))
