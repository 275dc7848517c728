"""Planar polygon geometry as native Spark column expressions.

Coordinates are degrees treated as a plane, x = longitude and y = latitude.
A fence is one outer ring. Containment is strict: a point on an edge or vertex
is outside, and a NaN coordinate is outside every fence.

The test is the even-odd rule over the ring's edges. For point (x, y) and edge
(x1, y1)-(x2, y2) let c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1):

* the point lies on the edge when c = 0 and it is inside the edge's closed box;
* the edge crosses the eastward ray from the point when (y1 > y) != (y2 > y)
  and (c > 0) = (y2 > y1);
* the point is inside when it is on no edge and the crossings are odd.

Nothing divides, so the expression is safe under ANSI mode, and everything runs
in the JVM; no Python is involved per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def close_ring(coords: Column) -> Column:
    """The ring with its first point appended when the last point differs."""
    first = F.try_element_at(coords, F.lit(1))
    last = F.try_element_at(coords, F.lit(-1))
    return F.when(first == last, coords).otherwise(F.concat(coords, F.array(first)))


def ring_edges(ring: Column) -> Column:
    """Edges of a closed ring as an array of structs (x1, y1, x2, y2)."""
    n = F.size(ring) - 1
    return F.zip_with(
        F.slice(ring, F.lit(1), n),
        F.slice(ring, F.lit(2), n),
        lambda a, b: F.struct(
            a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")
        ),
    )


def _cross(e: Column, x: Column, y: Column) -> Column:
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])


def _on_edge(e: Column, x: Column, y: Column) -> Column:
    return (
        (_cross(e, x, y) == 0)
        & (x >= F.least(e["x1"], e["x2"]))
        & (x <= F.greatest(e["x1"], e["x2"]))
        & (y >= F.least(e["y1"], e["y2"]))
        & (y <= F.greatest(e["y1"], e["y2"]))
    )


def _crosses_ray(e: Column, x: Column, y: Column) -> Column:
    return ((e["y1"] > y) != (e["y2"] > y)) & (
        (_cross(e, x, y) > 0) == (e["y2"] > e["y1"])
    )


def odd_crossings(edges: Column, x: Column, y: Column, beyond: Column) -> Column:
    """True when an eastward ray from (x, y) crosses an odd number of edges and the point is on none.

    ``beyond`` counts crossings known without a test. Each edge is visited once, with a
    counter that turns negative as soon as the point lies on an edge.
    """
    count = F.aggregate(
        edges,
        beyond,
        lambda acc, e: F.when(acc < 0, acc)
        .when(_on_edge(e, x, y), F.lit(-1))
        .when(_crosses_ray(e, x, y), acc + 1)
        .otherwise(acc),
    )
    # An on-edge point leaves -1, and -1 % 2 is -1, so one test covers both cases.
    return count % 2 == 1
