"""Small builders shared by the tests: topic records, catalogs and a
point-in-polygon test written in plain Python."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from geofleet import schemas

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def record(offset, value, partition=0, seconds=None, key=None):
    """One positions-topic row; ``value`` is a dict (encoded as JSON), text, or None."""
    if isinstance(value, dict):
        value = json.dumps(value)
    data = None if value is None else value.encode("utf-8")
    ts = T0 + timedelta(seconds=offset if seconds is None else seconds)
    return (key, data, "vehicle-positions", partition, offset, ts)


def records_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TOPIC_RECORD)


def message(vehicle_id="v1", lat=1.0, lon=1.0, entity_id="e1", feed_time="100", ingest=130, **extra):
    """A position message; pass None to leave a field out."""
    m = {"entity_id": entity_id, "processing_timestamp": ingest}
    pos = {}
    if lat is not None:
        pos["latitude"] = lat
    if lon is not None:
        pos["longitude"] = lon
    if pos:
        m["position"] = pos
    if vehicle_id is not None:
        m["vehicle"] = {"id": vehicle_id}
    if feed_time is not None:
        m["timestamp"] = feed_time
    m.update(extra)
    return m


def fences_df(spark, fences):
    """fences: list of (id, name, ring) in catalog order."""
    rows = [(i, fid, name, f"{name} zone", ring) for i, (fid, name, ring) in enumerate(fences)]
    return spark.createDataFrame(
        rows,
        "file_pos int, id string, name string, description string, coordinates array<array<double>>",
    )


def inside(x, y, ring):
    """Strict even-odd containment; edges, vertices and NaN are outside."""
    if ring[-1] != ring[0]:
        ring = ring + [ring[0]]
    if x != x or y != y:
        return False
    crossings = 0
    for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
        c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if c == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return False
        if (y1 > y) != (y2 > y) and (c > 0) == (y2 > y1):
            crossings += 1
    return crossings % 2 == 1


def grid(ring):
    """A ring given in 1/1024-degree grid units around (153, -27.5), as exact doubles."""
    return [[153 + p[0] / 1024, -27.5 + p[1] / 1024] for p in ring]


# Seven fences on an exact binary grid: shared edges and corners, an overlap,
# a far fence, a concave U, and an open clockwise triangle.
GRID_FENCES = [
    ("core", "Core", grid([[16, 24], [40, 24], [40, 44], [16, 44], [16, 24]])),
    ("riverside", "Riverside", grid([[16, 8], [34, 8], [34, 24], [16, 24], [16, 8]])),
    ("uptown", "Uptown", grid([[34, 44], [52, 44], [52, 58], [34, 58], [34, 44]])),
    ("station", "Station", grid([[12, 30], [22, 30], [22, 36], [12, 36], [12, 30]])),
    ("outpost", "Outpost", grid([[100, 100], [108, 100], [108, 107], [100, 107], [100, 100]])),
    ("horseshoe", "Horseshoe", grid([[44, 4], [60, 4], [60, 22], [55, 22], [55, 10], [49, 10],
                                     [49, 22], [44, 22], [44, 4]])),
    ("wedge", "Wedge", grid([[2, 46], [8, 62], [26, 50]])),
]
