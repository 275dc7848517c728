import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geofleet.operators import cover
from geofleet.operators import geofence as GF
from tests.helpers import GRID_FENCES, fences_df, grid, inside

# (gx, gy) grid points and the fences that strictly contain them.
HAND_CASES = [
    ((30, 40), {"core"}),
    ((18, 33), {"core", "station"}),
    ((16, 33), {"station"}),
    ((25, 24), set()),
    ((16, 24), set()),
    ((52, 15), set()),
    ((52, 10), set()),
    ((46, 10), {"horseshoe"}),
    ((10, 50), {"wedge"}),
    ((14, 48), set()),
    ((104, 103), {"outpost"}),
    ((0, 0), set()),
]


def _points(spark, pts):
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "pid int, longitude double, latitude double")


def _pairs(spark, pts, fences):
    found = GF.inside_pairs(_points(spark, pts), GF.snapshot_catalog(fences_df(spark, fences)))
    return {(r.pid, r.geofence_id) for r in found.collect()}


def test_hand_cases_sparse(spark):
    pts = [grid([p])[0] for p, _ in HAND_CASES]
    assert _pairs(spark, pts, GRID_FENCES) == {(i, fence) for i, (_, expected) in enumerate(HAND_CASES) for fence in expected}


def test_hand_cases_dense(spark):
    snap = GF.snapshot_catalog(fences_df(spark, GRID_FENCES))
    pts = [grid([p])[0] for p, _ in HAND_CASES]
    df = _points(spark, pts).withColumn("vehicle_id", F.lit("v"))
    rows = {r.pid: r for r in GF.annotate(df, snap).collect()}
    for i, (_, expected) in enumerate(HAND_CASES):
        results = rows[i].geofence_results
        assert len(results) == len(GRID_FENCES)
        assert [e.geofence_id for e in results] == [f[0] for f in GRID_FENCES]
        assert {e.geofence_id for e in results if e.is_inside} == expected


def test_nan_zero_and_null_points(spark):
    snap = GF.snapshot_catalog(fences_df(spark, GRID_FENCES))
    rows = [(0, float("nan"), float("nan")), (1, 0.0, 0.0), (2, None, 1.0)]
    df = spark.createDataFrame(rows, "pid int, longitude double, latitude double").withColumn(
        "vehicle_id", F.lit(None).cast("string")
    )
    got = {r.pid: r.geofence_results for r in GF.annotate(df, snap).collect()}
    assert [e.is_inside for e in got[0]] == [False] * 7
    assert [e.is_inside for e in got[1]] == [False] * 7
    assert got[2] == []


def _circle(cx, cy, r, n):
    return [[cx + r * math.cos(2 * math.pi * k / n), cy + r * math.sin(2 * math.pi * k / n)]
            for k in range(n)]


def test_large_ring_matches_plain_python(spark):
    ring = _circle(8.5, 47.4, 0.1, 400)
    fences = [("big", "Big", ring), ("sq", "Square", [[8.45, 47.35], [8.55, 47.35], [8.55, 47.45], [8.45, 47.45]])]
    pts = [(8.4 + 0.2 * i / 97, 47.3 + 0.2 * j / 89) for i in range(98) for j in range(90)]
    pts += [tuple(p) for p in ring[:40]]
    expected = {(i, fid) for i, (x, y) in enumerate(pts) for fid, _, rg in fences if inside(x, y, rg)}
    assert _pairs(spark, pts, fences) == expected


def test_ring_order_and_closing_do_not_matter(spark):
    rng = random.Random(5)
    fences, bases = [], []
    for n in range(60):
        corners = rng.sample([[x, y] for x in range(0, 65, 4) for y in range(0, 65, 4)], rng.randrange(3, 12))
        base, shift = grid(corners), rng.randrange(len(corners))
        bases.append(base)
        variants = [base, base[::-1], base[shift:] + base[:shift], base + [base[0]]]
        fences += [(f"{n}-{i}", f"F{i}", v) for i, v in enumerate(variants)]
    # Many of these points lie on edges and corners.
    pts = grid([[x, y] for x in range(-2, 67, 2) for y in range(-2, 67, 2)])
    expected = {(i, f"{n}-{v}") for i, (x, y) in enumerate(pts) for n, base in enumerate(bases) if inside(x, y, base) for v in range(4)}
    assert _pairs(spark, pts, fences) == expected


coord = st.integers(min_value=0, max_value=64)


@settings(max_examples=60, deadline=None)
@given(ring=st.lists(st.tuples(coord, coord), min_size=3, max_size=12, unique=True), level=st.integers(-8, -3))
def test_cells_agree_with_the_whole_ring(ring, level):
    closed = np.array(grid([list(p) for p in ring + ring[:1]]))
    size = 2.0**level
    cells = {(column, row): cell for column, row, *cell in cover.ring_cells(closed, level)}
    for x, y in grid([[x, y] for x in range(0, 65, 8) for y in range(0, 65, 7)]):
        odd, turns, edges = cells.get((x // size, y // size), (False, np.zeros(0), []))
        # A west-to-east ray over the cell's own edges, and what is known of the rest.
        crossings = int(odd) + int((turns > y).sum())
        on_edge = False
        for x1, y1, x2, y2 in edges:
            side = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            on_edge |= side == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
            crossings += ((y1 > y) != (y2 > y)) and ((side > 0) == (y2 > y1))
        assert (crossings % 2 == 1 and not on_edge) == inside(x, y, closed.tolist())


def test_prepare_closes_ring_and_fails_on_bad_fence(spark):
    prepared = GF.geofence_prepare(fences_df(spark, GRID_FENCES)).orderBy("fence_ord").collect()
    wedge = prepared[6]
    assert wedge.ring[0] == wedge.ring[-1] and wedge.edges == 3
    assert prepared[0].edges == 4 and prepared[0].min_lon == 153 + 16 / 1024
    bad = fences_df(spark, [("two", "Two points", [[0.0, 0.0], [1.0, 1.0], [0.0, 0.0]])])
    with pytest.raises(Exception):
        GF.geofence_prepare(bad).collect()
    with pytest.raises(GF.CatalogError):
        GF.snapshot_catalog(bad)


def test_bad_or_empty_catalog(spark):
    bad = fences_df(spark, GRID_FENCES + [("line", "Line", [[0.0, 0.0], [1.0, 1.0]])])
    with pytest.raises(GF.CatalogError):
        GF.snapshot_catalog(bad)
    empty_snap = GF.snapshot_catalog(bad, on_error="empty")
    assert empty_snap.count == 0
    df = spark.createDataFrame([(1.0, 2.0, "v")], "longitude double, latitude double, vehicle_id string")
    assert GF.annotate(df, empty_snap).first().geofence_results == []
    encoded = GF.encode_results(GF.annotate(df, empty_snap)).first().geofence_results
    assert encoded == "[]"
    assert GF.membership(df.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0))
                         .withColumn("processing_timestamp", F.lit(0)), empty_snap).count() == 0


def test_far_points_and_coordinates(spark):
    far = [[3e12, 1e300], [4e12, 1e300], [4e12, 3e300], [3e12, 3e300]]
    wide = [[-1e15, -10.0], [1e15, -10.0], [1e15, 10.0], [-1e15, 10.0]]
    pts = [(3.5e12, 2e300), (1e300, 5.0), (9e14, 5.0), (float("inf"), 0.0), (3.5e12, 1e300), (-9e14, float("nan"))]
    assert _pairs(spark, pts, [("far", "Far", far), ("wide", "Wide", wide)]) == {(0, "far"), (2, "wide")}


@pytest.mark.parametrize("count", [49, 25_000])
def test_catalogs_of_any_size_equal_plain_python(spark, count):
    rng = random.Random(11)
    fences = []
    for i in range(count):
        cx, cy = rng.uniform(8.3, 8.8), rng.uniform(47.2, 47.6)
        size = 10 ** rng.uniform(-4, -0.7 if i < 500 else -2.5)
        if i % 3 == 0:
            ring = _circle(cx, cy, size, rng.randrange(3, 30))
        else:
            ring = [[cx, cy], [cx + size, cy], [cx + size, cy + size * 0.7], [cx, cy + size * 0.7]]
        fences.append((f"f{i}", f"F{i}", ring))
    pts = [(rng.uniform(8.25, 8.85), rng.uniform(47.15, 47.65)) for _ in range(3000)]
    pts += [(f[2][0][0], f[2][0][1]) for f in fences[:200]]
    expected = set()
    for fid, _, ring in fences:
        west, east = min(p[0] for p in ring), max(p[0] for p in ring)
        expected |= {(i, fid) for i, (x, y) in enumerate(pts) if west < x < east and inside(x, y, ring)}
    assert _pairs(spark, pts, fences) == expected
    assert len(expected) > 100


def test_geometry_report_matches_shoelace(spark):
    rows = {r.id: r for r in GF.geometry_report(fences_df(spark, GRID_FENCES)).collect()}

    def shoelace(ring):
        closed = ring if ring[0] == ring[-1] else ring + [ring[0]]
        return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(closed[:-1], closed[1:])) / 2

    for fid, _, ring in GRID_FENCES:
        s = shoelace(ring)
        assert abs(rows[fid].area - abs(s)) <= 1e-9 * max(1.0, abs(s)) + 1e-12
        assert rows[fid].orientation == ("counterclockwise" if s > 0 else "clockwise")
        assert rows[fid].points == len(ring) and rows[fid].closed_as_written == (ring[0] == ring[-1])
    assert rows["wedge"].orientation == "clockwise" and not rows["wedge"].closed_as_written
