"""Traffic jobs over the odd tables, against plain Python."""

import math
import os
import statistics
from collections import Counter, defaultdict

import pytest

from geofleet.plans import traffic
from tests.test_tables import _get, _objects, _vid


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _reports(folder):
    for row, m in _objects(folder):
        lat, lon = _get(m, "position", "latitude"), _get(m, "position", "longitude")
        if lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180:
            yield _vid(m), row["timestamp"], lat, lon


def _km(lat1, lon1, lat2, lon2):
    a, b = math.radians(lat1), math.radians(lat2)
    half = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(half))


def test_mileage_leaves_out_jumps(spark, odd):
    last, km, jumps = {}, defaultdict(float), Counter()
    for vid, time, lat, lon in _reports(odd):
        key = vid, time.date()
        km[key] += 0
        if vid in last:
            before, *place = last[vid]
            leg = _km(*place, lat, lon)
            jump = leg * 1000 > 50 * (time - before).total_seconds()
            jumps[key] += jump
            km[key] += 0 if jump else leg
        last[vid] = time, lat, lon
    got = {(r.id, r.day): r for r in traffic.vehicle_mileage_daily(spark, odd).collect()}
    assert set(got) == set(km) and sum(jumps.values()) > 10
    assert all(got[k].jumps == jumps[k] and got[k].km == pytest.approx(km[k], rel=1e-9, abs=1e-9) for k in km)


def test_headways_count_a_trip_once(spark, odd):
    first = {}
    for row, m in _objects(odd):
        trip = _get(m, "trip", "routeId"), m.get("stopId"), _get(m, "trip", "startDate"), _get(m, "trip", "tripId")
        if m.get("currentStatus") == "STOPPED_AT" and None not in trip:
            first[trip] = min(row["timestamp"], first.get(trip, row["timestamp"]))
    stops, days = defaultdict(list), defaultdict(list)
    for (route, stop, *_), time in first.items():
        stops[route, stop].append(time)
    for (route, stop), times in stops.items():
        times.sort()
        for before, time in zip([None, *times], times):
            days[route, stop, time.date()].append(before and (time - before).total_seconds())
    expected = {}
    for key, waits in days.items():
        known = [w for w in waits if w is not None]
        expected[key] = (len(waits), statistics.median(known) if known else None, max(known, default=None))
    got = {(r.route_id, r.stop_id, r.day): tuple(r)[3:] for r in traffic.stop_headways(spark, odd).collect()}
    assert got.keys() == expected.keys() and len(got) > 10
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_tiles_at_every_zoom(spark, odd):
    reports, vehicles = Counter(), defaultdict(set)
    for vid, _, lat, lon in _reports(odd):
        for z in range(19):
            x = math.floor(2**z * (lon + 180) / 360)
            y = math.floor(2**z * (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2)
            if 0 <= x < 2**z and 0 <= y < 2**z:
                reports[z, x, y] += 1
                vehicles[z, x, y].add(vid)
    got = {(r.zoom, r.x, r.y): (r.reports, r.vehicles) for r in traffic.map_density_tiles(spark, odd).collect()}
    assert got == {k: (n, len(vehicles[k])) for k, n in reports.items()}
