"""Catalog versions and the fleet's history over the odd tables, against plain Python."""

import json
import math
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geofleet.operators import fleet, versions
from geofleet.plans import dashboard, fences
from tests.helpers import T0, inside, message, record, records_df
from tests.test_tables import _get, _vid


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _objects(folder):
    for row in _rows(folder, "position_records"):
        try:
            m = json.loads(row["value"].decode())
        except (AttributeError, ValueError):
            m = None
        yield row, m if isinstance(m, dict) else None


def _valid(body):
    try:
        found = json.loads(body)
    except ValueError:
        return None

    def good(fence):
        ring = fence.get("coordinates") if isinstance(fence, dict) else None
        pairs = isinstance(ring, list) and all(isinstance(p, list) and len(p) == 2 and all(math.isfinite(x) for x in p) for p in ring)
        return pairs and isinstance(fence.get("id"), str) and isinstance(fence.get("name"), str) and len(ring) - (ring[0] == ring[-1]) >= 3

    return found if isinstance(found, list) and all(map(good, found)) else None


def _text(value):
    """Parsed results as comparable text, whatever the order of keys."""
    return json.dumps(value, sort_keys=True)


def test_replay_uses_the_catalog_in_force(spark, odd):
    docs = [(d["modified_at"], d["path"], _valid(d["body"])) for d in _rows(odd, "catalog_files")]
    docs = sorted((d for d in docs if d[2] is not None), key=lambda d: d[:2])
    expected = Counter()
    for row, m in _objects(odd):
        doc = next((d for d in reversed(docs) if d[0] <= row["timestamp"]), (None, None, []))
        lat, lon, vid = _get(m, "position", "latitude"), _get(m, "position", "longitude"), _get(m, "vehicle", "id")
        results = [
            {"geofence_id": f["id"], "geofence_name": f["name"], "vehicle_id": vid, "latitude": lat, "longitude": lon, "is_inside": inside(lon, lat, f["coordinates"])}
            for f in (doc[2] if lat is not None and lon is not None else [])
        ]
        expected[row["partition"], row["offset"], doc[1], vid, _text(results)] += 1
    got = fences.geofence_replay_by_catalog(spark, odd).collect()
    assert Counter((r.partition, r.offset, r.catalog_path, r.key, _text(json.loads(r.value))) for r in got) == expected


def test_versions_changed_at_once_and_before_the_first(spark):
    rows = [record(i, message(), seconds=i * 3600 * 7) for i in range(20)]
    times = {"b": 30, "a": 30, "c": 31, "d": 70, "late": 900}
    docs = spark.createDataFrame([(p, T0 + timedelta(hours=h)) for p, h in times.items()], "path string, modified_at timestamp")
    got = {r.offset: r.catalog_path for r in versions.in_force(records_df(spark, rows), docs).collect()}
    assert got == {i: None if 7 * i < 30 else "c" if 7 * i < 70 else "d" for i in range(20)}
    assert versions.in_force(records_df(spark, rows[:0]), docs).count() == 0


def test_change_impact_counts_each_report(spark, odd):
    current = [(f["id"], f["coordinates"]) for f in _rows(odd, "geofences")]
    places = [(_get(m, "position", "longitude"), _get(m, "position", "latitude")) for _, m in _objects(odd)]
    places = [p for p in places if None not in p]
    held = {}

    def members(fence_list, fence_id):
        out = set()
        for i, ring in fence_list:
            if i == fence_id:
                key = json.dumps(ring)
                if key not in held:
                    held[key] = {n for n, (x, y) in enumerate(places) if inside(x, y, ring)}
                out |= held[key]
        return out

    expected = set()
    for doc in _rows(odd, "catalog_files"):
        new = _valid(doc["body"])
        if new is not None:
            new = [(f["id"], f["coordinates"]) for f in new]
            for i in {i for i, _ in current + new}:
                was, now = members(current, i), members(new, i)
                expected.add((doc["path"], i, len(was), len(now), len(now - was), len(was - now)))
    got = fences.catalog_change_impact(spark, odd).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def _time(seconds):
    try:
        seconds = int(seconds)
    except (TypeError, ValueError):
        return None
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(seconds=seconds) if -62_135_596_800 <= seconds <= 253_402_300_799 else None


def test_state_history_equals_plain_replay(spark, odd):
    fields = ("latitude", "longitude", "speed", "bearing")
    arrivals = [((r["updated_at"], 0, 0, 0), r["id"], [r[f] for f in fields] + [r["timestamp"]]) for r in _rows(odd, "fleet_state")]
    hours = set()
    for row, m in _objects(odd):
        hours.add(row["timestamp"].replace(minute=0, second=0, microsecond=0) + timedelta(hours=1))
        if m is not None:
            time = _time(m.get("timestamp")) or _time(m.get("processing_timestamp"))
            arrivals.append(((row["timestamp"], 1, row["partition"], row["offset"]), _vid(m), [_get(m, "position", f) for f in fields] + [time]))
    arrivals.sort(key=lambda a: a[0])
    state, expected, at = {}, [], 0
    for hour in sorted(hours):
        while at < len(arrivals) and arrivals[at][0][0] < hour:
            order, vid, values = arrivals[at]
            state[vid], at = (*values, order[0]), at + 1
        expected += [(hour.timestamp(), vid, *values[:4], *(t and t.timestamp() for t in values[4:])) for vid, values in state.items()]
    seconds = [(F.unix_micros(c) / 1e6).alias(c) for c in ("timestamp", "updated_at")]
    out = dashboard.fleet_state_history(spark, odd).select((F.unix_micros("as_of") / 1e6).alias("as_of"), "id", *fields, *seconds)
    assert sorted(map(repr, map(tuple, out.collect()))) == sorted(map(repr, expected))


def test_state_history_fills_silent_days(spark):
    stored = "id string, latitude double, longitude double, speed double, bearing double, timestamp timestamp, updated_at timestamp"
    base = int(T0.timestamp()) // 3600
    old = spark.createDataFrame([("s", 1.0, 1.0, None, None, None, T0 + timedelta(hours=5)), ("never", 1.0, 1.0, None, None, None, T0 + timedelta(days=9))], stored)
    rows = spark.createDataFrame([], "partition int, offset bigint, record_time timestamp, " + stored.rsplit(",", 1)[0])
    got = fleet.state_history(old, rows, [base + h for h in (0, 1, 8, 90)]).select(((F.unix_seconds("as_of") - T0.timestamp()) / 3600).alias("h"), "id")
    assert sorted(map(tuple, got.collect())) == [(9.0, "s"), (91.0, "s")]
    assert fleet.state_history(old, rows, []).count() == 0
