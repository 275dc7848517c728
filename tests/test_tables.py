"""Jobs over the odd tables (nulls, copies, junk) against plain-Python versions."""

import json
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from geofleet.plans import dashboard, fences, zones
from tests.helpers import inside


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _objects(folder):
    out = []
    for r in pq.read_table(f"{folder}/position_records.parquet").to_pylist():
        if r["value"] is None:
            continue
        try:
            m = json.loads(r["value"].decode("utf-8"))
        except ValueError:
            continue
        if isinstance(m, dict):
            out.append((r, m))
    out.sort(key=lambda rm: (rm[0]["timestamp"], rm[0]["partition"], rm[0]["offset"]))
    return out


def _get(d, *keys):
    for k in keys:
        if not isinstance(d, dict):
            return None
        d = d.get(k)
    return d


def _vid(m):
    v = _get(m, "vehicle", "id")
    return v if v not in (None, "") else m.get("entity_id")


def _catalog(folder):
    return sorted(pq.read_table(f"{folder}/geofences.parquet").to_pylist(), key=lambda f: f["file_pos"])


def test_inside_counts_and_transitions(spark, odd):
    objs, cat = _objects(odd), _catalog(odd)
    counts = defaultdict(int)
    by_id = defaultdict(list)
    for r, m in objs:
        lat, lon = _get(m, "position", "latitude"), _get(m, "position", "longitude")
        if lat is None or lon is None:
            continue
        now = {f["file_pos"] for f in cat if inside(lon, lat, f["coordinates"])}
        for f in now:
            counts[f] += 1
        by_id[_vid(m)].append(((r["partition"], r["offset"]), now))
    got = {r.fence_ord: r.inside_reports for r in fences.fence_inside_counts(spark, odd).collect()}
    assert got == {f["file_pos"]: counts.get(f["file_pos"], 0) for f in cat}
    expected = set()
    for vid, seq in by_id.items():
        cur = set()
        for key, now in seq:
            expected |= {(vid, f, key, "enter") for f in now - cur}
            expected |= {(vid, f, key, "exit") for f in cur - now}
            cur = now
    trans = zones.zone_transitions(spark, odd).collect()
    assert {(r.id, r.fence_ord, (r.partition, r.offset), r.transition) for r in trans} == expected


def test_latest_state_and_recent_events(spark, odd):
    state, first = {}, {}
    for r, m in _objects(odd):
        i = _vid(m)
        first.setdefault(i, r["timestamp"])
        state[i] = (_get(m, "position", "latitude"), _get(m, "position", "speed"), r["partition"], r["offset"])
    got = {r.id: r for r in dashboard.latest_vehicle_state(spark, odd).collect()}
    assert set(got) == set(state)

    def same(a, b):
        return a == b or (a is None and b is None) or (
            isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))

    for i, (lat, speed, part, off) in state.items():
        row = got[i]
        assert same(row.latitude, lat) and same(row.speed, speed)
        assert (row.last_partition, row.last_offset) == (part, off)
        assert row.first_seen == first[i].replace(tzinfo=None)
    events = []
    for r in pq.read_table(f"{odd}/zone_result_records.parquet").to_pylist():
        try:
            arr = json.loads(r["value"].decode("utf-8")) if r["value"] is not None else None
        except ValueError:
            continue
        if isinstance(arr, list):
            events += [((r["timestamp"], r["partition"], r["offset"], k), k) for k in range(len(arr))]
    events.sort(reverse=True)
    top = [(e[0][1], e[0][2], e[0][3]) for e in events[:10]]
    recent = dashboard.recent_events(spark, odd).orderBy("rank").collect()
    assert [(r.partition, r.offset, r.fence_ord) for r in recent] == top


def test_vehicle_state_merge(spark, odd, scratch):
    stored = {r["id"]: r for r in pq.read_table(f"{odd}/fleet_state.parquet").to_pylist()}
    latest = {}
    for r, m in _objects(odd):
        latest[_vid(m)] = (_get(m, "position", "latitude"), r["timestamp"])
    merged = {r.id: r for r in dashboard.vehicle_state_merge(spark, odd, state_path=f"{scratch}/state").collect()}
    assert set(merged) == set(stored) | set(latest)
    for i, row in merged.items():
        if i in latest:
            lat, arrived = latest[i]
            assert (row.latitude == lat) or (row.latitude is None and lat is None) or (
                isinstance(lat, float) and math.isnan(lat) and math.isnan(row.latitude))
            assert row.updated_at == arrived.replace(tzinfo=None)
        else:
            assert row.latitude == stored[i]["latitude"]
            assert row.updated_at == stored[i]["updated_at"].replace(tzinfo=None)


def test_snapshot_latest_state(spark, odd):
    from geofleet.functions.gtfs_realtime import feed_message_class
    from geofleet.plans import feed

    message = feed_message_class()
    rows = []
    for r in pq.read_table(f"{odd}/feed_snapshots.parquet").to_pylist():
        m = message()
        try:
            m.ParseFromString(r["content"])
        except Exception:
            continue
        for k, ent in enumerate(m.entity):
            if not ent.HasField("vehicle"):
                continue
            v = ent.vehicle
            vid = v.vehicle.id if v.HasField("vehicle") and v.vehicle.HasField("id") else None
            rows.append(((r["fetched_at"], r["path"], k), vid if vid else ent.id, r["path"], k))
    last = {}
    for key, i, path, k in sorted(rows):
        last[i] = (path, k)
    got = {r.id: (r.path, r.entity_ord) for r in feed.snapshot_latest_vehicle_state(spark, odd).collect()}
    # A snapshot landed twice has equal content, so either copy may be the last one.
    assert set(got) == set(last)
    for i, (path, k) in last.items():
        assert got[i][1] == k and got[i][0].replace(".copy", "") == path.replace(".copy", "")
