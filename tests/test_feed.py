import json
from datetime import datetime, timezone

import pyarrow as pa

from geofleet.functions.gtfs_realtime import feed_message_class
from geofleet.operators import feed as FD
from geofleet.sources import feed as S


def _snapshot(entities, header_ts=1772409600):
    """A made-up feed snapshot built with the run-time message classes."""
    msg = feed_message_class()()
    msg.header.gtfs_realtime_version = "2.0"
    msg.header.timestamp = header_ts
    for ent in entities:
        e = msg.entity.add()
        e.id = ent["id"]
        kind = ent.get("kind", "vehicle")
        if kind == "alert":
            e.alert.SetInParent()
        elif kind == "empty_vehicle":
            e.vehicle.SetInParent()
        else:
            v = e.vehicle
            if "lat" in ent:
                v.position.latitude = ent["lat"]
                v.position.longitude = ent["lon"]
            if "vid" in ent:
                v.vehicle.id = ent["vid"]
            if "ts" in ent:
                v.timestamp = ent["ts"]
            v.current_status = 1
        if ent.get("deleted"):
            e.is_deleted = True
    return msg.SerializeToString()


FETCHED = datetime(2026, 3, 2, 1, 0, 3, 500000, tzinfo=timezone.utc)


def _snapshots(spark):
    good = _snapshot([
        {"id": "e1", "lat": -27.47, "lon": 153.02, "vid": "v1", "ts": 1772409500},
        {"id": "e2", "kind": "alert"},
        {"id": "e3", "kind": "empty_vehicle"},
        {"id": "e4", "vid": "", "deleted": True},
    ])
    rows = [
        ("a.pb", FETCHED, good),
        ("b.pb", FETCHED, good[:37]),
        ("c.pb", FETCHED, b""),
        ("d.pb", FETCHED, good),
    ]
    return spark.createDataFrame(rows, "path string, fetched_at timestamp, content binary")


def test_decode_reports_failures_and_keeps_going(spark):
    dec = {r.path: r for r in S.decode_snapshots(_snapshots(spark)).collect()}
    assert dec["a.pb"].error is None and dec["a.pb"].entity_count == 4
    assert dec["a.pb"].feed_version == "2.0" and dec["a.pb"].header_timestamp == 1772409600
    assert dec["b.pb"].error is not None and dec["b.pb"].entity_count is None
    assert dec["c.pb"].error is None and dec["c.pb"].entity_count == 0 and dec["c.pb"].feed_version is None


def test_entities_vehicles_and_messages(spark):
    dec = S.decode_snapshots(_snapshots(spark))
    ents = FD.explode_entities(dec)
    assert ents.count() == 8
    veh = FD.vehicle_entities(ents)
    assert sorted((r.path, r.entity_ord) for r in veh.collect()) == [
        ("a.pb", 0), ("a.pb", 2), ("a.pb", 3), ("d.pb", 0), ("d.pb", 2), ("d.pb", 3)
    ]
    flat = {(r.path, r.entity_ord): r for r in FD.enrich(veh).collect()}
    first = flat[("a.pb", 0)]
    assert first.latitude == -27.47 and first.longitude == 153.02
    assert first.current_status == "STOPPED_AT" and first.timestamp == 1772409500
    assert first.processing_timestamp == 1772413203
    assert flat[("a.pb", 2)].latitude is None and flat[("a.pb", 2)].vehicle_id is None
    assert flat[("a.pb", 3)].vehicle_id == ""
    values = {(r.path, r.entity_ord): json.loads(r.value) for r in FD.position_messages(veh).collect()}
    v = values[("a.pb", 0)]
    assert v["position"] == {"latitude": -27.47, "longitude": 153.02}
    assert v["timestamp"] == "1772409500" and v["currentStatus"] == "STOPPED_AT"
    assert v["entity_id"] == "e1" and v["processing_timestamp"] == 1772413203
    assert values[("a.pb", 2)] == {"entity_id": "e3", "processing_timestamp": 1772413203}


def test_health_duplicates_and_latest(spark):
    snaps = _snapshots(spark)
    health = {r.path: r for r in FD.snapshot_health(S.decode_snapshots(snaps)).collect()}
    assert health["a.pb"].decoded and health["a.pb"].vehicle_entities == 3
    assert health["a.pb"].located == 1 and health["a.pb"].missing_vehicle_id == 2
    assert not health["b.pb"].decoded and health["b.pb"].entities is None
    dup = {r.path: (r.first_path, r.copies) for r in FD.duplicate_snapshots(snaps).collect()}
    assert dup == {"a.pb": ("a.pb", 2), "d.pb": ("a.pb", 2)}
    latest = {r.id: r for r in FD.latest_from_snapshots(
        FD.vehicle_entities(FD.explode_entities(S.decode_snapshots(snaps)))).collect()}
    assert set(latest) == {"v1", "e3", "e4"}
    assert latest["v1"].path == "d.pb" and latest["e3"].timestamp.timestamp() == 1772413203


def test_landed_snapshot_files(spark, scratch):
    import os

    from geofleet.sources import feed as S

    good = _snapshot([{"id": "e1", "lat": 1.5, "lon": 2.5, "vid": "v1"}])
    folder = os.path.join(scratch, "feeds", "op001", "2026", "03", "02")
    os.makedirs(folder)
    for name, payload in (("a.pb", good), ("b.pb", good[:20]), ("notes.txt", b"skip me")):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(payload)
    snaps = S.scan_snapshot_files(spark, os.path.join(scratch, "feeds"))
    assert sorted(os.path.basename(r.path) for r in snaps.collect()) == ["a.pb", "b.pb"]
    dec = {os.path.basename(r.path): r for r in S.decode_snapshots(snaps).collect()}
    assert dec["a.pb"].entity_count == 1 and dec["b.pb"].error is not None
    stream = S.stream_snapshot_files(spark, os.path.join(scratch, "feeds"))
    q = (
        stream.writeStream.format("memory").queryName("landed_snapshots")
        .option("checkpointLocation", os.path.join(scratch, "ck"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    assert spark.table("landed_snapshots").count() == 2


def test_out_of_range_times_do_not_fail_the_batch(spark):
    big = _snapshot([{"id": "e1", "lat": 1.0, "lon": 2.0, "vid": "v", "ts": 2**64 - 1}], header_ts=2**63)
    rows = [("big.pb", FETCHED, big), ("ok.pb", FETCHED, _snapshot([{"id": "e2", "vid": "w", "ts": 5}]))]
    snaps = spark.createDataFrame(rows, "path string, fetched_at timestamp, content binary")
    dec = {r.path: r for r in S.decode_snapshots(snaps).collect()}
    assert dec["big.pb"].error is None and dec["big.pb"].header_timestamp is None
    assert dec["big.pb"].entities[0].timestamp is None and dec["ok.pb"].entities[0].timestamp == 5


def test_decoded_rows_leave_a_task_before_it_has_decoded_its_whole_batch():
    content = _snapshot([{"id": f"e{i}", "lat": 1.5, "lon": 2.5, "vid": f"v{i}"} for i in range(100)])
    count = 4 * S.DECODE_BYTES // len(content)
    paths = [f"{i}.pb" for i in range(count)]
    batch = pa.RecordBatch.from_pydict({
        "path": paths, "fetched_at": pa.array([FETCHED] * count, pa.timestamp("us", "UTC")), "content": [content] * count,
    })
    parts = list(S._decode_batches([batch], None))
    assert [path for part in parts for path in part["path"].to_pylist()] == paths
    assert max(part.num_rows for part in parts) * len(content) < S.DECODE_BYTES + len(content)
    assert all(entities.is_valid and len(entities) == 100 for part in parts for entities in part["entities"])
