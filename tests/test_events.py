import json

from pyspark.sql import functions as F

from geofleet.operators import events as E
from geofleet.operators import geofence as GF
from geofleet.operators import positions as P
from tests.helpers import GRID_FENCES, fences_df, grid, message, record, records_df


def _result(vid, inside_flags, lat=1.0, lon=2.0):
    return json.dumps([
        {"geofence_id": f"z{i}", "geofence_name": f"Zone {i}", "vehicle_id": vid,
         "latitude": lat, "longitude": lon, "is_inside": flag}
        for i, flag in enumerate(inside_flags)
    ])


# Result records below are made up for the tests, including broken ones.
RESULTS = [
    record(0, _result("v1", [True, False, None])),
    record(1, _result(None, [False, True, False])),
    record(2, "[]"),
    record(3, None),
    record(4, '[{"geofence_id": "z0", "geofence_name": "Zo'),
    record(5, '{"geofence_id": "z0"}'),
    record(6, _result("", [True, True, True])),
    record(6, _result("", [True, True, True])),
]


def test_decode_and_labels(spark):
    ev = E.decode_events(spark.createDataFrame(RESULTS, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"))
    rows = ev.collect()
    assert len(rows) == 12
    assert {r.offset for r in rows} == {0, 1, 6}
    labels = {(r.offset, r.fence_ord): r.event for r in E.label_events(ev).collect()}
    assert labels[(0, 0)] == "Entered" and labels[(0, 1)] == "Exited" and labels[(0, 2)] == "Exited"
    assert {r.vehicle_id for r in rows} == {"v1", None, ""}


def test_decoding_reads_each_message_once(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    plan = E.decode_events(spark.createDataFrame(RESULTS, schema))._jdf.queryExecution().optimizedPlan().toString()
    assert [line for line in plan.splitlines() if "from_json" in line and "Filter" in line] == []


def test_counts_agree(spark):
    df = spark.createDataFrame(RESULTS, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    assert E.event_count(E.decode_events(df)).first()[0] == 12
    assert E.event_count_from_records(df).first()[0] == 12


def test_recent_events_order(spark):
    # Two located positions against seven fences: the newest record's fences
    # 6..0 come first, then fences 6..4 of the older one.
    snap = GF.snapshot_catalog(fences_df(spark, GRID_FENCES))
    lon, lat = grid([[30, 40]])[0]
    recs = records_df(spark, [record(0, message("a", lat, lon)), record(1, message("b", lat, lon))])
    encoded = GF.encode_results(GF.annotate(P.position_flatten(recs), snap))
    as_results = GF.result_records(encoded, keep=("partition", "offset")).join(
        recs.select("partition", "offset", "timestamp", "topic"), ["partition", "offset"]
    ).select(F.col("key").cast("binary"), F.col("value").cast("binary"), "topic", "partition", "offset", "timestamp")
    top = E.recent_events(E.decode_events(as_results)).orderBy("rank").collect()
    assert [(r.offset, r.fence_ord) for r in top] == [(1, f) for f in range(6, -1, -1)] + [(0, 6), (0, 5), (0, 4)]
    assert [r.rank for r in top] == list(range(1, 11))


def test_encode_round_trip(spark):
    snap = GF.snapshot_catalog(fences_df(spark, GRID_FENCES))
    lon, lat = grid([[18, 33]])[0]
    recs = records_df(spark, [record(0, message(None, lat, lon)), record(1, message("x", None, lon))])
    annotated = GF.annotate(P.position_flatten(recs), snap)
    encoded = GF.encode_results(annotated).collect()
    by_off = {r.offset: r.geofence_results for r in encoded}
    first = json.loads(by_off[0])
    assert len(first) == 7 and all("vehicle_id" in e and e["vehicle_id"] is None for e in first)
    assert [e["is_inside"] for e in first] == [True, False, False, True, False, False, False]
    assert by_off[1] == "[]"


def test_event_time_and_summary(spark):
    rows = [record(0, json.dumps([{"geofence_id": "a", "geofence_name": "A", "vehicle_id": "v",
                                    "latitude": 1, "longitude": 2, "is_inside": True, "timestamp": "3600"}])),
            record(1, _result("v", [True])), record(2, _result("w", [False]))]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    ev = E.decode_events(df)
    times = {r.offset: r.timestamp.timestamp() for r in E.event_default_time(ev).collect()}
    assert times[0] == 3600 and times[1] == rows[1][5].timestamp()
    fmt = {r.offset: r.time for r in E.format_event_time(ev).collect()}
    assert fmt[0] == "01:00:00" and fmt[1] == "00:00:01"
    summary = {r.geofence_id: r for r in E.zone_summary(ev).collect()}
    assert summary["z0"].events == 2 and summary["z0"].inside_events == 1
    assert summary["z0"].vehicles_inside == 1 and summary["z0"].geofence_name == "Zone 0"
    assert summary["a"].geofence_name == "A"


def test_result_transitions_match_brute_force(spark):
    import random

    from geofleet.operators import zones as Z

    rng = random.Random(5)
    rows, expected_in = [], []
    for i in range(300):
        vid = rng.choice(["0", "0", "a", "b", None, ""])
        flags = [rng.random() < 0.3 for _ in range(4)]
        secs = rng.randrange(0, 5 * 3600)
        value = _result(vid, flags) if rng.random() > 0.1 else "[]"
        rows.append(record(i, value, partition=i % 2, seconds=secs))
        expected_in.append((vid, flags if value != "[]" else None, secs, i % 2, i))
    rows += rows[:3]
    expected_in += expected_in[:3]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    got = {(r.vehicle_id, r.geofence_id, r.offset, r.transition) for r in Z.result_transitions(df).collect()}
    expected = set()
    state = {}
    for vid, flags, secs, part, off in sorted(expected_in, key=lambda x: (x[2], x[3], x[4])):
        if flags is None or vid in (None, ""):
            continue
        now = {f"z{i}" for i, f in enumerate(flags) if f}
        cur = state.get(vid, set())
        expected |= {(vid, z, off, "enter") for z in now - cur}
        expected |= {(vid, z, off, "exit") for z in cur - now}
        state[vid] = now
    assert got == expected


def test_nan_coordinates_stay_numbers(spark):
    # A made-up message whose coordinates are the non-standard NaN literal.
    snap = GF.snapshot_catalog(fences_df(spark, GRID_FENCES))
    recs = records_df(spark, [record(0, '{"position": {"latitude": NaN, "longitude": NaN}, "vehicle": {"id": "NaN"}}')])
    text = GF.encode_results(GF.annotate(P.position_flatten(recs), snap)).first().geofence_results
    assert '"latitude":NaN' in text and '"vehicle_id":"NaN"' in text
    parsed = json.loads(text)
    assert len(parsed) == 7 and all(e["latitude"] != e["latitude"] and e["is_inside"] is False for e in parsed)
    back = E.decode_events(
        spark.createDataFrame([(None, text.encode(), "t", 0, 0, record(0, None)[5])],
                              "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    ).collect()
    assert len(back) == 7 and all(r.latitude != r.latitude for r in back)


def test_days_and_display_times_ignore_the_session_zone(spark):
    from datetime import datetime, timezone

    from geofleet.operators import positions as P

    # 23:30 UTC is already the next day in Asia/Kolkata (+05:30).
    late = datetime(2026, 3, 2, 23, 30, tzinfo=timezone.utc)
    recs = [(None, json.dumps({"vehicle": {"id": "v"}, "entity_id": "e"}).encode(), "t", 0, 0, late)]
    results = [(None, _result("v", [True]).encode(), "t", 0, 0, late)]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        day = P.id_fallback_report(spark.createDataFrame(recs, schema)).first().day
        utc_text = E.format_event_time(E.decode_events(spark.createDataFrame(results, schema))).first().time
        ny_text = E.format_event_time(
            E.decode_events(spark.createDataFrame(results, schema)), zone="America/New_York"
        ).first().time
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day.isoformat() == "2026-03-02"
    assert utc_text == "23:30:00" and ny_text == "18:30:00"
