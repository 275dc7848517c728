import random
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from geofleet.operators import fleet as FL
from geofleet.operators import geofence as GF
from geofleet.operators import positions as P
from geofleet.operators import sequence
from geofleet.operators import zones as Z
from geofleet.plans import dashboard
from tests.helpers import GRID_FENCES, fences_df, grid, inside, message, record, records_df


def test_latest_state_takes_last_arrival_whole(spark):
    rows = [
        record(0, message("v1", 1.0, 2.0, feed_time="500")),
        record(1, message("v1", None, None, feed_time="100"), seconds=50),
        record(2, message(None, 5.0, 5.0, entity_id="e9")),
        record(3, message("", 6.0, 6.0, entity_id="e9"), seconds=1),
        record(4, "{bad"),
    ]
    state = {r.id: r for r in dashboard.latest_state(records_df(spark, rows)).collect()}
    assert set(state) == {"v1", "e9"}
    assert state["v1"].latitude is None and state["v1"].timestamp.timestamp() == 100
    assert state["v1"].last_offset == 1 and state["v1"].first_seen.timestamp() == rows[0][5].timestamp()
    assert state["e9"].latitude == 5.0 and state["e9"].last_offset == 2


def test_active_count_counts_null_id_once(spark):
    rows = [record(i, {"position": {"latitude": 1.0}}) for i in range(3)]
    rows += [record(5, message("a")), record(6, message("A")), record(7, message("a "))]
    assert FL.active_vehicle_count(P.normalize_vehicles(records_df(spark, rows))).first()[0] == 4


def test_merge_state_replaces_and_keeps(spark):
    stored = spark.createDataFrame(
        [("a", 1.0, 1.0, 1.0, 1.0, None, None), ("b", 2.0, 2.0, 2.0, 2.0, None, None)],
        "id string, latitude double, longitude double, speed double, bearing double, timestamp timestamp, updated_at timestamp",
    )
    latest = spark.createDataFrame(
        [("b", None, None, None, None, None, None), ("c", 3.0, 3.0, None, None, None, None)],
        "id string, latitude double, longitude double, speed double, bearing double, timestamp timestamp, updated_at timestamp",
    )
    got = {r.id: r for r in FL.merge_state(stored, latest).collect()}
    assert got["a"].latitude == 1.0 and got["b"].latitude is None and got["c"].latitude == 3.0


def _brute_transitions(reports, fences):
    by_id = defaultdict(list)
    for r in reports:
        by_id[r["id"]].append(r)
    out = set()
    visits = set()
    for vid, lst in by_id.items():
        lst.sort(key=lambda r: (r["ts"], r["partition"], r["offset"]))
        cur, open_ = set(), {}
        for r in lst:
            key = (r["partition"], r["offset"])
            now = {i for i, (_, _, ring) in enumerate(fences) if inside(r["lon"], r["lat"], ring)}
            for f in now - cur:
                out.add((vid, f, key, "enter"))
                open_[f] = [key, set()]
            for f in cur - now:
                out.add((vid, f, key, "exit"))
                k0, seen = open_.pop(f)
                visits.add((vid, f, k0, len(seen), False))
            for f in now:
                open_[f][1].add(key)
            cur = now
        for f, (k0, seen) in open_.items():
            visits.add((vid, f, k0, len(seen), True))
    return out, visits


def _random_reports(seed, n, hot_share=0.4):
    rng = random.Random(seed)
    rows, reports = [], []
    for i in range(n):
        vid = "0" if rng.random() < hot_share else f"v{rng.randrange(6)}"
        gx, gy = rng.randrange(0, 64), rng.randrange(0, 64)
        lon, lat = grid([[gx, gy]])[0]
        secs = rng.randrange(0, 6 * 3600)
        part = rng.randrange(3)
        rows.append(record(i, message(vid, lat, lon, entity_id=f"e{i}"), partition=part, seconds=secs))
        reports.append({"id": vid, "lat": lat, "lon": lon, "ts": secs, "partition": part, "offset": i})
    # Copies exported twice follow their original exactly.
    rows += rows[:5]
    reports += reports[:5]
    return rows, reports


@pytest.mark.parametrize("target_rows", [100_000, 40])
def test_transitions_and_visits_match_brute_force(spark, target_rows):
    # With a target of 40 rows the shared id "0" (about 240 rows) is split into
    # fine time buckets; with the default every id keeps one bucket.
    rows, reports = _random_reports(7, 600)
    snap = GF.snapshot_catalog(fences_df(spark, GRID_FENCES))
    reps = P.reports(records_df(spark, rows))
    trans = Z.transitions(reps, snap, target_rows=target_rows)
    got = {(r.id, r.fence_ord, (r.partition, r.offset), r.transition) for r in trans.collect()}
    expected, visits = _brute_transitions(reports, GRID_FENCES)
    assert got == expected
    got_visits = {
        (r.id, r.fence_ord, (r.enter_partition, r.enter_offset), r.reports, r.exited_at is None)
        for r in Z.dwell_sessions(reps, snap, target_rows=target_rows).collect()
    }
    assert got_visits == visits


def test_reports_meet_the_fences_once(spark, monkeypatch):
    tested, with_zone_set = spark.sparkContext.accumulator(0), Z.with_zone_set

    @F.udf("int")
    def counted(place):
        tested.add(1)
        return place

    monkeypatch.setattr(Z, "with_zone_set", lambda rows, snap: with_zone_set(rows.withColumn("partition", counted("partition")), snap))
    rows, _ = _random_reports(3, 200)
    snap = GF.snapshot_catalog(fences_df(spark, GRID_FENCES))
    assert Z.transitions(P.reports(records_df(spark, rows)), snap).collect()
    assert tested.value == len(rows)


def test_visits_shuffle_ordinary_reports_once(spark):
    rows, _ = _random_reports(5, 200)
    snap = GF.snapshot_catalog(fences_df(spark, GRID_FENCES))
    plan = Z.dwell_sessions(P.reports(records_df(spark, rows)), snap)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("target_rows", [100_000, 20])
def test_neighbour_and_rank_with_missing_keys_and_times(spark, target_rows):
    # Rows without a time come before all others of their key, also where the key is split.
    rows = [(key, None if i < 3 else i * 7, i) for key in ("a", None) for i in range(90)] + [("b", None, 1), ("c", 5, 1)]
    df = spark.createDataFrame(rows + rows[:4], "key string, s int, n int").select("key", F.timestamp_seconds("s").alias("ts"), "n")
    expected = {(key, n): (n - 1 if n and key not in ("b", "c") else None) for key, _, n in rows}
    after = {(key, n): (n + 1 if n < 89 and key not in ("b", "c") else None) for key, _, n in rows}
    for direction, wanted in (("previous", expected), ("next", after)):
        got = sequence.neighbour(df.distinct(), ["key"], None, ["ts", "n"], "n", "found", direction, target_rows).collect()
        assert len(got) == len(rows) and {(r.key, r.n): r.found for r in got} == wanted
    ranked = sequence.dense_position(df, ["key"], None, ["ts", "n"], "rank", "total", target_rows).collect()
    assert len(ranked) == len(rows) + 4
    assert {(r.key, r.n): (r["rank"], r.total) for r in ranked} == {
        (key, n): ((1, 1) if key in ("b", "c") else (n + 1, 90)) for key, _, n in rows
    }


def test_time_buckets_split_only_hot_keys(spark):
    rows = [("hot", i) for i in range(2000)] + [("cold", i * 50) for i in range(30)]
    df = spark.createDataFrame(rows, "key string, s int").withColumn(
        "ts", F.timestamp_seconds(F.col("s"))
    )
    b = sequence.time_buckets(df, ["key"], "ts", target_rows=100)
    per_key = {r.key: r.n for r in b.groupBy("key").agg(F.countDistinct("_bucket").alias("n")).collect()}
    assert per_key["cold"] == 1 and 15 <= per_key["hot"] <= 25
    sizes = [r[0] for r in b.where("key = 'hot'").groupBy("_bucket").count().select("count").collect()]
    assert max(sizes) <= 200
    fallback = sequence.time_buckets(df, ["key"], "ts", target_rows=100, max_hot_keys=0)
    assert fallback.where("key = 'hot'").select("_bucket").distinct().count() == 2000


def test_neighbour_across_buckets(spark):
    # One hot key spread over many buckets: the previous value must cross bucket edges.
    rows = [("k", i, i * 997 % 1000) for i in range(200)] + [("j", i, i) for i in range(3)]
    df = spark.createDataFrame(rows, "key string, t int, v int")
    got = sequence.neighbour(df, ["key"], (F.col("t") / 7).cast("int"), ["t"], "v", "prev")
    prev = {(r.key, r.t): r.prev for r in got.collect()}
    assert prev[("k", 0)] is None and prev[("j", 0)] is None
    assert all(prev[("k", i)] == (i - 1) * 997 % 1000 for i in range(1, 200))
    nxt = sequence.neighbour(df, ["key"], (F.col("t") / 7).cast("int"), ["t"], "v", "next", direction="next")
    nx = {(r.key, r.t): r.next for r in nxt.collect()}
    assert nx[("k", 199)] is None and all(nx[("k", i)] == (i + 1) * 997 % 1000 for i in range(199))
    ranked = sequence.dense_position(
        df.unionByName(df.limit(5)), ["key"], (F.col("t") / 7).cast("int"), ["t"], "rk"
    )
    assert {(r.key, r.t): r.rk for r in ranked.collect()}[("k", 150)] == 151


def test_entry_counts_and_occupancy(spark):
    rows, reports = _random_reports(11, 300)
    snap = GF.snapshot_catalog(fences_df(spark, GRID_FENCES))
    reps = P.reports(records_df(spark, rows))
    trans, _ = _brute_transitions(reports, GRID_FENCES)
    counts = {(r.fence_ord): (r.entries, r.vehicles) for r in Z.entry_counts_daily(Z.transitions(reps, snap)).collect()}
    for f in range(len(GRID_FENCES)):
        enters = [t for t in trans if t[1] == f and t[3] == "enter"]
        if enters:
            assert counts[f] == (len(enters), len({t[0] for t in enters}))
    windows = Z.occupancy_windows(reps, snap).collect()
    expected = defaultdict(lambda: [0, set()])
    for r in reports:
        for i, (_, _, ring) in enumerate(GRID_FENCES):
            if inside(r["lon"], r["lat"], ring):
                e = expected[(r["ts"] // 300, i)]
                e[0] += 1
                e[1].add(r["id"])
    got = {(int(w.window_start.timestamp() - 1772409600) // 300, w.fence_ord): (w.reports, w.vehicles) for w in windows}
    assert got == {k: (v[0], len(v[1])) for k, v in expected.items()}


def test_sketches_are_exact_for_small_groups(spark):
    rows, reports = _random_reports(3, 200)
    snap = GF.snapshot_catalog(fences_df(spark, GRID_FENCES))
    reps = P.reports(records_df(spark, rows))
    got = {r.fence_ord: r.vehicles for r in Z.approx_vehicles_per_zone_daily(reps, snap).collect()}
    for f, v in got.items():
        exact = {r["id"] for r in reports if inside(r["lon"], r["lat"], GRID_FENCES[f][2])}
        assert v == len(exact)
    q = {r.fence_ord: r for r in Z.approx_speed_quantiles(reps.withColumn("speed", F.col("offset").cast("double")), snap).collect()}
    for f, r in q.items():
        speeds = sorted(float(x["offset"]) for x in reports if inside(x["lon"], x["lat"], GRID_FENCES[f][2]))
        assert r.reports == len(speeds)
        rank = speeds.index(r.speed_p50) + 1
        assert abs(rank - 0.5 * len(speeds)) <= max(1, 0.01 * len(speeds)) + 1


def test_track_lines(spark):
    rows = [record(i, message("v", 47.0 + i, 8.0 + i)) for i in range(3)] + [record(9, message("w", 1.0, 1.0))]
    lines = FL.track_lines(P.reports(records_df(spark, rows))).collect()
    assert len(lines) == 1 and lines[0].points == 3
    assert '"coordinates":[[8.0,47.0],[9.0,48.0],[10.0,49.0]]' in lines[0].geometry


def test_dwell_daily_sums_closed_visits(spark):
    from datetime import datetime

    visits = spark.createDataFrame(
        [
            ("a", 0, "z", datetime(2026, 3, 2, 1, 0), datetime(2026, 3, 2, 1, 10)),
            ("a", 0, "z", datetime(2026, 3, 2, 2, 0), None),
            ("b", 0, "z", datetime(2026, 3, 2, 3, 0), datetime(2026, 3, 3, 3, 0)),
            ("b", 1, "y", datetime(2026, 3, 3, 3, 0), datetime(2026, 3, 3, 3, 0, 30)),
        ],
        "id string, fence_ord int, geofence_id string, entered_at timestamp, exited_at timestamp",
    )
    got = {(r.day.isoformat(), r.fence_ord): r for r in Z.dwell_daily(visits).collect()}
    z = got[("2026-03-02", 0)]
    assert (z.visits, z.closed_visits, z.dwell_seconds, z.vehicles) == (3, 2, 600 + 86400, 2)
    assert got[("2026-03-03", 1)].dwell_seconds == 30


def test_zone_jobs_do_not_depend_on_catalog_size(spark):
    rows, reports = _random_reports(13, 400)
    far = [(f"far{i}", "Far", [[20 + i / 100, 10.0], [20.005 + i / 100, 10.0], [20.0 + i / 100, 10.01]]) for i in range(25_000)]
    few = GF.snapshot_catalog(fences_df(spark, GRID_FENCES))
    many = GF.snapshot_catalog(fences_df(spark, GRID_FENCES + far))
    reps = P.reports(records_df(spark, rows))
    cols = ["id", "fence_ord", "geofence_id", "partition", "offset", "transition"]
    found = [sorted(map(tuple, Z.transitions(reps, catalog).select(*cols).collect())) for catalog in (few, many)]
    assert found[0] == found[1] and found[0]
    windows = [sorted(map(tuple, Z.occupancy_windows(reps, catalog).collect())) for catalog in (few, many)]
    assert windows[0] == windows[1]
