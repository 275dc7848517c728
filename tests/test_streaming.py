"""Streams equal batches across several micro-batches and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from geofleet.operators import events as E
from geofleet.operators import geofence as GF
from geofleet.operators import positions as P
from geofleet.operators import zones as Z
from geofleet.plans import dashboard, processor
from geofleet.sources import feed as S
from geofleet.sources.tables import read_table, read_table_stream
from geofleet.streaming import jobs
from geofleet.streaming import queries as Q

ONCE = {"availableNow": True}


def _land_in_chunks(df, folder, column, chunks=3):
    """Write the table in `chunks` separate landings, returning a function that lands the next."""
    ordered = df.withColumn("_chunk", F.abs(F.hash(column)) % chunks)
    state = {"next": 0}

    def land():
        i = state["next"]
        ordered.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)
        state["next"] += 1

    return land


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _run_three_times(land, start):
    for _ in range(3):
        land()
        q = start()
        q.awaitTermination()
        assert q.exception() is None


def test_geofence_and_pairs_streams(spark, tables, scratch):
    recs = read_table(spark, tables, "position_records")
    land = _land_in_chunks(recs, f"{scratch}/in/position_records.parquet", "offset")
    snap = GF.snapshot_catalog(read_table(spark, tables, "geofences"))

    def start_both():
        stream = read_table_stream(spark, f"{scratch}/in", "position_records")
        a = Q.start_geofence(stream, snap, f"{scratch}/geo", f"{scratch}/ck-geo", ONCE)
        a.awaitTermination()
        return Q.start_inside_pairs(stream, snap, f"{scratch}/pairs", f"{scratch}/ck-pairs", ONCE)

    _run_three_times(land, start_both)
    assert _multiset(spark.read.parquet(f"{scratch}/geo")) == _multiset(processor.process(recs, snap))
    pts = P.located_filter(recs).select("partition", "offset", "latitude", "longitude")
    batch_pairs = GF.inside_pairs(pts, snap).select("partition", "offset", "fence_ord", "geofence_id")
    assert _multiset(spark.read.parquet(f"{scratch}/pairs")) == _multiset(batch_pairs)


def test_state_transitions_and_counters(spark, tables, scratch):
    recs = read_table(spark, tables, "position_records")
    land = _land_in_chunks(recs, f"{scratch}/in/position_records.parquet", "partition")
    snap = GF.snapshot_catalog(read_table(spark, tables, "geofences"))

    def start_all():
        stream = read_table_stream(spark, f"{scratch}/in", "position_records")
        for q in (
            Q.start_vehicle_state(stream, f"{scratch}/state", f"{scratch}/ck-state", ONCE),
            Q.start_zone_transitions(stream, snap, f"{scratch}/trans", f"{scratch}/ck-trans", ONCE),
            Q.start_counter(Q.active_vehicles_stream(stream), f"{scratch}/active", f"{scratch}/ck-a", ONCE),
        ):
            q.awaitTermination()
            assert q.exception() is None
        return Q.start_position_archive(stream, f"{scratch}/archive", f"{scratch}/ck-arch", ONCE)

    _run_three_times(land, start_all)
    state = jobs.latest_batch(spark, f"{scratch}/state/state").select(
        "id", "latitude", "longitude", "speed", "bearing", "timestamp"
    )
    batch_state = dashboard.latest_state(recs).select("id", "latitude", "longitude", "speed", "bearing", "timestamp")
    assert _multiset(state) == _multiset(batch_state)
    assert jobs.latest_batch(spark, f"{scratch}/active").first().active_vehicles == batch_state.count()
    assert spark.read.parquet(f"{scratch}/archive").count() == recs.count()
    # Chunks are whole topic partitions, so a vehicle's reports can arrive in a
    # later batch than reports ordered after them; transitions are checked on
    # in-order input in test_transitions_stream_in_order.
    assert spark.read.parquet(f"{scratch}/trans").count() > 0


def test_transitions_stream_in_order(spark, tables, scratch):
    recs = read_table(spark, tables, "position_records")
    snap = GF.snapshot_catalog(read_table(spark, tables, "geofences"))
    day = F.to_date("timestamp")
    days = sorted(r[0] for r in recs.select(day).distinct().collect())
    cut = [days[: len(days) // 3], days[len(days) // 3: 2 * len(days) // 3], days[2 * len(days) // 3:]]
    for part in cut:
        recs.where(day.isin(part)).coalesce(1).write.mode("append").parquet(f"{scratch}/in/position_records.parquet")
        q = Q.start_zone_transitions(read_table_stream(spark, f"{scratch}/in", "position_records"), snap,
                                     f"{scratch}/trans", f"{scratch}/ck-trans", ONCE)
        q.awaitTermination()
    cols = ["id", "fence_ord", "partition", "offset", "transition"]
    trans = spark.read.parquet(f"{scratch}/trans").select(*cols)
    batch = Z.transitions(P.reports(recs), snap).select(*cols)
    assert _multiset(trans) == _multiset(batch)


def test_event_feed_and_quarantine(spark, tables, scratch):
    res = read_table(spark, tables, "zone_result_records")
    land = _land_in_chunks(res, f"{scratch}/in/zone_result_records.parquet", "offset")
    recs = read_table(spark, tables, "position_records")
    land_pos = _land_in_chunks(recs, f"{scratch}/in/position_records.parquet", "offset")

    def start():
        land_pos()
        a = Q.start_corrupt_quarantine(read_table_stream(spark, f"{scratch}/in", "position_records"),
                                       f"{scratch}/q", f"{scratch}/pass", f"{scratch}/ck-q", ONCE)
        a.awaitTermination()
        return Q.start_event_feed(read_table_stream(spark, f"{scratch}/in", "zone_result_records"),
                                  f"{scratch}/feed", f"{scratch}/ck-feed", ONCE)

    _run_three_times(land, start)
    recent = jobs.current_recent(spark, f"{scratch}/feed/recent")
    batch = E.recent_events(E.decode_events(res))
    cols = ["rank", "partition", "offset", "fence_ord", "geofence_id", "is_inside"]
    assert _multiset(recent.select(*cols)) == _multiset(batch.select(*cols))
    total = jobs.latest_batch(spark, f"{scratch}/feed/counts").first().geofence_events
    assert total == E.event_count_from_records(res).first()[0]
    assert spark.read.parquet(f"{scratch}/feed/log").count() == total
    quarantined, passing = P.quarantine_split(recs)
    assert _multiset(spark.read.parquet(f"{scratch}/q").drop("batch_id")) == _multiset(quarantined)
    assert spark.read.parquet(f"{scratch}/pass").count() == passing.count()


def test_feed_ingest_stream(spark, tables, scratch):
    snaps = read_table(spark, tables, "feed_snapshots")
    land = _land_in_chunks(snaps, f"{scratch}/in/feed_snapshots.parquet", "path")
    _run_three_times(land, lambda: Q.start_feed_ingest(
        read_table_stream(spark, f"{scratch}/in", "feed_snapshots"), f"{scratch}/out", f"{scratch}/ck", ONCE))
    got = spark.read.parquet(f"{scratch}/out/positions").select("path", "entity_ord", "value")
    from geofleet.operators import feed as FD
    batch = FD.position_messages(FD.vehicle_entities(FD.explode_entities(S.decode_snapshots(snaps))))
    assert _multiset(got) == _multiset(batch)


def test_occupancy_windows_close_by_watermark(spark, tables, scratch):
    recs = read_table(spark, tables, "position_records")
    snap = GF.snapshot_catalog(read_table(spark, tables, "geofences"))
    day = F.to_date("timestamp")
    days = sorted(r[0] for r in recs.select(day).distinct().collect())
    for part in (days[: len(days) // 2], days[len(days) // 2:]):
        recs.where(day.isin(part)).coalesce(1).write.mode("append").parquet(f"{scratch}/in/position_records.parquet")
        q = Q.start_zone_occupancy_windows(read_table_stream(spark, f"{scratch}/in", "position_records"), snap,
                                           f"{scratch}/win", f"{scratch}/ck-win", trigger=ONCE)
        q.awaitTermination()
        assert q.exception() is None
    got = spark.read.parquet(f"{scratch}/win")
    watermark = recs.agg(F.max("timestamp")).first()[0].timestamp() - 600
    batch = Z.occupancy_windows(P.reports(recs), snap).where(
        F.unix_seconds("window_end") <= F.lit(watermark)
    )
    emitted = got.where(F.unix_seconds("window_end") <= F.lit(watermark))
    assert _multiset(emitted) == _multiset(batch)
    assert got.count() <= Z.occupancy_windows(P.reports(recs), snap).count()


def test_event_counter_stream(spark, tables, scratch):
    res = read_table(spark, tables, "zone_result_records")
    land = _land_in_chunks(res, f"{scratch}/in/zone_result_records.parquet", "offset")
    _run_three_times(land, lambda: Q.start_counter(
        Q.event_total_stream(read_table_stream(spark, f"{scratch}/in", "zone_result_records")),
        f"{scratch}/events", f"{scratch}/ck", ONCE))
    total = jobs.latest_batch(spark, f"{scratch}/events").first().geofence_events
    assert total == E.event_count_from_records(res).first()[0]


def test_stream_counters_equal_dashboard_refresh(spark, tables, scratch):
    streamed = jobs.stream_dashboard_counters(spark, tables).first()
    batch = dashboard.dashboard_refresh(spark, tables, output_dir=f"{scratch}/dash").first()
    assert (streamed.active_vehicles, streamed.geofence_events) == (batch.active_vehicles, batch.geofence_events)
