"""Whole jobs over the stored sf0.001 tables: reruns, restarts and plan shape."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from geofleet.operators import events as E
from geofleet.plans import common, dashboard, feed, fences, processor, topic, zones
from geofleet.sources.tables import read_table, read_version, write_version


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_log_store_is_idempotent(spark, tables, scratch):
    log = f"{scratch}/log"
    first = dashboard.event_log_store(spark, tables, log_path=log).count()
    again = dashboard.event_log_store(spark, tables, log_path=log).count()
    assert first == again == E.event_count_from_records(common.results(spark, tables)).first()[0]
    assert "day" in spark.read.parquet(log).columns


def test_vehicle_state_merge_is_idempotent(spark, tables, scratch):
    path = f"{scratch}/state"
    once = sorted(map(tuple, dashboard.vehicle_state_merge(spark, tables, state_path=path).collect()), key=repr)
    twice = sorted(map(tuple, dashboard.vehicle_state_merge(spark, tables, state_path=path).collect()), key=repr)
    assert once == twice
    stored = read_table(spark, tables, "fleet_state").select("id")
    merged_ids = {r[0] for r in once}
    assert {r.id for r in stored.collect()} <= merged_ids


def test_incremental_run_processes_only_later_records(spark, tables, scratch, monkeypatch):
    records = common.positions(spark, tables)
    snap = common.catalog(spark, tables)
    stop = datetime(2026, 3, 5, tzinfo=timezone.utc)
    write_version(processor.committed_offsets(records, stop), f"{scratch}/offsets")
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(processor, "write_version", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        processor.run_incremental(spark, records, snap, f"{scratch}/offsets", f"{scratch}/results")
    out = processor.run_incremental(spark, records, snap, f"{scratch}/offsets", f"{scratch}/results")
    committed = processor.committed_offsets(records, stop)
    expected = records.join(committed, "partition").where(F.col("offset") > F.col("committed")).count()
    assert out.count() == expected
    new = {r.partition: r.committed for r in read_version(spark, f"{scratch}/offsets").collect()}
    assert new == {r.partition: r["max(offset)"] for r in records.groupBy("partition").agg(F.max("offset")).collect()}
    again = processor.run_incremental(spark, records, snap, f"{scratch}/offsets", f"{scratch}/results")
    assert again.count() == 0
    assert spark.read.parquet(f"{scratch}/results").count() == expected


def test_processor_plan_is_native_and_unshuffled(spark, tables):
    out = processor.process(read_table(spark, tables, "position_records"), common.catalog(spark, tables))
    plan = _plan(out)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The stored cover is sent to the positions; these stay where they are.
    assert "CartesianProduct" not in plan and "Exchange" not in plan.replace("BroadcastExchange", "")


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(topic.shared_vehicle_ids(spark, tables))
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in plan


def test_sparse_join_uses_broadcast_not_cartesian(spark, tables):
    plan = _plan(fences.point_in_polygon(spark, tables))
    assert "CartesianProduct" not in plan
    assert "Broadcast" in plan


def test_feed_jobs_report_bad_snapshots(spark, tables, scratch):
    out = feed.feed_ingest_batch(spark, tables, output_dir=scratch)
    errors = spark.read.parquet(f"{scratch}/errors")
    health = feed.snapshot_health(spark, tables)
    assert errors.count() == health.where("not decoded").count()
    assert out.count() == health.agg(F.sum("vehicle_entities")).first()[0]


def test_dashboard_refresh_writes_side_tables(spark, tables, scratch):
    counters = dashboard.dashboard_refresh(spark, tables, output_dir=scratch).first()
    state = spark.read.parquet(f"{scratch}/vehicle_state")
    assert counters.active_vehicles == state.count() == dashboard.active_vehicle_count(spark, tables).first()[0]
    assert spark.read.parquet(f"{scratch}/recent_events").count() == 10


def test_occupancy_counts_agree_with_pairs(spark, tables):
    windows = zones.zone_occupancy_windows(spark, tables).agg(F.sum("reports")).first()[0]
    pairs = fences.point_in_polygon(spark, tables).count()
    assert windows == pairs
