"""The chained streams against one batch over the same snapshots, with stops in between."""

import os
from collections import Counter

from pyspark.sql import functions as F

from geofleet.operators import geofence as GF
from geofleet.plans import feed, fences
from geofleet.sources.topic_folder import read_folder
from geofleet.streaming import application, jobs
from tests.helpers import inside

STATE = ["id", "latitude", "longitude", "speed", "bearing", "unix_seconds(timestamp) AS seconds"]


def _expected(spark, tables):
    """Each vehicle's state with its events, straight from the snapshots."""
    catalog = [row.coordinates for row in fences.fences(spark, tables).collect()]
    events, within = Counter(), Counter()
    for row in feed.position_enrich(spark, tables).collect():
        if row.latitude is not None and row.longitude is not None:
            events[row.vehicle_id] += len(catalog)
            within[row.vehicle_id] += sum(inside(row.longitude, row.latitude, ring) for ring in catalog)
    state = feed.snapshot_latest_vehicle_state(spark, tables).selectExpr(*STATE).collect()
    return sorted(map(repr, ((*row, events[row.id], within[row.id]) for row in state)))


def test_stops_between_stages_lose_and_repeat_nothing(spark, data_root, scratch):
    tables, landed = os.path.join(data_root, "odd"), f"{scratch}/landed"
    snapshots = spark.read.parquet(f"{tables}/feed_snapshots.parquet")
    catalog = GF.snapshot_catalog(spark.read.parquet(f"{tables}/geofences.parquet"))

    def run(*names):
        stream = spark.readStream.schema(snapshots.schema).option("maxFilesPerTrigger", 1).parquet(landed)
        stages = application.stages(spark, stream, catalog, f"{scratch}/app", f"{scratch}/checkpoints", {"availableNow": True})
        for name in names or stages:
            stages[name]().awaitTermination()

    part = F.pmod(F.xxhash64("path"), F.lit(3))
    snapshots.where(part == 0).coalesce(1).write.mode("append").parquet(landed)
    run("ingest")
    snapshots.where(part == 1).coalesce(1).write.mode("append").parquet(landed)
    run("ingest", "results", "events")
    snapshots.where(part == 2).coalesce(1).write.mode("append").parquet(landed)
    run()
    run()
    state = jobs.latest_batch(spark, f"{scratch}/app/vehicles/state")
    board = application.vehicle_board(state, spark.read.parquet(f"{scratch}/app/events/log"))
    got = board.selectExpr(*STATE, "zone_events", "inside_events").collect()
    assert sorted(repr(tuple(row)) for row in got) == _expected(spark, tables)
    for topic in ("positions", "results"):
        offsets = sorted(row.offset for row in read_folder(spark, f"{scratch}/app/{topic}").select("offset").collect())
        assert offsets == list(range(len(offsets))) and offsets
    total = jobs.latest_batch(spark, f"{scratch}/app/events/counts").first().geofence_events
    assert total == spark.read.parquet(f"{scratch}/app/events/log").count()
