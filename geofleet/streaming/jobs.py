"""Stream jobs run over stored tables until every available record is processed.

Each job reads a stored table as a file stream, runs its standing query with
an available-now trigger into a fresh folder under the shared checkpoint
folder, waits for it to finish and returns the final output table. The same
``start_*`` queries run continuously against live sources.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.operators import events as E
from geofleet.plans.common import catalog, utc
from geofleet.sources.tables import new_work_dir, read_table, read_table_stream
from geofleet.sources.topic_folder import read_folder
from geofleet.streaming import application
from geofleet.streaming import queries as Q
from geofleet.streaming.service import start_processor

AVAILABLE_NOW = {"availableNow": True}


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table_stream(utc(spark), tables_dir, name)


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the highest ``batch_id=N`` folder under root (tables rewritten whole per batch).

    The newest batch is found from the folder listing, so only its files are read.
    """
    ids = [
        int(m.group(1))
        for f in spark.read.parquet(root).inputFiles()
        for m in [re.search(r"batch_id=(\d+)", f)]
        if m
    ]
    return spark.read.parquet(f"{root}/batch_id={max(ids)}")


def stream_geofence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processor as a stream over the positions archive; returns its result records."""
    work = new_work_dir(spark, "stream_geofence")
    snap = catalog(spark, tables_dir)
    _run(Q.start_geofence(_stream(spark, tables_dir, "position_records"), snap,
                          f"{work}/out", f"{work}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/out")


def stream_inside_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inside pairs appended by a stream; returns the stored pairs."""
    work = new_work_dir(spark, "stream_inside_pairs")
    snap = catalog(spark, tables_dir)
    _run(Q.start_inside_pairs(_stream(spark, tables_dir, "position_records"), snap,
                              f"{work}/out", f"{work}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/out")


def stream_position_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed positions landed by a stream into a day-partitioned table; returns it."""
    work = new_work_dir(spark, "stream_position_archive")
    _run(Q.start_position_archive(_stream(spark, tables_dir, "position_records"),
                                  f"{work}/out", f"{work}/checkpoint", AVAILABLE_NOW))
    out = spark.read.parquet(f"{work}/out")
    return out.select(
        "day", "partition", "offset", "timestamp", "entity_id", "vehicle_id", "latitude",
        "longitude", "speed", "bearing", "feed_time", "processing_timestamp", "corrupt",
    )


def stream_corrupt_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable records routed by a stream to a quarantine table; returns it."""
    work = new_work_dir(spark, "stream_corrupt_quarantine")
    _run(Q.start_corrupt_quarantine(_stream(spark, tables_dir, "position_records"),
                                    f"{work}/quarantine", f"{work}/passing",
                                    f"{work}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/quarantine").drop("batch_id")


def stream_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots turned into position messages by a stream; returns the messages."""
    work = new_work_dir(spark, "stream_feed_ingest")
    _run(Q.start_feed_ingest(_stream(spark, tables_dir, "feed_snapshots"),
                             f"{work}/out", f"{work}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/out/positions").select("path", "entity_ord", "value")


def stream_vehicle_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest vehicle state kept by a stateful stream; returns the final state."""
    work = new_work_dir(spark, "stream_vehicle_state")
    _run(Q.start_vehicle_state(_stream(spark, tables_dir, "position_records"),
                               f"{work}/out", f"{work}/checkpoint", AVAILABLE_NOW))
    state = latest_batch(spark, f"{work}/out/state")
    return state.select("id", "latitude", "longitude", "speed", "bearing", "timestamp")


def stream_event_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event log, counts and newest events kept by a stream; returns the ten newest."""
    work = new_work_dir(spark, "stream_event_feed")
    _run(Q.start_event_feed(_stream(spark, tables_dir, "zone_result_records"),
                            f"{work}/out", f"{work}/checkpoint", AVAILABLE_NOW))
    return current_recent(spark, f"{work}/out/recent")


def current_recent(spark: SparkSession, recent_root: str) -> DataFrame:
    """The current newest events: the newest batch's stored running top k."""
    return latest_batch(spark, recent_root).select(
        "rank", "partition", "offset", "fence_ord", *E.EVENT_FIELDS, "timestamp"
    )


def stream_dashboard_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active vehicles and zone events counted by two streams; returns the final row."""
    work = new_work_dir(spark, "stream_dashboard_counters")
    _run(Q.start_counter(Q.active_vehicles_stream(_stream(spark, tables_dir, "position_records")),
                         f"{work}/active", f"{work}/checkpoint-active", AVAILABLE_NOW))
    _run(Q.start_counter(Q.event_total_stream(_stream(spark, tables_dir, "zone_result_records")),
                         f"{work}/events", f"{work}/checkpoint-events", AVAILABLE_NOW))
    active = latest_batch(spark, f"{work}/active").withColumn("_k", F.lit(1))
    total = latest_batch(spark, f"{work}/events").withColumn("_k", F.lit(1))
    return active.join(total, "_k").select(
        F.col("active_vehicles").cast("bigint"), F.col("geofence_events").cast("bigint")
    )


def stream_zone_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and exits from a stream keeping each vehicle's fences as state."""
    work = new_work_dir(spark, "stream_zone_transitions")
    snap = catalog(spark, tables_dir)
    _run(Q.start_zone_transitions(_stream(spark, tables_dir, "position_records"), snap,
                                  f"{work}/out", f"{work}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/out")


def stream_zone_occupancy_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermarked five-minute occupancy from a stream; returns the closed windows."""
    work = new_work_dir(spark, "stream_zone_occupancy_windows")
    snap = catalog(spark, tables_dir)
    _run(Q.start_zone_occupancy_windows(_stream(spark, tables_dir, "position_records"), snap,
                                        f"{work}/out", f"{work}/checkpoint",
                                        trigger=AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/out")


def processor_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standing processor over the positions archive and the newest valid catalog document."""
    work = new_work_dir(spark, "processor_service")
    documents = read_table(spark, tables_dir, "catalog_files")
    _run(start_processor(_stream(spark, tables_dir, "position_records"), documents, f"{work}/results", f"{work}/checkpoint", AVAILABLE_NOW))
    return read_folder(spark, f"{work}/results").select(F.col("key").cast("string"), F.col("value").cast("string"))


def stream_feed_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole application as chained streams, from landed snapshots to the vehicles on the dashboard."""
    work = new_work_dir(spark, "stream_feed_to_dashboard")
    snapshots = _stream(spark, tables_dir, "feed_snapshots")
    for start in application.stages(spark, snapshots, catalog(spark, tables_dir), work, f"{work}/checkpoints", AVAILABLE_NOW).values():
        _run(start())
    return application.vehicle_board(latest_batch(spark, f"{work}/vehicles/state"), spark.read.parquet(f"{work}/events/log"))
