"""Standing Structured Streaming queries.

Each ``start_*`` function takes an input stream (a Kafka topic or a folder of
landed files with the same columns), output locations and a caller-given
checkpoint folder, and returns the running ``StreamingQuery``. Progress lives
in the checkpoint, so a query stopped and started again with the same
checkpoint resumes where it left off. Outputs are written either by Spark's
file sink (exactly once through its commit log) or in ``foreachBatch`` into a
folder named by the batch id, overwritten on replay, so a micro-batch re-run
after a failure adds nothing twice.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from geofleet.functions.times import utc_date
from geofleet.operators import events as E
from geofleet.operators import feed as FD
from geofleet.operators import fleet as FL
from geofleet.operators import geofence as GF
from geofleet.operators import positions as P
from geofleet.operators import zones as Z
from geofleet.operators.geofence import CatalogSnapshot
from geofleet.sources import feed as S
from geofleet.sources.topic_folder import path_exists


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"}))


def batch_dir(root: str, batch_id: int) -> str:
    """Folder for one micro-batch's output; replaying the batch overwrites it."""
    return f"{root}/batch_id={batch_id}"


# ---------------------------------------------------------------------------
# Stateless streams


def start_geofence(
    records: DataFrame,
    snapshot: CatalogSnapshot,
    output_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    sink_format: str = "parquet",
    sink_options: dict | None = None,
) -> StreamingQuery:
    """The processor: positions topic in, one keyed result record per record out.

    The catalog is the snapshot taken when the query was built. With
    ``sink_format="kafka"`` and the broker options, records go to a live topic
    as (key, value) strings; otherwise (partition, offset, key, value) rows are
    appended to a table folder.
    """
    from geofleet.plans.processor import process

    out = process(records, snapshot)
    if sink_format == "kafka":
        out = out.select("key", "value")
    writer = (
        out.writeStream.format(sink_format)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .options(**(sink_options or {}))
    )
    if sink_format != "kafka":
        writer = writer.option("path", output_path).option("compression", "zstd")
    return _trigger(writer, trigger).start()


def start_geofence_topic_sink(
    records: DataFrame,
    snapshot: CatalogSnapshot,
    bootstrap_servers: str,
    topic: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """The processor writing to a live Kafka topic, as deployed."""
    return start_geofence(
        records,
        snapshot,
        output_path="",
        checkpoint=checkpoint,
        trigger=trigger,
        sink_format="kafka",
        sink_options={"kafka.bootstrap.servers": bootstrap_servers, "topic": topic},
    )


def start_inside_pairs(
    records: DataFrame, snapshot: CatalogSnapshot, output_path: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append (partition, offset, fence_ord, geofence_id) for each report inside a fence."""
    pts = P.located_filter(records).select("partition", "offset", "latitude", "longitude")
    pairs = GF.inside_pairs(pts, snapshot).select("partition", "offset", "fence_ord", "geofence_id")
    writer = (
        pairs.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def archive_rows(records: DataFrame) -> DataFrame:
    """Parsed positions with the record's day, ready for a day-partitioned archive."""
    p = P.parse_positions(records, keep=("partition", "offset", "timestamp"))
    return p.select(
        utc_date(F.col("record_time")).alias("day"),
        "partition",
        "offset",
        F.col("record_time").alias("timestamp"),
        "entity_id",
        F.col("vehicle.id").alias("vehicle_id"),
        F.col("position.latitude").alias("latitude"),
        F.col("position.longitude").alias("longitude"),
        F.col("position.speed").alias("speed"),
        F.col("position.bearing").alias("bearing"),
        F.col("timestamp").alias("feed_time"),
        "processing_timestamp",
        (~F.col("is_object")).alias("corrupt"),
    )


def start_position_archive(
    records: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Land parsed positions as a table partitioned by day, exactly once."""
    rows = archive_rows(records)
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy("day")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def start_corrupt_quarantine(
    records: DataFrame, quarantine_path: str, passing_path: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Route unreadable records to a quarantine table and pass the rest on."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        quarantined, passing = P.quarantine_split(batch)
        quarantined.write.mode("overwrite").parquet(batch_dir(quarantine_path, batch_id))
        passing.write.mode("overwrite").parquet(batch_dir(passing_path, batch_id))
        batch.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_feed_ingest(
    snapshots: DataFrame, output_dir: str, checkpoint: str, trigger: dict | None = None,
    descriptor_set: bytes | None = None,
) -> StreamingQuery:
    """Decode newly landed snapshots into position messages; report bad ones and carry on.

    Writes ``positions`` (path, entity_ord, key, value) and ``errors`` (path,
    fetched_at, error) per micro-batch. The default trigger polls every 30 seconds.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = S.decode_snapshots(batch, descriptor_set).persist()
        decoded.where("error is not null").select("path", "fetched_at", "error").write.mode(
            "overwrite"
        ).parquet(batch_dir(f"{output_dir}/errors", batch_id))
        msgs = FD.position_messages(FD.vehicle_entities(FD.explode_entities(decoded)))
        msgs.selectExpr("path", "entity_ord", "CAST(NULL AS BINARY) AS key", "value").write.mode(
            "overwrite"
        ).parquet(batch_dir(f"{output_dir}/positions", batch_id))
        decoded.unpersist()

    writer = snapshots.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


# ---------------------------------------------------------------------------
# Stateful streams


def state_rows(records: DataFrame, keep: tuple[str, ...] = FL.ARRIVAL) -> DataFrame:
    """Normalized rows with the columns kept that tell their arrival order."""
    return P.normalize_vehicles(
        records.withColumnRenamed("timestamp", "record_time"),
        keep=keep,
    )


def start_vehicle_state(
    records: DataFrame, output_dir: str, checkpoint: str, trigger: dict | None = None, order: tuple[str, ...] = FL.ARRIVAL
) -> StreamingQuery:
    """Keep the latest row per vehicle, by ``order``, and the active vehicle count current.

    The aggregation state holds one row per vehicle id (ids never expire). Each
    micro-batch rewrites ``state`` and ``count`` whole; both are bounded by the
    fleet size, not by the data.
    """
    latest = FL.latest_state(state_rows(records, tuple(dict.fromkeys((*FL.ARRIVAL, *order)))), order=order)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(batch_dir(f"{output_dir}/state", batch_id))
        batch.agg(F.count(F.lit(1)).alias("active_vehicles")).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        ).write.mode("overwrite").parquet(batch_dir(f"{output_dir}/count", batch_id))
        batch.unpersist()

    writer = (
        latest.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def previous_batch_dir(spark, root: str, batch_id: int) -> str | None:
    """The folder of the batch before, if any. Every batch writes one, so no listing is needed."""
    before = batch_dir(root, batch_id - 1)
    return before if batch_id and path_exists(spark, before) else None


def start_event_feed(
    results: DataFrame, output_dir: str, checkpoint: str, trigger: dict | None = None, k: int = 10
) -> StreamingQuery:
    """Append each micro-batch's events to the log and keep the count and k newest current.

    Each batch folds its events into the previous batch's stored running total
    and k newest, so the current state is always the newest batch folder and
    never needs a rescan of the log. A replayed batch recomputes from the same
    previous folder and overwrites its own, so nothing is counted twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = E.decode_events(batch).drop("event_time").persist()
        events.write.mode("overwrite").parquet(batch_dir(f"{output_dir}/log", batch_id))
        count = E.event_count(events)
        newest = E.recent_events(events, k).drop("rank")
        prev_count = previous_batch_dir(spark, f"{output_dir}/counts", batch_id)
        if prev_count:
            count = count.unionByName(spark.read.parquet(prev_count)).agg(
                F.sum("geofence_events").cast("bigint").alias("geofence_events")
            )
        prev_recent = previous_batch_dir(spark, f"{output_dir}/recent", batch_id)
        if prev_recent:
            newest = newest.unionByName(spark.read.parquet(prev_recent).drop("rank"))
        count.write.mode("overwrite").parquet(batch_dir(f"{output_dir}/counts", batch_id))
        E.newest_events(newest, k).write.mode("overwrite").parquet(
            batch_dir(f"{output_dir}/recent", batch_id)
        )
        events.unpersist()

    writer = results.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_counter(
    frame: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a one-row aggregate current in a table, rewritten per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            batch_dir(output_path, batch_id)
        )

    writer = frame.writeStream.outputMode("complete").foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, trigger).start()


def active_vehicles_stream(records: DataFrame) -> DataFrame:
    """Distinct vehicle ids seen so far, counted; a null id counts once."""
    ids = P.normalize_vehicles(records).select("id").dropDuplicates(["id"])
    return ids.groupBy().agg(F.count(F.lit(1)).alias("active_vehicles"))


def event_total_stream(results: DataFrame) -> DataFrame:
    """Total result elements seen so far."""
    return E.event_count_from_records(results)


def start_zone_occupancy_windows(
    records: DataFrame, snapshot: CatalogSnapshot, output_path: str, checkpoint: str,
    minutes: int = 5, delay: str = "10 minutes", trigger: dict | None = None,
) -> StreamingQuery:
    """Per window and fence, vehicles and reports inside; each window is emitted once, when closed."""
    # The watermark follows every record, also those without a position.
    reps = P.reports(records.withWatermark("timestamp", delay))
    pairs = GF.inside_pairs(reps, snapshot)
    agg = pairs.groupBy(F.window("timestamp", f"{minutes} minutes").alias("w"), "fence_ord", "geofence_id").agg(
        F.size(F.collect_set("id")).cast("bigint").alias("vehicles"),
        F.count(F.lit(1)).alias("reports"),
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "fence_ord",
        "geofence_id",
        "vehicles",
        "reports",
    )
    writer = (
        agg.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


TRANSITION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("fence_ord", T.IntegerType()),
        T.StructField("geofence_id", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("transition", T.StringType()),
    ]
)
_INSIDE_STATE = T.StructType([T.StructField("inside", T.StringType())])


def _advance(key, frames, state):
    # One vehicle id per call: its reports of this micro-batch in arrival order,
    # compared with the fences it was inside after the previous batch. The
    # state maps fence_ord (as text) to the fence id.
    inside = json.loads(state.get[0]) if state.exists else {}
    out = []
    batch = pd.concat(list(frames), ignore_index=True)
    batch = batch.sort_values(["timestamp", "partition", "offset"], kind="mergesort")
    vid = key[0]
    for ts, part, off, zones in zip(batch["timestamp"], batch["partition"], batch["offset"], batch["zones"]):
        now = {str(int(z["fence_ord"])): z["geofence_id"] for z in (zones if zones is not None else [])}
        for k in sorted(set(now) - set(inside), key=int):
            out.append((vid, int(k), now[k], part, off, ts, "enter"))
        for k in sorted(set(inside) - set(now), key=int):
            out.append((vid, int(k), inside[k], part, off, ts, "exit"))
        inside = now
    state.update((json.dumps(inside),))
    yield pd.DataFrame(out, columns=[f.name for f in TRANSITION.fields])


def start_zone_transitions(
    records: DataFrame, snapshot: CatalogSnapshot, output_path: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Entries and exits per vehicle and fence, with the set of fences inside as state.

    State is one small set per vehicle id and survives restarts in the
    checkpoint; within a micro-batch a vehicle's reports are taken in arrival
    order, and a report arriving after a later-ordered one is taken as it comes.
    """
    from geofleet.session import ship_package

    ship_package(records.sparkSession)
    reps = Z.with_zone_set(P.reports(records), snapshot).select(
        "id", "partition", "offset", "timestamp", "zones"
    )
    out = reps.groupBy("id").applyInPandasWithState(
        _advance, TRANSITION, _INSIDE_STATE, "append", GroupStateTimeout.NoTimeout
    )
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()
