"""The whole application as chained streams, each fed from the topic that the one before writes.

    snapshots -> positions topic -> results topic -> event log, event count and newest events
                                 -> vehicle state and active vehicles

The topics are folders (``geofleet.sources.topic_folder``), which take each micro-batch once.
So any stream may stop at any point and go on from its own checkpoint later.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geofleet.operators import feed as FD
from geofleet.operators.geofence import CatalogSnapshot
from geofleet.plans.processor import process
from geofleet.sources import feed as S
from geofleet.sources import topic_folder
from geofleet.streaming import queries as Q


def start_ingest(snapshots: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Turn landed snapshots into records of the positions topic; list those that can't be decoded.

    A record's time is when its snapshot was fetched, and its key names the snapshot's path
    and the entity's place, so that records have the same order however they were landed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = S.decode_snapshots(batch, None).persist()
        failed = decoded.where("error is not null").select("path", "fetched_at", "error")
        failed.write.mode("overwrite").parquet(Q.batch_dir(f"{folder}/errors", batch_id))
        vehicles = FD.vehicle_entities(FD.explode_entities(decoded))
        place = F.concat("path", F.lit("\0"), F.lpad(F.col("entity_ord").cast("string"), 10, "0"))
        records = vehicles.select(place.alias("key"), F.col("vehicle_json").alias("value"), F.col("fetched_at").alias("timestamp"))
        topic_folder.append_batch(records, f"{folder}/positions", batch_id, order=("timestamp", "key"))
        decoded.unpersist()

    writer = snapshots.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def stages(
    spark: SparkSession, snapshots: DataFrame, catalog: CatalogSnapshot, folder: str, checkpoints: str, trigger: dict | None = None
) -> dict[str, Callable[[], StreamingQuery]]:
    """What starts each stream, by name, in the order in which data passes through them.

    Start all of them for a standing application. With a trigger that ends, await each
    one before the next is started.
    """

    def positions() -> DataFrame:
        return topic_folder.read_folder_stream(spark, f"{folder}/positions")

    def results() -> StreamingQuery:
        # Positions are put in order before they are tested: a result record lists every fence and is far larger.
        return topic_folder.start_folder_sink(
            positions(), f"{folder}/results", f"{checkpoints}/results", trigger, order=("partition", "offset"),
            finish=lambda records: process(records, catalog, keep=("offset", "timestamp")),
        )

    return {
        "ingest": lambda: start_ingest(snapshots, folder, f"{checkpoints}/ingest", trigger),
        "results": results,
        "vehicles": lambda: Q.start_vehicle_state(positions(), f"{folder}/vehicles", f"{checkpoints}/vehicles", trigger, order=("record_time", "key")),
        "events": lambda: Q.start_event_feed(
            topic_folder.read_folder_stream(spark, f"{folder}/results"), f"{folder}/events", f"{checkpoints}/events", trigger
        ),
    }


def vehicle_board(state: DataFrame, events: DataFrame) -> DataFrame:
    """The dashboard's vehicles: each one's state with its zone events, all and those inside."""
    counts = events.groupBy(F.col("vehicle_id").alias("id")).agg(
        F.count(F.lit(1)).alias("zone_events"), F.count(F.when(F.col("is_inside"), 1)).alias("inside_events")
    )
    joined = state.join(counts, "id", "left").fillna(0, ["zone_events", "inside_events"])
    return joined.select("id", "latitude", "longitude", "speed", "bearing", "timestamp", "zone_events", "inside_events")
