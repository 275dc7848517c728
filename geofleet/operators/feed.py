"""Feed snapshots after decoding: entities, vehicle messages, health and duplicates.

Everything here is Spark over the decoded snapshot rows; only the decoding
itself (``geofleet.sources.feed.decode_snapshots``) runs Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofleet.functions import messages as M


def explode_entities(decoded: DataFrame) -> DataFrame:
    """One row per entity of every snapshot that decoded, with entity_ord its position.

    Columns: path, fetched_at, entity_ord, and the entity fields.
    """
    return decoded.where(F.col("error").isNull()).select(
        "path", "fetched_at", F.posexplode("entities").alias("entity_ord", "_e")
    ).select("path", "fetched_at", F.col("entity_ord").cast("int").alias("entity_ord"), "_e.*")


def vehicle_entities(entities: DataFrame) -> DataFrame:
    """Entities that carry a vehicle message, even an empty one."""
    return entities.where(F.col("has_vehicle"))


def enrich(vehicles: DataFrame) -> DataFrame:
    """Vehicle messages as flat typed columns, with the ingest time in whole seconds."""
    return vehicles.select(
        "path",
        "entity_ord",
        "entity_id",
        "vehicle_id",
        "label",
        "trip_id",
        "route_id",
        "latitude",
        "longitude",
        "bearing",
        "speed",
        "current_stop_sequence",
        "current_status",
        "timestamp",
        F.unix_seconds("fetched_at").alias("processing_timestamp"),
    )


def position_messages(vehicles: DataFrame) -> DataFrame:
    """The JSON position messages the ingester publishes: path, entity_ord, value."""
    return vehicles.select("path", "entity_ord", F.col("vehicle_json").alias("value"))


def topic_records(messages: DataFrame) -> DataFrame:
    """Unkeyed UTF-8 records for the positions topic."""
    return messages.select(F.lit(None).cast("binary").alias("key"), F.col("value"))


def snapshot_health(decoded: DataFrame) -> DataFrame:
    """Per snapshot: decoded or not, and counts of entities, vehicles and located vehicles."""
    ok = F.col("error").isNull()

    def count_of(pred) -> F.Column:
        return F.when(ok, F.size(F.filter("entities", pred))).cast("int")

    return decoded.select(
        "path",
        "fetched_at",
        ok.alias("decoded"),
        F.when(ok, F.col("entity_count")).cast("int").alias("entities"),
        count_of(lambda e: e["has_vehicle"]).alias("vehicle_entities"),
        count_of(
            lambda e: e["has_vehicle"] & e["latitude"].isNotNull() & e["longitude"].isNotNull()
        ).alias("located"),
        count_of(
            lambda e: e["has_vehicle"] & (e["vehicle_id"].isNull() | (e["vehicle_id"] == ""))
        ).alias("missing_vehicle_id"),
        F.when(ok, F.col("header_timestamp")).alias("header_timestamp"),
    )


def duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Paths whose payload was landed more than once, with the group's first path and size.

    Payloads are known by their SHA-256 and length, so no payload leaves its
    task. The few hashes that occur more than once are joined back to the paths.
    """
    key = ["_hash", "_size"]
    hashed = snapshots.select("path", F.sha2("content", 256).alias("_hash"), F.length("content").alias("_size"))
    groups = hashed.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"), F.min("path").alias("first_path"))
    return hashed.join(groups.where(F.col("copies") > 1), key).select("path", "first_path", "copies")


def latest_from_snapshots(vehicles: DataFrame) -> DataFrame:
    """Latest state per vehicle straight from snapshots, ordered by (fetched_at, path, entity_ord)."""
    rows = vehicles.select(
        F.coalesce(F.nullif("vehicle_id", F.lit("")), F.col("entity_id")).alias("id"),
        "latitude",
        "longitude",
        "speed",
        "bearing",
        F.coalesce(
            M.seconds_to_time(F.col("timestamp")), M.seconds_to_time(F.unix_seconds("fetched_at"))
        ).alias("timestamp"),
        "path",
        "entity_ord",
        "fetched_at",
    )
    order = F.struct("fetched_at", "path", "entity_ord")
    last = F.max_by(
        F.struct("latitude", "longitude", "speed", "bearing", "timestamp", "path", "entity_ord"), order
    )
    return rows.groupBy("id").agg(last.alias("_l")).select("id", "_l.*")

