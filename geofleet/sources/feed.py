"""Landed GTFS Realtime feed snapshots: scan and decode.

A snapshot is one serialized ``FeedMessage`` per poll, stored as a row of
(path, fetched_at, content). Decoding runs on the executors, one Arrow batch of
snapshots at a time, with the protobuf runtime; everything after decoding
(exploding entities, filtering, projecting) is plain Spark.

A payload that fails to decode never fails the job: its row carries the error
and no entities.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


ENTITY = T.StructType(
    [
        T.StructField("entity_id", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("has_vehicle", T.BooleanType()),
        T.StructField("has_alert", T.BooleanType()),
        T.StructField("has_trip_update", T.BooleanType()),
        T.StructField("vehicle_json", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("has_position", T.BooleanType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("bearing", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("current_stop_sequence", T.LongType()),
        T.StructField("current_status", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# Payload bytes whose decoded rows a task holds at once. Rows take many times the room of
# their payload, so a task's memory would otherwise follow the size of its Arrow batches.
DECODE_BYTES = 1 << 18

# Columns of Spark's binary file source, declared for streaming reads.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

DECODED = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("feed_version", T.StringType()),
        T.StructField("header_timestamp", T.LongType()),
        T.StructField("entity_count", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("entities", T.ArrayType(ENTITY)),
    ]
)


def scan_snapshot_table(spark: SparkSession, path: str) -> DataFrame:
    """Snapshots stored as a table of (path, fetched_at, content)."""
    return spark.read.parquet(path).select("path", "fetched_at", "content")


def scan_snapshot_files(spark: SparkSession, folder: str, glob: str = "*.pb") -> DataFrame:
    """Snapshot files landed in a folder tree; the landing time is the file's modification time."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", F.col("modificationTime").alias("fetched_at"), "content")
    )


def stream_snapshot_files(spark: SparkSession, folder: str, glob: str = "*.pb",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed snapshot files as a stream, in the shape of ``scan_snapshot_files``."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(
        "path", F.col("modificationTime").alias("fetched_at"), "content"
    )


def with_size(snapshots: DataFrame) -> DataFrame:
    """Snapshots with their payload length in bytes."""
    return snapshots.select(
        "path", "fetched_at", "content", F.octet_length("content").cast("bigint").alias("size")
    )


def _opt(msg, field):
    return getattr(msg, field) if msg.HasField(field) else None


_LONG_MAX = 2**63 - 1


def _opt_long(msg, field):
    # uint64 values beyond a signed long cannot be stored; they read as unset.
    value = _opt(msg, field)
    return value if value is None or value <= _LONG_MAX else None


def _shortest_float(value):
    # A float32 value as its shortest decimal text, read back as a double.
    from google.protobuf.internal import type_checkers

    return type_checkers.ToShortestFloat(value)


def _entity_row(ent, processing_seconds):
    from google.protobuf import json_format

    has_vehicle = ent.HasField("vehicle")
    row = {
        "entity_id": ent.id,
        "is_deleted": bool(ent.is_deleted),
        "has_vehicle": has_vehicle,
        "has_alert": ent.HasField("alert"),
        "has_trip_update": ent.HasField("trip_update"),
    }
    if not has_vehicle:
        return row
    v = ent.vehicle
    message = json_format.MessageToDict(v)
    message["entity_id"] = ent.id
    message["processing_timestamp"] = processing_seconds
    row["vehicle_json"] = json.dumps(message, ensure_ascii=False)
    if v.HasField("vehicle"):
        row["vehicle_id"] = _opt(v.vehicle, "id")
        row["label"] = _opt(v.vehicle, "label")
    if v.HasField("trip"):
        row["trip_id"] = _opt(v.trip, "trip_id")
        row["route_id"] = _opt(v.trip, "route_id")
    row["has_position"] = v.HasField("position")
    if v.HasField("position"):
        p = v.position
        for name in ("latitude", "longitude", "bearing", "speed"):
            raw = _opt(p, name)
            row[name] = None if raw is None else _shortest_float(raw)
    row["current_stop_sequence"] = _opt(v, "current_stop_sequence")
    if v.HasField("current_status"):
        row["current_status"] = v.DESCRIPTOR.fields_by_name["current_status"].enum_type.values_by_number[
            v.current_status
        ].name
    row["timestamp"] = _opt_long(v, "timestamp")
    return row


def _decode_batches(batches, descriptor_set):
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    from geofleet.functions.gtfs_realtime import feed_message_class

    out_schema = to_arrow_schema(DECODED)
    feed_message = feed_message_class(descriptor_set)
    for batch in batches:
        # Landing times as integer microseconds, free of any time zone.
        micros = batch.column("fetched_at").cast(pa.int64())
        rows, held = [], 0
        for path, fetched_at, us, content in zip(
            batch.column("path"), batch.column("fetched_at"), micros, batch.column("content")
        ):
            if held >= DECODE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema=out_schema)
                rows, held = [], 0
            us, content = us.as_py(), content.as_py() or b""
            row = {"path": path.as_py(), "fetched_at": fetched_at.as_py()}
            rows.append(row)
            held += len(content)
            msg = feed_message()
            try:
                msg.ParseFromString(content)
            except Exception as exc:
                row["error"] = f"{type(exc).__name__}: {exc}"
                continue
            seconds = None if us is None else us // 1_000_000
            if msg.HasField("header"):
                row["feed_version"] = _opt(msg.header, "gtfs_realtime_version")
                row["header_timestamp"] = _opt_long(msg.header, "timestamp")
            row["entity_count"] = len(msg.entity)
            row["entities"] = [_entity_row(e, seconds) for e in msg.entity]
        yield pa.RecordBatch.from_pylist(rows, schema=out_schema)


def decode_snapshots(snapshots: DataFrame, descriptor_set: bytes | None = None) -> DataFrame:
    """Decode each snapshot payload; one output row per snapshot.

    Columns: path, fetched_at, feed_version, header_timestamp, entity_count,
    error (null on success) and entities (array of ENTITY in feed order). A
    failed payload has an error and null counts; an empty payload decodes to a
    message without header or entities.
    """
    from geofleet.session import ship_package

    ship_package(snapshots.sparkSession)
    return snapshots.select("path", "fetched_at", "content").mapInArrow(
        lambda it: _decode_batches(it, descriptor_set), DECODED
    )
