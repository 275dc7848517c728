"""Feed ingest jobs over landed GTFS Realtime snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.operators import feed as FD
from geofleet.plans.common import utc
from geofleet.sources import feed as S
from geofleet.sources.tables import checkpoint_root, new_work_dir, spread, table_path


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed snapshots table as (path, fetched_at, content)."""
    return S.scan_snapshot_table(utc(spark), table_path(tables_dir, "feed_snapshots"))


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot decoded on the executors, spread over the cores when the table is small."""
    return S.decode_snapshots(spread(snapshots(spark, tables_dir)))


def feed_snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed snapshot files with their payload size."""
    return S.with_size(snapshots(spark, tables_dir))


def feed_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: header version and time, entity count, or the decoding error."""
    return decoded(spark, tables_dir).select(
        "path", "fetched_at", "feed_version", "header_timestamp",
        F.col("entity_count").alias("entities"), "error",
    )


def feed_entity_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entity of every snapshot that decodes, with the messages it carries."""
    return FD.explode_entities(decoded(spark, tables_dir)).select(
        "path", "entity_ord", "entity_id", "is_deleted", "has_vehicle", "has_alert", "has_trip_update"
    )


def vehicle_entity_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entities that carry a vehicle message, even an empty one."""
    ents = FD.explode_entities(decoded(spark, tables_dir))
    return FD.vehicle_entities(ents).select("path", "entity_ord", "entity_id")


def _vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.vehicle_entities(FD.explode_entities(decoded(spark, tables_dir)))


def position_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle messages as flat typed columns with the ingest time in whole seconds."""
    return FD.enrich(_vehicles(spark, tables_dir))


def position_publish(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write the position messages of all snapshots as unkeyed records and return them."""
    output_path = output_path or f"{new_work_dir(spark, 'position_publish')}/positions"
    FD.topic_records(FD.position_messages(_vehicles(spark, tables_dir))).write.mode(mode).parquet(
        output_path
    )
    return spark.read.parquet(output_path)


def feed_ingest_batch(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Decode every snapshot, report failures, and store the position messages.

    Stores ``errors`` (path, fetched_at, error) and ``positions`` (path,
    entity_ord, key, value) under ``output_dir``; returns (path, entity_ord, value).
    The decoded snapshots are checkpointed once so decoding runs a single time
    for both outputs.
    """
    out = output_dir or new_work_dir(spark, "feed_ingest_batch")
    checkpoint_root(spark)
    dec = decoded(spark, tables_dir).checkpoint()
    dec.where("error is not null").select("path", "fetched_at", "error").write.mode(mode).parquet(
        f"{out}/errors"
    )
    msgs = FD.position_messages(FD.vehicle_entities(FD.explode_entities(dec)))
    msgs.selectExpr("path", "entity_ord", "CAST(NULL AS BINARY) AS key", "value").write.mode(
        mode
    ).parquet(f"{out}/positions")
    return spark.read.parquet(f"{out}/positions").select("path", "entity_ord", "value")


def snapshot_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: decoded or not, and its entities, vehicles and located vehicles."""
    return FD.snapshot_health(decoded(spark, tables_dir))


def duplicate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot paths whose payload was landed more than once."""
    return FD.duplicate_snapshots(snapshots(spark, tables_dir))


def snapshot_latest_vehicle_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state per vehicle straight from the snapshots, the last snapshot winning."""
    return FD.latest_from_snapshots(_vehicles(spark, tables_dir))


# DuckDB statements of what feed_snapshot_scan and duplicate_snapshots return.
FEED_SNAPSHOT_SCAN_SQL = r"""
SELECT path, fetched_at, content, CAST(octet_length(content) AS BIGINT) AS size FROM feed_snapshots
"""

DUPLICATE_SNAPSHOTS_SQL = r"""
SELECT path, min(path) OVER (PARTITION BY content) AS first_path,
       CAST(count(*) OVER (PARTITION BY content) AS BIGINT) AS copies
FROM feed_snapshots
QUALIFY count(*) OVER (PARTITION BY content) > 1
"""
