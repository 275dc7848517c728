"""Zone events: result messages decoded into one row per fence element.

The results topic carries one JSON array per position with an element per
fence. The dashboard's event log is those elements, appended in arrival order
and kept with repeats. Ordering uses the record's (timestamp, partition,
offset) and then the element position, so "newest" is well defined across
topic partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geofleet.functions import messages as M
from geofleet.functions.times import local_text

EVENT_FIELDS = ("geofence_id", "geofence_name", "vehicle_id", "latitude", "longitude", "is_inside")


def decode_events(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Result records -> one event per array element, with ``fence_ord`` its position.

    Null, malformed, non-array and empty values give no rows; repeated records
    give repeated events. Columns: ``keep``, fence_ord, the six element fields
    and ``event_time`` (the element's own timestamp text, usually absent).
    """
    # Wrapped in a one-element generator: the size check that Spark adds before an explode
    # would otherwise move below the parse and read every message again.
    parsed = records.select(*keep, F.explode(F.array(M.parse_results(M.value_text(F.col("value"))))).alias("_a"))
    return parsed.select(*keep, F.posexplode("_a").alias("fence_ord", "_e")).select(
        *keep,
        F.col("fence_ord").cast("int").alias("fence_ord"),
        *[F.col("_e")[f].alias(f) for f in EVENT_FIELDS],
        F.col("_e.timestamp").alias("event_time"),
    )


def result_decode(records: DataFrame) -> DataFrame:
    return decode_events(records, keep=("partition", "offset")).drop("event_time")


def label_events(events: DataFrame) -> DataFrame:
    """The dashboard's label: "Entered" when inside, "Exited" otherwise. Stateless."""
    return events.select(
        "partition",
        "offset",
        "fence_ord",
        "vehicle_id",
        "geofence_name",
        F.when(F.col("is_inside"), F.lit("Entered")).otherwise(F.lit("Exited")).alias("event"),
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Every event gets a time: its own integer timestamp when present, else the record time."""
    own = F.when(F.col("event_time") != "", M.seconds_to_time(M.integer_text(F.col("event_time"))))
    return events.withColumn("event_timestamp", F.coalesce(own, F.col("timestamp")))


def event_default_time(events: DataFrame) -> DataFrame:
    return with_event_time(events).select(
        "partition", "offset", "fence_ord", "geofence_id", "vehicle_id",
        F.col("event_timestamp").alias("timestamp"),
    )


def format_event_time(events: DataFrame, pattern: str = "HH:mm:ss", zone: str = "UTC") -> DataFrame:
    """Each event's time of day as display text in the given zone and pattern."""
    session_zone = events.sparkSession.conf.get("spark.sql.session.timeZone")
    text = local_text(F.col("event_timestamp"), zone, pattern, session_zone)
    return with_event_time(events).select("partition", "offset", "fence_ord", text.alias("time"))


def event_count(events: DataFrame) -> DataFrame:
    """Number of events in the log, inside or not."""
    return events.agg(F.count(F.lit(1)).alias("geofence_events"))


def event_count_from_records(records: DataFrame) -> DataFrame:
    """The event count without exploding: the sum of array lengths of array values."""
    n = F.size(M.parse_results(M.value_text(F.col("value"))))
    return records.agg(F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("geofence_events"))


def newest_events(events: DataFrame, k: int = 10) -> DataFrame:
    """The k newest events, newest first, the last fence of a report first, with rank 1..k.

    Planned as a per-partition top-k followed by one merge of at most k rows per
    task (TakeOrderedAndProject), so the log is never sorted whole.
    """
    order = [F.desc("timestamp"), F.desc("partition"), F.desc("offset"), F.desc("fence_ord")]
    top = events.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def recent_events(events: DataFrame, k: int = 10) -> DataFrame:
    return newest_events(events, k).select(
        "rank", "partition", "offset", "timestamp", "fence_ord", *EVENT_FIELDS
    )


def zone_summary(events: DataFrame) -> DataFrame:
    """Per geofence id: events, inside events, distinct vehicles inside, and the shared name.

    Vehicles are first reduced per (zone, vehicle) so a zone with many events
    is pre-aggregated before its final group.
    """
    per_vehicle = events.groupBy("geofence_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("_events"),
        F.count(F.when(F.col("is_inside"), 1)).alias("_inside"),
        F.min("geofence_name").alias("_name_min"),
        F.max("geofence_name").alias("_name_max"),
        F.count("geofence_name").alias("_named"),
    )
    return per_vehicle.groupBy("geofence_id").agg(
        F.sum("_events").alias("events"),
        F.sum("_inside").alias("inside_events"),
        F.count(
            F.when(
                (F.col("_inside") > 0) & F.col("vehicle_id").isNotNull() & (F.col("vehicle_id") != ""),
                1,
            )
        ).alias("vehicles_inside"),
        F.min("_name_min").alias("_lo"),
        F.max("_name_max").alias("_hi"),
        F.sum("_named").alias("_named"),
    ).select(
        "geofence_id",
        F.when(
            (F.col("_lo") == F.col("_hi")) & (F.col("_named") == F.col("events")), F.col("_lo")
        ).alias("geofence_name"),
        F.col("events").cast("bigint").alias("events"),
        F.col("inside_events").cast("bigint").alias("inside_events"),
        F.col("vehicles_inside").cast("bigint").alias("vehicles_inside"),
    )
