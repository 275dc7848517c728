"""Position messages from the positions topic: parse, flatten, normalize, audit.

All operators here are narrow projections and filters over topic records, so
they never shuffle; the audits at the end aggregate with map-side partial
aggregation before their one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geofleet import schemas
from geofleet.functions import messages as M
from geofleet.functions.times import utc_date

def parse_positions(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Topic records -> position messages, one row per record, malformed ones kept.

    Columns: the ``keep`` record columns (the record's ``timestamp``, when
    kept, is renamed ``record_time`` so it cannot be confused with the
    message's feed time), the message fields ``entity_id``,
    ``processing_timestamp``, ``position``, ``vehicle``, ``timestamp`` and
    ``corrupt_record`` (the text of a value that is not a JSON object; null for
    a null value), plus ``is_object``.
    """
    kept = [F.col(c).alias("record_time" if c == "timestamp" else c) for c in keep]
    names = ["record_time" if c == "timestamp" else c for c in keep]
    text = M.value_text(F.col("value"))
    # The parse is wrapped in a one-element generator: filters on message
    # fields then stay above it instead of being pushed below and re-parsing
    # the JSON once for every reference to a field (for example inside a lambda
    # that visits every fence edge).
    message = F.struct(M.parse_position(text).alias("m"), M.is_json_object(text).alias("ok"))
    parsed = records.select(*kept, text.alias("_text"), F.explode(F.array(message)).alias("_p"))
    obj = F.col("_p.ok")
    return parsed.select(
        *names,
        *[F.when(obj, F.col("_p.m")[f.name]).alias(f.name) for f in schemas.POSITION_MESSAGE.fields],
        F.when(~obj, F.col("_text")).alias("corrupt_record"),
        obj.alias("is_object"),
    )


def position_parse(records: DataFrame) -> DataFrame:
    """The parsed message schema with the corrupt text, one row per record."""
    return parse_positions(records).drop("is_object")


def flatten_positions(parsed: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Parsed messages -> ids, coordinates and ingest time, as the fence test needs them."""
    return parsed.select(
        *keep,
        "entity_id",
        F.col("vehicle.id").alias("vehicle_id"),
        F.col("position.latitude").alias("latitude"),
        F.col("position.longitude").alias("longitude"),
        "processing_timestamp",
    )


def position_flatten(records: DataFrame) -> DataFrame:
    return flatten_positions(parse_positions(records))


def located(flat: DataFrame) -> DataFrame:
    """Keep positions with both coordinates. Zero is a coordinate; NaN counts as present."""
    return flat.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def located_filter(records: DataFrame) -> DataFrame:
    return located(position_flatten(records))


def normalize_vehicles(
    records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")
) -> DataFrame:
    """Dashboard rows from position messages; records that are not JSON objects are skipped.

    ``id`` falls back from the vehicle id (null or "") to the entity id;
    ``timestamp`` is the feed time when it is an integer string, else the
    ingest time.
    """
    p = parse_positions(records, keep=keep).where("is_object")
    return p.select(
        *keep,
        M.vehicle_key(F.col("vehicle.id"), F.col("entity_id")).alias("id"),
        F.col("position.latitude").alias("latitude"),
        F.col("position.longitude").alias("longitude"),
        F.col("position.speed").alias("speed"),
        F.col("position.bearing").alias("bearing"),
        M.report_time(F.col("timestamp"), F.col("processing_timestamp")).alias("timestamp"),
    )


def vehicle_layer(normalized: DataFrame) -> DataFrame:
    """The map's vehicle point layer: id, coordinates and time of each incoming message."""
    return normalized.select("partition", "offset", "id", "latitude", "longitude", "timestamp")


def reports(records: DataFrame) -> DataFrame:
    """Located reports with their dashboard id, record time and arrival coordinates.

    Columns: partition, offset, timestamp (record time), id, vehicle_id,
    entity_id, latitude, longitude, speed.
    """
    p = parse_positions(records, keep=("partition", "offset", "timestamp")).where("is_object")
    return p.where(
        F.col("position.latitude").isNotNull() & F.col("position.longitude").isNotNull()
    ).select(
        "partition",
        "offset",
        F.col("record_time").alias("timestamp"),
        M.vehicle_key(F.col("vehicle.id"), F.col("entity_id")).alias("id"),
        F.col("vehicle.id").alias("vehicle_id"),
        "entity_id",
        F.col("position.latitude").alias("latitude"),
        F.col("position.longitude").alias("longitude"),
        F.col("position.speed").alias("speed"),
    )


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per topic record (partition, offset); copies exported twice are identical."""
    return records.dropDuplicates(["partition", "offset"])


def quarantine_split(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (quarantined, passing).

    Quarantined rows are those whose value is null (reason ``null_value``) or
    not a complete JSON object (reason ``malformed``), with partition, offset,
    timestamp and the value text. Passing rows are the input rows unchanged.
    """
    text = M.value_text(F.col("value"))
    flagged = records.withColumn(
        "_reason",
        F.when(F.col("value").isNull(), F.lit("null_value")).when(
            ~M.is_json_object(text), F.lit("malformed")
        ),
    )
    quarantined = flagged.where(F.col("_reason").isNotNull()).select(
        "partition", "offset", "timestamp", text.alias("value"), F.col("_reason").alias("reason")
    )
    passing = flagged.where(F.col("_reason").isNull()).drop("_reason")
    return quarantined, passing


def late_positions(records: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Reports whose feed time lags their ingest time by more than the threshold."""
    p = parse_positions(records).where("is_object")
    feed_time = M.integer_text(F.col("timestamp"))
    return (
        p.select(
            "partition",
            "offset",
            M.vehicle_key(F.col("vehicle.id"), F.col("entity_id")).alias("id"),
            feed_time.alias("feed_time"),
            "processing_timestamp",
        )
        .where(F.col("feed_time").isNotNull() & F.col("processing_timestamp").isNotNull())
        .withColumn("lag_seconds", F.col("processing_timestamp") - F.col("feed_time"))
        .where(F.col("lag_seconds") > F.lit(threshold_seconds))
    )


def id_fallback_report(records: DataFrame) -> DataFrame:
    """Daily counts of message defects that force the dashboard's fallbacks."""
    p = parse_positions(records, keep=("timestamp",))
    ok = F.col("is_object")
    vid = F.col("vehicle.id")

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    return (
        p.groupBy(utc_date(F.col("record_time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            count_if(~ok).alias("malformed"),
            count_if(ok & vid.isNull()).alias("missing_vehicle_id"),
            count_if(ok & (vid == "")).alias("empty_vehicle_id"),
            count_if(ok & (F.col("timestamp").isNull() | (F.col("timestamp") == ""))).alias(
                "missing_feed_time"
            ),
            count_if(
                ok & (F.col("position.latitude").isNull() | F.col("position.longitude").isNull())
            ).alias("unlocated"),
        )
    )


def topic_partition_summary(records: DataFrame) -> DataFrame:
    """Per partition: stored rows, distinct records, repeats, offset and time ranges.

    Distinct offsets are counted by first collapsing copies per (partition,
    offset), which shuffles on that pair rather than on the partition alone, so
    one large partition is spread over many tasks.
    """
    per_record = records.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return (
        per_record.groupBy("partition")
        .agg(
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("_first").alias("first_timestamp"),
            F.max("_last").alias("last_timestamp"),
        )
        .select(
            "partition",
            "rows",
            "records",
            (F.col("rows") - F.col("records")).alias("repeated_rows"),
            "min_offset",
            "max_offset",
            "first_timestamp",
            "last_timestamp",
        )
    )


def shared_vehicle_ids(records: DataFrame) -> DataFrame:
    """Vehicle ids reported by more than one feed entity on the same day.

    Grouping by (day, vehicle id) keeps the default id shared by many devices
    in one group, so entities are first reduced per (day, id, entity) with
    partial aggregation, and only the distinct entities reach the final group.
    """
    p = parse_positions(records, keep=("timestamp",)).where(
        F.col("is_object") & F.col("vehicle.id").isNotNull() & (F.col("vehicle.id") != "")
    )
    per_entity = p.groupBy(
        utc_date(F.col("record_time")).alias("day"), F.col("vehicle.id").alias("vehicle_id"), "entity_id"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_entity.groupBy("day", "vehicle_id")
        .agg(F.count("entity_id").alias("entities"), F.sum("_n").alias("reports"))
        .where(F.col("entities") > 1)
    )
