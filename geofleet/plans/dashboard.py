"""Dashboard jobs: vehicle state, counters, the event log and map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.functions.times import utc_date
from geofleet.operators import events as E
from geofleet.operators import fleet as FL
from geofleet.operators import positions as P
from geofleet.plans.common import catalog, positions, results
from geofleet.sources.tables import new_work_dir, newest_version, read_table, read_version, write_version


def _normalized(records: DataFrame) -> DataFrame:
    """Normalized vehicle rows that keep the record time (``record_time``) for arrival order."""
    return P.normalize_vehicles(
        records.withColumnRenamed("timestamp", "record_time"),
        keep=("partition", "offset", "record_time"),
    )


def vehicle_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard rows per message: id with entity fallback, coordinates, speed, bearing, time."""
    return P.normalize_vehicles(positions(spark, tables_dir))


def vehicle_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map's vehicle point layer: id, coordinates and time of every incoming message."""
    return P.vehicle_layer(P.normalize_vehicles(positions(spark, tables_dir)))


def latest_state(records: DataFrame) -> DataFrame:
    """Latest row per vehicle from topic records, with the last record's position and the first-seen time."""
    return FL.latest_state(_normalized(records))


def latest_vehicle_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert of every message by vehicle id: the last arrival replaces the whole row."""
    return latest_state(positions(spark, tables_dir))


def active_vehicle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct vehicle ids ever seen; vehicles never expire."""
    return FL.active_vehicle_count(P.normalize_vehicles(positions(spark, tables_dir)))


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone event log: one row per element of every result record."""
    return E.decode_events(results(spark, tables_dir))


def result_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result records spread into one event per fence element, with its position."""
    return E.result_decode(results(spark, tables_dir))


def event_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event labelled Entered or Exited from its inside flag, as the event list shows it."""
    return E.label_events(events(spark, tables_dir))


def geofence_event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of events in the log, inside or not."""
    return E.event_count_from_records(results(spark, tables_dir))


def recent_events(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k newest events, newest first, with their rank."""
    return E.recent_events(events(spark, tables_dir), k)


def event_default_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with a time: its own when present, else its record's time."""
    return E.event_default_time(events(spark, tables_dir))


def event_time_format(
    spark: SparkSession, tables_dir: str, pattern: str = "HH:mm:ss", zone: str = "UTC"
) -> DataFrame:
    """Each event's time of day as display text, in a pattern and time zone."""
    return E.format_event_time(events(spark, tables_dir), pattern, zone)


def result_zone_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone of the results archive: events, inside events and vehicles seen inside."""
    return E.zone_summary(events(spark, tables_dir))


def dashboard_refresh(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Rebuild the dashboard: store the state table, the ten newest events and the counters.

    Returns the stored counters row (active_vehicles, geofence_events). Tables
    already present under a given ``output_dir`` are kept unless ``mode`` is
    "overwrite".
    """
    out = output_dir or new_work_dir(spark, "dashboard_refresh")
    recs = positions(spark, tables_dir)
    res = results(spark, tables_dir)
    latest_state(recs).write.mode(mode).parquet(f"{out}/vehicle_state")
    E.recent_events(E.decode_events(res)).write.mode(mode).parquet(f"{out}/recent_events")
    state = spark.read.parquet(f"{out}/vehicle_state")
    counters = _counters(state, res)
    counters.write.mode(mode).parquet(f"{out}/counters")
    return spark.read.parquet(f"{out}/counters")


def _counters(state: DataFrame, result_records: DataFrame) -> DataFrame:
    # Both sides are single-row aggregates, so combining them moves two rows.
    active = state.agg(F.count(F.lit(1)).alias("active_vehicles"), F.lit(1).alias("_k"))
    events_n = E.event_count_from_records(result_records).withColumn("_k", F.lit(1))
    return active.join(events_n, "_k").drop("_k")


def vehicle_state_merge(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Upsert the archive's latest rows into a stored fleet state table and store it back.

    Every run stores the whole state as a new version below ``state_path`` and reads
    the newest whole one, so a run that stops halfway loses nothing. A first run starts
    from the given fleet_state table; running again on the same input changes no row.
    """
    state_path = state_path or f"{new_work_dir(spark, 'vehicle_state_merge')}/fleet_state"
    first = newest_version(spark, state_path) is None
    stored = read_table(spark, tables_dir, "fleet_state") if first else read_version(spark, state_path)
    return write_version(FL.merge_state(stored, _latest_with_update(positions(spark, tables_dir))), state_path)


def _latest_with_update(records: DataFrame) -> DataFrame:
    rows = _normalized(records).withColumn("updated_at", F.col("record_time"))
    return FL.latest_state(rows, extra=("updated_at",))


def event_log_store(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Store the decoded event log partitioned by UTC day; reruns replace, never add.

    Partitions are overwritten dynamically, so a rerun over the same input
    rewrites exactly the days it covers.
    """
    log_path = log_path or f"{new_work_dir(spark, 'event_log_store')}/event_log"
    store_event_log(spark, E.decode_events(results(spark, tables_dir)), log_path)
    return spark.read.parquet(log_path).select(*EVENT_LOG_COLUMNS)


EVENT_LOG_COLUMNS = (
    "day", "partition", "offset", "timestamp", "fence_ord", *E.EVENT_FIELDS,
)


def store_event_log(spark: SparkSession, decoded: DataFrame, log_path: str) -> None:
    """Write decoded events as a table partitioned by UTC day, replacing the days written."""
    rows = decoded.select(
        utc_date(F.col("timestamp")).alias("day"),
        "partition", "offset", "timestamp", "fence_ord", *E.EVENT_FIELDS,
    )
    # Dynamic partition overwrite: a rerun replaces the days it covers and
    # leaves the others alone, so running twice on the same input adds nothing.
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(log_path)
    )


def current_zone_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles per fence by each vehicle's latest position; fences without any give 0."""
    snap = catalog(spark, tables_dir)
    state = latest_state(positions(spark, tables_dir))
    per_fence = (
        FL.with_current_zones(state, snap)
        .select(F.explode("zones").alias("fence_ord"))
        .groupBy("fence_ord")
        .agg(F.count(F.lit(1)).alias("vehicles"))
    )
    return snap.frame(spark).join(per_fence, "fence_ord", "left").select(
        "fence_ord", "geofence_id", "geofence_name",
        F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles"),
    )


def vehicle_current_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each vehicle, the fences its latest position lies in."""
    snap = catalog(spark, tables_dir)
    state = latest_state(positions(spark, tables_dir))
    return FL.with_current_zones(state, snap).select("id", "latitude", "longitude", "zones")


def fleet_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's last known state at the end of each hour with a record, for map playback."""
    records = positions(spark, tables_dir)
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    # One number for each hour of the archive.
    hours = sorted(row["hour"] for row in records.select(hour.alias("hour")).distinct().collect())
    normalized = P.normalize_vehicles(records.withColumnRenamed("timestamp", "record_time"), keep=("partition", "offset", "record_time"))
    return FL.state_history(read_table(spark, tables_dir, "fleet_state"), normalized, hours)


def vehicle_track_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One GeoJSON line per vehicle and day from its located reports in arrival order."""
    reps = P.reports(positions(spark, tables_dir)).where(
        ~F.isnan("latitude") & ~F.isnan("longitude")
        & (F.abs("latitude") != float("inf")) & (F.abs("longitude") != float("inf"))
    )
    return FL.track_lines(reps)


def append_to_log(new_events: DataFrame, log_path: str) -> None:
    """Append a batch of decoded events to a stored log; duplicates are kept."""
    new_events.write.mode("append").parquet(log_path)


# DuckDB statement of what active_vehicle_count returns, over the stored tables as views;
# the test suite compares the job with it.
ACTIVE_VEHICLE_COUNT_SQL = r"""
WITH msg AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN value IS NOT NULL THEN regexp_replace(decode(value), ':(\s*)NaN\b', ':\1"NaN"', 'g') END AS j
    FROM position_records
), checked AS (
    SELECT *, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS ok FROM msg
), o AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN ok THEN j END AS j, ok FROM checked
)
SELECT CAST(COUNT(*) AS BIGINT) AS active_vehicles
FROM (
    SELECT DISTINCT coalesce(nullif(json_extract_string(j, '$.vehicle.id'), ''),
                             json_extract_string(j, '$.entity_id')) AS id
    FROM o WHERE ok
) ids
"""


# DuckDB statement of what geofence_event_count returns, over the stored tables as views;
# the test suite compares the job with it.
GEOFENCE_EVENT_COUNT_SQL = r"""
SELECT CAST(COALESCE(SUM(json_array_length(j)), 0) AS BIGINT) AS geofence_events
FROM (SELECT decode(value) AS j FROM zone_result_records WHERE value IS NOT NULL) t
WHERE CASE WHEN json_valid(j) THEN json_type(j) = 'ARRAY' ELSE false END
"""


# DuckDB statement of what result_zone_summary returns, over the stored tables as views;
# the test suite compares the job with it.
RESULT_ZONE_SUMMARY_SQL = r"""
WITH a AS (
    SELECT decode(value) AS j FROM zone_result_records WHERE value IS NOT NULL
), e AS (
    SELECT unnest(from_json(j, '[{"geofence_id":"VARCHAR","geofence_name":"VARCHAR","vehicle_id":"VARCHAR","is_inside":"BOOLEAN"}]')) AS el
    FROM a WHERE CASE WHEN json_valid(j) THEN json_type(j) = 'ARRAY' ELSE false END
)
SELECT el.geofence_id AS geofence_id,
       CASE WHEN COUNT(DISTINCT el.geofence_name) = 1 AND COUNT(el.geofence_name) = COUNT(*)
            THEN MIN(el.geofence_name) END AS geofence_name,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE el.is_inside) AS BIGINT) AS inside_events,
       CAST(COUNT(DISTINCT el.vehicle_id) FILTER (WHERE el.is_inside AND el.vehicle_id <> '') AS BIGINT) AS vehicles_inside
FROM e
GROUP BY 1
"""


# DuckDB statements of what result_decode and recent_events return: the
# elements of every record whose value is a JSON array, with their position.
_RESULT_EVENTS_SQL = r"""
WITH a AS (
    SELECT "partition", "offset", "timestamp", decode(value) AS j
    FROM zone_result_records WHERE value IS NOT NULL
), arrays AS (
    SELECT "partition", "offset", "timestamp",
           from_json(j, '[{"geofence_id":"VARCHAR","geofence_name":"VARCHAR","vehicle_id":"VARCHAR","latitude":"DOUBLE","longitude":"DOUBLE","is_inside":"BOOLEAN","timestamp":"VARCHAR"}]') AS els
    FROM a WHERE CASE WHEN json_valid(j) THEN json_type(j) = 'ARRAY' ELSE false END
), ev AS (
    SELECT "partition", "offset", "timestamp",
           CAST(generate_subscripts(els, 1) - 1 AS INTEGER) AS fence_ord, unnest(els) AS el
    FROM arrays
)"""

RESULT_DECODE_SQL = _RESULT_EVENTS_SQL + r"""
SELECT "partition", "offset", fence_ord, el.geofence_id AS geofence_id, el.geofence_name AS geofence_name,
       el.vehicle_id AS vehicle_id, el.latitude AS latitude, el.longitude AS longitude, el.is_inside AS is_inside
FROM ev
"""

RECENT_EVENTS_SQL = _RESULT_EVENTS_SQL + r"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, fence_ord DESC) AS INTEGER) AS rank,
           "partition", "offset", "timestamp", fence_ord, el.geofence_id AS geofence_id,
           el.geofence_name AS geofence_name, el.vehicle_id AS vehicle_id, el.latitude AS latitude,
           el.longitude AS longitude, el.is_inside AS is_inside
    FROM ev
) WHERE rank <= 10
"""

EVENT_LABEL_SQL = _RESULT_EVENTS_SQL + r"""
SELECT "partition", "offset", fence_ord, el.vehicle_id AS vehicle_id, el.geofence_name AS geofence_name,
       CASE WHEN el.is_inside THEN 'Entered' ELSE 'Exited' END AS event
FROM ev
"""

EVENT_DEFAULT_TIME_SQL = _RESULT_EVENTS_SQL + r"""
SELECT "partition", "offset", fence_ord, el.geofence_id AS geofence_id, el.vehicle_id AS vehicle_id,
       coalesce(to_timestamp(TRY_CAST(nullif(el."timestamp", '') AS BIGINT)), "timestamp") AS "timestamp"
FROM ev
"""

EVENT_TIME_FORMAT_SQL = _RESULT_EVENTS_SQL + r"""
SELECT "partition", "offset", fence_ord,
       strftime(timezone('UTC', coalesce(to_timestamp(TRY_CAST(nullif(el."timestamp", '') AS BIGINT)), "timestamp")),
                '%H:%M:%S') AS time
FROM ev
"""
