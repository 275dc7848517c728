"""Jobs over the positions topic archive: parse, flatten, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geofleet.operators import positions as P
from geofleet.plans.common import positions
from geofleet.sources.tables import new_work_dir


def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored record with the topic source's six columns."""
    return positions(spark, tables_dir).select("key", "value", "topic", "partition", "offset", "timestamp")


def position_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's value parsed against the position message schema, malformed ones kept."""
    return P.position_parse(positions(spark, tables_dir))


def position_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed messages reduced to ids, coordinates and ingest time."""
    return P.position_flatten(positions(spark, tables_dir))


def located_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat positions that have both coordinates."""
    return P.located_filter(positions(spark, tables_dir))


def position_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic record, dropping records exported twice."""
    return P.dedup_records(positions(spark, tables_dir)).select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )


def corrupt_position_quarantine(
    spark: SparkSession, tables_dir: str, quarantine_path: str | None = None,
    passing_path: str | None = None, mode: str = "errorifexists",
) -> DataFrame:
    """Write unreadable records to a quarantine table and the rest to a passing table.

    Returns the stored quarantine table.
    """
    work = new_work_dir(spark, "corrupt_position_quarantine")
    quarantine_path = quarantine_path or f"{work}/quarantine"
    passing_path = passing_path or f"{work}/passing"
    quarantined, passing = P.quarantine_split(positions(spark, tables_dir))
    quarantined.write.mode(mode).parquet(quarantine_path)
    passing.write.mode(mode).parquet(passing_path)
    return spark.read.parquet(quarantine_path)


def late_positions(spark: SparkSession, tables_dir: str, threshold_seconds: int = 300) -> DataFrame:
    """Reports whose feed time lags their ingest time by more than a threshold."""
    return P.late_positions(positions(spark, tables_dir), threshold_seconds)


def id_fallback_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of the message defects that force the dashboard's fallbacks."""
    return P.id_fallback_report(positions(spark, tables_dir))


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows, records, repeats, offset and time ranges."""
    return P.topic_partition_summary(positions(spark, tables_dir))


def shared_vehicle_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle ids reported by more than one feed entity on the same day."""
    return P.shared_vehicle_ids(positions(spark, tables_dir))


# DuckDB statement of what topic_partition_summary returns, over the stored tables as views;
# the test suite compares the job with it.
TOPIC_PARTITION_SUMMARY_SQL = r"""
SELECT "partition",
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT "offset") AS BIGINT) AS records,
       CAST(COUNT(*) - COUNT(DISTINCT "offset") AS BIGINT) AS repeated_rows,
       MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       MIN("timestamp") AS first_timestamp, MAX("timestamp") AS last_timestamp
FROM position_records
GROUP BY "partition"
"""


# DuckDB statement of what id_fallback_report returns, over the stored tables as views;
# the test suite compares the job with it.
ID_FALLBACK_REPORT_SQL = r"""
WITH msg AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN value IS NOT NULL THEN regexp_replace(decode(value), ':(\s*)NaN\b', ':\1"NaN"', 'g') END AS j
    FROM position_records
), checked AS (
    SELECT *, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS ok FROM msg
), o AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN ok THEN j END AS j, ok FROM checked
)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       CAST(COUNT(*) AS BIGINT) AS records,
       CAST(COUNT(*) FILTER (WHERE NOT ok) AS BIGINT) AS malformed,
       CAST(COUNT(*) FILTER (WHERE ok AND json_extract_string(j, '$.vehicle.id') IS NULL) AS BIGINT) AS missing_vehicle_id,
       CAST(COUNT(*) FILTER (WHERE ok AND json_extract_string(j, '$.vehicle.id') = '') AS BIGINT) AS empty_vehicle_id,
       CAST(COUNT(*) FILTER (WHERE ok AND coalesce(json_extract_string(j, '$.timestamp'), '') = '') AS BIGINT) AS missing_feed_time,
       CAST(COUNT(*) FILTER (WHERE ok AND (json_extract_string(j, '$.position.latitude') IS NULL
                                       OR json_extract_string(j, '$.position.longitude') IS NULL)) AS BIGINT) AS unlocated
FROM o
GROUP BY 1
"""


# DuckDB statement of what shared_vehicle_ids returns, over the stored tables as views;
# the test suite compares the job with it.
SHARED_VEHICLE_IDS_SQL = r"""
WITH msg AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN value IS NOT NULL THEN regexp_replace(decode(value), ':(\s*)NaN\b', ':\1"NaN"', 'g') END AS j
    FROM position_records
), checked AS (
    SELECT *, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS ok FROM msg
), o AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN ok THEN j END AS j, ok FROM checked
)
SELECT day, vid AS vehicle_id, CAST(COUNT(DISTINCT eid) AS BIGINT) AS entities, CAST(COUNT(*) AS BIGINT) AS reports
FROM (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
           json_extract_string(j, '$.vehicle.id') AS vid,
           json_extract_string(j, '$.entity_id') AS eid
    FROM o WHERE ok
) s
WHERE vid IS NOT NULL AND vid <> ''
GROUP BY day, vid
HAVING COUNT(DISTINCT eid) > 1
"""


# DuckDB statement of what late_positions returns, over the stored tables as views;
# the test suite compares the job with it.
LATE_POSITIONS_SQL = r"""
WITH msg AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN value IS NOT NULL THEN regexp_replace(decode(value), ':(\s*)NaN\b', ':\1"NaN"', 'g') END AS j
    FROM position_records
), checked AS (
    SELECT *, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS ok FROM msg
), o AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN ok THEN j END AS j, ok FROM checked
)
SELECT "partition", "offset", id, feed_time, processing_timestamp,
       processing_timestamp - feed_time AS lag_seconds
FROM (
    SELECT "partition", "offset",
           coalesce(nullif(json_extract_string(j, '$.vehicle.id'), ''), json_extract_string(j, '$.entity_id')) AS id,
           TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) AS feed_time,
           TRY_CAST(json_extract_string(j, '$.processing_timestamp') AS BIGINT) AS processing_timestamp
    FROM o WHERE ok
) s
WHERE feed_time IS NOT NULL AND processing_timestamp IS NOT NULL AND processing_timestamp - feed_time > 300
"""


# DuckDB statements of what position_dedup and located_filter return.
POSITION_DEDUP_SQL = r"""
SELECT key, value, topic, "partition", "offset", "timestamp"
FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition", "offset") AS copy
    FROM position_records
) WHERE copy = 1
"""

LOCATED_FILTER_SQL = r"""
WITH msg AS (
    SELECT "partition", "offset",
           CASE WHEN value IS NOT NULL THEN regexp_replace(decode(value), ':(\s*)NaN\b', ':\1"NaN"', 'g') END AS j
    FROM position_records
), o AS (
    SELECT * FROM msg WHERE CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END
)
SELECT "partition", "offset", json_extract_string(j, '$.entity_id') AS entity_id,
       json_extract_string(j, '$.vehicle.id') AS vehicle_id,
       TRY_CAST(json_extract_string(j, '$.position.latitude') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(j, '$.position.longitude') AS DOUBLE) AS longitude,
       TRY_CAST(json_extract_string(j, '$.processing_timestamp') AS BIGINT) AS processing_timestamp
FROM o
WHERE json_extract_string(j, '$.position.latitude') IS NOT NULL
  AND json_extract_string(j, '$.position.longitude') IS NOT NULL
"""
