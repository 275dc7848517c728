"""Zone analytics jobs: transitions, visits, daily entries, occupancy, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.functions.times import utc_hour
from geofleet.operators import positions as P
from geofleet.operators import zones as Z
from geofleet.plans.common import catalog, positions, results
from geofleet.plans.fences import INSIDE_PAIRS_SQL
from geofleet.sources.tables import checkpoint_root


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.reports(positions(spark, tables_dir))


def _compact_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located reports parsed once and saved in the shared checkpoint folder.

    The ordered zone jobs read their input several times (volume per vehicle,
    bucket summaries, the windows themselves); reading the narrow parsed rows
    instead of re-parsing the JSON messages each time, and cutting the lineage
    there, keeps a lost executor from replaying the parse.
    """
    checkpoint_root(spark)
    return _reports(spark, tables_dir).checkpoint()


def zone_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and exits per vehicle and fence from consecutive located reports."""
    return Z.transitions(_compact_reports(spark, tables_dir), catalog(spark, tables_dir))


def zone_dwell_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits: entry, following exit and the reports in between, per vehicle and fence."""
    return Z.dwell_sessions(_compact_reports(spark, tables_dir), catalog(spark, tables_dir))


def zone_entry_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and fence: entries and distinct vehicles entering."""
    return Z.entry_counts_daily(zone_transitions(spark, tables_dir))


def zone_occupancy_windows(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """Per five-minute window and fence: vehicles and reports inside."""
    return Z.occupancy_windows(_reports(spark, tables_dir), catalog(spark, tables_dir), minutes)


def approx_vehicles_per_zone_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and fence: approximate distinct vehicles inside, from mergeable sketches."""
    return Z.approx_vehicles_per_zone_daily(_reports(spark, tables_dir), catalog(spark, tables_dir))


def approx_speed_quantiles_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fence: report count and approximate median and 90th percentile of speed."""
    return Z.approx_speed_quantiles(_reports(spark, tables_dir), catalog(spark, tables_dir))


def approx_active_vehicles_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: exact report count and approximate distinct vehicles."""
    rows = P.normalize_vehicles(
        positions(spark, tables_dir).withColumnRenamed("timestamp", "record_time"),
        keep=("record_time",),
    )
    hour = utc_hour(F.col("record_time"))
    return rows.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"), Z.approx_distinct("id").alias("vehicles")
    )


def result_zone_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real zone entries and exits per vehicle from the archived results topic."""
    return Z.result_transitions(results(spark, tables_dir))


def zone_dwell_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily visits and time spent per fence, from the vehicles' visits."""
    return Z.dwell_daily(zone_dwell_sessions(spark, tables_dir))


# DuckDB statement of what zone_occupancy_windows returns, over the stored
# tables as views; the test suite compares the job with it.
ZONE_OCCUPANCY_WINDOWS_SQL = INSIDE_PAIRS_SQL + r"""
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
       file_pos AS fence_ord, fence_id AS geofence_id,
       CAST(COUNT(DISTINCT id) AS BIGINT) AS vehicles, CAST(COUNT(*) AS BIGINT) AS reports
FROM inside
GROUP BY 1, 2, 3, 4
"""



# DuckDB statements of what zone_transitions and zone_entry_counts_daily
# return: per record the set of fences containing it, compared with the same
# vehicle's previous record.
ZONE_TRANSITION_ROWS_SQL = INSIDE_PAIRS_SQL + r""", records AS (
    SELECT DISTINCT "partition", "offset", "timestamp", id FROM located
), record_fences AS (
    SELECT DISTINCT "partition", "offset", file_pos FROM inside
), sets AS (
    SELECT r."partition", r."offset", r."timestamp", r.id,
           coalesce(list_sort(list(rf.file_pos) FILTER (WHERE rf.file_pos IS NOT NULL)), []) AS cur
    FROM records r LEFT JOIN record_fences rf ON rf."partition" = r."partition" AND rf."offset" = r."offset"
    GROUP BY 1, 2, 3, 4
), seq AS (
    SELECT *, coalesce(lag(cur) OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset"), []) AS prev
    FROM sets
), changes AS (
    SELECT id, "partition", "offset", "timestamp",
           unnest(list_filter(cur, lambda z: NOT list_contains(prev, z))) AS fence_ord, 'enter' AS transition
    FROM seq
    UNION ALL
    SELECT id, "partition", "offset", "timestamp",
           unnest(list_filter(prev, lambda z: NOT list_contains(cur, z))) AS fence_ord, 'exit' AS transition
    FROM seq
), transitions AS (
    SELECT c.id, CAST(c.fence_ord AS INTEGER) AS fence_ord, f.id AS geofence_id, c."partition", c."offset",
           c."timestamp", c.transition
    FROM changes c JOIN f ON f.file_pos = c.fence_ord
)"""

ZONE_TRANSITIONS_SQL = ZONE_TRANSITION_ROWS_SQL + r"""
SELECT * FROM transitions
"""

ZONE_ENTRY_COUNTS_DAILY_SQL = ZONE_TRANSITION_ROWS_SQL + r"""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, fence_ord, geofence_id,
       CAST(COUNT(*) AS BIGINT) AS entries, CAST(COUNT(DISTINCT id) AS BIGINT) AS vehicles
FROM transitions WHERE transition = 'enter'
GROUP BY 1, 2, 3
"""
