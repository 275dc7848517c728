"""DuckDB statements of what some jobs return, collected by job name.

Each statement lives beside its job's code; this module only gathers them so
tests and tools can run a job and its statement side by side over the same
tables registered as views.
"""

from geofleet.plans import dashboard, feed, fences, topic, zones

STATEMENTS = {
    "event_default_time": dashboard.EVENT_DEFAULT_TIME_SQL,
    "event_time_format": dashboard.EVENT_TIME_FORMAT_SQL,
    "event_label": dashboard.EVENT_LABEL_SQL,
    "position_dedup": topic.POSITION_DEDUP_SQL,
    "located_filter": topic.LOCATED_FILTER_SQL,
    "zone_entry_counts_daily": zones.ZONE_ENTRY_COUNTS_DAILY_SQL,
    "feed_snapshot_scan": feed.FEED_SNAPSHOT_SCAN_SQL,
    "duplicate_snapshots": feed.DUPLICATE_SNAPSHOTS_SQL,
    "active_vehicle_count": dashboard.ACTIVE_VEHICLE_COUNT_SQL,
    "geofence_event_count": dashboard.GEOFENCE_EVENT_COUNT_SQL,
    "result_zone_summary": dashboard.RESULT_ZONE_SUMMARY_SQL,
    "fence_inside_counts": fences.FENCE_INSIDE_COUNTS_SQL,
    "point_in_polygon": fences.POINT_IN_POLYGON_SQL,
    "unfenced_positions": fences.UNFENCED_POSITIONS_SQL,
    "zone_occupancy_windows": zones.ZONE_OCCUPANCY_WINDOWS_SQL,
    "zone_transitions": zones.ZONE_TRANSITIONS_SQL,
    "result_decode": dashboard.RESULT_DECODE_SQL,
    "recent_events": dashboard.RECENT_EVENTS_SQL,
    "topic_partition_summary": topic.TOPIC_PARTITION_SUMMARY_SQL,
    "id_fallback_report": topic.ID_FALLBACK_REPORT_SQL,
    "shared_vehicle_ids": topic.SHARED_VEHICLE_IDS_SQL,
    "late_positions": topic.LATE_POSITIONS_SQL,
}
