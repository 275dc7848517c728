"""Structured Streaming versions of the jobs.

``queries`` holds the standing queries (``start_*``), which take an input
stream, output folders and a checkpoint; ``jobs`` runs them over stored tables
until all available input is processed.
"""

from geofleet.streaming.jobs import (
    processor_service,
    stream_corrupt_quarantine,
    stream_dashboard_counters,
    stream_event_feed,
    stream_feed_ingest,
    stream_feed_to_dashboard,
    stream_geofence,
    stream_inside_pairs,
    stream_position_archive,
    stream_vehicle_state,
    stream_zone_occupancy_windows,
    stream_zone_transitions,
)

__all__ = [
    "processor_service",
    "stream_corrupt_quarantine",
    "stream_dashboard_counters",
    "stream_event_feed",
    "stream_feed_ingest",
    "stream_feed_to_dashboard",
    "stream_geofence",
    "stream_inside_pairs",
    "stream_position_archive",
    "stream_vehicle_state",
    "stream_zone_occupancy_windows",
    "stream_zone_transitions",
]
