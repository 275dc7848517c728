"""Jobs compared with their DuckDB statements over the stored tables."""

import datetime
import math
import os

import duckdb
import pytest

from geofleet.statements import STATEMENTS
from geofleet.plans import dashboard, feed, fences, topic, zones

JOBS = {
    "event_default_time": dashboard.event_default_time,
    "event_time_format": dashboard.event_time_format,
    "event_label": dashboard.event_label,
    "position_dedup": topic.position_dedup,
    "located_filter": topic.located_filter,
    "zone_entry_counts_daily": zones.zone_entry_counts_daily,
    "feed_snapshot_scan": feed.feed_snapshot_scan,
    "duplicate_snapshots": feed.duplicate_snapshots,
    "active_vehicle_count": dashboard.active_vehicle_count,
    "geofence_event_count": dashboard.geofence_event_count,
    "result_zone_summary": dashboard.result_zone_summary,
    "fence_inside_counts": fences.fence_inside_counts,
    "point_in_polygon": fences.point_in_polygon,
    "unfenced_positions": fences.unfenced_positions,
    "zone_occupancy_windows": zones.zone_occupancy_windows,
    "zone_transitions": zones.zone_transitions,
    "result_decode": dashboard.result_decode,
    "recent_events": dashboard.recent_events,
    "topic_partition_summary": topic.topic_partition_summary,
    "id_fallback_report": topic.id_fallback_report,
    "shared_vehicle_ids": topic.shared_vehicle_ids,
    "late_positions": topic.late_positions,
}
TABLES = ["position_records", "zone_result_records", "geofences", "feed_snapshots", "catalog_files", "fleet_state"]


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(STATEMENTS[name])
    cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    got = JOBS[name](spark, folder)
    assert got.columns == cols
    assert _rows(got.collect()) == _rows(expected)
