"""Vehicle state: the latest row per vehicle, counts, merges and map lines.

The latest row of a vehicle is the one that arrived last, by the record's
(timestamp, partition, offset), even when its reading is older or empty. It is
taken whole with ``max_by`` over one struct, so fields never mix across rows;
``max_by`` aggregates partially on the map side, so a vehicle id shared by many
devices is reduced in every task before the one exchange on id.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geofleet.functions.times import utc_date, utc_hour
from geofleet.operators.cover import with_fences
from geofleet.operators.geofence import CatalogSnapshot

STATE_FIELDS = ("latitude", "longitude", "speed", "bearing", "timestamp")


#: Arrival order of records: their time, then their place in the topic.
ARRIVAL = ("record_time", "partition", "offset")


def latest_state(normalized: DataFrame, extra: tuple[str, ...] = (), order: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """One row per id from its last-arriving message, with first_seen.

    Input: normalized rows with partition, offset, record_time (the record's
    timestamp), id and the state fields. Output: id, the state fields,
    ``extra`` columns of the same row, last_partition, last_offset, first_seen.
    """
    fields = list(STATE_FIELDS) + list(extra) + ["partition", "offset"]
    last = F.max_by(F.struct(*fields), F.struct(*order))
    agg = normalized.groupBy("id").agg(last.alias("_l"), F.min("record_time").alias("first_seen"))
    return agg.select(
        "id",
        *[F.col("_l")[f].alias(f) for f in list(STATE_FIELDS) + list(extra)],
        F.col("_l.partition").alias("last_partition"),
        F.col("_l.offset").alias("last_offset"),
        "first_seen",
    )


def active_vehicle_count(normalized: DataFrame) -> DataFrame:
    """Number of distinct ids ever seen; a null id counts once."""
    return normalized.select("id").distinct().agg(F.count(F.lit(1)).alias("active_vehicles"))


def merge_state(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert: ids in ``latest`` take its row; other stored rows stay unchanged.

    Both sides are keyed by id; the merge is one full outer join on id.
    """
    cols = ["latitude", "longitude", "speed", "bearing", "timestamp", "updated_at"]
    new = latest.select("id", *[F.col(c).alias("_n_" + c) for c in cols], F.lit(True).alias("_new"))
    joined = stored.select("id", *cols).join(new, "id", "full_outer")
    return joined.select(
        "id",
        *[
            F.when(F.col("_new").isNotNull(), F.col("_n_" + c)).otherwise(F.col(c)).alias(c)
            for c in cols
        ],
    )


def track_lines(located_reports: DataFrame) -> DataFrame:
    """One GeoJSON LineString per vehicle and UTC day from its reports in arrival order.

    Points are sorted within (vehicle, hour) segments first, in parallel, and
    a day's line is the concatenation of its (at most 24) segments in hour
    order, so no single task sorts a busy vehicle's whole day.
    """
    pts = located_reports.select(
        "id",
        utc_date(F.col("timestamp")).alias("day"),
        utc_hour(F.col("timestamp")).alias("hour"),
        F.struct(
            F.col("timestamp").alias("t"),
            F.col("partition").alias("p"),
            F.col("offset").alias("o"),
            F.array(F.col("longitude"), F.col("latitude")).alias("xy"),
        ).alias("_pt"),
    )
    segments = pts.groupBy("id", "day", "hour").agg(
        F.transform(F.array_sort(F.collect_list("_pt")), lambda p: p["xy"]).alias("_seg")
    )
    days = segments.groupBy("id", "day").agg(
        F.array_sort(F.collect_list(F.struct("hour", "_seg"))).alias("_segs")
    )
    line = F.flatten(F.transform("_segs", lambda s: s["_seg"]))
    return (
        days.select("id", "day", line.alias("_xy"))
        .where(F.size("_xy") >= 2)
        .select(
            "id",
            "day",
            F.size("_xy").cast("bigint").alias("points"),
            F.to_json(F.struct(F.lit("LineString").alias("type"), F.col("_xy").alias("coordinates"))).alias(
                "geometry"
            ),
        )
    )


def with_current_zones(state: DataFrame, catalog: CatalogSnapshot) -> DataFrame:
    """Add ``zones``: the ascending fence_ords whose rings strictly contain the position; empty for a null one."""
    return with_fences(state, catalog.cover, name="_inside").withColumn("zones", F.col("_inside.fence_ord")).drop("_inside")


def state_history(stored: DataFrame, normalized: DataFrame, hours: list[int]) -> DataFrame:
    """Every id's last known state at the end of each of ``hours``, starting from the stored state.

    ``hours`` are the hours since the epoch to report on, in order. ``stored`` has id, the
    state fields and updated_at; ``normalized`` the rows of ``latest_state``. Arrivals are
    reduced to the last one per id and hour before they are shuffled, so an id has one row
    for each hour in which it changed, however many reports it sent; each such row then
    stands until the id's next one.
    """
    fields = ["latitude", "longitude", "speed", "bearing", "timestamp"]

    def arrivals(rows: DataFrame, time: str, kind: int, partition: Column, offset: Column) -> DataFrame:
        order = F.struct(F.col(time).alias("time"), F.lit(kind).alias("kind"), partition.cast("int").alias("partition"), offset.cast("long").alias("offset"))
        hour = F.floor(F.unix_seconds(time) / 3600)
        return rows.select("id", hour.alias("hour"), order.alias("order"), F.struct(*fields, F.col(time).alias("updated_at")).alias("state"))

    both = arrivals(stored, "updated_at", 0, F.lit(0), F.lit(0)).union(
        arrivals(normalized, "record_time", 1, F.col("partition"), F.col("offset"))
    )
    if not hours:
        hours = [0]
        both = both.limit(0)
    # For every hour from the first on, the place in the list of the first hour that isn't before it.
    places, place = [], 0
    for hour in range(hours[0], hours[-1] + 1):
        place += hour > hours[place]
        places.append(place)
    last = F.max_by(F.struct("order", "state"), "order").alias("last")
    hourly = both.groupBy("id", "hour").agg(last).select("id", "hour", "last.*")
    at = F.get(_constant(places), (F.greatest("hour", F.lit(hours[0])) - hours[0]).cast("int"))
    changes = hourly.withColumn("place", at).where(F.col("place").isNotNull()).groupBy("id", "place").agg(last)
    until = F.coalesce(F.lead("place").over(Window.partitionBy("id").orderBy("place")), F.lit(len(hours))) - 1
    filled = changes.withColumn("until", until).select("id", "last.state", F.explode(F.sequence("place", F.col("until").cast("bigint"))).alias("place"))
    as_of = F.timestamp_seconds((F.get(_constant(hours), F.col("place").cast("int")) + 1) * 3600)
    return filled.select(as_of.alias("as_of"), "id", "state.*")


def _constant(numbers: list[int]) -> Column:
    """A list as a constant array, which the optimizer folds."""
    return F.from_json(F.lit(json.dumps(numbers)), "array<bigint>")
