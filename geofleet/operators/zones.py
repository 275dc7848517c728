"""Zone analytics over located reports: transitions, visits, daily entries, occupancy.

Transitions compare each report's set of containing fences with the set of the
same vehicle's previous report, in arrival order: fences gained are entries,
fences lost are exits, and the state before a vehicle's first report is
"outside everything". Only the sparse sets are carried, never one row per
report and fence, and the per-vehicle ordering is split into time buckets
sized to each vehicle's volume, so that a vehicle id shared by many devices
does not land in one task (see ``geofleet.operators.sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geofleet.functions.times import utc_date
from geofleet.operators import fleet, sequence
from geofleet.operators.cover import with_fences
from geofleet.operators.geofence import CatalogSnapshot, inside_pairs

ORDER = ["timestamp", "partition", "offset"]
_ZONE = T.ArrayType(T.StructType([T.StructField("fence_ord", T.IntegerType()),
                                  T.StructField("geofence_id", T.StringType())]))


def with_zone_set(reports: DataFrame, catalog: CatalogSnapshot) -> DataFrame:
    """Add ``zones``: the (fence_ord, geofence_id) of every fence containing the report, ascending."""
    zones = F.transform("_inside", lambda f: F.struct(f["fence_ord"].alias("fence_ord"), f["id"].alias("geofence_id")))
    return with_fences(reports, catalog.cover, name="_inside").withColumn("zones", zones).drop("_inside")


def transitions(
    reports: DataFrame,
    snapshot: CatalogSnapshot,
    keep: tuple[str, ...] = (),
    target_rows: int = sequence.TARGET_BUCKET_ROWS,
    bucket=None,
) -> DataFrame:
    """Enter and exit transitions per id and fence.

    Input: located reports with partition, offset, timestamp, id, latitude,
    longitude. Output: id, fence_ord, geofence_id, partition, offset,
    timestamp, transition ("enter" or "exit"), plus ``keep`` columns.
    ``target_rows`` is the per-vehicle volume above which a vehicle's
    ordering is split into finer time buckets; ``bucket`` passes buckets
    already computed for the same reports.
    """
    rows = reports.select("id", *ORDER, "latitude", "longitude", *keep)
    # Buckets come from the plain reports, so that each report is tested against the fences once.
    prev = sequence.neighbour(
        rows, ["id"], bucket, ORDER, "zones", "_prev", target_rows=target_rows, derive=lambda placed: with_zone_set(placed, snapshot)
    )
    before = F.coalesce(F.col("_prev"), F.array().cast(_ZONE))
    changes = F.concat(
        F.transform(F.array_except("zones", before), lambda z: F.struct(z.alias("z"), F.lit("enter").alias("t"))),
        F.transform(F.array_except(before, "zones"), lambda z: F.struct(z.alias("z"), F.lit("exit").alias("t"))),
    )
    return prev.select(
        "id", "partition", "offset", "timestamp", *keep, F.explode(changes).alias("_c")
    ).select(
        "id",
        F.col("_c.z.fence_ord").alias("fence_ord"),
        F.col("_c.z.geofence_id").alias("geofence_id"),
        "partition",
        "offset",
        "timestamp",
        F.col("_c.t").alias("transition"),
        *keep,
    )


def dwell_sessions(
    reports: DataFrame, snapshot: CatalogSnapshot, target_rows: int = sequence.TARGET_BUCKET_ROWS
) -> DataFrame:
    """Visits: each entry with the time of the following exit and the reports in between.

    Every located report of a vehicle between an entry and the next exit of
    that fence lies inside it (otherwise it would have exited), so the count
    is the difference of the two reports' positions in the vehicle's sequence
    of distinct records.
    """
    # Buckets are sized once per vehicle; a vehicle's transitions are a subset
    # of its reports in the same order, so the same buckets serve every step.
    bucketed = sequence.time_buckets(reports, ["id"], "timestamp", target_rows=target_rows)
    bucketed = bucketed.withColumnRenamed("_bucket", "_rb")
    ranked = sequence.dense_position(
        bucketed, ["id"], F.col("_rb"), ORDER, "_rank", total_out="_total"
    )
    trans = transitions(ranked, snapshot, keep=("_rank", "_total", "_rb"), bucket=F.col("_rb"))
    nxt = sequence.neighbour(
        trans.withColumn("_v", F.struct("timestamp", "_rank", "transition")),
        ["id", "fence_ord"],
        F.col("_rb"),
        ORDER,
        "_v",
        "_next",
        direction="next",
    )
    enters = nxt.where(F.col("transition") == "enter")
    has_exit = F.col("_next").isNotNull()
    return enters.select(
        "id",
        "fence_ord",
        "geofence_id",
        F.col("partition").alias("enter_partition"),
        F.col("offset").alias("enter_offset"),
        F.col("timestamp").alias("entered_at"),
        F.when(has_exit, F.col("_next.timestamp")).alias("exited_at"),
        F.when(has_exit, F.col("_next._rank") - F.col("_rank"))
        .otherwise(F.col("_total") - F.col("_rank") + 1)
        .cast("bigint")
        .alias("reports"),
    )


def entry_counts_daily(trans: DataFrame) -> DataFrame:
    """Per UTC day and fence: entries and distinct vehicles entering (pre-reduced per vehicle)."""
    enters = trans.where(F.col("transition") == "enter")
    per_vehicle = enters.groupBy(
        utc_date(F.col("timestamp")).alias("day"), "fence_ord", "geofence_id", "id"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_vehicle.groupBy("day", "fence_ord", "geofence_id").agg(
        F.sum("_n").cast("bigint").alias("entries"), F.count("id").alias("vehicles")
    )


def occupancy_windows(reports: DataFrame, snapshot: CatalogSnapshot, minutes: int = 5) -> DataFrame:
    """Per tumbling window and fence: distinct vehicles and reports inside (batch)."""
    pairs = inside_pairs(reports, snapshot)
    w = F.window("timestamp", f"{minutes} minutes")
    per_vehicle = pairs.groupBy(w.alias("w"), "fence_ord", "geofence_id", "id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_vehicle.groupBy("w", "fence_ord", "geofence_id").agg(
        F.count("id").alias("vehicles"), F.sum("_n").cast("bigint").alias("reports")
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "fence_ord",
        "geofence_id",
        "vehicles",
        "reports",
    )


def approx_distinct(col: str, lg_k: int = 14):
    """Mergeable distinct-count sketch estimate: exact for small sets, ~1% error beyond."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_vehicles_per_zone_daily(reports: DataFrame, snapshot: CatalogSnapshot) -> DataFrame:
    pairs = inside_pairs(reports, snapshot)
    return pairs.groupBy(
        utc_date(F.col("timestamp")).alias("day"), "fence_ord", "geofence_id"
    ).agg(approx_distinct("id").alias("vehicles"))


def approx_speed_quantiles(reports: DataFrame, snapshot: CatalogSnapshot) -> DataFrame:
    speeds = reports.where(F.col("speed").isNotNull() & ~F.isnan("speed"))
    pairs = inside_pairs(speeds, snapshot)
    q = F.percentile_approx("speed", [0.5, 0.9], 10000)
    return pairs.groupBy("fence_ord", "geofence_id").agg(
        F.count(F.lit(1)).alias("reports"), q.alias("_q")
    ).select(
        "fence_ord",
        "geofence_id",
        "reports",
        F.col("_q")[0].alias("speed_p50"),
        F.col("_q")[1].alias("speed_p90"),
    )


_ZONE_ID = T.ArrayType(T.StringType())


def result_transitions(records: DataFrame) -> DataFrame:
    """Real entries and exits per vehicle and zone from archived result records.

    Each result record lists every fence with its inside flag; the set of
    zones a vehicle is inside is compared with that of its previous record in
    (timestamp, partition, offset) order, starting outside everything. Records
    with no elements (unlocated positions), malformed values and records
    without a vehicle id carry no information and are skipped. Zones are
    identified by geofence_id, so archives written against older catalogs
    still line up. Output: vehicle_id, geofence_id, partition, offset,
    timestamp, transition.
    """
    from geofleet.functions import messages as M

    arr = M.parse_results(M.value_text(F.col("value")))
    rows = records.select(
        "partition",
        "offset",
        "timestamp",
        F.try_element_at(arr, F.lit(1))["vehicle_id"].alias("vehicle_id"),
        F.array_sort(
            F.array_distinct(
                F.transform(F.filter(arr, lambda e: e["is_inside"]), lambda e: e["geofence_id"])
            )
        ).alias("zones"),
    ).where((F.size(arr) > 0) & F.col("vehicle_id").isNotNull() & (F.col("vehicle_id") != ""))
    prev = sequence.neighbour(rows, ["vehicle_id"], None, ORDER, "zones", "_prev")
    before = F.coalesce(F.col("_prev"), F.array().cast(_ZONE_ID))
    changes = F.concat(
        F.transform(F.array_except("zones", before), lambda z: F.struct(z.alias("z"), F.lit("enter").alias("t"))),
        F.transform(F.array_except(before, "zones"), lambda z: F.struct(z.alias("z"), F.lit("exit").alias("t"))),
    )
    return prev.select(
        "vehicle_id", "partition", "offset", "timestamp", F.explode(changes).alias("_c")
    ).select(
        "vehicle_id",
        F.col("_c.z").alias("geofence_id"),
        "partition",
        "offset",
        "timestamp",
        F.col("_c.t").alias("transition"),
    )


def dwell_daily(visits: DataFrame) -> DataFrame:
    """Per UTC day of entry and fence: visits, closed visits, dwell seconds and vehicles.

    ``dwell_seconds`` sums exit minus entry time over visits that have ended;
    open visits are counted but add no time. Visits are reduced per vehicle
    first, so a shared vehicle id does not dominate the final groups.
    """
    closed = F.col("exited_at").isNotNull()
    seconds = F.when(closed, F.unix_micros("exited_at") - F.unix_micros("entered_at")) / F.lit(1e6)
    per_vehicle = visits.groupBy(
        utc_date(F.col("entered_at")).alias("day"), "fence_ord", "geofence_id", "id"
    ).agg(
        F.count(F.lit(1)).alias("_v"),
        F.count(F.when(closed, 1)).alias("_c"),
        F.coalesce(F.sum(seconds), F.lit(0.0)).alias("_s"),
    )
    return per_vehicle.groupBy("day", "fence_ord", "geofence_id").agg(
        F.sum("_v").cast("bigint").alias("visits"),
        F.sum("_c").cast("bigint").alias("closed_visits"),
        F.sum("_s").alias("dwell_seconds"),
        F.count("id").alias("vehicles"),
    )
