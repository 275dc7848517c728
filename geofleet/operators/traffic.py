"""What positions tell about traffic: distance driven, headways at stops, density on the map."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geofleet.functions import messages as M
from geofleet.functions.times import utc_date
from geofleet.operators import sequence

EARTH_KM = 6371.0088
_STOP = "struct<currentStatus:string,stopId:string,trip:struct<routeId:string,tripId:string,startDate:string>>"


def on_earth(reports: DataFrame) -> DataFrame:
    """Reports whose coordinates are degrees of latitude and longitude; NaN isn't."""
    return reports.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance of two points (latitude and longitude in degrees) on a sphere."""
    lat1, lat2 = F.radians(a["latitude"]), F.radians(b["latitude"])
    across = F.radians(b["longitude"] - a["longitude"])
    half = F.pow(F.sin((lat2 - lat1) / 2), F.lit(2)) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(across / 2), F.lit(2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def mileage_daily(reports: DataFrame, max_speed: float = 50.0, target_rows: int = sequence.TARGET_BUCKET_ROWS) -> DataFrame:
    """Per id and UTC day: kilometres between its consecutive reports, and how many legs were jumps.

    A leg longer than ``max_speed`` metres for each second between its reports is a jump
    and adds no distance. A leg counts on the day of its later report.
    """
    here = F.struct("latitude", "longitude", "timestamp")
    rows = on_earth(reports).select("id", "partition", "offset", "timestamp", here.alias("here"))
    legs = sequence.neighbour(rows, ["id"], None, ["timestamp", "partition", "offset"], "here", "before", target_rows=target_rows)
    seconds = (F.unix_micros("timestamp") - F.unix_micros("before.timestamp")) / 1e6
    km = great_circle_km(F.col("before"), F.col("here"))
    measured = legs.select("id", utc_date(F.col("timestamp")).alias("day"), km.alias("km"), (km * 1000 > max_speed * seconds).alias("jump"))
    return measured.groupBy("id", "day").agg(
        F.coalesce(F.sum(F.when(~F.col("jump"), F.col("km"))), F.lit(0.0)).alias("km"), F.count(F.when(F.col("jump"), 1)).alias("jumps")
    )


def stop_headways(records: DataFrame) -> DataFrame:
    """Per route, stop and UTC day: arrivals, and the median and longest time since the arrival before.

    All reports of one trip standing at a stop are one arrival, at the first of them. They
    are reduced to it before anything is ordered.
    """
    text = M.value_text(F.col("value"))
    # One generator row for each record, so that filters don't parse the text again.
    parsed = records.select("timestamp", F.explode(F.array(F.when(M.is_json_object(text), F.from_json(text, _STOP)))).alias("m"))
    standing = parsed.where("m.currentStatus = 'STOPPED_AT'").select(
        F.col("m.trip.routeId").alias("route_id"), F.col("m.stopId").alias("stop_id"), F.col("m.trip.startDate").alias("start"), F.col("m.trip.tripId").alias("trip"), "timestamp"
    )
    trip = ["route_id", "stop_id", "start", "trip"]
    arrivals = standing.dropna(subset=trip).groupBy(*trip).agg(F.min(F.unix_micros("timestamp")).alias("at"))
    before = F.lag("at").over(Window.partitionBy("route_id", "stop_id").orderBy("at"))
    day = utc_date(F.timestamp_micros("at")).alias("day")
    waits = arrivals.select("route_id", "stop_id", day, ((F.col("at") - before) / 1e6).alias("wait"))
    return waits.groupBy("route_id", "stop_id", "day").agg(
        F.count(F.lit(1)).alias("arrivals"), F.median("wait").alias("median_seconds"), F.max("wait").alias("longest_seconds")
    )


def density_tiles(reports: DataFrame, max_zoom: int = 18) -> DataFrame:
    """Reports and distinct ids per web map tile at every zoom level from 0 to ``max_zoom``.

    Reports are first counted by their tile at the deepest zoom and id; the other levels
    follow from these counts, as each tile is a quarter of one a level up.
    """
    side = 1 << max_zoom
    lat = F.radians("latitude")
    # Near the poles the tangent is huge or the tile far off the map; both stay finite.
    x = F.floor(side * (F.col("longitude") + 180) / 360)
    y = F.floor(side * (1 - F.asinh(F.tan(lat)) / math.pi) / 2)
    tiles = on_earth(reports).select("id", x.alias("x"), y.alias("y")).where(F.col("x").between(0, side - 1) & F.col("y").between(0, side - 1))
    deepest = tiles.groupBy("x", "y", "id").agg(F.count(F.lit(1)).alias("n"))
    up = F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("up")
    each = deepest.select("id", "n", "x", "y", up).selectExpr("id", "n", f"{max_zoom} - up AS zoom", "shiftright(x, up) AS x", "shiftright(y, up) AS y")
    per_id = each.groupBy("zoom", "x", "y", "id").agg(F.sum("n").alias("n"))
    counted = per_id.groupBy("zoom", "x", "y").agg(F.sum("n").alias("reports"), F.count(F.lit(1)).alias("vehicles"))
    return counted.select("zoom", F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y"), "reports", "vehicles")
