"""Fences: prepare the catalog, test positions against it, encode the results.

Positions find their fences through the catalog's cover (``geofleet.operators.cover``), by
one path for catalogs of any size. Two shapes of output follow from that:

* dense, one result per position and fence (``annotate``, ``membership``), as the
  processor publishes it;
* sparse, only the (position, fence) pairs where the position is inside (``inside_pairs``).

Every dense result repeats the ids and names of all fences, so these are carried in the
plan as constant arrays. A catalog is captured once, before a query starts, and stays as it
was for the life of a streaming query.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geofleet import schemas
from geofleet.functions import geometry as G
from geofleet.operators.cover import FenceCover, cover_fences, with_fences

RESULT_ARRAY = T.ArrayType(schemas.RESULT_ELEMENT)
_FENCE_NAMES = T.ArrayType(
    T.StructType([T.StructField("fence_ord", T.IntegerType()), T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
)


class CatalogError(ValueError):
    """A fence catalog that cannot be used: missing ids or names, or degenerate rings."""


def _is_bad(coords: Column) -> Column:
    """True for a fence without an id, a name or three distinct points."""
    return (
        F.col("id").isNull()
        | F.col("name").isNull()
        | coords.isNull()
        | (F.size(F.array_distinct(coords)) < 3)
        | F.exists(coords, lambda p: (F.size(p) != 2) | p[0].isNull() | p[1].isNull())
    )


def _place_column(fences: DataFrame) -> str:
    return "fence_ord" if "fence_ord" in fences.columns else "file_pos"


def prepare_fences(fences: DataFrame, validate: bool = True) -> DataFrame:
    """Catalog rows -> closed rings with their edges and bounding boxes.

    Input columns: file_pos (or fence_ord), id, name, coordinates. Output:
    fence_ord, id, name, ring (closed), the bounding box min_lon, max_lon, min_lat,
    max_lat, edges (edge count) and edge_list. With ``validate`` the job fails on a
    ring with fewer than three distinct points or a missing id or name; the check
    runs on the executors as part of the plan.
    """
    place = _place_column(fences)
    coords = F.col("coordinates")
    ring = G.close_ring(coords)
    if validate:
        message = F.concat(F.lit("invalid fence at position "), F.col(place).cast("string"))
        ring = F.when(_is_bad(coords), F.raise_error(message).cast(schemas.RING)).otherwise(ring)
    xs = F.transform(coords, lambda p: p[0])
    ys = F.transform(coords, lambda p: p[1])
    return (
        fences.select(
            F.col(place).cast("int").alias("fence_ord"),
            "id",
            "name",
            ring.alias("ring"),
            F.array_min(xs).alias("min_lon"),
            F.array_max(xs).alias("max_lon"),
            F.array_min(ys).alias("min_lat"),
            F.array_max(ys).alias("max_lat"),
        )
        .withColumn("edges", (F.size("ring") - 1).cast("int"))
        .withColumn("edge_list", G.ring_edges(F.col("ring")))
    )


def geofence_prepare(fences: DataFrame) -> DataFrame:
    return prepare_fences(fences).select(
        "fence_ord", "id", "name", "ring", "edges", "min_lon", "max_lon", "min_lat", "max_lat"
    )


@dataclass(frozen=True)
class CatalogSnapshot:
    """A catalog as it was when a query was built: its cover, and (fence_ord, id, name) in catalog order."""

    cover: FenceCover
    names: tuple

    @property
    def count(self) -> int:
        return len(self.names)

    def listing(self) -> Column:
        """The fences' (fence_ord, id, name) as a constant array."""
        # Parsing a literal is folded into a constant by the optimizer.
        rows = [{"fence_ord": place, "id": fence_id, "name": name} for place, fence_id, name in self.names]
        return F.from_json(F.lit(json.dumps(rows)), _FENCE_NAMES)

    def frame(self, spark: SparkSession) -> DataFrame:
        """The snapshot as a small local DataFrame (fence_ord, geofence_id, geofence_name)."""
        schema = "fence_ord int, geofence_id string, geofence_name string"
        return spark.createDataFrame(list(self.names), schema)


def snapshot_catalog(fences: DataFrame, on_error: str = "raise") -> CatalogSnapshot:
    """Validate and capture a catalog.

    Raises CatalogError on missing ids or names or on degenerate rings; with
    ``on_error="empty"`` a bad catalog is replaced by an empty one instead, so
    every position gets an empty result array. Only ids and names reach the
    driver; rings go into the stored cover.
    """
    if on_error not in ("raise", "empty"):
        raise ValueError("on_error must be 'raise' or 'empty'")
    place = _place_column(fences)
    bad = F.coalesce(_is_bad(F.col("coordinates")), F.lit(True))
    rows = fences.select(F.col(place).cast("int").alias("fence_ord"), "id", "name", bad.alias("bad")).orderBy("fence_ord").collect()
    wrong = [row["fence_ord"] for row in rows if row["bad"]]
    if wrong and on_error == "raise":
        raise CatalogError(f"fence at position {wrong[0]} needs an id, a name and at least three distinct points")
    if wrong:
        fences, rows = fences.limit(0), []
    cover = cover_fences(prepare_fences(fences, validate=False).select("fence_ord", "id", "name", "ring"))
    return CatalogSnapshot(cover=cover, names=tuple((r["fence_ord"], r["id"], r["name"]) for r in rows))


def result_array(listing: Column, inside: Column, vehicle_id: Column, lat: Column, lon: Column) -> Column:
    """Per-fence results of one position, in catalog order; empty when a coordinate is null.

    ``listing`` is the catalog's (fence_ord, id, name) array, ``inside`` the fences that
    contain the position. The position's own fields are repeated, and the elements are
    assembled with ``arrays_zip``, which is compiled code.
    """
    # Bound by an outer lambda, so that the list is taken once and not for every fence.
    flags = F.transform(
        F.array(inside["fence_ord"]), lambda ords: F.transform(listing["fence_ord"], lambda place: F.array_contains(ords, place))
    )
    zipped = F.arrays_zip(
        listing["id"],
        listing["name"],
        F.array_repeat(vehicle_id.cast("string"), F.size(listing)),
        F.array_repeat(lat.cast("double"), F.size(listing)),
        F.array_repeat(lon.cast("double"), F.size(listing)),
        F.get(flags, F.lit(0)),
    ).cast(RESULT_ARRAY)
    return F.when(lat.isNotNull() & lon.isNotNull(), zipped).otherwise(F.array().cast(RESULT_ARRAY))


def annotate(flat: DataFrame, snapshot: CatalogSnapshot) -> DataFrame:
    """Flat positions -> the same rows plus ``geofence_results`` in catalog order."""
    results = result_array(snapshot.listing(), F.col("_inside"), F.col("vehicle_id"), F.col("latitude"), F.col("longitude"))
    return with_fences(flat, snapshot.cover, name="_inside").withColumn("geofence_results", results).drop("_inside")


def membership(flat: DataFrame, snapshot: CatalogSnapshot) -> DataFrame:
    """One row per located position and fence with the six result fields."""
    located = flat.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    each = with_fences(located, snapshot.cover, name="_inside").select(
        "partition", "offset", "processing_timestamp", "vehicle_id", "latitude", "longitude",
        F.col("_inside.fence_ord").alias("_ords"), F.explode(snapshot.listing()).alias("_fence"),
    )
    return each.select(
        "partition",
        "offset",
        F.col("_fence.fence_ord").alias("fence_ord"),
        "processing_timestamp",
        F.col("_fence.id").alias("geofence_id"),
        F.col("_fence.name").alias("geofence_name"),
        "vehicle_id",
        "latitude",
        "longitude",
        F.array_contains("_ords", F.col("_fence.fence_ord")).alias("is_inside"),
    )


def _finite(v: Column) -> Column:
    return ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def encode_results(annotated: DataFrame) -> DataFrame:
    """``geofence_results`` as JSON text; a null vehicle id is written as null.

    Coordinates are numbers in the message, NaN included. Spark's JSON writer
    quotes non-finite doubles, so for the rare point with a NaN or infinite
    coordinate the two coordinate fields are rewritten as bare NaN / Infinity
    tokens, the form the positions topic itself uses and JSON readers that
    accept NaN (Spark's included) parse back as numbers.
    """
    text = F.to_json("geofence_results", {"ignoreNullFields": "false"})
    lat, lon = F.col("latitude"), F.col("longitude")
    unusual = lat.isNotNull() & lon.isNotNull() & ~(_finite(lat) & _finite(lon))
    bare = F.regexp_replace(
        text, r'"(latitude|longitude)":"(NaN|Infinity|-Infinity)"', r'"$1":$2'
    )
    return annotated.withColumn("geofence_results", F.when(unusual, bare).otherwise(text))


def result_records(encoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Results topic records: the vehicle id as key and the encoded array as value."""
    return encoded.select(
        *keep, F.col("vehicle_id").alias("key"), F.col("geofence_results").alias("value")
    )


def inside_pairs(points: DataFrame, catalog: CatalogSnapshot, x: str = "longitude", y: str = "latitude") -> DataFrame:
    """Spatial join: the points with every fence that strictly contains them.

    Returns the point columns plus ``fence_ord``, ``geofence_id`` and ``geofence_name``.
    """
    pairs = with_fences(points, catalog.cover, x, y, "_inside").select(*points.columns, F.explode("_inside").alias("_fence"))
    return pairs.select(
        *points.columns,
        F.col("_fence.fence_ord").alias("fence_ord"),
        F.col("_fence.id").alias("geofence_id"),
        F.col("_fence.name").alias("geofence_name"),
    )


def geometry_report(fences: DataFrame) -> DataFrame:
    """Per fence: point count, whether the ring was closed as written, orientation,
    planar area (square degrees, shoelace formula) and bounding box.

    A counter-clockwise ring has a positive signed area; containment does not
    depend on orientation, but catalogs that mix both often hide editing errors.
    """
    prepared = prepare_fences(fences, validate=False)
    # Coordinates are taken relative to the box corner: the sum is the same,
    # and small fences far from the origin keep their precision.
    x0, y0 = F.col("min_lon"), F.col("min_lat")
    signed = F.aggregate(
        F.col("edge_list"),
        F.lit(0.0),
        lambda acc, e: acc + ((e["x1"] - x0) * (e["y2"] - y0) - (e["x2"] - x0) * (e["y1"] - y0)),
    ) / F.lit(2.0)
    written = fences.select(
        F.col("file_pos" if "file_pos" in fences.columns else "fence_ord").cast("int").alias("fence_ord"),
        F.size("coordinates").alias("points"),
        (F.try_element_at("coordinates", F.lit(1)) == F.try_element_at("coordinates", F.lit(-1))).alias(
            "closed_as_written"
        ),
    )
    return prepared.select(
        "fence_ord", "id", "name", signed.alias("_signed"), "min_lon", "max_lon", "min_lat", "max_lat"
    ).join(written, "fence_ord").select(
        "fence_ord",
        "id",
        "name",
        F.col("points").cast("int").alias("points"),
        "closed_as_written",
        F.when(F.col("_signed") > 0, "counterclockwise")
        .when(F.col("_signed") < 0, "clockwise")
        .otherwise("degenerate")
        .alias("orientation"),
        F.abs("_signed").alias("area"),
        "min_lon",
        "max_lon",
        "min_lat",
        "max_lat",
    )
