"""Catalog versions: replay archived positions against them, and weigh an edit before it goes live."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geofleet.functions import geometry as G
from geofleet.functions.times import utc_date
from geofleet.operators import positions as P
from geofleet.operators.cover import cover_fences, with_fences
from geofleet.operators.geofence import RESULT_ARRAY, encode_results, result_array
from geofleet.sources.catalog import load_documents, validate_documents


def in_force(records: DataFrame, versions: DataFrame) -> DataFrame:
    """``records`` with ``catalog_path``, the version in force at each record's timestamp; null before the first.

    ``versions`` has (path, modified_at); of versions changed at the same time, the one with
    the greater path counts. Each version's time in force is cut into days, so a record meets
    only the versions of its own day, and one of them at most covers its timestamp.
    """
    span = records.agg(F.min("timestamp").alias("low"), F.max("timestamp").alias("high")).first()
    until = F.lead("modified_at").over(Window.orderBy("modified_at", "path"))
    since = versions.select(F.col("path").alias("catalog_path"), F.col("modified_at").alias("_from"), until.alias("_until"))
    low, high = (F.lit(span[name]).cast("timestamp") for name in ("low", "high"))
    used = since.where((F.col("_from") <= high) & (F.col("_until").isNull() | ((F.col("_until") > low) & (F.col("_until") > F.col("_from")))))
    days = F.sequence(utc_date(F.greatest("_from", low)), utc_date(F.least(F.coalesce("_until", high), high)))
    days = used.withColumn("_day", F.explode(days))
    time = F.col("timestamp")
    match = (utc_date(time) == F.col("_day")) & (time >= F.col("_from")) & (F.col("_until").isNull() | (time < F.col("_until")))
    return records.join(days, match, "left").drop("_from", "_until", "_day")


def replay(records: DataFrame, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(results, rejected): every record's result against the catalog document in force when it arrived.

    Results have partition, offset, catalog_path, key and value. Without a document in
    force, or without both coordinates, the value is ``[]``. Invalid documents never come
    into force; ``rejected`` lists them with their reason.
    """
    fences, rejected = load_documents(documents)
    valid = validate_documents(documents).where("valid").select("path").join(documents.select("path", "modified_at"), "path")
    fences = fences.withColumnRenamed("path", "catalog_path")
    rings = fences.select("catalog_path", "fence_ord", "id", "name", G.close_ring(F.col("coordinates")).alias("ring"))
    cover = cover_fences(rings, by=("catalog_path",))
    listing = fences.groupBy("catalog_path").agg(F.array_sort(F.collect_list(F.struct("fence_ord", "id", "name"))).alias("_fences"))
    parsed = P.parse_positions(in_force(records, valid), keep=("partition", "offset", "catalog_path"))
    flat = P.flatten_positions(parsed, keep=("partition", "offset", "catalog_path"))
    tested = with_fences(flat, cover, name="_inside").join(listing, "catalog_path", "left")
    results = result_array(F.col("_fences"), F.col("_inside"), F.col("vehicle_id"), F.col("latitude"), F.col("longitude"))
    results = F.when(F.col("_fences").isNotNull(), results).otherwise(F.array().cast(RESULT_ARRAY))
    encoded = encode_results(tested.withColumn("geofence_results", results))
    return encoded.select("partition", "offset", "catalog_path", F.col("vehicle_id").alias("key"), F.col("geofence_results").alias("value")), rejected


def change_impact(records: DataFrame, current: DataFrame, documents: DataFrame) -> DataFrame:
    """Per valid document and fence id, the located reports inside before and after, gained and lost.

    Every different ring, of the current catalog and of all documents, is tested once.
    Reports are then counted by the set of rings that they lie in; what a document
    changes follows from these few counts. A fence that stays as it is costs no second test.
    """
    ring = G.close_ring(F.col("coordinates"))
    fences, _ = load_documents(documents)
    paths = validate_documents(documents).where("valid").select("path")
    after = fences.select("path", F.col("id").alias("geofence_id"), ring.alias("ring"), F.lit(True).alias("new"))
    # The result has a row for each current fence and document, so these are paired as they are.
    before = paths.crossJoin(current.select(F.col("id").alias("geofence_id"), ring.alias("ring"), F.lit(False).alias("new")))
    named = after.unionByName(before).select("path", "geofence_id", "new", "ring", F.sha2(F.to_json("ring"), 256).alias("ring_key"))
    rings = named.groupBy("ring_key").agg(F.first("ring").alias("ring"))
    cover = cover_fences(rings.select(F.lit(0).alias("fence_ord"), F.col("ring_key").alias("id"), F.lit("").alias("name"), "ring"))
    inside = with_fences(P.located_filter(records), cover, name="_inside").select(F.col("_inside.id").alias("rings"))
    sets = inside.where(F.size("rings") > 0).groupBy("rings").agg(F.count(F.lit(1)).alias("n"))
    hits = sets.select("rings", "n", F.explode("rings").alias("ring_key")).join(named.drop("ring"), "ring_key")
    per_set = hits.groupBy("rings", "path", "geofence_id").agg(
        F.first("n").alias("n"), F.max(~F.col("new")).alias("was"), F.max("new").alias("is")
    )

    def reports(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    was, now = F.col("was"), F.col("is")
    counted = per_set.groupBy("path", "geofence_id").agg(
        reports(was).alias("reports_before"), reports(now).alias("reports_after"), reports(now & ~was).alias("gained"), reports(was & ~now).alias("lost")
    )
    every = named.select("path", "geofence_id").distinct()
    return every.join(counted, ["path", "geofence_id"], "left").fillna(0, ["reports_before", "reports_after", "gained", "lost"])
