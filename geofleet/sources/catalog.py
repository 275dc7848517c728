"""Fence catalogs: the stored catalog table and candidate catalog documents.

A catalog document is a JSON array of fences ``{id, name, description,
coordinates}`` where coordinates is one ring of [longitude, latitude] points.
Documents are parsed and validated as columns, so many documents are handled in
one job; a document with one bad fence is rejected whole, with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geofleet import schemas
from geofleet.functions import geometry as G
from geofleet.functions import messages as M

_FENCE_ARRAY = T.ArrayType(schemas.GEOFENCE)


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """A catalog file, or a folder of them, as (path, modified_at, body) documents."""
    return spark.read.format("binaryFile").load(path).select(
        "path",
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("body"),
    )


def _parsed(body: Column) -> Column:
    return M.parse_json_array(body, _FENCE_ARRAY)


def _json_type(element: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(element, f"$.{field}", "variant"))


def _string_field(element: Column, typed: Column, field: str) -> Column:
    """The typed value, or null when the element's JSON value is not a string."""
    return F.when(element.isNull() | (_json_type(element, field) == "STRING"), typed)


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per element of every document whose body is a JSON array, in array order.

    Columns: path, fence_ord, id, name, description, coordinates; a field that
    is absent or of another JSON type is null. No geometry validation happens
    here.
    """
    body = F.col("body")
    exploded = docs.select(
        "path", M.json_elements(body).alias("_vs"), F.posexplode(_parsed(body))
    ).withColumn("_v", F.try_element_at(F.col("_vs"), F.col("pos") + 1))
    return exploded.select(
        "path",
        F.col("pos").cast("int").alias("fence_ord"),
        _string_field(F.col("_v"), F.col("col.id"), "id").alias("id"),
        _string_field(F.col("_v"), F.col("col.name"), "name").alias("name"),
        _string_field(F.col("_v"), F.col("col.description"), "description").alias("description"),
        F.col("col.coordinates").alias("coordinates"),
    )


def _finite(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def _fence_problem(e: Column) -> Column:
    coords = e["coordinates"]
    closing = F.when(
        F.try_element_at(coords, F.lit(-1)) == F.try_element_at(coords, F.lit(1)), F.lit(1)
    ).otherwise(F.lit(0))
    return (
        F.when(e.isNull(), F.lit("not an object"))
        .when(e["id"].isNull(), F.lit("missing id"))
        .when(e["name"].isNull(), F.lit("missing name"))
        .when(coords.isNull(), F.lit("missing coordinates"))
        .when(
            ~F.forall(coords, lambda p: (F.size(p) == 2) & _finite(p[0]) & _finite(p[1])),
            F.lit("coordinates must be finite [longitude, latitude] pairs"),
        )
        .when(F.size(coords) - closing < 3, F.lit("ring needs at least three points"))
    )


def validate_documents(docs: DataFrame) -> DataFrame:
    """Per document: path, valid, reason (null when valid)."""
    body = F.col("body")
    parsed = _parsed(body)
    problems = F.transform(parsed, _fence_problem)
    first_bad = F.filter(
        F.transform(problems, lambda p, i: F.when(p.isNotNull(), F.concat(
            F.lit("fence "), i.cast("string"), F.lit(": "), p))),
        lambda p: p.isNotNull(),
    )
    not_strings = F.coalesce(
        F.exists(
            M.json_elements(body),
            lambda e: (_json_type(e, "id") != "STRING") | (_json_type(e, "name") != "STRING"),
        ),
        F.lit(False),
    )
    reason = (
        F.when(body.isNull(), F.lit("empty document"))
        .when(parsed.isNull(), F.lit("not a JSON array of fence objects"))
        .when(F.try_parse_json(body).isNull(), F.lit("not strict JSON, or a field repeats"))
        .when(not_strings, F.lit("every fence needs a string id and a string name"))
        .otherwise(F.try_element_at(first_bad, F.lit(1)))
    )
    return docs.select("path", reason.alias("reason")).select(
        "path", F.col("reason").isNull().alias("valid"), "reason"
    )


def load_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate documents and return (fences of valid documents, rejected documents).

    Fences: path, fence_ord, id, name, description, coordinates as written.
    Rejected: path, reason. An empty array is valid and yields no fences.
    """
    checked = docs.join(validate_documents(docs), "path")
    fences = scan_documents(checked.where("valid").select("path", "body"))
    rejected = checked.where(~F.col("valid")).select("path", "reason")
    return fences, rejected


def geojson_layer(fences: DataFrame) -> DataFrame:
    """Map rows with each ring wrapped as a closed GeoJSON Polygon; description dropped."""
    ord_col = "fence_ord" if "fence_ord" in fences.columns else "file_pos"
    geometry = F.to_json(
        F.struct(
            F.lit("Polygon").alias("type"),
            F.array(G.close_ring(F.col("coordinates"))).alias("coordinates"),
        )
    )
    return fences.select(
        F.col(ord_col).cast("int").alias("fence_ord"), "id", "name", geometry.alias("geometry")
    )


def diff_catalogs(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compare the current catalog with each valid candidate document.

    One row per (path, id) for ids in the document or the current catalog:
    status ``added``, ``removed``, ``same`` (equal name, description and closed
    ring), ``changed`` or ``ambiguous`` (the id repeats on either side).

    The result has a row for every fence id of the current catalog and every valid
    document, so these two are paired as they are.
    """
    version = F.struct("name", "description", G.close_ring(F.col("coordinates")).alias("ring"))
    now = current.groupBy("id").agg(F.count(F.lit(1)).alias("cur_n"), F.first(version).alias("cur_v"))
    valid_fences, _ = load_documents(candidates)
    valid_paths = validate_documents(candidates).where("valid").select("path")
    doc = valid_fences.groupBy("path", "id").agg(
        F.count(F.lit(1)).alias("doc_n"),
        F.first(version).alias("doc_v"),
    )
    cur = valid_paths.crossJoin(now)
    both = doc.join(cur, ["path", "id"], "full_outer")
    status = (
        F.when((F.coalesce("doc_n", F.lit(0)) > 1) | (F.coalesce("cur_n", F.lit(0)) > 1), "ambiguous")
        .when(F.col("cur_n").isNull(), "added")
        .when(F.col("doc_n").isNull(), "removed")
        .when(F.col("doc_v").eqNullSafe(F.col("cur_v")), "same")
        .otherwise("changed")
    )
    return both.select("path", "id", status.alias("status"))
