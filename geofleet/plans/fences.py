"""Jobs over the fence catalog and the processor's per-fence results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.operators import geofence as GF
from geofleet.operators import positions as P
from geofleet.operators import versions as V
from geofleet.operators.cover import with_fences
from geofleet.plans.common import catalog, fences, positions
from geofleet.sources import catalog as C
from geofleet.sources.tables import new_work_dir, read_table


def geofence_catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each candidate catalog document into its fences, in file order."""
    return C.scan_documents(read_table(spark, tables_dir, "catalog_files"))


def geofence_catalog_load(
    spark: SparkSession, tables_dir: str, fences_path: str | None = None,
    rejected_path: str | None = None, mode: str = "errorifexists",
) -> DataFrame:
    """Validate candidate documents; store the fences of valid ones and the rejections.

    Returns the stored fences table.
    """
    work = new_work_dir(spark, "geofence_catalog_load")
    fences_path = fences_path or f"{work}/fences"
    rejected_path = rejected_path or f"{work}/rejected"
    docs = read_table(spark, tables_dir, "catalog_files")
    valid, rejected = C.load_documents(docs)
    rejected.write.mode(mode).parquet(rejected_path)
    valid.write.mode(mode).parquet(fences_path)
    return spark.read.parquet(fences_path)


def geofence_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog ring closed, with its edge count and bounding box; fails on a bad fence."""
    return GF.geofence_prepare(fences(spark, tables_dir))


def geofence_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog as map rows with each ring wrapped as a GeoJSON Polygon."""
    return C.geojson_layer(fences(spark, tables_dir))


def catalog_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fence ids added, removed, changed, unchanged or ambiguous per valid candidate document."""
    return C.diff_catalogs(fences(spark, tables_dir), read_table(spark, tables_dir, "catalog_files"))


def _located(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.located_filter(positions(spark, tables_dir))


def point_in_polygon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located positions paired with every fence that strictly contains them."""
    pts = _located(spark, tables_dir).select("partition", "offset", "latitude", "longitude")
    pairs = GF.inside_pairs(pts, catalog(spark, tables_dir))
    return pairs.select("partition", "offset", "fence_ord", "geofence_id")


def geofence_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per located position and fence, with the six result fields."""
    return GF.membership(P.position_flatten(positions(spark, tables_dir)), catalog(spark, tables_dir))


def geofence_annotate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position with its per-fence result array in catalog order."""
    return GF.annotate(P.position_flatten(positions(spark, tables_dir)), catalog(spark, tables_dir))


def result_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-fence result arrays as JSON text, as the results topic carries them."""
    return GF.encode_results(geofence_annotate(spark, tables_dir))


def result_publish(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write the results topic records (key, value) to a folder and return them."""
    output_path = output_path or f"{new_work_dir(spark, 'result_publish')}/records"
    GF.result_records(result_encode(spark, tables_dir)).write.mode(mode).option(
        "compression", "zstd"
    ).parquet(output_path)
    return spark.read.parquet(output_path)


def fence_inside_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fence, the located reports strictly inside it; fences without any give 0."""
    pts = _located(spark, tables_dir).select("latitude", "longitude")
    cat = catalog(spark, tables_dir)
    counts = GF.inside_pairs(pts, cat).groupBy("fence_ord").agg(
        F.count(F.lit(1)).alias("inside_reports")
    )
    return cat.frame(spark).join(counts, "fence_ord", "left").select(
        "fence_ord",
        "geofence_id",
        "geofence_name",
        F.coalesce("inside_reports", F.lit(0)).cast("bigint").alias("inside_reports"),
    )


def unfenced_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located reports that fall inside no fence."""
    zoned = with_fences(_located(spark, tables_dir), catalog(spark, tables_dir).cover, name="_inside")
    return zoned.where(F.size("_inside") == 0).select("partition", "offset", "vehicle_id", "latitude", "longitude")


def geofence_replay_by_catalog(spark: SparkSession, tables_dir: str, output_path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Rebuild the results topic: each archived position against the catalog document in force at its time.

    Stores the result records and the rejected documents; returns the records.
    """
    output_path = output_path or new_work_dir(spark, "geofence_replay_by_catalog")
    results, rejected = V.replay(positions(spark, tables_dir), read_table(spark, tables_dir, "catalog_files"))
    rejected.write.mode(mode).parquet(f"{output_path}/rejected")
    results.write.mode(mode).option("compression", "zstd").parquet(f"{output_path}/records")
    return spark.read.parquet(f"{output_path}/records")


def catalog_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate catalog and fence, how many archived reports it would gain or lose."""
    return V.change_impact(positions(spark, tables_dir), fences(spark, tables_dir), read_table(spark, tables_dir, "catalog_files"))


def fence_geometry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fence: points, closed as written, orientation, area and bounding box."""
    return GF.geometry_report(fences(spark, tables_dir))

# DuckDB statements of what the fence jobs return, over the stored tables as
# views; the test suite compares each job with its statement. They share two
# fragments: the position messages that are JSON objects (a bare NaN coordinate
# is quoted so DuckDB reads it as a NaN number), and strict even-odd
# containment of every located report in every fence.
POSITION_OBJECTS_SQL = r"""
WITH msg AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN value IS NOT NULL THEN regexp_replace(decode(value), ':(\s*)NaN\b', ':\1"NaN"', 'g') END AS j
    FROM position_records
), checked AS (
    SELECT *, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS ok FROM msg
), o AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN ok THEN j END AS j, ok FROM checked
)"""

INSIDE_PAIRS_SQL = POSITION_OBJECTS_SQL + r""", located AS (
    SELECT "partition", "offset", "timestamp",
           json_extract_string(j, '$.vehicle.id') AS vehicle_id,
           coalesce(nullif(json_extract_string(j, '$.vehicle.id'), ''), json_extract_string(j, '$.entity_id')) AS id,
           TRY_CAST(json_extract_string(j, '$.position.latitude') AS DOUBLE) AS lat,
           TRY_CAST(json_extract_string(j, '$.position.longitude') AS DOUBLE) AS lon
    FROM o
    WHERE ok AND json_extract_string(j, '$.position.latitude') IS NOT NULL
              AND json_extract_string(j, '$.position.longitude') IS NOT NULL
), f AS (
    SELECT file_pos, id, name,
           CASE WHEN coordinates[-1] = coordinates[1] THEN coordinates
                ELSE list_append(coordinates, coordinates[1]) END AS ring
    FROM geofences
), e AS (
    SELECT file_pos, id AS fence_id, name AS fence_name,
           list_transform(range(1, len(ring)), lambda i: [ring[i][1], ring[i][2], ring[i + 1][1], ring[i + 1][2]]) AS edges
    FROM f
), tests AS (
    SELECT located.*, e.file_pos, e.fence_id,
           list_bool_or(list_transform(edges, lambda g:
               (g[3] - g[1]) * (lat - g[2]) - (g[4] - g[2]) * (lon - g[1]) = 0
               AND lon BETWEEN least(g[1], g[3]) AND greatest(g[1], g[3])
               AND lat BETWEEN least(g[2], g[4]) AND greatest(g[2], g[4]))) AS on_edge,
           list_sum(list_transform(edges, lambda g:
               CASE WHEN ((g[2] > lat) <> (g[4] > lat))
                     AND (((g[3] - g[1]) * (lat - g[2]) - (g[4] - g[2]) * (lon - g[1]) > 0) = (g[4] > g[2]))
                    THEN 1 ELSE 0 END)) AS crossings
    FROM located CROSS JOIN e
), inside AS (
    SELECT * FROM tests WHERE NOT on_edge AND crossings % 2 = 1
)"""

FENCE_INSIDE_COUNTS_SQL = INSIDE_PAIRS_SQL + r"""
SELECT f.file_pos AS fence_ord, f.id AS geofence_id, f.name AS geofence_name,
       CAST(COUNT(inside.file_pos) AS BIGINT) AS inside_reports
FROM f LEFT JOIN inside ON inside.file_pos = f.file_pos
GROUP BY 1, 2, 3
"""

POINT_IN_POLYGON_SQL = INSIDE_PAIRS_SQL + r"""
SELECT "partition", "offset", file_pos AS fence_ord, fence_id AS geofence_id FROM inside
"""

UNFENCED_POSITIONS_SQL = INSIDE_PAIRS_SQL + r"""
SELECT "partition", "offset", vehicle_id, lat AS latitude, lon AS longitude
FROM located
WHERE NOT EXISTS (
    SELECT 1 FROM inside WHERE inside."partition" = located."partition" AND inside."offset" = located."offset"
)
"""
