"""The geofence processor as a batch job, and its incremental restart.

The processor parses every positions-topic record, tests the position against
every fence of the catalog and emits one results-topic record per input
record: the vehicle id as key and the JSON array of per-fence results as value.
It is a pure projection of the input, so it never shuffles positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.operators import geofence as GF
from geofleet.operators import positions as P
from geofleet.operators.geofence import CatalogSnapshot
from geofleet.plans.common import catalog, positions
from geofleet.sources.tables import checkpoint_root, new_work_dir, newest_version, read_version, write_version


def process(records: DataFrame, snapshot: CatalogSnapshot, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Topic records -> (key, value) result records, with the ``keep`` columns of each record."""
    names = tuple("record_time" if c == "timestamp" else c for c in keep)
    encoded = GF.encode_results(GF.annotate(P.flatten_positions(P.parse_positions(records, keep), names), snapshot))
    return GF.result_records(encoded, keep=names).withColumnRenamed("record_time", "timestamp")


def geofence_processor_batch(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Run the processor over the whole archive and store the result records.

    The catalog is read and validated once, before any record is processed; a
    malformed catalog fails the job. An existing ``output_path`` is left alone
    unless ``mode`` is "overwrite" or "append".
    """
    snapshot = catalog(spark, tables_dir)
    output_path = output_path or f"{new_work_dir(spark, 'geofence_processor_batch')}/results"
    # Result arrays repeat every fence's id and name per record; zstd stores
    # them about four times smaller than the default codec at the same speed.
    process(positions(spark, tables_dir), snapshot).write.mode(mode).option(
        "compression", "zstd"
    ).parquet(output_path)
    return spark.read.parquet(output_path)


def committed_offsets(records: DataFrame, before) -> DataFrame:
    """Per partition, the largest offset of records stamped before ``before``, else -1.

    ``before`` is an instant: a timezone-aware datetime, or a timestamp column.
    """
    return records.groupBy("partition").agg(
        F.coalesce(F.max(F.when(F.col("timestamp") < F.lit(before), F.col("offset"))), F.lit(-1))
        .cast("bigint")
        .alias("committed")
    )


def run_incremental(
    spark: SparkSession,
    records: DataFrame,
    snapshot: CatalogSnapshot,
    offsets_path: str,
    output_path: str,
) -> DataFrame:
    """Process only records past the committed offsets, then commit the new ones.

    ``offsets_path`` holds versions of (partition, committed) rows. Each run writes its
    results to a folder named by the version it starts from, and commits a new version
    after. A run that stopped in between is repeated into the same folder, so nothing is
    lost or doubled. Returns the results written by this run.
    """
    start = newest_version(spark, offsets_path)
    committed = read_version(spark, offsets_path)
    # Offsets are one row per partition: small and bounded by the topic's partitions.
    fresh = records.join(F.broadcast(committed), "partition", "left").where(
        F.col("offset") > F.coalesce(F.col("committed"), F.lit(-1))
    ).drop("committed")
    # Fix the set of fresh records once, so the results written and the
    # offsets committed after them describe exactly the same records.
    checkpoint_root(spark)
    fresh = fresh.checkpoint()
    results_path = f"{output_path}/after={start}"
    process(fresh, snapshot).write.mode("overwrite").option("compression", "zstd").parquet(results_path)
    new_offsets = (
        fresh.groupBy("partition").agg(F.max("offset").alias("_new"))
        .join(committed, "partition", "full_outer")
        .select("partition", F.greatest(F.col("_new"), F.col("committed")).alias("committed"))
    )
    write_version(new_offsets, offsets_path)
    return spark.read.parquet(results_path)
