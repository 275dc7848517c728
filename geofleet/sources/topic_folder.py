"""A topic kept in a folder: records with offsets, appended one micro-batch at a time.

Each micro-batch becomes one folder ``batch-N`` of Parquet files with the columns of a topic
record. It is written aside and moved into place whole, so readers never see half of it, and
a batch that is already there is not written again. Offsets go on from batch to batch without
gaps. Streams read the folder as they read a topic, and may be chained through it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geofleet import schemas


def _path(spark: SparkSession, path: str):
    """(file system, path) of Hadoop for a path of any scheme."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    files, found = _path(spark, path)
    return files.exists(found)


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch-{batch_id:012d}"


def _end_offset(spark: SparkSession, folder: str, batch_id: int) -> int:
    """The offset after the last record of a batch. Each batch keeps it, so only one is read."""
    return spark.read.parquet(f"{folder}/_ends/batch-{batch_id:012d}").first()["end"]


def append_batch(
    records: DataFrame, folder: str, batch_id: int, order: tuple[str, ...] = (), finish: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Append one micro-batch of (key, value, timestamp) records, in ``order`` if any is given.

    Batches are numbered from 0 without gaps, as a stream numbers them. Repeating a batch
    after a failure changes nothing.

    ``finish`` makes the records to store from the given ones, one from each, and keeps
    ``offset`` and ``timestamp``. It runs once, after the records have their offsets, so costly
    or large records are neither made for sorting nor moved by it.
    """
    spark = records.sparkSession
    if path_exists(spark, batch_path(folder, batch_id)):
        return
    aside = f"{folder}/_aside/{uuid.uuid4().hex}"
    rows = records.orderBy(*order) if order else records
    rows.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{aside}/rows")
    placed = spark.read.parquet(f"{aside}/rows").withColumn("task", F.shiftright("place", 33))
    end = _end_offset(spark, folder, batch_id - 1) if batch_id else 0
    starts = []
    # One count for each task that wrote a file.
    for row in placed.groupBy("task").count().orderBy("task").collect():
        starts.append((row["task"], end))
        end += row["count"]
    first = spark.createDataFrame(starts, "task bigint, start bigint")
    offset = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    topic = folder.rstrip("/").rsplit("/", 1)[-1]
    numbered = placed.join(F.broadcast(first), "task").withColumn("offset", offset)
    finished = finish(numbered) if finish else numbered
    stored = finished.select(
        F.col("key").cast("binary"), F.col("value").cast("binary"), F.lit(topic).alias("topic"), F.lit(0).alias("partition"), "offset", "timestamp"
    )
    stored.write.parquet(f"{aside}/batch")
    # The end is known before the batch shows, so that the next one can always go on from it.
    spark.range(1).select(F.lit(end).cast("bigint").alias("end")).write.mode("overwrite").parquet(f"{folder}/_ends/batch-{batch_id:012d}")
    files, final = _path(spark, batch_path(folder, batch_id))
    if not files.rename(_path(spark, f"{aside}/batch")[1], final):
        raise OSError(f"could not move a batch to {final}")


def start_folder_sink(
    records: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
    order: tuple[str, ...] = (),
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Continuously append a stream's (key, value, timestamp) records to a topic folder; see ``append_batch``."""
    writer = records.writeStream.foreachBatch(lambda batch, batch_id: append_batch(batch, folder, batch_id, order, finish))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def read_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of topic records as a stream, from its first record on; the folder may still be empty."""
    files, found = _path(spark, folder)
    files.mkdirs(found)
    reader = spark.readStream.schema(schemas.TOPIC_RECORD).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a topic folder as a table."""
    return spark.read.schema(schemas.TOPIC_RECORD).option("recursiveFileLookup", "true").parquet(folder)
