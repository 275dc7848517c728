"""Topics: live Kafka topics and archived topic records.

Live topics go through Spark's Kafka source and sink (the connector must be on
the classpath). Archives are tables with the same six columns, so every job
reads either one unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

TOPIC_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream, from the latest offsets unless told otherwise.

    ``max_offsets_per_trigger`` bounds each micro-batch; ``min_partitions``
    splits large topic partitions over more tasks.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(*TOPIC_COLUMNS)


def read_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str,
    starting_offsets: str = "earliest", ending_offsets: str = "latest",
) -> DataFrame:
    """A bounded read of a topic's records between two offset positions."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .load()
        .select(*TOPIC_COLUMNS)
    )


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write (key, value) records to a topic in one batch; key may be null."""
    (
        records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def start_topic_sink(
    records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Continuously write a stream's (key, value) records to a topic."""
    writer = (
        records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def write_records_folder(records: DataFrame, path: str, mode: str = "append") -> None:
    """Store records in a folder with the topic columns, as an archive of a topic."""
    records.write.mode(mode).parquet(path)
