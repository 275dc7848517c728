"""The standing processor: one call, or one command, from source, sink, catalog and checkpoint.

    python -m geofleet serve --source /topics/positions --sink /topics/results --catalog fences.json --checkpoint /state/processor

With ``--brokers`` the source and the sink name live topics instead of folders.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geofleet.operators.geofence import CatalogSnapshot, snapshot_catalog
from geofleet.plans.processor import process
from geofleet.sources import topic_folder, topics
from geofleet.sources.catalog import load_documents, read_catalog_file, validate_documents


def newest_catalog(documents: DataFrame) -> CatalogSnapshot:
    """The valid document changed last, of equal ones the greater path; an empty catalog without any."""
    valid = validate_documents(documents).where("valid").select("path").join(documents, "path")
    newest = valid.orderBy(F.desc("modified_at"), F.desc("path")).limit(1)
    return snapshot_catalog(load_documents(newest)[0])


def start_processor(records: DataFrame, documents: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the processor on a stream of position records; its results go to a topic folder.

    The catalog is read once, here. Every record gives one result record with the vehicle
    id as key. A processor started again with the same checkpoint goes on where it stopped.
    """
    results = process(records, newest_catalog(documents), keep=("partition", "offset", "timestamp"))
    return topic_folder.start_folder_sink(results, sink, checkpoint, trigger, order=("partition", "offset"))


def serve(spark: SparkSession, argv: list[str]) -> StreamingQuery:
    """Start the processor as the command line asks, and return the running query."""
    parser = argparse.ArgumentParser(prog="geofleet serve", description="Run the standing geofence processor.")
    parser.add_argument("--source", required=True, help="folder of position records, or a topic with --brokers")
    parser.add_argument("--sink", required=True, help="folder for result records, or a topic with --brokers")
    parser.add_argument("--catalog", required=True, help="fence catalog file, or a folder of them")
    parser.add_argument("--checkpoint", required=True, help="folder that keeps the processor's progress")
    parser.add_argument("--brokers", help="bootstrap servers of live topics")
    parser.add_argument("--until-done", action="store_true", help="stop when all records present have been processed")
    args = parser.parse_args(argv)
    trigger = {"availableNow": True} if args.until_done else None
    documents = read_catalog_file(spark, args.catalog)
    if not args.brokers:
        return start_processor(topic_folder.read_folder_stream(spark, args.source), documents, args.sink, args.checkpoint, trigger)
    results = process(topics.read_topic_stream(spark, args.brokers, args.source), newest_catalog(documents))
    return topics.start_topic_sink(results, args.brokers, args.sink, args.checkpoint, trigger)
