"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geofleet.operators.geofence import CatalogSnapshot, snapshot_catalog
from geofleet.sources.tables import read_table, spread


def utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: every date, hour and display time is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positions topic archive, spread over the cores when it has few splits."""
    return spread(read_table(utc(spark), tables_dir, "position_records"))


def results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results topic archive."""
    return read_table(utc(spark), tables_dir, "zone_result_records")


def fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current fence catalog (file_pos, id, name, description, coordinates)."""
    return read_table(spark, tables_dir, "geofences")


def catalog(spark: SparkSession, tables_dir: str) -> CatalogSnapshot:
    """The current catalog, validated and captured once for the job."""
    return snapshot_catalog(fences(spark, tables_dir))
