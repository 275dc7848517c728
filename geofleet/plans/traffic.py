"""Traffic jobs over the positions archive: mileage, headways and density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geofleet.operators import positions as P
from geofleet.operators import traffic as TR
from geofleet.plans.common import positions
from geofleet.sources.tables import checkpoint_root


def vehicle_mileage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilometres driven per vehicle and day, without the jumps of bad fixes and shared ids."""
    checkpoint_root(spark)
    # Parsed once: the reports are read again to size the slices of busy ids.
    return TR.mileage_daily(P.reports(positions(spark, tables_dir)).checkpoint())


def stop_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per route, stop and day, with the median and longest time between them."""
    return TR.stop_headways(positions(spark, tables_dir))


def map_density_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and vehicles per web map tile at every zoom level."""
    return TR.density_tiles(P.reports(positions(spark, tables_dir)))
