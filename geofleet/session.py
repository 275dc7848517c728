"""Session helpers: make the package importable by Python workers.

Only two steps run Python on executors (feed decoding and the per-vehicle
transition state of the streaming job), and their workers import this
package. On a cluster the package is deployed with the job, for example with
``spark-submit --py-files geofleet.zip`` or as an installed wheel. In local
mode, where the workers may start in another folder, it is added once per
Spark context through ``addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """In local mode, add this package to the Python workers' path (once per context)."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="geofleet-pyfiles-")
    archive = os.path.join(folder, "geofleet.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
