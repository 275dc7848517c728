"""Stored tables and the shared work folder.

Every job reads its inputs from a folder of Parquet tables, one file or folder
per table name. Jobs that store side outputs or stream checkpoints write them
under the session's shared checkpoint folder (``spark.checkpoint.dir``), which
on a cluster must be a durable shared file system.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a stored table as a file stream: each newly landed file is a new batch.

    The table's schema is taken from the stored files so the stream and the
    batch read agree column for column. The files' splits decide how many tasks a
    micro-batch has; nothing is shuffled to spread it.
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if os.path.isdir(path):
        return spark.readStream.schema(schema).parquet(path)
    return reader.parquet(tables_dir)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is unset and Spark runs in local mode (tests, a laptop), a
    fresh temporary folder is created and registered; on a cluster an unset
    folder is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared durable folder")
    root = tempfile.mkdtemp(prefix="geofleet-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job, under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "geofleet", job, uuid.uuid4().hex)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a batch input over the cluster's cores when it has fewer splits.

    A small table stored as one row group scans as a single task; spreading it
    lets the per-row geometry and decoding use every core. Inputs that already
    have at least as many splits as cores (any large table) are left alone, so
    no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def _versions(spark: SparkSession, root: str, suffix: str = "") -> list[int]:
    """Numbers of the folders ``version=N`` below root that hold ``suffix``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/version=*{suffix}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [int(f.getPath().toString().rsplit("version=", 1)[1].split("/")[0]) for f in found]


def newest_version(spark: SparkSession, root: str) -> int | None:
    """The last version of a stored table that was written whole; None without any."""
    return max(_versions(spark, root, "/_SUCCESS"), default=None)


def read_version(spark: SparkSession, root: str) -> DataFrame:
    """A stored table as of its newest whole version."""
    return spark.read.parquet(f"{root}/version={newest_version(spark, root)}")


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Store a table as a new version beside the old ones, so that a crash loses none of them."""
    spark = df.sparkSession
    path = f"{root}/version={max(_versions(spark, root), default=-1) + 1}"
    df.write.parquet(path)
    return spark.read.parquet(path)
