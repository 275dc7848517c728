"""Exact k-means over vectors that are cut by dimension as well as by row.

The table is dealt into blocks: some thousand vectors by a few columns. In each round a
block's task takes the centroids' slice of its columns and yields its part of every
distance. The parts of one group of vectors are added by key, and the nearest centroid
is taken. That choice goes back to the group's blocks, and each column shard sums its own
members and moves its own slice. No task ever holds all columns of more than one group,
and blocks stay where they are: only distances and choices are shuffled. All numbers are
integers, so the result doesn't depend on the order of any sum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.session import ship_package
from geofleet.sources.tables import new_work_dir

#: Vectors in a block, and columns of a shard.
GROUP, WIDTH = 4096, 16
#: Scaled components beyond this count as this, so that sums of squares stay exact.
LARGEST = 1 << 27


def _deal(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Groups of vectors as (ids, values): the values row by row as 32-bit integers."""
    for batch in batches:
        for start in range(0, batch.num_rows, GROUP):
            part = batch.slice(start, GROUP)
            values = part.column("whole").flatten().to_numpy().astype("<i4")
            assert len(values) == part.num_rows * size
            ids = part.column("vec_id")
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            packed = [ids.fill_null(0).to_numpy().astype("<i8").tobytes(), known.tobytes(), values.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in packed], ["ids", "known", "data"])


def _shards(row, size: int) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    values = np.frombuffer(row["data"], "<i4").reshape(-1, size)
    for start in range(0, size, WIDTH):
        yield (row["group"], start), values[:, start : start + WIDTH]


def _partial_distances(block, centroids: np.ndarray) -> tuple[int, np.ndarray]:
    (group, start), values = block
    part = centroids[:, start : start + WIDTH]
    out = np.empty((len(values), len(part)), np.int64)
    for k, centre in enumerate(part):
        apart = values - centre
        out[:, k] = (apart * apart).sum(axis=1)
    return group, out


def _nearest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid, the first of equal ones, and its squared distance."""
    nearest = distances.argmin(axis=1)
    return nearest.astype(np.int32), distances[np.arange(len(nearest)), nearest]


def _member_sums(start: int, values: np.ndarray, chosen: np.ndarray, k: int) -> tuple[int, np.ndarray]:
    """One shard's sums over the members of each cluster, with the member count as last column."""
    out = np.zeros((k, values.shape[1] + 1), np.int64)
    for cluster in np.unique(chosen):
        mine = values[chosen == cluster]
        out[cluster, :-1], out[cluster, -1] = mine.sum(axis=0, dtype=np.int64), len(mine)
    return start, out


def _moved(sums: np.ndarray, old: np.ndarray) -> np.ndarray:
    """A shard's slice of the new centroids; clusters without members keep the old one."""
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), old)


def _assign(blocks: RDD, centroids: np.ndarray, tasks: int) -> RDD:
    """(group, (clusters, distances)) from the blocks' parts of each distance."""
    return blocks.map(lambda block: _partial_distances(block, centroids)).reduceByKey(np.add, tasks).mapValues(_nearest)


def _update(blocks: RDD, chosen: RDD, centroids: np.ndarray, tasks: int) -> np.ndarray:
    """The centroids after each shard has moved its own columns."""
    k, size = centroids.shape
    starts = range(0, size, WIDTH)
    # The blocks are already dealt by this key, so only the choices travel.
    back = chosen.flatMap(lambda row: [((row[0], start), row[1][0]) for start in starts]).partitionBy(tasks)
    sums = blocks.join(back, tasks).map(lambda row: _member_sums(row[0][1], *row[1], k)).reduceByKey(np.add, min(tasks, len(starts)))
    slices = sums.map(lambda row: (row[0], _moved(row[1], centroids[:, row[0] : row[0] + WIDTH]))).collect()
    return np.concatenate([part for _, part in sorted(slices, key=lambda row: row[0])], axis=1)


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component, within the range that sums of squares allow."""
    bound = F.lit(float(LARGEST))
    return F.transform(vector, lambda x: F.floor(F.greatest(-bound, F.least(bound, x * scale))).cast("int"))


def cluster_vectors(
    spark: SparkSession, vectors: DataFrame, size: int = 64, k: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector of ``size`` components.

    Components are taken as floor(``scale`` * x); those beyond 2**27 after scaling count
    as 2**27. Vectors that are null, have another length or hold null or non-finite
    components are left out. The first centroids are the ``k`` vectors whose ids have the
    smallest SHA-256 with ``seed``; with fewer vectors there are fewer clusters. Equal
    distances go to the smaller cluster, and a cluster without members keeps its
    centroid. Rows that repeat an id are clustered each; a missing id is kept.
    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Only the
    centroids, ``k`` times ``size`` numbers, pass through the driver.
    """
    ship_package(spark)
    work = new_work_dir(spark, "sharded_kmeans")
    value = F.col("embedding").cast("array<double>")
    usable = (F.size(value) == size) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long"), whole_components(value, scale).alias("whole"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "whole").limit(k).collect()
    dealt = kept.mapInArrow(lambda batches: _deal(batches, size), "ids binary, known binary, data binary")
    # Written once, so that a group keeps its number when a task is repeated.
    dealt.withColumn("group", F.monotonically_increasing_id()).write.parquet(f"{work}/groups")
    groups = spark.read.parquet(f"{work}/groups")
    found = "group bigint, cluster binary, distance binary"
    if first:
        centroids = np.array([row["whole"] for row in first], np.int64)
        rows = groups.select("group", "data").rdd
        tasks = max(rows.getNumPartitions(), spark.sparkContext.defaultParallelism)
        blocks = rows.flatMap(lambda row: _shards(row, size)).partitionBy(tasks).persist(StorageLevel.MEMORY_AND_DISK)
        for _ in range(rounds):
            centroids = _update(blocks, _assign(blocks, centroids, tasks), centroids, tasks)
        last = _assign(blocks, centroids, tasks).map(lambda row: (row[0], row[1][0].tobytes(), row[1][1].tobytes()))
        spark.createDataFrame(last, found).write.parquet(f"{work}/chosen")
        blocks.unpersist()
    else:
        centroids = np.zeros((0, size), np.int64)
        spark.createDataFrame([], found).write.parquet(f"{work}/chosen")
    placed = groups.drop("data").join(spark.read.parquet(f"{work}/chosen"), "group")
    placed = placed.select("ids", "known", "cluster", "distance").mapInArrow(_spread, "vec_id bigint, cluster int, distance bigint")
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    return _with_inertia(placed, digests)


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups back to one row a vector."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = pa.array(np.frombuffer(row["ids"], "<i8"), mask=~np.frombuffer(row["known"], bool))
            cluster, distance = np.frombuffer(row["cluster"], np.int32), np.frombuffer(row["distance"], np.int64)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])


def _with_inertia(placed: DataFrame, digests: list[str]) -> DataFrame:
    """Each vector with the summed distances of its cluster and of all, and its centroid's digest."""
    sums = {row["cluster"]: row["inertia"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = F.array(*[F.lit(sums.get(i, 0)).cast("long") for i in range(len(digests))]).cast("array<bigint>")
    names = F.array(*map(F.lit, digests)).cast("array<string>")
    return placed.select(
        "vec_id", "cluster", "distance", F.get(clusters, "cluster").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"), F.get(names, "cluster").alias("centroid_sha256"),
    )
