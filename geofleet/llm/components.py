"""Connected components and bounded blocks, as Spark jobs that both similarity joins use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Edges that a task contracts at once.
EDGES = 1 << 20


def contract(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, root) of the nodes that these edges connect to a smaller one: the smallest of them."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = place[: len(a)], place[len(a) :]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root[root] != root).any():
            root = root[root]
    tied = root != np.arange(len(nodes))
    return nodes[tied], nodes[root[tied]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def out() -> pa.RecordBatch:
        sides = (np.concatenate([batch.column(side).to_numpy() for batch in held]) for side in ("a", "b"))
        return pa.RecordBatch.from_arrays([pa.array(side) for side in contract(*sides)], ["a", "b"])

    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= EDGES:
            yield out()
            held = []
    if held:
        yield out()


def _stored(edges: DataFrame, folder: str) -> DataFrame:
    """Contract edges task by task and write them, three times over.

    A task of the later passes reads what sixteen of the pass before left, so edges meet
    that were far apart, without a shuffle.
    """
    for number in range(3):
        if number:
            edges = edges.coalesce(-(-max(edges.rdd.getNumPartitions(), 1) // 16))
        edges.mapInArrow(_contract, "a bigint, b bigint").write.parquet(f"{folder}/pass{number}")
        edges = edges.sparkSession.read.parquet(f"{folder}/pass{number}")
    return edges


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, root) of every node of ``edges`` (a, b): root is the smallest node it is connected to.

    Tasks first contract the edges they hold. Then the large-star and small-star steps
    (Kiveris et al., 2014) join what is left, until every node has one edge to a root.
    Each step takes a minimum per node, which is partly computed before the shuffle, and
    joins it back, so a node with many edges is split. Every round is written below
    ``folder``; a lost executor costs one round at most.
    """
    a, b = F.col("a"), F.col("b")
    at = 0
    while True:
        links = _stored(edges, f"{folder}/round{at}")
        ends = links.select(a.alias("n"), b.alias("m")).union(links.select(b, b)).groupBy("n")
        if not ends.agg((F.min("m") < F.max("m")).alias("open")).agg(F.count_if("open")).first()[0]:
            break
        at += 1
        both = links.union(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy(a.alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where(b > a).join(least, a == F.col("n")).select(b.alias("a"), F.col("m").alias("b")).where(a != b)
        least = large.groupBy(a.alias("n")).agg(F.min("b").alias("m"))
        small = large.join(least, a == F.col("n")).select(b.alias("a"), F.col("m").alias("b")).where(a != b)
        edges = small.union(least.select(F.col("n").alias("a"), F.col("m").alias("b")))
    return links.select(a.alias("node"), b.alias("root")).union(links.select(b, b).distinct())


def deal_blocks(rows: DataFrame, keys: list[str], row_id: str, most: int, folder: str) -> DataFrame:
    """Deal each group of ``keys`` into ``blocks`` blocks of about ``most`` rows; ``own`` is the row's.

    The groups' sizes are written to ``folder``, so that joining them doesn't move a
    large group into one task.
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / F.lit(most)).cast("int").alias("blocks"))
    sizes.write.parquet(folder)
    dealt = rows.join(rows.sparkSession.read.parquet(folder), keys)
    return dealt.withColumn("own", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))


def meet_blocks(dealt: DataFrame) -> DataFrame:
    """Give each row to every pair of blocks (``block_a``, ``block_b``) with its own.

    Two rows of different blocks meet in exactly one pair; rows of one block count in
    the pair of that block with itself.
    """
    paired = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = [F.least("own", "_other").alias("block_a"), F.greatest("own", "_other").alias("block_b")]
    return paired.select("*", *pair).drop("blocks", "_other")
