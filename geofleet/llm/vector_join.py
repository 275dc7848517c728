"""Exact near-duplicate join of vectors: a metric range join over pivot cells.

On unit vectors a cosine bound is a distance bound r. Every vector belongs to the
cell of its nearest pivot. By the triangle inequality two vectors within r of each
other, but in different cells, can't both be farther than r / 2 from the plane
between the two pivots; so a vector that near to the plane is copied into the other
cell, and every cell is joined by itself, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.llm.components import connected_components, contract, deal_blocks, meet_blocks
from geofleet.session import ship_package
from geofleet.sources.tables import new_work_dir

#: Pivots, for vectors of every label alike. More make cells smaller and copies more.
PIVOTS = 48
#: Vectors compared at once are at most twice this many.
BLOCK = 1000
_CELLS = "label int, size int, cell int, home int, vec_id bigint, copies bigint, embedding array<double>, cells array<int>"


def _unit(column: pa.Array) -> np.ndarray:
    rows = column.values.to_numpy()[column.offsets[0].as_py() : column.offsets[-1].as_py()].reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells_of(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """(home, inside): each unit vector's nearest pivot, and all cells it belongs or is copied to."""
    near = vectors @ pivots.T
    home = near.argmax(1)
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)[home]
    # For unit vectors this is the distance to the plane halfway between two pivots.
    to_plane = (near.max(1)[:, None] - near) / np.where(apart > 0, apart, np.inf)
    inside = (to_plane <= radius / 2 + 1e-9) & (apart > 0)
    inside[np.arange(len(home)), home] = True
    return home, inside


def _assign(batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray], radius: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            home, inside = cells_of(_unit(rows.column("embedding")), pivots[int(size)], radius)
            row, cell = np.nonzero(inside)
            bounds = np.concatenate([[0], np.cumsum(inside.sum(1))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(cell.astype(np.int32)))
            out = rows.append_column("cells", lists).append_column("home", pa.array(home.astype(np.int32))).take(pa.array(row))
            out = out.append_column("cell", pa.array(cell.astype(np.int32)))
            yield out.select(["label", "size", "cell", "home", "vec_id", "copies", "embedding", "cells"])


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Each vector's links within one pair of blocks of a cell, and the smallest vector it reaches there.

    A pair that meets in the home cells of both counts in the one of the smaller number.
    """
    table = table.sort_by("vec_id").combine_chunks()
    ids, own, home, copies = (table[c].to_numpy() for c in ("vec_id", "own", "home", "copies"))
    cell = table["cell"][0].as_py()
    vectors = _unit(table["embedding"].chunk(0))
    cells = table["cells"].chunk(0)
    present = np.zeros((len(ids), max(cells.values.to_numpy().max(), home.max()) + 1), bool)
    present[np.repeat(np.arange(len(ids)), np.diff(cells.offsets.to_numpy())), cells.flatten().to_numpy()] = True
    linked = vectors @ vectors.T >= cosine
    at_home = home == cell
    linked &= at_home[:, None] | at_home[None]
    # elsewhere[i, j]: i, at home here, also lies in j's home cell, which has a smaller number.
    elsewhere = present[:, home] & at_home[:, None] & (home < cell)[None]
    linked &= ~(elsewhere | elsewhere.T)
    if table["block_a"][0].as_py() != table["block_b"][0].as_py():
        linked &= own[:, None] != own[None]
    np.fill_diagonal(linked, False)
    links = linked @ copies
    some = links > 0
    root = np.arange(len(ids))
    tied, least = contract(*np.nonzero(np.triu(linked)))
    root[tied] = least
    return pa.table({"vec_id": ids[some], "links": links[some].astype(np.int64), "root": ids[root[some]]})


def similar_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of ``vectors``.

    Two vectors of the same label, not null, and of the same length link if their
    cosine is ``cosine`` or more. ``n_links`` counts the other rows linked directly;
    ``component_id`` is the smallest ``vec_id`` that links lead to, the row's own
    included. Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing. ``vectors`` needs ``vec_id``, ``embedding`` and ``label``.
    """
    ship_package(spark)
    work = new_work_dir(spark, "vector_join")
    value = F.col("embedding").cast("array<double>")
    norm = F.aggregate(value, F.lit(0.0), lambda total, x: total + x * x)
    valid = F.coalesce((norm > 0) & (norm < float("inf")) & F.col("label").isNotNull(), F.lit(False))
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("int"), value.alias("embedding"), valid.alias("valid"),
        F.xxhash64(value).alias("key"), F.xxhash64(F.lit(7), value).alias("check"),
    )
    same = ["label", "key", "check"]
    kinds = rows.where("valid").groupBy(*same).agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )
    kinds.withColumn("size", F.size("embedding")).write.parquet(f"{work}/kinds")
    kinds = spark.read.parquet(f"{work}/kinds")
    pivots: dict[int, np.ndarray] = {}
    for size in [r["size"] for r in kinds.select("size").distinct().collect()]:
        chosen = kinds.where(F.col("size") == size).orderBy(F.xxhash64("vec_id"), "label").limit(PIVOTS).select("embedding")
        sample = np.array([r["embedding"] for r in chosen.collect()])
        pivots[size] = np.unique(sample / np.linalg.norm(sample, axis=1, keepdims=True), axis=0)
    radius = float(np.sqrt(2 - 2 * cosine))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _assign(batches, pivots, radius)

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, cosine)

    named = kinds.select("label", "size", "vec_id", "copies", "embedding")
    named.mapInArrow(assign, _CELLS).write.parquet(f"{work}/cells")
    keys = ["label", "size", "cell"]
    blocks = meet_blocks(deal_blocks(spark.read.parquet(f"{work}/cells"), keys, "vec_id", BLOCK, f"{work}/blocks"))
    found = blocks.groupBy(*keys, "block_a", "block_b").applyInArrow(compare, "vec_id bigint, links bigint, root bigint")
    found.write.parquet(f"{work}/found")
    found = spark.read.parquet(f"{work}/found")
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), f"{work}/components")

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    placed = kinds.join(links, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left")
    placed = placed.select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id")
    )
    placed.write.parquet(f"{work}/placed")
    joined = rows.withColumn("label", F.when(F.col("valid"), F.col("label"))).join(spark.read.parquet(f"{work}/placed"), same, "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
