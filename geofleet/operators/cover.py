"""Cover fences with grid cells, so that a point meets only the fences around it.

Every fence is cut along a grid whose cell size follows from its extent and its number
of edges, so that a fence has about as many cells as edges, whatever its size. A cell that
lies inside the fence as a whole needs no test. A cell on the border carries the edges
that touch it, and what the even-odd rule needs to know of the edges east of it: whether
their crossings are odd, and the latitudes within the cell at which that changes.

The grids of all fences have power-of-two cell sizes. A point is looked up once for each
size in use, and each look-up finds one row at most, which holds all fences of that cell.
So points are neither multiplied nor regrouped, and Spark picks the join by the cover's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geofleet.functions import geometry as G
from geofleet.session import ship_package
from geofleet.sources.tables import new_work_dir

_EDGE = pa.struct([(name, pa.float64()) for name in ("x1", "y1", "x2", "y2")])
_FOUND = "array<struct<fence_ord:int,id:string,name:string>>"


@dataclass(frozen=True)
class FenceCover:
    """The stored cells of some fences: one row for each cell, with all fences that reach into it.

    ``by`` names the columns that keep several catalogs apart, such as a document's path.
    """

    cells: DataFrame
    levels: tuple[int, ...]
    by: tuple[str, ...] = ()


def ring_cells(ring: np.ndarray, level: int) -> Iterator[tuple[int, int, bool, np.ndarray, np.ndarray]]:
    """(column, row, odd, turns, edges) of every cell that isn't wholly outside a closed ring.

    ``edges`` touch the cell. ``odd`` tells whether a ray to the east crosses the ring an
    odd number of times beyond the cell; each latitude of ``turns`` above the point changes that.
    """
    size = 2.0**level
    edges = np.hstack([ring[:-1], ring[1:]])
    west, east = np.minimum(edges[:, 0], edges[:, 2]), np.maximum(edges[:, 0], edges[:, 2])
    south, north = np.minimum(edges[:, 1], edges[:, 3]), np.maximum(edges[:, 1], edges[:, 3])
    columns = range(int(west.min() // size), int(east.max() // size) + 1)
    for row in range(int(south.min() // size), int(north.max() // size) + 1):
        low, high = row * size, (row + 1) * size
        band = np.flatnonzero((south <= high) & (north >= low))
        for column in columns:
            left, right = column * size, (column + 1) * size
            own = edges[band[(west[band] <= right) & (east[band] >= left)]]
            beyond = edges[band[west[band] > right]]
            # Neighbouring edges share an end; what both cross cancels out.
            ends, times = np.unique(beyond[:, [1, 3]], return_counts=True)
            ends = ends[times % 2 == 1]
            odd = bool((ends >= high).sum() % 2)
            if len(own) or odd:
                yield column, row, odd, ends[(ends > low) & (ends < high)], own


def _cut(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for n in range(batch.num_rows):
            fence = batch.slice(n, 1)
            ring = np.array(fence.column("ring")[0].as_py(), float)
            cells = list(ring_cells(ring, fence.column("level")[0].as_py()))
            columns = [fence.column(key).take(pa.array(np.zeros(len(cells), np.int64))) for key in keys]
            edges = [[dict(zip(("x1", "y1", "x2", "y2"), edge)) for edge in cell[4].tolist()] for cell in cells]
            columns += [
                pa.array([c[0] for c in cells], pa.int64()), pa.array([c[1] for c in cells], pa.int64()), pa.array([int(c[2]) for c in cells], pa.int32()),
                pa.array([c[3].tolist() for c in cells], pa.list_(pa.float64())), pa.array(edges, pa.list_(_EDGE)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*keys, "cell_x", "cell_y", "odd", "turns", "edges"])


def cover_fences(fences: DataFrame, by: tuple[str, ...] = ()) -> FenceCover:
    """Store the cover of ``fences`` (fence_ord, id, name, closed ``ring``, and the ``by`` columns).

    Fences without an area or with a coordinate that isn't finite contain nothing and have no cells.
    """
    spark = fences.sparkSession
    ship_package(spark)
    xs, ys = F.transform("ring", lambda p: p[0]), F.transform("ring", lambda p: p[1])
    width, height = F.array_max(xs) - F.array_min(xs), F.array_max(ys) - F.array_min(ys)
    span = F.greatest(width, height)
    a_side = F.ceil(F.sqrt(F.size("ring").cast("double")) / 2)
    # Rounded to even levels, so that there are fewer sizes to look up.
    sized = fences.withColumn("level", (2 * F.ceil(F.log2(span / a_side) / 2)).cast("int"))
    usable = sized.where((width > 0) & (height > 0) & (span < float("inf")))
    keys = [*by, "fence_ord", "id", "name", "level"]
    types = {f.name: f.dataType.simpleString() for f in usable.schema}
    schema = ", ".join([*(f"`{k}` {types[k]}" for k in keys), "cell_x bigint, cell_y bigint, odd int, turns array<double>, edges array<struct<x1:double,y1:double,x2:double,y2:double>>"])
    cells = usable.select(*keys, "ring").mapInArrow(lambda batches: _cut(batches, keys), schema)
    path = new_work_dir(spark, "fence_cover")
    fence = F.struct("fence_ord", "id", "name", "odd", "turns", "edges")
    cells.groupBy(*by, "level", "cell_x", "cell_y").agg(F.collect_list(fence).alias("cell_fences")).write.parquet(path)
    stored = spark.read.parquet(path)
    return FenceCover(stored, tuple(sorted(r["level"] for r in stored.select("level").distinct().collect())), by)


def inside_cell(fence: Column, x: Column, y: Column) -> Column:
    """Whether a point of a cell lies strictly inside a fence that reaches into the cell."""
    beyond = fence["odd"] + F.size(F.filter(fence["turns"], lambda turn: turn > y))
    return G.odd_crossings(fence["edges"], x, y, beyond)


def with_fences(points: DataFrame, cover: FenceCover, x: str = "longitude", y: str = "latitude", name: str = "inside") -> DataFrame:
    """``points`` with the fences that strictly contain each one, in catalog order.

    The new column ``name`` is an array of (fence_ord, id, name), empty where there are
    none or where a coordinate is null or NaN. Rows are neither dropped nor repeated;
    works on streams too.
    """
    out, found = points, []
    px, py = F.col(x), F.col(y)
    known = ~F.isnan(px) & ~F.isnan(py)
    for n, level in enumerate(cover.levels):
        scale = F.lit(2.0**-level)
        keys = [*cover.by, f"_x{n}", f"_y{n}"]
        cells = cover.cells.where(F.col("level") == level).select(
            *cover.by, F.col("cell_x").alias(f"_x{n}"), F.col("cell_y").alias(f"_y{n}"), F.col("cell_fences").alias(f"_fences{n}")
        )
        out = out.withColumns({f"_x{n}": F.when(known, F.floor(px * scale)), f"_y{n}": F.when(known, F.floor(py * scale))})
        out = out.join(cells, keys, "left")
        near = F.filter(f"_fences{n}", lambda fence: inside_cell(fence, px, py))
        kept = F.transform(near, lambda fence: F.struct(fence["fence_ord"].alias("fence_ord"), fence["id"].alias("id"), fence["name"].alias("name")))
        found.append(F.coalesce(kept, F.array().cast(_FOUND)))
    inside = F.array_sort(F.concat(*found)) if found else F.array().cast(_FOUND)
    # Wrapped in a one-element generator: filters on the result then stay above it
    # instead of being pushed down with a second test of every fence.
    return out.select(*points.columns, F.explode(F.array(inside)).alias(name))
