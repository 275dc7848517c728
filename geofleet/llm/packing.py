"""Pack documents into fixed-length token sequences along a space-filling curve.

Each document's text is hashed into a vector, projected to a few dimensions and
placed on a Hilbert curve. Documents are range-sorted by their place on it, so
those packed into one sequence are alike, and then laid end to end and cut at
every full sequence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.taskcontext import TaskContext

from geofleet.llm.bytetext import mix, slices, text_bytes
from geofleet.llm.tokens import encode
from geofleet.session import ship_package

#: Dimensions after projection, and bits of the curve in each: 60 bits of key.
DIMENSIONS, BITS = 4, 15
#: Slots of the hashed vector.
SLOTS = 256

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of unsigned integer coordinates.

    Neighbours on the curve are neighbours in space. Follows Skilling's
    transpose form of the curve (2004).
    """
    x = [column.astype(np.int64) for column in points.T]
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for axis in range(len(x)):
            swap = np.where(x[axis] & q, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(x[axis] & q, x[0] ^ low, x[0] ^ swap)
            if axis:
                x[axis] = x[axis] ^ swap
        q >>= 1
    for axis in range(1, len(x)):
        x[axis] = x[axis] ^ x[axis - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip = np.where(x[-1] & q, flip ^ (q - 1), flip)
        q >>= 1
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | (((axis ^ flip) >> bit) & 1)
    return key


def document_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Unit vectors of hashed four-byte grams, one row per text (zero where a text is shorter)."""
    rows = len(offsets) - 1
    out = np.zeros((rows, SLOTS))
    if len(data) < 4:
        return out
    gram = data[:-3].astype(np.uint32)
    for k, part in enumerate((data[1:-2], data[2:-1], data[3:]), 1):
        gram |= part.astype(np.uint32) << np.uint32(8 * k)
    slot = ((gram * np.uint32(2654435761)) >> np.uint32(24)).astype(np.int64)
    for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        if b - a >= 4:
            out[row] = np.bincount(slot[a : b - 3], minlength=SLOTS)
    norm = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(norm > 0, norm, 1)


def _projection() -> np.ndarray:
    """A fixed random projection with entries of either sign, from hashed positions."""
    sign = mix(np.arange(1, SLOTS * DIMENSIONS + 1, dtype=np.uint64)) >> np.uint64(63)
    return (sign.astype(float) * 2 - 1).reshape(SLOTS, DIMENSIONS) / np.sqrt(SLOTS)


def _curve_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    project = _projection()
    for batch in slices(batches, "text"):
        place = np.clip((document_vectors(*text_bytes(batch.column("text"))) @ project + 1) / 2, 0, 1)
        key = hilbert_key((place * ((1 << BITS) - 1)).astype(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(key)], ["doc_id", "text", "curve"])


def cut_points(begin: int, total: int, size: int, last: bool) -> np.ndarray:
    """Where sequences start in tokens ``begin`` to ``total`` of a stream: at every full sequence.

    At the stream's end the rest is cut into lengths that are powers of two,
    so no sequence needs padding.
    """
    full = begin + (total - begin) // size * size
    cuts = [np.arange(begin, full + 1, size)]
    if last:
        rest, at = total - full, full
        for power in (1 << b for b in range(rest.bit_length() - 1, -1, -1)):
            if rest & power:
                at += power
                cuts.append(np.array([at]))
    return np.concatenate(cuts)


def _pack(batches: Iterator[pa.RecordBatch], path: str, content: str, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Lay one partition's documents end to end; keep back what doesn't fill a sequence yet."""
    base = TaskContext.get().partitionId() << 36
    doc, start, whole, ids = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint32),)
    length, unnamed = np.zeros(0, np.int64), np.zeros(0, bool)
    made = 0

    def pieces(last: bool) -> tuple[pa.RecordBatch, int, int]:
        ends = np.cumsum(length)
        cuts = cut_points(0, len(ids), size, last)
        stop = cuts[-1]
        at = np.union1d((ends - length)[ends - length < stop], cuts[:-1]).astype(np.int64)
        row = np.searchsorted(ends, at, "right")
        seq = np.searchsorted(cuts, at, "right") - 1
        lengths = np.diff(at, append=stop)
        data = pa.py_buffer(ids[:stop].astype("<u4").tobytes())
        bounds = pa.py_buffer((np.append(at, stop) * 4).astype(np.int32).tobytes())
        columns = [start[row] + at - (ends - length)[row], lengths, whole[row], base + made + seq, at - cuts[seq]]
        binary = pa.Array.from_buffers(pa.binary(), len(at), [None, bounds, data])
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        arrays = [pa.array(doc[row], mask=unnamed[row]), *(pa.array(c.astype(np.int64)) for c in columns), binary]
        return pa.RecordBatch.from_arrays(arrays, names), int(stop), len(cuts) - 1

    for batch in slices(batches, "text"):
        got, count = encode(batch.column("text"), path, content)
        ends = np.cumsum(count)
        got = np.insert(got, ends, np.uint32(end_id))
        doc = np.concatenate([doc, batch.column("doc_id").fill_null(0).to_numpy()])
        unnamed = np.concatenate([unnamed, batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)])
        start = np.concatenate([start, np.zeros(len(count), np.int64)])
        whole, length = np.concatenate([whole, count + 1]), np.concatenate([length, count + 1])
        ids = np.concatenate([ids, got])
        out, stop, n = pieces(False)
        if n:
            yield out
        made += n
        ends = np.cumsum(length)
        keep = ends > stop
        gone = np.maximum(stop - (ends - length), 0)[keep]
        doc, start, whole, length = doc[keep], start[keep] + gone, whole[keep], length[keep] - gone
        unnamed = unnamed[keep]
        ids = ids[stop:]
    if len(ids):
        yield pieces(True)[0]


def pack_documents(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1
) -> DataFrame:
    """Packed sequences as pieces of documents, with their ids as little-endian 32-bit numbers.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each text's
    ids are followed by ``end_id``, so a null or empty text is that id alone. A
    piece is ``length`` ids of a document from ``start``, at ``offset`` in its
    sequence. Sequences hold ``size`` ids; only the last few of each task are
    shorter, with lengths that are powers of two. Copies share a place on the
    curve, where doc_id orders and splits them, and repeated rows are packed each.
    Pieces of a row without a doc_id have none either.
    An empty table gives no rows. Sequence ids are unique but not consecutive.
    """
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keyed = texts.mapInArrow(_curve_keys, "doc_id bigint, text string, curve bigint")
    keyed = keyed.withColumn("spread", F.xxhash64(F.coalesce("doc_id", F.monotonically_increasing_id())))
    ordered = keyed.repartitionByRange("curve", "spread").sortWithinPartitions("curve", "spread")
    pack = partial(_pack, path=os.path.basename(tokenizer_path), content=content, size=size, end_id=end_id)
    return ordered.mapInArrow(pack, T.StructType.fromDDL(PIECES))
