"""Write token sequences in a random training order, as shards of fixed-size records.

The documents' ids form one stream, cut into sequences. A keyed Feistel network
permutes the sequences' numbers, so each knows its place in the training order
without a sort or a shared list. Shards hold consecutive places, and each place has
the same size in bytes: a reader finds any place by arithmetic and resumes there.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from geofleet.llm.bytetext import mix, slices
from geofleet.llm.tokens import encode
from geofleet.session import ship_package
from geofleet.sources.tables import new_work_dir

ROUNDS = 6


def _network(x: np.ndarray, half: int, key: int, rounds: Iterator[int], back: bool) -> np.ndarray:
    mask = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & mask
    for r in rounds:
        salt = mix(np.array([key * ROUNDS + r + 1], np.uint64))
        if back:
            left, right = right ^ (mix(left ^ salt) & mask), left
        else:
            left, right = right, left ^ (mix(right ^ salt) & mask)
    return (left << np.uint64(half)) | right


def permute(numbers: np.ndarray, count: int, key: int, back: bool = False) -> np.ndarray:
    """A keyed permutation of 0 to ``count`` - 1, or its inverse.

    The network permutes the next power of four; numbers that leave the range walk on
    along their cycle until they are in it again.
    """
    half = max(1, -(-(max(count - 1, 1)).bit_length() // 2))
    order = range(ROUNDS - 1, -1, -1) if back else range(ROUNDS)
    out = _network(np.asarray(numbers, np.uint64), half, key, order, back)
    while (outside := out >= np.uint64(count)).any():
        out[outside] = _network(out[outside], half, key, order, back)
    return out.astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch], content: str) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in slices(batches, "text"):
        total += int(encode(batch.column("text"), "count", content)[1].sum()) + batch.num_rows
    yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([total])], ["task", "ids"])


def _place(batches: Iterator[pa.RecordBatch], content: str, begins: dict[int, int], plan: dict) -> Iterator[pa.RecordBatch]:
    """Cut this task's stretch of the stream at sequence ends and name each piece's place."""
    at, size = begins[TaskContext.get().partitionId()], plan["size"]
    for batch in slices(batches, "text"):
        ids, count = encode(batch.column("text"), "place", content)
        ids = np.insert(ids, np.cumsum(count), np.uint32(plan["end_id"])).astype(plan["dtype"])
        cuts = np.unique(np.concatenate([[at], np.arange(-(-at // size) * size, at + len(ids), size), [at + len(ids)]]))
        begin = cuts[:-1]
        slot = permute(begin // size, plan["count"], plan["key"])
        data = pa.Array.from_buffers(
            pa.binary(), len(begin), [None, pa.py_buffer(((cuts - at) * ids.itemsize).astype(np.int32).tobytes()), pa.py_buffer(ids.tobytes())]
        )
        shard = (slot // plan["per_shard"]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(slot), pa.array(begin % size), data], ["shard", "slot", "offset", "ids"])
        at += len(ids)


def shard_name(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07d}.bin"


def _write(batches: Iterator[pa.RecordBatch], folder: str, plan: dict) -> Iterator[pa.RecordBatch]:
    """Put the pieces of each shard in their places and write it once it is whole."""
    size, per_shard, count, total = plan["size"], plan["per_shard"], plan["count"], plan["total"]
    dtype = np.dtype(plan["dtype"])
    open_shards: dict[int, tuple[np.ndarray, list[int]]] = {}
    for batch in batches:
        for shard, slot, offset, ids in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if shard not in open_shards:
                rows = min(per_shard, count - shard * per_shard)
                open_shards[shard] = np.zeros(rows * size, dtype), [0]
            records, filled = open_shards[shard]
            piece = np.frombuffer(ids, dtype)
            at = (slot - shard * per_shard) * size + offset
            records[at : at + len(piece)] = piece
            filled[0] += len(piece)
    for shard, (records, filled) in open_shards.items():
        slots = shard * per_shard + np.arange(len(records) // size)
        sequence = permute(slots, count, plan["key"], back=True)
        length = np.minimum(total - sequence * size, size)
        if filled[0] != length.sum():
            raise RuntimeError(f"shard {shard} has {filled[0]} ids, not {length.sum()}: the documents changed while they were read")
        store, path = fs.FileSystem.from_uri(shard_name(folder, shard))
        # Each attempt writes a file of its own, so a repeated task never leaves half a shard.
        attempt = f"{path}.{TaskContext.get().taskAttemptId()}"
        with store.open_output_stream(attempt) as out:
            out.write(records.tobytes())
        store.move(attempt, path)
        crc = [zlib.crc32(row[:n].tobytes()) for row, n in zip(records.reshape(-1, size), length)]
        columns = [slots, sequence, length, np.full(len(slots), shard), (slots % per_shard) * size * dtype.itemsize, np.array(crc, np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["slot", "sequence", "length", "shard", "byte_offset", "ids_crc32"])


def write_training_order(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str, folder: str | None = None, key: int = 0,
    size: int = 2048, per_shard: int = 4096, end_id: int = 1,
) -> DataFrame:
    """Write the shards to ``folder`` and return where every sequence is.

    ``docs`` needs ``doc_id`` and ``text``. A text's ids are followed by ``end_id``; null
    and empty texts are that id alone. Every sequence has ``size`` ids but the last, whose
    record is filled with zeros. Ids take two bytes if the vocabulary allows, else four.
    ``folder`` is a path or URI that all executors share, by default a new one below the
    checkpoint folder. The documents follow each other in the order
    in which Spark reads them, so the same files need the same splits too, or ``docs`` sorted
    by a column without ties. Repeated rows are each written. The texts are read twice, first
    to count each task's ids; only these counts reach the driver.
    """
    ship_package(spark)
    folder = folder or new_work_dir(spark, "training_order")
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    spec = json.loads(content)
    largest = max([end_id, *spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])
    texts = docs.select(F.col("text").cast("string"))
    counts = {r["task"]: r["ids"] for r in texts.mapInArrow(partial(_count, content=content), "task bigint, ids bigint").collect()}
    begins, total = {}, 0
    for task in sorted(counts):
        begins[task], total = total, total + counts[task]
    count = -(-total // size)
    plan = {
        "size": size, "per_shard": per_shard, "end_id": end_id, "key": key, "count": count, "total": total,
        "dtype": "<u2" if largest < 1 << 16 else "<u4",
    }
    pieces = texts.mapInArrow(partial(_place, content=content, begins=begins, plan=plan), "shard int, slot bigint, offset bigint, ids binary")
    dealt = pieces.repartitionById(max(1, -(-count // per_shard)), F.col("shard"))
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    schema = "slot bigint, sequence bigint, length bigint, shard bigint, byte_offset bigint, ids_crc32 bigint"
    dealt.mapInArrow(partial(_write, folder=folder, plan=plan), schema).write.parquet(f"{folder}/places")
    return spark.read.parquet(f"{folder}/places")


def read_records(folder: str, first_slot: int, count: int, size: int = 2048, per_shard: int = 4096, dtype: str = "<u2") -> Iterator[np.ndarray]:
    """``count`` sequences in training order from any place on."""
    width = size * np.dtype(dtype).itemsize
    slot, stop = first_slot, first_slot + count
    while slot < stop:
        store, path = fs.FileSystem.from_uri(shard_name(folder, slot // per_shard))
        with store.open_input_file(path) as shard:
            shard.seek(slot % per_shard * width)
            for _ in range(min(stop, (slot // per_shard + 1) * per_shard) - slot):
                yield np.frombuffer(shard.read(width), dtype)
                slot += 1
