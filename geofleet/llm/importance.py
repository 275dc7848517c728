"""Draw the documents that look most like a target collection, by exact importance weights.

Texts are hashed into buckets of word runs. A bucket's gain tells how much more common
it is in the target than in the corpus, and a document's weight is the sum of its
gains. That sum is taken on bits: a document's bucket counts are written as bit planes,
each plane is ANDed with every bit plane of the signed gains, and the set bits, counted
and multiplied by their powers of two, add up to the exact weight.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.llm.bytetext import lower_ascii, slices, text_bytes, word_spans
from geofleet.session import ship_package
from geofleet.sources.tables import new_work_dir

#: Word runs are hashed into this many buckets.
BUCKETS = 10_000
#: Runs have one word to this many.
RUN = 3
#: Documents whose planes are held at once.
_BLOCK = 512
#: Longer words are hashed one by one.
_SHORT_WORD = 40
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _byte_table() -> np.ndarray:
    """What a zero byte after each one-byte CRC-32 remainder makes of it."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, (value >> 1) ^ np.uint32(0xEDB88320), value >> 1)
    return value


_BYTE = _byte_table()


def _append_zero(crc: np.ndarray) -> np.ndarray:
    return _BYTE[crc & 255] ^ (crc >> 8)


def _shift_tables(longest: int) -> np.ndarray:
    """[n, k, b]: the remainder of byte ``b`` at place ``k`` after ``n`` zero bytes."""
    table = (np.arange(256, dtype=np.uint32)[None] << (8 * np.arange(4, dtype=np.uint32))[:, None])[None]
    for _ in range(longest):
        table = np.concatenate([table, _append_zero(table[-1:])])
    return table


_SHIFT = _shift_tables(64)


def _shift(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``crc`` after ``length`` zero bytes; checksums of joined texts are sums of such terms."""
    crc, longest = crc.copy(), len(_SHIFT) - 1
    live, left = slice(None), length
    while True:
        step, value = np.minimum(left, longest), crc[live]
        crc[live] = (
            _SHIFT[step, 0, value & 255] ^ _SHIFT[step, 1, (value >> 8) & 255] ^ _SHIFT[step, 2, (value >> 16) & 255] ^ _SHIFT[step, 3, value >> 24]
        )
        more = np.flatnonzero(left > longest)
        if not len(more):
            return crc
        live = more if isinstance(live, slice) else live[more]
        left = left[more] - longest


def word_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each word's CRC-32, all words a byte at a time."""
    length = ends - starts
    out = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    live = np.flatnonzero(length <= _SHORT_WORD)
    for place in range(_SHORT_WORD):
        live = live[length[live] > place]
        if not len(live):
            break
        out[live] = _append_zero(out[live] ^ data[starts[live] + place])
    out = ~out
    for i in np.flatnonzero(length > _SHORT_WORD):
        out[i] = zlib.crc32(data[starts[i] : ends[i]])
    return out


def run_buckets(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, buckets, words): the row and bucket of every run of words, and each row's word count."""
    data, offsets = text_bytes(column)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets, _BETWEEN)
    words, length = word_checksums(data, starts, ends), ends - starts
    count = np.diff(first)
    row = np.repeat(np.arange(len(count), dtype=np.int64), count)
    space = np.uint32(zlib.crc32(b" "))
    run, rows, found = words, [row], [words % buckets]
    for more in range(1, RUN):
        # The run that begins at each word takes in one more word, where its row has one.
        run = _shift(_append_zero(run[:-1]) ^ space, length[more:]) ^ words[more:]
        inside = row[more:] == row[:-more]
        rows.append(row[more:][inside])
        found.append(run[inside] % buckets)
    return np.concatenate(rows), np.concatenate(found).astype(np.int64), count


def _count_runs(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in slices(batches, "text"):
        total += np.bincount(run_buckets(batch.column("text"), buckets)[1], minlength=buckets)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["bucket", "n"])


def bucket_totals(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket. Each task sends one count a bucket."""
    counts = texts.select(F.col("text").cast("string")).mapInArrow(lambda batches: _count_runs(batches, buckets), "bucket int, n bigint")
    total = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain: 1000 times the log of its share in the target over that in the corpus, smoothed by one run."""
    s, t, size = corpus.tolist(), target.tolist(), len(corpus)
    corpus_size, target_size = float(sum(s) + size), float(sum(t) + size)
    return np.array([math.floor(1000 * math.log((b + 1.0) * corpus_size / ((a + 1.0) * target_size))) for a, b in zip(s, t)], np.int64)


def _pack(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit words."""
    wide = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), bool)
    wide[:, : flags.shape[1]] = flags
    return np.packbits(wide, axis=1).view(np.uint64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(value, plane) for each bit of the gains in two's complement: what the bit is worth, and the buckets that have it."""
    width = int(np.abs(gains).max(initial=0)).bit_length()
    bits = _pack((gains[None] >> np.arange(width + 1)[:, None] & 1).astype(bool))
    return [(1 << j if j < width else -(1 << j), bits[j]) for j in range(width + 1)]


def plane_sums(rows: np.ndarray, found: np.ndarray, size: int, planes: list[tuple[int, np.ndarray]], buckets: int) -> np.ndarray:
    """The sum of gains over every row's runs, from bit planes alone."""
    cells, counts = np.unique((rows * buckets + found).astype(np.uint32), return_counts=True)
    weight = np.zeros(size, np.int64)
    for bit in range(int(counts.max(initial=0)).bit_length()):
        row, bucket = np.divmod(cells[counts >> bit & 1 == 1], buckets)
        which, at = np.unique(row, return_inverse=True)
        flags = np.zeros((len(which), buckets), bool)
        flags[at, bucket] = True
        plane = _pack(flags)
        for value, gain in planes:
            weight[which] += (value << bit) * np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64)
    return weight


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    planes, buckets = gain_planes(gains), len(gains)
    for part in slices(batches, "text"):
        for start in range(0, part.num_rows, _BLOCK):
            batch = part.slice(start, _BLOCK)
            rows, found, words = run_buckets(batch.column("text"), buckets)
            columns = [
                batch.column("doc_id"), pa.array(words.astype(np.int64)), pa.array(np.bincount(rows, minlength=batch.num_rows)),
                pa.array(plane_sums(rows, found, batch.num_rows, planes, buckets)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])


def importance_weights(spark: SparkSession, docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document, as compared with the texts of ``target``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower
    case; features are all runs of one to three words. Null and empty texts have none
    and weigh 0. Both tables need ``text``; ``docs`` also needs ``doc_id``, which may be
    null. Other columns are ignored, repeated rows count and are returned each.
    """
    ship_package(spark)
    gains = bucket_gains(bucket_totals(docs, buckets), bucket_totals(target, buckets))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(lambda batches: _weigh(batches, gains), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def draw_documents(spark: SparkSession, weighted: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """``weighted`` with each document's ``score`` and, for those drawn, its ``rank`` from 1.

    The score is the weight plus Gumbel noise that depends on ``seed`` and ``doc_id`` only,
    so the highest scores are a draw without replacement by weight. Of the documents with
    ``min_words`` words, ``percent`` of a hundred are drawn, ties to the smaller ``doc_id``.
    A missing ``doc_id`` counts as empty text and comes last among ties.
    """
    work = new_work_dir(spark, "importance")
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    hashed = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((hashed + 0.5) / 4294967296.0)))
    weighted.withColumn("score", F.col("weight") + noise).write.parquet(f"{work}/scored")
    scored = spark.read.parquet(f"{work}/scored")
    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    # Sorted over many tasks; a row's rank is its place in its task after the tasks before.
    order = [able.desc(), F.desc("score"), F.asc_nulls_last("doc_id"), F.desc("n_features")]
    scored.orderBy(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{work}/sorted")
    ranked = spark.read.parquet(f"{work}/sorted").withColumn("task", F.shiftright("place", 33))
    before, total = [], 0
    for row in ranked.groupBy("task").count().orderBy("task").collect():
        before.append((row["task"], total))
        total += row["count"]
    starts = F.broadcast(spark.createDataFrame(before, "task bigint, before bigint"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ranked.join(starts, "task").select(*scored.columns, F.when(rank <= drawn, rank).alias("rank"))
