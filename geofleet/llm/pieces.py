"""Encode texts with a SentencePiece model and decode them again, giant ones in parallel chunks.

With a unigram model, a giant text is cut anywhere, and a max-plus scan over its chunks
finds the best path through all of them (see ``piece_scan``).

A BPE model's ids follow from its merges, not from a best-scoring path, so they can't
be had from a scan over scores. But merges never join a word to the one before it.
A giant text is therefore cut before words into chunks that any task can encode.
Either way the chunks' ids, end to end, are the text's.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.llm import piece_scan
from geofleet.llm.bytetext import slices
from geofleet.session import ship_package
from geofleet.sources.tables import new_work_dir

#: A single space between two signs that aren't white space; U+2581 stands for a space in the model.
_WORD_START = re.compile("(?<=[^\\s▁]) (?=[^\\s▁])")

#: Spark's strings are shorter than this.
_MAX_CHARS = 2**31


@lru_cache(maxsize=2)
def _model(content: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=content)


def can_cut(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether texts may be encoded in chunks: no piece goes on into a next word, and white space is kept."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return all("▁" not in p.lstrip("▁") for p in pieces) and model.encode("a b", out_type=str) == model.encode("a", out_type=str) + model.encode("b", out_type=str)


def chunks(text: str, size: int) -> list[str]:
    """Cut a text before the first word after every ``size`` characters; the space at a cut is left out."""
    out, at = [], 0
    while match := _WORD_START.search(text, at + size):
        out.append(text[at : match.start()])
        at = match.end()
    return [*out, text[at:]]


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        cut = [chunks(text or "", size) for text in batch.column("text").to_pylist()]
        rows = np.repeat(np.arange(len(cut)), [len(c) for c in cut])
        number = pa.array([i for c in cut for i in range(len(c))], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows)), number, pa.array([x for c in cut for x in c], pa.string())], ["doc_id", "chunk", "text"]
        )


def _encode(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    model = _model(content)
    for batch in slices(batches, "text"):
        ids = model.encode([text or "" for text in batch.column("text").to_pylist()], num_threads=1)
        packed = pa.array([np.array(x, "<u4").tobytes() for x in ids], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("chunk"), packed], ["doc_id", "chunk", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    model = _model(content)
    for batch in slices(batches, "ids"):
        ids = [np.frombuffer(x or b"", "<u4").tolist() for x in batch.column("ids").to_pylist()]
        # The library drops the space before a text's first word; inside a text it belongs there.
        later = [bool(chunk and x and model.id_to_piece(x[0]).startswith("▁")) for chunk, x in zip(batch.column("chunk").to_pylist(), ids)]
        texts = [" " * space + text for space, text in zip(later, model.decode(ids, num_threads=1))]
        rest = batch.drop_columns(["ids"])
        yield rest.append_column("text", pa.array(texts, pa.string()))


def _cut_anywhere(batches: Iterator[pa.RecordBatch], content: bytes, size: int) -> Iterator[pa.RecordBatch]:
    """Chunks of the normalised texts, each with the characters after it that a piece may reach into."""
    reach = piece_scan.unigram(content).longest - 1
    for batch in slices(batches, "text"):
        for doc_id, row, text in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "row", "text"))):
            text = _model(content).normalize(text)
            for number, at in enumerate(range(0, max(len(text), 1), size)):
                cells = [[doc_id], [row], [number], [min(size, len(text) - at)], [text[at : at + size + reach]]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(cells, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["doc_id", "row", "chunk", "size", "text"]
                )


def _transfer(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    model = piece_scan.unigram(content)
    for batch in slices(batches, "text"):
        matrices = [piece_scan.transfer(model, t, n).tobytes() for t, n in zip(batch.column("text").to_pylist(), batch.column("size").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("chunk"), pa.array(matrices, pa.binary())], ["row", "chunk", "matrix"])


def _matrices(group: pd.DataFrame) -> list[np.ndarray]:
    flat = [np.frombuffer(m) for m in group["matrix"]]
    return [m.reshape(int(len(m) ** 0.5), -1) for m in flat]


def _combine(group: pd.DataFrame) -> pd.DataFrame:
    matrix = piece_scan.combine(_matrices(group.sort_values("chunk")))
    return group[["row", "block"]].head(1).assign(matrix=[matrix.tobytes()])


def _settle(group: pd.DataFrame, by: str) -> pd.DataFrame:
    """Each part's state at its begin and end; the group's own where those are known already."""
    group = group.sort_values(by)
    enter, leave = (int(group["enter"].iloc[0]), int(group["leave"].iloc[0])) if "enter" in group else (0, None)
    states = piece_scan.states_between(_matrices(group), enter, leave)
    return group[["row", by]].assign(enter=states[:-1], leave=states[1:])


def _follow(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    model = piece_scan.unigram(content)
    for batch in slices(batches, "text"):
        cells = zip(*(batch.column(name).to_pylist() for name in ("text", "size", "enter", "leave")))
        ids = [np.array(piece_scan.piece_ids(model, *c), "<u4").tobytes() for c in cells]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("chunk"), pa.array(ids, pa.binary())], ["doc_id", "chunk", "ids"])


def _scan_texts(spark: SparkSession, texts: DataFrame, content: bytes, size: int) -> DataFrame:
    """(doc_id, chunk, ids) of giant texts, by a max-plus scan in two levels.

    Blocks of chunks hold about as many chunks as the longest possible text has blocks, so
    no group has more matrices than that square root. Chunks and matrices are stored, as
    both are read twice.
    """
    folder = new_work_dir(spark, "piece_scan")
    keyed = texts.withColumn("row", F.monotonically_increasing_id())
    cut = keyed.mapInArrow(partial(_cut_anywhere, content=content, size=size), "doc_id bigint, row bigint, chunk bigint, size bigint, text string")
    cut.repartition("row", "chunk").write.parquet(f"{folder}/chunks")
    parts = spark.read.parquet(f"{folder}/chunks")
    width = int((_MAX_CHARS / size) ** 0.5) + 1
    parts.mapInArrow(partial(_transfer, content=content), "row bigint, chunk bigint, matrix binary").write.parquet(f"{folder}/matrices")
    matrices = spark.read.parquet(f"{folder}/matrices").withColumn("block", F.floor(F.col("chunk") / width))
    blocks = matrices.groupBy("row", "block").applyInPandas(_combine, "row bigint, block bigint, matrix binary")
    borders = blocks.groupBy("row").applyInPandas(partial(_settle, by="block"), "row bigint, block bigint, enter int, leave int")
    inner = matrices.join(borders, ["row", "block"]).groupBy("row", "block")
    states = inner.applyInPandas(partial(_settle, by="chunk"), "row bigint, chunk bigint, enter int, leave int")
    return parts.join(states, ["row", "chunk"]).mapInArrow(partial(_follow, content=content), "doc_id bigint, chunk bigint, ids binary")


def encode_texts(spark: SparkSession, docs: DataFrame, model_path: str, chunk_chars: int = 50_000) -> DataFrame:
    """(doc_id, chunk, ids): each text's ids as little-endian 32-bit numbers, in one chunk or more.

    Texts longer than ``chunk_chars`` are cut and spread over the tasks. A text's ids
    are those of its chunks in order, equal to the library's for the whole text. Null
    and empty texts have one chunk without ids. Other columns are ignored, repeated rows
    are each encoded. A unigram model's ids are those of the best path in double precision.
    """
    ship_package(spark)
    with open(model_path, "rb") as file:
        content = file.read()
    texts = docs.select(F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("chunk"), F.col("text").cast("string"))
    encode = partial(_encode, content=content)
    schema = "doc_id bigint, chunk bigint, ids binary"
    giant = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars
    if piece_scan.is_unigram(content):
        return texts.where(~giant).mapInArrow(encode, schema).union(_scan_texts(spark, texts.where(giant), content, chunk_chars))
    if not can_cut(_model(content)):
        return texts.mapInArrow(encode, schema)
    parts = texts.where(giant).mapInArrow(partial(_cut, size=chunk_chars), "doc_id bigint, chunk bigint, text string")
    spread = parts.repartition("doc_id", "chunk")
    return texts.where(~giant).mapInArrow(encode, schema).union(spread.mapInArrow(encode, schema))


def decode_ids(spark: SparkSession, encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with ``text`` in place of ``ids``. A text is its chunks' texts, end to end."""
    ship_package(spark)
    with open(os.fspath(model_path), "rb") as file:
        content = file.read()
    rest = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "ids"]
    return encoded.mapInArrow(partial(_decode, content=content), ", ".join([*rest, "text string"]))
