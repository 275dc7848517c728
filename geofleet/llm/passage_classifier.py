"""Quality classifier over passages: attention-based multiple-instance learning.

A document is a bag of passages with one label. Every passage is encoded, a
gated attention layer learns which passages tell the label, and the document's
score comes from the weighted sum of its passages (Ilse et al., 2018). The model
is fitted on a bounded sample of labelled documents and scores every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geofleet.llm.bytetext import mix, slices, text_bytes, word_hashes, word_spans
from geofleet.session import ship_package

#: Words of a passage.
PASSAGE_WORDS = 64
#: Byte classes: ASCII one by one, other lead and trail bytes in eights.
_CLASS = np.array([b if b < 128 else 128 + (b - 128) // 8 for b in range(256)])
_CLASSES, _LENGTHS = 144, 16
FEATURES = _CLASSES + _LENGTHS + 3


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(features, first): a row for each passage, and each text's first passage (one more than texts).

    Features are shares of each byte class and word length, of distinct words and of
    words that repeat the one before, and the passage's length. A text without words
    is one passage.
    """
    starts, ends, word = word_spans(data, offsets)
    count = np.maximum(-(-np.diff(word) // PASSAGE_WORDS), 1)
    first = np.concatenate([[0], np.cumsum(count)])
    total = int(first[-1])
    at = np.repeat(word[:-1] - first[:-1] * PASSAGE_WORDS, count) + np.arange(total) * PASSAGE_WORDS
    byte = np.append(starts, len(data))[np.minimum(at, len(starts))]
    byte[first[:-1]] = offsets[:-1]
    size = np.diff(byte, append=len(data))
    of_byte = np.repeat(np.arange(total) * _CLASSES, size)
    classes = np.bincount(of_byte + _CLASS[data], minlength=total * _CLASSES).reshape(total, _CLASSES)
    words = np.diff(np.append(at, len(starts)))
    words = np.minimum(words, np.repeat(word[1:], count) - at)
    of_word = np.repeat(np.arange(total), words)
    length = np.minimum(ends - starts, _LENGTHS) - 1
    lengths = np.bincount(of_word * _LENGTHS + length, minlength=total * _LENGTHS).reshape(total, _LENGTHS)
    hashes = word_hashes(data, starts, ends)
    repeat = np.zeros(len(hashes), bool)
    repeat[1:] = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
    once = np.unique(hashes ^ mix(of_word.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    some = np.maximum(words, 1)
    out = np.column_stack(
        [
            np.sqrt(classes / np.maximum(size, 1)[:, None]),
            lengths / some[:, None],
            np.bincount(of_word[once], minlength=total) / some,
            np.bincount(of_word[repeat], minlength=total) / some,
            np.log1p(words) / np.log1p(PASSAGE_WORDS),
        ]
    )
    return out.astype(np.float32), first


def _forward(model: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    h = np.tanh((x - model["mean"]) / model["scale"] @ model["encode"] + model["shift"])
    t, s = np.tanh(h @ model["look"]), 1 / (1 + np.exp(-(h @ model["gate"])))
    energy = (t * s) @ model["weigh"]
    count = np.diff(first)
    energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first[:-1]), count))
    attention = energy / np.repeat(np.add.reduceat(energy, first[:-1]), count)
    z = np.add.reduceat(attention[:, None] * h, first[:-1])
    score = 1 / (1 + np.exp(-np.clip(z @ model["out"] + model["bias"], -40, 40)))
    return {"h": h, "t": t, "s": s, "attention": attention, "z": z, "score": score}


def fit(x: np.ndarray, first: np.ndarray, label: np.ndarray, steps: int = 200, hidden: int = 24, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the encoder, the attention and the output together, with both classes weighing the same."""
    draw = np.random.default_rng(seed)
    model = {
        "encode": draw.normal(0, 0.1, (x.shape[1], hidden)), "shift": np.zeros(hidden), "look": draw.normal(0, 0.3, (hidden, 8)),
        "gate": draw.normal(0, 0.3, (hidden, 8)), "weigh": draw.normal(0, 0.3, 8), "out": draw.normal(0, 0.3, hidden), "bias": np.zeros(1),
    }
    trained = list(model)
    # Rare classes get a floor, so that one odd byte can't outweigh the rest.
    model |= {"mean": x.mean(0), "scale": np.maximum(x.std(0), 0.02)}
    normal = (x - model["mean"]) / model["scale"]
    weight = np.where(label == 1, 0.5 / max(label.mean(), 1e-6), 0.5 / max(1 - label.mean(), 1e-6)) / len(label)
    count = np.diff(first)
    moment = {k: (np.zeros_like(model[k]), np.zeros_like(model[k])) for k in trained}
    for step in range(1, steps + 1):
        f = _forward(model, x, first)
        h, t, s, a = f["h"], f["t"], f["s"], f["attention"]
        d = (f["score"] - label) * weight
        dz = np.repeat(d, count)[:, None] * model["out"]
        da = (h * dz).sum(1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, first[:-1]), count))
        dts = de[:, None] * model["weigh"]
        dt, ds = dts * s * (1 - t * t), dts * t * s * (1 - s)
        dh = (a[:, None] * dz + dt @ model["look"].T + ds @ model["gate"].T) * (1 - h * h)
        slope = {
            "encode": normal.T @ dh + 1e-4 * model["encode"], "shift": dh.sum(0), "look": h.T @ dt, "gate": h.T @ ds,
            "weigh": (t * s).T @ de, "out": f["z"].T @ d + 1e-4 * model["out"], "bias": np.array([d.sum()]),
        }
        for k in trained:
            m, v = moment[k]
            m += 0.1 * (slope[k] - m)
            v += 0.01 * (slope[k] ** 2 - v)
            model[k] = model[k] - 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        x, first = encode_passages(*text_bytes(batch.column("text")))
        rows = [x[a:b].tobytes() for a, b in zip(first, first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "passages"])


def _score(batches: Iterator[pa.RecordBatch], model: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_passages"):
        x, first = encode_passages(*text_bytes(batch.column("_passages")))
        rest = batch.drop_columns(["_passages"])
        yield rest.append_column("score", pa.array(_forward(model, x, first)["score"]))


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> dict[str, np.ndarray]:
    """Fit on at most ``max_documents`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; others are ignored), ``docs`` has
    ``doc_id`` and ``text``. Only the sample's passage features reach the driver.
    Without any labelled document every text scores one half.
    """
    ship_package(spark)
    known = labels.select("doc_id", F.col("label").cast("int")).where(F.col("label").isin(0, 1))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_documents)
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("label", "text")
    rows = texts.mapInArrow(_features, "label int, passages binary").collect()
    if not rows:
        return fit(np.zeros((2, FEATURES), np.float32), np.array([0, 1, 2]), np.array([0, 1]), steps=0) | {"out": np.zeros(24)}
    rows.sort(key=lambda r: (r["label"], bytes(r["passages"])))
    bags = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return fit(np.concatenate(bags), first, np.array([r["label"] for r in rows]))


def score(spark: SparkSession, docs: DataFrame, model: dict[str, np.ndarray], keep: list[str] | None = None) -> DataFrame:
    """``score`` of every row of ``docs``: how likely its text is of label 1.

    Only the text is read for it. The columns named in ``keep`` (default: ``doc_id``)
    are returned with it; one named ``score`` is replaced. Null and empty texts are
    one passage without words.
    """
    ship_package(spark)
    names = [c for c in keep or ["doc_id"] if c != "score"]
    cells = docs.select(*names, F.col("text").cast("string").alias("_passages"))
    fields = [f for f in cells.schema if f.name != "_passages"]
    return cells.mapInArrow(partial(_score, model=model), T.StructType([*fields, T.StructField("score", T.DoubleType())]))
