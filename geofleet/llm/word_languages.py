"""Tell the language of every word in texts that switch between languages.

A linear-chain conditional random field labels the words. A word's own evidence comes
from its letters: runs of two to four bytes, with the word's ends marked so that prefixes
and suffixes count apart, and from word lists learnt for each language. Learned transitions
make neighbours agree. Forward-backward gives each word's probabilities; all texts of a
batch form one chain that starts anew at each text, cut into equal pieces that are worked
through side by side, so a text of a million words takes no longer than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geofleet.llm.bytetext import lower_ascii, mix, slices, text_bytes, word_hashes, word_spans
from geofleet.session import ship_package

#: Letter runs have these sizes in bytes, and share this many weights for each language.
RUNS, BUCKETS = (2, 3, 4), 1 << 16
#: A word that a language's sample holds this often is on its list.
LISTED = 3
#: The label of texts without letters.
UNKNOWN = "und"
_APART = np.ones(256, dtype=bool)
_APART[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_SPANS = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))


@dataclass(frozen=True)
class WordModel:
    """Weights of the letter runs, of the word lists and of one language after another."""

    languages: list[str]
    letters: np.ndarray
    listed_words: np.ndarray
    listed_in: np.ndarray
    lists: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class Words:
    """The distinct words of some texts, and which of them each place holds."""

    at: np.ndarray
    hashes: np.ndarray
    runs: np.ndarray
    begin: np.ndarray
    first: np.ndarray


def read_words(column: pa.Array) -> Words:
    """The words of a column of texts: runs of ASCII letters, in lower case, and non-ASCII characters."""
    data, offsets = text_bytes(column)
    # A blank at both ends, so that each word has one before and one after it.
    data = np.concatenate([[np.uint8(32)], lower_ascii(data), np.full(max(RUNS), 32, np.uint8)])
    starts, ends, first = word_spans(data, np.concatenate([[0], offsets[1:-1] + 1, [len(data)]]) if len(offsets) > 1 else np.array([0]), _APART)
    hashes, where, at = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
    starts, length = starts[where], (ends - starts)[where]
    data = np.where(_APART[data], np.uint8(32), data)
    # Runs also cover the blanks around the word.
    counts = [np.maximum(length + 3 - size, 0) for size in RUNS]
    begin = np.cumsum(sum(counts)) - sum(counts)
    runs, to = np.empty(int(sum(c.sum() for c in counts)), np.int64), begin.copy()
    for size, count in zip(RUNS, counts):
        owner = np.repeat(np.arange(len(starts)), count)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        place, value = nth + starts[owner] - 1, np.full(len(owner), size, np.uint64)
        for k in range(size):
            value = value << np.uint64(8) | data[place + k]
        runs[to[owner] + nth] = mix(value) % np.uint64(BUCKETS)
        to += count
    return Words(at, hashes, runs, begin, first)


def _on_lists(hashes: np.ndarray, model: WordModel) -> np.ndarray:
    """For each word, the languages whose list has it."""
    if not len(model.listed_words):
        return np.zeros((len(hashes), len(model.languages)))
    at = np.minimum(np.searchsorted(model.listed_words, hashes), len(model.listed_words) - 1)
    return model.listed_in[at] * (model.listed_words[at] == hashes)[:, None]


def _evidence(words: Words, model: WordModel) -> np.ndarray:
    """Every place's score for each language, from the word alone."""
    if not len(words.hashes):
        return np.zeros((0, len(model.languages)))
    own = np.add.reduceat(model.letters.take(words.runs, axis=0), words.begin, axis=0)
    return (own + _on_lists(words.hashes, model) @ model.lists)[words.at]


def forward_backward(evidence: np.ndarray, after: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(forward, backward) of a chain of words, whose product is in proportion to each word's probabilities.

    ``opens`` is true where a text begins; nothing is carried over there. The chain is
    cut into pieces. Their products of transition matrices are formed side by side and
    joined from piece to piece, after which all pieces are walked through at once.
    """
    n, size = evidence.shape
    length = max(int(n**0.5), 1)
    pieces = -(-n // length)
    own, start = np.ones((pieces * length, size)), np.ones(pieces * length, bool)
    own[:n], start[:n] = np.exp(evidence - evidence.max(axis=1, keepdims=True)), opens
    # By place, language and piece, so that all pieces lie side by side.
    own = np.ascontiguousarray(own.reshape(pieces, length, size).transpose(1, 2, 0))
    start = np.ascontiguousarray(start.reshape(pieces, length).T)
    step = np.exp(after - after.max())

    def ahead(state: np.ndarray, place: int) -> np.ndarray:
        out = step.T @ state
        np.copyto(out, state.sum(axis=-2, keepdims=True), where=start[place])
        out *= own[place]
        return out

    def unit(state: np.ndarray, axes: int | tuple[int, ...] = 0) -> np.ndarray:
        state /= state.max(axis=axes, keepdims=True)
        return state

    whole = np.repeat(np.eye(size)[:, :, None], pieces, axis=2)
    for place in range(length):
        whole = unit(ahead(whole, place), (0, 1))
    enter, leave = np.ones((size, pieces)), np.ones((size, pieces))
    for piece in range(1, pieces):
        enter[:, piece] = unit(enter[:, piece - 1] @ whole[:, :, piece - 1])
        leave[:, -piece - 1] = unit(whole[:, :, -piece] @ leave[:, -piece])
    forward, backward = np.empty_like(own), np.empty_like(own)
    for place in range(length):
        enter = forward[place] = unit(ahead(enter, place))
    backward[-1] = leave
    for place in range(length - 1, 0, -1):
        seen = own[place] * leave
        leave = step @ seen
        np.copyto(leave, seen.sum(axis=0), where=start[place])
        backward[place - 1] = unit(leave)
    return tuple(part.transpose(2, 0, 1).reshape(-1, size)[:n] for part in (forward, backward))


def _shares(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=tuple(range(1, values.ndim)), keepdims=True)


def fit(texts: list[str], langs: list[str], rounds: int = 30, rate: float = 0.3, seed: int = 1) -> WordModel:
    """Fit a model on texts of one language each.

    The texts are cut into pieces of 4 to 40 words and shuffled into one chain, so that
    the transitions are learnt from text that switches.
    """
    names = sorted(set(langs))
    size = len(names)
    draw = np.random.default_rng(seed)
    words = read_words(pa.array(texts, pa.string()))
    label = np.repeat([names.index(lang) for lang in langs], np.diff(words.first)).astype(np.int64)
    cuts = np.cumsum(draw.integers(4, 41, len(label) // 4 + 1))
    cuts = np.unique(np.concatenate([cuts[cuts < len(label)], words.first[:-1]]))
    places = np.split(np.arange(len(label)), cuts[cuts > 0])
    order = np.concatenate([places[i] for i in draw.permutation(len(places))])
    at, label = words.at[order], label[order]
    words = Words(at, words.hashes, words.runs, words.begin, words.first)
    seen = np.zeros((len(words.hashes), size))
    np.add.at(seen, (at, label), 1)
    listed = (seen >= LISTED).any(axis=1)
    parts = [np.zeros((BUCKETS, size), np.float32), np.zeros((size, size)), np.zeros((size, size))]
    power = [np.full_like(part, 1e-8) for part in parts]
    opens = np.zeros(len(label), bool)
    opens[:1] = True

    def model() -> WordModel:
        return WordModel(names, parts[0], words.hashes[listed], (seen[listed] >= LISTED).astype(float), parts[1], parts[2])

    owner = np.repeat(np.arange(len(words.begin)), np.diff(np.append(words.begin, len(words.runs))))
    for _ in range(rounds if len(label) else 0):
        evidence = _evidence(words, model())
        forward, backward = forward_backward(evidence, parts[2], opens)
        # Observed less expected, for words and for pairs of neighbours.
        miss = -_shares(forward * backward)
        miss[np.arange(len(label)), label] += 1
        by_word = np.stack([np.bincount(at, miss[:, k], len(words.hashes)) for k in range(size)], axis=1)
        next_to = np.exp(evidence[1:] - evidence[1:].max(axis=1, keepdims=True)) * backward[1:]
        pairs = -_shares(forward[:-1, :, None] * np.exp(parts[2]) * next_to[:, None]).sum(axis=0)
        np.add.at(pairs, (label[:-1], label[1:]), 1)
        slopes = [
            np.stack([np.bincount(words.runs, by_word[owner, k], BUCKETS) for k in range(size)], axis=1),
            _on_lists(words.hashes, model()).T @ by_word,
            pairs,
        ]
        for part, total, slope in zip(parts, power, slopes):
            slope -= 0.05 * part
            total += slope * slope
            part += rate * slope / np.sqrt(total)
    return model()


def training_sample(docs: DataFrame, per_language: int = 300, chars: int = 400) -> tuple[list[str], list[str]]:
    """(texts, langs): for each language, ``chars`` characters from ``per_language`` documents.

    Documents are picked by a hash of their text, and the place in each by another. These
    two bounds hold for what a model learns from, and so for what the driver holds.
    """
    counts = docs.where(F.col("lang").isNotNull()).groupBy(F.col("lang").cast("string").alias("lang")).count().collect()
    if not counts:
        return [], []
    # Of a common language only about four times as many documents are looked at as are picked.
    share = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], min(1.0, 4 * per_language / row["count"]))])
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(F.col("lang").cast("string"), F.col("text").cast("string"))
    spare = F.greatest(F.length("text") - chars, F.lit(0)) + 1
    piece = F.substring("text", (F.pmod(F.xxhash64("text", F.lit(1)), spare) + 1).cast("int"), F.lit(chars))
    hashed = known.withColumn("hash", F.pmod(F.xxhash64("text"), F.lit(1 << 53)))
    picked = hashed.where(F.col("hash") <= share[F.col("lang")] * (1 << 53)).select("lang", "hash", piece.alias("piece"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "piece"))
    rows = picked.withColumn("nth", nth).where(F.col("nth") <= per_language).orderBy("lang", "nth").collect()
    return [row["piece"] for row in rows], [row["lang"] for row in rows]


def _label(batches: Iterator[pa.RecordBatch], model: WordModel) -> Iterator[pa.RecordBatch]:
    names = pa.array([*model.languages, UNKNOWN])
    size = len(model.languages)
    for batch in slices(batches, "text"):
        words = read_words(batch.column("text"))
        counts, begin = np.diff(words.first), words.first[:-1]
        some = np.flatnonzero(counts)
        best, score = np.full(len(counts), size), np.zeros(len(counts))
        label, starts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if size and len(some):
            opens = np.zeros(len(words.at), bool)
            opens[begin[some]] = True
            forward, backward = forward_backward(_evidence(words, model), model.after, opens)
            chance = _shares(forward * backward)
            share = np.add.reduceat(chance, begin[some], axis=0) / counts[some, None]
            letters = pc.match_substring_regex(batch.column("text").take(pa.array(some)), r"\p{L}").to_numpy(zero_copy_only=False)
            best[some] = np.where(letters, share.argmax(axis=1), size)
            score[some] = np.where(letters, np.minimum(share.max(axis=1), 1), 0)
            label = chance.argmax(axis=1)
            opens[1:] |= label[1:] != label[:-1]
            starts = np.flatnonzero(opens)
        row = np.searchsorted(words.first, starts, "right") - 1
        spans = pa.StructArray.from_arrays(
            [names.take(pa.array(label[starts])), pa.array(starts - words.first[row]), pa.array(np.diff(np.append(starts, len(label))))],
            fields=list(_SPANS.value_type),
        )
        bounds = pa.array(np.searchsorted(starts, words.first).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), names.take(pa.array(best)), pa.array(score), pa.ListArray.from_arrays(bounds, spans)],
            ["doc_id", "lang_pred", "score", "spans"],
        )


def label_languages(spark: SparkSession, docs: DataFrame, model: WordModel) -> DataFrame:
    """(doc_id, lang_pred, score, spans) of every document.

    ``spans`` lists the runs of words in one language, with the first word's number and
    how many there are. ``lang_pred`` is the language with the greatest share of the words
    and ``score`` that share, each word counted by its probability. Texts that are null,
    empty or without a letter, and all texts under a model without languages, are
    ``und`` with a score of 0. Repeated rows are labelled each; ``docs`` needs ``doc_id``,
    which may be null, and ``text``.
    """
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id bigint, lang_pred string, score double, spans array<struct<lang:string,first_word:bigint,n_words:bigint>>"
    return texts.mapInArrow(lambda batches: _label(batches, model), schema)
