"""Find license and copyright notices, exact phrases and misspelt short notices alike.

A short notice with at most k edits still holds one of its k + 1 parts exactly.
So each batch is searched for those parts, a plain byte search, and only the
places around them go to the regex library's bounded-error matching.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.llm.bytetext import lower_ascii, slices, text_bytes
from geofleet.session import ship_package

#: Phrases found exactly, by label.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


class Notice(NamedTuple):
    """A short notice, found with up to ``edits`` letters added, lost or changed.

    ``name`` is the word that tells the license from others; it has to stand as it is.
    """

    label: str
    phrase: str
    edits: int
    name: str = ""


#: Notices found with errors. Words are in lower case with single spaces.
NOTICES = (
    Notice("apache", "licensed under the apache license", 3, "apache"),
    Notice("mit", "released under the mit license", 2, "mit"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("gpl", "gnu general public license", 2, "general"),
    Notice("mpl", "mozilla public license", 2, "mozilla"),
    Notice("cc", "creative commons attribution", 2, "creative"),
    Notice("reserved", "all rights reserved", 2),
    Notice("unlicense", "released into the public domain", 3),
)

FOUND = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "matches array<struct<label:string,exact:boolean,first_word:bigint,last_word:bigint,errors:int,similarity:double>>"
)
_SPACE = 0x20
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def normal_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words, each followed by one space, and each text's start (one more than texts)."""
    rows = len(offsets) - 1
    data = np.insert(lower_ascii(data), offsets[1:], np.uint8(_SPACE))
    word = _IN_WORD[data]
    keep = word.copy()
    keep[1:] |= word[:-1]
    before = np.concatenate([[0], np.cumsum(keep)])
    return np.where(word, data, np.uint8(_SPACE))[keep], before[offsets + np.arange(rows + 1)]


def _places(text: bytes, phrase: bytes) -> Iterator[int]:
    at = text.find(phrase)
    while at >= 0:
        yield at
        at = text.find(phrase, at + 1)


def seeds(notice: Notice) -> list[tuple[int, bytes]]:
    """The notice's ``edits + 1`` parts with their places in it; one survives any ``edits`` edits."""
    phrase = notice.phrase.encode()
    cuts = [round(i * len(phrase) / (notice.edits + 1)) for i in range(notice.edits + 2)]
    return [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


def _fuzzy(text: bytes, first: np.ndarray, notice: Notice) -> Iterator[tuple[int, int, int]]:
    """(start, end, errors) of the notice's matches that begin and end at words."""
    pattern = regex.compile(rf"(?<![^ ])(?:{regex.escape(notice.phrase, literal_spaces=True)}){{e<={notice.edits}}}(?= )", regex.ENHANCEMATCH)
    k, size = notice.edits, len(notice.phrase.encode())
    windows: list[list[int]] = []
    for at in sorted({place - offset for offset, seed in seeds(notice) for place in _places(text, seed)}):
        if windows and at - k <= windows[-1][1]:
            windows[-1][1] = at + size + k
        else:
            windows.append([at - k, at + size + k])
    for a, b in windows:
        row = np.searchsorted(first, max(a + k, 0), "right") - 1
        # Whole words at both ends, within the text that holds the seed.
        a = text.rfind(b" ", 0, max(a, 0)) + 1
        b = text.find(b" ", b) + 1 or len(text)
        for cut in range(row, np.searchsorted(first, b, "left")):
            low, high = max(a, first[cut]), min(b, first[cut + 1])
            part = text[low:high]
            for match in pattern.finditer(part.decode("utf-8")):
                if notice.name and notice.name not in match.group().split(" "):
                    continue
                start = len(match.string[: match.start()].encode())
                yield low + start, low + start + len(match.group().encode()), sum(match.fuzzy_counts)


def _scan(batches: Iterator[pa.RecordBatch], phrases: dict[str, str], notices: tuple[Notice, ...]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64())]
    )
    match_type = pa.list_(
        pa.struct(
            [("label", pa.string()), ("exact", pa.bool_()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32()), ("similarity", pa.float64())]
        )
    )
    schema = schema.append(pa.field("matches", match_type))
    for batch in slices(batches, "text"):
        data, first = normal_words(*text_bytes(batch.column("text")))
        text, spaces = data.tobytes(), np.flatnonzero(data == _SPACE)
        word = np.searchsorted(spaces, first)
        found: dict[int, list[dict]] = {}

        def note(label: str, exact: bool, start: int, end: int, errors: int, similarity: float) -> None:
            row = int(np.searchsorted(first, start, "right")) - 1
            if end <= first[row + 1]:
                a, b = (int(x) - int(word[row]) for x in np.searchsorted(spaces, [start, end - 1]))
                found.setdefault(row, []).append(
                    {"label": label, "exact": exact, "first_word": a, "last_word": b, "errors": errors, "similarity": similarity}
                )

        for label, phrase in phrases.items():
            phrase = phrase.encode() + b" "
            for at in _places(text, phrase):
                if at == 0 or data[at - 1] == _SPACE:
                    note(label, True, at, at + len(phrase) - 1, 0, 1.0)
        for notice in notices:
            for start, end, errors in _fuzzy(text, first, notice):
                note(notice.label, False, start, end, errors, 1 - errors / len(notice.phrase))
        base = {row: [m["first_word"] for m in matches if m["exact"]] for row, matches in found.items()}
        rows = range(batch.num_rows)
        columns = [
            batch.column("doc_id"),
            pa.array(np.diff(word)),
            pa.array([len(base.get(r, ())) for r in rows], pa.int64()),
            pa.array([min(base.get(r) or [None]) for r in rows], pa.int64()),
            pa.array([max(base.get(r) or [None]) for r in rows], pa.int64()),
            pa.array([sorted(found.get(r, ()), key=lambda m: (m["first_word"], m["label"])) for r in rows], match_type),
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def scan_notices(
    spark: SparkSession, docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES
) -> DataFrame:
    """Per document its word count and every notice found, with its span in words.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs
    of ASCII letters, digits and non-ASCII characters, with A-Z in lower case, so a
    notice is found across line ends and signs. ``matches`` holds exact phrases
    (``exact``) and notices with errors; ``n_base``, ``first_word`` and ``last_word``
    count and bound the starts of exact phrases alone (null without any). Null and
    empty texts have no words. Repeated rows are scanned each; an empty table gives
    no rows.
    """
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(partial(_scan, phrases=phrases, notices=notices), FOUND)
