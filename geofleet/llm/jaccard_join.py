"""Exact Jaccard join of documents on word shingles, by PartEnum signatures.

Sets are dealt into bands of like sizes. Similar sets of a band, or of two bands
side by side, differ in at most k shingles. So the domain of shingles is split into
groups of two parts, more than k parts in all, and every subset of one part of a
group is a signature: at least one is the same for both sets (Arasu et al., 2006).
Documents that share signatures form families, within which sets are compared in
bounded blocks. Families never reach past two bands, so a passage that sets of all
sizes share doesn't chain them together. No pair of documents is ever written out.

Sets that have only a common passage in a part still chain families together, the more
so the more documents there are. Large families are therefore split: there a shared
signature only ties sets whose sketches leave room for a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.llm.bytetext import lower_ascii, mix, slices, text_bytes, window_hashes, word_hashes, word_spans
from geofleet.llm.components import connected_components, contract, deal_blocks, meet_blocks
from geofleet.session import ship_package
from geofleet.sources.tables import new_work_dir

#: Sets compared at once are at most twice this many.
BLOCK = 400

#: Families with more sets than this are split by sketches.
WIDE = 1600

#: Bits of a sketch.
BITS = 1024

#: Sets with one signature that a task holds at once, and those it compares with all others.
HELD, PIVOTS = 1 << 16, 2000


@lru_cache(maxsize=None)
def band(number: int, percent: int) -> tuple[int, int]:
    """(smallest, largest) size of a band of sets; one ``percent`` alike lie in the same band or side by side."""
    low = band(number - 1, percent)[1] + 1 if number else 1
    return low, low * 100 // percent


@lru_cache(maxsize=None)
def parts(tag: int, percent: int) -> tuple[int, int]:
    """(parts, spare) for the signatures that the bands ``tag`` - 1 and ``tag`` share.

    Similar sets of these bands have more than ``spare`` parts in common. No parts are
    needed where sets are too small to differ.
    """
    low, high = band(tag, percent)
    below = band(tag - 1, percent) if tag else (low, 0)
    differ = (below[1] + high) * (100 - percent) // (100 + percent)
    if not differ:
        return 0, 0
    spare = 2
    for _ in range(8):
        count = 2 * -(-(differ + 1 + spare) // 2)
        spare = 2 + math.ceil(2 * count * math.exp(-below[0] / count))
    return 2 * -(-(differ + 1 + spare) // 2), spare


def band_of(size: int, percent: int) -> int:
    """The band that sets of this size are in."""
    number = 0
    while band(number, percent)[1] < size:
        number += 1
    return number


def signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(signatures, tags) of a set: hashes of what it has in each part that isn't empty.

    A tag stands for two bands side by side, and every set signs for both of its own.

    Unlike sets have empty parts in common, so these don't count. If a set has more of
    them than ``spare``, its shingles are dealt anew until it hasn't; of two similar sets,
    the one that stops first then shares a part with the other that isn't empty. Sets too
    small to differ at this similarity have no signature: only copies are alike.
    """
    number = band_of(len(shingles), percent)
    out, tags = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for tag in (number, number + 1) if len(shingles) else ():
        count, spare = parts(tag, percent)
        deal, full = 0, np.zeros(count, bool)
        while count - full.sum() > spare:
            mixed = mix(shingles + np.uint64(deal))
            part = ((mixed >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
            total = np.zeros(count, np.uint64)
            np.add.at(total, part, mix(mixed))
            full = np.bincount(part, minlength=count) > 0
            place = np.arange(count, dtype=np.uint64) + np.uint64((tag * 64 + deal % 64 + 1) << 32)
            out.append(mix(total ^ mix(place))[full])
            tags.append(np.full(len(out[-1]), tag))
            deal += 1
    return np.concatenate(out), np.concatenate(tags)


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes."""
    data, offsets = text_bytes(column)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets)
    windows, begin = window_hashes(word_hashes(data, starts, ends), first, width)
    for a, b in zip(begin, begin[1:]):
        yield np.unique(windows[a:b])


def _set_key(shingles: np.ndarray, salt: int = 0) -> int:
    return int(mix(shingles ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64))


def _summaries(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Each text's number of shingles, its band, and two hashes that stand for its set."""
    for batch in slices(batches, "text"):
        rows = [(len(s), band_of(len(s), percent), _set_key(s), _set_key(s, 0x5BF03635)) for s in _sets(batch.column("text"), width)]
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "band", "set_key", "set_check"])


def _sign(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """(signature, node) of the texts' sets, as few rows as tie the same sets together.

    A node is a set under one tag: its key with the tag in the upper bits.
    Of sets with a signature in common, the first one of a slice stands for the others,
    which each keep one signature that they share with it. So a signature that a large
    group has in common makes one row for each slice, not one for each document.
    """
    for batch in slices(batches, "text"):
        sets = list(_sets(batch.column("text"), width))
        made = [signatures(s, percent) for s in sets]
        keys = np.repeat(np.array([_set_key(s) for s in sets]), [len(m) for m, _ in made])
        keys ^= np.concatenate([tags for _, tags in made]) << 48
        made = np.concatenate([m for m, _ in made])
        order = np.argsort(made, kind="stable")
        made, keys = made[order], keys[order]
        first = np.concatenate([[True], made[1:] != made[:-1]])[: len(made)]
        hub = keys[np.maximum.accumulate(np.where(first, np.arange(len(made)), 0))]
        others = np.flatnonzero(hub != keys)
        ties = others[np.unique(mix(keys[others].astype(np.uint64)) ^ hub[others].astype(np.uint64), return_index=True)[1]]
        kept = np.concatenate([np.flatnonzero(first), ties])
        yield pa.RecordBatch.from_arrays([pa.array(made[kept].astype(np.int64)), pa.array(keys[kept])], ["signature", "node"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie each set to the first one with the same signature, in rows sorted by signature."""
    last_sign, last_hub = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        sign, key = batch.column("signature").to_numpy(), batch.column("node").to_numpy()
        first = np.concatenate([[sign[0] != last_sign], sign[1:] != sign[:-1]])
        hub = key[np.maximum.accumulate(np.where(first, np.arange(len(sign)), 0))]
        if not first[0]:
            hub[: first.argmax() if first.any() else len(hub)] = last_hub
        last_sign, last_hub = sign[-1], hub[-1]
        tied = hub != key
        pairs = np.unique(np.column_stack([key[tied], hub[tied]]), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _sign_all(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """(signature, node) of the texts' sets, every signature of each."""
    for batch in slices(batches, "text"):
        made, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for key, shingles in {_set_key(s): s for s in _sets(batch.column("text"), width)}.items():
            own, tags = signatures(shingles, percent)
            made.append(own)
            nodes.append(key ^ tags << 48)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(made).astype(np.int64)), pa.array(np.concatenate(nodes))], ["signature", "node"])


def _sketch(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """(node, size, bits) of the texts' sets under both of their tags.

    A bit tells whether an odd number of shingles fall on it, so two sketches differ in
    no more bits than their sets differ in shingles.
    """
    for batch in slices(batches, "text"):
        rows = []
        for key, shingles in {_set_key(s): s for s in _sets(batch.column("text"), width) if len(s)}.items():
            odd = np.bincount((mix(shingles) % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
            bits, number = np.packbits(odd.astype(np.uint8)).tobytes(), band_of(len(shingles), percent)
            rows += [(key ^ tag << 48, len(shingles), bits) for tag in (number, number + 1)]
        node, size, bits = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(size, pa.int64()), pa.array(bits, pa.binary())], ["node", "size", "bits"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct rows whose signature another node has too, of rows sorted by signature and node."""
    sign, node, tied = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in batches:
        if not batch.num_rows:
            continue
        sign = np.concatenate([sign, batch.column("signature").to_numpy()])
        node = np.concatenate([node, batch.column("node").to_numpy()])
        new = np.concatenate([[True], (sign[1:] != sign[:-1]) | (node[1:] != node[:-1])])
        sign, node = sign[new], node[new]
        like = sign[1:] == sign[:-1]
        # Whether the last row's signature goes on is only known with the next batch.
        live = np.concatenate([[tied], like]) | np.concatenate([like, [False]])
        yield pa.RecordBatch.from_arrays([pa.array(sign[:-1][live[:-1]]), pa.array(node[:-1][live[:-1]])], ["signature", "node"])
        sign, node, tied = sign[-1:], node[-1:], bool(live[-1])
    if tied:
        yield pa.RecordBatch.from_arrays([pa.array(sign), pa.array(node)], ["signature", "node"])


def _near(sign: np.ndarray, node: np.ndarray, size: np.ndarray, bits: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Pairs of nodes that connect all sets of one signature whose sketches leave room for a link.

    The first set of each signature meets the others, then the next one left does. Where
    many sets have the signature, those near the first leave with it. What they could link
    with is at most twice as far from the first, and is tied to it as well.
    """
    count = np.unique(sign, return_inverse=True, return_counts=True)
    many = count[2][count[1]] > 64
    for turn in range(PIVOTS + 1):
        if not len(sign):
            return
        first = np.concatenate([[True], sign[1:] != sign[:-1]])
        hub = np.maximum.accumulate(np.where(first, np.arange(len(sign)), 0))
        apart = np.bitwise_count(bits ^ bits[hub]).sum(axis=1, dtype=np.int64) * (100 + percent)
        near = apart <= (100 - percent) * (size + size[hub])
        reach = size + size[hub] + 2 * -(-100 * size // percent)
        tied = np.where(many, apart <= (100 - percent) * reach, near) | (turn == PIVOTS)
        tied &= ~first
        yield np.column_stack([node[tied], node[hub[tied]]])
        left = ~first & ~(many & near)
        sign, node, size, bits, many = sign[left], node[left], size[left], bits[left], many[left]


def _tie_near(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Tie sets that share a signature and may be alike, in rows sorted by signature."""
    held, full = None, None

    def out(rows: list[np.ndarray]) -> pa.RecordBatch:
        # A signature with more sets than a task holds ties all of them.
        whole = rows[0] == full if full is not None else np.zeros(len(rows[0]), bool)
        pairs = [np.column_stack([rows[1][whole], np.repeat(rows[1][whole][:1], whole.sum())])]
        pairs = np.concatenate([*pairs, *_near(*(r[~whole] for r in rows), percent)])
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(c).to_numpy() for c in ("signature", "node", "size")]
        bits = np.frombuffer(b"".join(batch.column("bits").to_pylist()), np.uint64)
        rows.append(bits.reshape(-1, BITS // 64))
        held = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
        last = np.searchsorted(held[0], held[0][-1])
        if last:
            yield out([r[:last] for r in held])
            held = [r[last:] for r in held]
        if len(held[0]) > HELD:
            full = held[0][0]
            yield out(held)
            held = [r[:1] for r in held]
    if held is not None:
        yield out(held)


def _split_wide(texts: DataFrame, members: DataFrame, work: str, width: int, percent: int) -> DataFrame:
    """``members`` (doc_id, node, family) with large families split where sketches rule links out."""
    read = texts.sparkSession.read
    members.write.parquet(f"{work}/members")
    members = read.parquet(f"{work}/members")
    members.groupBy("family").count().where(F.col("count") > WIDE).select("family").write.parquet(f"{work}/wide")
    wide = read.parquet(f"{work}/wide")
    if wide.isEmpty():
        return members
    inside = members.join(wide, "family", "left_semi")
    texts.join(inside.select("doc_id").distinct(), "doc_id", "left_semi").select("text").write.parquet(f"{work}/wide_texts")
    texts = read.parquet(f"{work}/wide_texts")
    rows = texts.mapInArrow(partial(_sign_all, width=width, percent=percent), "signature bigint, node bigint")
    rows = rows.join(inside.select("node"), "node", "left_semi").select("signature", "node")
    shared = rows.repartition("signature").sortWithinPartitions("signature", "node").mapInArrow(_shared, "signature bigint, node bigint")
    sketches = texts.mapInArrow(partial(_sketch, width=width, percent=percent), "node bigint, size bigint, bits binary")
    sketched = shared.join(sketches.dropDuplicates(["node"]), "node").select("signature", "node", "size", "bits")
    ties = sketched.repartition("signature").sortWithinPartitions("signature")
    ties = ties.mapInArrow(partial(_tie_near, percent=percent), "a bigint, b bigint")
    parts = connected_components(ties, f"{work}/parts").withColumnRenamed("root", "family")
    split = inside.drop("family").join(parts, "node").select(*members.columns)
    return members.join(wide, "family", "left_anti").select(*members.columns).union(split)


def _compare(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Links within one pair of blocks, as one edge from each linked document to the smallest it reaches."""
    table = table.sort_by("doc_id")
    ids, own = table["doc_id"].to_numpy(), table["own"].to_numpy()
    cross = table["block_a"][0].as_py() != table["block_b"][0].as_py()
    sets = [s for batch in slices(table.to_batches(), "text") for s in _sets(batch.column("text"), width)]
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    element = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(element, kind="stable")
    holder, begin = owner[order], np.concatenate([[0], np.cumsum(np.bincount(element))])
    links, at = [], np.cumsum(size) - size
    for row in range(len(sets)):
        mine = element[at[row] : at[row] + size[row]]
        count = begin[mine + 1] - begin[mine]
        stop = np.cumsum(count)
        common = np.bincount(holder[np.repeat(begin[mine] - stop + count, count) + np.arange(stop[-1])], minlength=len(sets))
        linked = 100 * common >= percent * (size + size[row] - common)
        linked[: row + 1] = False
        if cross:
            linked &= own != own[row]
        links.append(np.flatnonzero(linked))
    tied, root = contract(np.repeat(np.arange(len(sets)), [len(x) for x in links]), np.concatenate(links))
    return pa.table({"a": ids[tied], "b": ids[root]})


def similar_documents(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    Two documents link if their sets of distinct ``width``-word shingles, A-Z in lower
    case, have a Jaccard similarity of ``percent`` / 100 or more. ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document's own included. ``percent`` is 75
    or more. A shorter text
    is one shingle; null, empty and blank texts have none and link with nothing.
    Repeated rows are each returned. ``docs`` needs ``doc_id`` and ``text``; other columns
    are ignored.
    """
    if not 75 <= percent <= 100:
        raise ValueError("signatures tell sets apart from a similarity of 75 percent on")
    ship_package(spark)
    work = new_work_dir(spark, "jaccard_join")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id bigint, n_shingles bigint, band bigint, set_key bigint, set_check bigint"
    texts.mapInArrow(partial(_summaries, width=width, percent=percent), schema).write.parquet(f"{work}/summaries")
    summaries = spark.read.parquet(f"{work}/summaries")

    rows = texts.select("text").mapInArrow(partial(_sign, width=width, percent=percent), "signature bigint, node bigint")
    ties = rows.repartition("signature").sortWithinPartitions("signature").mapInArrow(_runs, "a bigint, b bigint")
    families = connected_components(ties, f"{work}/families")

    same = ["set_key", "set_check"]
    kinds = summaries.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.min("band").alias("band"))
    tagged = kinds.select(F.col("first_id").alias("doc_id"), "set_key", F.explode(F.array("band", F.col("band") + 1)).alias("tag"))
    tagged = tagged.select("doc_id", F.col("set_key").bitwiseXOR(F.shiftleft("tag", 48)).alias("node"))
    members = tagged.join(families, "node").select("doc_id", "node", F.col("root").alias("family"))
    members = _split_wide(texts, members, f"{work}/split", width, percent).select("doc_id", "family")
    dealt = deal_blocks(members, ["family"], "doc_id", BLOCK, f"{work}/blocks")
    # Texts travel, as they take half the room of their shingles. A repeated row only
    # adds a copy of its text to the block.
    members = texts.join(dealt, "doc_id").select("family", "doc_id", "own", "blocks", "text")

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, width, percent)

    links = meet_blocks(members).groupBy("family", "block_a", "block_b").applyInArrow(compare, "a bigint, b bigint")
    components = connected_components(links, f"{work}/components")

    placed = kinds.join(components, F.col("first_id") == F.col("node"), "left")
    placed = placed.select(*same, F.coalesce("root", "first_id").alias("component_id"))
    return summaries.join(placed, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
