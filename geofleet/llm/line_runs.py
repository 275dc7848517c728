"""Drop lines that many documents share, using levelled sorted runs of line hashes.

Documents arrive in batches. Each batch's lines are reduced to one entry per
line hash (how many documents hold it, and the largest of their ids) and stored
as a sorted run. When a level has enough runs they are merged into one run of
the next level, so an index of any age has few runs. Lines are then joined
against the runs, and those that an entry rules out leave their document.

The list of runs is stored with them. A corpus that grows can therefore keep its index:
each new batch is anti-joined with the runs and adds only what they lack, and no earlier
document is read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.llm.columns import bind
from geofleet.sources.tables import new_work_dir, newest_version, read_version, write_version

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLANKS = " \t\n\x0b\x0c\r"
_HASH = ["hash_a", "hash_b"]


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, text_hash, line, hash_a, hash_b) of every line whose key has ``min_chars`` code points or more.

    A key is the line without blanks at its ends, with A-Z in lower case. Two
    64-bit hashes stand for it. ``text_hash`` tells apart different texts under one id.
    """
    lowered = F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER)
    lines = docs.select("doc_id", _text_hash().alias("text_hash"), F.posexplode(F.split(lowered, "\n", -1)).alias("line", "key"))
    key = F.btrim("key", F.lit(_BLANKS))
    keyed = lines.select("doc_id", "text_hash", "line", key.alias("key")).where(F.length("key") >= min_chars)
    return keyed.select(
        "doc_id", "text_hash", "line", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(7), "key").alias("hash_b")
    )


class LineRuns:
    """Stored runs of ``(hash_a, hash_b, docs, last_doc)`` by level, each sorted by hash.

    A folder that holds committed runs is opened as of its last commit.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_out: int = 4):
        self.spark, self.folder, self.fan_out = spark, folder, fan_out
        self.levels: list[list[str]] = []
        if newest_version(spark, f"{folder}/list") is not None:
            for row in read_version(spark, f"{folder}/list").orderBy("level", "place").collect():
                self.levels += [[] for _ in range(row["level"] + 1 - len(self.levels))]
                self.levels[row["level"]].append(row["path"])

    def commit(self) -> None:
        """Store the list of runs: a few rows, as every level holds fewer runs than ``fan_out``."""
        rows = [(level, place, path) for level, paths in enumerate(self.levels) for place, path in enumerate(paths)]
        write_version(self.spark.createDataFrame(rows, "level int, place int, path string").coalesce(1), f"{self.folder}/list")

    def add(self, lines: DataFrame) -> None:
        """Store one batch of documents' lines as a run, then merge levels that are full.

        A document's lines must come in one batch.
        """
        once = lines.groupBy(*_HASH, "doc_id").agg(F.lit(1).alias("docs"))
        entries = once.select(*_HASH, "docs", F.col("doc_id").alias("last_doc"))
        self._store(entries, 0)
        level = 0
        while len(self.levels[level]) >= self.fan_out:
            full = self.levels[level]
            self._store(self.spark.read.parquet(*full), level + 1)
            self.levels[level] = []
            level += 1

    def _store(self, entries: DataFrame, level: int) -> None:
        path = f"{self.folder}/level{level}/{uuid.uuid4().hex}"
        self._merge(entries).sortWithinPartitions(*_HASH).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    @staticmethod
    def _merge(entries: DataFrame) -> DataFrame:
        return entries.groupBy(*_HASH).agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def entries(self) -> DataFrame:
        """One entry per line hash over all runs."""
        return self._merge(self.runs())

    def runs(self) -> DataFrame:
        """The entries of all runs; a line may have one in each."""
        paths = [path for level in self.levels for path in level]
        return self.spark.read.schema("hash_a bigint, hash_b bigint, docs bigint, last_doc bigint").parquet(*paths) if paths else self._none()

    def _none(self) -> DataFrame:
        return self.spark.createDataFrame([], "hash_a bigint, hash_b bigint, docs bigint, last_doc bigint")


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the lines (doc_id, text_hash, line) of ``gone``, with ``n_lines`` and ``n_dropped``."""
    per_text = gone.groupBy("doc_id", F.col("text_hash").alias("_hash")).agg(F.collect_set("line").alias("_gone"))
    lines_of = F.split(F.coalesce("text", F.lit("")), "\n", -1)

    def cut(all_lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_gone"))
        return F.array_join(F.transform(stay, lambda i: F.get(all_lines, i)), "\n")

    joined = docs.drop("n_lines", "n_dropped").withColumn("_hash", _text_hash()).join(per_text, ["doc_id", "_hash"], "left")
    others = [F.col(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return joined.select(
        *others,
        F.when(F.col("_gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(bind(lines_of, cut)).alias("text"),
        F.size(lines_of).cast("long").alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_shared_lines(
    spark: SparkSession, docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4
) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` documents or more share.

    Such a line stays only in the largest ``doc_id`` that holds it, there as often
    as it occurs. Shorter lines always stay. Whether a line is shared, and where it
    stays, is known only once every batch is in the runs, so the lines are joined
    after the last one; only those that must go are gathered, never those that stay.

    The result has the columns of ``docs``, with the remaining lines in ``text``, and
    ``n_lines`` (before dropping) and ``n_dropped``, which replace columns of that
    name. A null or empty text is one empty line. Rows that repeat a ``doc_id`` count
    as one document, but each loses only lines of its own. Rows without an id keep all
    lines. An empty table gives an empty result.
    """
    work = new_work_dir(spark, "line_runs")
    line_hashes(docs, min_chars).write.parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")
    runs = LineRuns(spark, f"{work}/runs")
    for batch in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    runs.entries().where(F.col("docs") >= min_docs).drop("docs").write.parquet(f"{work}/shared")
    shared = spark.read.parquet(f"{work}/shared")
    gone = lines.join(shared, _HASH).where(F.col("doc_id") != F.col("last_doc"))
    return _without(docs, gone)


def drop_known_lines(spark: SparkSession, docs: DataFrame, index: str, min_chars: int = 40) -> DataFrame:
    """A new batch of documents without the lines that earlier batches hold, which then joins the index.

    ``index`` is the folder of the stored runs; it is made with the first batch. Lines of
    fewer than ``min_chars`` code points always stay, and so do those that only documents
    of this batch share. The result is as of ``drop_shared_lines``. It is stored before the
    index takes the batch, so a call that stops on the way can be repeated.
    """
    work = new_work_dir(spark, "known_lines")
    line_hashes(docs, min_chars).write.parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")
    runs = LineRuns(spark, index)
    known = runs.runs().select(*_HASH)
    _without(docs, lines.join(known, _HASH, "left_semi")).write.parquet(f"{work}/documents")
    runs.add(lines.join(known, _HASH, "left_anti"))
    runs.commit()
    return spark.read.parquet(f"{work}/documents")
