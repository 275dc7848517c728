import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from geofleet.llm import jaccard_join, license_scan, line_runs, passage_classifier, quality_rules
from tests.llm.rows import edited, lower, prose, table, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_rule_counts_against_plain_python(spark):
    out = quality_rules.apply_rules(table(spark)).select("doc_id", "quality.*", "score").toPandas().set_index("doc_id")
    for i, text in texts().items():
        words, windows = WORD.findall(text or ""), defaultdict(list)
        for at in range(len(words) - 2):
            windows[tuple(words[at : at + 3])].append(at)
        repeated = {at + k for places in windows.values() if len(places) > 1 for at in places for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = out.loc[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "") and row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (row.kept and row.base_failed)
    assert out.kept.sum() > 20 and (out.score == "own").all()
    # Made-up junk: symbols after every word, and no common words.
    junk = spark.createDataFrame([(1, " ".join(f"w{i}***" for i in range(80)))], "doc_id int, text string")
    assert not quality_rules.apply_rules(junk).first()["quality"]["kept"]


def test_stop_words_are_asked_of_listed_languages_only(spark):
    """Made-up texts of words in no order."""

    def text(words: str) -> str:
        return " ".join(f"{word}{i}" for i in range(12) for word in words.split())

    russian, greek, finnish = text("река и свет под старым мостом"), text("το ποτάμι και φως κάτω από"), text("joki valo vanha silta talvi metsä")
    rows = [(1, russian, None), (2, greek, "el"), (3, finnish, "fi-FI"), (4, finnish, "en"), (5, finnish, None), (6, russian, "en")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    kept = quality_rules.apply_rules(docs).where("quality.kept").select("doc_id").collect()
    assert {r.doc_id for r in kept} == {1, 2, 3, 6}
    kept = quality_rules.apply_rules(docs.drop("lang")).where("quality.kept").select("doc_id").collect()
    assert {r.doc_id for r in kept} == {1, 2, 6}


@pytest.mark.parametrize("batches", [1, 5])
def test_shared_lines(spark, batches):
    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text in texts().items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    last = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    docs = table(spark)
    out = line_runs.drop_shared_lines(spark, docs, batches=batches)
    assert set(docs.columns) < set(out.columns)
    dropped = 0
    for row in out.collect():
        lines = (texts()[row.doc_id] or "").split("\n")
        stay = [line for line in lines if last.get(key(line), row.doc_id) == row.doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(stay), len(lines), len(lines) - len(stay))
        dropped += row.n_dropped
    assert dropped > 10
    assert line_runs.drop_shared_lines(spark, docs.limit(0)).count() == 0


def test_texts_under_one_id_lose_their_own_lines_only(spark):
    shared, other = "A line that many documents of the test share", "A line of one text only, long enough to count"
    rows = [(i, f"{shared}\nend") for i in range(2, 8)] + [(1, f"{other}\n{other}"), (1, shared), (None, shared)]
    out = line_runs.drop_shared_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(i, "end") for i in range(2, 7)] + [(7, f"{shared}\nend"), (1, f"{other}\n{other}"), (1, ""), (None, shared)]
    assert sorted(((r.doc_id, r.text) for r in out.collect()), key=str) == sorted(expected, key=str)


def test_batches_lose_lines_of_earlier_ones(spark, scratch):
    seen, index = set(), f"{scratch}/index"
    draw = np.random.default_rng(2)
    for batch in range(6):
        rows = {10 * batch + i: [f"This is line number {n} of a made-up collection" for n in draw.integers(0, 60, 8)] + ["end"] for i in range(4)}
        docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in rows.items()], "doc_id long, text string")
        out = line_runs.drop_known_lines(spark, docs, index)
        assert {r.doc_id: r.text for r in out.collect()} == {i: "\n".join(x for x in lines if x not in seen) for i, lines in rows.items()}
        seen |= {line for lines in rows.values() for line in lines} - {"end"}
    assert line_runs.LineRuns(spark, index).runs().count() == len(seen)


def test_runs_are_merged_by_level(spark, scratch):
    runs = line_runs.LineRuns(spark, scratch, fan_out=2)
    for i in range(5):
        batch = spark.createDataFrame([(i, 0, 1, 1), (i, 1, 1, 1), (i, 2, i, 9)], "doc_id long, line int, hash_a long, hash_b long")
        runs.add(batch)
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {tuple(r) for r in runs.entries().where("hash_b = 1").collect()} == {(1, 1, 5, 4)}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_similar_documents_against_all_pairs(spark, width, percent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 5)  # several blocks in a family
    monkeypatch.setattr(jaccard_join, "WIDE", 5)  # and families that are split
    sets = {}
    for i, text in texts().items():
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(len(words) - width + 1, 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:  # labels travel one link a round
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if sets[a] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    out = jaccard_join.similar_documents(spark, table(spark, repeat=True), width, percent).collect()
    assert len(out) == len(sets) + 3
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == {i: (len(sets[i]), root[i]) for i in sets}
    assert max(Counter(root.values()).values()) > 10
    assert jaccard_join.similar_documents(spark, table(spark).limit(0)).count() == 0


@pytest.mark.parametrize("held", [1 << 16, 8])
def test_a_common_passage_does_not_chain_families(spark, monkeypatch, held):
    monkeypatch.setattr(jaccard_join, "WIDE", 10)
    monkeypatch.setattr(jaccard_join, "HELD", held)
    dealt = []
    deal = jaccard_join.deal_blocks

    def watch(members, *args):
        dealt.append(max(r["count"] for r in members.groupBy("family").count().collect()))
        return deal(members, *args)

    monkeypatch.setattr(jaccard_join, "deal_blocks", watch)
    passage = " ".join(f"shared{k}" for k in range(40))
    rows = []
    for i in range(0, 120, 2):
        own = " ".join(f"w{i}x{k}" for k in range(70))
        rows += [(i, f"{passage} {own}"), (i + 1, f"{passage} {own} end")]
    out = jaccard_join.similar_documents(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in out} == {i: i - i % 2 for i in range(120)}
    assert held == 8 or dealt == [2]


@pytest.mark.parametrize("size", [10, 40, 300])
def test_sets_at_the_threshold_share_a_signature(size):
    draw = np.random.default_rng(size)
    for _ in range(200):
        a = np.unique(draw.integers(0, 2**64, size, dtype=np.uint64))
        out = draw.integers(0, size // 10 + 1)
        b = np.unique(np.concatenate([draw.permutation(a)[out:], draw.integers(0, 2**64, size // 10 - out, dtype=np.uint64)]))
        common = len(np.intersect1d(a, b))
        if 100 * common >= 80 * (len(a) + len(b) - common) and common < max(len(a), len(b)):
            assert len(np.intersect1d(jaccard_join.signatures(a, 80)[0], jaccard_join.signatures(b, 80)[0]))


def test_notices(spark):
    cases = {
        1: ("All Rights\nReserved. Licensed under CC-BY, all rights reserved", ["cc-by", "reserved"], 3, 0, 7),
        2: ("Relaesed under the MIT License.", ["mit"], 0, None, None),
        3: ("licensed under teh apache licence", ["apache"], 0, None, None),
        4: ("call rights reserved", ["reserved"], 0, None, None),
        5: ("the mit license of under", [], 0, None, None),
        6: ("cc", [], 0, None, None),
        7: ("by GNU General Public License", ["gpl"], 1, 2, 2),
        8: (None, [], 0, None, None),
        9: ("é" * 3000 + " " + "GENERAL public-license", ["gpl"], 1, 1, 1),
        10: ("Released under the MPL license", [], 0, None, None),
        11: ("released undr the MIT licence", ["mit"], 0, None, None),
    }
    docs = spark.createDataFrame([(i, c[0]) for i, c in cases.items()], "doc_id int, text string").coalesce(1)
    for row in license_scan.scan_notices(spark, docs).collect():
        text, labels, n_base, first, last = cases[row.doc_id]
        assert sorted({m.label for m in row.matches}) == labels, row
        assert (row.n_base, row.first_word, row.last_word) == (n_base, first, last)
        assert row.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def test_every_misspelt_notice_is_found(spark):
    """A made-up text that repeats a notice with and without its error, and a long one."""
    texts = ["all rights reservd all rights reserved", "all rights reservd " * 20_000]
    out = license_scan.scan_notices(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    spans = {r.doc_id: [(m.first_word, m.errors) for m in r.matches if not m.exact] for r in out.collect()}
    assert spans == {0: [(0, 1), (3, 0)], 1: [(3 * i, 1) for i in range(20_000)]}


def test_classifier_on_held_out_documents(spark):
    """Made-up junk: a passage of signs in some part of a good text."""
    rows = []
    for i in range(300):
        text = prose(i, 150 + i)
        if i % 3 == 0:
            text += "\n" + " ".join(f"{w}$$$" for w in edited(prose(i + 1, 90), i, 5).split())
        rows.append((i, text, int(i % 3 > 0), "own"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int, score string")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", F.col("truth").alias("label"))
    model = passage_classifier.train(spark, docs, labels)
    out = passage_classifier.score(spark, docs.where("doc_id % 2 = 1"), model, keep=docs.columns).toPandas()
    assert ((out.score >= 0.5) == (out.truth == 1)).mean() > 0.97
    odd = passage_classifier.score(spark, table(spark), model).toPandas()
    assert len(odd) == len(texts()) and odd.score.between(0, 1).all()
    assert passage_classifier.score(spark, docs.limit(0), passage_classifier.train(spark, docs, labels.limit(0))).count() == 0
