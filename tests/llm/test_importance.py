import hashlib
import math
import re
import zlib
from collections import Counter

from geofleet.llm import importance
from tests.llm.rows import lower, prose, table

TARGET = [prose(3, 40), "Light under the window.", None, ""]


def runs(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(run):
    return zlib.crc32(run.encode()) % 10000


def test_weights_and_ranks_equal_plain_sums(spark):
    docs = table(spark, repeat=True)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    corpus = [(r.doc_id, r.text) for r in docs.collect()]
    s = Counter(bucket(x) for _, t in corpus for x in runs(t)[1])
    t = Counter(bucket(x) for text in TARGET for x in runs(text)[1])
    size, other = sum(s.values()), sum(t.values())
    expected = []
    for doc_id, text in corpus:
        words, found = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (size + 10000) / ((s[b] + 1) * (other + 10000)))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((doc_id, len(words), len(found), weight, score))
    able = sorted((e for e in expected if e[1] >= 20), key=lambda e: (-e[4], e[0]))
    rank = {e[0]: i + 1 for i, e in enumerate(able[: 20 * len(able) // 100])}
    out = importance.draw_documents(spark, importance.importance_weights(spark, docs, target), percent=20).collect()
    assert len(rank) > 5
    assert sorted(tuple(r) for r in out if r["rank"]) == sorted((*e, rank[e[0]]) for e in expected if e[0] in rank)
    assert sorted(tuple(r)[:5] for r in out) == sorted(expected)


def test_empty_tables_and_missing_ids(spark):
    none = table(spark).limit(0)
    assert importance.draw_documents(spark, importance.importance_weights(spark, none, none)).count() == 0
    docs = spark.createDataFrame([(None, prose(1, 30)), (None, None), (4, "one two")], "doc_id bigint, text string")
    out = importance.draw_documents(spark, importance.importance_weights(spark, docs, none), percent=100).collect()
    assert [(r.doc_id, r.n_features) for r in out if r["rank"]] == [(None, 87)] and len(out) == 3


def test_checksums_of_long_words():
    import pyarrow as pa

    text = f"{'x' * 300} {'é' * 90} ab " + "y" * 64 + " " + "z" * 65
    rows, found, count = importance.run_buckets(pa.array(["q", text, None]), 10000)
    assert sorted(found[rows == 1]) == sorted(map(bucket, runs(text)[1])) and count.tolist() == [1, 5, 0]
