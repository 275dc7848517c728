import math
import random

import numpy as np
import pytest

from geofleet.llm import word_languages as W

# Made-up vocabularies of two languages.
NORTH = "hav fjell skog vind snø bølge hytte ski natt himmel".split()
SOUTH = "mare sole terra vento piazza luna strada notte cielo pane".split()


def sentence(vocabulary, seed, words=30):
    draw = random.Random(seed)
    return " ".join(draw.choice(vocabulary) for _ in range(words))


@pytest.fixture(scope="module")
def model():
    texts = [sentence(v, i) for i in range(20) for v in (NORTH, SOUTH)]
    return W.fit(texts, ["no", "it"] * 20)


def test_probabilities_equal_all_paths():
    draw = np.random.default_rng(2)
    evidence, after = draw.normal(size=(7, 3)) * 3, draw.normal(size=(3, 3))
    opens = np.array([True, False, False, True, False, False, False])
    forward, backward = W.forward_backward(evidence, after, opens)
    found = forward * backward
    found /= found.sum(axis=1, keepdims=True)
    expected = np.zeros((7, 3))
    for path in np.ndindex(*[3] * 7):
        score = sum(evidence[i, k] + (0 if opens[i] else after[path[i - 1], k]) for i, k in enumerate(path))
        expected[range(7), path] += math.exp(score)
    assert np.allclose(found, expected / expected.sum(axis=1, keepdims=True))


def test_spans_of_switching_texts(spark, model):
    long = f"{sentence(NORTH, 70, 400)}\n{sentence(SOUTH, 71, 5000)}"
    rows = [(1, long), (2, "Hytte, natt: fjell 5 skog! luna strada SOLE terra piazza"), (3, None), (4, ""), (5, "123 -- 4"), (6, "—"), (None, "mare sole"), (1, long)]
    docs = spark.createDataFrame([("own", i, t, "de", 7.0) for i, t in rows], "spans string, doc_id bigint, text string, lang string, score double")
    out = [r.asDict(recursive=True) for r in W.label_languages(spark, docs, model).collect()]
    found = {r["doc_id"]: r for r in out}
    assert len(out) == 8
    assert found[1]["lang_pred"] == "it" and found[1]["score"] == pytest.approx(5000 / 5400, abs=0.01)
    assert [(s["lang"], s["first_word"], s["n_words"]) for s in found[1]["spans"]] == [("no", 0, 400), ("it", 400, 5000)]
    assert [(s["lang"], s["n_words"]) for s in found[2]["spans"]] == [("no", 4), ("it", 5)]
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (3, 4, 5, 6))
    assert found[None]["lang_pred"] == "it"
    assert W.label_languages(spark, docs.limit(0), model).count() == 0


def test_sample_and_held_out_accuracy(spark):
    rows = [(i, sentence(NORTH if i % 4 else SOUTH, i, 40), "no" if i % 4 else "it") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "no"), (901, "luna", None), (902, "77", "xx")], "doc_id bigint, text string, lang string")
    texts, langs = W.training_sample(docs.where("doc_id >= 60"), per_language=20, chars=100)
    assert sorted(langs) == ["it"] * 20 + ["no"] * 20 and max(map(len, texts)) == 100
    out = W.label_languages(spark, docs.where("doc_id < 60"), W.fit(texts, langs)).collect()
    assert {r.doc_id: r.lang_pred for r in out} == {i: lang for i, _, lang in rows[:60]}
    nothing = W.fit(*W.training_sample(docs.limit(0)))
    assert {r.lang_pred for r in W.label_languages(spark, docs, nothing).collect()} == {"und"}
