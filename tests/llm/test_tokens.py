import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from geofleet.llm import packing, pieces, tokens, training_order
from tests.llm.rows import table, texts


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(file):
    tokenizer = Tokenizer.from_file(file)
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts().items()}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as f:
        content = f.read()
    tokenizer = Tokenizer.from_file(path)
    ids, counts = tokens.encode(pa.array(texts().values()), name, content)
    assert ids.tolist() == [i for t in texts().values() for i in tokenizer.encode(t or "", add_special_tokens=False).ids]
    assert len(counts) == len(texts())
    assert len(tokens.encode(pa.array([], pa.string()), name, content)[0]) == 0


def test_packing_holds_every_id_once(spark, file, expected):
    out = packing.pack_documents(spark, table(spark), file, size=256).toPandas()
    found, sequences = defaultdict(list), defaultdict(list)
    for row in out.sort_values(["doc_id", "start"]).itertuples():
        assert row.start == len(found[row.doc_id]) and row.doc_tokens == len(expected[row.doc_id])
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert found == expected
    for row in out.sort_values(["sequence_id", "offset"]).itertuples():
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    assert all(sum(s) <= 256 and sum(s) & (sum(s) - 1) == 0 for s in sequences.values())
    assert packing.pack_documents(spark, table(spark).limit(0), file).count() == 0


def test_packing_carries_missing_ids(spark, file):
    docs = spark.createDataFrame([(1, "one"), (None, "two words"), (None, "three")], "doc_id long, text string")
    out = packing.pack_documents(spark, docs, file, size=2).where("start = 0").collect()
    assert sorted(r.doc_id or 0 for r in out) == [0, 0, 1]


def test_hilbert_neighbours_are_one_step_apart():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = np.argsort(packing.hilbert_key(grid, bits=3))
    assert (np.abs(np.diff(grid[order], axis=0)).sum(1) == 1).all()


def test_training_order_round_trip(spark, scratch, file, expected):
    table(spark).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    places = training_order.write_training_order(spark, docs, file, folder=scratch, key=5, size=128, per_shard=20).toPandas()
    places = places.sort_values("slot")
    assert places.slot.tolist() == list(range(len(places))) and sorted(places.sequence) == places.slot.tolist()
    records = np.array(list(training_order.read_records(scratch, 0, len(places), 128, 20)))
    stream = records[np.argsort(places.sequence.values)].ravel()[: places.length.sum()].tolist()
    assert stream == [i for r in docs.select("doc_id").collect() for i in expected[r.doc_id]]
    assert [zlib.crc32(r[:n].tobytes()) for r, n in zip(records, places.length)] == places.ids_crc32.tolist()
    again = list(training_order.read_records(scratch, 33, 5, 128, 20))
    assert (np.array(again) == records[33:38]).all()
    assert training_order.write_training_order(spark, docs.limit(0), file).count() == 0


@pytest.mark.parametrize("count", [1, 2, 5, 1000, 4097])
def test_permutation(count):
    out = training_order.permute(np.arange(count), count, 3)
    assert sorted(out) == list(range(count))
    assert (training_order.permute(out, count, 3, back=True) == np.arange(count)).all()


def test_pieces_equal_the_library_and_decode(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_texts(spark, table(spark), path, chunk_chars=300)
    ids, back = defaultdict(list), defaultdict(list)
    for row in encoded.orderBy("doc_id", "chunk").collect():
        ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    for row in pieces.decode_ids(spark, encoded, path).orderBy("doc_id", "chunk").collect():
        back[row.doc_id].append(row.text)
    assert ids == {i: model.encode(t or "") for i, t in texts().items()}
    assert {i: "".join(t) for i, t in back.items()} == {i: t or "" for i, t in texts().items()}
    assert max(len(t) for t in back.values()) > 50


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_scan_equals_the_library(spark, scratch, byte_fallback):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    # A unigram model made up for the test: the pieces of a public file with invented scores.
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        spec = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    spec.trainer_spec.model_type = spec.trainer_spec.UNIGRAM
    spec.trainer_spec.byte_fallback = byte_fallback
    draw = np.random.default_rng(4)
    for piece in spec.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -8 - draw.random() * 4
        elif piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.UNUSED
    path = f"{scratch}/unigram.model"
    with open(path, "wb") as f:
        f.write(spec.SerializeToString())
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    unknown = "\U00013000"
    rows = {
        1: "".join(draw.choice(list("etaoinshrdlu"), 1500)), 2: "Some words  and a word again. " * 40, 3: unknown * 230 + "end",
        4: f"ab{unknown}{unknown}" * 90, 5: "short", 6: "", 7: None, 8: "a" * 101,
    }
    docs = spark.createDataFrame([*rows.items(), (8, rows[8])], "doc_id long, text string")
    encoded = pieces.encode_texts(spark, docs, path, chunk_chars=50)
    found = defaultdict(list)
    for row in encoded.where("doc_id < 8").orderBy("doc_id", "chunk").collect():
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert found == {i: model.encode(t or "") for i, t in rows.items() if i < 8}
    twice = encoded.where("doc_id = 8").collect()
    assert sum(len(r.ids) // 4 for r in twice) == 2 * len(model.encode(rows[8]))
    if byte_fallback:
        back = defaultdict(str)
        for row in pieces.decode_ids(spark, encoded.where("doc_id < 8"), path).orderBy("doc_id", "chunk").collect():
            back[row.doc_id] += row.text
        assert back == {i: t or "" for i, t in rows.items() if i < 8}
