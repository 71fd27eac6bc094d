"""Sequence packing: an exact round trip, full sequences and steady shares."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm.packing import Encoder, pack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


def token_ids(tokenizer, text) -> np.ndarray:
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def test_encoder_agrees_with_the_tokenizer(tokenizer, monkeypatch):
    with open(VOCABULARY, encoding="utf-8") as file:
        encode = Encoder(file.read())
    monkeypatch.setattr("salesmart.llm.packing.PART_CHARS", 5)
    for text in ["", " ", "it's  late \n\n x", "a <|endoftext|> b", "!\x1c! \x1f", "naïve 漢字 ٣½", "x" * 50, "word  " * 40]:
        assert encode(text) == token_ids(tokenizer, text)[:-1].tobytes(), text
    assert encode(" " * 1_000_000) == token_ids(tokenizer, " " * 1_000_000)[:-1].tobytes()


def test_every_token_has_one_place(docs, tokenizer):
    rows = pack(docs.repartition(3), sequence=64, quantum=16).collect()
    wanted = Counter(int(i) for d in docs.collect() for i in token_ids(tokenizer, d["text"]))
    texts = {}
    for d in docs.collect():
        texts.setdefault(d["doc_id"], token_ids(tokenizer, d["text"]))
    found = Counter()
    for r in rows:
        piece = texts[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert zlib.crc32(piece.tobytes()) == r["ids_crc32"] and r["doc_tokens"] == len(texts[r["doc_id"]])
        found.update(piece.tolist())
    assert found == wanted
    fill = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == fill.get(r["sequence_id"], 0)
        fill[r["sequence_id"]] = r["offset"] + r["length"]
    assert sorted(fill) == list(range(len(fill)))
    assert {n for s, n in fill.items() if s < len(fill) - 1} == {64}


def test_shares_hold_over_every_stretch(spark):
    tokens = {"a": 6000, "b": 3000, None: 1000}
    rows = [(i, "x " * 49, s) for s, n in tokens.items() for i in range(n // 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    docs = docs.withColumn("doc_id", docs.doc_id * 3 + (docs.source == "a").cast("int") + 2 * docs.source.isNull().cast("int"))
    names = {r[0]: r[1] for r in docs.select("doc_id", "source").distinct().collect()}
    size = {s: sum(r["length"] for r in pack(docs.where(docs.source.eqNullSafe(s))).collect()) for s in tokens}
    seen, total, quantum = Counter(), sum(size.values()), 32
    rows = pack(docs, sequence=256, quantum=quantum).collect()
    for n in range(total // 256 - 4):  # the last sequences hold the unfinished quanta
        seen.update({s: 0 for s in tokens})
        for r in rows:
            if r["sequence_id"] == n:
                seen[names[r["doc_id"]]] += r["length"]
        for s in tokens:
            assert abs(seen[s] - (n + 1) * 256 * size[s] / total) <= 4 * quantum, (n, s)


def test_targets_and_empty_table(spark, docs, no_docs):
    rows = [(i, "x " * 99, s) for s in "ab" for i in range(40)]
    even = spark.createDataFrame([(i + 100 * (s == "b"), t, s) for i, t, s in rows], "doc_id long, text string, source string")
    targets = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    first = [r for r in pack(even.coalesce(1), targets=targets, sequence=256, quantum=32).collect() if r["sequence_id"] < 8]
    assert abs(sum(r["length"] for r in first if r["doc_id"] < 100) / sum(r["length"] for r in first) - 0.75) < 0.05
    assert pack(no_docs).count() == 0
    with pytest.raises(ValueError):
        pack(docs, sequence=100, quantum=64)
