"""Packing against the tokenizers library, exact round trips and the smallest possible number of sequences."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import tokenizers

from statline.llm import packing


def test_packed_sequences_hold_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["river", "Über", "don't", "\n\n", "x1", "語語"]) for _ in range(rng.randint(0, 90))) for _ in range(60)]
    texts += [None, "", "word " * 700, "<|endoftext|> a", texts[0]]
    rows = [(i % 62, t, 9) for i, t in enumerate(texts)]  # some ids stand for several documents
    docs = spark.createDataFrame(rows, "doc_id int, text string, length int").repartition(3)
    packed = packing.pack(packing.token_pieces(docs, path, 128), 128)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes() for t in texts]

    pieces = packed.collect()
    filled = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    assert all(bytes(r.ids) == filled[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] for r in pieces)
    assert sum(map(len, filled.values())) == sum(map(len, expected)) and max(map(len, filled.values())) <= 4 * 128
    assert set(filled) == set(range(len(filled)))
    short = [bytes(r.ids) for r in pieces if r.start == 0]
    assert Counter(e[: 4 * ((len(e) // 4 - 1) % 128 + 1)] for e in expected) == Counter(short)
    long = sorted((r.piece, r.start, r.length, bytes(r.ids)) for r in pieces if r.doc_id == 0 and r.piece or r.start)
    assert all(size == 128 for _, _, size, _ in long)


def test_long_texts_are_encoded_in_slices(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        encoding = packing._encoding(file.read())
    text = "one  two\n three 'll do <|endoftext|> it's 12 34 é　ü " * 30
    whole = packing.encode(text, encoding).tolist()
    monkeypatch.setattr(packing, "SLICE_CHARS", 7)
    assert packing.encode(text, encoding).tolist() == whole
    assert whole == tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_plans_lay_out_documents_without_gaps_or_waste():
    rng = np.random.default_rng(2)
    for _ in range(60):
        capacity = int(rng.integers(1, 80))
        lengths = np.sort(rng.integers(1, capacity + 1, rng.integers(0, 400)))
        counts = np.bincount(lengths, minlength=capacity + 1)
        plan = packing.best_plan(counts)
        sequence, offset = plan.places(lengths, np.concatenate([np.arange(n) for n in counts]))
        rows = sorted(zip(sequence.tolist(), offset.tolist(), lengths.tolist(), strict=True))
        ends = {}
        for number, start, length in rows:
            assert start == ends.get(number, 0)
            ends[number] = start + length
        assert len(ends) == plan.sequences and max(ends.values(), default=0) <= capacity
        assert plan.sequences <= 1.25 * max(-(-lengths.sum() // capacity), (2 * lengths > capacity).sum()) + 1


def test_an_empty_table_and_one_crowded_length(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 7)
    schema = "doc_id long, length long, offset string"
    assert packing.pack(spark.createDataFrame([], schema), 10).count() == 0
    rows = packing.pack(spark.createDataFrame([(i, 5, "old") for i in range(101)], schema), 10).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 101 and len({r.sequence_id for r in rows}) == 51
