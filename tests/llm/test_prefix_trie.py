"""The trie of conversation prefixes against one built from sets of prefixes. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from statline.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, others=()):
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(v)) for c, v in said.items()} | {c: () for c in others if c not in said}
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for prefix, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(convs) - 1) * words
    out = []
    for prefix, convs in members.items():
        ends = hashlib.sha256(",".join(str(c) for c in sorted(convs) if said[c] == prefix).encode()).hexdigest()
        parent = min(members[prefix[:-1]]) if prefix else None
        out.append((min(convs), len(prefix), parent, len(convs), children[prefix], leaves[prefix], saved[prefix], ends))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [1, 3, 10_000])
def test_nodes_equal_a_trie_of_sets(spark, block):
    rng = random.Random(8)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 5)):
            rows.append((conv, turn, rng.choice(["user", "user", None]), rng.choice(["yes", "oh well yes", ""])))
    for conv in range(60, 90):  # many equal ones, and ids of several digits
        rows += [(conv * 7919, 0, "user", "same start"), (conv * 7919, 1, "assistant", "same answer here")]
    rows += [(3, None, "system", "comes first"), (4, 1, "user", "tie"), (4, 1, "user", "tie"), (None, 0, "user", "nobody's")]
    rows += [(5000, i, "user", f"a very long talk {i}") for i in range(700)]
    others = [(1,), (6000,), (None,)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block)
    try:
        found = prefix_trie.summarised(turns, spark.createDataFrame(others, "conv_id long")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    # ties in the turn number are ordered by a hash here, by text there; the made-up ties are equal turns
    assert sorted((tuple(r) for r in found), key=repr) == plain_trie([r for r in rows if r[:2] != (None, 0)], [1, 6000])


def test_no_conversations_and_one_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.summarised(none).count() == 0
    root = prefix_trie.summarised(none, spark.createDataFrame([(7,), (9,)], "conv_id long")).collect()
    assert [tuple(r) for r in root] == [(7, 0, None, 2, 0, 1, 0, hashlib.sha256(b"7,9").hexdigest())]


def test_range_minimum_finds_both_ends():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 6, 37)
    table = prefix_trie.RangeMinimum(values)
    for at in range(38):
        for floor in range(7):
            right = next((k for k in range(at, 37) if values[k] < floor), 37)
            left = next((k + 1 for k in range(at - 1, -1, -1) if values[k] < floor), 0)
            assert table.extend_right(np.array([at]), np.array([floor]))[0] == right
            assert table.extend_left(np.array([at]), np.array([floor]))[0] == left
    for a in range(37):
        assert (table.least(np.full(37 - a, a), np.arange(a, 37) + 1) == np.minimum.accumulate(values[a:])).all()
