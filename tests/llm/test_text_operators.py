"""Text operators against brute-force versions and exact round trips, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import tokenizers
import xxhash

from statline.llm import chat, decontaminate, line_dedup, quality, quality_rules, repeats, simhash, toxicity, warc, word_bpe
from statline.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, digest string"
WORDS = [a + b + c for a in "bdgkl" for b in "aeiou" for c in ("n", "st", "rm", "ß", "ck")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    passage = prose(rng, 60)
    rows = [(i, prose(rng, rng.randint(1, 150))) for i in range(30)]
    rows += [(30 + i, f"{prose(rng, 20)}\n{passage}\n{prose(rng, 20)}") for i in range(6)]
    rows += [(40, None), (41, ""), (42, " \n\t"), (None, passage), (None, None), (43, "ha " * 300), (44, "x" * 5000)]
    rows += [rows[0], (50, rows[1][1]), (1, "another text under a used id")]  # repeated row, copy, repeated id
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if (i or 0) % 3 else None, None, None, 1.0, "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeat_removal_equals_brute_force(docs, texts):
    bodies = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[k : k + 200] for _, b in bodies for k in range(len(b) - 199))
    expected = []
    for i, body in bodies:
        marked = bytearray(len(body))
        for k in range(len(body) - 199):
            if seen[body[k : k + 200]] > 1:
                marked[k : k + 200] = b"\1" * 200
        runs = len(re.findall(b"\1+", marked))
        expected.append((i, len(body), sum(marked), runs, bytes(c for c, m in zip(body, marked, strict=True) if not m)))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()]
    assert Counter(got) == Counter(expected)
    assert any(r[2] for r in expected)


def test_maximal_repeats_list_every_occurrence():
    after = sorted([b"a" * 200, b"a" * 199 + b"b", b"a" * 150 + b"c" * 50])
    found = list(repeats.maximal_repeats(after, [b"q" * 100, b"q" * 100, b"q" * 90]))
    assert found == [(199, [(0, 100), (1, 100)]), (150, [(2, 90), (0, 100), (1, 100)])]


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs, texts):
    rows = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in rows) == Counter((i, brute_fingerprint(t)) for i, t in texts)
    groups = defaultdict(set)
    for r in rows:
        groups[r.cluster].add(r.fingerprint % 2**64)
    for a, one in groups.items():
        for b, other in groups.items():
            assert a == b or all((x ^ y).bit_count() > 3 for x in one for y in other)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_links_join_clusters_across_tiles():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 300, dtype=np.uint64)
    prints = np.unique(np.concatenate([centres ^ np.uint64(1 << int(b)) for b in rng.integers(0, 64, 12)] + [centres]))
    left, right = simhash.links(prints, 3)
    tops = np.arange(len(prints))
    for x, y in zip(left, right, strict=True):
        tops[x] = y
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    assert len(left) == len(prints) - 300
    assert (tops[:, None] == tops[None, :])[near].all()


def test_crowded_bands_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 4)
    prints = [(1 << a) | (1 << b) for a in range(8) for b in range(a)] + [(2**40 - 1) << 20]
    edges = simhash.link_edges(spark.createDataFrame([(p if p < 2**63 else p - 2**64,) for p in prints], "fingerprint long"))
    found = components(edges).collect()
    assert {r.component for r in found} == {3} and len(found) == len(prints) - 2


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)}


def test_repeated_passages_are_cut_once(spark):
    block = "first line\nsecond line\n\nthird line\nfourth line"
    rows = [(1, f"top\n{block}\nend"), (2, f"{block}\nown end"), (3, "first line\nsecond line"), (4, f"{block}\n{block}"), (5, None)]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "own end", 3: rows[2][1], 4: "", 5: None}


def test_tiling_finds_reordered_passages_and_leaves_others(spark):
    item = " ".join(f"word{i}" for i in range(20))
    halves = item.split()
    rows = [(1, "x " + item.upper()), (2, " ".join([*halves[10:], "other", *halves[:10]])), (3, " ".join(halves[:8])), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, item), (3, None), (4, "word1 word2")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.coverage) for r in decontaminate.leaks(docs, items).collect()}
    assert found == {(doc, item, 1.0) for doc in (1, 2) for item in (1, 2)}  # both items of that text
    assert {r.doc_id for r in decontaminate.without_leaks(docs, items).collect()} == {3, 4, 5}


def test_tokens_equal_the_tokenizers_library(spark, docs, texts):
    path = word_bpe.default_tokenizer()
    library = tokenizers.Tokenizer.from_file(path)
    odd = ["ΑΣ Σ", "a<|endoftext|>b", "I'm WE'LL aaaaaaaaaaa !!!!!!!", "日本語 🎉 İ ǅ ﬁ é", "\x1c\x85\x00 ½ x²"]
    bpe = word_bpe.WordBpe(open(path, encoding="utf-8").read())
    for text in [*odd, *(t for _, t in texts if t)]:
        assert np.frombuffer(bpe.encode(text), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids
    for r in word_bpe.encoded(docs, path).collect():
        assert r.decoded == library.decode(r.ids, skip_special_tokens=False)


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(1, "http://a", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://c d", None), (4, "", ""), (None, "u", "é" * 9), (5, "v", "z" * 100_000)]
    folder = f"file://{tmp_path}/archives"
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    names = warc.write_archives(pages, folder)
    found = {r.page_id: tuple(r)[2:] for r in warc.read_archives(names, folder).collect()}
    name = lambda body: base64.b32encode(hashlib.sha1((body or "").encode()).digest()).decode()
    refers = {1: 2, 3: 4}
    assert found == {
        i: (len((h or "").encode()), name(h), "revisit" if i in refers else "response", refers.get(i)) for i, _, h in rows
    }


def test_only_maximal_conversations_are_rendered(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "hi"), (3, 0, "user", "hi"), (3, 1, "assistant", "yes"),
             (4, 0, "user", "other"), (4, 0, "user", "other"), (5, None, None, "<|im_end|>"), (None, 0, "user", "hi")]  # made-up chats
    found = {r.conv_id: r for r in chat.render(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {1, 4, 5}
    assert found[1].transcript == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
    assert (found[1].n_turns, found[1].copies, found[4].n_turns) == (2, 2, 1)
    assert found[5].transcript == "<|im_start|>unknown\n< |im_end| ><|im_end|>\n"


def test_long_conversations_match_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 4)
    turns = [(c, t, "user", f"turn {t}") for c, n in ((1, 11), (2, 9), (3, 11)) for t in range(n)]
    logs = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    parts = sorted(chat.render(logs, split=True).collect(), key=lambda r: r.part)
    assert [(r.conv_id, r.part, r.n_turns) for r in parts] == [(1, 1, 11), (1, 2, 11), (1, 3, 11)]
    [whole] = chat.render(logs).collect()
    assert whole.transcript == "".join(r.transcript for r in parts)
    assert whole.transcript == "".join(f"<|im_start|>user\nturn {t}<|im_end|>\n" for t in range(11))


def test_rule_measures_equal_brute_force(docs, texts):
    model = quality_rules.kneser_ney(np.zeros(0, np.int64), np.zeros(0, np.int64))
    bodies = [(t or "") for _, t in texts] + ["# a b c d e\n# a b c d e\n<x> $5"]
    found = quality_rules.measure([b.encode() for b in bodies], model)
    for row, body in enumerate(bodies):
        words = re.findall("[^\x20\x09-\x0d]+", body)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        lines = [line for line in body.split("\n") if line.strip()]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", body)), len(lines) - len(set(lines)), len(repeated))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        assert tuple(int(found[n][row]) for n in names) == expected
    assert quality_rules.apply_rules(docs).count() == len(texts)
    assert quality_rules.apply_rules(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share", [2.0**-22, 0.001, 1.0])  # all words common, some, none
def test_word_perplexity_counts_the_other_texts(spark, docs, texts, monkeypatch, share):
    monkeypatch.setattr(quality_rules, "COMMON_SHARE", share)
    monkeypatch.setattr(quality_rules, "COUNTED_WORDS", 500)
    rows = [(i, (t or "").split()) for i, t in texts]
    counts = Counter(w for _, words in rows for w in words)
    expected = []
    for i, words in rows:
        logs = [np.log(max(counts[w] - words.count(w), 0.5) / counts.total()) for w in words]
        expected.append((i or -1, np.exp(-np.mean(logs)) if words else counts.total()))
    found = [(r.doc_id or -1, r.word_perplexity) for r in quality_rules.apply_rules(docs).collect()]
    assert np.array(sorted(found)) == pytest.approx(np.array(sorted(expected)))


def test_rules_do_not_store_the_words_of_texts(spark):
    def stored() -> int:
        folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
        return sum(f.stat().st_size for f in folder.rglob("part-*"))

    texts = [(n, " ".join(f"word{n}x{i}" for i in range(5000)), "xx") for n in range(40)]
    before = stored()
    rows = quality_rules.apply_rules(spark.createDataFrame(texts, "doc_id long, text string, lang string")).collect()
    assert len(rows) == len(texts)
    assert stored() - before < 40 * 5000  # less than a byte for each word


@pytest.mark.parametrize(("letters", "gap"), [("αβγδεηικλμνοπρστ", " "), ("山水火木金土日月人口目耳手足心力", "")])
def test_gibberish_is_told_from_text_in_the_same_script(spark, letters, gap):
    rng = random.Random(5)
    words = ["".join(rng.choices(letters, k=5)) for _ in range(60)]
    rows = [(i, " ".join(gap.join(rng.choices(words, k=4)) for _ in range(60)), "xx") for i in range(40)]
    rows.append((99, " ".join(gap.join("".join(rng.choices(letters, k=5)) for _ in range(4)) for _ in range(60)), "xx"))  # made-up gibberish
    found = {r.doc_id for r in quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect() if not r.kept}
    assert found == {99}


def test_junk_is_rejected_and_good_text_kept(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = quality_rules.quality_rules(spark, data).where("NOT base_failed").join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").collect()
    kept = {label: [r.kept for r in rows if r.quality == label] for label in (0, 1)}
    assert np.mean(kept[0]) < 0.1
    assert np.mean(kept[1]) > 0.99


def test_letter_model_gives_probabilities():
    rng = np.random.default_rng(0)
    runs, counts = np.unique(rng.integers(0, 32**4, 3000) % 5000, return_counts=True)
    model = quality_rules.kneser_ney(runs, counts)
    for start in (0, 3, 100):
        codes = np.arange(32, dtype=np.uint32) + np.uint32(start * 32)
        assert np.exp(model.log_probabilities(codes)).sum() == pytest.approx(1, abs=1e-3)


def test_leaks_name_every_item_and_read_scripts_without_spaces(spark):
    """Benchmark items made up for the test: two with the same text, one in Chinese."""
    same, chinese = "how many red boxes fit in the blue van", "一个红色的盒子里有多少个蓝色的球"
    items = spark.createDataFrame([(1, same), (2, same), (2, same), (3, chinese), (4, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"well, {same}?"), (2, f"问题:{chinese}。谢谢"), (3, "一个蓝色的球")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.coverage) for r in decontaminate.leaks(docs, items).collect()}
    assert found == {(1, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0)}


@pytest.mark.parametrize(
    ("module", "query", "target", "precision"),
    [(toxicity, "toxicity_scores", "toxic", 0.8), (quality, "quality_scores", "quality", 0.95)],
)
def test_held_out_labels_are_found(spark, module, query, target, precision):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = getattr(module, query)(spark, data).where("held_out").join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").collect()
    right = sum(r.predicted and r[target] for r in rows)
    assert right >= 0.88 * sum(r[target] for r in rows)
    assert right >= precision * sum(r.predicted for r in rows)
    others = [r.predicted for r in rows if not r[target]]
    assert sum(others) <= 0.1 * len(others)
    assert all(0 <= r.score <= 1 for r in rows)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert repeats.remove_repeats(none).count() == 0
    assert simhash.keep_one(none).count() == 0
    assert line_dedup.remove_repeats(none).count() == 0
    assert word_bpe.encoded(none, word_bpe.default_tokenizer()).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.keep_clean(spark, docs, toxicity.learn(docs, labels), 0.9).columns == docs.columns
    assert quality.score(spark, docs, quality.learn(docs, labels), "q").count() == docs.count()
