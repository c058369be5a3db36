"""Byte-pair encoding of words by dynamic programming over prefixes, and decoding.

For every prefix of a word, byte-pair encoding ends in one certain token. It is
the vocabulary entry that is a suffix of the prefix and compatible with the
last token of what stands before it: encoding the two together gives the same
two tokens again. An automaton over the vocabulary lists the entries ending at
each place, so one pass fills the table of last tokens, and following it back
from the word's end gives the ids without replaying any merges.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.buffers import chunks
from statline.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
NEVER = 1 << 30
# Distinct words whose ids a worker remembers, twice over.
CACHED_WORDS = 75_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary: Latin-1's
    visible characters for themselves, the rest from U+0100 on in order."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


def default_tokenizer() -> str:
    """Path of the word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordBpe:
    """A tokenizer file's vocabulary and merges.

    Within, the last letter of a word is moved to a range of its own, where the
    vocabulary writes the end-of-word mark after it. Every entry then is a
    plain string, and a match knows by itself whether it ends the word.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern)
        # the same for lower-case ASCII text, where plain classes are faster
        self.ascii_words = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), re.ASCII)
        self.between = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        self.mark = model["end_of_word_suffix"]
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        vocab = model["vocab"]
        for rank, (left, right) in enumerate(model["merges"]):
            pair = vocab[left], vocab[right]
            self.ranks[pair] = rank
            self.parts[vocab[left + right]] = (*pair, rank)
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for string, token in vocab.items():
            if string in self.special or token in self.parts and not self._apart(*self.parts[token][:2], last=False):
                continue  # merges never produce it
            ends = string.endswith(self.mark) and string != self.mark
            body = string[: -len(self.mark)] if ends else string
            key = body[:-1] + chr(ord(body[-1]) + 0x1000) if ends else body
            self.automaton.add_word(key, (len(key), token))
        self.automaton.make_automaton()
        self.edges.clear()  # few tokens' edges are needed again
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Pieces at the start (side 0) or end (1) of a token from the single letter up,
        each with the rank of the merge that uses it up."""
        edge = self.edges.get((token, side))
        if edge is None:
            edge = [(token, NEVER)]
            while edge[-1][0] in self.parts:
                *halves, rank = self.parts[edge[-1][0]]
                edge.append((halves[side], rank))
            edge.reverse()
            self.edges[token, side] = edge
        return edge

    def _apart(self, left: int, right: int, last: bool = True) -> bool:
        """Whether no merge joins the two tokens' edges before each is whole,
        nor (with ``last``) the whole tokens afterwards."""
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_used), (y, y_used) = ends[i], starts[j]
            if x_used == y_used == NEVER:
                return not last or (x, y) not in self.ranks
            rank = self.ranks.get((x, y), NEVER)
            if rank < x_used and rank <= y_used:  # of equal merges, the leftmost is done first
                return False
            if x_used <= y_used:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> bytes:
        """Ids of one word as little-endian 32-bit integers."""
        key = "".join([self.letters[b] for b in word.encode()])
        key = key[:-1] + chr(ord(key[-1]) + 0x1000)
        last: list[tuple[int, int] | None] = [(0, -1)] + [None] * len(key)
        fits = self.fits
        for end, (size, token) in self.automaton.iter(key):
            before = last[end + 1 - size]
            if before is None or last[end + 1] is not None:
                continue
            pair = before[1], token
            good = fits.get(pair)
            if good is None:
                good = fits[pair] = pair[0] < 0 or self._apart(*pair)
            if good:
                last[end + 1] = size, token
        ids, at = [], len(key)
        while at:
            size, token = last[at]
            ids.append(token)
            at -= size
        return np.array(ids[::-1], "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers. Special tokens
        written out in the text become their ids."""
        if self.between and any(s in text for s in self.special):
            return b"".join(
                np.array([self.special[part]], "<i4").tobytes() if part in self.special else self._plain(part)
                for part in self.between.split(text)
            )
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if text.isascii():
            words = self.ascii_words.findall(text.lower())
        else:
            # letter by letter: a final capital sigma has no form of its own here
            words = self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        cache = self.cache
        try:
            return b"".join([cache[w] for w in words])
        except KeyError:
            if len(cache) > CACHED_WORDS:  # words still in use come over from the cache before
                self.older, self.cache = cache, {}
                cache = self.cache
                if len(self.fits) > 2 * CACHED_WORDS:
                    self.fits.clear()
            for w in words:
                if w not in cache:
                    cache[w] = self.older.get(w) or self.encode_word(w)
            return b"".join([cache[w] for w in words])


def token_strings(definition: str) -> np.ndarray:
    """The vocabulary's string for each id, special tokens included."""
    spec = json.loads(definition)
    strings = {i: s for s, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    table = np.full(max(strings) + 1, "", object)
    table[list(strings)] = list(strings.values())
    return table


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordBpe:
    """The tokenizer, built once in each worker."""
    return WordBpe(definition)


@lru_cache(maxsize=1)
def _strings(definition: str) -> np.ndarray:
    return token_strings(definition)


class Tokenizer:
    """Encoding and decoding of columns with a tokenizer file.

    The file is read on the driver and its text (about 2 MB) broadcast, so
    executors need no copy of it.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self.definition = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text column as ``array<int>``; null or empty text has none."""
        definition = self.definition

        @F.arrow_udf("array<int>")
        def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for part in chunks(parts):
                yield _encoded(part, _encoder(definition.value))

        return run.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """Text of an ``array<int>`` column: the vocabulary's strings joined by
        single spaces, special tokens included. Null decodes to empty text."""
        definition = self.definition

        @F.arrow_udf("string")
        def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for part in chunks(parts):
                yield _decoded(part, _strings(definition.value))

        return run.asNondeterministic()(ids)

    def round_trip(self, text: Column) -> Column:
        """Ids and decoded text as one struct, made in one worker so that the
        tokenizer is held once for both."""
        definition = self.definition

        @F.arrow_udf("ids array<int>, decoded string")
        def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for part in chunks(parts):
                ids = _encoded(part, _encoder(definition.value))
                yield pa.StructArray.from_arrays([ids, _decoded(ids, _strings(definition.value))], ["ids", "decoded"])

        return run.asNondeterministic()(text)


def _encoded(texts: pa.Array, bpe: WordBpe) -> pa.Array:
    ids = [bpe.encode(t) if t else b"" for t in texts.to_pylist()]
    offsets = np.cumsum([0, *(len(i) // 4 for i in ids)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _decoded(ids: pa.Array, strings: np.ndarray) -> pa.Array:
    values = ids.values.to_numpy(zero_copy_only=False)
    bounds = ids.offsets.to_numpy()
    return pa.array(
        [" ".join(strings[values[a:b]].tolist()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.string()
    )


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, lang and source (where ``docs`` has them), ``ids`` with the tokens
    of the whole ``text``, and ``decoded`` with their text again."""
    both = Tokenizer(docs.sparkSession, path).round_trip(F.col("text")).alias("both")
    kept = [c for c in ("doc_id", "lang", "source") if c in docs.columns]
    return docs.select(*kept, both).select(*kept, "both.ids", "both.decoded")


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Tokens of every document in brief: doc_id, n_tokens, and the SHA-256 of
    its ids joined by spaces and of the decoded text."""
    return encoded(docs.select("doc_id", "text"), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's tokens, with the word tokenizer in ``TOKENIZER_DIR``."""
    return token_digests(read_table(spark, sf_dir, "documents"), default_tokenizer())
