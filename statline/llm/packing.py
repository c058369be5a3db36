"""Packing of documents into training sequences with hardly any room left over.

Only the lengths matter for packing, and there are no more different lengths
than a sequence has tokens. So the plan is made from a histogram of them.
Patterns of two or three documents that fill a sequence exactly are
enumerated, and non-negative least squares fits how often to repeat each so
that together they use up the histogram. The counts are rounded, and what the
patterns leave over is packed by best fit. Spark then numbers the documents
of each length, and the number tells each its place.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.llm.buffers import chunks
from statline.llm.word_bpe import byte_letters
from statline.session import new_work_root
from statline.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
CAPACITY = 1024
END_TOKEN = 2
# How the tokenizer splits text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between words always starts a new one, so a long text can be cut there.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
SLICE_CHARS = 1 << 20
# Parts of the fitted repeats that are tried. The other documents are packed by best fit,
# which wastes next to nothing as long as it has every length at hand.
PATTERN_SHARES = (1, 0.5, 0.25, 0.1)
# Documents of one length are numbered in groups of about this many.
GROUP_ROWS = 4096


@lru_cache(maxsize=1)
def _encoding(definition: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a tokenizer file, built once in each worker."""
    spec = json.loads(definition)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    ranks = {bytes(byte[c] for c in s): i for s, i in spec["model"]["vocab"].items() if s not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def encode(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """Ids of a whole text, which is encoded in slices if it is long."""
    parts, at = [], 0
    while cut := WORD_START.search(text, at + SLICE_CHARS):
        parts.append(encoding.encode_to_numpy(text[at : cut.start()], allowed_special="all"))
        at = cut.start()
    parts.append(encoding.encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(parts)


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """The tokens of every document and an end token, in pieces of at most ``capacity``.

    ``path`` is a tokenizer file. Returns doc_id, piece (from 0), start (tokens
    of the document before the piece), length and ids (32-bit little-endian
    integers, one after the other). Only documents longer than ``capacity`` have
    several pieces, and all but the first are full. Null or empty text is an end
    token alone; very long texts are encoded in slices and keep all tokens.
    Repeated rows and ids are documents of their own.
    """
    spark = docs.sparkSession
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # 1.5 MB
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(definition.value)
        for part in chunks(parts):
            rows, numbers, starts, sizes, bodies = [], [], [], [], []
            for row, text in enumerate(part["text"]):
                ids = np.append(encode(text.as_py() or "", encoding), end_token).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for number, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start)
                    sizes.append(end - start)
                    bodies.append(ids[start:end].tobytes())
            columns = [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32())]
            columns += [pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bodies, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    schema = f"doc_id {doc_type}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def full_patterns(counts: np.ndarray) -> np.ndarray:
    """Every two or three lengths of the histogram that fill a sequence, longest
    first; 0 stands for no third document."""
    capacity = len(counts) - 1
    present = np.flatnonzero(counts[:capacity])
    shorter = np.append(0, present[present > 0])
    first, second = np.meshgrid(present, present, indexing="ij")
    third = capacity - first - second
    good = (first >= second) & (second >= third) & np.isin(third, shorter) & (second > 0)
    return np.stack([first[good], second[good], third[good]], axis=1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 8) -> np.ndarray:
    """How often to use each pattern: a non-negative least-squares fit to the histogram.

    An active-set solver. Each round adds the patterns that reduce the error
    fastest, at most one for any length, and solves for all patterns in use;
    those whose count falls below zero leave again. Errors weigh by length, as
    long documents are the hardest to place later. At the end, patterns that
    ask for more documents of a length than there are shrink to what there is.
    """
    size = len(counts)
    weight = (np.arange(size) / size) ** 2
    repeats, used = np.zeros(len(patterns)), np.zeros(0, np.int64)
    for _ in range(rounds):
        gain = (weight**2 * (counts - _covered(patterns, repeats, size)))[patterns].sum(axis=1)
        gain[used] = 0
        best = np.argsort(-gain, kind="stable")[: 20 * size]
        taken, fresh = np.zeros(size, bool), []
        for pattern in best[gain[best] > counts.max() / 1000]:
            lengths = patterns[pattern][patterns[pattern] > 0]
            if not taken[lengths].any():
                taken[lengths] = True
                fresh.append(pattern)
        if not fresh:
            break
        used = np.append(used, fresh)
        matrix = np.zeros((size, len(used)))
        for part in patterns[used].T:
            np.add.at(matrix, (part, np.arange(len(used))), 1)
        matrix *= weight[:, None]
        gram, target = matrix.T @ matrix + 1e-6 * np.eye(len(used)), matrix.T @ (weight * counts)
        kept = np.arange(len(used))
        while (solved := np.linalg.solve(gram[np.ix_(kept, kept)], target[kept])).min(initial=1) <= 0:
            kept = kept[solved > 0]
        used = used[kept]
        repeats[:] = 0
        repeats[used] = solved
    share = np.minimum(1, counts / np.maximum(_covered(patterns, repeats, size), 1e-9))
    share[0] = 1
    return repeats * share[patterns].min(axis=1)


def _covered(patterns: np.ndarray, repeats: np.ndarray, size: int) -> np.ndarray:
    """Documents of each length that the repeated patterns use."""
    covered = sum(np.bincount(patterns[:, k], repeats, size) for k in range(patterns.shape[1]))
    covered[0] = 0
    return covered


class Plan:
    """Where the documents of each length go, as runs of places.

    A run starts with document ``first`` of its length and deals documents out
    over ``width`` sequences from ``sequence`` on, one each at ``offset``, then
    the next ones behind those.
    """

    def __init__(self, counts: np.ndarray, patterns: np.ndarray, repeats: np.ndarray):
        """``counts[n]`` documents have n tokens; the last entry is the capacity.
        Patterns are repeated as often as told, or as far as the documents go."""
        self.capacity = len(counts) - 1
        self.left = counts.astype(np.int64)
        self.placed = np.zeros(len(counts), np.int64)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self._place(self.capacity, self._open(int(self.left[-1])), int(self.left[-1]), 0, 1)
        self._repeat(patterns, repeats)
        self._best_fit()
        self.runs.sort()
        self.table = np.array(self.runs, np.int64).reshape(-1, 5)

    def _open(self, width: int) -> int:
        """Number of the first of ``width`` new sequences."""
        self.sequences += width
        return self.sequences - width

    def _place(self, length: int, sequence: int, width: int, offset: int, copies: int) -> None:
        if width and copies:
            self.runs.append((length, int(self.placed[length]), sequence, width, offset))
            self.placed[length] += width * copies
            self.left[length] -= width * copies

    def _repeat(self, patterns: np.ndarray, repeats: np.ndarray) -> None:
        for p in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            lengths = patterns[p][patterns[p] > 0]
            values, times = np.unique(lengths, return_counts=True)
            width = min(int(repeats[p]), int((self.left[values] // times).min()))
            sequence, offset = self._open(width), 0
            for length in lengths.tolist():
                self._place(length, sequence, width, offset, 1)
                offset += length

    def _best_fit(self) -> None:
        """Longest first, each into the sequence that it fills best; all sequences
        with the same room are dealt with at once."""
        rooms: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]
        for length in range(self.capacity - 1, 0, -1):
            room = length
            while self.left[length]:
                if room == self.capacity:
                    many = -(-int(self.left[length]) // (room // length))
                    rooms[room].append((self._open(many), many))
                groups, rooms[room] = rooms[room], []
                for sequence, width in groups:
                    full = min(width, int(self.left[length]) // (room // length))
                    rest = min(width - full, 1) * int(self.left[length] - full * (room // length))
                    for at, wide, copies in ((sequence, full, room // length), (sequence + full, bool(rest), rest)):
                        if wide:
                            self._place(length, at, int(wide), self.capacity - room, copies)
                            rooms[room - copies * length].append((at, int(wide)))
                    touched = full + bool(rest)
                    if width > touched:
                        rooms[room].append((sequence + touched, width - touched))
                room += 1

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of document ``numbers[i]`` (from 0) of length ``lengths[i]``."""
        length, first, sequence, width, offset = self.table.T
        run = np.searchsorted(length << 44 | first, lengths << 44 | numbers, side="right") - 1
        behind, beside = np.divmod(numbers - first[run], width[run])
        return sequence[run] + beside, offset[run] + behind * lengths


def best_plan(counts: np.ndarray) -> Plan:
    """The plan with the fewest sequences for ``counts[n]`` documents of n tokens."""
    patterns = full_patterns(counts)
    repeats = fit_repeats(patterns, np.append(counts[:-1], 0))
    plans = (Plan(counts, patterns, np.rint(share * repeats).astype(np.int64)) for share in PATTERN_SHARES)
    return min(plans, key=lambda plan: plan.sequences)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each, in as few sequences as it can.

    ``length`` is a piece's number of tokens, 1 to ``capacity``; other columns are
    carried along, but for a sequence_id or offset that ``pieces`` already has.
    Sequences are numbered from 0 and have no gaps. Any number of pieces may
    have the same length. An empty table stays empty.
    """
    spark = pieces.sparkSession
    stage = f"{new_work_root(spark, 'packing')}/pieces"
    pieces.drop("sequence_id", "offset").write.parquet(stage)  # encoded once, read twice
    stored = spark.read.parquet(stage)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in stored.groupBy("length").count().collect():  # at most one row for each token of a sequence
        counts[length] = count
    plan = spark.sparkContext.broadcast(best_plan(counts))

    groups = [(length, int(n) // GROUP_ROWS + 1) for length, n in enumerate(counts.tolist()) if n]
    groups = spark.createDataFrame(groups, "length long, _groups long")
    row = F.xxhash64(*[F.col(f"`{c}`") for c in stored.columns])
    keyed = stored.withColumn("_row", row).join(F.broadcast(groups), "length").withColumn("_group", F.expr("pmod(_row, _groups)"))
    key = ["length", "_group"]
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy(*key).count().select(*key, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    nth = F.row_number().over(Window.partitionBy(*key).orderBy("_row")) - 1
    numbered = keyed.withColumn("_nth", nth).join(sizes, key)

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        found = plan.value.places(lengths.to_numpy(), numbers.to_numpy())
        return pa.StructArray.from_arrays([pa.array(a) for a in found], ["sequence_id", "offset"])

    placed = numbered.withColumn("_place", place("length", F.col("_nth") + F.col("_before")))
    return placed.select(*[F.col(f"`{c}`") for c in stored.columns], "_place.sequence_id", "_place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each packed sequence: sequence_id, length and ids, from pieces with ids."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(ordered, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), ids.alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 1,024 tokens, with a checksum of their ids."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    brief = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(brief).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
