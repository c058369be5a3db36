"""Benchmark passages in training documents, by greedy string tiling.

A benchmark item and a document are compared as word sequences. Seeds of
``MIN_MATCH`` words that both share, found by rolling hashes (Karp-Rabin), grow
into matches; the longest match is marked as a tile first, then the longest
that does not overlap what is marked, until none is left. The share of the
item's words under tiles is its coverage, whatever order the passages stand in.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.buffers import buffers, mix, span_hashes, word_spans, word_units
from statline.llm.hash_filter import hash_filter
from statline.sources.tables import read_table

# Shortest match in words: five, as for word shingles elsewhere.
MIN_MATCH = 5
# Share of an item's words that a document must hold to count as a leak.
COVERAGE = 0.5
# Bits of the filter over the items' seeds: 4 MB, whatever the number of items.
FILTER_BITS = 25

# Bytes of words: letters and digits of ASCII, and every byte of other characters.
NOT_WORD = np.ones(256, bool)
NOT_WORD[list(b"abcdefghijklmnopqrstuvwxyz0123456789")] = False
NOT_WORD[128:] = False


def seeds(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(row, seeds, word_count)`` of each text: the hash of every run of ``MIN_MATCH``
    words. Case and punctuation do not count. In scripts without spaces each
    character is a word."""
    lowered = [(t or "").lower().encode() for t in texts]
    for first, last, buffer, text_starts in buffers(lowered):
        starts, ends, _ = word_units(buffer, *word_spans(buffer, NOT_WORD), NOT_WORD)
        words = span_hashes(buffer, starts, ends)
        runs = words[: max(len(words) - MIN_MATCH + 1, 0)].copy()
        for step in range(1, MIN_MATCH):
            runs = mix(runs * np.uint64(31) + words[step : step + len(runs)])
        bounds = np.append(np.searchsorted(starts, text_starts), len(words))
        for row in range(first, last):
            low, high = bounds[row - first], bounds[row - first + 1]
            yield row, runs[low : max(high - MIN_MATCH + 1, low)], high - low


def tile(item: np.ndarray, positions: np.ndarray, found: np.ndarray) -> int:
    """Words of an item covered by greedy string tiling.

    ``item`` has the item's seeds in order; ``found`` the document's shared
    seeds and ``positions`` where they start. Equal seeds at consecutive places
    of both make one match.
    """
    places = defaultdict(list)
    for at, seed in enumerate(item.tolist()):
        places[seed].append(at)
    in_item = np.zeros(len(item) + MIN_MATCH - 1, bool)
    in_doc: set[int] = set()
    doc = dict(zip(positions.tolist(), found.tolist(), strict=True))

    def matches() -> Iterator[tuple[int, int, int]]:
        """Longest unmarked matches: words, start in the item, start in the document."""
        open_runs: dict[int, tuple[int, int, int]] = {}  # by item place minus document place
        for at, seed in doc.items():
            for place in places.get(seed, ()):
                if in_item[place : place + MIN_MATCH].any() or any(at + k in in_doc for k in range(MIN_MATCH)):
                    continue
                size, p, d = open_runs.get(place - at, (0, 0, 0))
                if size and d + size - MIN_MATCH + 1 == at:
                    open_runs[place - at] = (size + 1, p, d)
                    continue
                if size:
                    yield size, p, d
                open_runs[place - at] = (MIN_MATCH, place, at)
        yield from open_runs.values()

    while best := sorted(matches(), key=lambda m: (-m[0], m[1], m[2])):
        longest = best[0][0]
        for size, place, at in best:
            if size < longest:
                break
            if not in_item[place : place + size].any() and in_doc.isdisjoint(range(at, at + size)):
                in_item[place : place + size] = True
                in_doc.update(range(at, at + size))
    return int(in_item.sum())


def _item_seeds(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        rows = [(int(n), found.view(np.int64)) for _, found, n in seeds(part["text"].to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [part["item"], pa.array([n for n, _ in rows], pa.int32()), pa.array([s for _, s in rows], pa.list_(pa.int64()))],
            ["item", "words", "seeds"],
        )


def _doc_seeds(bits):
    """Seeds of documents that the filter lets through, one row for each document with any."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(np.frombuffer(bits.value, np.uint8))
        for part in parts:
            keep, positions, hits = [], [], []
            for row, found, _ in seeds(part["text"].to_pylist()):
                at = np.flatnonzero(wanted[found >> np.uint64(64 - FILTER_BITS)])
                if len(at):
                    keep.append(row)
                    positions.append(at)
                    hits.append(found[at].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].take(pa.array(keep, pa.int64())),
                    part["text_hash"].take(pa.array(keep, pa.int64())),
                    pa.array(positions, pa.list_(pa.int64())),
                    pa.array(hits, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_hash", "positions", "hits"],
            )

    return run


def _tiles(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        columns = [part[c].to_pylist() for c in ("seeds", "positions", "hits")]
        covered = [tile(*(np.array(x, np.int64) for x in row)) for row in zip(*columns, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], part["text_hash"], part["item"], part["words"], pa.array(covered, pa.int32())],
            ["doc_id", "text_hash", "item", "words", "covered"],
        )


def leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item's words.

    Returns doc_id, text_hash (XXH64 of the text), item_id, words and coverage,
    one row for each distinct document row and item. Items that share a text
    are compared once and all reported. Items of fewer than ``MIN_MATCH`` words
    are too short to tell and match nothing, as do null and empty texts.
    """
    spark = docs.sparkSession
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    texts = benchmark.groupBy("text").agg(F.min("item_id").alias("item"))
    sharing = benchmark.select("item_id", "text").distinct().join(texts, "text").select("item", "item_id")
    items = (
        texts
        .mapInArrow(_item_seeds, f"item {item_type}, words int, seeds array<long>")
        .where(F.size("seeds") > 0)
        .checkpoint(eager=True)
    )
    item_seeds = items.select("item", "words", F.explode("seeds").alias("seed")).groupBy("item", "words", "seed").count()
    # The filter has a fixed size. With very many items it lets more through; the join below decides.
    shared = spark.sparkContext.broadcast(hash_filter(item_seeds.select("seed"), FILTER_BITS))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .mapInArrow(_doc_seeds(shared), f"doc_id {id_type}, text_hash long, positions array<long>, hits array<long>")
        .dropDuplicates(["doc_id", "text_hash"])
        .checkpoint(eager=True)
    )
    # Each shared place of an item covers MIN_MATCH words at most, so fewer places can't reach the coverage.
    candidates = (
        found.select("doc_id", "text_hash", F.explode(F.array_distinct("hits")).alias("seed"))
        .join(item_seeds, "seed")
        .groupBy("doc_id", "text_hash", "item", "words")
        .agg(F.sum("count").alias("places"))
        .where(F.col("places") * MIN_MATCH >= F.col("words") * coverage)
    )
    same = F.col("f.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("f.text_hash") == F.col("c.text_hash"))
    return (
        found.alias("f")
        .join(candidates.alias("c"), same)
        .select("f.*", "c.item")
        .join(items, "item")
        .mapInArrow(_tiles, f"doc_id {id_type}, text_hash long, item {item_type}, words int, covered int")
        .where(F.col("covered") >= F.col("words") * coverage)
        .join(sharing, "item")
        .select("doc_id", "text_hash", "item_id", "words", (F.col("covered") / F.col("words")).alias("coverage"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the rows that leak a benchmark item; all columns stay."""
    found = leaks(docs, benchmark, coverage).select("doc_id", "text_hash").distinct().alias("l")
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.col("d.text_hash") == F.col("l.text_hash"))
    return keyed.join(found, same, "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold half or more of a benchmark item: doc_id, item_id and coverage."""
    found = leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "item_id", "coverage")
